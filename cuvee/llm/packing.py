"""Best-fit packing: tokenized documents laid gapless into as few fixed-length sequences as possible."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.llm.batches import map_batches
from cuvee.llm.bpe import REMEMBERED_WORDS, WordBpe
from cuvee.operators.ordinal import with_ordinal
from cuvee.session import work_dir

#: Words up to this many bytes are merged together in one matrix.
MATRIX_BYTES = 24


class BatchBpe(WordBpe):
    """The ids of ``WordBpe`` for many texts at once: new words are merged side by side in matrices."""

    def __init__(self, path: str):
        super().__init__(path)
        pairs = np.array(sorted(self.ranks.items()), np.int64)
        self.pair_keys, self.pair_ranks = np.append(pairs[:, 0], 1 << 62), np.append(pairs[:, 1], len(pairs))
        self.merged_ids = np.array([*self.merged, 0], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of ids, or the number of merges where there is none."""
        key = left << 32 | right
        at = np.searchsorted(self.pair_keys, key)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], len(self.merged))

    def merge_many(self, parts: list[bytes]) -> list[bytes]:
        """``merge`` for parts of similar length; each step does the next merge of every part."""
        none, m = len(self.merged), len(parts)
        size = np.array([len(p) for p in parts])
        width = int(size.max()) + 1
        raw = np.frombuffer(b"".join([p.ljust(width, b"\0") for p in parts]), np.uint8).reshape(m, width)
        ids, rows = np.array(self.inner, np.int64)[raw], np.arange(m)
        ids[rows, size - 1] = np.array(self.last, np.int64)[raw[rows, size - 1]]
        columns = np.arange(width)
        ids[columns >= size[:, None]] = -1
        ranks = np.full((m, width), none)
        inside = columns[None, :-1] < size[:, None] - 1
        ranks[:, :-1][inside] = self.rank(ids[:, :-1][inside], ids[:, 1:][inside])
        out, live = ids.copy(), rows
        while len(live):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(live)), at]
            if (best == none).any():
                done = best == none
                out[live[done]] = ids[done]
                live, ids, ranks, at, best = live[~done], ids[~done], ranks[~done], at[~done], best[~done]
            here = np.arange(len(live))
            take = np.minimum(columns + (columns > at[:, None]), width - 1)
            ids, ranks = np.take_along_axis(ids, take, 1), np.take_along_axis(ranks, take, 1)
            ids[here, at] = self.merged_ids[best]
            ranks[here, at] = np.where(ids[here, at + 1] < 0, none, self.rank(ids[here, at], ids[here, at + 1]))
            before = here[at > 0]
            ranks[before, at[before] - 1] = self.rank(ids[before, at[before] - 1], ids[before, at[before]])
        flat, ends = out[out >= 0].astype("<u4").tobytes(), 4 * np.cumsum((out >= 0).sum(1))
        return [flat[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]

    def learn(self, words: set[bytes]) -> None:
        """Remember the ids of all ``words``."""
        fresh, ids = {}, {}
        for word in words:
            if word in self.older:
                self.remember(word, self.older[word])
            else:
                fresh[word] = [word.lower()] if word.isalpha() else self.split(word)
        groups: dict[int, list[bytes]] = {}
        for part in {p for parts in fresh.values() for p in parts}:
            if isinstance(part, int):
                ids[part] = np.array([part], "<u4").tobytes()
            elif len(part) > MATRIX_BYTES:
                ids[part] = np.array(self.merge(part), "<u4").tobytes()
            else:
                groups.setdefault(len(part) // 4, []).append(part)
        for group in groups.values():
            ids.update(zip(group, self.merge_many(group)))
        for word, parts in fresh.items():
            self.remember(word, b"".join([ids[p] for p in parts]))

    def encode_all(self, texts: list[str | None], at_once: int = 1 << 20) -> Iterator[bytes]:
        """Ids of each whole text as little-endian 32-bit numbers; null counts as empty.

        New words are collected over texts of ``at_once`` bytes in all.
        """
        held, size = [], 0
        for i, text in enumerate(texts):
            held.append((text or "").encode().split())
            size += len(text or "")
            if size >= at_once or i == len(texts) - 1:
                words = set().union(*held)
                if len(self.known) + len(words) > REMEMBERED_WORDS:
                    self.older, self.known = self.known, {}
                self.learn({w for w in words if w not in self.known})
                yield from [b"".join(map(self.known.__getitem__, w)) for w in held]
                held, size = [], 0


@lru_cache(maxsize=2)
def load_batch_bpe(path: str) -> BatchBpe:
    """The tokenizer of a vocabulary file, loaded once per Python process."""
    return BatchBpe(path)


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Tokenize whole texts, append ``end_id`` and cut what is longer than ``capacity`` into pieces.

    One row per piece: ``piece`` from 0, ``start`` in its document's ids, ``length`` and the CRC-32 of
    its ids. A null or empty text is one piece that holds just ``end_id``.
    """
    last = np.array([end_id], "<u4").tobytes()

    def run(batch: dict) -> dict:
        out: dict[str, list] = {k: [] for k in (id_col, "piece", "start", "length", "ids_crc32")}
        for key, ids in zip(batch["id"], load_batch_bpe(vocabulary).encode_all(batch["text"])):
            ids += last
            for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[at : at + 4 * capacity]
                for name, value in zip(out, (key, piece, at // 4, len(part) // 4, zlib.crc32(part))):
                    out[name].append(value)
        return out

    id_type = dict(docs.dtypes)[id_col].replace("bigint", "long")
    return map_batches(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), run,
                       f"{id_col} {id_type}, piece int, start long, length long, ids_crc32 long")


def fit_classes(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit-decreasing placement of ``counts[length]`` pieces per length.

    Pieces of one length are interchangeable, and so are sequences with the same gap. From the longest
    length down, a sweep gives each length its successor among the gaps (the smallest that holds it);
    pieces take the sequences there by rank, the gaps shrink, and what is left over goes on to the next
    gap or opens new sequences. The work depends on ``capacity``, not on the number of pieces.

    Returns rows (first rank, length, first sequence, pieces per sequence, offset), by first rank, where
    ranks count all pieces from the shortest to the longest.
    """
    ranks, total = {}, 0
    for length in sorted(counts):
        ranks[length], total = total, total + counts[length]
    gaps: list[int] = []  # sorted sizes that occur in `free`
    free: dict[int, list[tuple[int, int]]] = {}  # gap -> runs of sequences (first, number)
    placed, opened = [], 0

    def release(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in free:
                insort(gaps, gap)
                free[gap] = []
            free[gap].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = ranks[length], counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                gap, each = capacity, capacity // length
                first, number = opened, -(-left // each)
                opened += number
            else:
                gap, each = gaps[at], gaps[at] // length
                first, number = free[gap].pop()
                if not free[gap]:
                    del free[gap], gaps[at]
            placed.append((rank, length, first, each, capacity - gap))
            full, rest = min(number, left // each), 0
            release(gap - each * length, first, full)
            if full < number:
                rest = left - full * each
                release(gap - rest * length, first + full, 1 if rest else 0)
                release(gap, first + full + bool(rest), number - full - bool(rest))
            rank, left = rank + full * each + rest, left - full * each - rest
    return np.array(sorted(placed), np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, keys: list[str], capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens (column ``length``).

    Pieces are range-sorted by length and numbered across partitions; the number says which place of
    the plan made by ``fit_classes`` is theirs. Equal rows get places of their own.
    """
    work_dir(pieces.sparkSession)
    pieces = pieces.checkpoint()
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = fit_classes(counts, capacity)
    columns = pieces.columns
    types = {"bigint": "long"}

    def place(batch: dict) -> dict:
        rank = np.array(batch.pop("_rank"), np.int64)
        first, length, sequence, each, offset = plan[np.searchsorted(plan[:, 0], rank, "right") - 1].T
        return batch | {"sequence_id": sequence + (rank - first) // each, "offset": offset + (rank - first) % each * length}

    schema = ", ".join(f"{c} {types.get(t, t)}" for c, t in pieces.dtypes) + ", sequence_id long, offset long"
    return map_batches(with_ordinal(pieces, ["length", *keys], "_rank", start=0).select(*columns, "_rank"), place, schema)
