"""Byte-pair encoding and decoding with a public vocabulary file.

A word's symbols form a doubly linked list, and a priority queue holds the merges between
neighbours by rank; entries whose symbols have changed meanwhile are skipped. Decoding joins the
vocabulary's strings.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.llm.batches import map_batches

#: Distinct words whose ids a Python worker remembers, twice: those met lately, and those before.
REMEMBERED_WORDS = 400_000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for a lower-casing BPE file whose words end in a suffix."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in (vocab | self.special).items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merged = [vocab[a + b] for a, b in pairs]
        self.ranks = {vocab[a] << 32 | vocab[b]: rank for rank, (a, b) in enumerate(pairs)}
        letters = byte_letters()
        self.inner = [vocab[c] for c in letters]
        self.last = [vocab[c + end] for c in letters]
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.parts = regex.compile(split.replace(r"\s", r"\p{White_Space}"))
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def merge(self, part: bytes) -> list[int]:
        """Ids of one part of a word."""
        ids = [self.inner[b] for b in part]
        ids[-1] = self.last[part[-1]]
        n, rank_of = len(ids), self.ranks.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # Queue entries are rank * n + position: the lowest rank first, then the leftmost place.
        queue = [r * n + i for i in range(n - 1) if (r := rank_of(ids[i] << 32 | ids[i + 1])) is not None]
        heapify(queue)
        while queue:
            rank, i = divmod(heappop(queue), n)
            j = after[i]
            if j == n or ids[i] < 0 or rank_of(ids[i] << 32 | ids[j]) != rank:
                continue
            new = ids[i] = self.merged[rank]
            ids[j] = -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (r := rank_of(new << 32 | ids[k])) is not None:
                    heappush(queue, r * n + i)
            h = before[i]
            if h >= 0 and (r := rank_of(ids[h] << 32 | new)) is not None:
                heappush(queue, r * n + h)
        return [i for i in ids if i >= 0]

    def split(self, word: bytes) -> list[bytes | int]:
        """The parts of a space-free word that are merged separately, and ids of special tokens."""
        found: list[bytes | int] = []
        for text in self.marks.split(word.decode("utf-8", "surrogatepass")):
            if text in self.special:
                found.append(self.special[text])
            elif text:
                text = unicodedata.normalize("NFC", text)
                # Letter by letter: a final sigma is not treated differently.
                text = "".join(map(str.lower, text)) if "Σ" in text else text.lower()
                found += [p.encode("utf-8", "surrogatepass") for p in self.parts.findall(text)]
        return found

    def remember(self, word: bytes, ids: bytes) -> bytes:
        """Keep the ids of a word; words not met again for long are forgotten."""
        if len(self.known) >= REMEMBERED_WORDS:
            self.older, self.known = self.known, {}
        self.known[word] = ids
        return ids

    def word(self, word: bytes) -> bytes:
        """Ids of one space-free word as little-endian 32-bit numbers."""
        if (ids := self.older.get(word)) is None:
            whole = [word.lower()] if word.isalpha() else self.split(word)
            parts = (self.merge(p) if isinstance(p, bytes) else [p] for p in whole)
            ids = np.array([i for p in parts for i in p], "<u4").tobytes()
        return self.remember(word, ids)

    def encode(self, text: str | None) -> list[int]:
        """Ids of a whole text; none for a null or empty one."""
        words, known = (text or "").encode().split(), self.known
        return np.frombuffer(b"".join([known.get(w) or self.word(w) for w in words]), "<u4").tolist()

    def decode(self, ids: list[int]) -> str:
        """The vocabulary's strings, joined by spaces as this kind of file defines no decoder."""
        return " ".join(map(self.strings.__getitem__, ids))


@lru_cache(maxsize=2)
def load_bpe(path: str) -> WordBpe:
    """The encoder for a vocabulary file, loaded once per Python process."""
    return WordBpe(path)


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                 derive: Callable[[WordBpe, list[int]], dict] | None = None, columns: str = "ids array<int>") -> DataFrame:
    """Token ids of every whole text, or what ``derive(bpe, ids)`` makes of them as ``columns``.

    ``vocabulary`` must exist on every executor. Null texts count as empty and have no ids.
    Repeated rows and null ids are encoded like any other row; other columns are ignored.
    """
    names = [c.split()[0] for c in columns.split(", ")]

    def run(batch: dict) -> dict:
        bpe = load_bpe(vocabulary)
        rows = [derive(bpe, ids) if derive else {"ids": ids} for ids in map(bpe.encode, batch["text"])]
        return {id_col: batch["id"]} | {c: [r[c] for r in rows] for c in names}

    id_type = dict(docs.dtypes)[id_col].replace("bigint", "long")
    return map_batches(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), run,
                       f"{id_col} {id_type}, {columns}")


def decode_ids(encoded: DataFrame, vocabulary: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The text that the ids of every row stand for; null ids give an empty text."""
    def run(batch: dict) -> dict:
        return {id_col: batch["id"], "text": [load_bpe(vocabulary).decode(i or []) for i in batch["ids"]]}

    id_type = dict(encoded.dtypes)[id_col].replace("bigint", "long")
    return map_batches(encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids")), run,
                       f"{id_col} {id_type}, text string")
