"""How the tokens of two tokenizers overlap, and how common each overlap is in the whole corpus.

Tokens of both kinds cover the same bytes of a text, so a pair of tokens is linked where their bytes overlap.
A link counts by the number of documents that hold the same pair of ids linked. These counts come from
external merging: tasks spill sorted runs of (pair, documents), compressed and partitioned by the first
token's id; a heap merges the runs of a partition into counts; then the runs stream past the counts of their
partition, and what they contribute goes back to the documents.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import merge
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuvee.llm.batches import arrow_schema
from cuvee.llm.bpe import byte_letters
from cuvee.session import fresh_dir, ship_package

#: Partitions of the pairs by the first token's id, and (pair, document) records that a task holds before it spills.
RADIX, SPILL_RECORDS = 64, 1_000_000
#: Runs that are merged, or matched with counts, in one go.
FAN_IN = 32
#: Documents whose distinct words are aligned together, and words that are tokenized as one text.
ROWS_AT_ONCE, WORDS_AT_ONCE = 1000, 5000

#: How byte-level vocabularies cut a text before merging.
WORD_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: No token of either kind continues over a space that follows something else than white space.
_WORD_STARTS = re.compile(r"(?<=\S)(?= )")
_IRREGULAR = re.compile(r"^ |\s |\s$")


def split_words(text: str) -> list[str]:
    """The words of a text with a space put before it, each with the white space before it.

    Both tokenizers end a token before every space that follows a visible character, so the alignment of a
    text is that of its words, one after the other.
    """
    if not text:
        return []
    return _WORD_STARTS.split(" " + text) if _IRREGULAR.search(text) else [" " + w for w in text.split(" ")]


class AlignedWords(NamedTuple):
    """Per word: its groups as text (none if the tokens don't give back its bytes), its numbers of first and
    second tokens, groups and links, and how many of ``pairs`` are its own."""

    groups: list[str | None]
    sizes: np.ndarray
    pairs: np.ndarray


class WordAligner:
    """Aligns the tokens of a byte-level vocabulary with those of a piece model."""

    def __init__(self, byte_vocabulary: str, piece_model: str):
        with open(byte_vocabulary, encoding="utf-8") as f:
            vocabulary = json.load(f)["model"]["vocab"]
        value = {letter: byte for byte, letter in enumerate(byte_letters())}
        ranks = {bytes(value[c] for c in token): i for token, i in vocabulary.items() if all(c in value for c in token)}
        # The vocabulary numbers its tokens in the order of their merges, so that ids serve as ranks.
        self.first = tiktoken.Encoding("bytes", pat_str=WORD_PARTS, mergeable_ranks=ranks, special_tokens={})
        self.first_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.first_bytes[i] = token
        self.second = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        self.width = self.second.get_piece_size()
        self.second_bytes = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.second.id_to_piece, range(self.width)))]
        # Ids as they are written inside a group, at the end of its half, and at the end of a word.
        self.written = [f"{i}{mark}" for i in range(len(self.first_bytes)) for mark in ",|"]
        self.written += [f"{i}{mark}" for i in range(self.width) for mark in ",;\n"]

    def align(self, words: list[str]) -> AlignedWords:
        """Align words in groups that are tokenized as one text; those that end in white space go alone."""
        plain = [i for i, w in enumerate(words) if not w[-1].isspace() and "▁" not in w]
        taken = set(plain)
        runs = [plain[i : i + WORDS_AT_ONCE] for i in range(0, len(plain), WORDS_AT_ONCE)]
        runs += [[i] for i in range(len(words)) if i not in taken]
        groups: list[str | None] = [None] * len(words)
        sizes, pairs, order = np.zeros((len(words), 4), np.int64), [np.empty(0, np.int64)], []
        while runs:
            run = runs.pop()
            found = self._align_text([words[i] for i in run])
            if found is None and len(run) > 1:
                runs += [run[: len(run) // 2], run[len(run) // 2 :]]
            elif found:
                for i, written in zip(run, found.groups):
                    groups[i] = written
                sizes[run] = found.sizes
                pairs.append(found.pairs)
                order += run
        # Put the pairs into the order of the words.
        owner = np.repeat(np.array(order, np.int64), sizes[order, 3]) if order else np.empty(0, np.int64)
        return AlignedWords(groups, sizes, np.concatenate(pairs)[np.argsort(owner, kind="stable")])

    def _align_text(self, words: list[str]) -> AlignedWords | None:
        text = "".join(words)
        raw = text.encode()
        a = self.first.encode_ordinary(text)
        # A lone space would be an empty text to the second tokenizer, which has no tokens at all.
        b = self.second.encode(text[1:], num_threads=1) if text != " " else [self.second.piece_to_id("▁")]
        first, second = [self.first_bytes[i] for i in a], [self.second_bytes[i] for i in b]
        if b"".join(first) != raw or b"".join(second) != raw:
            return None
        a, b = np.array(a), np.array(b)
        one, two, ends = (np.cumsum(np.fromiter(map(len, x), np.int64, len(x))) for x in (first, second, [w.encode() for w in words]))
        marks = np.zeros((2, len(raw) + 1), bool)
        marks[0, one] = marks[1, two] = True
        both, places = np.flatnonzero(marks.all(0)), np.flatnonzero(marks.any(0))
        pairs = a[np.searchsorted(one, places)] * self.width + b[np.searchsorted(two, places)]
        sizes = np.stack([np.diff(np.searchsorted(x, ends, "right"), prepend=0) for x in (one, two, both, places)], 1)
        # Each group is written with its first tokens, then its second ones.
        group = np.searchsorted(both, one), np.searchsorted(both, two)
        before = np.r_[0, np.searchsorted(two, both, "right")][group[0]]
        until = np.searchsorted(one, both, "right")[group[1]]
        last = np.zeros(len(raw) + 1, bool)
        last[ends] = True
        codes = np.empty(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + before] = 2 * a + marks[1, one]
        codes[np.arange(len(b)) + until] = 2 * len(self.first_bytes) + 3 * b + marks[0, two] + last[two]
        return AlignedWords("".join([self.written[c] for c in codes.tolist()]).split("\n")[:-1], sizes, pairs)


@lru_cache(1)
def _worker_aligner(byte_vocabulary: str, piece_model: str) -> WordAligner:
    """The aligner that all tasks of a Python worker share."""
    return WordAligner(byte_vocabulary, piece_model)


def pack(values: np.ndarray) -> bytes:
    """Integers as their compressed differences."""
    return zstandard.ZstdCompressor(level=1).compress(np.diff(values.astype(np.int64), prepend=0).tobytes())


def unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.int64))


def merge_counts(runs: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted pairs with their counts from several sorted runs of the same form, through a heap."""
    def entries(pairs: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int]]:
        for at in range(0, len(pairs), 4096):
            yield from zip(pairs[at : at + 4096].tolist(), counts[at : at + 4096].tolist())

    pairs, counts = [], []
    for pair, count in merge(*(entries(*run) for run in runs)):
        if pairs and pairs[-1] == pair:
            counts[-1] += count
        else:
            pairs.append(pair)
            counts.append(count)
    return np.array(pairs, np.int64), np.array(counts, np.int64)


_SPILLED = ("batch long, place long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
            "radix long, pairs binary, counts binary, members binary, times binary")


def _spill_runs(batches: Iterator[pa.RecordBatch], byte_vocabulary: str, piece_model: str) -> Iterator[pa.RecordBatch]:
    """One row per document with its own figures, and one per run of each partition of the pairs."""
    aligner = _worker_aligner(byte_vocabulary, piece_model)
    fields = arrow_schema(_SPILLED)
    number = TaskContext.get().partitionId() << 32
    place, held = 0, []

    def rows(columns: dict[str, list], ids: pa.Array | None = None) -> pa.RecordBatch:
        size = len(columns["batch"])
        ids = pa.nulls(size, id_type) if ids is None else ids
        return pa.RecordBatch.from_arrays([ids, *(pa.array(columns.get(f.name, [None] * size), f.type) for f in fields)],
                                          names=["id", *fields.names])

    def spill() -> pa.RecordBatch:
        pairs, docs, times = (np.concatenate(column) for column in zip(*held))
        radix = pairs // aligner.width % RADIX
        order = np.lexsort((docs, pairs, radix))
        pairs, docs, times, radix = (column[order] for column in (pairs, docs, times, radix))
        out = {name: [] for name in ("batch", "radix", "pairs", "counts", "members", "times")}
        for part in np.split(np.arange(len(pairs)), np.flatnonzero(np.diff(radix)) + 1):
            distinct, counts = np.unique(pairs[part], return_counts=True)
            for name, value in zip(out, (number, int(radix[part[0]]), pack(distinct), pack(counts), pack(docs[part]), pack(times[part]))):
                out[name].append(value)
        return rows(out)

    for batch in (whole.slice(at, ROWS_AT_ONCE) for whole in batches for at in range(0, whole.num_rows, ROWS_AT_ONCE)):
        id_type, size = batch.column("id").type, batch.num_rows
        numbers: dict[str, int] = {}
        words = [np.array([numbers.setdefault(w, len(numbers)) for w in split_words(text or "")], np.int64)
                 for text in batch.column("text").to_pylist()]
        aligned = aligner.align(list(numbers))
        sound = np.array([g is not None for g in aligned.groups], bool)
        words = [w if sound[w].all() else w[:0] for w in words]
        digests = [hashlib.sha256(";".join([aligned.groups[i] for i in w.tolist()]).encode()).hexdigest() if len(w) else ""
                   for w in words]
        docs, words = np.repeat(np.arange(size), [len(w) for w in words]), np.concatenate(words)
        figures = [np.bincount(docs, aligned.sizes[words, i], size).astype(np.int64) for i in range(4)]
        yield rows(dict(zip(fields.names, [[number] * size, place + np.arange(size), *figures, digests])), batch.column("id"))
        if len(words):
            held.append(_document_pairs(aligned, words, docs + place))
        place += size
        if sum(len(h[0]) for h in held) >= SPILL_RECORDS:
            yield spill()
            number, place, held = number + 1, 0, []
    if held:
        yield spill()


def _document_pairs(aligned: AlignedWords, words: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of every document, and how often each is linked there."""
    keys, times = np.unique(docs * len(aligned.groups) + words, return_counts=True)
    docs, words = np.divmod(keys, len(aligned.groups))
    each, stops = aligned.sizes[words, 3], np.cumsum(aligned.sizes[:, 3])
    at = np.arange(each.sum()) + np.repeat(stops[words] - np.cumsum(each), each)
    pairs, docs, times = aligned.pairs[at], np.repeat(docs, each), np.repeat(times, each)
    order = np.lexsort((pairs, docs))
    pairs, docs, times = pairs[order], docs[order], times[order]
    new = np.flatnonzero(np.r_[True, (np.diff(pairs) != 0) | (np.diff(docs) != 0)])
    return pairs[new], docs[new], np.add.reduceat(times, new)


def _merge_group(group: pd.DataFrame) -> pd.DataFrame:
    pairs, counts = merge_counts((unpack(p), unpack(c)) for p, c in zip(group["pairs"], group["counts"]))
    return pd.DataFrame({"radix": group["radix"].iloc[:1], "part": group["part"].iloc[:1], "pairs": [pack(pairs)], "counts": [pack(counts)]})


def _contributions(width: int):
    """What the runs of a partition add to their documents, given the partition's counts."""
    def contribute(runs: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        pairs, counts = unpack(totals["pairs"].iat[0]), unpack(totals["counts"].iat[0])
        # Pairs are in order of the first id, so that each id's pairs are one stretch.
        starts = np.flatnonzero(np.diff(pairs // width, prepend=-1))
        highest = np.repeat(np.maximum.reduceat(counts, starts), np.diff(starts, append=len(pairs)))
        best = (counts == highest).astype(np.int64)
        out = {"batch": [], "best": [], "total": []}
        for run in runs.itertuples():
            at = np.repeat(np.searchsorted(pairs, unpack(run.pairs)), unpack(run.counts))
            docs, times = unpack(run.members), unpack(run.times)
            sums = np.zeros((2, docs.max() + 1), np.int64)
            np.add.at(sums[0], docs, times * best[at])
            np.add.at(sums[1], docs, times * counts[at])
            for name, value in zip(out, (run.batch, pack(sums[0]), pack(sums[1]))):
                out[name].append(value)
        return pd.DataFrame(out)

    return contribute


def _add_up(group: pd.DataFrame) -> pd.DataFrame:
    sums = []
    for name in ("best", "total"):
        columns = [unpack(data) for data in group[name]]
        whole = np.zeros(max(map(len, columns)), np.int64)
        for column in columns:
            whole[: len(column)] += column
        sums.append(whole)
    return pd.DataFrame({"_batch": group["batch"].iat[0], "_place": np.arange(len(sums[0])), "n_best": sums[0], "count_sum": sums[1]})


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: tokens of both kinds, groups between common token ends, links and their counts.

    The first tokenizer reads a space and the text, the second adds that space itself. ``n_best`` are links
    whose pair is the commonest of its first token, ties included; ``count_sum`` adds up the counts of all
    links; ``groups_sha256`` is a digest of the groups, written ``a,a|b;a|b,b``. Null and empty texts, and
    those that either tokenizer changes, have zeros and an empty digest. Repeated rows count as documents of
    their own. An empty table gives no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), *T.StructType.fromDDL(_SPILLED).fields])
    path = fresh_dir(spark, "token-runs")
    rows.mapInArrow(lambda batches: _spill_runs(batches, byte_vocabulary, piece_model), schema).write.parquet(path)
    spilled = spark.read.schema(schema).parquet(path)

    runs = spilled.where("radix is not null")
    parts = ceil(runs.agg(F.count_distinct("batch")).first()[0] / FAN_IN) or 1
    runs = runs.withColumn("part", F.pmod(F.xxhash64("batch"), F.lit(parts)))
    totals, left = runs.select("radix", "part", "pairs", "counts"), parts
    while True:
        totals = totals.groupBy("radix", "part").applyInPandas(_merge_group, "radix long, part long, pairs binary, counts binary")
        if left == 1:
            break
        left = ceil(left / FAN_IN)
        totals = totals.withColumn("part", F.col("part") % left)
    totals = totals.select("radix", F.explode(F.sequence(F.lit(0), F.lit(parts - 1).cast("long"))).alias("part"), "pairs", "counts")

    width = sentencepiece.SentencePieceProcessor(model_file=piece_model).get_piece_size()
    added = runs.select("radix", "part", "batch", "pairs", "counts", "members", "times").groupBy("radix", "part").cogroup(
        totals.groupBy("radix", "part")).applyInPandas(_contributions(width), "batch long, best binary, total binary")
    sums = added.groupBy("batch").applyInPandas(_add_up, "_batch long, _place long, n_best long, count_sum long")
    return spilled.where("radix is null").join(
        sums, (F.col("batch") == F.col("_batch")) & (F.col("place") == F.col("_place")), "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
