"""Substring deduplication: passages that an earlier document already has are cut out.

Short phrases, picked by content so that equal passages give equal phrases, show which passages may
recur: a join on their hashes locates them. An Aho-Corasick automaton of the phrases found in a batch of
documents then reads their places from the texts again. Windows around the occurrences are then
compared across all documents, and words in windows that an earlier document has are removed.
"""

from __future__ import annotations

from zlib import crc32

import ahocorasick
import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cuvee.llm.batches import map_batches

#: Words of a phrase.
PHRASE = 10
#: Occurrences of a phrase whose windows one task compares; those of a more common phrase go to several.
TASK = 5000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_NOTHING = (np.zeros(0, np.int64), np.zeros(0, np.int64))


def lowest_phrases(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all phrases, and for every window of words the position of its phrase with the lowest hash."""
    n = len(words) - PHRASE + 1
    if len(words) < window:
        return _NOTHING
    codes = np.fromiter(map(crc32, words), np.uint64, len(words))
    codes = (codes ^ codes << np.uint64(31)) * _MIX
    key = codes[:n].copy()
    for i in range(1, PHRASE):
        key = key * _MIX + codes[i : n + i]
    key = (key ^ key >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    span = window - PHRASE + 1
    return key.view(np.int64), sliding_window_view(key, span).argmin(1) + np.arange(n - span + 1)


def windows_at_phrases(texts: list[str], positions: list[list[int]],
                       window: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per text, the starts and 128-bit hashes of the windows whose lowest phrase recurs, and that phrase's place.

    ``positions`` says where each text has recurring phrases; the automaton finds the same places again.
    """
    lines = [t.encode("utf-8", "surrogatepass").split() for t in texts]
    phrases = ahocorasick.Automaton()
    for words, found in zip(lines, positions):
        for at in found:
            phrases.add_word(f" {b' '.join(words[at : at + PHRASE]).decode('utf-8', 'surrogatepass')} ", 1)
    phrases.make_automaton()
    out = []
    for words in lines:
        line = b" ".join(words)
        text = f" {line.decode('utf-8', 'surrogatepass')} "
        ends = np.cumsum([1 + len(w.decode("utf-8", "surrogatepass")) for w in words])
        hits = np.searchsorted(ends, [end for end, _ in phrases.iter(text)]) - PHRASE + 1
        lowest = lowest_phrases(words, window)[1]
        starts = np.flatnonzero(np.isin(lowest, hits))
        bounds = np.concatenate([[0], np.cumsum([1 + len(w) for w in words])])
        spans = zip(bounds[starts].tolist(), (bounds[starts + window] - 1).tolist())
        keys = b"".join([xxh3_128_digest(line[a:b]) for a, b in spans])
        out.append((starts, np.frombuffer(keys, np.int64).reshape(-1, 2), lowest[starts]))
    return out


def remove_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word covered by a window of words that also starts in a document with a smaller id.

    One row per document: ``n_words``, ``n_removed`` ``text``, the kept words joined by one space, and
    ``text_hash``, the XXH64 of the input text.
    Windows are judged on the input. Null texts count as empty. Rows with a null id are kept whole and
    count as no other document's source; rows that share an id are one document's and do not affect each
    other. Other columns are ignored.
    """
    # Hashes are never null, so every join below finds the texts dealt out in the same way and Spark
    # moves them only once.
    key = ["id_hash", "digest"]
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumns(
        {"id_hash": F.xxhash64("id"), "digest": F.xxhash64("text")})
    # Whole copies are settled by a digest; only the first copy of a text takes part in the search.
    copies = docs.where("id is not null").select("id", *key, F.md5("text").alias("md5"))
    firsts = copies.groupBy("md5").agg(F.min("id").alias("first"))
    copies = copies.join(firsts, "md5").where("id > first").select(*key, F.lit(True).alias("copy")).distinct()
    docs = docs.join(copies, key, "left")
    unique = docs.where("copy is null").select("id", *key, "text")
    id_type = dict(docs.dtypes)["id"].replace("bigint", "long")

    def phrases(batch: dict) -> dict:
        found = [lowest_phrases(t.encode("utf-8", "surrogatepass").split(), window) if i is not None else _NOTHING
                 for i, t in zip(batch["id"], batch["text"])]
        picked = [np.unique(at) for _, at in found]
        each = [len(at) for at in picked]
        return {k: np.repeat(np.array(batch[k]), each) for k in ("id", *key)} | {
            "phrase": np.concatenate([h[at] for (h, _), at in zip(found, picked)]), "at": np.concatenate(picked)}

    keys = f"id {id_type}, id_hash long, digest long"
    picked = map_batches(unique, phrases, f"{keys}, phrase long, at int")
    # A place and the number of parts that its phrase is dealt out in travel as one number.
    recurring = picked.groupBy("phrase").agg(F.min("id").alias("a"), F.max("id").alias("b"), F.count("*").alias("n")).where(
        "a < b").select("phrase", F.ceil(F.col("n") / TASK).alias("parts"))
    marked = picked.join(recurring, "phrase").groupBy(*key).agg(
        F.collect_list(F.shiftleft("parts", 32) + F.col("at")).alias("phrases"))

    def windows(batch: dict) -> dict:
        parts = [{p & 0xFFFFFFFF: p >> 32 for p in phrases} for phrases in batch["phrases"]]
        found = windows_at_phrases(batch["text"], [list(p) for p in parts], window)
        each, hashes = [len(at) for at, _, _ in found], np.concatenate([k for _, k, _ in found])
        return {k: np.repeat(np.array(batch[k]), each) for k in ("id", *key)} | {
            "at": np.concatenate([at for at, _, _ in found]), "h1": hashes[:, 0], "h2": hashes[:, 1],
            "parts": [p[i] for p, (_, _, lowest) in zip(parts, found) for i in lowest.tolist()]}

    # Equal windows have the same lowest phrase, so they agree on the number of parts. Each part gets the earliest id.
    near = map_batches(unique.join(marked, key), windows, f"{keys}, at int, h1 long, h2 long, parts int")
    earliest = near.groupBy("h1", "h2").agg(F.min("id").alias("a"), F.max("id").alias("b"), F.max("parts").alias("parts")).where(
        "a < b").select("h1", "h2", "a", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    dealt = near.withColumn("part", F.pmod(F.xxhash64("digest", "at"), F.col("parts")).cast("int")).drop("parts")
    repeated = dealt.join(earliest, ["h1", "h2", "part"]).where("id > a").groupBy(*key).agg(F.collect_list("at").alias("repeats"))

    def cut(batch: dict) -> dict:
        out: dict[str, list] = {id_col: batch["id"], "n_words": [], "n_removed": [], "text": [], "text_hash": batch["digest"]}
        for text, copy, repeats in zip(batch["text"], batch["copy"], batch["repeats"]):
            words = text.encode("utf-8", "surrogatepass").split()
            n = len(words)
            if copy and n >= window:
                words = []
            elif repeats:
                edge = np.zeros(n + 1, np.int64)
                np.add.at(edge, repeats, 1)
                np.add.at(edge, np.array(repeats) + window, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:n]) == 0)]
            out["n_words"].append(n)
            out["n_removed"].append(n - len(words))
            out["text"].append(b" ".join(words).decode("utf-8", "surrogatepass"))
        return out

    return map_batches(docs.join(repeated, key, "left").select("id", "digest", "text", "copy", "repeats"), cut,
                       f"{id_col} {id_type}, n_words long, n_removed long, text string, text_hash long")
