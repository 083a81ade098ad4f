"""SimHash near-duplicates: exact pairs within a few bits, found with vantage-point trees.

Two fingerprints that differ in at most three bits differ in at most one bit of one half. So there is a
tree for each half: a node splits by the Hamming distance to a vantage point, and points just beyond the
boundary are also sent to the near side, which by the triangle inequality is where their partners are.
The upper levels are planned on a bounded sample and deal the fingerprints out to shards; each shard
grows the lower levels itself and compares what is left in its leaves.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.llm.batches import hash_sample, map_batches
from cuvee.operators.components import connected_components
from cuvee.session import ship_package, work_dir

#: Points that a shard holds about, and that a leaf holds at most where its points can be split.
SHARD_POINTS, LEAF_POINTS = 8192, 512
_LOW, _ALL = np.uint64(0xFFFFFFFF), np.uint64(0xFFFFFFFFFFFFFFFF)
_HALVES = (_LOW, _ALL ^ _LOW)


def simhash(text: str | None, shingle: int = 3) -> int:
    """64-bit fingerprint of a whole text, A-Z lower-cased: bits set in over half of its shingles' XXH64.

    A text with fewer words than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line, n = b" ".join(words), max(1, len(words) - shingle + 1)
    ends = list(accumulate([len(w) + 1 for w in words]))
    size, digest = len(words) - n, xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a : b - 1], 42) for a, b in zip([0, *ends], ends[size:])], np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


def _halve(points: np.ndarray, mask: np.uint64) -> tuple[np.uint64, int] | None:
    """A vantage point and the distance that best halves the points by it; None if they are all equal."""
    vantage = points[0]
    seen = np.cumsum(np.bincount(np.bitwise_count((points ^ vantage) & mask)))
    at = int(np.abs(seen - len(points) / 2).argmin())
    return None if seen[at] == len(points) else (vantage, at)


def plan_shards(sample: np.ndarray, total: int) -> list[tuple]:
    """Trees for both halves as nested (mask, vantage, distance, near, far); leaves are shard numbers."""
    leaves = iter(range(1 << 30))

    def grow(points: np.ndarray, mask: np.uint64) -> tuple | int:
        cut = _halve(points, mask) if len(points) > 32 and total * len(points) > SHARD_POINTS * len(sample) else None
        if cut is None:
            return next(leaves)
        near = np.bitwise_count((points ^ cut[0]) & mask) <= cut[1]
        return mask, *cut, grow(points[near], mask), grow(points[~near], mask)

    return [grow(sample, mask) for mask in _HALVES]


def find_shards(points: np.ndarray, tree: tuple | int, radius: int) -> list[tuple[int, np.ndarray]]:
    """Every shard of a tree that holds some of the points, with their positions."""
    out, todo = [], [(tree, np.arange(len(points)))]
    while todo:
        node, rows = todo.pop()
        if isinstance(node, int):
            out.append((node, rows))
        elif len(rows):
            mask, vantage, at, near, far = node
            d = np.bitwise_count((points[rows] ^ vantage) & mask)
            todo += [(near, rows[d <= at + radius]), (far, rows[d > at])]
    return out


def link_points(points: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links between points at most ``bits`` apart: enough of them to connect every group, not all pairs."""
    links, todo = [], [(points, mask) for mask in _HALVES]
    while todo:
        points, mask = todo.pop()
        radius = bits if mask == _ALL else bits // 2
        if len(points) > LEAF_POINTS:
            if cut := _halve(points, mask):
                d = np.bitwise_count((points ^ cut[0]) & mask)
                near, far = points[d <= cut[1] + radius], points[d > cut[1]]
                if max(len(near), len(far)) < 0.9 * len(points):
                    todo += [(near, mask), (far, mask)]
                    continue
            if mask != _ALL:  # one half is much the same everywhere: go on by the whole fingerprint
                todo.append((points, _ALL))
                continue
        step = max(1, (1 << 21) // max(1, len(points)))
        linked = [(np.bitwise_count(points[i : i + step, None] ^ points) <= bits).sum(1) > 1
                  for i in range(0, len(points), step)]
        rest = points[np.concatenate(linked)] if linked else points
        while len(rest):
            reached, rest = [rest[0]], rest[1:]
            while reached and len(rest):
                near = np.bitwise_count(rest ^ (point := reached.pop())) <= bits
                links += [(int(point), int(x)) for x in rest[near]]
                reached += list(rest[near])
                rest = rest[~near]
    return links


def link_fingerprints(distinct: DataFrame, bits: int = 3, sample_rows: int = 16_384) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints (column ``fp``) at most ``bits`` apart."""
    ship_package(distinct.sparkSession)
    total = distinct.count()
    sample = np.array([r.fp for r in hash_sample(distinct, F.col("fp"), sample_rows).select("fp").collect()], np.int64)
    trees = plan_shards(np.sort(sample).view(np.uint64)[np.random.default_rng(0).permutation(len(sample))], total)

    def deal(batch: dict) -> dict:
        points = np.array(batch["fp"], np.int64)
        found = [f for tree in trees for f in find_shards(points.view(np.uint64), tree, bits // 2)]
        return {"shard": np.concatenate([np.full(len(rows), shard, np.int32) for shard, rows in found]),
                "fp": points[np.concatenate([rows for _, rows in found])]}

    def compare(shard: pd.DataFrame) -> pd.DataFrame:
        found = np.array(link_points(shard["fp"].to_numpy().view(np.uint64), bits), np.uint64).reshape(-1, 2)
        return pd.DataFrame(found.view(np.int64), columns=["a", "b"])

    return map_batches(distinct.select("fp"), deal, "shard int, fp long").groupBy("shard").applyInPandas(
        compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, bits: int = 3, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """One row per document: its ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id in
    its group of near copies. ``text_hash`` (XXH64 of the text) tells rows with one id apart.

    Fingerprints at most ``bits`` (up to 3) apart are linked, and links chain. Null and empty texts share
    fingerprint 0 and are linked like any other. Repeated rows stay; null ids are never a group's smallest
    id unless it has no other. Other columns are ignored.
    """
    work_dir(docs.sparkSession)
    id_type = dict(docs.dtypes)[id_col].replace("bigint", "long")
    prints = map_batches(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash")),
        lambda b: {"id": b["id"], "text_hash": b["text_hash"],
                   "fp": np.array([simhash(t, shingle) for t in b["text"]], np.uint64).view(np.int64)},
        f"id {id_type}, text_hash long, fp long").checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("id").alias("first")).checkpoint()
    roots = connected_components(link_fingerprints(distinct, bits), "a", "b")
    roots = distinct.join(roots, distinct["fp"] == roots["node"], "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    groups = roots.join(roots.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return prints.join(groups.select("fp", "component_id"), "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "text_hash")
