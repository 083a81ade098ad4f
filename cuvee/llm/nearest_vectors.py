"""Nearest neighbours of many query vectors, found by counting collisions in one-dimensional projections.

The vectors are dealt over blocks. Each block keeps, for every random direction, its vectors' projections as a
sorted array. A query opens a window around its own projection in every array and widens all windows step by
step; only what a step adds is counted. A vector that lies within enough windows is verified by its real
distance. A query is done in a block once its nearest verified vectors lie within the present search radius,
since any other vector that near would have collided often enough, but for a small chance fixed in advance.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, comb, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuvee.session import ship_package

#: Random directions, and a window's half-width as a share of the search radius.
DIRECTIONS, HALF_WIDTH = 48, 1.0
#: The chance that a vector within the search radius has too few collisions.
MISSED = 0.02
#: Vectors of a block. A task holds one block at a time, at about 650 bytes a vector of 64 numbers.
BLOCK_ROWS = 400_000


def needed_collisions(directions: int = DIRECTIONS, half_width: float = HALF_WIDTH, missed: float = MISSED) -> int:
    """Collisions that a vector at the search radius reaches with a chance of at least 1 - ``missed``."""
    p = erf(half_width / sqrt(2))
    below, needed = 0.0, 0
    while (below := below + comb(directions, needed) * p**needed * (1 - p) ** (directions - needed)) <= missed:
        needed += 1
    return needed


class Block:
    """The vectors of one block with a sorted array of projections per direction."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 0):
        self.ids, self.vectors = ids, vectors
        self.squares = np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)
        self.directions = np.random.default_rng(seed).standard_normal((DIRECTIONS, vectors.shape[1])).astype(np.float32)
        self.order = np.empty((DIRECTIONS, len(ids)), np.int32)
        self.values = np.empty((DIRECTIONS, len(ids)), np.float32)
        for i, direction in enumerate(self.directions):
            seen = vectors @ direction
            self.order[i] = np.argsort(seen)
            self.values[i] = seen[self.order[i]]
        self.needed = needed_collisions()

    def distances(self, query: np.ndarray, rows: np.ndarray, bound: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``bound`` nearest of ``rows`` and all that tie with them, with distances in double precision.

        A quick estimate first leaves out rows that are further away by more than its possible error.
        """
        if len(rows) > bound:
            square = float(query.astype(np.float64) @ query)
            # Reading all vectors in order is quicker than picking out many of them.
            many = len(rows) > len(self.ids) // 8
            products = (self.vectors @ query)[rows] if many else self.vectors[rows] @ query
            rough = self.squares[rows] - 2 * products.astype(np.float64) + square
            error = 1e-5 * (self.squares[rows] + square)
            rows = rows[rough - error <= np.partition(rough + error, bound - 1)[bound - 1]]
        return rows, np.sqrt(((self.vectors[rows].astype(np.float64) - query) ** 2).sum(1))

    def nearest(self, name: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest vectors found, nearest first, ties by id; never ``name`` itself."""
        total = len(self.ids)
        centre = self.directions @ query
        # Equal vectors may differ by a rounding error in their projections.
        slack = 1e-5 * float(np.linalg.norm(query)) * sqrt(len(query))
        low = np.array([np.searchsorted(v, c) for v, c in zip(self.values, centre)])
        high = low.copy()
        counts = np.zeros(total, np.int32)
        waiting = self.ids != name
        rows, found = np.empty(0, np.int64), np.empty(0)
        # The first windows hold about a fiftieth of all vectors each.
        edges = np.clip(low[:, None] + [-k - total // 100, k + total // 100], 0, total - 1)
        radius = float(np.median(np.abs(np.take_along_axis(self.values, edges, 1) - centre[:, None]))) / HALF_WIDTH + slack
        while True:
            reach = HALF_WIDTH * radius + slack
            added = []
            for i, (values, order, c) in enumerate(zip(self.values, self.order, centre)):
                left = np.searchsorted(values, np.float32(c - reach), "left")
                right = np.searchsorted(values, np.float32(c + reach), "right")
                added += [order[min(left, low[i]) : low[i]], order[high[i] : max(right, high[i])]]
                low[i], high[i] = min(left, low[i]), max(right, high[i])
            counts += np.bincount(np.concatenate(added), minlength=total).astype(np.int32)
            fresh = np.flatnonzero(waiting & (counts >= self.needed))
            if len(fresh):
                waiting[fresh] = False
                fresh, distance = self.distances(query, fresh, k)
                rows, found = np.concatenate([rows, fresh]), np.concatenate([found, distance])
                best = np.lexsort((self.ids[rows], found))[:k]
                rows, found = rows[best], found[best]
            if (len(found) == k and found[-1] <= radius) or (low.max() == 0 and high.min() == total):
                return self.ids[rows], found
            # No radius beyond the k-th distance known so far is ever needed.
            radius = min(2 * radius, found[-1]) if len(found) == k else 2 * radius


def _search_blocks(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Search blocks that arrive in order, each block's vectors before its queries."""
    block, current, held = None, None, []
    for batch in batches:
        numbers, asks = batch.column("block").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
        ids = batch.column("id").to_numpy()
        vectors = batch.column("vector").flatten().to_numpy().reshape(len(ids), -1)
        out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        edges = np.flatnonzero(np.diff(numbers * 2 + asks)) + 1
        for rows in np.split(np.arange(batch.num_rows), edges):
            if not len(rows):
                continue
            if numbers[rows[0]] != current:
                block, current, held = None, numbers[rows[0]], []
            if not asks[rows[0]]:
                held.append((ids[rows], vectors[rows]))
                continue
            if block is None:
                if not held:
                    continue
                block, held = Block(*map(np.concatenate, zip(*held))), []
            for row in rows:
                near, distance = block.nearest(ids[row], vectors[row], k)
                out["query_id"].append(np.full(len(near), ids[row]))
                out["vec_id"].append(near)
                out["score"].append(distance)
        if out["query_id"]:
            yield pa.RecordBatch.from_pydict({name: np.concatenate(column) for name, column in out.items()})


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
                    block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` nearest ``vectors`` of every query by Euclidean distance: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Rows of the query's own id are never its neighbours. Equal distances are ranked by id. Rows whose id or vector
    is null, whose vector is zero or holds null or non-finite numbers, or has another length than most, take no part
    on either side. Of queries that share an id, the one with the smallest vector counts. If either table is empty,
    so is the result. Other columns are ignored. Every query meets every block once, in order.
    """
    ship_package(vectors.sparkSession)

    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<float>").alias("vector"))
        return rows.where(F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0) & F.forall(
            "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))

    rows = usable(vectors)
    sizes = rows.groupBy(F.size("vector").alias("size")).count().collect()
    if not sizes:
        sizes = [{"size": 0, "count": 0}]
    width = max(sizes, key=lambda r: (r["count"], -r["size"]))["size"]
    blocks = ceil(sum(r["count"] for r in sizes) / block_rows) or 1

    def prepared(df: DataFrame, asks: bool, block) -> DataFrame:
        return df.where(F.size("vector") == width).select(block.alias("block"), F.lit(asks).alias("asks"), "id", "vector")

    asked = usable(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    both = prepared(rows, False, F.pmod(F.xxhash64("id", "vector"), F.lit(blocks))).union(
        prepared(asked, True, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1).cast("long")))))
    found = both.repartition(blocks, "block").sortWithinPartitions("block", "asks").mapInArrow(
        lambda batches: _search_blocks(batches, k), "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
