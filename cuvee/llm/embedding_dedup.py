"""Near-duplicate embeddings, found by counting collisions in many one-dimensional projections.

Every vector is projected onto a set of random directions, and onto their combinations: a sum of two or
three directions is a random direction too, and its projection is the sum of theirs. Some thousand
directions thus stand for the millions of projections that a large table needs. Similar vectors meet far more often
than others near the ends of projections, so a window there collides with few strangers. Every vector
enters the same number of windows, those at the ends it lies furthest towards. This depends on no other
vector, so a group of similar vectors is found whatever its share of all. Pairs with enough collisions are
verified by their exact cosine. How many windows that takes is calibrated on simulated pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.llm.batches import hash_sample, map_batches
from cuvee.operators.components import connected_components
from cuvee.session import ship_package, work_dir

#: Collisions that a pair needs, and the share of pairs at the least cosine that must have them.
NEEDED, RECALL = 2, 0.99
#: Sets of directions. Only directions of one set are combined, so few combinations depend on each other.
SETS = 16
#: Directions of a set that may take one place in a combination; larger tables combine more of them.
MOST_DIRECTIONS = 1024
#: Vectors that a window holds on average, vectors compared with each other at once, and vectors of a window
#: that go to one task; larger windows are spread over several.
WINDOW, BLOCK, TASK = 100, 1024, 16384


def furthest_windows(seen: np.ndarray, each: int) -> np.ndarray:
    """The ``each`` windows of every vector that it lies furthest towards, by increasing number.

    ``seen`` holds the projections of every vector by set, place in a combination, and direction. A window
    is the end of a combination of directions, one for each place and each with a sign.
    """
    rows, sets, places, count = seen.shape
    top = min(count, each)
    far = np.argpartition(-np.abs(seen), top - 1, 3)[..., :top]
    values = np.take_along_axis(seen, far, 3)
    order = np.argsort(-np.abs(values), 3)
    far, values = np.take_along_axis(far, order, 3), np.take_along_axis(values, order, 3)
    ends = 2 * far + (values < 0)
    # The sum of the i-th and j-th furthest is no further than i * j others, so only these can be chosen.
    picks = np.zeros((1, 0), int)
    for _ in range(places):
        picks = np.array([[*p, i] for p in picks.tolist() for i in range(min(top, each // math.prod(j + 1 for j in p)))])
    reach = np.zeros((rows, sets, len(picks)), seen.dtype)
    number = np.zeros(reach.shape, np.int64) + np.arange(sets)[:, None]
    for place in range(places):
        reach += np.abs(values[:, :, place, picks[:, place]])
        number = number * (2 * count) + ends[:, :, place, picks[:, place]]
    reach, number = reach.reshape(rows, -1), number.reshape(rows, -1)
    if each < reach.shape[1]:
        number = np.take_along_axis(number, np.argpartition(-reach, each - 1, 1)[:, :each], 1)
    return np.sort(number, 1)


def plan_windows(total: int, cosine: float, trials: int = 200) -> tuple[int, int, int]:
    """Places of a combination, directions for each, and windows per vector, for ``total`` vectors.

    Tries more and more windows until enough of the simulated pairs at exactly this cosine meet in them.
    """
    each = 8
    while True:
        places, count = 1, MOST_DIRECTIONS + 1
        while count > MOST_DIRECTIONS:
            places += 1
            count = max(1, math.ceil((total * each / WINDOW / SETS) ** (1 / places) / 2))
        rng, met = np.random.default_rng(places), 0
        for _ in range(5):
            one, noise = rng.standard_normal((2, trials, SETS, places, count), np.float32)
            other = cosine * one + math.sqrt(max(0.0, 1 - cosine**2)) * noise
            both = np.sort(np.concatenate([furthest_windows(one, each), furthest_windows(other, each)], 1), 1)
            met += int(((both[:, 1:] == both[:, :-1]).sum(1) >= NEEDED).sum())
        if met >= RECALL * 5 * trials:
            return places, count, each
        each += max(2, each // 6)


def compare_window(block: pd.DataFrame, cosine: float, half: int = 0) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Links within one window: a count per row, and row pairs that connect them.

    With ``half``, only the first ``half`` rows are compared with the others. A pair is left to the first
    window that it shares.
    """
    lists = np.stack([np.frombuffer(s, np.int64) for s in block["lists"]])
    seen, column, times = np.unique(lists, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(times > 1)
    place = np.full(len(seen), len(shared))
    place[shared] = np.arange(len(shared))
    member = np.zeros((len(lists), len(shared) + 1), np.float32)
    member[np.arange(len(lists))[:, None], place[column.reshape(lists.shape)]] = 1
    before = int(np.searchsorted(seen[shared], block["list"].iat[0]))
    earlier, later = member[:, :before], member[:, before:-1]
    candidate = (earlier @ earlier.T == 0) & (later @ later.T >= NEEDED)
    np.fill_diagonal(candidate, False)
    if half:
        candidate[:half, :half] = candidate[half:, half:] = False
    vectors = np.stack([np.frombuffer(v, np.float32) for v in block["vector"]]).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    near = candidate & (vectors @ vectors.T >= cosine)
    near |= near.T
    links = near @ block["n"].to_numpy(float)
    fresh, pairs = links > 0, []
    for first in np.flatnonzero(fresh).tolist():
        todo = [first] if fresh[first] else []
        fresh[first] = False
        while todo:
            i = todo.pop()
            reached = np.flatnonzero(near[i] & fresh).tolist()
            fresh[reached] = False
            pairs += [(i, j) for j in reached]
            todo += reached
    return links.astype(np.int64), pairs


def blocks_of(window: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, int]]:
    """A window, or two parts of it, cut into blocks that together hold every pair once, as ``compare_window`` takes them."""
    across = window["one"].iat[0] != window["other"].iat[0]
    if len(window) <= BLOCK and not across:
        yield window, 0
        return
    pieces = [(part, rows.iloc[i : i + BLOCK]) for part, rows in window.groupby("part") for i in range(0, len(rows), BLOCK)]
    for i, (part, rows) in enumerate(pieces):
        if not across:
            yield rows, 0
        for other, others in pieces[i + 1 :]:
            if not across or part != other:
                yield pd.concat([rows, others]), len(rows)


def link_embeddings(vectors: DataFrame, cosine: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding",
                    sample_rows: int = 8192, seed: int = 0) -> DataFrame:
    """One row per vector: ``n_links`` (other vectors with at least this cosine) and ``component_id``.

    A component is all that links reach, named by its smallest id. Vectors that are null or zero, or hold
    null or non-finite numbers, or have another length than most, link with nothing. Equal vectors are
    compared once and counted as often as they occur. An empty table gives no rows. Other columns are ignored.
    """
    spark = vectors.sparkSession
    work_dir(spark)
    ship_package(spark)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<float>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        "vector", lambda x: x != 0)
    sizes = rows.where(sound).groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    width = sizes["size"] if sizes else 0
    rows = rows.withColumn("key", F.when(sound & (F.size("vector") == width), F.xxhash64("vector")))
    classes = rows.where("key is not null").groupBy("key").agg(
        F.any_value("vector").alias("vector"), F.count("*").alias("n"), F.min("id").alias("first")).checkpoint()
    total = classes.count()

    if not total:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    sample = np.array([r.vector for r in hash_sample(classes, F.col("key"), sample_rows).select("vector").collect()], np.float32)
    places, count, each = plan_windows(total, cosine)

    def windows(raw: np.ndarray) -> np.ndarray:
        directions = np.random.default_rng(seed).standard_normal((width, SETS * places * count), np.float32)
        return np.concatenate([furthest_windows((some @ directions).reshape(len(some), SETS, places, count), each)
                               for some in (raw[i : i + 200] for i in range(0, len(raw), 200))])

    # Windows that hold much of the sample are dealt out in parts; every two parts meet in some task.
    held, times = np.unique(windows(sample), return_counts=True)
    split = np.ceil(times * (total / len(sample)) / TASK).astype(int)
    parts = dict(zip(held[split > 1].tolist(), split[split > 1].tolist()))
    copies = each + float((times * (split - 1)).sum()) / len(sample)
    groups = math.ceil(total * copies / 4096)

    def deal(batch: dict) -> dict:
        out: dict[str, list] = {k: [] for k in ("group", "list", "one", "other", "part", "key", "n", "vector", "lists")}
        raw = np.array(batch["vector"], np.float32)
        for key, n, vector, lists in zip(batch["key"], batch["n"], raw, windows(raw)):
            vector, together = vector.tobytes(), lists.tobytes()
            for at in lists.tolist():
                number = parts.get(at, 1)
                part = key % number
                for other in range(number):
                    one, two = sorted((part, other))
                    group = (at + 7919 * one + 104729 * two) % groups
                    for name, value in zip(out, (group, at, one, two, part, key, n, vector, together)):
                        out[name].append(value)
        return out

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, window in group.groupby(["list", "one", "other"]):
            for block, half in blocks_of(window) if len(window) > 1 else ():
                keys = block["key"].to_numpy()
                links, pairs = compare_window(block, cosine, half)
                linked = links > 0
                if linked.any():
                    found.append(pd.DataFrame({"key": keys[linked], "links": links[linked], "other": None}))
                    found.append(pd.DataFrame({"key": [keys[i] for i, _ in pairs], "links": 0, "other": [keys[j] for _, j in pairs]}))
        return pd.concat(found).astype({"other": "Int64"}) if found else pd.DataFrame({"key": [], "links": [], "other": []})

    found = map_batches(classes.select("key", "n", "vector"), deal,
                        "group long, list long, one int, other int, part int, key long, n long, vector binary, lists binary"
                        ).groupBy("group").applyInPandas(compare, "key long, links long, other long").checkpoint()
    roots = connected_components(found.where("other is not null"), "key", "other")
    named = classes.select("key", "n", "first").join(
        found.groupBy("key").agg(F.sum("links").alias("links")), "key", "left").join(
        roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    named = named.join(named.groupBy("root").agg(F.min("first").alias("component")), "root").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"), "component")
    return rows.select("id", "key").join(named, "key", "left").select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
