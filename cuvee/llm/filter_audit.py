"""What text filters remove alone, together and in every order.

Every document is reduced to the set of filters it fails. Documents of one part that fail the same filters
and carry the same labels form a cell; all later work is on these few cells. Each cell folds through all
orders of the filters with SQL's ``transform`` and ``aggregate``, and the results are summed place by place.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: White space between words, as a Java character class.
_SPACES = r"[\x20\x09-\x0D]+"
#: Counts of one step of an order; all are numbers of documents.
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def text_failures(text: Column, words: Column) -> dict[str, Column]:
    """The conditions that a single text can fail: A short, B repetitive, C upper case, D symbols."""
    upper = F.char_length(text) - F.char_length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {"A": F.size(words) < 200,
            "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * upper > 2 * F.char_length(text),
            "D": text.rlike(r"[#$%&*|]")}


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by ``part``, ``failed`` (letters of the filters they fail) and label.

    Filter E, an earlier document with the same text, is decided on digests: rows with equal digests are
    counted by cell first, and only the cell that holds the smallest id has rows that pass. A text that
    very many documents share is therefore never gathered in one place.
    """
    failures = text_failures(F.col("text"), F.col("words"))
    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    marked = texts.withColumn("words", F.filter(F.split("text", _SPACES), lambda w: w != "")).select(
        "doc_id", "part", F.sha2("text", 256).alias("digest"),
        F.concat(*[F.when(failed, letter).otherwise("") for letter, failed in failures.items()]).alias("failed"))
    marks = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    cell = ["part", "failed", "good", "toxic"]
    rows = marked.join(marks, F.col("doc_id") == F.col("labelled"), "left").withColumns(
        {c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")})
    # Rows without an id precede no other and follow none.
    same = rows.groupBy("digest", *cell, "doc_id").count().groupBy("digest", *cell).agg(
        F.sum("count").alias("n"), F.sum(F.when(F.col("doc_id").isNull(), F.col("count")).otherwise(0)).alias("nameless"),
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "count"))).alias("first"))
    lowest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    passing = F.col("nameless") + F.when(F.col("first.doc_id") == F.col("lowest"), F.col("first.count")).otherwise(0)
    return same.withColumn("lowest", lowest).select(
        *cell, F.inline(F.array(F.struct(F.lit("").alias("copy"), passing.alias("n")),
                                F.struct(F.lit("E").alias("copy"), (F.col("n") - passing).alias("n"))))).where("n > 0").groupBy(
        "part", F.concat("failed", "copy").alias("failed"), "good", "toxic").agg(F.sum("n").alias("n"))


def audit_orders(cells: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """One row per ``part``, ``filter_order`` and ``step`` with the ``COUNTS`` of that step's filter.

    ``shapley`` is what the filter removes in all orders together: a cell that fails k filters loses its
    documents to each of them in one k-th of all orders.
    """
    orders = ["".join(p) for p in permutations(filters)]
    share = factorial(len(filters))
    n, failed, zero = F.col("n"), F.col("failed"), F.lit(0).cast("long")
    good, toxic = F.when(F.col("good"), n).otherwise(zero), F.when(F.col("toxic"), n).otherwise(zero)

    def fold(order: Column) -> Column:
        """The cell's counts at every step of one order."""
        def step(done: Column, at: Column) -> Column:
            letter = F.substring(order, at, F.lit(1))
            fails = F.contains(failed, letter)
            gone = F.exists(done, lambda s: s["removed"] > 0)
            here = fails & ~gone
            return F.concat(done, F.array(F.struct(
                order.alias("filter_order"), at.alias("step"),
                F.when(fails | gone, zero).otherwise(n).alias("kept"), F.when(here, n).otherwise(zero).alias("removed"),
                F.when(fails & gone, n).otherwise(zero).alias("redundant"),
                F.when(fails & (F.length(failed) == 1), n).otherwise(zero).alias("unique_fails"),
                F.when(here, good).otherwise(zero).alias("good_lost"), F.when(here, toxic).otherwise(zero).alias("toxic_lost"),
                F.when(fails, (n * share / F.length(failed)).cast("long")).otherwise(zero).alias("shapley"))))

        none = F.from_json(F.lit("[]"), "array<struct<filter_order:string,step:int," + ",".join(f"{c}:bigint" for c in COUNTS) + ">>")
        return F.aggregate(F.sequence(F.lit(1), F.lit(len(filters))), none, step)

    steps = F.flatten(F.transform(F.array(*map(F.lit, orders)), fold))
    return cells.select("part", F.inline(steps)).groupBy("part", "filter_order", "step").agg(
        *[F.sum(c).alias(c) for c in COUNTS])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit of five text filters by ``source``, in all 120 orders.

    Null texts count as empty, null sources as the part ''. Documents without labels count as neither good
    nor toxic; of repeated labels, any 1 counts. An empty table gives no rows. Other columns are ignored.
    """
    return audit_orders(failure_cells(docs, labels))
