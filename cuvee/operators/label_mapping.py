"""Proposing listing columns for the attribute labels of a shop by their values alone.

Every label and every listing column of another shop is described by how its values are spread: over whole
values, over their words, and over their shapes (letters and digits as such). A label belongs to the column
whose distributions overlap most with its own. What a label is called plays no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee.functions.text import MISSING_SPELLINGS, name_key, py_strip
from cuvee.schemas import LISTING_TEXT_COLUMNS
from cuvee.session import work_dir

#: Shops that run one template under two names; they count as one.
SAME_SHOP = {"cavusvinifera": "twil"}
#: The least overlap (of 1) at which a column is proposed, and the least part of it that words and whole values
#: must have: many columns share a shape and nothing else.
MIN_OVERLAP, MIN_CONTENT = 0.2, 0.02


def _shop(website: Column) -> Column:
    for name, other in SAME_SHOP.items():
        website = F.when(website == name, other).otherwise(website)
    return website


def _traits(text: Column) -> Column:
    """What is compared of a text: the whole of it, its words, and the shape of it, each with its weight."""
    def trait(kind: str, value: Column, weight: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.alias("trait"), weight.alias("weight"))

    # Numbers count by their whole part, so that prices need not agree to the cent.
    words = F.filter(F.split(F.regexp_replace(text, r"(?<=[0-9])\.[0-9]+", ""), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    shape = F.regexp_replace(F.regexp_replace(text, r"\p{L}+", "a"), "[0-9]", "9")
    # The outer pass, over an array of one, names the words: they would be split again for the weight of each.
    weighted = F.transform(F.array(words), lambda ws: F.transform(ws, lambda w: trait("word", w, 1.0 / F.size(ws))))
    return F.concat(F.array(trait("value", text, F.lit(1.0)), trait("shape", shape, F.lit(1.0))), F.get(weighted, 0))


def _spread(values: DataFrame, owner: list[str]) -> DataFrame:
    """(owner, kind, trait, share): how the values of each owner are spread over the traits of each kind.

    ``values`` are (owner, value, n), so that equal values are described once.
    """
    known = values.where((py_strip(F.col("value")) != "") & ~F.col("value").isin(list(MISSING_SPELLINGS)))
    texts = known.select(*owner, "n", F.replace(name_key(F.col("value")), F.lit(","), F.lit(".")).alias("text"))
    counts = texts.select(*owner, "n", F.inline(_traits(F.col("text")))).groupBy(*owner, "kind", "trait").agg(
        F.sum(F.col("n") * F.col("weight")).alias("n")).checkpoint()
    totals = counts.groupBy(*[F.col(c).alias(f"_{c}") for c in owner], F.col("kind").alias("_kind")).agg(F.sum("n").alias("total"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*owner, "kind")]
    return counts.join(totals, same).select(*owner, "kind", "trait", (F.col("n") / F.col("total")).alias("share"))


def propose_columns(labelled: DataFrame, listings: list[DataFrame], min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """(website, label, values, listing_column) for every label of ``labelled`` (website, label, value).

    ``listings`` are tables of listings with the raw listing columns, kept apart because shops write the same
    column differently on their pages and in their listings. Only listings of other shops count. The column is
    NULL if no overlap is large enough, as for labels without values.
    """
    work_dir(labelled.sparkSession)
    known = None
    for number, table in enumerate(listings):
        columns = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in LISTING_TEXT_COLUMNS if c != "website"])
        rows = table.select(_shop(F.col("website")).alias("shop"), F.lit(number).alias("table"), F.inline(columns))
        rows = rows.groupBy("shop", "table", "column", "value").agg(F.count("*").alias("n"))
        known = rows if known is None else known.union(rows)
    labelled = labelled.groupBy("website", "label", "value").agg(F.count("*").alias("n")).checkpoint()
    columns = _spread(known, ["shop", "table", "column"]).select("shop", "table", "column", "kind", "trait", F.col("share").alias("usual"))
    labels = _spread(labelled, ["website", "label"])
    overlap = labels.join(columns, ["kind", "trait"]).where(_shop(F.col("website")) != F.col("shop")).groupBy(
        "website", "label", "shop", "table", "column").agg(
        (F.sum(F.least("share", "usual")) / 3).alias("overlap"),
        (F.sum(F.when(F.col("kind") != "shape", F.least("share", "usual"))) / 3).alias("content"))
    best = overlap.where((F.col("overlap") >= min_overlap) & (F.col("content") >= MIN_CONTENT)).groupBy(F.col("website").alias("_website"), F.col("label").alias("_label")).agg(
        F.min_by("column", F.struct(-F.col("overlap"), "column")).alias("listing_column"))
    counts = labelled.groupBy("website", "label").agg(
        F.coalesce(F.sum(F.when(py_strip(F.col("value")) != "", F.col("n"))), F.lit(0)).alias("values"))
    return counts.join(best, (F.col("website") == F.col("_website")) & F.col("label").eqNullSafe(F.col("_label")), "left").select(
        "website", "label", "values", "listing_column")
