"""Origins that contradict each other: regions by appellation, and countries by region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee.functions.text import MISSING_SPELLINGS, name_key, py_strip

#: What is checked, and by what.
CHECKS = {"region": "appellation", "country": "region"}


def _filled(name: str) -> Column:
    """A text as written, or NULL where it is missing or blank."""
    value = F.col(name)
    return F.when((py_strip(value) != "") & ~value.isin(list(MISSING_SPELLINGS)), value)


def contradictory_origins(listings: DataFrame, min_support: int = 3, min_share: float = 0.75) -> DataFrame:
    """(id, website, column, basis, value, proposed, support, agreeing): listings that contradict most others.

    An appellation settles its region, and a region its country, once ``min_support`` listings state both and at
    least ``min_share`` of them agree; this is learned from the listings themselves. ``proposed`` is the usual
    spelling of the settled value. Listings that state only one of the two are never reported. Statements are
    counted before they are compared, so a very common region is no single task.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), _filled(by).alias("basis"), _filled(c).alias("value")) for c, by in CHECKS.items()])
    stated = listings.select("id", "website", F.inline(pairs)).where("basis is not null and value is not null").select(
        "*", name_key(F.col("basis")).alias("basis_key"), name_key(F.col("value")).alias("value_key"))
    spellings = stated.groupBy("column", "basis_key", "value_key", "value").count()
    values = spellings.groupBy("column", "basis_key", "value_key").agg(
        F.sum("count").alias("n"), F.min_by("value", F.struct(-F.col("count"), F.col("value"))).alias("spelling"))
    settled = values.groupBy("column", "basis_key").agg(
        F.sum("n").alias("support"), F.max(F.struct("n", "value_key", "spelling")).alias("top")).where(
        (F.col("support") >= min_support) & (F.col("top.n") >= min_share * F.col("support")))
    return stated.join(settled, ["column", "basis_key"]).where(F.col("value_key") != F.col("top.value_key")).select(
        "id", "website", "column", "basis", "value", F.col("top.spelling").alias("proposed"), "support", F.col("top.n").alias("agreeing"))
