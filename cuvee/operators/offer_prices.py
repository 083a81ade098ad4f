"""Prices of shop offers over time, from repeated crawls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuvee.functions.text import SPACE_CLASS, null_if_missing
from cuvee.operators.listings import price_versions

#: A product's price at one time, whatever the order in which its crawls arrive.
INSTANT = ["website", "website_id", "crawled_at"]


def offer_price(text: Column) -> Column:
    """An offer's price text as decimal(12,2), rounded half up; NULL unless it is a plain number."""
    number = F.replace(F.regexp_replace(F.split_part(null_if_missing(text), F.lit("\u00a0"), F.lit(1)), SPACE_CLASS, ""), F.lit(","), F.lit("."))
    # Three decimals settle the rounding; more might round twice.
    plain = F.when(number.rlike(r"^[0-9]+(\.[0-9]+)?\z"), F.regexp_extract(number, r"^([0-9]+(?:\.[0-9]{1,3})?)", 1))
    return F.round(plain.try_cast("decimal(38,3)"), 2).try_cast("decimal(12,2)")


def instant_prices(crawls: DataFrame) -> DataFrame:
    """(website, website_id, crawled_at, price): the last of the crawls that a product has at one time.

    Works on a stream too. Every product and time is a group of its own, so a product crawled very often
    is no larger a group than others.
    """
    rows = crawls.select("crawl_id", "website", null_if_missing(F.col("website_id")).alias("website_id"), "crawled_at",
                         offer_price(F.col("price")).alias("price")).where("website_id is not null and price is not null")
    return rows.groupBy(*INSTANT).agg(F.max_by("price", "crawl_id").alias("price"))


def offer_versions(prices: DataFrame) -> DataFrame:
    """(website, website_id, valid_from, valid_to, price, crawls) from :func:`instant_prices`; valid_to is
    NULL for the current price."""
    return price_versions(prices.select("website", "website_id", F.col("crawled_at").alias("id"), "price")).select(
        "website", "website_id", F.col("from_id").alias("valid_from"), F.col("to_id").alias("valid_to"), "price",
        F.col("crawls").cast("long").alias("crawls"))


def price_index(prices: DataFrame) -> DataFrame:
    """(website, month, products, matched, change, price_index): each shop's chained monthly price index.

    A month's change is the geometric mean over the products priced in it and in the month before; the index
    starts at 100 and stays where no product is priced in both months. Prices of 0 are left out.
    """
    month = F.trunc("crawled_at", "month")
    monthly = prices.where("price > 0").groupBy("website", "website_id", month.alias("month")).agg(
        F.max_by("price", "crawled_at").cast("double").alias("price"))
    before = monthly.select("website", "website_id", F.add_months("month", 1).alias("month"), F.col("price").alias("before"))
    changes = monthly.join(before, ["website", "website_id", "month"], "left").groupBy("website", "month").agg(
        F.count("*").alias("products"), F.count("before").alias("matched"),
        F.exp(F.avg(F.log(F.col("price") / F.col("before")))).alias("change"))
    months = changes.groupBy("website").agg(F.explode(
        F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month"))).alias("month"))
    so_far = Window.partitionBy("website").orderBy("month")
    return months.join(changes, ["website", "month"], "left").select(
        "website", "month", F.coalesce("products", F.lit(0)).alias("products"), F.coalesce("matched", F.lit(0)).alias("matched"), "change",
        (100 * F.exp(F.sum(F.log(F.coalesce("change", F.lit(1.0)))).over(so_far))).alias("price_index"))
