"""Ranks of linked pages: how strongly a table of links leads to each of them (Brin and Page, 1998)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.operators.links import link_summary
from cuvee.operators.sites import next_page_links, product_links
from cuvee.session import work_dir

#: Share of a page's rank that its links pass on.
PASSED_ON = 0.85


def page_links(pages: DataFrame, links: DataFrame) -> DataFrame:
    """(src, dst): from each stored listing page's URL to its product links and its next page."""
    products = links.join(pages.select("page_id", "url"), "page_id").select(F.col("url").alias("src"), F.col("link").alias("dst"))
    following = next_page_links(pages).select(F.col("url").alias("src"), F.col("next_url").alias("dst"))
    return products.union(following)


def rank_pages(links: DataFrame, precision: float = 1e-7) -> DataFrame:
    """(url, rank, linked_from) of every page in ``links`` (src, dst); the ranks add up to 1.

    Repeated links, links of a page to itself and links with a NULL end don't count. Pages without links of
    their own pass their rank on to all pages alike. That share is equal for every page, so it is left to the
    final scaling, and only pages that have links take part in the rounds. A round is an aggregation and a
    join by page; rounds end when no rank changes by more than ``precision`` of itself.
    """
    work_dir(links.sparkSession)
    edges = links.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    degrees = edges.groupBy("src").agg((PASSED_ON / F.count("*")).alias("share"))
    edges = edges.join(degrees, "src").checkpoint()
    between = edges.join(edges.select(F.col("src").alias("dst")).distinct(), "dst").checkpoint()
    weights = edges.select(F.col("src").alias("url")).distinct().select("url", F.lit(1.0).alias("weight"), F.lit(1.0).alias("before")).checkpoint()

    def received(over: DataFrame) -> DataFrame:
        return over.join(weights, F.col("src") == F.col("url")).groupBy(F.col("dst").alias("_url")).agg(
            F.sum(F.col("share") * F.col("weight")).alias("got"), F.count("*").alias("linked_from"))

    change = 1.0
    while change > precision:
        weights = weights.join(received(between), F.col("url") == F.col("_url"), "left").select(
            "url", (1 + F.coalesce("got", F.lit(0.0))).alias("weight"), F.col("weight").alias("before")).checkpoint()
        change = weights.agg(F.max(F.col("weight") / F.col("before") - 1)).first()[0] or 0.0
    pages = edges.select("src").union(edges.select("dst")).distinct().withColumnRenamed("src", "url").join(
        received(edges), F.col("url") == F.col("_url"), "left").select(
        "url", (1 + F.coalesce("got", F.lit(0.0))).alias("weight"), F.coalesce("linked_from", F.lit(0)).alias("linked_from")).checkpoint()
    total = pages.agg(F.sum("weight")).first()[0] or 1.0
    return pages.select("url", (F.col("weight") / total).alias("rank"), "linked_from")


def ranked_pending_links(pages: DataFrame) -> DataFrame:
    """(link, website, linked_from, rank): product links that no stored page answers, with their ranks."""
    work_dir(pages.sparkSession)
    links = product_links(pages).checkpoint()
    ranks = rank_pages(page_links(pages, links))
    pending = link_summary(pages, links).where(~F.col("fetched"))
    return pending.join(ranks, F.col("link") == F.col("url")).select("link", "website", ranks["linked_from"], "rank")
