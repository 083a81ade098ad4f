"""Page jobs: retailer crawls over stored pages, dictionary pages and link bookkeeping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.operators import cleaning, label_mapping, link_ranking, links, sites
from cuvee.schemas import LISTING_TEXT_COLUMNS, SHOP_PAGES
from cuvee.sources.tables import read_table


def _pages(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "shop_pages", SHOP_PAGES)


def checked(rows: DataFrame) -> DataFrame:
    """Extracted rows with the storage check applied (apostrophes, 400-character limit)."""
    return cleaning.validate_rows(rows, LISTING_TEXT_COLUMNS)


def accepted_rows(rows: DataFrame) -> DataFrame:
    return cleaning.accepted(checked(rows)).select(*sites.RAW_COLUMNS)


def crawl_twil(spark: SparkSession, tables: str) -> DataFrame:
    return accepted_rows(sites.extract_twil(_pages(spark, tables), ("twil",)))


def crawl_cavusvinifera(spark: SparkSession, tables: str) -> DataFrame:
    return accepted_rows(sites.extract_twil(_pages(spark, tables), ("cavusvinifera",)))


def crawl_millesima(spark: SparkSession, tables: str) -> DataFrame:
    return accepted_rows(sites.extract_millesima(_pages(spark, tables)))


def crawl_vinsfins(spark: SparkSession, tables: str) -> DataFrame:
    return accepted_rows(sites.extract_vinsfins(_pages(spark, tables)))


def crawl_idealwine(spark: SparkSession, tables: str) -> DataFrame:
    return accepted_rows(sites.extract_idealwine(_pages(spark, tables)))


def crawl_all(spark: SparkSession, tables: str) -> DataFrame:
    """Every retailer's product pages in one pass."""
    return accepted_rows(sites.extract_products(_pages(spark, tables)))


def grape_dictionary_pages(spark: SparkSession, tables: str) -> DataFrame:
    return sites.extract_grapes(_pages(spark, tables))


def grape_dictionary_carried(spark: SparkSession, tables: str) -> DataFrame:
    return sites.carry_variants(sites.extract_grapes(_pages(spark, tables)))


def merged_grape_dictionary(spark: SparkSession, tables: str) -> DataFrame:
    from cuvee.operators.matching import merge_dictionary
    return merge_dictionary(read_table(spark, tables, "grape_entries"), sites.extract_grapes(_pages(spark, tables)))


def stub_products(spark: SparkSession, tables: str) -> DataFrame:
    return sites.embedded_products(_pages(spark, tables))


def crawl_stub_shops(spark: SparkSession, tables: str) -> DataFrame:
    """Listings of the shops whose product data is embedded in listing pages."""
    return cleaning.accepted(checked(sites.extract_embedded(_pages(spark, tables)))).select("page_id", "pos", *LISTING_TEXT_COLUMNS)


def listing_product_links(spark: SparkSession, tables: str) -> DataFrame:
    return sites.product_links(_pages(spark, tables))


def listing_next_pages(spark: SparkSession, tables: str) -> DataFrame:
    return sites.next_page_links(_pages(spark, tables))


def page_attributes(spark: SparkSession, tables: str) -> DataFrame:
    return sites.attribute_pairs(_pages(spark, tables))


def latest_pages(spark: SparkSession, tables: str) -> DataFrame:
    return links.latest_page_fetch(_pages(spark, tables))


def pending_products(spark: SparkSession, tables: str) -> DataFrame:
    return links.pending_links(_pages(spark, tables))


def ranked_pending_products(spark: SparkSession, tables: str) -> DataFrame:
    """Product pages never fetched, with their rank among all linked pages."""
    return link_ranking.ranked_pending_links(_pages(spark, tables))


def reachable_listings(spark: SparkSession, tables: str) -> DataFrame:
    return links.reachable_pages(_pages(spark, tables))


def extraction_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per output website and listing column: pages, filled values and their share."""
    from cuvee.operators.listings import extraction_coverage as coverage
    return coverage(crawl_all(spark, tables))


def resolved_products(spark: SparkSession, tables: str) -> DataFrame:
    """Product links with the stored page that answers each."""
    return links.resolved_links(_pages(spark, tables))


def published_offers(spark: SparkSession, tables: str) -> DataFrame:
    """The current cleaned offer of every shop."""
    from cuvee.operators.offers import OFFER_COLUMNS, current_offers
    return cleaning.accepted(current_offers(_pages(spark, tables), read_table(spark, tables, "grape_entries"))).select(*OFFER_COLUMNS)


def proposed_label_columns(spark: SparkSession, tables: str) -> DataFrame:
    """The listing column that the values of every shop label point to."""
    pages = _pages(spark, tables)
    embedded = sites.embedded_products(pages).select("website", F.col("key").alias("label"), "value")
    labelled = sites.attribute_pairs(pages).select("website", "label", "value").union(embedded)
    return label_mapping.propose_columns(labelled, [read_table(spark, tables, "raw_bottles"), sites.extract_products(pages)])
