"""Cross-retailer listing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuvee.operators import catalog as C
from cuvee.operators import listings as L
from cuvee.operators.offer_prices import instant_prices, price_index
from cuvee.operators.origins import contradictory_origins
from cuvee.sources.tables import read_table


def _raw(spark, tables):
    return read_table(spark, tables, "raw_bottles")


def _typed(spark, tables):
    return L.typed_view(_raw(spark, tables), read_table(spark, tables, "grape_entries"))


def typed_listings(spark: SparkSession, tables: str) -> DataFrame:
    return _typed(spark, tables)


def deduplicated_listings(spark: SparkSession, tables: str) -> DataFrame:
    return L.dedup_raw(_raw(spark, tables))


def all_listing_sources(spark: SparkSession, tables: str) -> DataFrame:
    french = C.listing_fr(read_table(spark, tables, "explore_pages"), read_table(spark, tables, "vintage_details"))
    return L.union_sources(_raw(spark, tables), french)


def current_listings(spark: SparkSession, tables: str) -> DataFrame:
    return L.current_from_raw(_raw(spark, tables))


def price_history(spark: SparkSession, tables: str) -> DataFrame:
    return L.price_history_split(_raw(spark, tables))


def cross_retailer_prices(spark: SparkSession, tables: str) -> DataFrame:
    return L.cross_retailer_prices(_typed(spark, tables))


def price_per_liter(spark: SparkSession, tables: str) -> DataFrame:
    return L.price_per_liter(_typed(spark, tables))


def quality_profile(spark: SparkSession, tables: str) -> DataFrame:
    return L.quality_profile(_raw(spark, tables))


def approx_distinct_products(spark: SparkSession, tables: str) -> DataFrame:
    return L.approx_distinct_products(_raw(spark, tables))


def approx_price_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    return L.approx_price_percentiles(_typed(spark, tables))


def retailer_catalog_match(spark: SparkSession, tables: str) -> DataFrame:
    return L.retailer_catalog_match(_typed(spark, tables), C.flatten_catalog(read_table(spark, tables, "explore_pages")))


def near_duplicate_names(spark: SparkSession, tables: str) -> DataFrame:
    return L.near_duplicates(_raw(spark, tables))


def same_wines(spark: SparkSession, tables: str) -> DataFrame:
    return L.same_wines(_raw(spark, tables))


def completed_countries(spark: SparkSession, tables: str) -> DataFrame:
    return L.complete_countries(_typed(spark, tables))


def doubtful_origins(spark: SparkSession, tables: str) -> DataFrame:
    """Listings whose region or country contradicts most others of their appellation or region."""
    appellations = _raw(spark, tables).select("id", "appellation")
    return contradictory_origins(_typed(spark, tables).join(appellations, "id"))


def shop_price_index(spark: SparkSession, tables: str) -> DataFrame:
    """How the prices of each shop move from month to month."""
    return price_index(instant_prices(read_table(spark, tables, "offer_crawls")))


# Raw listings collapsed over exact copies of their 20 text columns (DuckDB; NULLs group together).
DEDUPLICATED_LISTINGS_SQL = (
    "SELECT min(id) AS id, " + ", ".join(L.LISTING_TEXT_COLUMNS) + ", count(*) AS copies FROM raw_bottles "
    "GROUP BY " + ", ".join(L.LISTING_TEXT_COLUMNS)
)
