"""Jobs that store their results: appends, quarantines, exports and merges.

The query functions elsewhere in ``cuvee.plans`` return DataFrames; these wrap
them with the writes a production run performs. Targets are paths (or JDBC
URLs) given by the caller.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cuvee.operators import catalog as C
from cuvee.operators import cleaning, listings, sites
from cuvee.operators.matching import merge_dictionary
from cuvee.operators.offers import current_offers
from cuvee.operators.reviews import flatten_app_reviews, train_rating_model
from cuvee.schemas import LISTING_TEXT_COLUMNS, SHOP_PAGES
from cuvee.sources import files, sinks
from cuvee.sources.tables import read_table


def crawl_to_raw(spark: SparkSession, tables: str, target: str, quarantine: str) -> None:
    """Extract all stored product pages; append valid rows (new ids, partitioned by website)
    and quarantine rows with over-long values, with the reason."""
    rows = sites.extract_products(read_table(spark, tables, "shop_pages", SHOP_PAGES))
    checked = cleaning.validate_rows(rows, LISTING_TEXT_COLUMNS).drop("page_id")
    sinks.store_checked(checked, target, quarantine)


def stub_shops_to_raw(spark: SparkSession, tables: str, target: str, quarantine: str) -> None:
    """Append the listings embedded in the stub shops' pages to the raw table, like :func:`crawl_to_raw`."""
    rows = sites.extract_embedded(read_table(spark, tables, "shop_pages", SHOP_PAGES))
    sinks.store_checked(cleaning.validate_rows(rows, LISTING_TEXT_COLUMNS).drop("page_id", "pos"), target, quarantine)


def clean_to_table(spark: SparkSession, tables: str, target: str, quarantine: str) -> None:
    """Clean the three cleanable retailers from the raw table into the cleaned table."""
    raw = read_table(spark, tables, "raw_bottles")
    grapes = read_table(spark, tables, "grape_entries")
    for checked in (cleaning.clean_millesima(raw), cleaning.clean_vinsfins(raw), cleaning.clean_idealwine(raw, grapes)):
        sinks.store_checked(checked, target, quarantine)


def publish_offers(spark: SparkSession, tables: str, target: str, quarantine: str) -> None:
    """Write the current cleaned offer of every shop, and the rows that do not fit, with the reason."""
    checked = current_offers(read_table(spark, tables, "shop_pages", SHOP_PAGES), read_table(spark, tables, "grape_entries"))
    sinks.store_checked(checked, target, quarantine, id_col=None)


def append_catalog_listings(spark: SparkSession, tables: str, target: str) -> None:
    """Append the French listing row of every stored catalog match, with new ids, to the listing table."""
    rows = C.listing_fr(read_table(spark, tables, "explore_pages"), read_table(spark, tables, "vintage_details"))
    sinks.append_rows(rows, target, partition_by=None)


def store_raw_listings(spark: SparkSession, tables: str, target: str, quarantine: str) -> None:
    """Store raw listings that fit their columns, and quarantine the others with the reason."""
    checked = cleaning.validate_rows(read_table(spark, tables, "raw_bottles"), LISTING_TEXT_COLUMNS).drop("id")
    sinks.store_checked(checked, target, quarantine)


def export_catalog(spark: SparkSession, tables: str, path: str) -> None:
    """The 14-column catalog as CSV with a header; lists as JSON text."""
    sinks.export_csv(C.flatten_catalog(read_table(spark, tables, "explore_pages")), path)


def export_app_reviews(spark: SparkSession, tables: str, path: str) -> None:
    """Flattened store reviews as CSV, one folder per app."""
    sinks.export_csv(flatten_app_reviews(read_table(spark, tables, "app_reviews")), path, partition_by="app_name")


def red_wines_to_jdbc(spark: SparkSession, tables: str, url: str, table: str, batch_size: int = 1000) -> None:
    """Append the red wine rows to a relational table, inserting by column name in batches."""
    rows = C.red_wines(read_table(spark, tables, "explore_pages"), read_table(spark, tables, "vintage_details"),
                       read_table(spark, tables, "label_images")).drop("fetch_id", "pos")
    sinks.append_jdbc(rows, url, table, batch_size)


def merge_current_listings(spark: SparkSession, raw_path: str, current_root: str) -> str:
    """Merge raw rows appended since the last merge into a new version of the current table.

    ``current_root`` holds ``v=<n>`` versions and a ``state.json`` with the version
    and the largest raw id merged so far. Returns the path of the new version.
    """
    state_file = f"{current_root}/state.json"
    state = {"version": 0, "last_id": None}
    if files.exists(spark, state_file):
        state = json.loads(files.read_text(spark, state_file))
    raw = spark.read.parquet(raw_path)
    new = raw if state["last_id"] is None else raw.filter(F.col("id") > state["last_id"])
    last_id = new.agg(F.max("id")).first()[0]
    if last_id is None:
        return os.path.join(current_root, f"v={state['version']}")
    current = None
    if state["version"]:
        current = spark.read.parquet(os.path.join(current_root, f"v={state['version']}"))
    merged = listings.merge_current(current, new)
    version = state["version"] + 1
    out = os.path.join(current_root, f"v={version}")
    merged.write.mode("overwrite").parquet(out)
    files.write_text(spark, state_file, json.dumps({"version": version, "last_id": max(last_id, state["last_id"] or last_id)}))
    return out


def new_dictionary_version(spark: SparkSession, tables: str, target: str) -> None:
    """Write the dictionary merged with freshly crawled grape pages as a new table version."""
    merged = merge_dictionary(read_table(spark, tables, "grape_entries"),
                              sites.extract_grapes(read_table(spark, tables, "shop_pages", SHOP_PAGES)))
    merged.write.mode("overwrite").parquet(target)


def append_grape_entries(spark: SparkSession, tables: str, target: str) -> None:
    """Append crawled grape entries with ordinal ids after the largest id of dictionary and target."""
    from cuvee.operators.ordinal import with_ordinal
    known = read_table(spark, tables, "grape_entries").select("id")
    if files.exists(spark, target):
        known = known.union(spark.read.parquet(target).select("id"))
    start = (known.agg(F.max("id")).first()[0] or 0) + 1
    crawled = sites.extract_grapes(read_table(spark, tables, "shop_pages", SHOP_PAGES))
    rows = with_ordinal(crawled, ["page_id", "pos"], "id", start).select(
        "id", "name", "code", "variants", F.lit(None).cast("boolean").alias("verified"))
    rows.write.mode("append").parquet(target)


def save_rating_model(spark: SparkSession, tables: str, path: str) -> None:
    """Train the review sentiment model on the stored reviews and keep it at ``path``."""
    train_rating_model(read_table(spark, tables, "app_reviews")).write().overwrite().save(path)
