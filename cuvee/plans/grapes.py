"""Grape dictionary and matching jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuvee.operators import blend_proposals, blends, matching
from cuvee.operators.cleaning import filter_website
from cuvee.sources.tables import read_table


def lookup_candidates(spark: SparkSession, tables: str) -> DataFrame:
    return matching.dictionary_candidates(read_table(spark, tables, "grape_entries"))


def matched_terms(spark: SparkSession, tables: str) -> DataFrame:
    return matching.match_terms(read_table(spark, tables, "raw_bottles"), read_table(spark, tables, "grape_entries"))


def resolved_idealwine_components(spark: SparkSession, tables: str) -> DataFrame:
    raw = filter_website(read_table(spark, tables, "raw_bottles"), "idealwine")
    return matching.resolve_blend(raw, read_table(spark, tables, "grape_entries"))


def spelling_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    return matching.vocabulary(read_table(spark, tables, "raw_bottles"))


def poorly_matched_terms(spark: SparkSession, tables: str, min_score: int = 80) -> DataFrame:
    return matching.unmatched_terms(read_table(spark, tables, "raw_bottles"),
                                    read_table(spark, tables, "grape_entries"), min_score)


def frequent_grape_terms(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    return matching.approx_top_terms(read_table(spark, tables, "raw_bottles"), k)


def grape_share_by_retailer(spark: SparkSession, tables: str) -> DataFrame:
    return matching.grape_share(read_table(spark, tables, "raw_bottles"))


def synonym_groups(spark: SparkSession, tables: str) -> DataFrame:
    return matching.synonym_groups(read_table(spark, tables, "grape_entries"))


def grapes_of_listings(spark: SparkSession, tables: str, min_score: int = 80) -> DataFrame:
    return matching.listing_grapes(read_table(spark, tables, "raw_bottles"), read_table(spark, tables, "grape_entries"), min_score)


def doubtful_blends(spark: SparkSession, tables: str) -> DataFrame:
    return blends.blend_share_check(read_table(spark, tables, "raw_bottles"))


def proposed_components(spark: SparkSession, tables: str) -> DataFrame:
    return blend_proposals.propose_components(read_table(spark, tables, "raw_bottles"), read_table(spark, tables, "grape_entries"))
