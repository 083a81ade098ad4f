"""From raw documents to packed training sequences.

Each stage works on what its predecessor kept, written as Parquet in between: documents that the quality
rules reject go, then those in no known language, then all but one of each group of near copies; passages
that an earlier document has are cut out, and what is left is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.llm import language_id, packing, quality_rules, simhash_dedup, substring_dedup
from cuvee.llm.jobs import word_vocabulary
from cuvee.session import fresh_dir
from cuvee.sources.tables import read_table

#: A document stays if its leading language has at least this share of it.
MIN_LANGUAGE_SHARE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    trees = quality_rules.fit_quality_trees(docs, read_table(spark, folder, "labels"))
    return quality_rules.apply_quality_rules(docs, trees, carried=docs.columns).where("kept").select("row.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents mostly in one known language."""
    model = language_id.fit_languages(docs)
    found = language_id.identify_languages(docs, model, carried=docs.columns)
    return found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SHARE)).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; of rows repeated whole, one."""
    groups = simhash_dedup.near_duplicate_groups(docs, shingle=3, bits=3)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_id"]) & (F.xxhash64(docs["text"]) == kept["_hash"]),
                     "left_semi").dropDuplicates(["doc_id", "text"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that an earlier one has."""
    kept = substring_dedup.remove_repeated_passages(docs).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("text").alias("_text"))
    rest = docs.withColumn("_key", F.xxhash64(F.coalesce("text", F.lit("")))).drop("text").dropDuplicates(["doc_id", "_key"])
    joined = kept.join(rest, kept["_id"].eqNullSafe(rest["doc_id"]) & (kept["_hash"] == rest["_key"]))
    changed = {"text": F.col("_text"), "n_chars": F.char_length("_text").cast("long")}
    return joined.select(*[changed[c].alias(c) if c in changed else c for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 4096 tokens."""
    return packing.pack_pieces(packing.cut_documents(docs, word_vocabulary()), ["doc_id", "piece"])


STAGES = [
    ("quality rules", keep_good_quality),
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
