"""The operators applied to a folder of tables, one function of ``(spark, tables_folder)`` per job."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.llm import (bpe, embedding_dedup, filter_audit, language_id, license_scan, main_text, nearest_vectors, packing,
                       quality_classifier, quality_rules, simhash_dedup, substring_dedup, token_alignment)
from cuvee.llm.batches import text_remainder
from cuvee.sources.tables import read_table


def word_vocabulary() -> str:
    """Path of the word BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, fixed limits and the trees' verdict for every document."""
    docs = read_table(spark, folder, "documents")
    trees = quality_rules.fit_quality_trees(docs, read_table(spark, folder, "labels"))
    return quality_rules.apply_quality_rules(docs, trees)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; a fifth of the labels is held out for measuring it."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = quality_classifier.fit_quality_model(docs, labels.where(text_remainder("doc_id", 5) != 0))
    return quality_classifier.score_quality(docs, model).select(
        "doc_id", (text_remainder("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The leading language of every document; a quarter of the labels is held out."""
    docs = read_table(spark, folder, "documents")
    model = language_id.fit_languages(docs.where(text_remainder("doc_id", 4) != 2))
    return language_id.identify_languages(docs, model).withColumn("held_out", text_remainder("doc_id", 4) == 2).select(
        "doc_id", "held_out", "lang_pred", "score", "languages")


def _token_digests(coder: bpe.WordBpe, ids: list[int]) -> dict:
    text = " ".join(map(str, ids))
    return {"n_tokens": len(ids), "ids_sha256": hashlib.sha256(text.encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(coder.decode(ids).encode("utf-8", "surrogatepass")).hexdigest()}


def token_digests(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text they decode to."""
    return bpe.encode_texts(read_table(spark, folder, "documents"), vocabulary or word_vocabulary(), derive=_token_digests,
                            columns="n_tokens long, ids_sha256 string, decoded_sha256 string")


def packed_sequences(spark: SparkSession, folder: str, vocabulary: str | None = None, capacity: int = 4096) -> DataFrame:
    """All documents cut into pieces and packed into sequences of at most ``capacity`` tokens."""
    pieces = packing.cut_documents(read_table(spark, folder, "documents"), vocabulary or word_vocabulary(), capacity)
    return packing.pack_pieces(pieces, ["doc_id", "piece"], capacity)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_dedup.near_duplicate_groups(read_table(spark, folder, "documents"))


def passage_removals(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats an earlier one, with a digest of what is kept."""
    kept = substring_dedup.remove_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every stored web page, with its length in characters."""
    return main_text.extract_main_text(read_table(spark, folder, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links and link groups of every embedding; one vector of each group is marked as kept."""
    return embedding_dedup.link_embeddings(read_table(spark, folder, "embeddings")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def license_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice or text found in the documents."""
    return license_scan.scan_licenses(read_table(spark, folder, "documents"))


def filter_audit_steps(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from every source, in each of their 120 orders."""
    return filter_audit.audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def token_overlaps(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document, and how common their shared pairs are."""
    files = vocabularies or os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokens(read_table(spark, folder, "documents"), os.path.join(files, "byte_bpe_50k.json"),
                                        os.path.join(files, "piece_bpe_32k.model"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every embedding whose id is divisible by 100."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
