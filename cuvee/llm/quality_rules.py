"""Quality rules: fixed limits on repetition and length, then boosted trees over text statistics."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.llm.batches import carry, hash_sample, map_batches
from cuvee.llm.boosting import FlatTrees, fit_trees
from cuvee.llm.statistics import FEATURES, describe


def labelled_statistics(docs: DataFrame, labels: DataFrame, label: str, id_col: str, text_col: str,
                        rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Statistics and 0/1 labels of at most about ``rows`` labelled documents, for fitting a model."""
    known = labels.where(F.col(label).isin(0, 1) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("_id"), F.col(label).cast("int").alias("_label"))
    sample = F.broadcast(hash_sample(known, F.col("_id"), rows))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(sample, "_id")
    found = map_batches(texts.select("_text", "_label"), lambda b: {
        "features": [describe(t)[1] for t in b["_text"]], "label": b["_label"]}, "features array<double>, label int")
    got = found.toPandas()
    return (np.stack(got["features"].to_numpy()) if len(got) else np.zeros((0, len(FEATURES))),
            got["label"].to_numpy())


def fit_quality_trees(docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id",
                      text_col: str = "text", rows: int = 20_000) -> FlatTrees | None:
    """Trees that tell good from poor documents, fitted on at most about ``rows`` labelled ones.

    More symbols, capitals, repeated words or repeated lines never raise a score. Returns None when
    the labels do not hold both classes.
    """
    x, y = labelled_statistics(docs, labels, label, id_col, text_col, rows)
    return fit_trees(x, y, list(FEATURES.values())) if len(set(y)) == 2 else None


def apply_quality_rules(docs: DataFrame, trees: FlatTrees | None, id_col: str = "doc_id", text_col: str = "text",
                        min_words: int = 10, max_repeat_percent: int = 20, min_score: float = 0.5,
                        carried: list[str] | None = None) -> DataFrame:
    """One row per document with its counts, whether a fixed limit failed, and whether it is kept.

    A document fails the fixed limits with fewer than ``min_words`` words or more than
    ``max_repeat_percent`` percent repeated words; others are kept if the trees score them at least
    ``min_score`` (all of them when ``trees`` is None). Null and empty texts have no words and fail.
    Repeated rows and null ids are scored like any other row; other columns are ignored. Columns named in
    ``carried`` are returned in a struct ``row``.
    """
    def judge(batch: dict) -> dict:
        described = [describe(t) for t in batch["text"]]
        out = {k: [c[k] for c, _ in described] for k in described[0][0]}
        out["base_failed"] = [n < min_words or 100 * r > max_repeat_percent * n
                              for n, r in zip(out["n_words"], out["n_repeat_words"])]
        out["score"] = trees.score(np.array([f for _, f in described])) if trees else [1.0] * len(described)
        out["kept"] = [not failed and bool(s >= min_score) for failed, s in zip(out["base_failed"], out["score"])]
        return out | {id_col: batch["id"]}

    id_type = dict(docs.dtypes)[id_col].replace("bigint", "long")
    return map_batches(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *carry(carried)), judge,
        f"{id_col} {id_type}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, score double, kept boolean")
