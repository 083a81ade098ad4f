"""Quality classifier: a generalised additive model over whole-text statistics."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.llm.additive import AdditiveModel, fit_additive
from cuvee.llm.batches import map_batches
from cuvee.llm.quality_rules import labelled_statistics
from cuvee.llm.statistics import describe


def fit_quality_model(docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id",
                      text_col: str = "text", rows: int = 20_000) -> AdditiveModel | None:
    """Fit the model on at most about ``rows`` labelled documents; None if one class is missing."""
    x, y = labelled_statistics(docs, labels, label, id_col, text_col, rows)
    return fit_additive(x, y) if len(set(y)) == 2 else None


def score_quality(docs: DataFrame, model: AdditiveModel | None, id_col: str = "doc_id", text_col: str = "text",
                  threshold: float = 0.3) -> DataFrame:
    """``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on) per document.

    Null texts count as empty. Without a model every score is 0.5. Repeated rows and null ids are
    scored like any other row; columns other than id and text are never read.
    """
    def judge(batch: dict) -> dict:
        score = (model.score(np.array([describe(t)[1] for t in batch["text"]])) if model
                 else np.full(len(batch["text"]), 0.5))
        return {id_col: batch["id"], "score": score, "predicted": (score >= threshold).astype(np.int32)}

    id_type = dict(docs.dtypes)[id_col].replace("bigint", "long")
    return map_batches(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), judge,
                       f"{id_col} {id_type}, score double, predicted int")
