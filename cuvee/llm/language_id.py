"""Language identification by mixtures: how much of a document each known language explains."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.llm.batches import carry, hash_sample, map_batches

#: Letter trigrams are hashed into this many classes.
GRAM_CLASSES = 1 << 15
UNKNOWN = "und"

_LETTERS = np.array([chr(c).isalpha() for c in range(0x110000)])


def gram_counts(text: str | None) -> np.ndarray:
    """Occurrences per class of the letter trigrams of a whole text; other characters act as spaces."""
    code = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _LETTERS[code]
    code = np.concatenate([[0], np.where(letter, code, 0), [0]]).astype(np.uint32)
    mixed = (code[:-2] * np.uint32(0x9E3779B1) ^ code[1:-1] * np.uint32(0x85EBCA77)) + code[2:] * np.uint32(0xC2B2AE3D)
    mixed ^= mixed >> np.uint32(15)
    return np.bincount((mixed * np.uint32(0x27D4EB2F) >> np.uint32(17))[letter], minlength=GRAM_CLASSES)


@dataclass
class LanguageModel:
    """Trigram probabilities: one row per class, one column per language."""

    names: list[str]
    grams: np.ndarray

    def proportions(self, text: str | None, penalty: float = 0.5, steps: int = 60) -> np.ndarray:
        """The share of a text in each language; all zero for a text without a letter.

        Expectation-maximisation estimates the shares. A language stays in the set only if it adds
        more than ``penalty * log(trigrams)`` to the log-likelihood.
        """
        counts = gram_counts(text)
        used = np.flatnonzero(counts)
        if not len(used) or not self.names:
            return np.zeros(len(self.names))
        weight = counts[used].astype(float)
        total, p = weight.sum(), self.grams[used]
        cost = penalty * np.log(total + 1)
        single = weight @ np.log(p)
        best = [int(np.argmax(single))]
        share, reached = np.ones(1), single[best[0]]
        while len(best) < len(self.names):
            # The likelihood is concave: its slope towards a language bounds what that one can add.
            slope = (weight / (p[:, best] @ share)) @ p - total
            slope[best] = -np.inf
            new = int(np.argmax(slope))
            if slope[new] <= cost:
                break
            tried = p[:, [*best, new]]
            mix = np.append(share * 0.9, 0.1)
            for _ in range(steps):
                fresh = mix * ((weight / (tried @ mix)) @ tried) / total
                done = np.abs(fresh - mix).max() < 1e-4
                mix = fresh
                if done:
                    break
            now = weight @ np.log(tried @ mix)
            if now - reached <= cost:
                break
            best, share, reached = [*best, new], mix, now
        out = np.zeros(len(self.names))
        out[best] = share
        return out


def fit_languages(docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text",
                  rows: int = 20_000) -> LanguageModel:
    """Learn trigram probabilities per language from at most about ``rows`` labelled documents."""
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))

    def count(batch: dict) -> dict:
        sums: dict[str, np.ndarray] = {}
        for lang, text in zip(batch["lang"], batch["text"]):
            sums[lang] = sums.get(lang, 0) + gram_counts(text)
        found = {lang: np.flatnonzero(s) for lang, s in sums.items()}
        return {"lang": [k for k, v in found.items() for _ in v], "gram": [g for v in found.values() for g in v],
                "n": [n for k, v in found.items() for n in sums[k][v]]}

    counts = (map_batches(hash_sample(known, F.col("id"), rows).select("lang", "text"), count,
                          "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(counts["lang"].unique())
    table = np.full((GRAM_CLASSES, len(names)), 0.5)
    np.add.at(table, (counts["gram"].to_numpy(int), np.searchsorted(names, counts["lang"].to_numpy(str)) if names
                      else np.zeros(0, int)), counts["n"].to_numpy(float))
    return LanguageModel([str(n) for n in names], table / table.sum(0))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
                         carried: list[str] | None = None) -> DataFrame:
    """The leading language of every document and its share of the text, with all languages found.

    ``lang_pred`` is ``und`` with score 0 for null texts, texts without a letter, and when the model
    knows no language. Ties go to the first language by name. Repeated rows and null ids are handled
    like any other row; other columns are ignored. Columns named in
    ``carried`` are returned in a struct ``row``.
    """
    def judge(batch: dict) -> dict:
        out = {id_col: batch["id"], "lang_pred": [], "score": [], "languages": []}
        for text in batch["text"]:
            share = model.proportions(text)
            known = len(share) and share.max() > 0
            out["lang_pred"].append(model.names[int(share.argmax())] if known else UNKNOWN)
            out["score"].append(min(1.0, float(share.max())) if known else 0.0)
            out["languages"].append([n for n, s in zip(model.names, share) if s > 0])
        return out

    id_type = dict(docs.dtypes)[id_col].replace("bigint", "long")
    return map_batches(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *carry(carried)), judge,
                       f"{id_col} {id_type}, lang_pred string, score double, languages array<string>")
