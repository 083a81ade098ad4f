"""Python-compatible text rules against Python's own string methods."""

import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cuvee.functions import text

ALPHABET = string.ascii_letters + string.digits + " -_.,'%()éÉèàçÇôûü\t \n"


def _apply(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=40))
def test_title_and_strip_match_python(spark, values):
    assert _apply(spark, values, text.py_title) == [v.title() for v in values]
    assert _apply(spark, values, text.py_strip) == [v.strip() for v in values]


def test_golden_normalization(spark):
    assert _apply(spark, ["La_folle_blanche", "Carmenère."], text.normalize_term) == ["la folle blanche", "carmenere"]
    assert _apply(spark, ["Muscat à petits grains"], text.slug) == ["muscat_a_petits_grains"]
    assert _apply(spark, ["Œil-de-Perdrix ß ø"], text.ascii_fold) == ["OEil-de-Perdrix ss o"]


def test_missing_spellings_are_exact(spark):
    vals = ["", "None", "NULL", "empty", "none", " NULL", "0", None]
    assert _apply(spark, vals, text.null_if_missing) == [None, None, None, None, "none", " NULL", "0", None]
