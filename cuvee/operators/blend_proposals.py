"""Grapes and shares of blends that name them one after the other, without separators.

``70% Merlot 30% Syrah`` has no separator to split on, so dictionary terms are laid over its words: of all ways
to lay them, the one that covers the most letters. The best way for the end of a text is part of the best way
for the whole of it, so a single pass from the last word to the first finds it (Viterbi, 1967). Everything is
computed with SQL functions, once per distinct text, and terms are found by a join, so that neither a large
dictionary nor many listings meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuvee.functions.text import normalize_term, null_if_missing
from cuvee.operators.blends import delimited_tokens_array
from cuvee.operators.matching import dictionary_candidates

_NUMBER = r"([0-9]+(?:[.,][0-9]+)?)"
#: A percentage, or a range of two.
SHARE = rf"{_NUMBER}(?:\s*(?:-|à)\s*{_NUMBER})?\s*%"


def unsplit_texts(listings: DataFrame) -> DataFrame:
    """(id, part, text): blends that the parsers leave whole, in text order.

    These are idealwine blends without any percentage, and parts of other shops' blends that still hold
    several percentages after splitting.
    """
    grape = null_if_missing(F.col("grape"))
    whole = F.when(~grape.rlike("[%ù]"), F.array(grape))
    parts = F.filter(delimited_tokens_array(grape), lambda t: F.length(t) - F.length(F.replace(t, F.lit("%"), F.lit(""))) > 1)
    return listings.select("id", F.posexplode(F.when(F.col("website") == "idealwine", whole).otherwise(parts)).alias("part", "text"))


def term_words(text: Column) -> Column:
    """The words of a text in the form in which dictionary terms are compared."""
    return F.filter(F.split(normalize_term(text), r"[^\p{L}\p{N}]+", -1), lambda w: w != "")


def _stretches(texts: DataFrame) -> DataFrame:
    """One row per stretch of words between percentages, with the share that the blend's style gives it.

    Where words come before the first percentage, shares follow their grapes; otherwise they go before them.
    """
    first, second = (F.regexp_extract_all("text", F.lit(SHARE), F.lit(group)) for group in (1, 2))

    def number(digits: Column) -> Column:
        return F.replace(digits, F.lit(","), F.lit(".")).try_cast("double")

    shares = F.zip_with(first, second, lambda a, b: (number(a) + F.coalesce(number(b), number(a))) / 2)
    pieces = texts.select("text", shares.alias("shares"), F.transform(F.split("text", SHARE, -1), term_words).alias("pieces"))
    shares_first = F.size(F.col("pieces")[0]) == 0
    return pieces.select("text", "shares", shares_first.alias("shares_first"), F.posexplode("pieces").alias("at", "words")).select(
        "text", "at", "words", "shares_first",
        F.get("shares", F.when(F.col("shares_first"), F.col("at") - 1).otherwise(F.col("at"))).alias("pct")).where(F.size("words") > 0)


def _lay_terms(words: Column, places: Column) -> Column:
    """The best way to lay the terms at ``places`` over ``words``: most letters, then fewest terms, then the
    earliest start, then the longest term."""
    nothing = F.struct(F.lit(0).alias("letters"), F.lit(0).alias("fewer"), F.lit(0).alias("starts"), F.lit(0).alias("length"),
                       F.filter(places, lambda p: F.lit(False)).alias("laid"))

    def extend(best: Column, start: Column) -> Column:
        """Put the best way from ``start`` on before those from later words on."""
        def take(place: Column) -> Column:
            rest = F.get(best, place["length"] - 1)
            return F.struct((rest["letters"] + place["letters"]).alias("letters"), (rest["fewer"] - 1).alias("fewer"),
                            F.lit(1).alias("starts"), place["length"].alias("length"),
                            F.concat(F.array(place), rest["laid"]).alias("laid"))

        skipped = F.struct(best[0]["letters"].alias("letters"), best[0]["fewer"].alias("fewer"), F.lit(0).alias("starts"),
                           F.lit(0).alias("length"), best[0]["laid"].alias("laid"))
        ways = F.transform(F.filter(places, lambda p: p["start"] == start), take)
        return F.concat(F.array(F.array_max(F.concat(F.array(skipped), ways))), best)

    return F.aggregate(F.reverse(F.sequence(F.lit(0), F.size(words) - 1)), F.array(nothing), extend, lambda best: best[0]["laid"])


def propose_components(listings: DataFrame, grapes: DataFrame) -> DataFrame:
    """(id, pos, pct, grape_id, grape): the verified grapes that unsplit blends name, in text order.

    A share belongs to the grape next to it unless another share or an unknown word lies between; other grapes
    have none. Words that no term covers are skipped, so a blend of unknown words gives no rows.
    """
    terms = dictionary_candidates(grapes).select("entry_id", "name", term_words(F.col("term")).alias("words")).where(
        F.size("words") > 0).groupBy("words").agg(F.min("entry_id").alias("grape_id"), F.min_by("name", "entry_id").alias("grape"))
    longest = terms.agg(F.coalesce(F.max(F.size("words")), F.lit(1))).first()[0]
    texts = unsplit_texts(listings)
    stretches = _stretches(texts.select("text").distinct())
    lengths = F.sequence(F.lit(1), F.least(F.lit(longest), F.size("words") - F.col("start")))
    runs = stretches.select("text", "at", "words", F.explode(F.sequence(F.lit(0), F.size("words") - 1)).alias("start")).select(
        "text", "at", "start", F.explode(lengths).alias("length"), "words").select(
        "text", "at", "start", "length", F.slice("words", F.col("start") + 1, F.col("length")).alias("words"))
    places = runs.join(terms, "words").groupBy("text", "at").agg(F.collect_list(F.struct(
        "start", "length", F.length(F.array_join("words", "")).alias("letters"), "grape_id", "grape")).alias("places"))
    laid = stretches.join(places, ["text", "at"]).select(
        "text", "at", "shares_first", "pct", F.size("words").alias("size"), F.explode(_lay_terms(F.col("words"), F.col("places"))).alias("term"))
    beside = F.when(F.col("shares_first"), F.col("term.start") == 0).otherwise(F.col("term.start") + F.col("term.length") == F.col("size"))
    found = laid.select("text", "at", "term.*", F.when(beside, F.col("pct")).alias("pct"))
    place = F.row_number().over(Window.partitionBy("id").orderBy("part", "at", "start")) - 1
    return texts.join(found, "text").select("id", place.cast("int").alias("pos"), "pct", "grape_id", "grape")
