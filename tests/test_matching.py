"""Dictionary matching: bit-parallel LCS against a plain dynamic program, and golden matches."""

import random
from pyspark.sql import functions as F
from cuvee.operators import matching


def test_each_spelling_is_scored_once(spark):
    """A filter on the score must not move the scoring before equal spellings are put together."""
    words = spark.createDataFrame([("merlott",)] * 50 + [("syrahh",)] * 50, "norm string")
    scored = matching.score_terms(words, matching.dictionary_candidates(_dictionary(spark))).where("score >= 80")
    assert [tuple(r) for r in scored.collect()] == [("merlott", "merlot", 92)]
    # The plan lists a step before those that feed it.
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.rindex("Arrow") < plan.index("Aggregate")


def _dictionary(spark):
    rows = [(1, "Merlot", None, None, True), (2, "Cabernet Franc", None, "", True), (3, "Chenin Blanc", None, None, True),
            (4, "Gewurztraminer", None, None, True), (5, "Poulsard", None, None, True), (6, "Prensal", None, None, True),
            (7, "Macabeu", None, "macabeo", True), (8, "Merlott", None, None, False), (9, "Pressac", None, None, None)]
    return spark.createDataFrame(rows, "id long, name string, code string, variants string, verified boolean")


def test_golden_matches(spark):
    words = ["Merlott", "De Merlot", "cab fr", "Chenin Blan", "Gewurztra", "Poulsar", "Macabeo", "Pressac", "qqq", ""]
    df = spark.createDataFrame([(w,) for w in words], "grape string")
    got = {r.grape: (r.match, r.score) for r in matching.fuzzy_match(df, "grape", _dictionary(spark)).collect()}
    assert got["Merlott"] == ("merlot", 92)
    assert got["De Merlot"] == ("merlot", 80)
    assert got["cab fr"] == ("cabernet franc", 60)
    assert got["Chenin Blan"] == ("chenin blanc", 96)
    assert got["Gewurztra"] == ("gewurztraminer", 78)
    assert got["Poulsar"] == ("poulsard", 93)
    assert got["Macabeo"] == ("macabeu", 100)
    assert got["Pressac"] == ("prensal", 71)
    assert got["qqq"] == (None, 0)
    assert got[""] == (None, 0)


def test_large_dictionaries_stay_in_tasks(spark, monkeypatch):
    words = ["Merlott", "De Merlot", "cab fr", "Macabeo", "Pressac", "qqq", "", "e"]
    df = spark.createDataFrame([(w,) for w in words], "grape string")
    expected = sorted(map(tuple, matching.fuzzy_match(df, "grape", _dictionary(spark)).collect()))

    def refuse(*_):
        raise AssertionError("a large dictionary must not be broadcast")

    monkeypatch.setattr(matching, "MAX_BROADCAST_TERMS", 1)
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", refuse)
    assert sorted(map(tuple, matching.fuzzy_match(df, "grape", _dictionary(spark)).collect())) == expected


def test_ties_go_to_the_earliest_entry(spark):
    d = spark.createDataFrame([(1, "ab", None, None, True), (2, "ba", None, None, True)],
                              "id long, name string, code string, variants string, verified boolean")
    df = spark.createDataFrame([("a",)], "grape string")
    assert matching.fuzzy_match(df, "grape", d).first().match == "ab"


def test_repeated_names_merge_candidates(spark):
    d = spark.createDataFrame([(3, "Syrah", None, "shiraz", True), (5, "syrah", None, "a,b", True)],
                              "id long, name string, code string, variants string, verified boolean")
    rows = [tuple(r) for r in matching.dictionary_candidates(d).orderBy("pos").collect()]
    assert rows == [(3, 0, "syrah", "name", "syrah"), (3, 1, "syrah", "variant", "a"), (3, 2, "syrah", "variant", "b")]


def test_synonym_groups_follow_chains(spark):
    d = spark.createDataFrame([(1, "A", None, "x", True), (2, "B", None, "x, y", None), (3, "C", None, "y", False),
                               (4, "D", None, None, True)],
                              "id long, name string, code string, variants string, verified boolean")
    got = {r.id: (r.group_id, r.group_size) for r in matching.synonym_groups(d).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1)}


def test_empty_dictionary_matches_nothing(spark):
    d = spark.createDataFrame([], "id long, name string, code string, variants string, verified boolean")
    df = spark.createDataFrame([("merlot",)], "grape string")
    r = matching.fuzzy_match(df, "grape", d).select("match", F.col("score")).first()
    assert (r.match, r.score) == (None, 0)


def test_crawled_entries_merge_into_the_dictionary(spark):
    known = spark.createDataFrame([(4, "Syrah", "old", "shiraz", True), (7, "Gamay", "gamay", "petit gamay", False)],
                                  "id long, name string, code string, variants string, verified boolean")
    crawled = spark.createDataFrame(
        [(1, 2, " SYRAH", "first", "a"), (2, 0, "Syrah", "syrah", None), (2, 3, "Trousseau", "trousseau", "bastardo"), (1, 9, "Béclan", "beclan", None)],
        "page_id long, pos int, name string, code string, variants string")
    assert sorted(tuple(r) for r in matching.merge_dictionary(known, crawled).collect()) == [
        (4, "Syrah", "syrah", "shiraz", True), (7, "Gamay", "gamay", "petit gamay", False),
        (8, "Béclan", "beclan", None, None), (9, "Trousseau", "trousseau", "bastardo", None)]
