"""Inputs that once lost data or gave wrong values. All rows are made up for the tests."""

import datetime

import pytest
from pyspark.sql import functions as F

from cuvee.functions.text import all_digits, ascii_fold, py_float_text
from cuvee.operators.blends import delimited_component
from cuvee.operators.catalog import explode_matches
from cuvee.operators.components import connected_components
from cuvee.operators.html import repair_html
from cuvee.operators.matching import synonym_groups
from cuvee.plans import jobs


@pytest.mark.parametrize("token, pct, grape", [
    ("Merlot 80 %", 80.0, "Merlot"), ("Syrah 60%", 60.0, "Syrah"), ("Merlot 2015 80%", 2015.0, "Merlot"),
    ("Merlot (bio) (80%)", 80.0, "Merlot (Bio)"), ("40% Syrah", 40.0, "Syrah")])
def test_delimited_component_forms(spark, token, pct, grape):
    got = spark.createDataFrame([(token,)], "t string").select(delimited_component(F.col("t")).alias("c")).first().c
    assert (got.pct, got.grape) == (pct, grape)


def test_pages_keep_what_follows_a_closed_script():
    xml, _ = repair_html('<p>a</p><script src="a.js"/><noscript><img src="b.png"></noscript><a href="x\ny">c</a>')
    assert "<p>a</p>" in xml and 'src="b.png"' in xml and "x&#10;y" in xml and ">c<" in xml


def test_long_synonym_chain_is_one_group(spark):
    rows = [(i, f"t{i}", f"t{i + 1}") for i in range(1, 301)] + [(999, "alone", None)]
    got = synonym_groups(spark.createDataFrame(rows, "id long, name string, variants string")).collect()
    assert {(r.group_id, r.group_size) for r in got if r.id != 999} == {(1, 300)} and len(got) == 301


def test_components_match_union_find(spark):
    pairs = [(a * 7919 % 97, a * 104729 % 89) for a in range(60)]
    root = {x: x for p in pairs for x in p}
    for _ in root:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    got = connected_components(spark.createDataFrame([*pairs, (None, 3)], "a long, b long"), "a", "b").collect()
    linked = {x for a, b in pairs if a != b for x in (a, b)}
    assert {r.node: r.root for r in got} == {x: root[x] for x in linked} and len(got) == len(linked)


def test_current_listings_state_on_a_uri(spark, tmp_path, data_dir):
    raw = f"{data_dir}/sf0.001/raw_bottles.parquet"
    first = jobs.merge_current_listings(spark, raw, f"file://{tmp_path}/current")
    again = jobs.merge_current_listings(spark, raw, f"file://{tmp_path}/current")
    assert first == again and spark.read.parquet(first).count() > 0


def test_text_values(spark):
    row = spark.createDataFrame([("2015\n", "été", 12345678.0)], "v string, a string, p double").select(
        all_digits(F.col("v")), ascii_fold(F.col("a")), py_float_text(F.col("p"))).first()
    assert tuple(row) == (False, "ete", "12345678.0")


def test_only_whole_valid_bodies_have_matches(spark):
    good = '{"explore_vintage": {"matches": [{"vintage": {"id": 7}}]}}'
    rows = [(i, 1, "u", b, datetime.datetime(2026, 1, 1)) for i, b in enumerate([good, good + " rest", good[:-3], "null"])]
    pages = spark.createDataFrame(rows, "fetch_id long, page int, url string, body string, fetched_at timestamp")
    assert [(r.fetch_id, r.m.vintage.id) for r in explode_matches(pages).collect()] == [(0, 7)]
