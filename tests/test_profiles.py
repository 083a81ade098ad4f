"""Payload profiles, contradictory origins and link ranks on small tables that are made up for the tests."""

import random
from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from cuvee.operators.link_ranking import rank_pages
from cuvee.operators.origins import contradictory_origins
from cuvee.operators.payload_profile import profile_payloads, value_types


def test_value_types():
    assert value_types('{"a": [1, {"b": null}, "x", 2.50, true], "c.d": {}, "e": []}') == Counter({
        ("$", "object"): 1, ("$.a", "array"): 1, ("$.a[]", "number"): 2, ("$.a[]", "object"): 1, ("$.a[].b", "null"): 1,
        ("$.a[]", "string"): 1, ("$.a[]", "boolean"): 1, ("$.c.d", "object"): 1, ("$.e", "array"): 1})
    assert value_types("null") == {("$", "null"): 1} and value_types('"x"') == {("$", "string"): 1}
    assert value_types("9" * 6000) == {("$", "number"): 1}
    for body in (None, "", "{", "{} x", "[1] [2]", "NaN", "[Infinity]", "[" * 100000, "{'a': 1}"):
        assert value_types(body) == {("$", "invalid"): 1}


def test_profile(spark):
    days = [datetime(2026, 1, d) for d in range(1, 5)]
    bodies = ['{"a": 1}', '{"a": [2, 3]}', '{"a": [4]}', None]
    table = spark.createDataFrame(list(zip(bodies, days)), "body string, fetched_at timestamp").repartition(3)
    got = {(r.source, r.path, r.type): tuple(r)[3:] for r in profile_payloads({"x": table, "y": table.limit(0)}).collect()}
    assert got == {("x", "$", "object"): (3, 3, days[0], days[2]), ("x", "$", "invalid"): (1, 1, days[3], days[3]),
                   ("x", "$.a", "number"): (1, 1, days[0], days[0]), ("x", "$.a", "array"): (2, 2, days[1], days[2]),
                   ("x", "$.a[]", "number"): (3, 2, days[1], days[2])}


def test_contradictory_origins(spark):
    rows = [("A", "Jura", "France")] * 2 + [("a ", "JURA", "france"), ("À", "Loire", "France"), ("A", None, "Chili"), ("A", "None", "x"),
            ("B", "Rioja", "Espagne"), ("B", "Rioja", "Espagne"), ("B", "Jura", None), (None, "jura", "Italie"), ("C", "Loire", "Chili")]
    table = spark.createDataFrame([(i, "s", *r) for i, r in enumerate(rows)], "id long, website string, appellation string, region string, country string")
    got = sorted(tuple(r) for r in contradictory_origins(table).collect())
    # Four listings state the country of the Jura, and three of them agree; two of three are not enough for B.
    assert got == [(3, "s", "region", "À", "Loire", "Jura", 4, 3), (9, "s", "country", "jura", "Italie", "France", 4, 3)]
    assert contradictory_origins(table.limit(0)).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_ranks_solve_the_equations(spark, seed):
    rng, names = random.Random(seed), [f"p{i}" for i in range(30)]
    links = [(rng.choice(names[:12]), rng.choice(names)) for _ in range(70)] + [("p0", "p1"), ("p1", "p0"), ("p2", "p2"), ("p3", None)]
    got = {r.url: r for r in rank_pages(spark.createDataFrame(links, "src string, dst string")).collect()}
    edges = {(a, b) for a, b in links if b and a != b}
    nodes = sorted({n for e in edges for n in e})
    passed = np.zeros((len(nodes), len(nodes)))
    for i, a in enumerate(nodes):
        out = [b for s, b in edges if s == a]
        passed[:, i] = [(b in out) / len(out) if out else 1 / len(nodes) for b in nodes]
    expected = np.linalg.solve(np.eye(len(nodes)) - 0.85 * passed, np.full(len(nodes), 0.15 / len(nodes)))
    assert set(got) == set(nodes)
    assert np.allclose([got[n].rank for n in nodes], expected, rtol=1e-5, atol=0)
    assert [got[n].linked_from for n in nodes] == [sum(b == n for _, b in edges) for n in nodes]


def test_no_links(spark):
    assert rank_pages(spark.createDataFrame([], "src string, dst string")).count() == 0
