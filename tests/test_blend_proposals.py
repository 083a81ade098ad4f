"""Blends without separators. The dictionary and the blends are made up for the tests."""

from itertools import combinations

import pytest

from cuvee.operators.blend_proposals import propose_components

GRAPES = [(1, "Merlot", None), (2, "Syrah", "shiraz"), (3, "Cabernet", None), (4, "Cabernet Franc", None), (5, "Franc Noir", None),
          (6, "Noir", None), (7, "Pinot-Noir", "Pinot Nero,noirien"), (8, "SHIRAZ", None), (9, "Chenin", None)]


@pytest.fixture(scope="module")
def grapes(spark):
    rows = [(i, n, None, v, True) for i, n, v in GRAPES] + [(10, "Gamay", None, None, False)]
    return spark.createDataFrame(rows, "id long, name string, code string, variants string, verified boolean")


def proposals(spark, grapes, blends, website="vinsfins"):
    rows = spark.createDataFrame([(i, website, b) for i, b in enumerate(blends)], "id long, website string, grape string")
    found = [[] for _ in blends]
    for r in propose_components(rows, grapes).orderBy("id", "pos").collect():
        assert r.pos == len(found[r.id])
        found[r.id].append((r.pct, r.grape_id))
    return found


def test_shares(spark, grapes):
    assert proposals(spark, grapes, [
        "70% Merlot 30% Syrah", "Merlot 70 % Shiraz 30%", "Merlot 12,5% Syrah 5-10% Chenin 5 à 10%", "60% vieux Merlot 40% Syrah",
        "Merlot 60% vieilles 40%", "70% 10% Merlot Syrah 20% Gamay", "70% Merlot, 30% Syrah", None, "None", "60% Foo 40% Bar",
        "50% Merlot 50% Syrah, 50% merlot 50% chenin"]) == [
        [(70, 1), (30, 2)], [(70, 1), (30, 2)], [(12.5, 1), (7.5, 2), (7.5, 9)], [(None, 1), (40, 2)],
        [(60, 1)], [(10, 1), (None, 2)], [], [], [], [], [(50, 1), (50, 2), (50, 1), (50, 9)]]


def test_idealwine_blends_without_percentages(spark, grapes):
    assert proposals(spark, grapes, ["Merlot/Syrah", "Pinot noir (cabernet-franc)", "70% Merlot 30% Syrah", "ù merlot", "empty", ""], "idealwine") == [
        [(None, 1), (None, 2)], [(None, 7), (None, 4)], [], [], [], []]


def best_cover(words, terms):
    """The best way to lay terms over words, from all ways there are."""
    places = [(i, i + n, terms[tuple(words[i : i + n])]) for i in range(len(words)) for n in (1, 2) if tuple(words[i : i + n]) in terms]
    ways = [w for k in range(len(places) + 1) for w in combinations(sorted(places), k) if all(a[1] <= b[0] for a, b in zip(w, w[1:]))]
    return [t for _, _, t in min(ways, key=lambda w: (
        -sum(len("".join(words[i:j])) for i, j, _ in w), len(w), [(i, -j) for i, j, _ in w]))]


def test_terms_cover_the_most_letters(spark, grapes):
    terms = {("merlot",): 1, ("syrah",): 2, ("shiraz",): 2, ("cabernet",): 3, ("cabernet", "franc"): 4, ("franc", "noir"): 5,
             ("noir",): 6, ("pinot", "noir"): 7, ("pinot", "nero"): 7, ("noirien",): 7, ("chenin",): 9}
    words = ["cabernet", "franc", "noir", "pinot", "merlot", "x"]
    blends = [[words[(n // 6**k + k) % 6] for k in range(4)] for n in range(0, 1296, 11)]
    found = proposals(spark, grapes, [" ".join(b) for b in blends], "idealwine")
    assert [[g for _, g in f] for f in found] == [best_cover(b, terms) for b in blends]


def test_no_rows(spark, grapes):
    assert proposals(spark, grapes.limit(0), ["70% Merlot 30% Syrah"]) == [[]]
    assert propose_components(spark.createDataFrame([], "id long, website string, grape string"), grapes).count() == 0
