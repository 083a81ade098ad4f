"""The filter audit against a plain count over all orders. All texts are made up for the tests."""

import random
import re
from itertools import permutations

import pytest

from cuvee.llm import filter_audit

SPACE_SEPARATED = re.compile(r"[^\x20\x09-\x0D]+")


def failing(text):
    words = SPACE_SEPARATED.findall(text)
    return {letter for letter, fails in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": re.search(r"[#$%&*|]", text)}.items() if fails}


@pytest.fixture(scope="module")
def rows():
    """(id, text, source): copies within and across sources, nulls, a repeated row and a repeated id."""
    rng = random.Random(5)
    texts = [None, "", " \n\t ", "É x", "A" * 3000, "a b " * 5000, "$ x " * 150]
    for i in range(60):
        lexicon = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([20, 400]))]
        text = " ".join(rng.choices(lexicon, k=rng.choice([50, 200, 260])))
        texts.append(text + rng.choice(["", "", " #", " LOUD" * 9]))
    texts += rng.choices(texts, k=60)
    ids = rng.sample(range(-50, 500), len(texts))
    out = [(i, t, rng.choice(["a", "a", "b", None, ""])) for i, t in zip(ids, texts)]
    return [*out, out[10], (out[11][0], out[12][1], "b"), (None, out[12][1], "a"), (None, "only once", None)]


def test_all_orders(spark, rows):
    labels = [(i, n % 2, n % 3 == 0 or None) for n, (i, _, _) in enumerate(rows) if n % 4 and i is not None]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, source string, failed string, n int")
    marks = spark.createDataFrame([(i, q, int(t) if t else None, "y") for i, q, t in [*labels, labels[0]]],
                                  "doc_id long, quality int, toxic int, part string")
    got = filter_audit.audit_filters(docs, marks).collect()

    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t}
    fails = [failing(t or "") | ({"E"} if i is not None and any(
        j is not None and j < i and (u or "") == (t or "") for j, u, _ in rows) else set()) for i, t, _ in rows]
    expected, parts = {}, {s or "" for _, _, s in rows}
    for part in parts:
        mine = [(i, f) for (i, _, s), f in zip(rows, fails) if (s or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, letter in enumerate(order, 1):
                gone, kept = [d for d in left if letter in d[1]], [d for d in left if letter not in d[1]]
                expected[part, order, step] = [
                    len(kept), len(gone), sum(letter in f for _, f in mine) - len(gone), sum(f == {letter} for _, f in mine),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone)]
                left = kept
    assert {(r.part, r.filter_order, r.step): list(r[3:9]) for r in got} == expected and len(got) == len(expected)
    for r in got:
        assert r.shapley == sum(v[1] for (part, order, step), v in expected.items()
                                if part == r.part and order[step - 1] == r.filter_order[r.step - 1])


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(docs, labels).count() == 0
