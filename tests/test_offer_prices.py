"""Offer prices over time against a plain replay. All crawls are made up for the tests."""

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from cuvee.operators.offer_prices import instant_prices, offer_price, offer_versions, price_index
from cuvee.schemas import OFFER_CRAWLS

PRICES = {"9.78": "9.78", "1 250,505 €": "1250.51", "12": "12.00", "0,004999999999999": "0.00", "9.995": "10.00", "5.": None, "x": None,
          "None": None, "": None, "-1": None, None: None, "9" * 11: None, " 7": None, "9999999999.99": "9999999999.99"}


@pytest.fixture(scope="module")
def crawls():
    """Crawls of a few products in random order, some at the same time, one product far more often."""
    rng, start = random.Random(6), datetime(2026, 1, 20)
    rows = []
    for i in range(500):
        product = rng.choice(["a", "a", "a", "b", "c", "d", None, "NULL"])
        at = start + timedelta(hours=rng.randrange(3000))
        rows.append((i, rng.choice(["s", "t"]), product, "n", rng.choice(["10", "10,00", "12.5", "0", "11", None]), "u", at))
    rng.shuffle(rows)
    return rows


def replay(crawls):
    """The counting rows of each product: its price at each time."""
    last = {}
    for i, site, product, _, price, _, at in sorted(crawls, key=lambda r: r[0]):
        if product not in (None, "NULL") and price is not None:
            last[site, product, at] = Decimal(price.replace(",", ".")).quantize(Decimal("0.01"))
    out = defaultdict(list)
    for (site, product, at), price in sorted(last.items()):
        out[site, product].append((at, price))
    return out


def versions(crawls):
    out = []
    for key, rows in replay(crawls).items():
        starts = [i for i, (_, p) in enumerate(rows) if i == 0 or rows[i - 1][1] != p]
        for i, j in zip(starts, [*starts[1:], None]):
            out.append((*key, rows[i][0], rows[j][0] if j else None, rows[i][1], (j or len(rows)) - i))
    return sorted(out, key=str)


def test_price_texts(spark):
    rows = spark.createDataFrame([(p,) for p in PRICES], "p string")
    assert {r.p: None if r.x is None else str(r.x) for r in rows.select("p", offer_price(rows.p).alias("x")).collect()} == PRICES


def test_versions(spark, crawls):
    got = offer_versions(instant_prices(spark.createDataFrame(crawls, OFFER_CRAWLS))).collect()
    assert sorted(map(tuple, got), key=str) == versions(crawls)


def test_price_index(spark, crawls):
    crawls = [r for r in crawls if not (r[6].month == 3 and r[1] == "s")]
    latest = {(site, product, at.replace(day=1).date()): float(price) for (site, product), rows in replay(crawls).items()
              for at, price in rows if price > 0}
    got = {(r.website, r.month): r for r in price_index(instant_prices(spark.createDataFrame(crawls, OFFER_CRAWLS))).collect()}
    for site in "st":
        index = 100.0
        for month in range(1, 6):
            now = {p: v for (s, p, m), v in latest.items() if s == site and m == date(2026, month, 1)}
            before = {p: v for (s, p, m), v in latest.items() if s == site and m.month == month - 1}
            logs = [math.log(v / before[p]) for p, v in now.items() if p in before]
            row = got.pop((site, date(2026, month, 1)))
            index *= math.exp(sum(logs) / len(logs)) if logs else 1
            assert (row.products, row.matched, row.change is None) == (len(now), len(logs), not logs)
            assert math.isclose(row.price_index, index, rel_tol=1e-9)
    assert not got
