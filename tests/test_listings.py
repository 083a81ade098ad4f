"""Listing jobs compared with plain restatements. All rows are made up for the tests."""

import datetime
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cuvee.operators import blends, listings, matching
from cuvee.plans import listings as jobs
from cuvee.plans import pages
from cuvee.schemas import LISTING_TEXT_COLUMNS, RAW_LISTING, SHOP_PAGES


def raw_rows(spark, rows):
    """Raw listings from dictionaries; columns that are not named are NULL."""
    return spark.createDataFrame([(i + 1, *[r.get(c) for c in LISTING_TEXT_COLUMNS]) for i, r in enumerate(rows)], RAW_LISTING)


def jaccard(a, b):
    x, y = ({n[i:i + 3] for i in range(len(n) - 2)} for n in (a, b))
    return len(x & y) / len(x | y) if x and y else 0.0


def invented_names(seed=7, count=60):
    """Names with near copies (some letters changed), very short and very long ones, and repeated letters."""
    rng = random.Random(seed)
    words = ["chateau", "clos", "domaine", "rouge", "blanc", "grand", "cru", "vieilles", "vignes", "saint"]
    names = ["aaa", "aaaa", "aaaaa", "abc", "abcd", "ab", ""]
    for _ in range(count):
        name = " ".join(rng.choices(words, k=rng.choice([1, 3, 6, 6, 40])))
        if len(name) > 200:
            name = "".join(rng.choices("abcdefghij", k=rng.choice([110, 128, 140, 160, 200])))
        names.append(name)
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(name) + 1)
            names.append(name[:at] + rng.choice("xyz ") + name[at + rng.randint(0, 1):])
    return names


@pytest.fixture(scope="module")
def items(spark):
    rng = random.Random(3)
    return sorted({(site, n) for n in invented_names() for site in rng.sample(["a", "b", "c"], rng.randint(1, 3))})


def test_same_wines_follow_chains(spark, items):
    rows = [{"website": w, "name": n.upper()} for w, n in items for _ in range(2)] + [{"website": "a", "name": "None"}, {"website": "a"}]
    key = {x: (x[0], " ".join(x[1].split())) for x in items}
    nodes = sorted({k for k in key.values() if len(k[1]) >= 3})
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for x, y in combinations(nodes, 2):
        if x[0] != y[0] and jaccard(x[1], y[1]) >= 0.8:
            root[find(x)] = find(y)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    sizes = {n: 2 * sum(key[x] == n for x in items) for n in nodes}
    label = {n: (min(m[1] for m in g), len({m[0] for m in g}), sum(sizes[m] for m in g)) for g in groups.values() for n in g}
    expected = {i + 1: (w, *label[key[(w, n)]]) for i, (w, n) in enumerate(x for x in items for _ in range(2)) if key[(w, n)] in label}
    got = {r.id: (r.website, r.wine, r.websites, r.listings) for r in listings.same_wines(raw_rows(spark, rows)).collect()}
    assert got == expected


def test_missing_countries_come_from_the_region(spark):
    rows = [(1, "a", "Loire", "France"), (2, "b", " LOIRE", "france "), (3, "a", "loire", "Italie"), (4, "a", "Loire", None),
            (5, "b", "Toscane", " "), (6, "b", None, None), (7, "c", "Rhône", "b"), (8, "c", "rhone", "a"), (9, "c", "RHONE", "")]
    got = {r.id: (r.country, r.filled) for r in listings.complete_countries(
        spark.createDataFrame(rows, "id long, website string, region string, country string")).collect()}
    assert got == {1: ("France", False), 2: ("france ", False), 3: ("Italie", False), 4: ("France", True), 5: (None, False),
                   6: (None, False), 7: ("b", False), 8: ("a", False), 9: ("A", True)}


def test_blends_that_do_not_total_one_hundred(spark):
    texts = [("vinsfins", "80% Merlot, 20% Syrah"), ("vinsfins", "80% Merlot, Syrah"), ("vinsfins", "Merlot, Syrah"),
             ("idealwine", "70% Merlot 20% Syrah"), ("vinsfins", "33.3% Merlot, 33.3% Syrah, 33.4% Malbec"),
             ("twil", "10% Merlot"), ("vinsfins", None), ("idealwine", "9" * 40 + "% Merlot")]
    df = raw_rows(spark, [{"website": w, "grape": g} for w, g in texts])
    got = {r.id: (r.components, r.without_pct, r.total) for r in blends.blend_share_check(df).collect()}
    assert got == {2: (2, 1, 80.0), 4: (2, 0, 90.0), 8: (1, 0, float("9" * 40))}


def test_listings_link_to_verified_grapes(spark):
    grapes = spark.createDataFrame([(1, "Merlot", None, None, True), (2, "Syrah", None, "shiraz", True), (3, "Malbec", None, None, False)],
                                   "id long, name string, code string, variants string, verified boolean")
    df = raw_rows(spark, [{"website": "twil", "grape": "60% Syrah, 30% Shiraz, 10% Malbec"},
                          {"website": "idealwine", "grape": "100% merlot"}, {"website": "millesima", "grape": "Merlot"}, {"website": "twil"}])
    got = sorted(tuple(r) for r in matching.listing_grapes(df, grapes).collect())
    assert got == [(1, "twil", 2, "syrah", 90.0, 100), (2, "idealwine", 1, "merlot", 100.0, 100), (3, "millesima", 1, "merlot", None, 100)]


def test_typed_view_and_comparisons(spark):
    base = {"name": "Clos Or", "winery": "Château Or", "color": "Rouge"}
    df = raw_rows(spark, [
        base | {"website": "vinsfins", "bottle_size": "75cl", "vintage": "2015", "price": "9,78", "alcool": "13,5 %"},
        base | {"website": "twil", "winery": "CHATEAU OR", "bottle_size": "75", "vintage": "2015", "price": "12"},
        base | {"website": "millesima", "vintage": "2015", "price": "1 250,50 €"},
        base | {"website": "idealwine", "bottle_size": "1.5L", "vintage": "NM", "price": "30.0", "region": "Italie - Toscane"},
        base | {"website": "twil", "name": "x" * 401}])
    grapes = spark.createDataFrame([], "id long, name string, code string, variants string, verified boolean")
    typed = listings.typed_view(df, grapes)
    got = {r.id: (r.vintage, r.liters, r.alcohol, float(r.price), r.country) for r in typed.collect()}
    assert got == {1: (2015, 0.75, 13.5, 9.78, None), 2: (2015, 0.75, None, 12.0, None), 3: (2015, None, None, 1250.5, None),
                   4: (None, 1.5, None, 30.0, "Italie")}
    wine, = listings.cross_retailer_prices(typed).collect()
    assert (wine.winery_key, wine.websites, float(wine.min_price), float(wine.spread), wine.cheapest) == ("chateau or", 3, 9.78, 1240.72, "vinsfins")


def test_offers_come_from_the_latest_usable_fetch(spark, data_dir):
    stored = spark.read.schema(SHOP_PAGES).parquet(f"{data_dir}/sf0.001/shop_pages.parquet")
    latest = {}
    for r in stored.filter("html != ''").select("page_id", "url", "fetched_at").collect():
        latest[r.url] = max(latest.get(r.url, (datetime.datetime.min, 0)), (r.fetched_at, r.page_id))
    raw = {r.page_id: r for r in pages.crawl_all(spark, f"{data_dir}/sf0.001").collect()}
    got = {r.page_id: r for r in pages.published_offers(spark, f"{data_dir}/sf0.001").collect()}
    assert set(got) == set(raw) & {page for _, page in latest.values()} and got
    assert all((r.url, r.website) == (raw[i].url, raw[i].website) and latest[r.url][0] == r.fetched_at for i, r in got.items())


def test_near_duplicate_names_of_stored_listings(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    named = listings.name_items(spark.read.parquet(f"{folder}/raw_bottles.parquet"))
    rows = sorted((r.website, r.name) for r in named.collect())
    expected = {(*x, *y) for x, y in combinations(rows, 2) if x[0] != y[0] and jaccard(x[1], y[1]) >= 0.8}
    assert {tuple(r) for r in jobs.near_duplicate_names(spark, folder).drop("jaccard").collect()} == expected
    assert named.filter(F.col("name").rlike("[A-Z]")).isEmpty()
