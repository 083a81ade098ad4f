"""Shops without an extractor of their own. All pages, labels and values are made up for the tests."""

import random

from pyspark.sql import functions as F

from cuvee.operators import label_mapping
from cuvee.operators.label_mapping import propose_columns
from cuvee.plans import jobs, pages
from cuvee.schemas import LISTING_TEXT_COLUMNS, SHOP_PAGES

PAGE = """<p><a href="/menu">menu</a><div data-product='{"id": 7, "name": "Clos d&#39;Or", "price": 9.50, "x": 1}'><span>no link</span></div>
<li data-product='{"name": null, "brand": "Mas"}'><b><a href="/a?x=1&amp;y=2">a</a></b><a href="/b">b</a></li>
<div data-product='{"id": 1'><a href="/broken">c</a></div><div data-product='{}'></div>
<div data-product='{"name": "LONG"}'><a href="/long">d</a></div>""".replace("LONG", "x" * 401)


def _pages(spark):
    values = [{"page_id": i, "url": "u", "html": html, "website": site, "fetched_at": None} for i, (site, html) in enumerate(
        [("vinatis", PAGE), ("vinatis", None), ("vinsetonnants", "<p>nothing"), ("twil", PAGE)])]
    return spark.createDataFrame([tuple(v[f.name] for f in SHOP_PAGES.fields) for v in values], SHOP_PAGES)


def test_embedded_products_become_listings(spark, tmp_path):
    _pages(spark).write.parquet(str(tmp_path / "shop_pages.parquet"))
    rows = pages.crawl_stub_shops(spark, str(tmp_path)).orderBy("pos").collect()
    assert [(r.pos, r.website_id, r.name, r.price, r.winery, r.url, r.website) for r in rows] == [
        (0, "7", "Clos d Or", "9.50", None, None, "vinatis"), (1, None, None, None, "Mas", "/a?x=1&y=2", "vinatis")]


def test_embedded_products_are_stored(spark, tmp_path):
    _pages(spark).write.parquet(str(tmp_path / "shop_pages.parquet"))
    target, rejected = str(tmp_path / "raw"), str(tmp_path / "rejected")
    for _ in range(2):
        jobs.stub_shops_to_raw(spark, str(tmp_path), target, rejected)
    stored = spark.read.parquet(target)
    assert stored.count() == 4 == stored.select("id").distinct().count() and spark.read.parquet(rejected).count() == 2
    assert {r.winery for r in stored.collect()} == {"Mas", None}


def _values(kind, rng):
    word = lambda: "".join(rng.choices(["ba", "ro", "ti", "len", "cou", "sa"], k=3)).title()
    return {"color": lambda: rng.choice(["Rouge", "Blanc", "Rosé"]), "alcool": lambda: f"{rng.randint(110, 150) / 10} %",
            "vintage": lambda: str(rng.randint(1990, 2024)), "winery": lambda: f"{rng.choice(['Mas', 'Clos', 'Château'])} {word()}",
            "price": lambda: f"{rng.randint(500, 90000) / 100:.2f} €"}[kind]()


def test_labels_are_mapped_by_their_values(spark):
    """The right columns are found whatever the labels are called, and never from the shop's own listings."""
    rng, kinds = random.Random(4), ["color", "alcool", "vintage", "winery", "price"]

    def listings(shop):
        return [tuple(shop if c == "website" else _values(c, rng) if c in kinds else None for c in LISTING_TEXT_COLUMNS) for _ in range(300)]

    schema = ", ".join(f"{c} string" for c in LISTING_TEXT_COLUMNS)
    table = spark.createDataFrame(listings("one") + listings("twil"), schema)
    labels = [("new", f"label {i}", _values(kind, rng).replace(".", ",")) for i, kind in enumerate(kinds) for _ in range(150)]
    labels += [("new", "empty", None), ("new", "blank", " "), ("new", "unlike", "§§ 1/2"), ("new", None, "Rouge")]
    found = propose_columns(spark.createDataFrame(labels, "website string, label string, value string"), [table])
    assert {r.label: (r["values"], r.listing_column) for r in found.collect()} == {
        **{f"label {i}": (150, kind) for i, kind in enumerate(kinds)},
        "empty": (0, None), "blank": (0, None), "unlike": (1, None), None: (1, "color")}
    own = spark.createDataFrame([("cavusvinifera", "x", "Rouge")], "website string, label string, value string")
    assert propose_columns(own, [table.where("website = 'twil'")]).first().listing_column is None


def test_words_of_a_value_are_split_once(spark):
    """The weight of each word depends on how many there are; counting them must not split the text again."""
    plan = spark.range(1).select(F.col("id").cast("string").alias("text")).select(label_mapping._traits(F.col("text")).alias("traits"))
    assert plan._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
