"""Catalog payloads and review pages. All payloads are made up for the tests."""

import datetime
import json

from cuvee.operators import catalog, sites
from cuvee.schemas import EXPLORE_PAGES, SHOP_PAGES

PNG = bytes.fromhex("89504E470D0A1A0A") + b"x"
DAY = datetime.datetime(2026, 1, 1)


def match(vintage, image=None, price=10, **wine):
    return {"price": {"amount": price, "discounted_from": 20}, "vintage": {
        "id": vintage, "name": f"wine {vintage}", "year": 2015, "image": {"location": image, "variations": {}},
        "statistics": {"ratings_average": 4.5, "ratings_count": 3}, "wine": {"id": 1, "type_id": 1, **wine}}}


def explore(spark, *requests):
    """Stored responses from (page, matches), in order of their fetch ids."""
    rows = [(i, page, "u", json.dumps({"explore_vintage": {"matches": m}}), DAY) for i, (page, m) in enumerate(requests)]
    fields = {"fetch_id": 0, "page": 1, "url": 2, "body": 3, "fetched_at": 4}
    return spark.createDataFrame([tuple(r[fields[f.name]] for f in EXPLORE_PAGES.fields) for r in rows], EXPLORE_PAGES)


def test_values_of_a_wrong_type_are_null(spark):
    odd = match(7, name={"a": 1}, winery={"name": 5}, region={"name": ["x"], "country": {"name": "France"}})
    odd["vintage"]["name"], odd["price"]["amount"] = {"a": 1}, "cheap"
    pages = explore(spark, (1, [odd]))
    row, = catalog.typed_matches(pages).collect()
    assert (row.vintage_id, row.vintage_name, row.year, row.price, row.discounted_from, row.rating) == (7, None, "2015", None, 20.0, 4.5)
    flat, = catalog.flatten_catalog(pages).collect()
    assert (flat.name, flat.winery, flat.region, flat.country) == (None, None, None, "France")


def test_first_sighting_of_a_vintage_wins(spark):
    pages = explore(spark, (2, [match(1, price=30)]), (1, [match(2), match(1, price=12)]), (1, [match(1, price=99), match(3, price=0)]))
    assert {r.website_id: r.price for r in catalog.flatten_catalog(pages).collect()} == {1: 12.0, 2: 10.0, 3: None}
    assert [(r.rank, r.website_id) for r in catalog.top_discounts(pages, 1).collect()] == [(1, 2)]


def test_latest_detail_and_best_image(spark):
    details = spark.createDataFrame([
        (1, json.dumps({"vintage": {"wine": {"alcohol": a, "grapes": [{"name": "Merlot"}, {"name": "Syrah"}]}}}) + rest, DAY + datetime.timedelta(d))
        for a, rest, d in [(12.0, "", 0), (13.5, "", 1), (15.0, "}", 2)]], "vintage_id long, body string, fetched_at timestamp")
    images = spark.createDataFrame([("http://i/1", PNG), ("http://i/1", PNG + b"long"), ("http://i/1", None)], "img_url string, img_content binary")
    row, other = catalog.red_wines(explore(spark, (1, [match(1, "//i/1"), match(2)])), details, images).orderBy("pos").collect()
    assert (row.alcohol, row.grapes, row.img_url, bytes(row.img_content)) == (13.5, "Merlot|Syrah", "http://i/1", PNG + b"long")
    assert (other.alcohol, other.grapes, other.img_url, other.img_content) == (None, None, None, None)


def test_vintages_that_need_requests(spark):
    pages = explore(spark, (2, [match(1, "//i/late")]), (1, [match(1, "//i/ok"), match(2, "//i/ok"), match(3), match(4, "//i/html")]))
    details = spark.createDataFrame([(i, '{"vintage": {"id": 1}}', DAY) for i in (1, 2, 4)] + [(3, "null", DAY)],
                                    "vintage_id long, body string, fetched_at timestamp")
    images = spark.createDataFrame([("http://i/ok", PNG), ("http://i/html", b"<html>")], "img_url string, img_content binary")
    got = sorted(tuple(r) for r in catalog.missing_details(pages, details, images).collect())
    assert got == [(1, "http://i/late", False, True), (3, None, True, False), (4, "http://i/html", False, True)]


def test_embedded_numbers_keep_their_digits(spark):
    product = '{"price": 1.50, "name": "lot 1.50 \\"x\\"", "id": -7, "new": true, "none": null, "tags": {"a": 1.50, "b": ["1.0", 2.0]}}'
    html = f"<div data-product='{product}'>a</div><div data-product='[1'>b</div><div data-product='{{\"a\":1}} rest'>c</div>"
    values = {"page_id": 1, "url": "u", "html": html, "website": "vinatis", "fetched_at": None}
    rows = spark.createDataFrame([tuple(values[f.name] for f in SHOP_PAGES.fields)], SHOP_PAGES)
    assert {r.key: r.value for r in sites.embedded_products(rows).collect()} == {
        "price": "1.50", "name": 'lot 1.50 "x"', "id": "-7", "new": "true", "none": None, "tags": '{"a":1.50,"b":["1.0",2.0]}'}
