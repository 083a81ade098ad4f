"""Incremental merge of current listings equals a merge of everything at once."""

import os
import tempfile

from cuvee.operators import listings
from cuvee.plans import jobs
from cuvee.schemas import LISTING_TEXT_COLUMNS, RAW_LISTING


def _rows(spark, data):
    out = []
    for i, site, pid, price in data:
        r = {c: None for c in LISTING_TEXT_COLUMNS}
        r.update(website=site, website_id=pid, price=price)
        out.append(tuple([i] + [r[c] for c in LISTING_TEXT_COLUMNS]))
    return spark.createDataFrame(out, RAW_LISTING)


def test_incremental_merge(spark):
    root = tempfile.mkdtemp(prefix="run-")
    raw_path, cur = os.path.join(root, "raw"), os.path.join(root, "current")
    first = _rows(spark, [(1, "a", "p1", "9"), (2, "a", "p2", "5"), (3, "b", "p1", "NULL")])
    second = _rows(spark, [(4, "a", "p1", "8"), (5, "c", "p9", "1"), (6, "a", None, "2")])
    first.write.parquet(raw_path)
    jobs.merge_current_listings(spark, raw_path, cur)
    second.write.mode("append").parquet(raw_path)
    out = jobs.merge_current_listings(spark, raw_path, cur)
    got = sorted(tuple(r) for r in spark.read.parquet(out).select(*listings.CURRENT_COLUMNS).collect())
    expected = sorted(tuple(r) for r in listings.current_from_raw(first.unionByName(second)).collect())
    assert got == expected
    assert {(r.website, r.website_id): (r.id, r.first_id, r.versions) for r in spark.read.parquet(out).collect()} == \
        {("a", "p1"): (4, 1, 2), ("a", "p2"): (2, 2, 1), ("b", "p1"): (3, 3, 1), ("c", "p9"): (5, 5, 1)}


def test_price_history_split_equals_window_version(spark):
    prices = ["9", "9", "8", None, None, "8", "9,78", "9.78", "9.78", "7"]
    data = [(i + 1, "w", "hot", prices[i % len(prices)]) for i in range(200)]
    data += [(1000 + i, "w", f"p{i % 3}", str(i % 2)) for i in range(30)] + [(5000, "x", None, "1")]
    raw = _rows(spark, data)
    a = sorted(tuple(r) for r in listings.price_history(raw).collect())
    b = sorted(tuple(r) for r in listings.price_history_split(raw, partitions=7).collect())
    assert a == b
    assert sum(r[5] for r in b) == 230
