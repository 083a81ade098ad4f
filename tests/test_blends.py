"""Golden blend cases, traced by hand from the parsing rules."""

import pytest
from pyspark.sql import functions as F

from cuvee.operators import blends

DELIMITED = [
    ("80% Merlot, 20% Syrah", "80_Merlot/20_Syrah"),
    ("80% Syrah,20% Grenache", "80_Syrah/20_Grenache"),
    ("60% Merlot et 40% Syrah", "60_Merlot/40_Syrah"),
    ("60% Cabernet-Franc - 40% Merlot", "60_Cabernet Franc/40_Merlot"),
    ("60% Merlot?40% Syrah", "60_Merlot/40_Syrah"),
    ("Merlot (80%), Syrah (20%)", "80_Merlot/20_Syrah"),
    ("Merlot 80%, Syrah 20%", "80_Merlot/20_Syrah"),
    ("12,5% Merlot", "12.5_Merlot"),
    ("30 à 40% Savagnin", "35_Savagnin"),
    ("5-10% petit-verdot", "7.5_Petit Verdot"),
    ("cabernet-franc, merlot", "Cabernet-Franc/Merlot"),
    (None, None),
    ("", None),
    ("70% Merlot 30% Syrah", "70% Merlot 30% Syrah"),
    ("Merlot 30-40%", "35_Merlot"),
    ("Merlot (12,5%)", "12.5_Merlot"),
]

PERCENT = [
    ("70% Merlot 20% cabernet sauvgnon 10% Petit verdot", "70_Merlot/20_Cabernet Sauvgnon/10_Petit Verdot"),
    ("70% Syrah >Syrah 20%Grenache 10% Mourvèdre", "70_Syrah >Syrah/20_Grenache/10_Mourvèdre"),
    ("Clairette 40% Grenache 30% bourboulenc, Roussanne", "40_Clairette/30_Grenache"),
    ("60% Cabernet Sauvignon, 35% Merlot 5% Petit verdot", "60_Cabernet Sauvignon/35_Merlot/5_Petit Verdot"),
    ("80% Merlot 80%, 20% Cabernet franc", "80_Merlot/20_Cabernet Franc"),
    ("Cab. Sauv. 50% Merlot 40% Cab. Fc 5%, P. Verdot 5%", "50_Cab Sauv/40_Merlot/5_Cab Fc/5_P Verdot"),
    ("100ù Gamay (vieilles vignes)", "100_Gamay"),
    ("Chardonnay", None),
    ("100% Merlot 2015", "100_Merlot"),
]


@pytest.mark.parametrize("cases,parser", [(DELIMITED, blends.delimited_components_array),
                                          (PERCENT, blends.percent_components_array)])
def test_golden_blends(spark, cases, parser):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], "id long, grape string")
    got = {r.id: r.f for r in df.select("id", blends.format_blend_array(parser(F.col("grape"))).alias("f")).collect()}
    assert [got[i] for i in range(len(cases))] == [e for _, e in cases]


def test_tokens_keep_order_and_spaces(spark):
    df = spark.createDataFrame([(1, "80% Merlot, 20% Syrah"), (2, "None")], "id long, grape string")
    rows = [tuple(r) for r in blends.blend_tokens(df).orderBy("id", "pos").collect()]
    assert rows == [(1, 0, "80% Merlot"), (1, 1, " 20% Syrah")]
