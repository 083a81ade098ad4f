"""Golden cases of the retailer cleaning rules and storage checks."""

from pyspark.sql import functions as F

from cuvee.operators import cleaning
from cuvee.schemas import LISTING_TEXT_COLUMNS, RAW_LISTING


def _raw(spark, rows):
    full = []
    for i, r in enumerate(rows):
        full.append(tuple([i + 1] + [r.get(c) for c in LISTING_TEXT_COLUMNS]))
    return spark.createDataFrame(full, RAW_LISTING)


def test_vinsfins_rules(spark):
    raw = _raw(spark, [
        {"website": "vinsfins", "name": "Clos X Grand Cru 2015", "ranking": "Grand Cru", "vintage": "2015",
         "bottle_size": "75cl", "alcool": "13,5 %", "viticulture": " bio-dynamie ", "grape": "80% Merlot, 20% Syrah"},
        {"website": "vinsfins", "name": "Y", "vintage": "NM", "bottle_size": "37.5cl", "alcool": "14",
         "viticulture": "-", "grape": "None"},
        {"website": "vinsfins", "name": "Z", "vintage": "2015 ", "bottle_size": "150 cl", "alcool": "13,5%"},
    ])
    got = {r.source_id: r for r in cleaning.cleaned_columns(cleaning.clean_vinsfins(raw)).collect()}
    assert (got[1].name, got[1].vintage, got[1].bottle_size, got[1].alcool, got[1].viticulture, got[1].grape) == \
        ("Clos X ", "2015", "0.75", "13.5 ", "Bio-Dynamie", "80_Merlot/20_Syrah")
    assert (got[2].vintage, got[2].bottle_size, got[2].alcool, got[2].viticulture, got[2].grape) == \
        (None, "0.38", "14", None, None)
    assert (got[3].vintage, got[3].bottle_size, got[3].alcool) == (None, "1.5", "13.5")


def test_millesima_price_and_storage_checks(spark):
    raw = _raw(spark, [
        {"website": "millesima", "price": "1 250,50\u00a0€", "name": "Nero d'Avola"},
        {"website": "millesima", "price": "9,78", "name": "x" * 401},
        {"website": "millesima", "price": "NULL", "name": "y" * 400},
    ])
    checked = cleaning.clean_millesima(raw)
    got = {r.source_id: r for r in checked.collect()}
    assert got[1].price == "1250.50" and got[1].name == "Nero d Avola" and not got[1].rejected
    assert got[2].rejected and got[2].long_columns == ["name"]
    assert got[3].price is None and not got[3].rejected
    assert cleaning.quarantined(checked).count() == 1


def test_idealwine_origin_and_name(spark):
    cases = [("Divers - Divers", "Divers", None), ("Japon - Honshu - Miyagi", "Japon", "Honshu"),
             ("Etats-Unis - Etats-Unis", "Etats-Unis", None),
             ("Guyane britannique - Demerara-Mahaica", "Guyane Britannique", "Demerara-Mahaica"),
             ("Bourgogne", "France", "Bourgogne"), ("Sud-Ouest", "France", "Sud-Ouest"),
             ("Autres régions", "France", None), ("Afrique du Sud - Swartland", "France", "Afrique du Sud - Swartland"),
             ("Languedoc-Roussillon", "France", "Languedoc-Roussillon")]
    df = spark.createDataFrame([(c[0],) for c in cases], "region string")
    country, region, flag = cleaning.split_origin(F.lit("scraped"), F.col("region"))
    got = [tuple(r) for r in df.select(country, region, flag).collect()]
    assert [g[:2] for g in got] == [c[1:] for c in cases]
    assert [g[2] for g in got] == [False] * 7 + [True, False]
    names = spark.createDataFrame([("Candid (70cl)", None, None, "0.7L"), ("Clos X (CBO de 6) 2017", None, "2017", "0.75L")],
                                  "name string, ranking string, vintage string, size string")
    out = [r[0] for r in names.select(cleaning.idealwine_name(F.col("name"), F.col("ranking"), F.col("vintage"),
                                                              F.col("size"))).collect()]
    assert out == ["Candid ", "Clos X "]
