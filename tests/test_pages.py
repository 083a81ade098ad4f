"""HTML repair and per-site extraction on small pages built here (invented shop markup)."""

import xml.dom.minidom

from pyspark.sql import functions as F

from cuvee.operators import html, sites
from cuvee.schemas import SHOP_PAGES


def test_repair_gives_well_formed_xml():
    page = ('<!DOCTYPE html><html><head><script>var q="</p>";</script></head><body><p>a &amp; b<br>c'
            '<p>d<ul><li>x<li>y &eacute;</ul>\x01</body>')
    out, _ = html.repair_html(page)
    xml.dom.minidom.parseString(out)
    assert "<p>a &amp; b<br/>c</p><p>d</p><ul><li>x</li><li>y é</li></ul>" in out


def test_repair_of_truncated_and_missing_pages():
    out, _ = html.repair_html("<div><span>cut")
    xml.dom.minidom.parseString(out)
    assert html.repair_html(None) == (None, {})


TWIL = ('<html><body><div class="breadcrumbs hidden-xs"><ul><li><a>A</a></li><li><a>B</a></li><li><a>Loire</a></li></ul>'
        '</div><input type="hidden" name="product" value="15"><h1 class="wine-name">\n  Clos d\'Or  </h1>'
        '<span itemprop="productionDate">1990</span><span class="badge-color fs-14 gotham-book">'
        '<span class="color-red dot"></span>Rouge</span><span class="badge-color fs-14 gotham-book">75 cl</span>'
        '<div class="apogee col-xs-12 col-sm-4"><p>\n Apogee<br>\n  1992 - 2000\n</p></div></body></html>')
MILLESIMA = ('<div class="product-name"><h1>Clos Y 2003</h1></div><div class="product-price"><span class="details">'
             '<span>Prix</span><span>1 250,50 &euro;</span></span></div>'
             '<dl class="row list-group-flush mx-auto w-75"><dt>Producteur</dt><dt>Pays</dt><dt>Pays</dt>'
             '<dd>Ch. Z</dd><dd>France</dd><dd>Italie</dd></dl>')
UNEQUAL = ('<div class="product-name"><h1>Clos Y</h1></div><dl class="row list-group-flush mx-auto w-75">'
           '<dt>Producteur</dt><dt>Pays</dt><dd>Ch. Z</dd></dl>')
IDEAL = ('<div class="description-1"><div><h1>Lot 2004</h1></div><img class="skip-lazy" src="/i/0.jpg">'
         '<ul class="description-1-legends"><li>Rouge</li><li>0.75L</li></ul></div><section id="descriptif">'
         '<article class="prez-3"><ul><li><strong>Région</strong>Italie - Toscane</li>'
         '<li><strong>Couleur</strong> Rouge</li><li><strong>Quantité</strong> 6 Bouteilles</li>'
         '<li><strong>Encepagement</strong><span> 58% Merlot</span> <em>(x)</em></li></ul></article></section>'
         '<span id="input_prix">1 200</span>')


def _pages(spark):
    rows = [(1, "https://a.example/vin/x-15.html", TWIL, "twil", None),
            (2, "https://b.example/vin/y.html", MILLESIMA, "millesima", None),
            (3, "https://b.example/vin/z.html", UNEQUAL, "millesima", None),
            (4, "https://c.example/fr/vin/B21-453-1-Bouteille.jsp", IDEAL, "idealwine", None),
            (5, "https://a.example/france.html?p=1", "<a class='no-text-decoration no_focus' href='u1'>v</a>"
             "<a class=' border-nav next_page_link next i-next' href='https://a.example/france.html?p=2'>&gt;</a>",
             "twil", None),
            (6, "https://a.example/vin/empty.html", "", "twil", None)]
    return spark.createDataFrame(rows, SHOP_PAGES)


def test_site_extractors(spark):
    rows = {r.page_id: r for r in sites.extract_products(_pages(spark)).collect()}
    assert set(rows) == {1, 2, 3, 4}
    t = rows[1]
    assert (t.website_id, t.name, t.vintage, t.region, t.bottle_size, t.color, t.apogee, t.country, t.website) == \
        ("15", "Clos d'Or", "1990", "Loire", "75", "red dot", "1992 - 2000", "france", "twil")
    assert t.winery is None
    m = rows[2]
    assert (m.price, m.vintage, m.winery, m.country) == ("1250,50", "2003", "Ch. Z", "Italie")
    assert (rows[3].winery, rows[3].country, rows[3].vintage) == (None, None, "Y")
    i = rows[4]
    assert (i.website_id, i.region, i.color, i.bottle_size, i.price, i.grape, i.image) == \
        ("B21-453", "Italie - Toscane", "Rouge", "0.75L", "200.0", "58% Merlot(x)", "c.example/i/0.jpg")


def test_listing_links(spark):
    p = _pages(spark)
    assert [tuple(r) for r in sites.product_links(p).collect()] == [(5, "twil", 0, "u1")]
    assert sites.next_page_links(p).first().next_url == "https://a.example/france.html?p=2"


def test_values_are_read_as_xpath_finds_them_in_one_pass(spark):
    page = ("<html><body><div class='a'>one &amp;\r\n two<script>x</script> three<br>four<div class='a'>inner <b>B</b> end</div>last</div>"
            "<ul><li><a href='u\n1'>x</a><li data-p=''><a href='u2'>y</a><a>z</a></ul><p>\x01</p><p>cut")
    paths = ["//div[@class='a']/text()", "//ul//a/@href", "//li[@data-p]/a/text()", "(//li/a)[2]/text()", "//p/text()", "//*/b/text()",
             "//li/@data-p | //li/a/@href", "//h1/text()"]
    pages = spark.createDataFrame([(1, "shop", page), (2, "shop", ""), (3, "shop", None)], "page_id long, website string, html string")
    found = html.Paths(F.col("found"))
    columns = [html.xp(found, p).alias(str(i)) for i, p in enumerate(paths)]
    got = html.read_pages(pages, {"shop": found}).orderBy("page_id").select(*columns).collect()
    xml = html.to_xml(pages).orderBy("page_id")
    assert got == xml.select(*[html.xp(F.col("xml"), p).alias(str(i)) for i, p in enumerate(paths)]).collect()
    assert got[0][1] == ["u\n1", "u2"] and got[0][3] == ["y"]


def test_product_pages_are_parsed_once(spark):
    plan = sites.extract_products(_pages(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "xpath" not in plan


def test_few_pages_are_in_memory_at_once(spark):
    """Each batch of pages is bounded, however many pages a partition holds."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10000")
    pages = spark.createDataFrame([(1, "shop", "<p>a</p>")], "page_id long, website string, html string")
    assert html.to_xml(pages).count() == 1
    assert int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) <= 500
