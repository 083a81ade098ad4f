"""Per-retailer extraction of product pages, listing pages and dictionary pages.

Every site is a set of independent field rules over the repaired page XML, so
a missing element nulls only its own field. Label/value attribute lists are
kept as arrays of pairs and mapped to columns in the row (last matching label
wins); nothing here needs a shuffle, which keeps the same code usable on a
stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee.functions.payloads import is_json
from cuvee.functions.text import py_float_text, py_strip, slug
from cuvee.operators.html import Paths, read_pages, to_xml, xp, xp_exists, xp_first, xp_nth
from cuvee.schemas import LISTING_TEXT_COLUMNS

NBSP = "\u00a0"
RAW_COLUMNS = ["page_id"] + LISTING_TEXT_COLUMNS

# URL paths of each site's listing pages; other pages of the site are product pages.
LISTING_PATHS = {
    "twil": "/france.html",
    "cavusvinifera": "/france.html",
    "millesima": "/tous-nos-vins.html",
    "vinsfins": "/vins.html",
}
IDEALWINE_LISTING_PREFIX = "/fr/acheter-du-vin/"
STUB_SITES = ["comptoirdesmillesimes", "vinsetonnants", "vinatis"]
PRODUCT_SITES = ["twil", "cavusvinifera", "millesima", "vinsfins", "idealwine"]

IDEALWINE_ITEMS = "//section[@id='descriptif']//article[@class='prez-3']/ul/li"
GRAPE_ROWS = "//tbody/tr"


def url_path(url: Column) -> Column:
    return F.try_parse_url(url, F.lit("PATH"))


def url_base(url: Column) -> Column:
    """Scheme and host of a URL."""
    return F.concat(F.try_parse_url(url, F.lit("PROTOCOL")), F.lit("://"), F.try_parse_url(url, F.lit("HOST")))


def usable(html: Column) -> Column:
    return html.isNotNull() & (html != "")


def is_listing_page(website: Column, url: Column) -> Column:
    path = url_path(url)
    cond = F.lit(False)
    for site, p in LISTING_PATHS.items():
        cond = cond | ((website == site) & (path == p))
    cond = cond | ((website == "idealwine") & path.startswith(IDEALWINE_LISTING_PREFIX))
    return F.coalesce(cond | website.isin(STUB_SITES), F.lit(False))


def product_pages(pages: DataFrame, sites: list[str]) -> DataFrame:
    """Stored product pages of the given crawlers (non-empty html, not a listing page)."""
    return pages.filter(F.col("website").isin(sites) & usable(F.col("html"))
                        & ~is_listing_page(F.col("website"), F.col("url")))


def _null() -> Column:
    return F.lit(None).cast("string")


def _listing(fields: dict[str, Column]) -> list[Column]:
    return [F.col("page_id")] + [fields.get(c, _null()).alias(c) for c in LISTING_TEXT_COLUMNS]


def _before_last_cl(s: Column) -> Column:
    return F.when(s.rlike("cl"), py_strip(F.regexp_extract(s, "(.*)cl", 1)))


def twil_fields(x: Column | Paths, url: Column) -> dict[str, Column]:
    """Field rules of the twil page template."""
    badge = "//span[@class='badge-color fs-14 gotham-book']"

    def panel_text(cls: str) -> Column:
        return py_strip(xp_nth(x, f"//div[@class='{cls} col-xs-12 col-sm-4']/p/text()", 1))

    def heading_text(cls: str) -> Column:
        return py_strip(xp_nth(x, f"//div[@class='{cls} col-xs-12 col-sm-4']/h2/span/text()", 1))

    return {
        "website_id": xp_first(x, "//input[@name='product']/@value"),
        "name": py_strip(xp_first(x, "//h1[@class='wine-name']/text()")),
        "vintage": xp_first(x, "//span[@itemprop='productionDate']/text()"),
        "winery": xp_first(x, "//span[@itemprop='brand']/text()"),
        "country": F.lit("france"),
        "region": xp_first(x, "(//div[@class='breadcrumbs hidden-xs']/ul/li/a)[3]/text()"),
        "bottle_size": _before_last_cl(xp_nth(x, f"{badge}/text()", -1)),
        "appellation": xp_first(x, "//a[@class='default_color']/text()"),
        "ranking": xp_first(x, "//div[@class='col-md-6 col-xs-6 rate-stars']/div/div/div/@data-rateit-value"),
        "price": xp_first(x, "//div[@class='tarif']//span[@itemprop='price']/@content"),
        "image": F.concat(xp_first(x, "//img[@id='image-main']/@src"), F.lit(","),
                          xp_first(x, "//img[@id='image-0']/@src")),
        "color": F.get(F.split(xp_first(x, f"{badge}/span/@class"), "-", -1), 1),
        "apogee": panel_text("apogee"),
        "grape": heading_text("cepages"),
        "soil": heading_text("terroir"),
        "viticulture": panel_text("culture"),
        "alcool": panel_text("alcool"),
        "url": url,
        "website": F.lit("twil"),
    }


def _pairs(labels: Column, values: Column) -> Column:
    return F.arrays_zip(labels.alias("label"), values.alias("value"))


def _last_value(pairs: Column, test) -> Column:
    """Value of the last pair whose label passes ``test``."""
    hits = F.filter(pairs, lambda p: test(p.getField("label")))
    return F.try_element_at(hits, F.lit(-1)).getField("value")


MILLESIMA_LABELS = {
    "Producteur": "winery", "Région": "region", "Pays": "country", "Appellation": "appellation",
    "Couleur": "color", "Encépagement": "grape", "Environnement": "viticulture", "Alcool": "alcool",
    "Buvabilité": "garde",
}
MILLESIMA_DL = "//dl[@class='row list-group-flush mx-auto w-75']"


def millesima_fields(x: Column | Paths, url: Column) -> dict[str, Column]:
    """Field rules of the millesima page template."""
    name = xp_first(x, "//div[@class='product-name']/h1/text()")
    vintage = F.coalesce(xp_first(x, "//ul[@class='vintage-box-content']/li[@class='active']/a/text()"),
                         F.replace(F.substring_index(name, " ", -1), F.lit('"'), F.lit("")))
    raw_price = F.when(xp_exists(x, "//div[@class='product-price']/span[@class='details']"),
                       xp_nth(x, "//div[@class='product-price']/span[@class='details']/span/text()", -1)) \
        .otherwise(xp_first(x, "//span[@class='offer-price']/text()"))
    price = F.replace(F.split_part(raw_price, F.lit(NBSP), F.lit(1)), F.lit(" "), F.lit(""))
    image = F.coalesce(xp_first(x, "//div[@class='product-img product-full']/img/@src"),
                       xp_first(x, "//div[@class='product-img product-rotate']/div/img/@src"))
    dts, dds = xp(x, f"{MILLESIMA_DL}/dt/text()"), xp(x, f"{MILLESIMA_DL}/dd/text()")
    pairs = F.when(F.size(dts) == F.size(dds), _pairs(dts, dds))
    fields = {"name": name, "vintage": vintage, "price": price, "image": image, "url": url,
              "website": F.lit("millesima")}
    for label, col in MILLESIMA_LABELS.items():
        fields[col] = _last_value(pairs, lambda lab, label=label: lab == label)
    return fields


VINSFINS_LABELS = {
    "Nom": "name", "Millésime": "vintage", "Pays": "country", "Région": "region",
    "Appellation": "appellation", "Domaine": "winery", "Classement": "ranking",
    "garde": "garde", "viticulture": "viticulture", "alcool": "alcool",
}


def detail_lines(lines: Column) -> Column:
    """'label : value' lines → pairs, split at the first ' : '; other lines dropped."""
    kept = F.filter(lines, lambda s: s.contains(" : "))
    return F.transform(kept, lambda s: F.struct(
        F.substring_index(s, " : ", 1).alias("label"),
        F.substring(s, F.length(F.substring_index(s, " : ", 1)) + 4, 1 << 30).alias("value")))


def vinsfins_fields(x: Column | Paths, url: Column) -> dict[str, Column]:
    """Field rules of the vinsfins page template."""
    price = xp_first(x, "//span[@itemprop='price'][@class='regular-price hidden']/text()")
    price = F.regexp_replace(F.regexp_replace(F.replace(price, F.lit(" "), F.lit("")), r"^\t+|\t+$", ""),
                             r"^[\r\n]+|[\r\n]+$", "")
    color = py_strip(F.element_at(F.split(xp_first(x, "//div[@class='product-name-1']/text()"),
                                          r"(?<!B)l(?!a)", -1), -1))
    grape = py_strip(F.substring_index(xp_first(x, "//div[@class='product-name-4']/text()"), ":", -1))
    size_text = xp_first(x, "//div[@class='price-box']/span[@class='par_toto']/text()")
    size = F.when(size_text.rlike(r" Bouteille \((.*)\)"), F.regexp_extract(size_text, r" Bouteille \((.*)\)", 1))
    pairs = detail_lines(xp(x, "//ul[@class='colonne1']/li/text()"))
    fields = {
        "website_id": xp_first(x, "//input[@name='product']/@value"),
        "price": price, "color": color,
        "image": xp_first(x, "//img[@itemprop='image'][@id='image']/@src"),
        "grape": grape, "bottle_size": size, "url": url, "website": F.lit("vinsfins"),
    }
    for label, col in VINSFINS_LABELS.items():
        fields[col] = _last_value(pairs, lambda lab, label=label: lab.contains(label))
    return fields


#: Label, value, and all texts of the elements in a description item.
ITEM_PATHS = ("/li/strong/text()", "/li/text()", "/li//*/text()")


def idealwine_items(items: Column) -> Column:
    """What :data:`ITEM_PATHS` finds in the description items → struct(label, value, texts)."""
    return F.transform(items, lambda f: F.struct(
        F.get(F.get(f, 0), 0).alias("label"), F.get(F.get(f, 1), 0).alias("value"),
        py_strip(F.array_join(F.slice(F.get(f, 2), 2, 1 << 30), "")).alias("texts")))


def idealwine_fields(x: Column | Paths, url: Column, items: Column) -> dict[str, Column]:
    """Field rules of the idealwine lot page template; ``items`` as read by :func:`idealwine_items`."""
    def last(label: str, field: str = "value") -> Column:
        hits = F.filter(items, lambda p: p.getField("label").contains(label))
        return F.try_element_at(hits, F.lit(-1)).getField(field)

    def drop_first(c: Column) -> Column:
        return F.substring(c, 2, 1 << 30)

    src = xp_first(x, "//img[@class='skip-lazy']/@src")
    legends = F.filter(xp(x, "//ul[@class='description-1-legends']/li/text()"), lambda s: s.contains("L"))
    qty = py_strip(F.split_part(last("Quantité"), F.lit(NBSP), F.lit(1))).try_cast("long")
    lot = F.replace(xp_first(x, "//span[@id='input_prix']/text()"), F.lit(" "), F.lit("")).try_cast("long")
    price = py_float_text(F.try_divide(lot.cast("double"), qty.cast("double")))
    return {
        "website_id": F.substring_index(F.substring_index(url, "/", -1), "-", 2),
        "name": xp_first(x, "//div[@class='description-1']//h1/text()"),
        "image": F.concat(F.try_parse_url(url, F.lit("HOST")), src),
        "bottle_size": F.try_element_at(legends, F.lit(-1)),
        "region": last("Région"), "country": last("Country"),
        "color": drop_first(last("Couleur")), "appellation": drop_first(last("Appellation")),
        "apogee": drop_first(last("Apogée")), "winery": drop_first(last("Propriétaire")),
        "vintage": drop_first(last("Millesime")), "ranking": drop_first(last("Classement")),
        "viticulture": F.replace(last("Viticulture"), F.lit(NBSP), F.lit("")),
        "alcool": drop_first(F.split_part(last("Pourcentage"), F.lit(" %"), F.lit(1))),
        "grape": last("Encepagement", "texts"),
        "price": price, "url": url, "website": F.lit("idealwine"),
    }


def _with_xml(pages: DataFrame, blocks: dict[str, str] | None = None) -> DataFrame:
    return to_xml(pages, blocks)


def _read_products(pages: DataFrame, paths: dict[str, Paths]) -> DataFrame:
    """Pages with what their website's ``paths`` find, and idealwine's description items."""
    item = Paths(F.lit(None))
    for path in ITEM_PATHS:
        item.values(path)
    x = read_pages(pages, paths, {"idealwine": (IDEALWINE_ITEMS, item)})
    return x.withColumn("items", idealwine_items(F.col("blocks")))


SITE_FIELDS = {
    "twil": twil_fields, "cavusvinifera": twil_fields, "millesima": millesima_fields, "vinsfins": vinsfins_fields,
    "idealwine": lambda x, url: idealwine_fields(x, url, F.col("items")),
}


def extract_twil(pages: DataFrame, sites=("twil",)) -> DataFrame:
    return extract_products(pages, sites)


def extract_millesima(pages: DataFrame) -> DataFrame:
    return extract_products(pages, ["millesima"])


def extract_vinsfins(pages: DataFrame) -> DataFrame:
    return extract_products(pages, ["vinsfins"])


def extract_idealwine(pages: DataFrame) -> DataFrame:
    return extract_products(pages, ["idealwine"])


def extract_products(pages: DataFrame, sites=tuple(PRODUCT_SITES)) -> DataFrame:
    """Raw listing rows of the product pages of the given retailers, all read in one pass."""
    site = F.col("website")
    paths = {s: Paths(F.col("found")) for s in sites}
    per_site = {s: SITE_FIELDS[s](paths[s], F.col("url")) for s in sites}
    cols = [F.col("page_id")]
    for c in LISTING_TEXT_COLUMNS:
        e = None
        for s, fields in per_site.items():
            v = fields.get(c, _null())
            e = F.when(site == s, v) if e is None else e.when(site == s, v)
        cols.append(e.alias(c))
    return _read_products(product_pages(pages, list(sites)), paths).select(*cols)


# Attribute pairs ------------------------------------------------------------

def attribute_pairs(pages: DataFrame) -> DataFrame:
    """(page_id, website, pos, label, value) of product page attribute lists, unstripped."""
    pp = product_pages(pages, ["millesima", "vinsfins", "idealwine"])
    paths = {s: Paths(F.col("found")) for s in ("millesima", "vinsfins")}
    dts, dds = (xp(paths["millesima"], f"{MILLESIMA_DL}/{tag}/text()") for tag in ("dt", "dd"))
    n = F.least(F.size(dts), F.size(dds))
    mill = F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.struct(F.get(dts, i).alias("label"),
                                                                       F.get(dds, i).alias("value")))
    mill = F.when(n > 0, mill).otherwise(F.array().cast("array<struct<label:string,value:string>>"))
    vins = detail_lines(xp(paths["vinsfins"], "//ul[@class='colonne1']/li/text()"))
    ideal = F.transform("items",
                        lambda p: F.struct(p.getField("label").alias("label"), p.getField("value").alias("value")))
    pairs = (F.when(F.col("website") == "millesima", mill).when(F.col("website") == "vinsfins", vins)
             .otherwise(ideal))
    e = _read_products(pp, paths).select("page_id", "website", F.posexplode(pairs).alias("pos", "p"))
    return e.select("page_id", "website", F.col("pos").cast("int").alias("pos"),
                    F.col("p.label").alias("label"), F.col("p.value").alias("value"))


# Listing pages ----------------------------------------------------------------

def listing_pages(pages: DataFrame) -> DataFrame:
    return pages.filter(F.col("html").isNotNull() & is_listing_page(F.col("website"), F.col("url")))


def product_links(pages: DataFrame) -> DataFrame:
    """(page_id, website, pos, link): product URLs of every listing page, in page order."""
    site, base = F.col("website"), url_base(F.col("url"))
    paths = {s: Paths(F.col("found")) for s in (*PRODUCT_SITES, *STUB_SITES)}
    paths["cavusvinifera"] = paths["twil"]
    twil = xp(paths["twil"], "//a[@class='no-text-decoration no_focus']/@href")
    mill = F.transform(xp(paths["millesima"], "//a[@class='MillesimaLink-module__inline-link MillesimaLink-module__large']/@href"),
                       lambda h: F.concat(base, F.lit("/"), h))
    vins = xp(paths["vinsfins"], "//div[@class='product-info']/a/@href")
    ideal = F.transform(xp(paths["idealwine"], "//a[@class='truncatetype']/@href"), lambda h: F.concat(base, h))
    for s in STUB_SITES:
        stub = xp(paths[s], "//*[@data-product]//a/@href")
    links = (F.when(site.isin("twil", "cavusvinifera"), twil).when(site == "millesima", mill)
             .when(site == "vinsfins", vins).when(site == "idealwine", ideal).otherwise(stub))
    e = read_pages(listing_pages(pages), paths).select("page_id", "website", F.posexplode(links).alias("pos", "link"))
    return e.withColumn("pos", F.col("pos").cast("int"))


def next_page_url(xml: Column, site: Column, url: Column) -> Column:
    base = url_base(url)

    def plus_one(text: Column) -> Column:
        return (py_strip(text).try_cast("long") + 1).cast("string")

    twil_href = xp_first(xml, "//a[@class=' border-nav next_page_link next i-next']/@href")
    twil = F.when(twil_href.rlike("p="), F.concat(base, F.lit("/france.html?p="),
                                                 F.regexp_extract(twil_href, "p=(.*)", 1)))
    mill_n = plus_one(xp_first(xml, "//li[@class='PaginationV2-module__page-item PaginationV2-module__active']/text()"))
    mill = F.concat(base, F.lit("/tous-nos-vins.html?page="), mill_n)
    vins = F.concat(base, F.lit("/vins.html?p="), plus_one(xp_first(xml, "//li[@class='current']/text()")))
    ideal_href = xp_first(xml, "//ol[@class='pagingV2']/li[11]/a/@href")
    ideal = F.when(ideal_href.rlike(r"\((.*)\)"), F.concat(base, F.lit("/fr/acheter-du-vin/page-"),
                                                          F.regexp_extract(ideal_href, r"\((.*)\)", 1),
                                                          F.lit(".jsp")))
    return (F.when(site.isin("twil", "cavusvinifera"), twil).when(site == "millesima", mill)
            .when(site == "vinsfins", vins).when(site == "idealwine", ideal))


def next_page_links(pages: DataFrame) -> DataFrame:
    """(page_id, website, url, next_url) of the paginated retailers' listing pages."""
    lp = listing_pages(pages).filter(~F.col("website").isin(STUB_SITES))
    x = _with_xml(lp)
    return x.select("page_id", "website", "url",
                    next_page_url(F.col("xml"), F.col("website"), F.col("url")).alias("next_url"))


# Dictionary pages ---------------------------------------------------------------

def grape_cells(pages: DataFrame) -> DataFrame:
    """(page_id, pos, name, variants) of the first cell of every table row, from position 2 on."""
    gp = pages.filter((F.col("website") == "grapes") & usable(F.col("html")))
    x = _with_xml(gp, {"rows": GRAPE_ROWS})
    cells = F.filter(F.col("rows"), lambda r: xp_exists(r, "/tr/td"))
    cells = F.transform(cells, lambda r: F.struct(xp_first(r, "/tr/td[1]/a/text()").alias("name"),
                                                  xp_first(r, "/tr/td[1]/ul/li/text()").alias("variants")))
    e = x.select("page_id", F.posexplode(cells).alias("pos", "c"))
    return e.filter(F.col("pos") >= 2).select(
        "page_id", F.col("pos").cast("int").alias("pos"), F.col("c.name").alias("name"),
        F.col("c.variants").alias("variants"))


def extract_grapes(pages: DataFrame) -> DataFrame:
    """(page_id, pos, name, code, variants) of grape list pages; empty names and '↑↑' skipped."""
    c = grape_cells(pages).filter(F.col("name").isNotNull() & (F.col("name") != "") & (F.col("name") != "↑↑"))
    return c.select("page_id", "pos", "name", slug(F.col("name")).alias("code"), "variants")


def carry_variants(grapes: DataFrame) -> DataFrame:
    """A name without variants inherits the latest earlier ones of the same page row."""
    from pyspark.sql import Window
    w = Window.partitionBy("page_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    return grapes.withColumn("variants", F.last("variants", ignorenulls=True).over(w))


# Embedded JSON ----------------------------------------------------------------

def _product_elements(pages: DataFrame) -> DataFrame:
    """(page_id, website, pos, product, link): elements with a data-product attribute, and the first link inside each.

    Attributes and links are read as one list in document order, so that an element without a link has none.
    """
    sp = pages.filter(F.col("website").isin(STUB_SITES) & F.col("html").isNotNull())
    both = "//*[@data-product]/@data-product | //*[@data-product]//a/@href"
    paths = Paths(F.col("found"))
    products, values = xp(paths, "//*[@data-product]/@data-product"), xp(paths, both)
    x = read_pages(sp, {s: paths for s in STUB_SITES}).select(
        "page_id", "website", products.alias("products"), values.alias("values"))
    no_links = F.array().cast("array<string>")

    def read(links: Column, value: Column) -> Column:
        """Start the next element at its attribute; a link belongs to the element before it, unless that has one."""
        at = F.size(links)
        return F.when(value == F.get("products", at), F.concat(links, F.array(F.lit(None).cast("string")))).when(
            F.get(links, at - 1).isNull(), F.concat(F.slice(links, 1, at - 1), F.array(value))).otherwise(links)

    links = F.aggregate("values", no_links, read)
    pairs = F.arrays_zip(F.col("products").alias("product"), links.alias("link"))
    return x.where(F.size("products") > 0).select("page_id", "website", F.posexplode(pairs).alias("pos", "p")).select(
        "page_id", "website", F.col("pos").cast("int").alias("pos"), F.col("p.product").alias("product"), F.col("p.link").alias("link"))


#: Marks the numbers of a JSON text while they are kept as text.
_MARK = "\ue000"


def product_values(product: str) -> Column:
    """The top-level keys of a JSON object with their values as text; NULL if the text is no valid JSON object.

    The parser drops trailing zeros of numbers, so they are read as marked texts.
    """
    outside_strings = r'(?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+'
    quoted = F.regexp_replace(product, rf"\G({outside_strings})(-?[0-9][0-9.eE+-]*+)", f'$1"{_MARK}$2{_MARK}"')
    values = F.when(is_json(product), F.from_json(quoted, "map<string,string>"))
    return F.transform_values(values, lambda _, v: F.regexp_replace(v, f'"?{_MARK}([^{_MARK}]*){_MARK}"?', "$1"))


def embedded_products(pages: DataFrame) -> DataFrame:
    """(page_id, website, pos, key, value) of the JSON in data-product attributes."""
    return _product_elements(pages).select("page_id", "website", "pos", F.explode(product_values("product")).alias("key", "value"))


#: Keys of embedded product data and the listing columns they fill.
PRODUCT_KEYS = {"id": "website_id", "name": "name", "price": "price", "brand": "winery"}


def extract_embedded(pages: DataFrame) -> DataFrame:
    """Raw listing rows of the shops that keep their product data on listing pages, with page_id and pos."""
    x = _product_elements(pages).withColumn("values", product_values("product")).where(F.size("values") > 0)
    fields = {column: F.col("values")[key] for key, column in PRODUCT_KEYS.items()}
    fields |= {"url": F.col("link"), "website": F.col("website")}
    return x.select("page_id", "pos", *[fields.get(c, _null()).alias(c) for c in LISTING_TEXT_COLUMNS])
