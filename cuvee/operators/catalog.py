"""Catalog API payloads → flat catalog tables.

Explore responses are parsed once with an explicit nested schema (``from_json``),
exploded to one row per match, and joined to their vintage details and bottle
images by key — the per-match HTTP requests of a crawler become equi-joins.
"Latest" and "first seen" choices are aggregations (``max_by`` / ``min_by``)
rather than windows, so a vintage id that recurs everywhere is combined
map-side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee.functions.payloads import is_json, read_json
from cuvee.schemas import DETAIL_BODY, EXPLORE_BODY

PNG_MAGIC = "89504E470D0A1A0A"
JPEG_MAGIC = "FFD8FF"

CATALOG_COLUMNS = ["website_id", "winery", "name", "vintage", "region", "country", "grapes", "rating",
                   "price", "discounted_from", "image", "image_label", "top_list_rankings", "url"]


def parse_explore(explore: DataFrame) -> DataFrame:
    """Add ``matches`` (NULL when the body is not valid JSON or lacks the array)."""
    valid = F.when(is_json("body"), F.col("body"))
    parsed = read_json(valid, EXPLORE_BODY, printed=("year",))
    return explore.withColumn("matches", parsed.getField("explore_vintage").getField("matches"))


def explode_matches(explore: DataFrame) -> DataFrame:
    """One row per match: fetch_id, page, url, fetched_at, pos and the match struct ``m``."""
    p = parse_explore(explore)
    return p.select("fetch_id", "page", "url", "fetched_at",
                    F.posexplode("matches").alias("pos", "m")).withColumn("pos", F.col("pos").cast("int"))


def typed_matches(explore: DataFrame) -> DataFrame:
    """Typed columns of every match, values as stored."""
    m = explode_matches(explore)
    v = F.col("m.vintage")
    return m.select(
        "fetch_id", "page", "pos",
        v.getField("id").alias("vintage_id"), v.getField("name").alias("vintage_name"),
        v.getField("year").alias("year"), v.getField("wine").getField("id").alias("wine_id"),
        v.getField("wine").getField("type_id").alias("type_id"),
        F.col("m.price.amount").alias("price"), F.col("m.price.discounted_from").alias("discounted_from"),
        v.getField("statistics").getField("ratings_average").alias("rating"),
        v.getField("statistics").getField("ratings_count").alias("ratings_count"),
    )


def first_seen_matches(explore: DataFrame) -> DataFrame:
    """One match per vintage id: the first in (page, fetch_id, pos) order, as ``m``."""
    m = explode_matches(explore).filter(F.col("m.vintage.id").isNotNull())
    return (m.groupBy(F.col("m.vintage.id").alias("vintage_id"))
            .agg(F.min_by(F.struct("m", "url", "page", "fetch_id", "pos"),
                          F.struct("page", "fetch_id", "pos")).alias("f"))
            .select("vintage_id", "f.*"))


def _falsy_null(c: Column, kind: str) -> Column:
    zero = F.lit("") if kind == "string" else F.lit(0)
    return F.when(c == zero, F.lit(None)).otherwise(c)


def names_of(arr: Column) -> Column:
    return F.transform(arr, lambda x: x.getField("name"))


def catalog_rows(first: DataFrame, keep: list[str] | tuple = ()) -> DataFrame:
    """The 14-column catalog row of each first-seen match (falsy scalars as NULL)."""
    v = F.col("m.vintage")
    w = v.getField("wine")
    cols = {
        "website_id": _falsy_null(v.getField("id"), "long"),
        "winery": _falsy_null(w.getField("winery").getField("name"), "string"),
        "name": _falsy_null(w.getField("name"), "string"),
        "vintage": _falsy_null(v.getField("year"), "string"),
        "region": _falsy_null(w.getField("region").getField("name"), "string"),
        "country": _falsy_null(w.getField("region").getField("country").getField("name"), "string"),
        "grapes": names_of(w.getField("style").getField("grapes")),
        "rating": _falsy_null(v.getField("statistics").getField("ratings_average"), "double"),
        "price": _falsy_null(F.col("m.price.amount"), "double"),
        "discounted_from": _falsy_null(F.col("m.price.discounted_from"), "double"),
        "image": _falsy_null(v.getField("image").getField("variations").getItem("bottle_medium"), "string"),
        "image_label": _falsy_null(v.getField("image").getField("location"), "string"),
        "top_list_rankings": F.transform(v.getField("top_list_rankings"),
                                         lambda x: x.getField("top_list").getField("name")),
        "url": _falsy_null(F.col("m.price.url"), "string"),
    }
    return first.select(*[c.alias(k) for k, c in cols.items()],
                        w.getField("type_id").alias("type_id"),
                        w.getField("style").alias("style"),
                        image_url(v).alias("img_url"), *keep)


def catalog(explore: DataFrame) -> DataFrame:
    """Catalog rows with the helper columns ``type_id``, ``style`` and ``img_url``."""
    return catalog_rows(first_seen_matches(explore))


def flatten_catalog(explore: DataFrame) -> DataFrame:
    """The 14-column catalog: one row per vintage, first sighting wins."""
    return catalog(explore).select(*CATALOG_COLUMNS)


def filter_catalog(explore: DataFrame, type_ids=(1,), countries=None, min_rating: float = 3.5,
                   price_range: tuple[float, float] = (7, 30)) -> DataFrame:
    """Catalog vintages passing the type, country, rating and price predicates (bounds inclusive)."""
    c = catalog(explore)
    cond = F.col("type_id").isin(list(type_ids)) & (F.col("rating") >= min_rating) & \
        F.col("price").between(price_range[0], price_range[1])
    if countries is not None:
        cond = cond & F.col("country").isin(list(countries))
    return c.filter(F.coalesce(cond, F.lit(False))).select(*CATALOG_COLUMNS)


def top_discounts(explore: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` largest discounts ``1 - price / discounted_from``, ties by website_id."""
    c = flatten_catalog(explore).filter(
        F.col("price").isNotNull() & F.col("discounted_from").isNotNull() & (F.col("discounted_from") > 0))
    c = c.withColumn("discount", 1 - F.col("price") / F.col("discounted_from"))
    top = c.orderBy(F.desc("discount"), "website_id").limit(k)
    from pyspark.sql import Window
    return top.select(F.row_number().over(Window.orderBy(F.desc("discount"), "website_id")).cast("int").alias("rank"),
                      "website_id", "name", "vintage", "price", "discounted_from", "discount")


def latest_explore_fetch(explore: DataFrame) -> DataFrame:
    """Per requested page: fetches, usable fetches and the latest usable one."""
    p = parse_explore(explore).withColumn("usable", F.col("matches").isNotNull())
    key = F.when(F.col("usable"), F.struct("fetched_at", "fetch_id"))
    return p.groupBy("page").agg(
        F.count("*").alias("fetches"),
        F.sum(F.col("usable").cast("long")).alias("usable"),
        F.max_by(F.struct("fetch_id", "fetched_at", F.size("matches").alias("n")), key).alias("b"),
    ).select("page", "fetches", "usable", F.col("b.fetch_id").alias("fetch_id"),
             F.col("b.fetched_at").alias("fetched_at"), F.col("b.n").cast("int").alias("matches"))


def image_url(vintage: Column) -> Column:
    """'http://' + bottle image (or image location) without leading slashes."""
    img = vintage.getField("image")
    src = F.coalesce(img.getField("variations").getItem("bottle_medium"), img.getField("location"))
    return F.when(src.isNotNull(), F.concat(F.lit("http://"), F.regexp_replace(src, "^/+", "")))


# Details and images ------------------------------------------------------

def latest_details(details: DataFrame) -> DataFrame:
    """Per vintage id: the valid detail body with the latest fetched_at (ties: greatest body)."""
    valid = details.filter(is_json("body"))
    d = valid.groupBy("vintage_id").agg(F.max_by("body", F.struct("fetched_at", "body")).alias("body"))
    return d.select("vintage_id", read_json(F.col("body"), DETAIL_BODY).getField("vintage").alias("detail"))


def best_images(images: DataFrame) -> DataFrame:
    """Per URL: the longest non-NULL downloaded content (of equally long ones, always the same)."""
    return (images.filter(F.col("img_content").isNotNull())
            .groupBy("img_url")
            .agg(F.max_by("img_content", F.struct(F.length("img_content"), F.xxhash64("img_content"))).alias("img_content")))


def join_details(matches: DataFrame, details: DataFrame) -> DataFrame:
    """Left-join each match to its latest detail on vintage id."""
    return matches.join(latest_details(details), F.col("m.vintage.id") == F.col("vintage_id"), "left").drop("vintage_id")


def join_images(df: DataFrame, images: DataFrame) -> DataFrame:
    """Left-join rows to the best downloaded content of their ``img_url``."""
    return df.join(best_images(images), "img_url", "left")


def _joined_names(arr: Column) -> Column:
    j = F.array_join(names_of(arr), "|")
    return F.when(F.size(arr) > 0, j)


def listing_fr(explore: DataFrame, details: DataFrame, website: str = "vivino") -> DataFrame:
    """One French listing row per match, with its detail's grapes and alcohol."""
    m = join_details(explode_matches(explore), details)
    v = F.col("m.vintage")
    w = v.getField("wine")
    null = F.lit(None).cast("string")
    return m.select(
        "fetch_id", "pos",
        v.getField("name").alias("name"),
        w.getField("region").getField("country").getField("name").alias("pays"),
        w.getField("winery").getField("name").alias("domaine"),
        null.alias("producteur"), null.alias("appellation"), null.alias("millesime"), null.alias("color"),
        _joined_names(F.col("detail.wine.grapes")).alias("cepage"),
        F.col("detail.wine.alcohol").cast("string").alias("degre_alcool"),
        w.getField("style").getField("name").alias("viticulture"),
        null.alias("apogee"), null.alias("price"), null.alias("classement"),
        null.alias("note_wa"), null.alias("note_wd"), null.alias("note_ws"), null.alias("note_jmq"),
        F.lit(website).alias("website"), F.col("url"),
    )


def red_wines(explore: DataFrame, details: DataFrame, images: DataFrame) -> DataFrame:
    """One 13-column red wine row per match, enriched with detail and bottle image."""
    m = join_details(explode_matches(explore), details)
    v = F.col("m.vintage")
    w = v.getField("wine")
    m = m.withColumn("img_url", image_url(v))
    m = join_images(m, images)
    return m.select(
        "fetch_id", "pos",
        v.getField("name").alias("title"),
        v.getField("statistics").getField("ratings_average").alias("grade"),
        v.getField("statistics").getField("ratings_count").alias("score"),
        w.getField("region").getField("country").getField("name").alias("country"),
        "img_url", "img_content",
        w.getField("winery").getField("name").alias("winery"),
        w.getField("region").getField("name").alias("region"),
        w.getField("style").getField("name").alias("regional_styles"),
        _joined_names(w.getField("style").getField("food")).alias("food"),
        _joined_names(F.col("detail.wine.grapes")).alias("grapes"),
        F.col("detail.wine.style.acidity").alias("acidity"),
        F.col("detail.wine.alcohol").alias("alcohol"),
    )


def is_image(content: Column) -> Column:
    h = F.hex(F.substring(content, 1, 8))
    return F.coalesce(h.startswith(PNG_MAGIC) | h.startswith(JPEG_MAGIC), F.lit(False))


def image_audit(images: DataFrame) -> DataFrame:
    """Per URL: downloads, status ('ok', 'empty', 'not_image') and the image size."""
    ok = is_image(F.col("img_content"))
    g = images.groupBy("img_url").agg(
        F.count("*").alias("downloads"),
        F.max(ok.cast("int")).alias("ok"),
        F.max(F.coalesce(F.length("img_content"), F.lit(0))).alias("any_bytes"),
        F.max(F.when(ok, F.length("img_content"))).alias("bytes"),
    )
    status = F.when(F.col("ok") == 1, "ok").when(F.col("any_bytes") == 0, "empty").otherwise("not_image")
    return g.select("img_url", "downloads", status.alias("status"),
                    F.when(F.col("ok") == 1, F.col("bytes")).cast("long").alias("bytes"))


def missing_details(explore: DataFrame, details: DataFrame, images: DataFrame) -> DataFrame:
    """Vintages that still need a detail request or an image download.

    The matches of one vintage can name different images; ``img_url`` is the first one without a
    download, or the first of all if none is missing.
    """
    m = explode_matches(explore).select(
        F.col("m.vintage.id").alias("vintage_id"), image_url(F.col("m.vintage")).alias("img_url"),
        F.struct("page", "fetch_id", "pos").alias("seen")).filter(F.col("vintage_id").isNotNull())
    have_detail = (details.filter(is_json("body") & F.from_json("body", DETAIL_BODY).getField("vintage").isNotNull())
                   .select("vintage_id").distinct().withColumn("has_detail", F.lit(True)))
    have_image = (images.filter(is_image(F.col("img_content"))).select("img_url").distinct()
                  .withColumn("has_image", F.lit(True)))
    missing = F.col("img_url").isNotNull() & F.col("has_image").isNull()
    g = m.join(have_image, "img_url", "left").groupBy("vintage_id").agg(
        F.min_by("img_url", F.when(missing, F.col("seen"))).alias("first_missing"),
        F.min_by("img_url", F.when(F.col("img_url").isNotNull(), F.col("seen"))).alias("first_url"))
    out = g.join(have_detail, "vintage_id", "left").select(
        "vintage_id", F.coalesce("first_missing", "first_url").alias("img_url"),
        F.col("has_detail").isNull().alias("need_detail"), F.col("first_missing").isNotNull().alias("need_image"))
    return out.filter(F.col("need_detail") | F.col("need_image"))


# Catalog reports ---------------------------------------------------------

def rating_by_region(explore: DataFrame) -> DataFrame:
    c = flatten_catalog(explore)
    return c.groupBy("country", "region").agg(
        F.count("*").alias("vintages"), F.count("rating").alias("rated"), F.avg("rating").alias("avg_rating"),
        F.avg("price").alias("avg_price"), F.min("price").alias("min_price"), F.max("price").alias("max_price"))


def top_list_membership(explore: DataFrame) -> DataFrame:
    c = flatten_catalog(explore)
    e = c.select("website_id", "rating", F.explode(F.array_distinct("top_list_rankings")).alias("top_list"))
    return e.groupBy("top_list").agg(F.countDistinct("website_id").alias("vintages"),
                                     F.avg("rating").alias("avg_rating"))


def food_pairing(explore: DataFrame) -> DataFrame:
    c = catalog(explore)
    e = c.filter(F.col("style").isNotNull()).select(
        F.col("style.name").alias("style"), F.explode(F.array_distinct(names_of(F.col("style.food")))).alias("food"))
    return e.groupBy("style", "food").agg(F.count("*").alias("vintages"))
