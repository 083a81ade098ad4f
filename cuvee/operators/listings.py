"""Listing tables across retailers: typed view, deduplication, current state, history
and price comparisons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuvee.functions.text import MISSING_SPELLINGS, all_digits, name_key, py_strip, py_title
from cuvee.operators import cleaning
from cuvee.operators.components import connected_components
from cuvee.operators.similar_names import similar_names
from cuvee.schemas import FRENCH_LISTING_COLUMNS, LISTING_FIELD_COLUMNS, LISTING_TEXT_COLUMNS
from cuvee.session import work_dir

_NUMBER = r"([0-9]+(?:\.[0-9]+)?)"


def first_number(col: Column) -> Column:
    """First decimal number in a text, ',' read as '.'; NULL when there is none."""
    s = F.replace(col, F.lit(","), F.lit("."))
    return F.when(s.rlike("[0-9]"), F.regexp_extract(s, _NUMBER, 1))


def checked_all(raw: DataFrame, grapes: DataFrame) -> DataFrame:
    """Cleaned rows of every retailer with check columns; twil rows only lose their missing values."""
    twil = cleaning.normalize_nulls(cleaning.filter_website(raw, "twil"))
    twil = cleaning.validate_rows(twil).withColumnRenamed("id", "source_id")
    parts = [cleaning.clean_millesima(raw), cleaning.clean_vinsfins(raw),
             cleaning.clean_idealwine(raw, grapes), twil]
    out = None
    for p in parts:
        p = p.select(*cleaning.CLEANED_COLUMNS, "long_columns", "rejected")
        out = p if out is None else out.unionByName(p)
    return out


def cleaned_all(raw: DataFrame, grapes: DataFrame) -> DataFrame:
    """Accepted cleaned rows of every retailer."""
    return cleaning.accepted(checked_all(raw, grapes))


def typed_view(raw: DataFrame, grapes: DataFrame) -> DataFrame:
    """One typed row per kept listing: decimal price, liters, integer vintage, numeric alcohol."""
    c = cleaned_all(raw, grapes)
    site = F.col("website")
    size_num = first_number(F.col("bottle_size")).try_cast("double")
    liters = (F.when(site.isin("vinsfins", "idealwine"), F.col("bottle_size").try_cast("double"))
              .when(site == "twil", size_num / 100))
    price = F.round(first_number(F.col("price")).try_cast("decimal(38,10)"), 2).try_cast("decimal(12,2)")
    return c.select(
        F.col("source_id").alias("id"), "website", "website_id", "name", "winery", "country", "region", "color",
        "grape", F.when(all_digits(F.col("vintage")), F.col("vintage").try_cast("int")).alias("vintage"),
        liters.alias("liters"), first_number(F.col("alcool")).try_cast("double").alias("alcohol"),
        price.alias("price"))


def dedup_raw(raw: DataFrame) -> DataFrame:
    """Exact copies (all 20 text columns equal, NULL = NULL) collapse to the smallest id."""
    return raw.groupBy(*LISTING_TEXT_COLUMNS).agg(F.min("id").alias("id"), F.count("*").alias("copies")) \
        .select("id", *LISTING_TEXT_COLUMNS, "copies")


def union_sources(raw: DataFrame, french: DataFrame) -> DataFrame:
    """Retailer rows and catalog French listings in the raw listing columns."""
    renames = {"pays": "country", "domaine": "winery", "millesime": "vintage", "cepage": "grape",
               "degre_alcool": "alcool", "classement": "ranking"}
    keep = {"name", "appellation", "color", "viticulture", "apogee", "price", "website", "url"}
    cat = {}
    for c in FRENCH_LISTING_COLUMNS:
        if c in renames:
            cat[renames[c]] = F.col(c)
        elif c in keep:
            cat[c] = F.col(c)
    retailer = raw.select(F.lit("retailer").alias("source"), F.col("id").alias("source_id"), *LISTING_TEXT_COLUMNS)
    catalog = french.select(F.lit("catalog").alias("source"), F.lit(None).cast("long").alias("source_id"),
                            *[cat.get(c, F.lit(None).cast("string")).alias(c) for c in LISTING_TEXT_COLUMNS])
    return retailer.unionByName(catalog)


# Current listings ------------------------------------------------------------

CURRENT_COLUMNS = ["id", "first_id", "versions"] + LISTING_TEXT_COLUMNS


def current_from_raw(raw: DataFrame) -> DataFrame:
    """Latest crawl of each (website, website_id), with versions and first id."""
    n = cleaning.normalize_nulls(raw).filter(F.col("website_id").isNotNull())
    payload = F.struct(*[F.col(c) for c in ["id"] + LISTING_TEXT_COLUMNS])
    g = n.groupBy("website", "website_id").agg(
        F.max_by(payload, F.col("id")).alias("r"), F.min("id").alias("first_id"), F.count("*").alias("versions"))
    return g.select(F.col("r.id").alias("id"), "first_id", "versions",
                    *[F.col(f"r.{c}").alias(c) for c in LISTING_TEXT_COLUMNS])


def merge_current(current: DataFrame | None, new_raw: DataFrame) -> DataFrame:
    """Merge newly appended raw rows into a current-listings table (update or insert by key)."""
    delta = current_from_raw(new_raw)
    if current is None:
        return delta
    a = current.alias("a")
    b = delta.alias("b")
    j = a.join(b, ["website", "website_id"], "full_outer")
    take_b = F.col("b.id").isNotNull() & (F.col("a.id").isNull() | (F.col("b.id") > F.col("a.id")))
    cols = [F.when(take_b, F.col(f"b.{c}")).otherwise(F.col(f"a.{c}")).alias(c)
            for c in LISTING_TEXT_COLUMNS if c not in ("website", "website_id")]
    return j.select(
        F.greatest("a.id", "b.id").alias("id"), F.least("a.first_id", "b.first_id").alias("first_id"),
        (F.coalesce("a.versions", F.lit(0)) + F.coalesce("b.versions", F.lit(0))).alias("versions"),
        "website", "website_id", *cols).select(*CURRENT_COLUMNS)


def price_history(raw: DataFrame) -> DataFrame:
    """Price versions per product: (website, website_id, from_id, to_id, price, crawls)."""
    n = cleaning.normalize_nulls(raw).filter(F.col("website_id").isNotNull()).select(
        "website", "website_id", "id", "price")
    w = Window.partitionBy("website", "website_id").orderBy("id")
    prev = F.lag("price").over(w)
    first = F.row_number().over(w) == 1
    n = n.withColumn("start", first | ~F.col("price").eqNullSafe(prev))
    n = n.withColumn("version", F.sum(F.col("start").cast("long")).over(w))
    v = n.groupBy("website", "website_id", "version").agg(
        F.min("id").alias("from_id"), F.count("*").alias("crawls"), F.min_by("price", "id").alias("price"))
    wv = Window.partitionBy("website", "website_id").orderBy("version")
    return v.select("website", "website_id", "from_id", F.lead("from_id").over(wv).alias("to_id"), "price", "crawls")


# Comparisons ---------------------------------------------------------------------

def cross_retailer_prices(typed: DataFrame) -> DataFrame:
    """Wines (winery key, vintage) offered by two or more retailers and their price range."""
    t = typed.filter(F.col("price").isNotNull() & F.col("vintage").isNotNull() & F.col("winery").isNotNull()
                     & (F.col("liters").isNull() | (F.col("liters") == 0.75)))
    t = t.withColumn("winery_key", name_key(F.col("winery")))
    g = t.groupBy("winery_key", "vintage").agg(
        F.countDistinct("website").alias("websites"), F.count("*").alias("listings"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.min_by("website", F.struct("price", "website")).alias("cheapest"))
    return g.filter(F.col("websites") >= 2).select(
        "winery_key", "vintage", "websites", "listings", "min_price", "max_price",
        (F.col("max_price") - F.col("min_price")).cast("decimal(12,2)").alias("spread"), "cheapest")


def price_per_liter(typed: DataFrame) -> DataFrame:
    t = typed.filter(F.col("price").isNotNull() & (F.col("liters") > 0)).withColumn(
        "per_liter", F.col("price").cast("double") / F.col("liters"))
    return t.groupBy("website", "color").agg(
        F.count("*").alias("listings"), F.avg("per_liter").alias("avg_per_liter"),
        F.min("per_liter").alias("min_per_liter"), F.max("per_liter").alias("max_per_liter"))


def unpivot_counts(g: DataFrame, keys: list[str], columns: list[str], metrics: list[str]) -> DataFrame:
    """Wide per-key metric columns ``{column}__{metric}`` → one row per (keys, column)."""
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), *[F.col(f"{c}__{m}").alias(m) for m in metrics]) for c in columns]))
    return g.select(*keys, rows.alias("r")).select(*keys, "r.*")


def quality_profile(raw: DataFrame) -> DataFrame:
    """Per (website, column): rows, true NULLs, missing spellings, over-long values, apostrophes.

    One aggregation with conditional counts per column (map-side combined), then
    the small per-website result is unpivoted.
    """
    aggs = [F.count("*").alias("rows")]
    for c in LISTING_FIELD_COLUMNS:
        col = F.col(c)
        aggs += [F.count(F.when(col.isNull(), 1)).alias(f"{c}__nulls"),
                 F.count(F.when(col.isin(list(MISSING_SPELLINGS)), 1)).alias(f"{c}__sentinels"),
                 F.count(F.when(F.length(col) > cleaning.MAX_LEN, 1)).alias(f"{c}__too_long"),
                 F.count(F.when(col.contains("'"), 1)).alias(f"{c}__apostrophes")]
    g = raw.groupBy("website").agg(*aggs)
    out = unpivot_counts(g, ["website", "rows"], LISTING_FIELD_COLUMNS, ["nulls", "sentinels", "too_long", "apostrophes"])
    return out.select("website", "column", "rows", "nulls", "sentinels", "too_long", "apostrophes")


def extraction_coverage(rows: DataFrame) -> DataFrame:
    """Per (website, column) of extracted rows: pages, filled values and their share."""
    aggs = [F.count("*").alias("pages")]
    for c in LISTING_FIELD_COLUMNS:
        aggs.append(F.count(F.when(F.col(c).isNotNull() & (F.col(c) != ""), 1)).alias(f"{c}__filled"))
    g = rows.groupBy("website").agg(*aggs)
    out = unpivot_counts(g, ["website", "pages"], LISTING_FIELD_COLUMNS, ["filled"])
    return out.select("website", "column", "pages", "filled", (F.col("filled") / F.col("pages")).alias("share"))


def approx_distinct_products(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows per website (exact) and a HyperLogLog++ estimate of distinct website_id texts."""
    pid = F.when(~F.col("website_id").isin(list(MISSING_SPELLINGS)), F.col("website_id"))
    return raw.groupBy("website").agg(F.count("*").alias("rows"),
                                      F.approx_count_distinct(pid, rsd).alias("est_products"))


def approx_price_percentiles(typed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile price per website (rank error about n / accuracy)."""
    t = typed.filter(F.col("price").isNotNull())
    g = t.groupBy("website").agg(F.count("*").alias("n"),
                                 F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy).alias("p"))
    return g.select("website", "n", *[F.col("p")[i].cast("decimal(12,2)").alias(n)
                                      for i, n in enumerate(["p50", "p90", "p99"])])


def retailer_catalog_match(typed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Retailer listings joined to catalog vintages of the same winery and vintage year.

    The catalog side is aggregated per (winery key, year) before the join, so a
    popular key adds one row, not one per catalog vintage.
    """
    r = typed.filter(F.col("winery").isNotNull() & F.col("vintage").isNotNull()).select(
        "id", "website", name_key(F.col("winery")).alias("k"), F.col("vintage").alias("y"))
    c = catalog.filter(F.col("winery").isNotNull() & all_digits(F.col("vintage"))).select(
        name_key(F.col("winery")).alias("k"), F.col("vintage").try_cast("int").alias("y"), "rating", "price")
    g = c.groupBy("k", "y").agg(F.count("*").alias("matches"), F.max("rating").alias("best_rating"),
                                F.min("price").alias("min_catalog_price"))
    return r.join(g, ["k", "y"]).select("id", "website", "matches", "best_rating", "min_catalog_price")


# Near-duplicate names ------------------------------------------------------------

def listing_name_key(col: Column) -> Column:
    """Lower case, ASCII, single spaces, stripped; runs of non-alphanumerics become one space."""
    return F.regexp_replace(name_key(col), r"[^\p{L}\p{N}]+", " ")


def name_items(raw: DataFrame) -> DataFrame:
    """Distinct (website, name) comparison keys of named listings."""
    return raw.filter(F.col("name").isNotNull()).select("website", listing_name_key(F.col("name")).alias("name")).distinct()


def near_duplicates(raw: DataFrame, threshold: float = 0.8) -> DataFrame:
    """All pairs of names at different retailers with a 3-gram Jaccard similarity >= ``threshold``."""
    return similar_names(name_items(raw), threshold)


def same_wines(raw: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(id, website, wine, websites, listings) of named listings.

    Listings are of one wine when a chain of near-duplicate names at different retailers links them;
    the wine is labelled with its smallest name key.
    """
    work_dir(raw.sparkSession)
    named = raw.filter(~F.col("name").isin(list(MISSING_SPELLINGS))).select(
        "id", "website", listing_name_key(F.col("name")).alias("key")).filter(F.length("key") >= 3)
    items = named.groupBy("website", "key").agg(F.count("*").alias("n")).checkpoint()

    def node(website: str, key: str) -> Column:
        return F.concat_ws("\n", key, website)  # keys hold no line breaks

    pairs = similar_names(items.select("website", F.col("key").alias("name")), threshold)
    links = pairs.select(node("website_a", "name_a").alias("a"), node("website_b", "name_b").alias("b"))
    roots = connected_components(links, "a", "b")
    items = items.withColumn("node", node("website", "key")).join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")).checkpoint()
    wines = items.groupBy("root").agg(F.min("key").alias("wine"), F.countDistinct("website").alias("websites"),
                                      F.sum("n").alias("listings"))
    return named.join(items.join(wines, "root").select("website", "key", "wine", "websites", "listings"),
                      ["website", "key"]).select("id", "website", "wine", "websites", "listings")


def complete_countries(typed: DataFrame) -> DataFrame:
    """(id, website, region, country, filled): a missing country is taken from the listings of the region.

    The most frequent country of the region wins, then the first by code point. Blank texts are missing.
    """
    work_dir(typed.sparkSession)

    def present(c: str) -> Column:
        return F.when(py_strip(F.col(c)) != "", F.col(c))

    rows = typed.select("id", "website", "region", present("country").alias("country"),
                        name_key(present("region")).alias("key")).checkpoint()
    counts = rows.filter(F.col("key").isNotNull() & F.col("country").isNotNull()).groupBy(
        "key", py_title(py_strip(F.col("country"))).alias("name")).agg(F.count("*").alias("n"))
    usual = counts.groupBy("key").agg(F.min_by("name", F.struct(-F.col("n"), F.col("name"))).alias("usual"))
    return rows.join(usual, "key", "left").select(
        "id", "website", "region", F.coalesce("country", "usual").alias("country"),
        (F.col("country").isNull() & F.col("usual").isNotNull()).alias("filled"))


def price_history_split(raw: DataFrame, partitions: int | None = None) -> DataFrame:
    """:func:`price_history` for products crawled very often.

    Rows are range-partitioned on (website, website_id, id), so one product's crawls
    can span several partitions. Previous prices, row ranks and the next version's
    first id are found inside each (partition, product) slice; the few slice
    boundaries (one row per slice) are resolved with windows over slices. No task
    receives all crawls of one product.
    """
    rows = cleaning.normalize_nulls(raw).filter(F.col("website_id").isNotNull())
    return price_versions(rows.select("website", "website_id", "id", "price"), partitions)


def price_versions(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """(website, website_id, from_id, to_id, price, crawls): stretches of equal prices of each product.

    ``rows`` are (website, website_id, id, price), with one row per ``id`` of a product; ``id`` may be of
    any type that orders the rows.
    """
    work_dir(rows.sparkSession)
    key = ["website", "website_id"]
    p = partitions or rows.sparkSession.sparkContext.defaultParallelism * 4
    r = rows.repartitionByRange(p, *key, "id").withColumn("pid", F.spark_partition_id()).checkpoint(eager=True)
    local = Window.partitionBy("pid", *key).orderBy("id")
    r = r.withColumn("lrn", F.row_number().over(local)).withColumn("lprev", F.lag("price").over(local))
    slices = r.groupBy("pid", *key).agg(F.count("*").alias("cnt"), F.max_by("price", "id").alias("last_price"))
    over_slices = Window.partitionBy(*key).orderBy("pid")
    slices = slices.select(
        "pid", *key, F.lag("last_price").over(over_slices).alias("bprev"),
        (F.lag("pid").over(over_slices).isNotNull()).alias("has_prev"),
        (F.sum("cnt").over(over_slices) - F.col("cnt")).alias("offset"),
        F.sum("cnt").over(Window.partitionBy(*key)).alias("total"))
    r = r.join(slices, ["pid", *key])
    first_in_slice = F.col("lrn") == 1
    prev = F.when(first_in_slice, F.col("bprev")).otherwise(F.col("lprev"))
    has_prev = F.when(first_in_slice, F.col("has_prev")).otherwise(F.lit(True))
    r = r.withColumn("start", ~has_prev | ~F.col("price").eqNullSafe(prev)).withColumn("rank", F.col("offset") + F.col("lrn"))
    starts = r.filter("start").select("pid", *key, "id", "price", "rank", "total")
    # Next start of the same product: inside the slice, else the first start of a later slice.
    ls = Window.partitionBy("pid", *key).orderBy("id")
    starts = starts.withColumn("lnext_id", F.lead("id").over(ls)).withColumn("lnext_rank", F.lead("rank").over(ls))
    firsts = starts.groupBy("pid", *key).agg(F.min_by(F.struct("id", "rank"), "id").alias("f"))
    later = Window.partitionBy(*key).orderBy("pid").rowsBetween(1, Window.unboundedFollowing)
    firsts = firsts.select("pid", *key, F.first("f", ignorenulls=True).over(later).alias("nf"))
    s = starts.join(firsts, ["pid", *key])
    to_id = F.coalesce("lnext_id", F.col("nf.id"))
    to_rank = F.coalesce("lnext_rank", F.col("nf.rank"), F.col("total") + 1)
    return s.select(*key, F.col("id").alias("from_id"), to_id.alias("to_id"), "price",
                    (to_rank - F.col("rank")).alias("crawls"))
