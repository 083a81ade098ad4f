"""Listing cleaning: missing values, storage checks and per-retailer rules.

Each retailer's rules read the *normalized raw* row and are applied in one
projection, so a cleaning job is a single narrow stage over the retailer's
partition of the raw table (the filter on ``website`` prunes partitions).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee.functions.text import (
    MISSING_SPELLINGS, all_digits, null_if_missing, py_strip, py_title,
)
from cuvee.operators.blends import delimited_components_array, format_blend_array
from cuvee.schemas import LISTING_TEXT_COLUMNS
from cuvee.session import spread

MAX_LEN = 400
CLEANED_COLUMNS = ["source_id"] + LISTING_TEXT_COLUMNS


def filter_website(df: DataFrame, website: str) -> DataFrame:
    """Keep one retailer's rows (spread over the cores for the row rules that follow)."""
    return spread(df.filter(F.col("website") == website))


def normalize_nulls(df: DataFrame, columns=None, spellings=MISSING_SPELLINGS) -> DataFrame:
    """Exact missing-value spellings ('', 'None', 'NULL', 'empty') become NULL."""
    columns = [c for c in (columns or LISTING_TEXT_COLUMNS) if c in df.columns]
    return df.withColumns({c: null_if_missing(F.col(c), spellings) for c in columns})


def long_columns(columns) -> Column:
    """Names of the columns holding more than MAX_LEN characters, in column order."""
    flags = F.array(*[F.when(F.length(F.col(c)) > MAX_LEN, F.lit(c)) for c in columns])
    return F.filter(flags, lambda x: x.isNotNull())


def validate_rows(df: DataFrame, columns=None, replace_apostrophes: bool = True) -> DataFrame:
    """Add ``long_columns`` and ``rejected``; replace apostrophes by spaces.

    Lengths are measured before the replacement (it does not change them). ``rejected`` is a generated
    column: Spark would push a filter on a computed one below the cleaning rules and run them all again.
    """
    columns = [c for c in (columns or LISTING_TEXT_COLUMNS) if c in df.columns]
    out = df.withColumn("long_columns", long_columns(columns))
    if replace_apostrophes:
        out = out.withColumns({c: F.translate(F.col(c), "'", " ") for c in columns})
    return out.select("*", F.explode(F.array(F.size("long_columns") > 0)).alias("rejected"))


def accepted(df: DataFrame) -> DataFrame:
    """Rows that passed :func:`validate_rows`, without the check columns."""
    return df.filter(~F.col("rejected")).drop("rejected", "long_columns")


def quarantined(df: DataFrame) -> DataFrame:
    """Rows that failed :func:`validate_rows`, with the reason."""
    return df.filter(F.col("rejected")).withColumn(
        "reason", F.concat(F.lit("over 400 characters: "), F.array_join("long_columns", ", ")))


# Column rules ---------------------------------------------------------------

def price_before_nbsp(col: Column) -> Column:
    """Shop price text: text before the first NBSP, all spaces removed."""
    return F.replace(F.split_part(col, F.lit("\u00a0"), F.lit(1)), F.lit(" "), F.lit(""))


def clean_price_millesima(col: Column) -> Column:
    """'1 250,50<NBSP>€' → '1250.50'."""
    return F.replace(price_before_nbsp(col), F.lit(","), F.lit("."))


def cut_at(name: Column, marker: Column) -> Column:
    """Text before the first occurrence of ``marker``; a NULL or empty marker cuts nothing."""
    return F.when(marker.isNull() | (marker == ""), name).otherwise(F.split_part(name, marker, F.lit(1)))


def clean_vintage(col: Column) -> Column:
    """Keep all-digit vintages, NULL otherwise (no strip, no range check)."""
    return F.when(all_digits(col), col)


def liters_from_cl(col: Column) -> Column:
    """'75cl' → '0.75', '150 cl' → '1.5', '37.5cl' → '0.38'; unreadable → NULL."""
    cl = F.replace(col, F.lit("cl"), F.lit("")).try_cast("double")
    return F.bround(cl / 100, 2).cast("string")


def clean_alcohol_vinsfins(col: Column) -> Column:
    """',' → '.', then one trailing non-digit character removed."""
    return F.regexp_replace(F.replace(col, F.lit(","), F.lit(".")), r"\P{Nd}\z", "")


def clean_viticulture(col: Column) -> Column:
    """'-' or '' → NULL, otherwise title-cased and stripped."""
    return F.when((col == "-") | (col == ""), F.lit(None)).otherwise(py_strip(py_title(col)))


def _finish(df: DataFrame) -> DataFrame:
    """Sentinels again after the rules, then the storage checks; ``issues`` lists doubts about a kept row."""
    out = normalize_nulls(df)
    if "issues" not in out.columns:
        out = out.withColumn("issues", F.array().cast("array<string>"))
    return validate_rows(out)


def _as_cleaned(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("id", "source_id")


def clean_millesima(raw: DataFrame) -> DataFrame:
    """Cleaned millesima listings with check columns (``rejected``, ``long_columns``)."""
    n = normalize_nulls(filter_website(raw, "millesima"))
    out = n.withColumn("price", clean_price_millesima(F.col("price")))
    return _as_cleaned(_finish(out))


def clean_vinsfins(raw: DataFrame) -> DataFrame:
    """Cleaned vinsfins listings with check columns.

    name is cut at the ranking then the vintage, sizes go to liters, alcohol loses
    its unit, viticulture is title-cased and the blend is rewritten as
    ``pct_Grape/…`` from its parsed components — all within the row.
    """
    n = normalize_nulls(filter_website(raw, "vinsfins"))
    out = n.withColumns({
        "name": cut_at(cut_at(F.col("name"), F.col("ranking")), F.col("vintage")),
        "vintage": clean_vintage(F.col("vintage")),
        "bottle_size": liters_from_cl(F.col("bottle_size")),
        "alcool": clean_alcohol_vinsfins(F.col("alcool")),
        "viticulture": clean_viticulture(F.col("viticulture")),
        "grape": format_blend_array(delimited_components_array(F.col("grape"))),
    })
    return _as_cleaned(_finish(out))


# idealwine -----------------------------------------------------------------

_KEEP_WHOLE_WORDS = ["sud", "ouest", "rhône", "rhone", "alpes"]


def split_origin(country: Column, region: Column) -> tuple[Column, Column, Column]:
    """(country, region, kept_whole_flag) from an idealwine region text."""
    low = F.lower(region)
    keyword = F.lit(False)
    for w in _KEEP_WHOLE_WORDS:
        keyword = keyword | low.contains(w)
    dash = region.contains(" - ")
    split = dash & ~keyword
    parts = F.split(region, " - ", -1)
    c_split = py_title(py_strip(F.get(parts, 0)))
    r_split = py_title(py_strip(F.get(parts, 1)))
    new_country = F.when(region.isNull(), country).when(split, c_split).otherwise(F.lit("France"))
    new_region = F.when(region.isNull(), region) \
        .when(split, F.when(r_split == c_split, F.lit(None)).otherwise(r_split)) \
        .otherwise(region)
    new_region = F.when(new_region == "Autres régions", F.lit(None)).otherwise(new_region)
    return new_country, new_region, F.coalesce(dash & keyword, F.lit(False))


def idealwine_name(name: Column, ranking: Column, vintage: Column, bottle_size: Column) -> Column:
    """Name cut at ranking and vintage, '(Ncl)' removed, cut before '(cbo'/'(Cbo'/'(CBO'."""
    out = cut_at(cut_at(name, ranking), vintage)
    liters = F.replace(bottle_size, F.lit("L"), F.lit("")).try_cast("decimal(20,6)")
    cl = F.floor(liters * 100).cast("long")
    marker = F.concat(F.lit("("), cl.cast("string"), F.lit("cl)"))
    out = F.when(cl.isNull(), out).otherwise(F.replace(out, marker, F.lit("")))
    for m in ["(cbo", "(Cbo", "(CBO"]:
        out = F.split_part(out, F.lit(m), F.lit(1))
    return out


def clean_idealwine_rows(raw: DataFrame) -> DataFrame:
    """idealwine rules that need no dictionary; the blend is left raw for :func:`clean_idealwine`."""
    n = normalize_nulls(filter_website(raw, "idealwine"))
    country, region, flag = split_origin(F.col("country"), F.col("region"))
    return n.withColumns({
        "name": idealwine_name(F.col("name"), F.col("ranking"), F.col("vintage"), F.col("bottle_size")),
        "vintage": clean_vintage(F.col("vintage")),
        "bottle_size": F.replace(F.col("bottle_size"), F.lit("L"), F.lit("")),
        "country": country,
        "region": region,
        "issues": F.when(flag, F.array(F.lit("region holds ' - ' but was kept whole by a keyword")))
        .otherwise(F.array().cast("array<string>")),
    })


def clean_idealwine(raw: DataFrame, grapes: DataFrame) -> DataFrame:
    """Cleaned idealwine listings; blends are resolved against the verified dictionary.

    The component table is matched once per distinct spelling and regrouped per
    listing; listings without components keep their raw blend text.
    """
    from cuvee.operators.matching import resolve_blend
    rows = clean_idealwine_rows(raw)
    comps = resolve_blend(rows.select("id", "grape"), grapes)
    blend = (
        comps.groupBy("id")
        .agg(F.array_sort(F.collect_list(F.struct(
            "pos", F.concat(number_text_col("pct"), F.lit("_"), F.coalesce("match", "grape")).alias("s")
        ))).alias("parts"))
        .select("id", F.array_join(F.transform("parts", lambda p: p.getField("s")), "/").alias("blend"))
    )
    out = rows.join(blend, "id", "left").withColumn("grape", F.coalesce("blend", "grape")).drop("blend")
    return _as_cleaned(_finish(out))


def number_text_col(name: str) -> Column:
    from cuvee.functions.text import number_text
    return number_text(F.col(name))


def cleaned_columns(df: DataFrame) -> DataFrame:
    """Project a cleaning result onto the cleaned listing columns (accepted rows only)."""
    return accepted(df).select(*CLEANED_COLUMNS)
