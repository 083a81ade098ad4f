"""Free-text grape blends → ordered (percentage, grape) components.

Two retailers write blends differently, so there are two parsers:

- *delimited* blends (``80% Merlot, 20% Syrah``, ``30 à 40% Savagnin``) are split
  into tokens on separators, and each token is read in one of five forms;
- *percent* blends (``70% Merlot 20% cabernet 10% Petit verdot``) are split on the
  percent signs and each number is paired with the name next to it.

Both are pure column expressions over arrays: a row's components are computed
in the row itself, with no shuffle. ``*_array`` functions return the per-row
array form (used by the cleaning jobs), the table functions explode it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee.functions.text import number_text, py_strip, py_title

_VALID_PCT = r"^[0-9]+(\.[0-9]+)?$"
_NUM = r"[0-9]+(?:\.[0-9]+)?"


def _pct_count(s: Column) -> Column:
    return F.length(s) - F.length(F.replace(s, F.lit("%"), F.lit("")))


def _prepare(col: Column) -> Column:
    """Python strip, then NBSP and tabs deleted."""
    return F.translate(py_strip(col), "\u00a0\t", "")


def _split_once(t: Column) -> Column:
    """Split a token holding several percentages on the first separator kind it contains."""
    return (
        F.when(t.rlike(r"(?<![0-9]),"), F.split(t, r"(?<![0-9]),", -1))
        .when(t.rlike(r"(?<!net)-(?![0-9])"), F.split(t, r"(?<!net)-(?![0-9])", -1))
        .when(t.contains(" et "), F.split(t, " et ", -1))
        .when(t.contains("?"), F.split(t, r"\?", -1))
        .otherwise(F.array(t))
    )


def delimited_tokens_array(col: Column, passes: int = 4) -> Column:
    """Tokens of a delimited blend, each with at most one '%' where a separator allows it."""
    tokens = F.split(_prepare(col), r"(?<![0-9]),(?![0-9])", -1)
    for _ in range(passes):
        tokens = F.flatten(F.transform(
            tokens, lambda t: F.when(_pct_count(t) > 1, _split_once(t)).otherwise(F.array(t))))
    return F.filter(tokens, lambda t: py_strip(t) != "")


def _clean_name(x: Column) -> Column:
    return py_strip(F.replace(py_title(x), F.lit("-"), F.lit(" ")))


def _form(applies: Column, pct: Column, name: Column) -> Column:
    return F.struct(applies.alias("applies"), pct.alias("pct"), name.alias("name"))


def _read_forms(token: Column) -> Column:
    """The token, its number of '%', and what the two commonest of the five percentage forms read in it.

    Only tokens with one '%' are read by forms.
    """
    t = F.replace(token, F.lit(","), F.lit("."))
    # Form 1: '(X%)'.
    x1 = F.regexp_extract(t, r"\(([^()]*)%\)", 1)
    f1 = _form(t.rlike(r"\(([^()]*)%\)"), x1, F.split_part(t, F.concat(F.lit("("), x1, F.lit("%)")), F.lit(1)))
    # Form 2: text before '%', name after it.
    f2 = _form(F.lit(True), F.regexp_extract(t, r"(.*)%", 1), F.split_part(t, F.lit("%"), F.lit(2)))
    return F.struct(t.alias("t"), _pct_count(t).alias("n"), F.when(_pct_count(t) == 1, F.array(f1, f2)).alias("forms"))


def _read_more_forms(read: Column) -> Column:
    """Adds what the other three forms read, if the first two found no valid percentage."""
    t, forms = read.getField("t"), read.getField("forms")

    def ranged(sep: str) -> Column:
        pat = f"({_NUM}){sep}({_NUM})"
        lo = F.regexp_extract(t, pat, 1).try_cast("double")
        hi = F.regexp_extract(t, pat, 2).try_cast("double")
        after = F.split_part(t, F.lit("%"), F.lit(2))
        before = F.regexp_extract(t, f"^(.*?){pat}", 1)
        name = F.when(py_strip(after) == "", before).otherwise(after)
        mean = (lo + hi) / 2
        return _form(t.rlike(f"[0-9]{sep}[0-9]"), number_text(mean), name)

    f3 = ranged(" à ")
    f4 = ranged("-")
    # Form 5: the token ends with '%': its first number, name before it.
    first = F.regexp_extract(t, r"([-+]?[0-9]*\.[0-9]+|[0-9]+)", 1)
    f5 = _form(t.endswith("%"), first, F.regexp_extract(t, r"(?s)^(.*?)(?:[-+]?[0-9]*\.[0-9]+|[0-9]+|%$)", 1))

    forms = F.when(F.size(_valid(forms)) == 0, F.concat(forms, F.array(f3, f4, f5))).otherwise(forms)
    return F.struct(t.alias("t"), read.getField("n").alias("n"), forms.alias("forms"))


def _valid(forms: Column) -> Column:
    return F.filter(forms, lambda f: f.getField("applies") & py_strip(f.getField("pct")).rlike(_VALID_PCT))


def _choose_form(read: Column) -> Column:
    """The first form with a valid percentage, or else the last one that applied."""
    forms = F.filter(read.getField("forms"), lambda f: f.getField("applies"))
    valid = _valid(forms)
    return F.struct(read.getField("t").alias("t"), read.getField("n").alias("n"),
                    F.get(valid, 0).getField("pct").alias("pct"),
                    F.coalesce(F.get(valid, 0), F.element_at(forms, -1)).getField("name").alias("name"))


def _component(chosen: Column) -> Column:
    one = chosen.getField("n") == 1
    return F.struct(F.when(one, py_strip(chosen.getField("pct")).try_cast("double")).alias("pct"),
                    F.when(one, _clean_name(chosen.getField("name"))).otherwise(
                        py_strip(py_title(chosen.getField("t")))).alias("grape"))


def _components(tokens: Column) -> Column:
    # Four passes over the array: each names what the next one uses several times, so that no
    # expression is repeated in the plan.
    for step in (_read_forms, _read_more_forms, _choose_form, _component):
        tokens = F.transform(tokens, step)
    return tokens


def delimited_component(token: Column) -> Column:
    """struct(pct double, grape string) of one delimited-blend token."""
    return F.get(_components(F.array(token)), 0)


def delimited_components_array(col: Column) -> Column:
    """array<struct<pct, grape>> of a delimited blend, in token order."""
    return _components(delimited_tokens_array(col))


def percent_components_array(col: Column) -> Column:
    """array<struct<pct, grape>> of a percent-split blend, empty names dropped."""
    s = F.replace(F.translate(py_strip(col), "\u00a0\t", ""), F.lit("ù"), F.lit("%"))
    # Passes over an array of one: each names what the next one uses several times, so that it is worked out once.
    read = F.array(s)
    for step in (_without_notes, _split_percents, _find_digits, _pair_percents):
        read = F.transform(read, step)
    return F.when(col.isNull(), F.lit(None)).otherwise(F.filter(F.get(read, 0), lambda c: c.getField("grape") != ""))


def _without_notes(s: Column) -> Column:
    """A percent blend without a bracketed remark and without what follows 'assemblage'."""
    inner = F.regexp_extract(s, r"\((.*)\)", 1)
    s = F.when(s.rlike(r"\((.*)\)") & ~inner.contains("%"),
               F.replace(s, F.concat(F.lit("("), inner, F.lit(")")), F.lit(""))).otherwise(s)
    return F.split_part(s, F.lit("assemblage"), F.lit(1))


def _split_percents(s: Column) -> Column:
    return F.split(s, "%", -1)


def _find_digits(pieces: Column) -> Column:
    """The pieces of a percent blend, the first number in each, and whether it has one."""
    return F.struct(pieces.alias("pieces"),
                    F.transform(pieces, lambda p: F.regexp_extract(p, r"([0-9]+)", 1)).alias("digits"),
                    F.transform(pieces, lambda p: p.rlike(r"[0-9]")).alias("has"))


def _pair_percents(found: Column) -> Column:
    """array<struct<pct, grape>>: each percentage with the name next to it."""
    pieces, digits, has = (found.getField(f) for f in ("pieces", "digits", "has"))
    n = F.size(pieces)

    def piece(i: Column) -> Column:
        return F.get(pieces, i)

    def trim_outer(x: Column) -> Column:
        from cuvee.functions.text import SPACE_CLASS
        body = SPACE_CLASS[1:-1]
        return F.regexp_replace(x, f"^[{body},]+|[{body},]+$", "")

    def base(p: Column, d: Column) -> Column:
        return F.replace(F.replace(F.replace(p, d, F.lit("")), F.lit("."), F.lit("")),
                         F.lit("-"), F.lit(" "))

    # Number first: piece 0 is the first percentage; each later piece names the pending one.
    tail_pos = F.array_position(F.slice(has, 2, F.greatest(n - 1, F.lit(1))), False)
    stop = F.when(tail_pos == 0, n - 1).otherwise(tail_pos.cast("int"))
    number_first = F.transform(
        F.sequence(F.lit(1), F.greatest(stop, F.lit(1))),
        lambda i: F.struct(
            F.when(i == 1, py_strip(piece(F.lit(0)))).otherwise(F.get(digits, i - 1)).try_cast("double").alias("pct"),
            trim_outer(py_title(py_strip(base(piece(i), F.when(F.get(has, i), F.get(digits, i)).otherwise(F.lit("")))))).alias("grape"),
        ),
    )
    # Name first: each piece with digits gives its first digit run and the rest as name.
    name_first = F.transform(
        F.filter(F.sequence(F.lit(0), n - 1), lambda i: F.get(has, i)),
        lambda i: F.struct(
            F.get(digits, i).try_cast("double").alias("pct"),
            trim_outer(F.regexp_replace(
                py_title(py_strip(F.translate(base(piece(i), F.get(digits, i)), "()", "  "))),
                r"(?<![0-9]),(?![0-9])", "")).alias("grape"),
        ),
    )
    return F.when(n < 2, F.array().cast("array<struct<pct:double,grape:string>>")) \
        .when(py_strip(piece(F.lit(0))).rlike(r"^[0-9]+$"), number_first) \
        .otherwise(name_first)


def format_blend_array(components: Column) -> Column:
    """Components as 'pct_Name' (or 'Name' without percentage) joined by '/'; NULL if none."""
    parts = F.transform(components, lambda c: F.when(
        c.getField("pct").isNull(), c.getField("grape"))
        .otherwise(F.concat(number_text(c.getField("pct")), F.lit("_"), c.getField("grape"))))
    return F.when(F.size(components) > 0, F.array_join(parts, "/"))


def _explode(df: DataFrame, id_col: str, arr: Column, fields: list[str]) -> DataFrame:
    out = df.select(F.col(id_col).alias("id"), F.posexplode(arr).alias("pos", "c"))
    cols = [F.col("id"), F.col("pos").cast("int").alias("pos")]
    cols += [F.col("c").alias(f) if f == "token" else F.col("c").getField(f).alias(f) for f in fields]
    return out.select(*cols)


def blend_tokens(listings: DataFrame) -> DataFrame:
    """(id, pos, token) of delimited blends; missing-value spellings give no tokens."""
    from cuvee.functions.text import null_if_missing
    return _explode(listings, "id", delimited_tokens_array(null_if_missing(F.col("grape"))), ["token"])


def blend_components_delimited(listings: DataFrame) -> DataFrame:
    """(id, pos, pct, grape) of delimited blends."""
    from cuvee.functions.text import null_if_missing
    return _explode(listings, "id", delimited_components_array(null_if_missing(F.col("grape"))), ["pct", "grape"])


def blend_components_percent(listings: DataFrame) -> DataFrame:
    """(id, pos, pct, grape) of percent-split blends."""
    return _explode(listings, "id", percent_components_array(F.col("grape")), ["pct", "grape"])


def retailer_components_array() -> Column:
    """array<struct<pct, grape>> of a listing's blend, read the way its retailer writes blends."""
    from cuvee.functions.text import null_if_missing
    return F.when(F.col("website") == "idealwine", percent_components_array(F.col("grape"))).otherwise(
        delimited_components_array(null_if_missing(F.col("grape"))))


def retailer_components(listings: DataFrame) -> DataFrame:
    """(id, website, grape, parts): each listing's components."""
    return listings.select("id", "website", "grape", retailer_components_array().alias("parts"))


def blend_share_check(listings: DataFrame) -> DataFrame:
    """Listings of vinsfins and idealwine whose stated percentages do not total exactly 100.

    Percentages are added as decimals. Listings that state none are left out.
    """
    rows = retailer_components(listings.filter(F.col("website").isin("vinsfins", "idealwine")))
    stated = F.filter(F.col("parts.pct"), lambda p: p.isNotNull())
    exact = F.aggregate(F.col("stated"), F.lit(0).cast("decimal(38,10)"),
                        lambda total, p: F.try_add(total, p.try_cast("decimal(38,10)")).try_cast("decimal(38,10)"))
    # Digits that no decimal holds are added as doubles.
    rough = F.aggregate(F.col("stated"), F.lit(0.0), lambda total, p: total + p)
    out = rows.withColumn("stated", stated).select(
        "id", "website", "grape", F.size("parts").cast("long").alias("components"),
        (F.size("parts") - F.size("stated")).cast("long").alias("without_pct"),
        F.coalesce(exact.cast("double"), rough).alias("total"))
    return out.filter((F.col("components") > F.col("without_pct")) & (F.col("total") != 100))
