"""Grape dictionary: lookup candidates, fuzzy matching, vocabulary and curation.

Matching scores each *distinct* normalized spelling once against every verified
dictionary term and joins the result back, so the cost grows with the
vocabulary, not with the number of listings. The dictionary is a fixed-size
dimension; it is broadcast to the scoring tasks only after its size is checked,
and larger dictionaries are scored in chunks that stay in tasks, with the same exact result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.functions.similarity import TermIndex
from cuvee.functions.text import normalize_term, py_strip
from cuvee.operators.blends import blend_components_delimited, blend_components_percent, retailer_components_array
from cuvee.operators.components import connected_components
from cuvee.session import ship_package, spread, work_dir

# Largest number of dictionary terms (and, above it, of words) that a scoring task holds at once.
MAX_BROADCAST_TERMS = 200_000


def filter_verified(grapes: DataFrame) -> DataFrame:
    """Entries curated as verified (false and NULL are left out)."""
    return grapes.filter(F.col("verified") == F.lit(True))


def dictionary_candidates(grapes: DataFrame) -> DataFrame:
    """(entry_id, pos, name, kind, term): one row per normalized name or variant piece.

    Entries with the same normalized name form one candidate: the smallest id
    names it and the variants of the largest id are used.
    """
    v = filter_verified(grapes).select(
        "id", normalize_term(F.col("name")).alias("name"), normalize_term(F.col("variants")).alias("variants"))
    merged = v.groupBy("name").agg(
        F.min("id").alias("entry_id"), F.max_by("variants", "id").alias("variants"))
    pieces = F.when(F.col("variants").isNull() | (F.col("variants") == ""),
                    F.array().cast("array<string>")).otherwise(F.split("variants", ",", -1))
    terms = F.concat(F.array(F.struct(F.lit("name").alias("kind"), F.col("name").alias("term"))),
                     F.transform(pieces, lambda p: F.struct(F.lit("variant").alias("kind"), p.alias("term"))))
    return merged.select("entry_id", "name", F.posexplode(terms).alias("pos", "t")).select(
        "entry_id", F.col("pos").cast("int").alias("pos"), "name",
        F.col("t.kind").alias("kind"), F.col("t.term").alias("term"))


def _scorer(bc, least: int = 1):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, names = bc.value
        index = TermIndex(terms)
        for batch in batches:
            best = [index.best(w or "", least) for w in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([names[i] if i >= 0 else None for i, _ in best], pa.string()),
                 pa.array([s for _, s in best], pa.int32())], names=[batch.schema.names[0], "match", "score"])

    return score


def _score_in_chunks(distinct: DataFrame, ordered: DataFrame, n: int, col: str, least: int) -> DataFrame:
    """Score every word against every chunk of the dictionary in tasks, and keep the best match.

    A task holds one chunk of terms and one part of the words, so its memory does not grow with either.
    """
    from cuvee.operators.ordinal import with_ordinal
    size = MAX_BROADCAST_TERMS
    chunks, parts = -(-n // size), -(-distinct.count() // size) or 1
    terms = with_ordinal(ordered.select("entry_id", "pos", "name", "term"), ["entry_id", "pos"], "k", 0).select(
        F.floor(F.col("k") / size).cast("int").alias("chunk"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
        "k", "name", "term")
    words = distinct.select(F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"),
                            F.pmod(F.xxhash64(col), F.lit(parts)).cast("int").alias("part"), F.col(col).alias("word"))

    def score(some: pa.Table, chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("k")
        index, names = TermIndex(chunk["term"].to_pylist()), chunk["name"].to_pylist()
        spellings = some["word"].to_pylist()
        best = [index.best(w or "", least) for w in spellings]
        return pa.table({"word": pa.array(spellings, pa.string()), "chunk": some["chunk"],
                         "match": pa.array([names[i] if i >= 0 else None for i, _ in best], pa.string()),
                         "score": pa.array([s for _, s in best], pa.int32())})

    found = words.groupBy("chunk", "part").cogroup(terms.groupBy("chunk", "part")).applyInArrow(
        score, "word string, chunk int, match string, score int")
    return found.groupBy(F.col("word").alias(col)).agg(
        F.max_by(F.struct("match", "score"), F.struct("score", -F.col("chunk"))).alias("m")).select(col, "m.match", "m.score")


def score_terms(words: DataFrame, candidates: DataFrame, col: str = "norm", least: int = 1) -> DataFrame:
    """Best candidate per distinct value of ``col``: (col, match, score).

    Candidates are visited in (entry_id, pos) order and only a strictly higher
    score replaces the best, so the earliest entry wins ties. Scores below ``least`` are not looked for:
    such words get no match and score 0, at much less work.
    """
    spark = words.sparkSession
    ship_package(spark)
    n = candidates.count()
    distinct = words.select(col).distinct()
    ordered = candidates.orderBy("entry_id", "pos")
    if n > MAX_BROADCAST_TERMS:
        return _score_in_chunks(distinct, ordered, n, col, least)
    rows = ordered.select("term", "name").collect()
    bc = spark.sparkContext.broadcast(([r["term"] for r in rows], [r["name"] for r in rows]))
    # A step of its own rather than a column: Spark would work out a column again wherever rows are filtered by
    # it, even before equal words are put together.
    return distinct.repartition(spark.sparkContext.defaultParallelism).mapInArrow(
        _scorer(bc, least), f"`{col}` string, match string, score int")


def fuzzy_match(df: DataFrame, col: str, grapes: DataFrame, min_score: int = 1) -> DataFrame:
    """Attach ``match`` and ``score`` of the closest verified name to each row of ``df``.

    Rows whose best score is below ``min_score`` get a NULL match (score kept).
    """
    words = df.select(F.col(col).alias("word")).distinct().withColumn("norm", normalize_term(F.col("word")))
    scored = score_terms(words, dictionary_candidates(grapes))
    table = words.join(scored, "norm").select("word", "match", "score")
    table = table.withColumn("match", F.when(F.col("score") >= min_score, F.col("match")))
    return df.join(table, df[col].eqNullSafe(table["word"]), "left").drop("word")


def parsed_components(raw: DataFrame) -> DataFrame:
    """Components of both blend parsers: (website, id, pos, pct, grape)."""
    from cuvee.operators.cleaning import filter_website
    d = blend_components_delimited(filter_website(raw, "vinsfins")).withColumn("website", F.lit("vinsfins"))
    p = blend_components_percent(filter_website(raw, "idealwine")).withColumn("website", F.lit("idealwine"))
    return d.unionByName(p)


def match_terms(raw: DataFrame, grapes: DataFrame) -> DataFrame:
    """(word, match, score) for every distinct grape spelling of the parsed blends."""
    words = parsed_components(raw).filter(F.col("grape").isNotNull()).select(F.col("grape").alias("word")).distinct()
    words = words.withColumn("norm", normalize_term(F.col("word")))
    scored = score_terms(words, dictionary_candidates(grapes))
    return words.join(scored, "norm").select("word", "match", "score")


def resolve_blend(listings: DataFrame, grapes: DataFrame) -> DataFrame:
    """(id, pos, pct, grape, match, score) of percent-split blends of ``listings``."""
    comps = blend_components_percent(listings)
    return fuzzy_match(comps, "grape", grapes).select("id", "pos", "pct", "grape", "match", "score")


def listing_grapes(raw: DataFrame, grapes: DataFrame, min_score: int = 80) -> DataFrame:
    """(id, website, grape_id, grape, pct, score): listings and the verified entries that their blends name.

    Components that score below ``min_score`` (1 to 100) link to nothing; shares of one grape are added up.
    """
    work_dir(raw.sparkSession)
    # Reading a blend costs more than storing it, and its parts are used twice.
    parts = spread(raw).select("id", "website", F.inline(retailer_components_array())).checkpoint()
    words = parts.select(F.col("grape").alias("word")).distinct().withColumn("norm", normalize_term(F.col("word")))
    scored = score_terms(words, dictionary_candidates(grapes), least=min_score).filter(F.col("score") >= min_score)
    linked = parts.join(words.join(scored, "norm"), F.col("grape") == F.col("word")).drop("grape")
    entries = dictionary_candidates(grapes).filter(F.col("kind") == "name").select(
        F.col("entry_id").alias("grape_id"), F.col("name").alias("match"))
    return linked.join(entries, "match").groupBy("id", "website", "grape_id", F.col("match").alias("grape")).agg(
        F.sum("pct").alias("pct"), F.max("score").alias("score"))


def vocabulary(raw: DataFrame) -> DataFrame:
    """(ord, spelling, occurrences) of parsed grape spellings, in code-point order."""
    from cuvee.operators.ordinal import with_ordinal
    counts = (parsed_components(raw).filter(F.col("grape").isNotNull())
              .groupBy(F.col("grape").alias("spelling")).agg(F.count("*").alias("occurrences")))
    return with_ordinal(counts, ["spelling"], "ord").select(
        F.col("ord").cast("int").alias("ord"), "spelling", "occurrences")


def unmatched_terms(raw: DataFrame, grapes: DataFrame, min_score: int) -> DataFrame:
    """Spellings whose best match scores below ``min_score``, with their occurrence counts."""
    comps = parsed_components(raw).filter(F.col("grape").isNotNull())
    occ = comps.groupBy(F.col("grape").alias("word")).agg(F.count("*").alias("occurrences"))
    low = match_terms(raw, grapes).filter(F.col("score") < min_score)
    return low.join(occ, "word").select("word", "match", "score", "occurrences")


def approx_top_terms(raw: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent normalized grape names with their counts.

    Counting is a map-side-combined aggregation over the (small) set of distinct
    names, so the counts are exact and well within any stated error bound.
    """
    terms = parsed_components(raw).filter(F.col("grape").isNotNull()).select(
        py_strip(normalize_term(F.col("grape"))).alias("term"))
    return (terms.groupBy("term").agg(F.count("*").alias("est_count"))
            .orderBy(F.desc("est_count"), "term").limit(k))


def grape_share(raw: DataFrame) -> DataFrame:
    """Per (website, grape): listings naming it, components and average stated share."""
    comps = parsed_components(raw).withColumn("grape", py_strip(normalize_term(F.col("grape"))))
    return comps.groupBy("website", "grape").agg(
        F.countDistinct("id").alias("listings"), F.count("*").alias("components"), F.avg("pct").alias("avg_pct"))


# Synonym groups ---------------------------------------------------------------

def entry_terms(grapes: DataFrame) -> DataFrame:
    """(id, term): normalized, stripped name and variant pieces of every entry."""
    pieces = F.concat(F.array(F.col("name")),
                      F.coalesce(F.split(F.col("variants"), ",", -1), F.array().cast("array<string>")))
    t = grapes.select("id", F.explode(pieces).alias("term"))
    t = t.select("id", py_strip(normalize_term(F.col("term"))).alias("term"))
    return t.filter(F.col("term").isNotNull() & (F.col("term") != "")).distinct()


def synonym_groups(grapes: DataFrame) -> DataFrame:
    """(id, group_id, group_size): entries that share a term, directly or over any number of others.

    Every entry is linked to the smallest id that has one of its terms; groups are the connected
    components, named by their smallest id.
    """
    terms = entry_terms(grapes)
    first = terms.groupBy("term").agg(F.min("id").alias("first"))
    groups = connected_components(terms.join(first, "term"), "id", "first")
    labels = grapes.select("id").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "id", F.coalesce("root", "id").alias("group_id"))
    return labels.join(labels.groupBy("group_id").agg(F.count("*").alias("group_size")), "group_id").select(
        "id", "group_id", "group_size")


# Dictionary merge -------------------------------------------------------------

def merge_dictionary(existing: DataFrame, crawled: DataFrame) -> DataFrame:
    """Upsert crawled (page_id, pos, name, code, variants) rows into the dictionary.

    Keys are names lower-cased, ASCII-folded and stripped. Existing entries keep
    id, name and verified and take the crawled code (and variants when present);
    new names get ids after the current largest, in (page_id, pos) order.
    """
    from cuvee.functions.text import ascii_fold
    from cuvee.operators.ordinal import with_ordinal

    def key(c):
        return py_strip(ascii_fold(F.lower(c)))

    latest = (crawled.withColumn("k", key(F.col("name")))
              .groupBy("k").agg(F.max_by(F.struct("page_id", "pos", "name", "code", "variants"),
                                         F.struct("page_id", "pos")).alias("c"))
              .select("k", "c.*"))
    ex = existing.withColumn("k", key(F.col("name")))
    matched_keys = ex.select("k").distinct()
    updated = (ex.join(latest.select("k", F.lit(True).alias("hit"), F.col("code").alias("c_code"),
                                     F.col("variants").alias("c_var")), "k", "left")
               .select("id", "name",
                       F.when(F.col("hit"), F.col("c_code")).otherwise(F.col("code")).alias("code"),
                       F.when(F.col("hit") & F.col("c_var").isNotNull(), F.col("c_var"))
                       .otherwise(F.col("variants")).alias("variants"),
                       "verified"))
    new = latest.join(matched_keys, "k", "left_anti")
    max_id = existing.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    new = with_ordinal(new, ["page_id", "pos"], "id", start=max_id + 1).select(
        "id", "name", "code", "variants", F.lit(None).cast("boolean").alias("verified"))
    return updated.unionByName(new)
