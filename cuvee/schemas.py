"""Spark schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# The 20 text columns of a listing, in storage order (the serial id comes first).
LISTING_TEXT_COLUMNS = [
    "website_id", "name", "vintage", "winery", "country", "region", "appellation", "soil",
    "color", "bottle_size", "grape", "viticulture", "apogee", "garde", "alcool", "price",
    "ranking", "image", "url", "website",
]

# Listing columns other than the retailer label (profiling and coverage reports).
LISTING_FIELD_COLUMNS = [c for c in LISTING_TEXT_COLUMNS if c != "website"]

RAW_LISTING = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in LISTING_TEXT_COLUMNS]
)

SHOP_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("website", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

GRAPE_ENTRIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("variants", T.StringType()),
    T.StructField("verified", T.BooleanType()),
])

EXPLORE_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

APP_REVIEWS = T.StructType([
    T.StructField("app_name", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("review", T.StringType()),
    T.StructField("developerResponse", T.StructType([T.StructField("body", T.StringType())])),
    T.StructField("rating", T.IntegerType()),
    T.StructField("date", T.TimestampNTZType()),
])

_NAMED = T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))

# Explicit nested schema of an explore response body. `year` is text because
# the catalog writes 'N.V.' for non-vintage wines.
EXPLORE_BODY = T.StructType([
    T.StructField("explore_vintage", T.StructType([
        T.StructField("matches", T.ArrayType(T.StructType([
            T.StructField("price", T.StructType([
                T.StructField("amount", T.DoubleType()),
                T.StructField("discounted_from", T.DoubleType()),
                T.StructField("url", T.StringType()),
            ])),
            T.StructField("vintage", T.StructType([
                T.StructField("id", T.LongType()),
                T.StructField("name", T.StringType()),
                T.StructField("year", T.StringType()),
                T.StructField("statistics", T.StructType([
                    T.StructField("ratings_average", T.DoubleType()),
                    T.StructField("ratings_count", T.LongType()),
                ])),
                T.StructField("image", T.StructType([
                    T.StructField("location", T.StringType()),
                    T.StructField("variations", T.MapType(T.StringType(), T.StringType())),
                ])),
                T.StructField("top_list_rankings", T.ArrayType(T.StructType([
                    T.StructField("top_list", T.StructType([T.StructField("name", T.StringType())])),
                ]))),
                T.StructField("wine", T.StructType([
                    T.StructField("id", T.LongType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("type_id", T.IntegerType()),
                    T.StructField("winery", T.StructType([T.StructField("name", T.StringType())])),
                    T.StructField("region", T.StructType([
                        T.StructField("name", T.StringType()),
                        T.StructField("country", T.StructType([T.StructField("name", T.StringType())])),
                    ])),
                    T.StructField("style", T.StructType([
                        T.StructField("name", T.StringType()),
                        T.StructField("grapes", _NAMED),
                        T.StructField("food", _NAMED),
                    ])),
                ])),
            ])),
        ]))),
    ])),
])

DETAIL_BODY = T.StructType([
    T.StructField("vintage", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("wine", T.StructType([
            T.StructField("alcohol", T.DoubleType()),
            T.StructField("grapes", _NAMED),
            T.StructField("style", T.StructType([
                T.StructField("acidity", T.DoubleType()),
                T.StructField("body", T.DoubleType()),
            ])),
        ])),
    ])),
])

REVIEW_BODY = T.StructType([
    T.StructField("reviews", T.ArrayType(T.StructType([
        T.StructField("rating", T.DoubleType()),
        T.StructField("note", T.StringType()),
        T.StructField("created_at", T.StringType()),
    ]))),
])

FRENCH_LISTING_COLUMNS = [
    "name", "pays", "domaine", "producteur", "appellation", "millesime", "color", "cepage",
    "degre_alcool", "viticulture", "apogee", "price", "classement", "note_wa", "note_wd",
    "note_ws", "note_jmq", "website", "url",
]

OFFER_CRAWLS = T.StructType([
    T.StructField("crawl_id", T.LongType()),
    T.StructField("website", T.StringType()),
    T.StructField("website_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("crawled_at", T.TimestampNTZType()),
])
