"""Declared shapes of the landed, raw, formatted and result tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Landing: one row per HTTP response of the trending endpoint.
FEED_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("snapshot_day", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Landing: one row per fetched chart page.
CHART_PAGES = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("snapshot_day", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

# The fields of one film object of the feed, in the order the raw files keep them.
FEED_FIELDS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("original_title", T.StringType()),
    T.StructField("original_language", T.StringType()),
    T.StructField("overview", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("vote_average", T.DoubleType()),
    T.StructField("vote_count", T.LongType()),
    T.StructField("genre_ids", T.ArrayType(T.LongType())),
    T.StructField("adult", T.BooleanType()),
    T.StructField("video", T.BooleanType()),
    T.StructField("media_type", T.StringType()),
    T.StructField("poster_path", T.StringType()),
    T.StructField("backdrop_path", T.StringType()),
])

# Raw trending records: the run day plus the feed fields.
RAW_TRENDING = T.StructType([T.StructField("snapshot_day", T.DateType())] + FEED_FIELDS.fields)

# The six text fields of a scraped chart row, in the raw CSV column order.
CHART_TEXT_FIELDS = ("rank", "title", "distributor", "total_revenue", "date_total_revenue", "theatre_count")

RAW_BOX_OFFICE = T.StructType(
    [T.StructField("snapshot_day", T.DateType())]
    + [T.StructField(name, T.StringType()) for name in CHART_TEXT_FIELDS]
)

FORMATTED_BOX_OFFICE = T.StructType([
    T.StructField("snapshot_day", T.DateType()),
    T.StructField("rank", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("distributor", T.StringType()),
    T.StructField("total_revenue", T.LongType()),
    T.StructField("date_total_revenue", T.DateType()),
    T.StructField("theatre_count", T.LongType()),
])

FORMATTED_TRENDING = T.StructType(
    [f if f.name != "release_date" else T.StructField("release_date", T.DateType())
     for f in RAW_TRENDING.fields if f.name != "title"]
)

# One search document per result row.
SEARCH_DOCUMENTS = T.StructType([
    T.StructField("_index", T.StringType()),
    T.StructField("snapshot_day", T.DateType()),
    T.StructField("_id", T.StringType()),
    T.StructField("_source", T.StringType()),
])

# One change of the search documents between two states of a run day.
DOCUMENT_CHANGES = T.StructType([T.StructField("action", T.StringType())] + SEARCH_DOCUMENTS.fields)
