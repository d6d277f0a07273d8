"""Upserted histories: one current row per chart entry and per trending film.

A history keeps, for every key, the values of the latest run day holding the
key, with a fixed preference among that day's rows. The choice is the
minimum of a preference struct, an associative and commutative reduction,
so:

* the whole history is one partial aggregation (map-side combine, no
  per-key sort), which also keeps a key holding a third of all rows cheap;
* merging one run day into an existing history (:func:`merge_chart_day`,
  :func:`merge_trending_day`) is the same reduction over the union, so
  merging days in order, all at once, or one day twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.cleansing import FORMATTED_BOX_OFFICE_SQL, FORMATTED_TRENDING_SQL

CHART_KEY = ("date_total_revenue", "title", "distributor")
CHART_HISTORY_COLUMNS = CHART_KEY + ("rank", "total_revenue", "theatre_count", "snapshot_day")

TRENDING_HISTORY_COLUMNS = ("id", "snapshot_day", "first_seen", "original_title", "release_date",
                            "popularity", "vote_average", "vote_count")


def _prefer_high(c: Column, name: str, whole: bool = True) -> list[Column]:
    # Ascending (is-null, reversed value): present values first, largest first. Unlike
    # negation, the complement of a whole number exists for the smallest one too.
    return [c.isNull().alias(f"{name}_missing"), (F.bitwise_not(c) if whole else -c).alias(f"{name}_reversed")]


def _prefer_low(c: Column, name: str) -> list[Column]:
    return [c.isNull().alias(f"{name}_missing"), c.alias(f"{name}_low")]


def _chart_preference() -> Column:
    """Latest run day, then largest revenue, largest theatre count, smallest rank."""
    return F.struct(
        *_prefer_high(F.datediff(F.col("snapshot_day"), F.lit("1970-01-01")), "day"),
        *_prefer_high(F.col("total_revenue"), "revenue"),
        *_prefer_high(F.col("theatre_count"), "theatres"),
        *_prefer_low(F.col("rank"), "rank"),
        F.struct(*[F.col(c) for c in ("rank", "total_revenue", "theatre_count", "snapshot_day")]).alias("row"),
    )


def chart_history(box: DataFrame) -> DataFrame:
    """The chart history built from formatted chart rows of any set of run days."""
    return (box.groupBy(*CHART_KEY).agg(F.min(_chart_preference()).alias("_best"))
               .select(*CHART_KEY, "_best.row.*"))


def merge_chart_day(history: DataFrame, day_rows: DataFrame) -> DataFrame:
    """Upsert one run day's formatted chart rows into an existing chart history."""
    return chart_history(history.select(*CHART_HISTORY_COLUMNS)
                         .unionByName(day_rows.select(*CHART_HISTORY_COLUMNS)))


def _trending_preference() -> Column:
    """Latest run day, then most votes, popularity, rating, smallest title, earliest release."""
    return F.struct(
        *_prefer_high(F.datediff(F.col("snapshot_day"), F.lit("1970-01-01")), "day"),
        *_prefer_high(F.col("vote_count"), "votes"),
        *_prefer_high(F.col("popularity"), "popularity", whole=False),
        *_prefer_high(F.col("vote_average"), "rating", whole=False),
        *_prefer_low(F.col("original_title"), "title"),
        *_prefer_low(F.col("release_date"), "release"),
        F.struct(*[F.col(c) for c in ("snapshot_day", "original_title", "release_date",
                                      "popularity", "vote_average", "vote_count")]).alias("row"),
    )


def trending_history(trending: DataFrame) -> DataFrame:
    """One current row per film id from formatted feed rows (or an earlier history)."""
    if "first_seen" not in trending.columns:
        trending = trending.withColumn("first_seen", F.col("snapshot_day"))
    return (trending.groupBy("id")
                    .agg(F.min(_trending_preference()).alias("_best"), F.min("first_seen").alias("first_seen"))
                    .select("id", "_best.row.snapshot_day", "first_seen", "_best.row.original_title",
                            "_best.row.release_date", "_best.row.popularity", "_best.row.vote_average",
                            "_best.row.vote_count"))


def trending_days(trending: DataFrame) -> DataFrame:
    """One row per film id and run day: the one that the history would keep of that day."""
    return trending.groupBy("id", "snapshot_day").agg(F.min(_trending_preference()).alias("_best")).select("id", "_best.row.*")


def merge_trending_day(history: DataFrame, day_rows: DataFrame) -> DataFrame:
    """Upsert one run day's formatted feed rows into an existing trending history."""
    day = day_rows.select(*[c for c in TRENDING_HISTORY_COLUMNS if c != "first_seen"]) \
                  .withColumn("first_seen", F.col("snapshot_day"))
    return trending_history(history.select(*TRENDING_HISTORY_COLUMNS).unionByName(day))


# -- reference SQL (DuckDB dialect, over the landed tables as views) ---------------

CHART_HISTORY_SQL = f"""
SELECT date_total_revenue, title, distributor, rank, total_revenue, theatre_count, snapshot_day FROM (
  SELECT *, row_number() OVER (
           PARTITION BY date_total_revenue, title, distributor
           ORDER BY snapshot_day DESC, total_revenue DESC NULLS LAST, theatre_count DESC NULLS LAST,
                    rank ASC NULLS LAST) AS rn
  FROM ({FORMATTED_BOX_OFFICE_SQL}))
WHERE rn = 1
"""

TRENDING_HISTORY_SQL = f"""
SELECT id, snapshot_day, first_seen, original_title, release_date, popularity, vote_average, vote_count FROM (
  SELECT *, min(snapshot_day) OVER (PARTITION BY id) AS first_seen,
         row_number() OVER (
           PARTITION BY id
           ORDER BY snapshot_day DESC, vote_count DESC NULLS LAST, popularity DESC NULLS LAST,
                    vote_average DESC NULLS LAST, original_title ASC NULLS LAST, release_date ASC NULLS LAST) AS rn
  FROM ({FORMATTED_TRENDING_SQL}))
WHERE rn = 1
"""
