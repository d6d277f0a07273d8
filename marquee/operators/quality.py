"""Data-quality reports over the landed and formatted chart and feed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import text as tx
from marquee.operators.cleansing import FORMATTED_BOX_OFFICE_SQL, box_office_quarantine, chart_text_steps
from marquee.schemas import CHART_TEXT_FIELDS

RAW_CHART_COLUMNS = ("snapshot_day",) + CHART_TEXT_FIELDS


def invalid_chart_values(raw: DataFrame) -> DataFrame:
    """Every raw chart value that formatting cannot type, with its raw row."""
    return box_office_quarantine(raw)


def duplicate_chart_lines(raw: DataFrame) -> DataFrame:
    """Raw chart lines landed more than once within the same run day."""
    return (raw.groupBy(*RAW_CHART_COLUMNS).agg(F.count(F.lit(1)).alias("occurrences"))
               .where(F.col("occurrences") > 1))


def chart_revisions(box: DataFrame) -> DataFrame:
    """Chart entries whose non-null revenue differs between the rows that report it.

    Entries are ``(date_total_revenue, title, distributor)``; grouping treats
    NULL key parts as equal. A single partial aggregation does all the work.
    """
    return (box.groupBy("date_total_revenue", "title", "distributor")
               .agg(F.count_distinct("snapshot_day").alias("runs"),
                    F.min("total_revenue").alias("min_total_revenue"),
                    F.max("total_revenue").alias("max_total_revenue"))
               .where(F.col("min_total_revenue") != F.col("max_total_revenue")))


def chart_day_lag_report(raw: DataFrame) -> DataFrame:
    """Per run day and chart day: how far back the chart day lies and its raw row count."""
    steps = chart_text_steps(raw)
    chart_day = tx.strict_date(steps["date_total_revenue"])
    return (raw.select("snapshot_day", chart_day.alias("chart_day"))
               .groupBy("snapshot_day", "chart_day")
               .agg(F.count(F.lit(1)).alias("rows"))
               .select("snapshot_day", "chart_day",
                       F.date_diff("snapshot_day", "chart_day").cast("int").alias("lag_days"), "rows"))


def quarantine_counts(quarantined: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """``(snapshot_day, stage, reason, rows)`` from the quarantined rows of each stage and reason."""
    parts = [rows.groupBy("snapshot_day").agg(F.count("*").alias("rows"))
                 .select("snapshot_day", F.lit(stage).alias("stage"), F.lit(reason).alias("reason"), "rows")
             for (stage, reason), rows in quarantined.items()]
    return reduce(DataFrame.unionByName, parts)


def missing_run_days(raw_chart: DataFrame, raw_feed: DataFrame) -> DataFrame:
    """Calendar days of the run span on which chart rows or feed records never landed.

    Only distinct run days leave the scans (a few hundred at most), so the
    calendar built from their range is tiny whatever the table sizes.
    """
    chart_days = raw_chart.select("snapshot_day").distinct().withColumn("has_chart_rows", F.lit(True))
    feed_days = raw_feed.select("snapshot_day").distinct().withColumn("has_feed_rows", F.lit(True))
    present = chart_days.join(feed_days, "snapshot_day", "full")
    span = present.agg(F.min("snapshot_day").alias("lo"), F.max("snapshot_day").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("run_day"))
    return (calendar.join(present, calendar.run_day == present.snapshot_day, "left")
                    .select("run_day",
                            F.coalesce("has_chart_rows", F.lit(False)).alias("has_chart_rows"),
                            F.coalesce("has_feed_rows", F.lit(False)).alias("has_feed_rows"))
                    .where(~(F.col("has_chart_rows") & F.col("has_feed_rows"))))


# -- reference SQL (DuckDB dialect, over the landed tables as views) ---------------

DUPLICATE_CHART_LINES_SQL = """
SELECT snapshot_day, rank, title, distributor, total_revenue, date_total_revenue, theatre_count,
       count(*) AS occurrences
FROM box_office_rows
GROUP BY snapshot_day, rank, title, distributor, total_revenue, date_total_revenue, theatre_count
HAVING count(*) > 1
"""

CHART_REVISIONS_SQL = f"""
SELECT date_total_revenue, title, distributor, count(DISTINCT snapshot_day) AS runs,
       min(total_revenue) AS min_total_revenue, max(total_revenue) AS max_total_revenue
FROM ({FORMATTED_BOX_OFFICE_SQL})
GROUP BY date_total_revenue, title, distributor
HAVING min(total_revenue) <> max(total_revenue)
"""

CHART_DAY_LAG_REPORT_SQL = f"""
SELECT snapshot_day, chart_day, CAST(snapshot_day - chart_day AS INTEGER) AS lag_days, count(*) AS rows
FROM (SELECT snapshot_day, date_total_revenue AS chart_day FROM ({FORMATTED_BOX_OFFICE_SQL}))
GROUP BY snapshot_day, chart_day
"""

MISSING_RUN_DAYS_SQL = """
WITH c AS (SELECT DISTINCT snapshot_day FROM box_office_rows),
     f AS (SELECT DISTINCT snapshot_day FROM trending_records),
     span AS (SELECT min(d) AS lo, max(d) AS hi FROM (SELECT snapshot_day AS d FROM c UNION ALL
                                                     SELECT snapshot_day FROM f)),
     cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS run_day FROM span)
SELECT run_day, run_day IN (SELECT snapshot_day FROM c) AS has_chart_rows,
       run_day IN (SELECT snapshot_day FROM f) AS has_feed_rows
FROM cal
WHERE NOT (run_day IN (SELECT snapshot_day FROM c) AND run_day IN (SELECT snapshot_day FROM f))
"""
