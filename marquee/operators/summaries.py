"""Per-distributor, per-day summaries, exact and approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.cleansing import FORMATTED_BOX_OFFICE_SQL, FORMATTED_TRENDING_SQL
from marquee.operators.matching import distributor_match_ratings

# Size exponent of the HyperLogLog sketch: 2^14 counters keep the error within
# 5% or one title, whichever is larger, also over many small groups.
SKETCH_SIZE = 14


def approx_distributor_title_counts(box: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Estimated distinct titles per (day, distributor) from mergeable HyperLogLog sketches.

    Unlike the exact count, no shuffle on (day, distributor, title) is needed:
    each task builds a sketch per group and only sketches move.
    """
    titles = F.hll_sketch_estimate(F.hll_sketch_agg("title", sketch_size))
    return box.groupBy("snapshot_day", "distributor").agg(F.coalesce(titles, F.lit(0)).alias("approx_title_count"))


def distributor_day_summary(box: DataFrame, trending: DataFrame) -> DataFrame:
    """Chart lines, distinct titles, mean revenue and mean matched rating per distributor and day."""
    chart = (box.groupBy("snapshot_day", "distributor")
                .agg(F.count(F.lit(1)).alias("chart_rows"),
                     F.count_distinct("title").alias("title_count"),
                     F.avg("total_revenue").alias("avg_total_revenue")))
    ratings = distributor_match_ratings(box, trending)
    return (chart.join(ratings, chart.snapshot_day.eqNullSafe(ratings.snapshot_day)
                       & chart.distributor.eqNullSafe(ratings.distributor), "left")
                 .select(chart.snapshot_day, chart.distributor, "chart_rows", "title_count",
                         "avg_total_revenue", "avg_vote_average"))


# -- reference SQL (DuckDB dialect, over the landed tables as views) ---------------

DISTRIBUTOR_DAY_SUMMARY_SQL = f"""
WITH box AS ({FORMATTED_BOX_OFFICE_SQL}), trending AS ({FORMATTED_TRENDING_SQL}),
chart AS (
  SELECT snapshot_day, distributor, count(*) AS chart_rows, count(DISTINCT title) AS title_count,
         avg(total_revenue) AS avg_total_revenue
  FROM box GROUP BY snapshot_day, distributor),
rating AS (
  SELECT b.snapshot_day, b.distributor, avg(t.vote_average) AS avg_vote_average
  FROM box b JOIN trending t ON b.snapshot_day = t.snapshot_day AND b.title = t.original_title
  GROUP BY b.snapshot_day, b.distributor)
SELECT c.snapshot_day, c.distributor, c.chart_rows, c.title_count, c.avg_total_revenue, r.avg_vote_average
FROM chart c LEFT JOIN rating r
  ON c.snapshot_day = r.snapshot_day AND c.distributor IS NOT DISTINCT FROM r.distributor
"""
