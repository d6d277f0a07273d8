"""Dashboard figures computed from the result tables.

The panels can only read what the result tables hold, so each figure is
derived from one of them: the total from the per-title peaks, the share and
the top distributors from the per-distributor means (total row excluded).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.rankings import DISTRIBUTOR_REVENUE_CUBE_SQL, MOVIES_BY_RATING_SQL, MOVIES_BY_REVENUE_SQL

TOP_K = 5


def dashboard_total_revenue(revenue_by_title: DataFrame) -> DataFrame:
    """Per day, the sum of every title's peak revenue (each title counted once)."""
    return (revenue_by_title.groupBy("snapshot_day")
                            .agg(F.sum("max_total_revenue").cast("long").alias("total_revenue")))


def _top_k(df: DataFrame, order: list, k: int) -> DataFrame:
    # A rank filter over a window lets Spark keep only k rows per day and
    # partition before the shuffle, so no task sorts a whole day.
    w = Window.partitionBy("snapshot_day").orderBy(*order)
    return df.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)


def top_movies_by_rating(ratings: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k best-rated feed rows of each day, with their position 1..k."""
    order = [F.col("vote_average").desc_nulls_last(), F.col("original_title").asc_nulls_last(),
             F.col("vote_count").asc_nulls_last()]
    return (_top_k(ratings, order, k)
            .select("snapshot_day", F.col("position").cast("int"), "original_title", "vote_count", "vote_average")
            .orderBy("snapshot_day", "position"))


def _distributor_means(cube: DataFrame) -> DataFrame:
    return cube.where(F.col("is_total") == 0).select("snapshot_day", "distributor", "avg_total_revenue")


def top_distributors_by_revenue(cube: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k distributors with the highest mean revenue per day (total row excluded)."""
    order = [F.col("avg_total_revenue").desc_nulls_last(), F.col("distributor").asc_nulls_last()]
    return (_top_k(_distributor_means(cube), order, k)
            .select("snapshot_day", F.col("position").cast("int"), "distributor", "avg_total_revenue")
            .orderBy("snapshot_day", "position"))


def distributor_revenue_share(cube: DataFrame) -> DataFrame:
    """Each distributor's mean revenue as a fraction of the day's summed means.

    The per-day sum is a grouped aggregate joined back on the day; the number
    of days is small and bounded by the calendar, so that side is tiny.
    """
    means = _distributor_means(cube)
    day_sums = means.groupBy("snapshot_day").agg(F.sum("avg_total_revenue").alias("_day_sum"))
    return (means.join(day_sums, "snapshot_day", "left")
                 .select("snapshot_day", "distributor", "avg_total_revenue",
                         F.when(F.col("_day_sum") != 0,
                                F.col("avg_total_revenue") / F.col("_day_sum")).alias("revenue_share")))


# -- reference SQL (DuckDB dialect, over the landed tables as views) ---------------

DASHBOARD_TOTAL_REVENUE_SQL = f"""
SELECT snapshot_day, CAST(sum(max_total_revenue) AS BIGINT) AS total_revenue
FROM ({MOVIES_BY_REVENUE_SQL}) GROUP BY snapshot_day
"""

TOP_MOVIES_BY_RATING_SQL = f"""
SELECT snapshot_day, CAST(position AS INTEGER) AS position, original_title, vote_count, vote_average FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_day ORDER BY vote_average DESC NULLS LAST,
         original_title ASC NULLS LAST, vote_count ASC NULLS LAST) AS position
  FROM ({MOVIES_BY_RATING_SQL}))
WHERE position <= {TOP_K} ORDER BY snapshot_day, position
"""

TOP_DISTRIBUTORS_BY_REVENUE_SQL = f"""
SELECT snapshot_day, CAST(position AS INTEGER) AS position, distributor, avg_total_revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_day ORDER BY avg_total_revenue DESC NULLS LAST,
         distributor ASC NULLS LAST) AS position
  FROM ({DISTRIBUTOR_REVENUE_CUBE_SQL}) WHERE is_total = 0)
WHERE position <= {TOP_K} ORDER BY snapshot_day, position
"""

DISTRIBUTOR_REVENUE_SHARE_SQL = f"""
SELECT snapshot_day, distributor, avg_total_revenue,
       CASE WHEN sum(avg_total_revenue) OVER (PARTITION BY snapshot_day) <> 0
            THEN avg_total_revenue / sum(avg_total_revenue) OVER (PARTITION BY snapshot_day) END AS revenue_share
FROM ({DISTRIBUTOR_REVENUE_CUBE_SQL}) WHERE is_total = 0
"""
