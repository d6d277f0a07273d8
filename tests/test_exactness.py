"""Cases where an approximate or careless reading would change an answer; all values are made up."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F
from marquee.operators import history, summaries

DAY = datetime.date(2024, 3, 1)


def test_history_takes_the_smallest_bigint(spark):
    least = -(2**63)
    rows = [(DAY, "t", "d", 1, least, 5, DAY), (DAY, "t", "d", 1, 3, 5, DAY)]
    box = spark.createDataFrame(rows, "date_total_revenue date, title string, distributor string, rank long, total_revenue long, theatre_count long, snapshot_day date")
    assert history.chart_history(box).first().total_revenue == 3


def test_title_estimates_hold_for_many_small_groups(spark):
    box = spark.range(3000 * 39).select(F.lit(DAY).alias("snapshot_day"), (F.col("id") % 3000).cast("string").alias("distributor"), F.col("id").cast("string").alias("title"))
    worst = summaries.approx_distributor_title_counts(box).agg(F.max(F.abs(F.col("approx_title_count") - 39))).first()[0]
    assert worst <= 1
