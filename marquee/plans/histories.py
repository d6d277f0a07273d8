"""Stored histories: the current row of every chart entry and of every film in the feed.

Rows can be merged in any order and more than once, one run day at a time or as
they arrive in a stream. The chart history is kept in parts by chart day, of which
a run day lands only a few, the trending history in parts by film id.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.operators import history
from marquee.sources.merged import MergedTable

ID_PARTS = 64


def stored_chart_history(path: str) -> MergedTable:
    schema = ("date_total_revenue date, title string, distributor string, rank bigint, total_revenue bigint, "
              "theatre_count bigint, snapshot_day date")
    part = F.coalesce(F.col("date_total_revenue").cast("string"), F.lit("unknown"))
    return MergedTable(path, schema, part, history.chart_history)


def stored_trending_history(path: str, parts: int = ID_PARTS) -> MergedTable:
    schema = ("id bigint, snapshot_day date, first_seen date, original_title string, release_date date, "
              "popularity double, vote_average double, vote_count bigint")
    return MergedTable(path, schema, F.pmod(F.hash("id"), F.lit(parts)).cast("string"), history.trending_history)
