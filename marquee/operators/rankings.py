"""The six daily result tables: film and distributor rankings.

Each takes the formatted tables of any number of run days and computes the
ranking of every day at once; ``snapshot_day`` leads both the grouping and
the sort, so a day's rows are contiguous and in the ranking's order.

Results keep the quirks that decide their answers:

* the cube's total row and a NULL-distributor group differ only by ``is_total``;
* the title count per distributor is sorted by chart lines, not by the count shown;
* rating per distributor weighs a film by its chart days and duplicate lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.cleansing import FORMATTED_BOX_OFFICE_SQL, FORMATTED_TRENDING_SQL
from marquee.operators.matching import distributor_match_ratings

# Result name -> (search index, lake folder) of each ranking.
RESULTS = {
    "movies_by_rating": "movies-top_ranked_rating",
    "movies_by_revenue": "movies-top_ranked_revenue",
    "distributor_revenue_cube": "movies-top_ranked_distributor_revenue",
    "distributors_by_rating": "movies-top_ranked_distributor_rating",
    "movies_by_theatres": "movies-cinema_count",
    "distributor_title_counts": "movies-distributor_movie_count",
}


def movies_by_rating(trending: DataFrame) -> DataFrame:
    """Every feed row of every day by rating, highest first; nothing merged or filtered."""
    return (trending.select("snapshot_day", "original_title", "vote_count", "vote_average")
                    .orderBy(F.col("snapshot_day").asc_nulls_last(), F.col("vote_average").desc_nulls_last(),
                             F.col("original_title").asc_nulls_last(), F.col("vote_count").asc_nulls_last()))


def _peak_per_title(box: DataFrame, measure: str, name: str) -> DataFrame:
    return (box.groupBy("snapshot_day", "title").agg(F.max(measure).alias(name))
               .orderBy(F.col("snapshot_day").asc_nulls_last(), F.col(name).desc_nulls_last(),
                        F.col("title").asc_nulls_last()))


def movies_by_revenue(box: DataFrame) -> DataFrame:
    """Peak revenue to date of each title per day, highest first."""
    return _peak_per_title(box, "total_revenue", "max_total_revenue")


def movies_by_theatres(box: DataFrame) -> DataFrame:
    """Peak theatre count of each title per day, highest first."""
    return _peak_per_title(box, "theatre_count", "max_theatre_count")


def distributor_revenue_cube(box: DataFrame) -> DataFrame:
    """Mean chart-row revenue per distributor plus an all-rows total, per day.

    Grouping sets ``(day, distributor)`` and ``(day)``: the second gives the
    total row, flagged by ``is_total = 1``. Partial aggregation runs before
    the shuffle, so a dominant distributor costs no more than any other.
    """
    return (box.groupingSets([["snapshot_day", "distributor"], ["snapshot_day"]], "snapshot_day", "distributor")
               .agg(F.grouping("distributor").cast("int").alias("is_total"),
                    F.avg("total_revenue").alias("avg_total_revenue"))
               .select("snapshot_day", "distributor", "is_total", "avg_total_revenue")
               .orderBy(F.col("snapshot_day").asc_nulls_last(), F.col("avg_total_revenue").desc_nulls_last(),
                        F.col("distributor").asc_nulls_last(), F.col("is_total").asc()))


def distributors_by_rating(box: DataFrame, trending: DataFrame) -> DataFrame:
    """Mean rating of each distributor's title-matched chart rows per day, highest first."""
    return (distributor_match_ratings(box, trending)
            .orderBy(F.col("snapshot_day").asc_nulls_last(), F.col("avg_vote_average").desc_nulls_last(),
                     F.col("distributor").asc_nulls_last()))


def distributor_title_counts(box: DataFrame) -> DataFrame:
    """Distinct titles per distributor and day, ordered by the group's chart lines."""
    return (box.groupBy("snapshot_day", "distributor")
               .agg(F.count_distinct("title").alias("title_count"), F.count("title").alias("_lines"))
               .orderBy(F.col("snapshot_day").asc_nulls_last(), F.col("_lines").desc(),
                        F.col("distributor").asc_nulls_last())
               .select("snapshot_day", "distributor", "title_count"))


def all_results(box: DataFrame, trending: DataFrame) -> dict[str, DataFrame]:
    """The six result tables by name, from the formatted chart and feed tables."""
    return {
        "movies_by_rating": movies_by_rating(trending),
        "movies_by_revenue": movies_by_revenue(box),
        "distributor_revenue_cube": distributor_revenue_cube(box),
        "distributors_by_rating": distributors_by_rating(box, trending),
        "movies_by_theatres": movies_by_theatres(box),
        "distributor_title_counts": distributor_title_counts(box),
    }


# -- reference SQL (DuckDB dialect, over the landed tables as views) ---------------

_WITH_FORMATTED = f"WITH box AS ({FORMATTED_BOX_OFFICE_SQL}), trending AS ({FORMATTED_TRENDING_SQL})\n"

MOVIES_BY_RATING_SQL = _WITH_FORMATTED + """
SELECT snapshot_day, original_title, vote_count, vote_average FROM trending
ORDER BY snapshot_day, vote_average DESC NULLS LAST, original_title ASC NULLS LAST, vote_count ASC NULLS LAST
"""

MOVIES_BY_REVENUE_SQL = _WITH_FORMATTED + """
SELECT snapshot_day, title, max(total_revenue) AS max_total_revenue FROM box GROUP BY snapshot_day, title
ORDER BY snapshot_day, max_total_revenue DESC NULLS LAST, title ASC NULLS LAST
"""

MOVIES_BY_THEATRES_SQL = _WITH_FORMATTED + """
SELECT snapshot_day, title, max(theatre_count) AS max_theatre_count FROM box GROUP BY snapshot_day, title
ORDER BY snapshot_day, max_theatre_count DESC NULLS LAST, title ASC NULLS LAST
"""

DISTRIBUTOR_REVENUE_CUBE_SQL = _WITH_FORMATTED + """
SELECT snapshot_day, distributor, CAST(grouping(distributor) AS INTEGER) AS is_total,
       avg(total_revenue) AS avg_total_revenue
FROM box GROUP BY GROUPING SETS ((snapshot_day, distributor), (snapshot_day))
ORDER BY snapshot_day, avg_total_revenue DESC NULLS LAST, distributor ASC NULLS LAST, is_total
"""

DISTRIBUTORS_BY_RATING_SQL = _WITH_FORMATTED + """
SELECT b.snapshot_day, b.distributor, avg(t.vote_average) AS avg_vote_average
FROM box b JOIN trending t ON b.snapshot_day = t.snapshot_day AND b.title = t.original_title
GROUP BY b.snapshot_day, b.distributor
ORDER BY b.snapshot_day, avg_vote_average DESC NULLS LAST, b.distributor ASC NULLS LAST
"""

DISTRIBUTOR_TITLE_COUNTS_SQL = _WITH_FORMATTED + """
SELECT snapshot_day, distributor, count(DISTINCT title) AS title_count FROM box
GROUP BY snapshot_day, distributor
ORDER BY snapshot_day, count(title) DESC, distributor ASC NULLS LAST
"""
