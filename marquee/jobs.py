"""Named jobs over a landing folder.

Every function takes ``(spark, folder)``, where ``folder`` holds the landed
tables (see :mod:`marquee.sources.landing`), reads them whole and returns
the job's result as a DataFrame. Jobs that write (round trips, refreshes,
streams) write under a fresh folder in the session's checkpoint storage and
return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import (cleansing, dashboard, films, history, matching, publishing, quality, rankings,
                               summaries, walks)
from marquee.schemas import FEED_FIELDS, FORMATTED_BOX_OFFICE
from marquee.session import checkpoint_root, scratch_folder
from marquee.sources import feed, files, pages
from marquee.sources.lake import Lake
from marquee.sources.landing import read_landed


# -- formatted tables --------------------------------------------------------

def formatted_box_office(spark: SparkSession, folder: str) -> DataFrame:
    return cleansing.format_box_office(read_landed(spark, folder, "box_office_rows"))


def formatted_trending(spark: SparkSession, folder: str) -> DataFrame:
    return cleansing.format_trending(read_landed(spark, folder, "trending_records"))


def format_box_office(spark: SparkSession, folder: str) -> DataFrame:
    """Raw chart rows cleaned and typed, one row per raw row."""
    return formatted_box_office(spark, folder)


def format_trending(spark: SparkSession, folder: str) -> DataFrame:
    """Raw feed records typed, title dropped, every other field carried."""
    return formatted_trending(spark, folder)


# -- the six rankings ----------------------------------------------------------

def movies_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.movies_by_rating(formatted_trending(spark, folder))


def movies_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.movies_by_revenue(formatted_box_office(spark, folder))


def distributor_revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.distributor_revenue_cube(formatted_box_office(spark, folder))


def distributors_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.distributors_by_rating(formatted_box_office(spark, folder), formatted_trending(spark, folder))


def movies_by_theatres(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.movies_by_theatres(formatted_box_office(spark, folder))


def distributor_title_counts(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.distributor_title_counts(formatted_box_office(spark, folder))


# -- dashboard -------------------------------------------------------------------

def dashboard_total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.dashboard_total_revenue(movies_by_revenue(spark, folder))


def top_movies_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.top_movies_by_rating(formatted_trending(spark, folder))


def distributor_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.distributor_revenue_share(distributor_revenue_cube(spark, folder))


def top_distributors_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.top_distributors_by_revenue(distributor_revenue_cube(spark, folder))


# -- matching ----------------------------------------------------------------------

def title_match_join(spark: SparkSession, folder: str) -> DataFrame:
    return matching.title_match_join(formatted_box_office(spark, folder), formatted_trending(spark, folder))


def title_match_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return matching.title_match_coverage(formatted_box_office(spark, folder), formatted_trending(spark, folder))


# -- data quality --------------------------------------------------------------------

def validate_box_office_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.invalid_chart_values(read_landed(spark, folder, "box_office_rows"))


def duplicate_chart_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_chart_lines(read_landed(spark, folder, "box_office_rows"))


def chart_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.chart_revisions(formatted_box_office(spark, folder))


def chart_day_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.chart_day_lag_report(read_landed(spark, folder, "box_office_rows"))


def missing_run_days(spark: SparkSession, folder: str) -> DataFrame:
    return quality.missing_run_days(read_landed(spark, folder, "box_office_rows"),
                                    read_landed(spark, folder, "trending_records"))


# -- summaries and histories -----------------------------------------------------------

def distributor_day_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.distributor_day_summary(formatted_box_office(spark, folder), formatted_trending(spark, folder))


def approx_distributor_title_counts(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.approx_distributor_title_counts(formatted_box_office(spark, folder))


def merge_chart_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.chart_history(formatted_box_office(spark, folder))


def merge_trending_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.trending_history(formatted_trending(spark, folder))


def film_daily_earnings(spark: SparkSession, folder: str) -> DataFrame:
    return films.daily_earnings(formatted_box_office(spark, folder))


def combined_film_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return films.film_catalog(formatted_box_office(spark, folder), read_landed(spark, folder, "trending_records"),
                              history.trending_history(formatted_trending(spark, folder)))


def distributor_market_share(spark: SparkSession, folder: str) -> DataFrame:
    return films.market_share(formatted_box_office(spark, folder))


def trending_periods(spark: SparkSession, folder: str) -> DataFrame:
    return films.trending_periods(formatted_trending(spark, folder))


def earnings_with_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return films.earnings_with_ratings(film_daily_earnings(spark, folder), combined_film_catalog(spark, folder),
                                       formatted_trending(spark, folder))


def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per run day, step and reason, how many landed rows could not be used."""
    rejected = feed.classify_responses(read_landed(spark, folder, "feed_responses")).where(~F.col("verdict").isin("ok", "refetch"))
    return quality.quarantine_counts({
        ("ingest_trending_feed", "rejected_response"): rejected,
        ("scrape_box_office_charts", "chartless_page"): pages.chartless_pages(read_landed(spark, folder, "chart_pages")),
        ("format_trending", "malformed_value"): cleansing.trending_quarantine(read_landed(spark, folder, "trending_records")),
        ("format_box_office", "malformed_value"): cleansing.malformed_chart_rows(read_landed(spark, folder, "box_office_rows")),
    })


# -- feed responses ----------------------------------------------------------------------

def api_results_unwrap(spark: SparkSession, folder: str) -> DataFrame:
    cols = ("response_id", "snapshot_day", "position", "id", "title", "original_title", "release_date",
            "vote_average", "vote_count")
    return feed.unwrap_results(read_landed(spark, folder, "feed_responses")).select(*cols)


def validate_feed_responses(spark: SparkSession, folder: str) -> DataFrame:
    return feed.classify_responses(read_landed(spark, folder, "feed_responses"))


def ingest_trending_feed(spark: SparkSession, folder: str) -> DataFrame:
    records = feed.ingest_records(read_landed(spark, folder, "feed_responses"))
    return records.select("snapshot_day", "response_id", "position", *FEED_FIELDS.fieldNames())


def feed_field_passthrough(spark: SparkSession, folder: str) -> DataFrame:
    """Formatted feed rows carrying every field the responses hold, known or not."""
    records = feed.ingest_records(read_landed(spark, folder, "feed_responses"))
    return cleansing.format_trending(feed.with_extra_fields(records, feed.extra_feed_fields(records)))


# -- chart pages ----------------------------------------------------------------------------

def page_links(spark: SparkSession, folder: str) -> DataFrame:
    return pages.page_links(read_landed(spark, folder, "chart_pages"))


def chart_day_from_url(spark: SparkSession, folder: str) -> DataFrame:
    return pages.chart_day_keys(read_landed(spark, folder, "chart_pages"))


def html_table_rows(spark: SparkSession, folder: str) -> DataFrame:
    return pages.html_table_rows(read_landed(spark, folder, "chart_pages"))


def scrape_box_office_charts(spark: SparkSession, folder: str) -> DataFrame:
    return pages.chart_rows(read_landed(spark, folder, "chart_pages"))


def previous_page_walk(spark: SparkSession, folder: str) -> DataFrame:
    return walks.previous_page_walk(read_landed(spark, folder, "chart_pages"))


def walked_chart_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Chart rows of the pages walked back from each seed page, written as one CSV per seed and read back."""
    landed = pages.dealt(read_landed(spark, folder, "chart_pages"))
    rows = walks.walked_chart_rows(walks.previous_page_walk(landed), pages.chart_rows(landed))
    written = scratch_folder(spark, "walks")
    files.write_walk_files(rows, written)
    return files.read_walk_files(spark, written, rows.schema)


def chart_section_chains(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    return walks.section_chains(read_landed(spark, folder, "chart_pages"))


# -- lake round trips -------------------------------------------------------------------------

def json_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Raw feed records written as JSON per run day (twice, to show replacement) and read back."""
    lake = Lake(scratch_folder(spark, "json-roundtrip"))
    records = read_landed(spark, folder, "trending_records")
    files.write_raw_feed(records, lake)
    files.write_raw_feed(records, lake)
    return files.read_raw_feed(spark, lake)


def csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Raw chart rows written as headed CSV per run day and read back as text."""
    lake = Lake(scratch_folder(spark, "csv-roundtrip"))
    files.write_raw_chart(read_landed(spark, folder, "box_office_rows"), lake)
    return files.read_raw_chart(spark, lake)


def parquet_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The formatted chart table written as day-partitioned Parquet and read back."""
    lake = Lake(scratch_folder(spark, "parquet-roundtrip"))
    lake.write_days(formatted_box_office(spark, folder), "formatted", "box_office")
    return lake.read(spark, "formatted", "box_office", schema=FORMATTED_BOX_OFFICE)


EXAMPLE_DAY = dt.date(2024, 4, 15)


def snapshot_scan(spark: SparkSession, folder: str, day: dt.date = EXAMPLE_DAY) -> DataFrame:
    """One run day of the formatted chart table, read from a lake holding every day."""
    lake = Lake(scratch_folder(spark, "snapshot-scan"))
    lake.write_days(formatted_box_office(spark, folder), "formatted", "box_office")
    return lake.read_day(spark, "formatted", "box_office", day, schema=FORMATTED_BOX_OFFICE)


def snapshot_overwrite(spark: SparkSession, folder: str, top_day: dt.date = EXAMPLE_DAY,
                       empty_day: dt.date = dt.date(2024, 5, 1), top_rank: int = 10) -> DataFrame:
    """Replace one day with its top-ranked rows and another with no rows; read the table back."""
    lake = Lake(scratch_folder(spark, "snapshot-overwrite"))
    box = formatted_box_office(spark, folder)
    lake.write_days(box, "formatted", "box_office")
    for _ in range(2):
        top = box.where((F.col("snapshot_day") == F.lit(top_day)) & (F.col("rank") <= top_rank))
        lake.write_days(top, "formatted", "box_office", days=[top_day])
        nothing = box.where(F.col("snapshot_day") == F.lit(empty_day)).limit(0)
        lake.write_days(nothing, "formatted", "box_office", days=[empty_day])
    return lake.read(spark, "formatted", "box_office", schema=FORMATTED_BOX_OFFICE)


# -- search documents ----------------------------------------------------------------------------

def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    box, trending = formatted_box_office(spark, folder), formatted_trending(spark, folder)
    return publishing.search_documents(rankings.all_results(box, trending))


def bulk_export(spark: SparkSession, folder: str) -> DataFrame:
    """Search documents written as bulk-load files and read back pair by pair."""
    target = scratch_folder(spark, "bulk-export")
    publishing.write_bulk(search_documents(spark, folder), target)
    return publishing.read_bulk(spark, target)
