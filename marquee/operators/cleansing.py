"""Raw -> formatted: typed chart rows and trending records, plus their quarantines.

Formatting never drops or merges a row. A value that cannot be typed becomes
NULL and its row is also reported in the quarantine with the raw text and the
failing column, instead of aborting the whole run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import text as tx

# Chart columns that are typed, with the type each becomes.
TYPED_CHART_FIELDS = ("rank", "total_revenue", "theatre_count", "date_total_revenue")


def chart_text_steps(raw: DataFrame) -> dict[str, Column]:
    """The cleaned (still textual) chart fields, in the formatting order.

    Missing markers become NULL; '$' is removed from revenue; every '-' of the
    theatre count becomes '0'; the 2022 re-release suffix leaves the title;
    and every text field loses its commas.
    """
    c = {name: tx.missing_to_null(F.col(name)) for name in
         ("rank", "title", "distributor", "total_revenue", "date_total_revenue", "theatre_count")}
    c["total_revenue"] = tx.strip_currency(c["total_revenue"])
    c["theatre_count"] = tx.dash_to_zero(c["theatre_count"])
    c["title"] = tx.strip_suffix(c["title"])
    return {name: tx.strip_commas(col) for name, col in c.items()}


def _typed_chart_columns(raw: DataFrame) -> tuple[dict[str, Column], dict[str, Column]]:
    steps = chart_text_steps(raw)
    typed = {
        "rank": tx.strict_bigint(steps["rank"]),
        "title": steps["title"],
        "distributor": steps["distributor"],
        "total_revenue": tx.strict_bigint(steps["total_revenue"]),
        "date_total_revenue": tx.strict_date(steps["date_total_revenue"]),
        "theatre_count": tx.strict_bigint(steps["theatre_count"]),
    }
    failed = {name: tx.conversion_failed(steps[name], typed[name]) for name in TYPED_CHART_FIELDS}
    return typed, failed


def format_box_office(raw: DataFrame) -> DataFrame:
    """Typed chart rows: one per raw row, malformed values as NULL."""
    typed, _ = _typed_chart_columns(raw)
    return raw.select(F.col("snapshot_day"), *[typed[n].alias(n) for n in
                      ("rank", "title", "distributor", "total_revenue", "date_total_revenue", "theatre_count")])


def box_office_quarantine(raw: DataFrame) -> DataFrame:
    """One row per (raw row, field) whose present value fails to convert.

    Carries the raw row unchanged, the failing ``field`` and its raw ``value``.
    Missing markers are not failures; a row failing in two fields appears twice.
    """
    _, failed = _typed_chart_columns(raw)
    failures = F.filter(
        F.array(*[F.when(failed[n], F.struct(F.lit(n).alias("field"), F.col(n).alias("value")))
                  for n in TYPED_CHART_FIELDS]),
        lambda x: x.isNotNull(),
    )
    raw_cols = ["snapshot_day", "rank", "title", "distributor", "total_revenue", "date_total_revenue", "theatre_count"]
    return (raw.select(*raw_cols, failures.alias("_failures"))
               .where(F.size("_failures") > 0)
               .select(*raw_cols, F.inline("_failures")))


def malformed_chart_rows(raw: DataFrame) -> DataFrame:
    """Raw chart rows with at least one present value that fails to convert."""
    _, failed = _typed_chart_columns(raw)
    return raw.where(reduce(Column.__or__, failed.values()))


def _release_date(raw: DataFrame) -> tuple[Column, Column]:
    text = F.when(F.col("release_date") != "", F.col("release_date"))
    parsed = tx.strict_date(text)
    return parsed, tx.conversion_failed(text, parsed)


def format_trending(raw: DataFrame) -> DataFrame:
    """Typed feed rows: ``title`` dropped, ``release_date`` a DATE, all else copied.

    Unknown extra columns pass through untouched, so fields that appear in the
    feed later reach the formatted layer without a code change.
    """
    parsed, _ = _release_date(raw)
    return raw.withColumn("release_date", parsed).drop("title")


def trending_quarantine(raw: DataFrame) -> DataFrame:
    """Raw feed records whose non-empty release date does not parse."""
    _, failed = _release_date(raw)
    return raw.where(failed).withColumn("field", F.lit("release_date")).withColumn("value", F.col("release_date"))


# -- reference SQL (DuckDB dialect, over the landed tables as views) ---------------

def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


_MISSING_SQL = _sql_list(tx.MISSING_MARKERS)
_EDGE_CHARS_SQL = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def _missing_sql(col: str) -> str:
    return f"CASE WHEN {col} IN ({_MISSING_SQL}) THEN NULL ELSE {col} END"


def _bigint_sql(text: str) -> str:
    trimmed = f"trim({text}, {_EDGE_CHARS_SQL})"
    return f"CASE WHEN regexp_full_match({trimmed}, '[+-]?[0-9]+') THEN TRY_CAST({trimmed} AS BIGINT) END"


def _date_sql(text: str) -> str:
    return (f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST(TRY_STRPTIME({text}, '%Y-%m-%d') AS DATE) END")


# Cleaned chart text per raw row, before typing.
CHART_TEXT_STEPS_SQL = f"""
SELECT snapshot_day, rank AS raw_rank, title AS raw_title, distributor AS raw_distributor,
       total_revenue AS raw_total_revenue, date_total_revenue AS raw_date_total_revenue,
       theatre_count AS raw_theatre_count,
       replace({_missing_sql('rank')}, ',', '') AS rank_t,
       replace(replace({_missing_sql('title')}, chr(10) || '2022 Re-release', ''), ',', '') AS title_t,
       replace({_missing_sql('distributor')}, ',', '') AS distributor_t,
       replace(replace({_missing_sql('total_revenue')}, '$', ''), ',', '') AS total_revenue_t,
       replace({_missing_sql('date_total_revenue')}, ',', '') AS date_total_revenue_t,
       replace(replace({_missing_sql('theatre_count')}, '-', '0'), ',', '') AS theatre_count_t
FROM box_office_rows
"""

# The formatted chart table computed from the raw rows.
FORMATTED_BOX_OFFICE_SQL = f"""
SELECT snapshot_day, {_bigint_sql('rank_t')} AS rank, title_t AS title, distributor_t AS distributor,
       {_bigint_sql('total_revenue_t')} AS total_revenue,
       {_date_sql('date_total_revenue_t')} AS date_total_revenue,
       {_bigint_sql('theatre_count_t')} AS theatre_count
FROM ({CHART_TEXT_STEPS_SQL})
"""

# The formatted feed table computed from the raw records.
FORMATTED_TRENDING_SQL = f"""
SELECT snapshot_day, id, original_title, original_language, overview,
       {_date_sql("NULLIF(release_date, '')")} AS release_date,
       popularity, vote_average, vote_count, genre_ids, adult, video, media_type, poster_path, backdrop_path
FROM trending_records
"""

# Every raw chart value that cannot be typed, one row per failing field.
INVALID_CHART_VALUES_SQL = f"""
WITH s AS ({CHART_TEXT_STEPS_SQL}),
f AS (
  SELECT s.*, 'rank' AS field, raw_rank AS value FROM s WHERE rank_t IS NOT NULL AND ({_bigint_sql('rank_t')}) IS NULL
  UNION ALL
  SELECT s.*, 'total_revenue', raw_total_revenue FROM s
   WHERE total_revenue_t IS NOT NULL AND ({_bigint_sql('total_revenue_t')}) IS NULL
  UNION ALL
  SELECT s.*, 'theatre_count', raw_theatre_count FROM s
   WHERE theatre_count_t IS NOT NULL AND ({_bigint_sql('theatre_count_t')}) IS NULL
  UNION ALL
  SELECT s.*, 'date_total_revenue', raw_date_total_revenue FROM s
   WHERE date_total_revenue_t IS NOT NULL AND ({_date_sql('date_total_revenue_t')}) IS NULL)
SELECT snapshot_day, raw_rank AS rank, raw_title AS title, raw_distributor AS distributor,
       raw_total_revenue AS total_revenue, raw_date_total_revenue AS date_total_revenue,
       raw_theatre_count AS theatre_count, field, value
FROM f
"""
