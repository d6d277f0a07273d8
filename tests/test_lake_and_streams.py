"""Round trips, day replacement, search documents, refresh jobs and streams against batch results."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.operators import cleansing, history
from marquee.plans.histories import stored_chart_history, stored_trending_history
from tests.conftest import as_multiset, data_dir, spark_rows

ODD = "odd"


def _landed(folder, name):
    con = duckdb.connect()
    return [tuple(r) for r in con.execute(f"SELECT * FROM '{data_dir(folder)}/{name}.parquet'").fetchall()]


def test_csv_roundtrip_keeps_text(spark):
    got = spark_rows(jobs.csv_roundtrip(spark, data_dir(ODD)))
    assert as_multiset(got) == as_multiset(_landed(ODD, "box_office_rows"))


def test_json_roundtrip_keeps_records(spark):
    got = spark_rows(jobs.json_roundtrip(spark, data_dir(ODD)))
    assert as_multiset(got) == as_multiset(_landed(ODD, "trending_records"))


def test_snapshot_scan_and_overwrite(spark):
    folder = data_dir(ODD)
    formatted = spark_rows(jobs.format_box_office(spark, folder))
    day = dt.date(2024, 4, 15)
    assert as_multiset(spark_rows(jobs.snapshot_scan(spark, folder))) == \
        as_multiset([r for r in formatted if r[0] == day])
    assert spark_rows(jobs.snapshot_scan(spark, folder, dt.date(1999, 1, 1))) == []
    got = spark_rows(jobs.snapshot_overwrite(spark, folder))
    want = [r for r in formatted if r[0] not in (day, dt.date(2024, 5, 1))] + \
           [r for r in formatted if r[0] == day and r[1] is not None and r[1] <= 10]
    assert as_multiset(got) == as_multiset(want)


def test_search_documents_and_bulk_files(spark):
    folder = data_dir(ODD)
    docs = spark_rows(jobs.search_documents(spark, folder))
    assert len({d[2] for d in docs}) == len(docs)
    again = spark_rows(jobs.search_documents(spark, folder))
    assert as_multiset(again) == as_multiset(docs)
    total = sum(r.n for r in spark.createDataFrame(
        [(len(spark_rows(getattr(jobs, n)(spark, folder))),) for n in
         ("movies_by_rating", "movies_by_revenue", "distributor_revenue_cube", "distributors_by_rating",
          "movies_by_theatres", "distributor_title_counts")], "n long").collect())
    assert len(docs) == total
    cube_total = [json.loads(d[3]) for d in docs if d[0] == "movies-top_ranked_distributor_revenue"
                  and json.loads(d[3])["is_total"] == 1]
    assert cube_total and all("distributor" in s and s["distributor"] is None for s in cube_total)
    bulk = spark_rows(jobs.bulk_export(spark, folder))
    assert as_multiset([(r[0], r[1], json.dumps(json.loads(r[2]), sort_keys=True)) for r in bulk]) == \
        as_multiset([(d[0], d[2], json.dumps(json.loads(d[3]), sort_keys=True)) for d in docs])


def test_merge_one_day_at_a_time_equals_all_at_once(spark):
    box = jobs.format_box_office(spark, data_dir(ODD))
    days = sorted(r[0] for r in box.select("snapshot_day").distinct().collect())[:12]
    hist = history.chart_history(box.where(F.col("snapshot_day") == days[0]))
    for d in days[1:] + [days[5]]:
        hist = history.merge_chart_day(hist, box.where(F.col("snapshot_day") == d))
    batch = history.chart_history(box.where(F.col("snapshot_day").isin(days)))
    assert as_multiset(spark_rows(hist)) == as_multiset(spark_rows(batch))


def test_approx_title_counts_within_bound(spark):
    folder = data_dir(ODD)
    exact = {(r[0], r[1]): r[2] for r in spark_rows(jobs.distributor_title_counts(spark, folder))}
    approx = {(r[0], r[1]): r[2] for r in spark_rows(jobs.approx_distributor_title_counts(spark, folder))}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - exact[k]) <= max(1, 0.05 * exact[k]) for k in exact)


def test_formatting_rules_on_made_up_rows(spark):
    # Made-up raw chart rows exercising each cleaning rule.
    rows = [("1", "Beta\n2022 Re-release", "North, Films", "$1,204.50", "2024-04-14", "-"),
            (" 2 ", "Gamma\n2023 Re-release", "N/A", "-$4,000", "2024-04-14", "1,200"),
            ("x", "Red, Blue", "", "$ 88,120", "bad", "12 "),
            ("", "NULL", "<NA>", "—", "", "-5")]
    raw = spark.createDataFrame([(dt.date(2024, 4, 15),) + r for r in rows],
                                "snapshot_day date, rank string, title string, distributor string, "
                                "total_revenue string, date_total_revenue string, theatre_count string")
    got = [tuple(r)[1:] for r in cleansing.format_box_office(raw).collect()]
    assert got == [(1, "Beta", "North Films", None, dt.date(2024, 4, 14), 0),
                   (2, "Gamma\n2023 Re-release", None, -4000, dt.date(2024, 4, 14), 1200),
                   (None, "Red Blue", None, 88120, None, 12),
                   (None, None, None, None, None, 5)]
    bad = sorted((r.field, r.value) for r in cleansing.box_office_quarantine(raw).collect())
    assert bad == [("date_total_revenue", "bad"), ("rank", "x"), ("total_revenue", "$1,204.50"),
                   ("total_revenue", "—")]


def test_stored_histories_merge_day_by_day(spark, tmp_path):
    """Run days in any order, and one of them twice."""
    box = jobs.format_box_office(spark, data_dir(ODD))
    trending = jobs.format_trending(spark, data_dir(ODD))
    days = sorted(r[0] for r in box.select("snapshot_day").distinct().collect())[:4]
    chart, films = stored_chart_history(f"{tmp_path}/chart"), stored_trending_history(f"{tmp_path}/trending", 4)
    for d in [days[2], days[0], days[3], days[1], days[2]]:
        chart.merge(box.where(F.col("snapshot_day") == d))
        films.merge(trending.where(F.col("snapshot_day") == d))
    want_chart = history.chart_history(box.where(F.col("snapshot_day").isin(days)))
    want_trending = history.trending_history(trending.where(F.col("snapshot_day").isin(days)))
    assert as_multiset(spark_rows(chart.read(spark))) == as_multiset(spark_rows(want_chart))
    assert as_multiset(spark_rows(films.read(spark))) == as_multiset(spark_rows(want_trending))


def test_quarantine_report_counts_rows(spark):
    folder = data_dir(ODD)
    responses = {r.response_id for r in jobs.validate_feed_responses(spark, folder).collect() if r.verdict not in ("ok", "refetch")}
    malformed = {tuple(r)[:7] for r in jobs.validate_box_office_rows(spark, folder).collect()}
    want = {"rejected_response": len(responses), "malformed_value": sum(r in malformed for r in _landed(ODD, "box_office_rows"))}
    found = [r for r in jobs.quarantine_report(spark, folder).collect()]
    assert len({tuple(r)[:3] for r in found}) == len(found) and all(r.rows > 0 for r in found)
    assert sum(r.rows for r in found if r.stage == "ingest_trending_feed") == want["rejected_response"]
    assert sum(r.rows for r in found if r.stage == "format_box_office") == want["malformed_value"]
