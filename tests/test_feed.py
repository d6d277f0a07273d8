"""Feed responses against a direct reading with the standard JSON parser."""

from __future__ import annotations

import datetime as dt
import json

import duckdb
import pytest

from marquee import jobs
from marquee.schemas import FEED_FIELDS, FEED_RESPONSES
from tests.conftest import as_multiset, data_dir, spark_rows


def _responses(folder):
    con = duckdb.connect()
    return con.execute(f"SELECT response_id, snapshot_day, status_code, body FROM '{folder}/feed_responses.parquet'"
                       ).fetchall()


def _results(body):
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return None, "invalid_json"
    if not isinstance(doc, dict) or not isinstance(doc.get("results"), list):
        return None, "no_results"
    return doc["results"], None


def _verdicts(folder):
    out, usable = {}, {}
    for rid, day, status, body in _responses(folder):
        if status != 200:
            out[rid] = (day, "http_error", None)
            continue
        if body is None:
            out[rid] = (day, "no_body", None)
            continue
        results, reason = _results(body)
        if reason:
            out[rid] = (day, reason, None)
            continue
        usable[rid] = (day, body, len(results))
    first = {}
    for rid in sorted(usable):
        day, body, n = usable[rid]
        first.setdefault((day, body), rid)
        out[rid] = (day, "ok" if first[(day, body)] == rid else "refetch", n)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validate_feed_responses(spark, folder):
    want = [(rid, d, v, n) for rid, (d, v, n) in _verdicts(data_dir(folder)).items()]
    got = spark_rows(jobs.validate_feed_responses(spark, data_dir(folder)))
    assert as_multiset(got) == as_multiset(want)


def _records(folder, only_ok):
    verdicts = _verdicts(folder)
    rows = []
    for rid, day, _, body in _responses(folder):
        if only_ok and verdicts[rid][1] != "ok":
            continue
        results, _ = _results(body) if body is not None else (None, None)
        for pos, e in enumerate(results or []):
            if isinstance(e, dict):
                rows.append((rid, day, pos, e))
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_api_results_unwrap(spark, folder):
    names = ("id", "title", "original_title", "release_date", "vote_average", "vote_count")
    want = [(rid, day, pos, *[e.get(n) for n in names]) for rid, day, pos, e in _records(data_dir(folder), False)]
    got = spark_rows(jobs.api_results_unwrap(spark, data_dir(folder)))
    assert as_multiset(got) == as_multiset(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_trending_feed(spark, folder):
    names = FEED_FIELDS.fieldNames()
    want = [(day, rid, pos, *[e.get(n) for n in names]) for rid, day, pos, e in _records(data_dir(folder), True)]
    got = spark_rows(jobs.ingest_trending_feed(spark, data_dir(folder)))
    assert as_multiset(got) == as_multiset(want)


def test_new_fields_may_have_the_names_of_helper_columns(spark, tmp_path):
    """The response is made up."""
    film = {"id": 1, "original_title": "A", "release_date": "2024-04-01", "response_id": 9, "record_json": {"x": 1}, "position": "first"}
    rows = [(1, dt.date(2024, 4, 1), None, 200, json.dumps({"results": [film, {"id": 2}]}))]
    spark.createDataFrame(rows, FEED_RESPONSES).write.parquet(f"{tmp_path}/feed_responses.parquet")
    found = {r.id: r for r in jobs.feed_field_passthrough(spark, str(tmp_path)).collect()}
    assert (found[1].response_id, found[1].record_json, found[1].position) == ("9", '{"x":1}', "first")
    assert found[1].release_date == dt.date(2024, 4, 1) and found[2].position is None
    plain = [(1, dt.date(2024, 4, 1), None, 200, '{"results": [{"id": 3}]}')]
    spark.createDataFrame(plain, FEED_RESPONSES).write.parquet(f"{tmp_path}/plain/feed_responses.parquet")
    assert [r.id for r in jobs.feed_field_passthrough(spark, f"{tmp_path}/plain").collect()] == [3]
