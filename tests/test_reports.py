"""Reports over the history and over page policies, against plain Python walks over the same rows."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from rentscope.plans import jobs
from tests import monitor_bruteforce as MB
from tests.conftest import data_root
from tests.helpers import norm, rows_of_spark


def srt(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request):
    return os.path.join(data_root(), request.param)


def ordered_runs(data_dir):
    by_run, runs = MB.archive_by_run(data_dir), MB.distinct_runs(data_dir)
    return [(ts, run, by_run[run]) for ts, run in sorted((runs[r]["run_ts"], r) for r in by_run if r in runs)]


def saved_state(data_dir):
    return MB.load_state(pq.read_table(f"{data_dir}/seen_state.parquet").to_pylist())


def test_reports_come_back_from_csv_as_written(spark, data_dir):
    want = []
    for rows in MB.archive_by_run(data_dir).values():
        ranked = sorted(rows, key=lambda r: (-MB.score(r)[0], r["url"].encode(), r["seq"]))
        want += [(r["search_id"], r["run_id"], n, r["title"], r["neighbourhood"], r["city"], r["url"], MB.parse_ts(r["collected_at"]))
                 for n, r in enumerate(ranked[:10], 1)]
    got = jobs.top10_report(spark, data_dir)
    assert rows_of_spark(got.select("search_id", "run_id", "ranking", "title", "neighbourhood", "city", "url", "collected_at")) == srt(want)


def test_state_and_run_records_are_not_broadcast(spark):
    """Both grow with the runs, and small files may hold many of them."""
    from rentscope.operators.state import history_alerts
    from rentscope.plans.common import with_run_ts

    top = spark.createDataFrame([("u", 1, 95.0)], "url string, run_id long, score double")
    state = spark.createDataFrame([("u", 1, True, 80.0)], "url string, run_id long, known_before boolean, prev_score double")
    runs = spark.createDataFrame([(1, dt.datetime(2026, 1, 5))], "run_id long, run_ts timestamp_ntz")
    alerts = history_alerts(with_run_ts(top, runs), state, spark.createDataFrame([], "url string"))
    assert [(r.alert_type, r.prev_score) for r in alerts.collect()] == [("melhoria", 80.0)]
    plan = alerts._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "run_id" in line]
    assert len(joins) == 2 and all("SortMergeJoin" in line for line in joins)
