"""History, stream and single-run jobs against the run-by-run simulation."""

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from rentscope.plans import common as C
from rentscope.plans import jobs
from rentscope.sources import tables as T
from tests import monitor_bruteforce as MB
from tests.helpers import norm, rows_of_spark


def srt(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def state_rows(state):
    return srt((u, e["first_seen"], e["last_score"]) for u, e in state.items())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request):
    from tests.conftest import data_root

    return os.path.join(data_root(), request.param)


def test_history_alerts_equal_run_by_run(spark, data_dir):
    alerts, _ = MB.history(data_dir)
    assert rows_of_spark(jobs.monitor_history_alerts(spark, data_dir)) == srt(alerts)


def test_history_state_equal_run_by_run(spark, data_dir):
    _, state = MB.history(data_dir)
    assert rows_of_spark(jobs.monitor_history_state(spark, data_dir)) == state_rows(state)


def test_stream_alerts_equal_landing_order_simulation(spark, data_dir):
    alerts, _state, _late = MB.stream(data_dir)
    assert rows_of_spark(jobs.monitor_stream_alerts(spark, data_dir)) == srt(alerts)


def _split_runs(src_dir, n_files):
    """A copy of the tables with the run records split into ``n_files`` files,
    in landing order, so a stream sees several micro-batches."""
    work = tempfile.mkdtemp(prefix="rentscope-stream-")
    for name in os.listdir(src_dir):
        if name != "search_runs.parquet":
            os.symlink(os.path.join(src_dir, name), os.path.join(work, name))
    t = pq.read_table(os.path.join(src_dir, "search_runs.parquet")).sort_by([("landed_at", "ascending"), ("run_id", "ascending")])
    chunks = []
    step = max(1, (t.num_rows + n_files - 1) // n_files)
    for i in range(0, t.num_rows, step):
        chunks.append(t.slice(i, step))
    return work, chunks


def test_latest_run_marks(spark, sf_small):
    by_run = MB.archive_by_run(sf_small)
    runs = MB.distinct_runs(sf_small)
    cand = [(runs[r]["run_ts"], r) for r in by_run if runs[r]["search_id"] == jobs.BUSIEST_SEARCH]
    ts, run = max(cand)
    state = MB.load_state(pq.read_table(f"{sf_small}/seen_state.parquet").to_pylist())
    ignored = {r["url"] for r in pq.read_table(f"{sf_small}/ignored_urls.parquet").to_pylist()}
    alerts = MB.apply_run(by_run[run], ts, state, ignored)
    got = jobs.monitor_latest_run(spark, sf_small)
    marked = {(r.ranking, r.alert_type) for r in got.collect() if r.alert_type}
    assert marked == {(a[2], a[8]) for a in alerts}
    assert got.count() == min(10, len(by_run[run]))


def test_late_runs_are_corrected(spark, data_dir):
    true = {(a[1], a[2]): a for a in MB.history(data_dir)[0]}
    alerts, _, late = MB.stream(data_dir)
    sent = {(a[1], a[2]): a for a in alerts}
    want = set()
    for key in true.keys() | sent.keys():
        old, new = sent.get(key), true.get(key)
        if old is None or new is None or old[8] != new[8]:
            what = "send" if old is None else "withdraw" if new is None else "retype"
            want.add((*key, what, (new or old)[8], key[0] in late))
    got = jobs.correct_late_runs(spark, data_dir).collect()
    assert want and {(r.run_id, r.ranking, r.correction, r.alert_type, r.late) for r in got} == want


def test_final_state_comes_from_the_stored_series(spark, data_dir):
    """The listings are joined and reduced once for the series, and not again for the last state."""
    path = os.path.join(tempfile.mkdtemp(), "ranked")
    C.ranked(spark, data_dir).write.parquet(path)
    tables = C.runs(spark, data_dir), C.seen(spark, data_dir), T.ignored_urls(spark, data_dir)
    final = C.history(spark.read.parquet(path), *tables)[2]
    assert not [f for f in final.inputFiles() if "/ranked/" in f]
    _, state = MB.history(data_dir)
    assert rows_of_spark(final) == state_rows(state)
