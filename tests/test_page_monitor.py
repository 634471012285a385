"""Pages that land late and in any order leave the alerts and states of runs that came on time."""

import os
import random

import pyarrow.parquet as pq
import pytest

from rentscope.operators.alerts import ALERT_COLUMNS, corrections
from rentscope.plans import jobs
from rentscope.schemas import ALERTS
from rentscope.streaming.page_monitor import run_page_monitor
from tests import monitor_bruteforce as MB
from tests.helpers import norm, rows_of_spark


def srt(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def test_landed_runs_equal_run_by_run(spark, sf_small):
    alerts, _ = MB.history(sf_small, by_run=MB.landed_by_run(sf_small))
    assert alerts
    assert rows_of_spark(jobs.monitor_landed_runs(spark, sf_small)) == srt(alerts)


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_of_pages(spark, sf_small, tmp_path, seed):
    for name in os.listdir(sf_small):
        if name != "result_pages.parquet":
            os.symlink(os.path.join(sf_small, name), tmp_path / name)
    pages = pq.read_table(os.path.join(sf_small, "result_pages.parquet"))
    places = list(range(pages.num_rows))
    rng = random.Random(seed)
    if seed == 1:
        rng.shuffle(places)
    else:  # nearly in order, but the first pages of some runs come last
        late = {i for i in places if pages["page_no"][i].as_py() == 1 and rng.random() < 0.1}
        places = [i for i in places if i not in late] + sorted(late)
    folder = tmp_path / "result_pages.parquet"
    folder.mkdir()
    n, out = 4, str(tmp_path / "out")
    for k in range(n + 1):
        part = places[k * len(places) // n : (k + 1) * len(places) // n] if k < n else places[:3]  # the last are copies
        path = folder / f"part-{k}.parquet"
        pq.write_table(pages.take(part), path)
        os.utime(path, (1_700_000_000 + 60 * k,) * 2)
        if k in (1, n):  # a start, and a restart after the rest has landed
            monitor = run_page_monitor(spark, str(tmp_path), out, max_files_per_trigger=1, snapshot_runs=20)
    by_run = MB.landed_by_run(sf_small)
    alerts, _ = MB.history(sf_small, by_run=by_run)
    current = monitor.current(spark, "alerts", ALERTS)
    assert rows_of_spark(current.select(*ALERT_COLUMNS)) == srt(alerts)
    runs = MB.distinct_runs(sf_small)
    order = sorted((runs[r]["run_ts"], r) for r in by_run)
    for ts, run in (order[len(order) // 3], order[-1]):
        _, state = MB.history(sf_small, last=(ts, run), by_run=by_run)
        got = monitor.state_before(spark, (ts, run + 1))
        assert rows_of_spark(got) == srt((u, e["first_seen"], e["last_score"]) for u, e in state.items())
    # What was sent and withdrawn adds up to the alerts that hold.
    sent = {}
    for r in sorted(spark.read.parquet(monitor.folder("corrections")).collect(), key=lambda r: r.batch_id):
        sent[r.run_id, r.url] = sent.get((r.run_id, r.url), 0) + {"send": 1, "withdraw": -1, "retype": 0}[r.correction]
    held = {}
    for a in alerts:
        held[a[1], a[7]] = held.get((a[1], a[7]), 0) + 1
    assert {k: n for k, n in sent.items() if n} == held


def test_corrections(spark):
    row = lambda ranking, url, kind: ("s", 1, ranking, 95.0, "t", "n", 1.0, url, kind)
    sent = spark.createDataFrame([row(1, "a", "novo"), row(2, "b", "novo"), row(3, None, "novo")], ALERTS)
    true = spark.createDataFrame([row(2, "a", "novo"), row(1, "b", "melhoria"), row(3, "c", "novo")], ALERTS)
    got = {(r.url, r.correction, r.alert_type, r.ranking) for r in corrections(sent, true).collect()}
    assert got == {("b", "retype", "melhoria", 1), (None, "withdraw", "novo", 3), ("c", "send", "novo", 3)}
