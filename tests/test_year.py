"""The jobs over archived and landed runs together, against plain Python."""

import os

import pyarrow.parquet as pq
import pytest
from tests import monitor_bruteforce as MB
from tests.helpers import norm, rows_of_spark


def srt(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request):
    from tests.conftest import data_root

    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def by_run(data_dir):
    return MB.landed_by_run(data_dir) | MB.archive_by_run(data_dir)


@pytest.fixture(scope="module")
def current(data_dir, by_run):
    """Listings as last seen, in plain Python."""
    runs = MB.distinct_runs(data_dir)
    found, latest = {}, {}
    for ts, run in sorted((runs[r]["run_ts"], r) for r in by_run if r in runs):
        rows = sorted((r for r in by_run[run] if r["url"]), key=lambda r: r["seq"])
        for r in rows:
            latest[r["search_id"]] = {x["url"] for x in rows if x["search_id"] == r["search_id"]}
            old = found.get(r["url"], {"first_ts": ts, "runs": set(), "searches": set()})
            score, total = MB.score(r)
            area = MB.lenient(None if r["area"] is None else r["area"].replace("m²", ""))
            found[r["url"]] = dict(r, first_ts=old["first_ts"], last_ts=ts, runs=old["runs"] | {run}, searches=old["searches"] | {r["search_id"]},
                                   rent=MB.z(r["rent"]), total_cost=total, area_m2=area, rooms_n=MB.lenient(r["rooms"]), score=score)
    for url, r in found.items():
        r["on_offer"] = any(url in urls for urls in latest.values())
    return found


def test_whole_rows_lose_their_copies_as_columns_do(spark):
    from rentscope.operators.ranking import distinct_sightings

    rows = [(1, 1, "a", None), (1, 1, "a", None), (1, 2, None, 3.0), (2, None, "b", None), (2, None, "b", None), (None, 1, None, None)]
    df = spark.createDataFrame(rows, "run_id long, seq long, title string, rent double").repartition(3)
    whole = distinct_sightings(df, whole=True)
    assert whole.columns == df.columns
    assert rows_of_spark(whole) == rows_of_spark(distinct_sightings(df)) == srt(set(rows))
