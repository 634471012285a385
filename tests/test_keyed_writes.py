"""Writes replace exactly the runs they are given, and page texts are never shuffled."""

import json
import os
import re

import pyarrow.parquet as pq
import pytest
from rentscope.plans import jobs

PAGE = "search_id string, run_id long, page_no int, attempt int, http_status int, html string, fetched_at timestamp_ntz"


def page(run_id, page_no, *titles, status=200):
    """A made-up result page with one ad for each title."""
    ads = [{"subject": t, "price": "R$ 1.500", "url": f"https://imoveis.example/{t}", "properties": []} for t in titles]
    body = json.dumps({"props": {"pageProps": {"ads": ads}}})
    return "s", run_id, page_no, 1, status, f'<script id="__NEXT_DATA__" type="application/json">{body}</script>', None


def test_run_logs_come_back_as_they_are(spark, sf_small):
    wanted = pq.read_table(os.path.join(sf_small, "run_logs.parquet")).to_pylist()
    got = [r.asDict() for r in jobs.run_log_roundtrip(spark, sf_small).collect()]
    order = lambda rows: sorted(rows, key=lambda r: r["log_file"])
    assert order(got) == [{k: r[k] for k in got[0]} for r in order(wanted)]


@pytest.mark.parametrize("job", [jobs.page_payload_outcome, jobs.explode_page_ads, jobs.validate_page_ads, jobs.reject_reason_counts, jobs.page_outcome_rates, jobs.retry_recovery])
def test_page_texts_are_not_shuffled(spark, sf_small, job):
    plan = job(spark, sf_small)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    exchanges = re.findall(r"\) Exchange\n(Input[^\n]*)", plan)
    assert exchanges and not [x for x in exchanges if re.search(r"\bhtml#", x)]
