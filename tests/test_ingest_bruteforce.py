"""Ingestion jobs against the plain-Python reading of the same pages."""

import json
import os

import pytest

from rentscope.plans import jobs
from tests import pages_bruteforce as B
from tests.helpers import norm, rows_of_spark


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    from tests.conftest import data_root

    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip("missing data")
    return path


def pages(d):
    return os.path.join(d, "result_pages.parquet")


def srt(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def test_page_payload_outcome(spark, data_dir):
    want = []
    for r in B.fetches(pages(data_dir)):
        out, ads = B.outcome_of(r["http_status"], r["html"])
        want.append((r["run_id"], r["page_no"], r["attempt"], r["search_id"], out, len(ads) if ads else 0))
    assert rows_of_spark(jobs.page_payload_outcome(spark, data_dir)) == srt(want)


def test_explode_page_ads(spark, data_dir):
    want = [(r["run_id"], r["page_no"], r["attempt"], i, B.kind(ad)) for r, i, ad in B.elements(pages(data_dir))]
    assert rows_of_spark(jobs.explode_page_ads(spark, data_dir)) == srt(want)


def test_ad_core_fields(spark, data_dir):
    want = []
    for r, i, ad in B.elements(pages(data_dir)):
        if not isinstance(ad, dict):
            continue
        s = ad.get("subject")
        p = ad.get("price")
        url = ad["url"] if "url" in ad else ""
        url = url if isinstance(url, str) else None
        want.append(
            (r["run_id"], r["page_no"], r["attempt"], i, s.strip() if isinstance(s, str) else None,
             p if isinstance(p, str) else None, url, B.loc_value(ad, "neighbourhood"), B.loc_value(ad, "municipality"))
        )
    assert rows_of_spark(jobs.ad_core_fields(spark, data_dir)) == srt(want)


def test_ad_property_pivot(spark, data_dir):
    want = []
    for r, i, ad in B.elements(pages(data_dir)):
        if not isinstance(ad, dict):
            continue
        vals = []
        for n in ("condominio", "iptu", "size", "rooms", "garage_spaces"):
            _present, v = B.last_prop(ad.get("properties"), n)
            vals.append(v if isinstance(v, str) else None)
        want.append((r["run_id"], r["page_no"], r["attempt"], i, *vals))
    assert rows_of_spark(jobs.ad_property_pivot(spark, data_dir)) == srt(want)


def test_parse_brl_money(spark, data_dir):
    want = []
    for r, i, ad in B.elements(pages(data_dir)):
        if isinstance(ad, dict) and isinstance(ad.get("price"), str):
            m = B.money(ad["price"])
            want.append((r["run_id"], r["page_no"], r["attempt"], i, ad["price"], m, m is not None))
    assert rows_of_spark(jobs.parse_brl_money(spark, data_dir)) == srt(want)


def test_validate_page_ads(spark, data_dir):
    want = [(r["run_id"], r["page_no"], r["attempt"], i, B.reject_reason(ad)) for r, i, ad in B.elements(pages(data_dir))]
    got = rows_of_spark(jobs.validate_page_ads(spark, data_dir))
    assert got == srt(want)


def test_usable_pages(spark, data_dir):
    want = []
    for policy in ("stop_on_failure", "retry_then_skip", "stop_on_empty"):
        want += B.usable(pages(data_dir), policy)
    assert rows_of_spark(jobs.usable_pages(spark, data_dir)) == srt(want)


def test_collect_landed_pages(spark, data_dir):
    want = [tuple(r.values()) for r in B.listings(pages(data_dir))]
    got = rows_of_spark(jobs.collect_landed_pages(spark, data_dir))
    assert len(got) == len(want)
    assert got == srt(want)


def test_reject_reason_counts(spark, data_dir):
    per = {}
    tot = {}
    for r, _i, ad in B.elements(pages(data_dir)):
        tot[r["search_id"]] = tot.get(r["search_id"], 0) + 1
        why = B.reject_reason(ad)
        if why:
            per[(r["search_id"], why)] = per.get((r["search_id"], why), 0) + 1
    want = [(s, w, n, tot[s]) for (s, w), n in per.items()]
    assert rows_of_spark(jobs.reject_reason_counts(spark, data_dir)) == srt(want)


def test_retry_recovery(spark, data_dir):
    pages_ = {}
    for r in B.fetches(pages(data_dir)):
        out, _ = B.outcome_of(r["http_status"], r["html"])
        pages_.setdefault((r["run_id"], r["page_no"]), {})[r["attempt"]] = out
    want = []
    for (run, page), atts in pages_.items():
        first = atts.get(1)
        if first in ("fetch_error", "http_error", "no_payload"):
            ok = [a for a, o in atts.items() if o == "ok" and a <= 3]
            want.append((run, page, first, min(ok) if ok else None, len(atts)))
    assert rows_of_spark(jobs.retry_recovery(spark, data_dir)) == srt(want)


def test_page_outcome_rates(spark, data_dir):
    counts = {}
    tot = {}
    for r in B.fetches(pages(data_dir)):
        if r["attempt"] != 1:
            continue
        out, _ = B.outcome_of(r["http_status"], r["html"])
        counts[(r["search_id"], out)] = counts.get((r["search_id"], out), 0) + 1
        tot[r["search_id"]] = tot.get(r["search_id"], 0) + 1
    want = [(s, o, n, n / tot[s]) for (s, o), n in counts.items()]
    assert rows_of_spark(jobs.page_outcome_rates(spark, data_dir)) == srt(want)
