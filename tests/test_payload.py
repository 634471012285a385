"""Pages whose scripts, comments or payload are unusual, and a missing state."""

import json
import re

import pytest

from rentscope.operators.ingest import ad_fields, explode_ads, extract_payload, fetch_elements
from rentscope.plans import jobs
from rentscope.schemas import RESULT_PAGES
from rentscope.sources.state_store import export_state_document
from rentscope.sources.tables import ignored_urls

ADS = '{"props":{"pageProps":{"ads":[{"subject":"Apto <!-- x --> Flamengo"}]}}}'
SCRIPT = '<script id="__NEXT_DATA__">%s</script>'


@pytest.mark.parametrize("html, outcome", [
    (SCRIPT % ADS, "ok"),
    ("<script>var x = '<!--';</script>" + SCRIPT % ADS, "ok"),
    (SCRIPT % ADS.replace(" -->", ""), "ok"),
    ("<!--" + SCRIPT % ADS + "-->", "no_payload"),
    (SCRIPT % (ADS + " trailing"), "bad_json"),
    (SCRIPT % (ADS + "," + ADS), "bad_json"),
    (SCRIPT % "", "bad_json"),
    (SCRIPT % "null", "no_ads"),
])
def test_payload_outcome(spark, html, outcome):
    row = extract_payload(spark.createDataFrame([(200, html)], "http_status int, html string")).selectExpr("outcome", "to_json(ads) ads").first()
    assert row["outcome"] == outcome
    if html == SCRIPT % ADS:
        assert json.loads(row["ads"])[0]["subject"] == "Apto <!-- x --> Flamengo"


def test_missing_state_is_empty(spark, tmp_path):
    assert jobs.load_seen_state(spark, str(tmp_path)).count() == 0


def test_state_document_with_repeated_ignored_urls(spark, tmp_path):
    seen = spark.createDataFrame([("u", "2026-01-01", 90.0)], "url string, first_seen string, last_score double")
    export_state_document(seen, spark.createDataFrame([("a",), ("a",), ("b",)], "url string"), str(tmp_path / "doc"))
    parts = sorted((tmp_path / "doc").glob("part-*"))
    assert json.loads("".join(p.read_text() for p in parts)) == {"ignored": ["a", "b"], "seen": {"u": {"first_seen": "2026-01-01", "last_score": 90.0}}}


def test_the_last_of_repeated_keys_counts(spark):
    html = '<script id="__NEXT_DATA__">{"props": 1, "props": {"pageProps": {"ads": [{"url": "a", "url": "b"}]}}}</script>'
    pages = spark.createDataFrame([("s", 1, 1, 1, 200, html, None)], RESULT_PAGES)
    row = ad_fields(explode_ads(extract_payload(pages))).select("outcome", "url").collect()
    assert [tuple(r) for r in row] == [("ok", "b")]


def test_a_missing_ignore_list_is_empty(spark, tmp_path):
    assert ignored_urls(spark, str(tmp_path)).count() == 0


def test_page_parsing_stays_small_enough_to_be_compiled(spark, tmp_path, capsys):
    # Java interprets methods of more than 8,000 bytes of code, which takes many times as long.
    path = str(tmp_path / "pages")
    spark.createDataFrame([("s", 1, 1, 1, 200, SCRIPT % ADS, None)], RESULT_PAGES).write.parquet(path)
    fetch_elements(spark.read.schema(RESULT_PAGES).parquet(path)).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
