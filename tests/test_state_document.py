"""State documents of any layout against Python's own reading."""

import json

import pytest

from rentscope.sources.state_document import import_state, read_state_document

# Made up for the test: urls with every character that matters to the format.
URLS = ["https://x.example/a", 'quote " inside', "back\\slash", 'both \\" of them', "a,b,,c", "{[}]", "Gávea ☀", " padded ", "", "}", ',"', "\\", "new\nline", '"seen": {']
SEEN = {u: {"first_seen": None if i % 3 == 0 else f"2025-11-0{i % 9 + 1}", "last_score": [92, 90.5, None][i % 3]} for i, u in enumerate(URLS)}
DOCS = [
    {"ignored": URLS[2:9] * 2 + ["only ignored"], "seen": SEEN},
    {"seen": SEEN | {"bare": {}, "null": None}, "other": [1, {"a": [2, 3]}], "ignored": []},
    {"ignored": [], "seen": {}},
    {"ignored": ["x"]},
]


@pytest.mark.parametrize("indent", [None, 2])
@pytest.mark.parametrize("number", range(len(DOCS)))
def test_any_layout(spark, tmp_path, number, indent):
    doc = DOCS[number]
    path = tmp_path / "state.json"
    path.write_text(json.dumps(doc, indent=indent, ensure_ascii=bool(indent)), encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")  # several tasks share the document
    try:
        seen, ignored = read_state_document(spark, str(path))
        rows = {r.url: (r.first_seen, r.last_score) for r in seen.collect()}
        urls = sorted(r.url for r in ignored.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows == {u: ((e or {}).get("first_seen"), (e or {}).get("last_score")) for u, e in doc.get("seen", {}).items()}
    assert urls == sorted(doc["ignored"])


def test_import_tells_where_a_url_stands(spark, tmp_path):
    path = tmp_path / "state.json"
    path.write_text(json.dumps({"ignored": ["a", "a", "b"], "seen": {"b": {"first_seen": "2025-11-03", "last_score": 92}, "c": {}}}))
    got = {r.url: (r.in_seen, r.in_ignored, r.first_seen and r.first_seen.isoformat(), r.last_score) for r in import_state(spark, str(path), str(tmp_path / "state")).collect()}
    assert got == {"a": (False, True, None, None), "b": (True, True, "2025-11-03T00:00:00", 92.0), "c": (True, False, None, None)}
    assert import_state(spark, str(tmp_path / "missing.json"), str(tmp_path / "none")).count() == 0


def test_text_that_is_no_document_is_an_error(spark, tmp_path):
    path = tmp_path / "state.json"
    path.write_text('{"ignored": [], "seen": {"a": {"first_seen" "2025-11-03"}}}')
    with pytest.raises(Exception, match="MALFORMED|Malformed"):
        read_state_document(spark, str(path))[0].collect()
