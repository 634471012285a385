"""The daily job applied run by run in plain Python, as the expected answer
for the history, stream and landed-run jobs."""

import datetime as dt
import re

import pyarrow.parquet as pq

from tests import pages_bruteforce

NUM = re.compile(r"\s*([0-9]+(?:\.[0-9]+)?)\s*")


def lenient(text):
    if text is None:
        return 0.0
    m = NUM.fullmatch(str(text))
    return float(m.group(1)) if m else 0.0


def z(v):
    return 0.0 if v is None or v != v else float(v)


# Points by upper limit of the monthly cost, by least area and by least rooms.
COST = {3000: 40, 3500: 30, 4000: 20, 4500: 10, float("inf"): 5}
AREA = {70: 20, 50: 15, 30: 10, 0: 5}
# Points of places named in a title, of which the best counts, and of amenities, which add up to 10 at most.
PLACES = {"flamengo": 40, "botafogo": 35, "gloria": 35, "glória": 35, "catete": 25, "laranjeiras": 25, "niteroi": 20, "niterói": 20, "": 10}
AMENITIES = {r"varanda": 3, r"reforma": 3, r"sol": 2, r"sil[eê]ncioso": 2}


def score(row):
    total = sum(z(row[c]) for c in ("rent", "condo_fee", "property_tax"))
    area, rooms = lenient((row["area"] or "").replace("m²", "")), lenient(row["rooms"])
    title = (row["title"] or "").lower()
    points = [
        next(p for limit, p in COST.items() if total <= limit),
        next(p for least, p in AREA.items() if area >= least),
        15 if rooms >= 2 else {1: 5}.get(rooms, 3),
        max(p for name, p in PLACES.items() if name in title),
        min(10, sum(p for word, p in AMENITIES.items() if re.search(word, title))),
    ]
    return float(sum(points)), total


def parse_ts(text):
    if text is None:
        return None
    for fmt in ("%Y-%m-%dT%H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            pass
    return None


def load_state(seen_rows):
    return {r["url"]: {"first_seen": parse_ts(r["first_seen"]), "last_score": r["last_score"]} for r in seen_rows}


def apply_run(run_rows, run_ts, state, ignored, k=10):
    """One run of the daily job; returns alerts and mutates ``state``."""
    rows = []
    for r in run_rows:
        s, total = score(r)
        rows.append(dict(r, score=s, total_cost_n=total))
    rows.sort(key=lambda r: (-r["score"], r["url"].encode("utf-8"), r["seq"]))
    alerts = []
    for rank, r in enumerate(rows[:k], start=1):
        if r["url"] in ignored or r["score"] < 90:
            continue
        known = r["url"] != "" and r["url"] in state
        if not known:
            kind = "novo"
        elif r["score"] > (state[r["url"]]["last_score"] or 0) + 5:
            kind = "melhoria"
        else:
            continue
        alerts.append((r["search_id"], r["run_id"], rank, r["score"], r["title"], r["neighbourhood"], r["total_cost_n"], r["url"], kind))
    for r in rows:
        if r["url"] == "":
            continue
        e = state.get(r["url"])
        if e is None:
            state[r["url"]] = {"first_seen": run_ts, "last_score": r["score"]}
        else:
            e["last_score"] = r["score"]
            if e["first_seen"] is None:
                e["first_seen"] = run_ts
    return alerts


def archive_by_run(data_dir):
    rows = pq.read_table(f"{data_dir}/listing_archive.parquet").to_pylist()
    uniq = {}
    for r in rows:
        uniq.setdefault((r["run_id"], r["seq"]), r)
    by_run = {}
    for r in uniq.values():
        by_run.setdefault(r["run_id"], []).append(r)
    return by_run


def landed_by_run(data_dir):
    by_run = {}
    for r in pages_bruteforce.listings(f"{data_dir}/result_pages.parquet"):
        by_run.setdefault(r["run_id"], []).append(r)
    return by_run


def distinct_runs(data_dir):
    runs = {}
    for r in pq.read_table(f"{data_dir}/search_runs.parquet").to_pylist():
        runs.setdefault(r["run_id"], r)
    return runs


def history(data_dir, until=None, last=None, by_run=None):
    by_run = by_run or archive_by_run(data_dir)
    runs = distinct_runs(data_dir)
    state = load_state(pq.read_table(f"{data_dir}/seen_state.parquet").to_pylist())
    ignored = {r["url"] for r in pq.read_table(f"{data_dir}/ignored_urls.parquet").to_pylist() if r["url"] is not None}
    alerts = []
    order = sorted((runs[r]["run_ts"], r) for r in by_run if r in runs)
    for ts, run in order:
        if (until is not None and ts >= until) or (last is not None and (ts, run) > last):
            continue
        alerts += apply_run(by_run[run], ts, state, ignored)
    return alerts, state


def stream(data_dir):
    """Completion records in landing order; late runs set aside."""
    by_run = archive_by_run(data_dir)
    runs = list(distinct_runs(data_dir).values())
    runs.sort(key=lambda r: (r["landed_at"], r["run_id"]))
    state = load_state(pq.read_table(f"{data_dir}/seen_state.parquet").to_pylist())
    ignored = {r["url"] for r in pq.read_table(f"{data_dir}/ignored_urls.parquet").to_pylist() if r["url"] is not None}
    alerts, top_ts, late = [], None, []
    for r in runs:
        if top_ts is not None and r["run_ts"] < top_ts:
            late.append(r["run_id"])
            continue
        top_ts = r["run_ts"] if top_ts is None else max(top_ts, r["run_ts"])
        if r["run_id"] in by_run:
            alerts += apply_run(by_run[r["run_id"]], r["run_ts"], state, ignored)
    return alerts, state, late
