"""A plain-Python reading of result pages, written independently of the Spark
operators, used as the expected answer for the ingestion jobs."""

import json
import re
from html.parser import HTMLParser

import pyarrow.parquet as pq


class _Payload(HTMLParser):
    def __init__(self, script_id):
        super().__init__(convert_charrefs=False)
        self.script_id = script_id
        self.capturing = False
        self.found = None
        self.buf = []

    def handle_starttag(self, tag, attrs):
        if self.found is not None or self.capturing:
            return
        if tag == "script" and any(k == "id" and v == self.script_id for k, v in attrs):
            self.capturing = True
            self.buf = []

    def handle_endtag(self, tag):
        if self.capturing and tag == "script":
            self.found = "".join(self.buf)
            self.capturing = False

    def handle_data(self, data):
        if self.capturing:
            self.buf.append(data)


def payload_text(html, script_id="__NEXT_DATA__"):
    p = _Payload(script_id)
    p.feed(html)
    p.close()
    if p.found is None and p.capturing:
        return None
    return p.found


def outcome_of(status, html, check_status=True):
    if check_status:
        if status is None:
            return "fetch_error", None
        if not (200 <= status <= 299):
            return "http_error", None
    elif html is None:
        return "fetch_error", None
    if html is None:
        return "no_payload", None
    text = payload_text(html)
    if text is None:
        return "no_payload", None
    try:
        doc = json.loads(text)
    except ValueError:
        return "bad_json", None
    ads = doc.get("props", {}) if isinstance(doc, dict) else None
    ads = ads.get("pageProps", {}) if isinstance(ads, dict) else None
    ads = ads.get("ads") if isinstance(ads, dict) else None
    if not isinstance(ads, list) or not ads:
        return "no_ads", None
    return "ok", ads


def kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


MONEY = re.compile(r"[0-9]+(\.[0-9]+)?")


def money(text):
    t = text.replace("R$ ", "").replace(".", "").replace(",", ".")
    return float(t) if MONEY.fullmatch(t) else None


def last_prop(props, name):
    if not isinstance(props, list):
        return (False, None)
    hit = (False, None)
    for p in props:
        if isinstance(p, dict) and p.get("name") == name and isinstance(p.get("name"), str):
            hit = (True, p.get("value"))
    return hit


def reject_reason(ad):
    if not isinstance(ad, dict):
        return "not_object"
    subj = ad.get("subject")
    if "subject" not in ad or not isinstance(subj, str) or subj.strip() == "":
        return "bad_subject"
    if "price" not in ad or ad["price"] is None or ad["price"] == "":
        return "missing_price"
    if "locationDetails" in ad and not isinstance(ad["locationDetails"], dict):
        return "bad_location"
    if "properties" in ad:
        props = ad["properties"]
        if not isinstance(props, list):
            return "bad_properties"
        for p in props:
            if not isinstance(p, dict) or "name" not in p or "value" not in p:
                return "bad_properties"
    for fee in ("condominio", "iptu"):
        present, v = last_prop(ad.get("properties"), fee)
        if present and (not isinstance(v, str) or (v != "" and money(v) is None)):
            return "bad_fee"
    if not isinstance(ad["price"], str) or money(ad["price"]) is None:
        return "bad_price"
    return None


def fetches(path):
    rows = pq.read_table(path).to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault((r["run_id"], r["page_no"], r["attempt"]), r)
    return list(seen.values())


def elements(path):
    for r in fetches(path):
        out, ads = outcome_of(r["http_status"], r["html"])
        if out == "ok":
            for i, ad in enumerate(ads):
                yield r, i, ad


def loc_value(ad, key):
    if "locationDetails" not in ad:
        return "N/A"
    loc = ad["locationDetails"]
    if not isinstance(loc, dict):
        return None
    if key not in loc:
        return "N/A"
    v = loc[key]
    return v if isinstance(v, str) else None


def usable(path, policy):
    rows = fetches(path)
    by_page = {}
    for r in rows:
        out, _ = outcome_of(r["http_status"], r["html"], check_status=(policy != "stop_on_empty"))
        by_page.setdefault((r["run_id"], r["page_no"]), []).append((r["attempt"], out, r))
    result = []
    runs = {}
    for (run, page), atts in by_page.items():
        atts.sort(key=lambda a: a[0])
        if policy == "retry_then_skip":
            cands = [a for a in atts if a[0] <= 3]
            settled = [a for a in cands if a[1] not in ("fetch_error", "http_error", "no_payload")]
            pick = settled[0] if settled else (cands[-1] if cands else None)
        else:
            one = [a for a in atts if a[0] == 1]
            pick = one[0] if one else None
        if pick is not None:
            runs.setdefault(run, []).append((page, pick))
    for run, pages in runs.items():
        pages.sort(key=lambda x: x[0])
        stopped = False
        for page, (att, out, r) in pages:
            if out == "ok":
                act = "keep"
            elif policy == "stop_on_failure":
                act = "stop"
            elif policy == "retry_then_skip":
                act = "skip"
            else:
                act = "skip" if out in ("fetch_error", "bad_json") else "stop"
            if act == "stop":
                stopped = True
            result.append((policy, run, page, r["search_id"], att, out, act == "keep" and not stopped))
    return result


def listings(path):
    """Accepted ads of the pages that count, as rows of the archive."""
    kept = {(run, page, att) for (_p, run, page, _s, att, _o, k) in usable(path, "stop_on_failure") if k}
    for r, i, ad in elements(path):
        if (r["run_id"], r["page_no"], r["attempt"]) not in kept or reject_reason(ad) is not None:
            continue
        fees = {}
        for name in ("condominio", "iptu"):
            present, v = last_prop(ad.get("properties"), name)
            fees[name] = 0.0 if not present or v == "" else money(v)
        text = {}
        for name in ("size", "garage_spaces", "rooms"):
            present, v = last_prop(ad.get("properties"), name)
            text[name] = "0" if not present else v if isinstance(v, str) or v is None else json.dumps(v)
        rent = money(ad["price"])
        yield {
            "search_id": r["search_id"],
            "run_id": r["run_id"],
            "seq": r["page_no"] * 1000 + i,
            "title": ad["subject"].strip(),
            "rent": rent,
            "condo_fee": fees["condominio"],
            "property_tax": fees["iptu"],
            "total_cost": rent + fees["condominio"] + fees["iptu"],
            "neighbourhood": loc_value(ad, "neighbourhood"),
            "city": loc_value(ad, "municipality"),
            "area": text["size"],
            "url": ad["url"] if "url" in ad else "",
            "parking": text["garage_spaces"],
            "rooms": text["rooms"],
            "collected_at": r["fetched_at"],
        }
