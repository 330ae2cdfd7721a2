"""The compact table and quarantine against a plain-Python reading of the
decrypted plaintexts (decryption itself is covered by the cipher tests)."""

import ast
import base64
import datetime as dt
import json
import re

import pytest

from loglake.operators.decode import REASONS
from loglake.plans import envelope_reports, lake_jobs

WORDS = {"api": "0", "users": "1", "products": "2", "data": "3", "product": "4", "log": "5"}


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _payload(text):
    if text is None:
        return None
    for parse in (json.loads, ast.literal_eval):
        try:
            value = parse(text)
        except Exception:
            continue
        return value if isinstance(value, dict) else None
    return None


def _real(digits):
    if not re.fullmatch(r"[0-9]{12}", digits or ""):
        return False
    try:
        dt.datetime.strptime("20" + digits, "%Y%m%d%H%M%S")
        return True
    except ValueError:
        return False


def _half(h):
    return base64.urlsafe_b64encode(bytes.fromhex(h)).decode().rstrip("=")


def brute_force(plain_rows):
    kept, rejected = {}, {}
    for key, valid, text in plain_rows:
        p = _payload(text) if valid else None
        if not valid:
            rejected[key] = "token"
            continue
        if p is None:
            rejected[key] = "payload"
            continue
        uid, url, in_date = p.get("user_id"), p.get("url"), p.get("inDate")
        if not (isinstance(uid, str) and re.fullmatch(r"[0-9a-fA-F]{64}", uid)):
            rejected[key] = "user_id"
            continue
        parts = [x for x in url.split("/") if x] if isinstance(url, str) else None
        if parts is None or any(x not in WORDS for x in parts):
            rejected[key] = "url"
            continue
        digits = re.sub(r"[^0-9]", "", in_date[2:19]) if isinstance(in_date, str) else None
        if not _real(digits):
            rejected[key] = "inDate"
            continue
        method = {"GET": 1, "POST": 2}.get(p.get("method"), 0)
        kept[key] = (
            _half(uid[:32]) + _half(uid[32:]), _text(p.get("record_id")), _text(p.get("activity")),
            "/".join(WORDS[x] for x in parts), method, _text(p.get("name")), digits, _text(p.get("detail")),
            "20" + digits[:2], digits[2:4], digits[4:6], digits[6:8],
        )
    return kept, rejected


@pytest.mark.parametrize("store", ["sf0.001", "odd"])
def test_compact_table_matches_brute_force(spark, data_dir, store):
    root = f"{data_dir}/{store}"
    plain = [((r.batch_id, r.pos), r.valid, r.plaintext) for r in envelope_reports.decrypt_payloads(spark, root).collect()]
    kept, rejected = brute_force(plain)
    table = lake_jobs.compact_log_table(spark, root).collect()
    got = {(r.batch_id, r.pos): tuple(r)[2:] for r in table}
    assert got == kept
    quarantine = {(r.batch_id, r.pos): r.reason for r in envelope_reports.payload_quarantine(spark, root).collect()}
    assert quarantine == rejected
    assert set(quarantine.values()) <= set(REASONS)


@pytest.mark.parametrize("store", ["sf0.001", "odd"])
def test_hourly_counts_match_brute_force(spark, data_dir, store):
    from collections import defaultdict

    root = f"{data_dir}/{store}"
    plain = [((r.batch_id, r.pos), r.valid, r.plaintext) for r in envelope_reports.decrypt_payloads(spark, root).collect()]
    kept, _ = brute_force(plain)
    records, users = defaultdict(int), defaultdict(set)
    hour_records, hour_users = defaultdict(int), defaultdict(set)
    for (uid, _rid, activity, _url, method, _name, digits, _detail, *_) in kept.values():
        hour = dt.datetime.strptime("20" + digits[:8], "%Y%m%d%H")
        act = None if activity is None else re.sub(r"^\s+|\s+$", "", activity).lower()
        records[(hour, act, method)] += 1
        users[(hour, act, method)].add(uid)
        hour_records[hour] += 1
        hour_users[hour].add(uid)
    got = {(r.event_hour, r.activity, r.method): (r.n_records, r.n_users)
           for r in envelope_reports.hourly_activity_counts(spark, root).collect()}
    assert got == {k: (n, len(users[k])) for k, n in records.items()}
    got_hours = {r.event_hour: (r.n_users, r.n_records) for r in envelope_reports.distinct_users_per_hour(spark, root).collect()}
    assert got_hours == {h: (len(hour_users[h]), n) for h, n in hour_records.items()}
