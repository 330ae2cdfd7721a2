"""Envelope reports against plain-Python versions over the decrypted rows."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from loglake.plans import envelope_reports
from loglake.sources.tables import read_table
from tests.test_compact_brute_force import WORDS, _payload

ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.([0-9]{1,6})Z")


def _decoded(spark, root):
    env = {(r.batch_id, r.pos): r for r in read_table(spark, root, "envelopes").collect()}
    out = {}
    for r in envelope_reports.decrypt_payloads(spark, root).collect():
        key = (r.batch_id, r.pos)
        p = _payload(r.plaintext) if r.valid else None
        out[key] = (env[key], r.valid, p)
    return out


def _text(v):
    import json

    return v if isinstance(v, str) or v is None else json.dumps(v, separators=(",", ":"))


def _seconds_time(in_date):
    if in_date is None:
        return None
    digits = re.sub(r"[^0-9]", "", in_date[2:19])
    if not re.fullmatch(r"[0-9]{12}", digits):
        return None
    try:
        return dt.datetime.strptime("20" + digits, "%Y%m%d%H%M%S")
    except ValueError:
        return None


def _iso(in_date):
    if in_date is None or not ISO.fullmatch(in_date):
        return None
    try:
        base = dt.datetime.strptime(in_date[:19], "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    frac = ISO.fullmatch(in_date).group(1)
    return base + dt.timedelta(microseconds=int(frac.ljust(6, "0")))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def store(request, spark, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, _decoded(spark, root)


def _readable(rows):
    return {k: (e, p) for k, (e, v, p) in rows.items() if v and p is not None}


def test_hour_runs(spark, store):
    root, rows = store
    by_batch = defaultdict(list)
    for (b, pos), (e, p) in sorted(_readable(rows).items()):
        digits = re.sub(r"[^0-9]", "", _text(p.get("inDate"))[2:]) if p.get("inDate") is not None else ""
        if len(digits) >= 8:
            by_batch[b].append((pos, digits[6:8]))
    want = {}
    for b, items in by_batch.items():
        seg, prev = 0, None
        for pos, hour in items:
            if prev is not None and hour != prev:
                seg += 1
            want[(b, pos)] = (hour, seg)
            prev = hour
    got = {(r.batch_id, r.pos): (r.hour, r.segment_no) for r in envelope_reports.hour_run_segments(spark, root).collect()}
    assert got == want


def test_head_slices_and_ranges(spark, store):
    root, rows = store
    by_batch = defaultdict(list)
    for (b, pos), (e, p) in sorted(_readable(rows).items()):
        in_date = _text(p.get("inDate"))
        t = _seconds_time(in_date)
        digits = re.sub(r"[^0-9]", "", in_date[2:19]) if in_date is not None else None
        by_batch[b].append((pos, t, digits))
    want_split, want_ranges = {}, {}
    for b, items in by_batch.items():
        timed = [x for x in items if x[1] is not None]
        anchor = timed[0][1].hour if timed else None
        for pos, t, digits in items:
            label = None if t is None else ("head" if t.hour == anchor else "rest")
            want_split[(b, pos)] = (None if t is None else t.hour, label)
        for label in ("head", "rest"):
            members = [x for x in items if x[1] is not None and (x[1].hour == anchor) == (label == "head")]
            if members:
                want_ranges[(b, label)] = (len(members), members[0][2], members[-1][2],
                                           f"{members[0][2]}~{members[-1][2]}")
    got_split = {(r.batch_id, r.pos): (r.hour, r.slice) for r in envelope_reports.head_hour_split(spark, root).collect()}
    assert got_split == want_split
    got_ranges = {(r.batch_id, r.slice): (r.n_rows, r.first_time, r.last_time, r.range_name)
                  for r in envelope_reports.slice_time_ranges(spark, root).collect()}
    assert got_ranges == want_ranges


def test_token_validation_counts(spark, store):
    root, rows = store
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    for (b, _), (e, valid, p) in rows.items():
        c = want[b]
        c[0] += 1
        if e.data is None:
            c[1] += 1
        elif not valid:
            c[2] += 1
        elif p is None:
            c[3] += 1
        else:
            c[4] += 1
    got = {r.batch_id: [r.n_rows, r.n_null, r.n_bad_token, r.n_unreadable, r.n_readable]
           for r in envelope_reports.token_validation_report(spark, root).collect()}
    assert got == dict(want)


def test_unknown_segments_and_key_profile(spark, store):
    root, rows = store
    seg_rows, seg_urls = Counter(), defaultdict(set)
    missing, nulls, extra, extra_null = Counter(), Counter(), Counter(), Counter()
    known = ["user_id", "record_id", "activity", "url", "method", "name", "inDate", "detail"]
    for (e, p) in _readable(rows).values():
        url = p.get("url")
        if url is not None:
            for s in {x for x in _text(url).split("/") if x} - set(WORDS):
                seg_rows[s] += 1
                seg_urls[s].add(_text(url))
        for k in known:
            if k not in p:
                missing[k] += 1
            elif p[k] is None:
                nulls[k] += 1
        for k, v in p.items():
            if k not in known:
                extra[k] += 1
                extra_null[k] += v is None
    got = {r.segment: (r.n_records, r.n_urls) for r in envelope_reports.unknown_path_segments(spark, root).collect()}
    assert got == {s: (n, len(seg_urls[s])) for s, n in seg_rows.items()}
    profile = {(r.key_name, r.kind): (r.n_records, r.n_null) for r in envelope_reports.payload_keys_profile(spark, root).collect()}
    want = {(k, "missing"): (missing[k], nulls[k]) for k in known}
    want.update({(k, "extra"): (n, extra_null[k]) for k, n in extra.items()})
    assert profile == want


def test_late_records(spark, store):
    root, rows = store
    by_batch = defaultdict(list)
    for (b, pos), (e, p) in sorted(_readable(rows).items()):
        t = _iso(_text(p.get("inDate")))
        if t is not None:
            by_batch[b].append((pos, t, e.ArrivalTimeStamp))
    want = {}
    for b, items in by_batch.items():
        for i, (pos, t, arrival) in enumerate(items):
            if arrival is None:
                continue
            lag = arrival - (t - dt.datetime(1970, 1, 1)).total_seconds()
            if lag > 3600:
                hour = t.replace(minute=0, second=0, microsecond=0)
                returned = any(x[1].replace(minute=0, second=0, microsecond=0) > hour for x in items[:i])
                want[(b, pos)] = (t, round(lag, 3), returned)
    got = {(r.batch_id, r.pos): (r.event_time, round(r.lag_seconds, 3), r.hour_returned)
           for r in envelope_reports.late_record_report(spark, root).collect()}
    assert got == want
