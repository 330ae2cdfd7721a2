"""Archive scans and segment names against plain-Python versions."""

import ast
import json
import re
from collections import defaultdict

import pytest

from loglake.plans import archive_jobs, envelope_reports
from loglake.sources.tables import read_table
from tests.test_compact_brute_force import WORDS, _payload, _real


def _body(text):
    for parse in (json.loads, ast.literal_eval):
        try:
            value = parse(text)
        except Exception:
            continue
        return value if isinstance(value, list) else None
    return None


def _typed(element, key, kinds):
    if not isinstance(element, dict):
        return None
    value = element.get(key)
    if isinstance(value, bool) or not isinstance(value, kinds):
        return None
    return float(value) if kinds == (int, float) else value


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
def test_archive_scan(spark, data_dir, store):
    root = f"{data_dir}/{store}"
    want = set()
    for r in read_table(spark, root, "archives").collect():
        items = _body(r.body)
        if items is None:
            want.add((r.object_id, r.archive_name, None, None, None, None))
            continue
        for pos, e in enumerate(items):
            want.add((r.object_id, r.archive_name, pos, _typed(e, "recordId", (int,)),
                      _typed(e, "ArrivalTimeStamp", (int, float)), _typed(e, "data", (str,))))
    got = {tuple(r) for r in archive_jobs.gzip_archive_scan(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("store", ["sf0.001", "odd"])
def test_segment_names(spark, data_dir, store, scratch_dir):
    from loglake.plans import inputs, lake_jobs

    root = f"{data_dir}/{store}"
    by_batch = defaultdict(list)
    every = set()
    for r in envelope_reports.decrypt_payloads(spark, root).collect():
        every.add((r.batch_id, r.pos))
        p = _payload(r.plaintext) if r.valid else None
        if p is None:
            continue
        uid, url, in_date = p.get("user_id"), p.get("url"), p.get("inDate")
        if not (isinstance(uid, str) and re.fullmatch(r"[0-9a-fA-F]{64}", uid)):
            continue
        if not isinstance(url, str) or any(x not in WORDS for x in url.split("/") if x):
            continue
        if not isinstance(in_date, str):
            continue
        digits = re.sub(r"[^0-9]", "", in_date[2:])
        if not _real(digits[:12]):
            continue
        by_batch[r.batch_id].append((r.pos, digits))
    want = {}
    for b, items in by_batch.items():
        items.sort()
        seg, start = 0, 0
        for i in range(1, len(items) + 1):
            if i == len(items) or items[i][1][:8] != items[i - 1][1][:8]:
                run = items[start:i]
                want[(b, seg)] = ("20" + run[-1][1], len(run), run[0][0], run[-1][0])
                seg, start = seg + 1, i
    got = {(r.batch_id, r.segment_no): (r.archive_name, r.n_records, r.first_pos, r.last_pos)
           for r in envelope_reports.segment_archive_names(spark, root).collect()}
    assert got == want

    kept = {(b, pos) for b, items in by_batch.items() for pos, _ in items}
    written = lake_jobs.archive_envelopes(
        inputs.table(spark, root, "envelopes"), inputs.keys(spark, root),
        f"{scratch_dir}/rows", f"{scratch_dir}/archives", f"{scratch_dir}/quarantine",
    )
    assert {(r.batch_id, r.pos) for r in written.collect()} == kept
    quarantined = {(r.batch_id, r.pos) for r in lake_jobs.read_quarantine(spark, f"{scratch_dir}/quarantine").collect()}
    assert quarantined == every - kept


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
def test_reconciliation(spark, data_dir, store):
    from loglake.plans import inputs

    root = f"{data_dir}/{store}"
    keys = inputs.keys(spark, root)
    archive = archive_jobs.backfill_rows(archive_jobs.decoded_archive_rows(read_table(spark, root, "archives"), keys))
    lake = read_table(spark, root, "lake_rows")
    fields_ = ["user_id", "activity", "url", "method", "name", "inDate"]

    def detail(d):
        try:
            return json.dumps(json.loads(d), sort_keys=True)
        except (TypeError, ValueError):
            return d

    sides = defaultdict(lambda: [0, 0, set(), set()])
    for i, df in enumerate([archive, lake]):
        for r in df.collect():
            if r.record_id is None:
                continue
            entry = sides[r.record_id]
            entry[i] += 1
            entry[2 + i].add(tuple(r[f] for f in fields_) + (detail(r.detail),))
    want = {}
    for rid, (na, nl, fa, fl) in sides.items():
        status = "both" if na and nl else ("archive_only" if na else "lake_only")
        want[rid] = (na, nl, status, bool(fa & fl) if status == "both" else None)
    got = {r.record_id: (r.n_archive, r.n_lake, r.status, r.fields_match)
           for r in archive_jobs.archive_lake_reconciliation(spark, root).collect()}
    assert got == want
