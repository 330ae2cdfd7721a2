"""Archive tokens hold the payload with four fields compacted in place."""

import json
import re

from pyspark.sql import functions as F

from loglake.operators import decode
from loglake.plans import envelope_reports, inputs, lake_jobs
from tests.test_compact_brute_force import WORDS, _half, _payload


def _expected(payload: dict) -> dict:
    out = dict(payload)
    uid = payload["user_id"]
    out["user_id"] = _half(uid[:32]) + _half(uid[32:])
    out["url"] = "/".join(WORDS[x] for x in payload["url"].split("/") if x)
    out["method"] = {"GET": 1, "POST": 2}.get(payload.get("method"), 0)
    out["inDate"] = re.sub(r"[^0-9]", "", payload["inDate"][2:])
    return out


def test_archive_plaintexts_keep_other_keys(spark, data_dir):
    root = f"{data_dir}/odd"
    keys = inputs.keys(spark, root)
    rows = lake_jobs.archive_rows(inputs.table(spark, root, "envelopes"), keys)
    opened = decode.open_envelopes(rows.select("batch_id", "pos", "data"), keys)
    got = {(r.batch_id, r.pos): r.plaintext for r in opened.collect()}
    original = {
        (r.batch_id, r.pos): r.plaintext
        for r in envelope_reports.decrypt_payloads(spark, root).where(F.col("valid")).collect()
    }
    assert got and all(v is not None for v in got.values())
    for key, text in got.items():
        parsed = json.loads(text)
        want = _expected(_payload(original[key]))
        assert parsed == want
        assert list(parsed)[: len(want)] == list(want)
