"""Round-trip laws of the serializing and sealing jobs."""

import json

import pytest
from pyspark.sql import functions as F

from loglake.functions import fernet
from loglake.operators import decode
from loglake.plans import archive_jobs, envelope_reports, inputs
from tests.test_compact_brute_force import _payload


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_serialized_text_parses_back(spark, root):
    compact = {(r.batch_id, r.pos): r for r in envelope_reports.compact_table(spark, root).collect()}
    for r in envelope_reports.serialize_payload(spark, root).collect():
        value = json.loads(r.text)
        row = compact[(r.batch_id, r.pos)]
        assert list(value) == envelope_reports.SERIALIZED_KEYS
        assert tuple(value.values()) == tuple(row[k] for k in envelope_reports.SERIALIZED_KEYS)


def test_new_tokens_open_to_the_same_bytes(spark, root):
    keys = inputs.keys(spark, root)
    sealed = envelope_reports.encrypt_payloads(spark, root)
    original = envelope_reports.decrypt_payloads(spark, root).where("valid")
    joined = sealed.join(original.select("batch_id", "pos", F.col("plaintext").alias("old")), ["batch_id", "pos"])
    opened = decode.open_envelopes(joined, keys).collect()
    assert opened and len(opened) == original.count()
    env = {(r.batch_id, r.pos): r.data for r in inputs.table(spark, root, "envelopes").collect()}
    for r in opened:
        assert r.valid and r.plaintext == r.old
        assert r.data != env[(r.batch_id, r.pos)]
        assert len(r.data) == fernet.token_length(len(r.old.encode("utf-8")))


def test_rekeyed_tokens_open_only_under_the_new_key(spark, root):
    keys = inputs.keys(spark, root)
    new_key = bytes(range(100, 132))
    rows = archive_jobs.rekey_archives(spark, root, new_key)
    under_new = {(r.archive_name, r.pos): r for r in decode.open_envelopes(rows, [new_key]).collect()}
    under_old = {(r.archive_name, r.pos): r for r in decode.open_envelopes(rows, keys).collect()}
    before = {(r.archive_name, r.pos): r for r in decode.open_envelopes(
        archive_jobs.archived_envelopes(inputs.table(spark, root, "archives")).where("pos IS NOT NULL"), keys).collect()}
    assert set(under_new) == set(before)
    for key, r in under_new.items():
        if r.rekeyed:
            assert r.valid and not under_old[key].valid
            assert r.plain_bytes == before[key].plain_bytes
        else:
            assert not before[key].valid and r.data == before[key].data


def test_roundtrip_flags(spark, root):
    plain = {(r.batch_id, r.pos): _payload(r.plaintext)
             for r in envelope_reports.decrypt_payloads(spark, root).where("valid").collect()}
    for r in envelope_reports.restore_roundtrip_check(spark, root).collect():
        p = plain[(r.batch_id, r.pos)]
        assert r.method_ok == (p.get("method") in ("GET", "POST"))
        url = p["url"]
        assert r.url_ok == (url == "/".join(x for x in url.split("/") if x))  # outer slashes are lost
        assert r.user_ok
        assert r.all_ok == (r.user_ok and r.method_ok and r.url_ok and r.time_ok)


def test_rekeyed_versions_have_the_archive_shape(spark, root):
    from loglake.plans.archive_jobs import rekeyed_archives, rekeyed_rows, decoded_archive_rows

    archives = inputs.table(spark, root, "archives")
    keys = inputs.keys(spark, root)
    elements = rekeyed_rows(decoded_archive_rows(archives, keys), bytes(range(100, 132))).cache()
    first = archives.agg(F.max("object_id") + 1).first()[0]
    versions = rekeyed_archives(elements, F.lit(first)).collect()
    assert [f for f in rekeyed_archives(elements, F.lit(first)).columns] == [
        "object_id", "archive_path", "archive_name", "stored_at", "body"]
    assert len({v.object_id for v in versions}) == len(versions) and min(v.object_id for v in versions) >= first
    assert len({v.archive_path for v in versions}) == len(versions)
    n = {v.archive_path: len(json.loads(v.body)) for v in versions}
    per_path = {r.archive_path: r["count"] for r in elements.groupBy("archive_path").count().collect()}
    assert n == per_path
    elements.unpersist()
