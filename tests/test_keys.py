"""Keys stay hidden from plan text, and re-keyed archives can be opened again."""

import os

from loglake.functions import fernet
from loglake.plans import archive_jobs, inputs


def test_redaction_only_adds_patterns(spark):
    setting = "spark.sql.redaction.string.regex"
    before = spark.conf.get(setting, None)
    keys = [bytes([i]) * 32 for i in (1, 2)]
    try:
        spark.conf.set(setting, "own-secret")
        for key in (keys[0], keys[1], keys[0]):
            fernet.redact_keys(spark, [key])
        pattern = spark.conf.get(setting).split("|")
        assert pattern[0] == "own-secret" and all(k[16:].hex() in pattern for k in keys)
        assert len(pattern) == len(set(pattern))
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def test_rekeyed_archives_open_with_the_stored_key(spark, data_dir):
    elements = archive_jobs.rekey_archives(spark, f"{data_dir}/sf0.001")
    store = os.path.dirname(os.path.dirname(elements.inputFiles()[0]))
    reopened = archive_jobs.decoded_archive_rows(inputs.table(spark, store, "archives"), inputs.keys(spark, store))
    assert reopened.where("valid").count() == elements.where("rekeyed").count() > 0
