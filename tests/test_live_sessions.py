"""Sessions kept by the stream against those of all rows at once."""

import random

from loglake.functions.fields import parse_compact_time
from loglake.plans import lake_jobs
from loglake.streaming import ingest, sessions
from tests.envelopes import envelopes_at

KEY = bytes(range(32))


def test_any_order_restarts_and_late_records(spark, scratch_dir):
    rng = random.Random(9)

    def times(n):
        return [f"2026-03-{rng.randrange(1, 4):02d}T{rng.randrange(24):02d}:{rng.choice([0, 15, 29, 30, 31, 45]):02d}:00.000Z"
                for _ in range(n)]

    batches = {b: times(rng.choice([1, 3, 8])) for b in range(1, 9)}
    batches[9] = ["2026-03-02T10:00:00.000Z", "not a time"]
    landed = envelopes_at(spark, KEY, batches)
    changed = envelopes_at(spark, KEY, {3: times(2)})  # batch 3 again, with other rows
    paths = [f"{scratch_dir}/{p}" for p in ("table", "quarantine", "sessions")]

    def check():
        rows = lake_jobs.read_compact_table(spark, paths[0])
        rows = rows.withColumn("t", parse_compact_time(rows.inDate))
        want = sorted(map(tuple, sessions.sessions_of(rows, 30).select(*sessions.SESSIONS.fieldNames()).collect()))
        assert sorted(map(tuple, sessions.read_sessions(spark, paths[2]).collect())) == want
        return want

    def deliver(df):
        df.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/landing")
        stream = ingest.landed_stream(spark, f"{scratch_dir}/landing")
        sessions.start_user_sessions(stream, [KEY], *paths, f"{scratch_dir}/checkpoint").awaitTermination()

    for part in ([5, 9], [2], [8, 1, 3], [4, 6, 7]):
        deliver(landed.where(landed.batch_id.isin(part)))
        check()
    whole = check()
    deliver(landed.where("batch_id IN (1, 2)"))
    assert check() == whole and len(whole) > 5
    deliver(changed)
    assert check() != whole
    assert lake_jobs.read_quarantine(spark, paths[1]).count() == 1
