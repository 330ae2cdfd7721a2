"""Fetching endpoints, here files, with failed requests among them."""

import json

from loglake.sources.http import fetch_endpoints, fetched_envelopes


def test_every_request_has_a_row(spark, tmp_path):
    good = [{"recordId": 7, "ArrivalTimeStamp": 1.5, "data": "a"}, {"recordId": 8, "data": "b"}]
    (tmp_path / "good").write_text(json.dumps(good))
    (tmp_path / "cut").write_text('[{"recordId"')
    urls = [f"file://{tmp_path}/good", f"file://{tmp_path}/cut", f"file://{tmp_path}/missing", "no address", None]
    requests = spark.createDataFrame([(u, i) for i, u in enumerate(urls * 5)], "endpoint string, request_no int")
    responses = fetch_endpoints(requests.coalesce(1)).cache()
    assert {(r.request_no % 5, r.status) for r in responses.collect()} == {(0, 200), (1, 200), (2, None), (3, None)}
    assert responses.count() == 20
    rows = fetched_envelopes(responses).where("request_no = 5").orderBy("pos").collect()
    assert [(r.pos, r.recordId, r.ArrivalTimeStamp, r.data) for r in rows] == [(0, 7, 1.5, "a"), (1, 8, None, "b")]
