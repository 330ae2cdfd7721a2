"""The stages from raw documents to packed batches, one after the other."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory, data_dir):
    """A store whose documents also hold odd rows and planted copies, made up for the test."""
    root = str(tmp_path_factory.mktemp("corpus"))
    source = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    item = spark.read.parquet(f"{source}/benchmark.parquet").where("text is not null").orderBy("item_id").first().text
    clean = docs.where("doc_id % 7 = 0").selectExpr("doc_id + 1000000 as doc_id", "text", "lang", "source", "n_chars")
    odd = [(2000000, None, None, None, None), (2000001, "", "en", "a", 0), (2000002, " ".join(["padding"] * 9) + " " + item, "en", "a", 1)]
    all_docs = docs.union(clean).union(spark.createDataFrame(odd, docs.schema)).withColumn("slot", F.lit("x")).withColumn("score", F.lit(1))
    all_docs.write.parquet(f"{root}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    return root


def test_each_stage_works_on_what_the_one_before_kept(spark, store):
    docs = spark.read.parquet(f"{store}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    labels = {r.doc_id: r for r in spark.read.parquet(f"{store}/labels.parquet").collect()}
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        columns, before = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
        docs = corpus_pipeline.stored(stage(spark, docs, store), f"test_{name}")
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        assert kept[name] <= before
        if name != "packing":
            assert docs.columns == columns
    known = labels.keys() & texts.keys()
    toxic = {i for i in known if labels[i].toxic == 1}
    # A few texts are labelled toxic but hold no insult.
    assert len(toxic - kept["toxicity"]) >= 0.85 * len(toxic)
    assert len((known - toxic) & kept["toxicity"]) >= 0.98 * len(known - toxic)
    good = {i for i in known & kept["toxicity"] if labels[i].quality == 1}
    assert len(good & kept["quality"]) >= 0.95 * len(good)
    copied = [i for i in kept["quality"] if i >= 1_000_000 and i - 1_000_000 in texts]
    assert copied and not any({i, i - 1_000_000} <= kept["near_copies"] for i in copied)
    assert 2000002 not in kept["benchmark_leaks"]
    assert kept["packing"] == kept["benchmark_leaks"]
    tokens = docs.groupBy("bucket", "batch").agg(F.sum("padded_tokens").alias("n")).agg(F.max("n")).first()[0]
    assert tokens <= 65536
