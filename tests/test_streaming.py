"""Streaming jobs equal their batch jobs for any batch split, and survive restarts."""

import os

import pytest
from pyspark.sql import functions as F

from wikiroster.operators import index as I
from wikiroster.operators import revisions as R
from wikiroster.plans import dumps, requests


def rows(df, key):
    return sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=lambda t: tuple(str(x) for x in t))


@pytest.fixture(scope="module")
def split_tables(spark, sf001, tmp_path_factory):
    """The sf0.01 tables with wiki_pages and dump_records split into 5 shuffled files each."""
    root = str(tmp_path_factory.mktemp("split"))
    for name in ("roster", "wiki_namespaces"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    for name in ("wiki_pages", "dump_records", "search_requests"):
        df = spark.read.parquet(f"{sf001}/{name}.parquet")
        df.withColumn("_part", (F.rand(7) * 5).cast("int")).repartition(5, "_part").drop("_part").write.parquet(
            f"{root}/{name}.parquet"
        )
    return root


def test_stream_search_equals_batch(spark, split_tables):
    got = requests.stream_batch_search(spark, split_tables, max_files_per_trigger=2)
    want = requests.batch_search(spark, split_tables)
    norm = lambda df: sorted((r["request_id"], r["rank"], r["doc_id"], round(r["score"], 9)) for r in df.collect())
    assert norm(got) == norm(want)


def test_request_stream_resumes_where_it_stopped(spark, tmp_path):
    index = I.build_index(spark.createDataFrame([(1, "poet"), (2, "painter")], "doc_id bigint, occupation string"), "doc_id")
    schema = "request_id bigint, issued_at timestamp, query_text string"
    log, root = str(tmp_path / "log"), str(tmp_path / "answers")
    for arrived in ([(1, None, "poet")], [(1, None, "poet"), (2, None, "painter")]):
        spark.createDataFrame(arrived, schema).write.mode("append").parquet(log)
        requests.answer_request_stream(spark, index, spark.readStream.schema(schema).parquet(log), root, f"{root}/_checkpoint")
    found = requests.read_answers(spark, root).collect()
    assert sorted((r["request_id"], r["rank"], r["doc_id"]) for r in found) == [(1, 1, 1), (2, 1, 2)]
