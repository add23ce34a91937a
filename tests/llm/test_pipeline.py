"""The corpus pipeline on the smallest documents table."""

from pyspark.sql import functions as F

import corpus_pipeline
from darkstore.llm.decontamination import find_benchmark_passages
from darkstore.llm.near_duplicates import link_near_duplicates


def test_every_stage_takes_effect(spark, sf_small, tmp_path):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, sf_small).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] >= counts[2] > counts[3] >= counts[4] > counts[0] / 2
    assert link_near_duplicates(docs).where("not kept").isEmpty()
    assert find_benchmark_passages(docs, spark.read.parquet(f"{sf_small}/benchmark.parquet")).isEmpty()
    packed = corpus_pipeline.run(spark, sf_small)
    assert packed.where("ids is null or size(ids) != length").isEmpty()
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_columns_named_like_those_of_the_stages_come_through(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").limit(60) \
        .selectExpr("*", "7.5D as score", "1 as _row", "2 as _size", "3 as _text", "4 as _dropped", "5 as _text_id").cache()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf_small)
        assert kept.columns == docs.columns
        found = kept.select("score", "_row", "_size", "_text", "_dropped", "_text_id").distinct().collect()
        assert [tuple(r) for r in found] == [(7.5, 1, 2, 3, 4, 5)]


def test_rows_with_missing_or_repeated_ids_are_judged_one_by_one(spark, sf_small):
    leak = spark.read.parquet(f"{sf_small}/benchmark.parquet").orderBy(F.length("text").desc()).first().text
    copied, own, other = (" ".join(f"{word}{i}" for i in range(40)) for word in ("copied", "own", "other"))
    docs = spark.createDataFrame([(1, copied), (1, copied), (None, copied), (None, own), (None, own), (2, other), (2, leak), (None, leak)],
                                 "doc_id bigint, text string")
    found = corpus_pipeline.drop_near_duplicates(spark, docs, sf_small)
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(1, copied), (None, own), (2, other), (2, leak)], key=str)
    found = corpus_pipeline.drop_benchmark_leaks(spark, docs, sf_small)
    assert sorted(x.text for x in found.collect()) == sorted([copied] * 3 + [own] * 2 + [other])
