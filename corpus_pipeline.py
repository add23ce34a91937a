"""From raw documents to packed training sequences.

``STAGES`` lists the stages in order. Each takes the documents its predecessor kept, and
its result is written before the next one starts, so a failed run loses one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkstore.llm.boilerplate import drop_recurring_lines
from darkstore.llm.decontamination import find_benchmark_passages
from darkstore.llm.near_duplicates import link_near_duplicates
from darkstore.llm.packing import pack_documents
from darkstore.llm.quality import PREDICT_FROM, score_quality
from darkstore.llm.scratch import Scratch


def _numbered(docs: DataFrame, name: str) -> tuple[DataFrame, str]:
    """The documents with a written number of each row, as ids may be missing or repeated, and that column's name."""
    row = "_" * max(map(len, docs.columns)) + "row"  # longer than any column of the documents
    return Scratch(docs.sparkSession, name).write(docs.withColumn(row, F.monotonically_increasing_id()), "rows"), row


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    score = "_" * max(map(len, docs.columns)) + "score"  # longer than any column of the documents
    scored = score_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"), score_column=score)
    return scored.where(F.col(score) >= PREDICT_FROM).select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that recur across them."""
    return drop_recurring_lines(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest id; any id counts before a missing one."""
    rows, row = _numbered(docs, "near-duplicate-rows")
    groups = link_near_duplicates(rows, id_column=row).select(F.col("doc_id").alias(row), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row)).alias("first")
    kept = groups.join(rows.select(row, "doc_id"), row).groupBy("component_id").agg(first).select(f"first.{row}")
    return rows.join(kept, row, "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Rows that hold no passage of the benchmark."""
    rows, row = _numbered(docs, "benchmark-rows")
    leaks = find_benchmark_passages(rows.select(F.col(row).alias("doc_id"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    leaks = leaks.select(F.col("doc_id").alias(row)).distinct()
    return rows.join(leaks, row, "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their token ids and places in sequences of 1,024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_boilerplate),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in the folder."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.write(stage(spark, docs, folder), f"stage-{number}")
        if number:
            scratch.drop(f"stage-{number - 1}")
    return docs
