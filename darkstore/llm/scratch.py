"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from darkstore.session import job_dir


class Scratch:
    """The written intermediates of one run of one operator.

    A written table cuts lineage: a lost executor costs the tasks it was running,
    not everything before them. Every run has a folder of its own under
    ``spark.checkpoint.dir`` and deletes only what it wrote there.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = f"{job_dir(spark, name)}/{uuid.uuid4().hex}"
        self.tables: list[str] = []

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def write(self, df: DataFrame, table: str, compression: str = "snappy") -> DataFrame:
        """Write a table and read it back."""
        df.write.option("compression", compression).parquet(self.path(table))
        self.tables.append(table)
        return self.spark.read.schema(df.schema).parquet(self.path(table))

    def drop(self, *tables: str) -> None:
        """Delete tables that this run wrote and no longer reads."""
        for table in tables:
            self.tables.remove(table)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(table))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def finish(self, df: DataFrame) -> DataFrame:
        """Write the result and delete every intermediate behind it."""
        before = list(self.tables)
        result = self.write(df, "result")
        self.drop(*before)
        return result
