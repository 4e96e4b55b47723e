"""Append-only tables whose numbered batches land whole or not at all.

Every attempt to write a batch goes to a folder of its own.  A marker, one row in
one file and the last thing written, names the attempt that finished; readers see
only attempts that a marker names.  A stopped write leaves files that nobody
reads, and the batch is simply written again.  Nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet rows under ``path``; none if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class BatchTable:
    """Rows of ``schema`` under ``path`` with their batch number in ``number``."""

    def __init__(self, path: str, schema: str, number: str):
        self.path, self.schema, self.number = path.rstrip("/"), schema, number
        self.markers = f"{self.path}_finished"

    def finished(self, spark: SparkSession) -> DataFrame:
        """(attempt, number) of every finished batch."""
        return read_written(spark, self.markers, f"attempt string, {self.number} long")

    def has(self, spark: SparkSession, batch: int) -> bool:
        return not self.finished(spark).where(F.col(self.number) == batch).isEmpty()

    def write(self, rows: DataFrame, batch: int) -> None:
        """Adds the rows of ``batch`` unless they are there already."""
        spark = rows.sparkSession
        if self.has(spark, batch):
            return
        attempt = f"a{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{self.number}={batch}/attempt={attempt}")
        marker = spark.createDataFrame([(attempt,)], "attempt string").coalesce(1)
        marker.write.mode("append").parquet(f"{self.markers}/{self.number}={batch}")

    def read(self, spark: SparkSession) -> DataFrame:
        """All finished batches, with the batch number as last column."""
        rows = read_written(spark, self.path, f"{self.schema}, {self.number} long, attempt string")
        finished = F.broadcast(self.finished(spark))  # a short row per batch
        return rows.join(finished, ["attempt", self.number], "left_semi").select(*[c for c in rows.columns if c != "attempt"])
