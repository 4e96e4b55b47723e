"""An append-only, exactly-once sink for streaming results.

Each micro-batch's changed rows are appended under ``<path>/batch_id=<n>``.
Structured Streaming replays an unfinished batch with the same id and the
same rows after a restart, so a finished batch is skipped and an interrupted
one is written again: every batch lands exactly once (see ``sources.batches``),
and nothing is ever deleted.

The current result is the newest row of every key (for running totals) or
the sum of all deltas of a key (for counters fed with increments).  Both are
ordinary distributed aggregations over the log, pruned to the needed columns.
``compact`` folds the batches up to a point into one snapshot (written next
to the log, never replacing it); readers then combine the newest snapshot
with the later batches only, so reading stays proportional to the keys, not
to the history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patentscope.sources.batches import BatchTable


class UpdateLog:
    """Per-batch rows of one streaming result, keyed by ``keys``."""

    def __init__(self, path: str, keys: Sequence[str], schema: StructType):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema

    def _stored(self, path: str, number: str) -> BatchTable:
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in self.schema)
        return BatchTable(path, schema, number)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` target: append this batch's rows once."""
        self._stored(self.path, "batch_id").write(df.select(*self.schema.fieldNames()), batch_id)

    def _read(self, spark: SparkSession, path: str, partition: str) -> DataFrame:
        return self._stored(path, partition).read(spark)

    @property
    def snapshots_path(self) -> str:
        return f"{self.path}_compacted"

    def _snapshot_upto(self, spark: SparkSession) -> int | None:
        """The last batch covered by the newest snapshot, if any."""
        return self._read(spark, self.snapshots_path, "upto").agg(F.max("upto")).first()[0]

    def log(self, spark: SparkSession) -> DataFrame:
        """The rows to aggregate, each with a ``batch_id``: the newest
        snapshot (tagged with the last batch it covers) and every later batch."""
        rows = self._read(spark, self.path, "batch_id")
        upto = self._snapshot_upto(spark)
        if upto is None:
            return rows
        snapshot = self._read(spark, self.snapshots_path, "upto").where(F.col("upto") == upto)
        return snapshot.withColumnRenamed("upto", "batch_id").unionByName(rows.where(F.col("batch_id") > upto))

    def _newest(self, rows: DataFrame) -> DataFrame:
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
        return newest.select(*self.keys, *[F.col(f"v.{c}").alias(c) for c in values])

    def _summed(self, rows: DataFrame, value: str) -> DataFrame:
        return rows.groupBy(*self.keys).agg(F.sum(value).cast("long").alias(value))

    def latest(self, spark: SparkSession) -> DataFrame:
        """The newest row of every key: the current value of running totals."""
        return self._newest(self.log(spark))

    def summed(self, spark: SparkSession, value: str) -> DataFrame:
        """The sum of every key's deltas: the current value of counters."""
        return self._summed(self.log(spark), value)

    def compact(self, spark: SparkSession, upto: int, summed_value: str | None = None) -> None:
        """Store the result over batches up to ``upto`` -- newest rows, or
        sums of ``summed_value`` -- as a snapshot.  Batches committed later
        are not included; an existing snapshot for ``upto`` is kept."""
        if self._stored(self.snapshots_path, "upto").has(spark, upto):
            return
        rows = self.log(spark).where(F.col("batch_id") <= upto)
        current = self._summed(rows, summed_value) if summed_value else self._newest(rows)
        self._stored(self.snapshots_path, "upto").write(current.select(*self.schema.fieldNames()), upto)

    def last_batch(self, spark: SparkSession) -> int | None:
        return self._read(spark, self.path, "batch_id").agg(F.max("batch_id")).first()[0]
