"""Validation job: set aside raw rows that curation drops or cannot resolve.

Every offending raw row is written, once per rule it breaks, to a quarantine
table in a new run folder -- source, rule, the row's source position and the
row itself as JSON text -- and the per-rule counts are read back from that
table.  The raw extracts are only read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentscope.operators import audits as aud
from patentscope.sources import extracts as ex
from patentscope.sources import sinks


def validate_raw_extracts(spark: SparkSession, in_dir: str, out_dir: str, fmt: str = "parquet",
                          run_id: str | None = None) -> DataFrame:
    """Write the quarantine table of the raw extracts in ``in_dir`` and
    return (source, rule, rows) for every rule, zeros included."""
    raw = ex.read_extracts(spark, in_dir, fmt)
    flagged = aud.flag_raw_rows(raw.patent, raw.inventor, raw.assignee, raw.location)
    out = sinks.run_dir(out_dir, run_id or sinks.new_run_id())
    path = sinks.write_table(aud.quarantine_rows(flagged), f"{out}/quarantine")
    stored = spark.read.parquet(path)
    per_rule = stored.groupBy("source", "rule").agg(F.count("*").alias("rows"))
    rules = spark.createDataFrame([(source, rule) for source, rule, _ in flagged], "source string, rule string")
    counts = rules.join(per_rule, ["source", "rule"], "left").select(
        "source", "rule", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
    return counts
