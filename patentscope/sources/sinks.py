"""Writing curated tables and reports.

Every job run writes into a folder of its own, ``<out_dir>/<run_id>/``, and
never deletes anything: a stopped run leaves an unfinished folder that
nothing reads, and a rerun simply writes a new one.  A run is complete once
its manifest (``_manifest``, the list of outputs with their row counts) is
written, which is always the last step.  Catalog names are views over a run's
folders and are repointed in one statement each, so readers of a name see either
the previous complete run or the new one, never a partial write or nothing.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentscope.sources.extracts import is_missing_path

MANIFEST = "_manifest"

# Text-export options: RFC-4180 quoting (a quote inside a field is doubled),
# padding kept, NULL written as an empty field and '' as a quoted empty field.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}

# Reading such files back: quoted fields may hold newlines, so files are read
# whole rather than split.  An unquoted empty field is NULL and a quoted one
# is '': the null marker only has to differ from '' for the reader to keep
# them apart, and NUL never occurs in the text.
CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "emptyValue": "",
}


def new_run_id() -> str:
    """A run id that sorts by start time: UTC timestamp plus a random suffix."""
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def run_dir(out_dir: str, run_id: str) -> str:
    return f"{out_dir.rstrip('/')}/{run_id}"


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> str:
    """Write ``df`` as Parquet to a new folder ``path``; returns ``path``.

    A partitioned table is first rebalanced on its partition column: rows of
    one value go to the same tasks, so the write makes few files per value
    instead of one per task and value, while adaptive execution splits a
    value too large for one task and merges small ones.

    ``errorifexists`` guards the never-delete rule: run folders are fresh, so
    an existing folder means two runs share an id."""
    if partition_by:
        df = df.hint("rebalance", partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return path


def export_csv(df: DataFrame, path: str, order: list | None = None, single_file: bool = False) -> str:
    """Write ``df`` as header-first CSV to the new folder ``path``.

    Large tables are written in parallel, one part file per task.  Small,
    ordered results (``single_file``) are gathered into one part file, sorted
    by ``order`` -- only for bounded results such as a top-k list."""
    out = df
    if single_file:
        out = out.coalesce(1)
        if order:
            out = out.sortWithinPartitions(*order)
    out.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV export back with its typed schema (text stays text, so
    leading zeros survive)."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def write_json_document(df: DataFrame, path: str) -> str:
    """Write a one-row DataFrame as one indented JSON document (a single
    text part file in the folder ``path``)."""
    doc = df.select(F.to_json(F.struct(*df.columns), {"pretty": "true"}).alias("value"))
    doc.coalesce(1).write.mode("errorifexists").text(path)
    return path


def write_manifest(spark: SparkSession, out: str, counts: list[tuple[str, int]], name_col: str = "output",
                   count_col: str = "rows") -> DataFrame:
    """Write the run's manifest last, marking the run complete; returns it as
    a DataFrame read back from storage."""
    manifest = spark.createDataFrame(counts, f"{name_col} string, {count_col} long")
    path = f"{out}/{MANIFEST}"
    manifest.coalesce(1).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def latest_run(spark: SparkSession, out_dir: str, job: str = "") -> str:
    """The folder of the latest complete run below ``out_dir``.

    A run counts as complete once ``job`` (a subfolder of the run: 'reports' or
    'dashboard'; none for curation) has its manifest, so stopped and unfinished
    runs are passed over.  Raises FileNotFoundError when no run is complete."""
    tail = f"/{job}/{MANIFEST}" if job else f"/{MANIFEST}"
    try:
        manifests = spark.read.option("recursiveFileLookup", "true").parquet(f"{out_dir.rstrip('/')}/*{tail}")
    except AnalysisException as err:
        if not is_missing_path(err):
            raise
        raise FileNotFoundError(f"no complete run in {out_dir}") from err
    run_ids = [path.split(f"{tail}/")[0].rsplit("/", 1)[1] for path in manifests.inputFiles()]
    if not run_ids:
        raise FileNotFoundError(f"no complete run in {out_dir}")
    return run_dir(out_dir, max(run_ids))


def point_view(spark: SparkSession, name: str, query: str) -> None:
    """Let the view ``name`` stand for ``query``.

    An existing view is altered, which is one change in the catalog: a reader finds the
    old contents or the new ones at every moment.  (Replacing a view drops it first.)  A
    table of that name raises an error: its data may not be ours to remove."""
    verb = "ALTER" if spark.catalog.tableExists(name) else "CREATE"
    spark.sql(f"{verb} VIEW {name} AS {query}")


def publish_table(spark: SparkSession, name: str, path: str) -> None:
    """Let the catalog name ``name`` stand for the Parquet folder ``path``."""
    quoted = path.replace("`", "``")
    point_view(spark, name, f"SELECT * FROM parquet.`{quoted}`")


def ensure_database(spark: SparkSession, database: str | None) -> None:
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")


def qualified(database: str | None, table: str) -> str:
    return f"{database}.{table}" if database else table
