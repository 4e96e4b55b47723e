"""Running counts kept current while raw rows stream in.

Raw extracts arrive as Parquet files appended to a folder.  Each stream is
an ordinary Structured Streaming query with its state (distinct pairs, running
counts) in the checkpointed state store, so a restart resumes from the last
committed batch without losing or repeating rows.  Patents that were counted
from their first row are a table beside the counts.  Results go to an
``UpdateLog``; the current counts are read from it after every batch.

Source order inside a micro-batch is (file path, row position in the file);
micro-batches follow file arrival order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from patentscope.functions.columns import strict_iso_date, year_or_zero
from patentscope.sources.batches import BatchTable
from patentscope.streaming.update_log import UpdateLog

YEARLY_SCHEMA = StructType([StructField("year", IntegerType()), StructField("patent_count", LongType())])
ASSIGNEE_SCHEMA = StructType([StructField("company_id", StringType()), StructField("patent_count", LongType())])
CPC_SCHEMA = StructType([StructField("cpc_section", StringType()), StructField("count", LongType())])


def read_appended(spark: SparkSession, folder: str, files_per_batch: int | None = None,
                  schema: StructType | str | None = None) -> DataFrame:
    """A stream over the Parquet files appended to ``folder``, with the
    source position columns ``_file`` and ``_row``.  Without ``schema`` it is
    taken from the files already present."""
    reader = spark.readStream.schema(schema or spark.read.parquet(folder).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder).select("*", F.col("_metadata.file_path").alias("_file"),
                                         F.col("_metadata.row_index").alias("_row"))


def run(result: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str,
        trigger: dict | None = None) -> StreamingQuery:
    """Start ``result`` into ``sink`` (a ``foreachBatch`` function) with its
    progress and state checkpointed at ``checkpoint``.  The default trigger
    processes everything available and stops."""
    return (result.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
            .foreachBatch(sink).trigger(**(trigger or {"availableNow": True})).start())


# --- patents per grant year, each patent counted from its first row --------

def first_patents(path: str) -> BatchTable:
    """(patent_id, year) of every patent counted so far, by the batch that brought it."""
    return BatchTable(path, "patent_id string, year int", "batch_id")


def dated_rows(patent_stream: DataFrame) -> DataFrame:
    """(patent_id, year) of each row with its source position; the year is 0 for a
    missing or invalid grant date."""
    return patent_stream.where(F.col("patent_id").isNotNull()).select(
        F.col("patent_id").cast("string").alias("patent_id"),
        year_or_zero(strict_iso_date(F.col("patent_date"))).cast("int").alias("year"), "_file", "_row")


def yearly_grants_sink(known: BatchTable, log: UpdateLog) -> Callable[[DataFrame, int], None]:
    """Turn a batch of dated patent rows into per-year increments.

    Each patent of the batch keeps its first row in source order, and those that an
    earlier batch brought are dropped.  The rest is stored in ``known`` before it is
    counted, so a batch that was stopped in between counts the same patents again."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = known.read(spark).where(F.col("batch_id") < batch_id).select("patent_id")
        firsts = batch.groupBy("patent_id").agg(F.min_by("year", F.struct("_file", "_row")).alias("year"))
        known.write(firsts.join(earlier, "patent_id", "left_anti"), batch_id)
        new = known.read(spark).where(F.col("batch_id") == batch_id)
        log.write_batch(new.groupBy("year").agg(F.count("*").alias("patent_count")), batch_id)
    return sink


def yearly_grants_log(path: str) -> UpdateLog:
    return UpdateLog(path, ["year"], YEARLY_SCHEMA)


def current_yearly_grants(spark: SparkSession, log: UpdateLog, after: int = 2000) -> DataFrame:
    """Patents per year after ``after`` so far, ascending."""
    return log.summed(spark, "patent_count").where(F.col("year") > after).orderBy("year")


def stream_yearly_grants(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None,
                         trigger: dict | None = None) -> StreamingQuery:
    """Start the yearly-grants stream over ``source``; results and
    checkpoint live under ``out``."""
    sink = yearly_grants_sink(first_patents(f"{out}/patents"), yearly_grants_log(f"{out}/counts"))
    return run(dated_rows(read_appended(spark, source, files_per_batch)), sink, f"{out}/checkpoint", "append", trigger)


# --- distinct patents per assignee ------------------------------------------

def assignee_patent_counts(assignee_stream: DataFrame) -> DataFrame:
    """Running distinct-patent counts per assignee: distinct pairs are kept
    in state, so repeats count once however far apart they arrive.  An assignee
    whose rows all lack a patent has a count of 0."""
    pairs = assignee_stream.where(F.col("assignee_id").isNotNull()).select(
        F.col("assignee_id").cast("string").alias("company_id"), F.col("patent_id").cast("string").alias("patent_id"))
    return pairs.dropDuplicates(["company_id", "patent_id"]).groupBy("company_id").agg(
        F.count("patent_id").alias("patent_count"))


def stream_assignee_patent_counts(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None,
                                  trigger: dict | None = None) -> StreamingQuery:
    log = UpdateLog(f"{out}/counts", ["company_id"], ASSIGNEE_SCHEMA)
    counts = assignee_patent_counts(read_appended(spark, source, files_per_batch))
    return run(counts, log.write_batch, f"{out}/checkpoint", "update", trigger)


def current_assignee_patent_counts(spark: SparkSession, out: str) -> DataFrame:
    return UpdateLog(f"{out}/counts", ["company_id"], ASSIGNEE_SCHEMA).latest(spark)


# --- classification rows per CPC section -------------------------------------

def cpc_section_row_counts(cpc_stream: DataFrame) -> DataFrame:
    """Running row counts per non-null section; every row counts."""
    return cpc_stream.where(F.col("cpc_section").isNotNull()).groupBy("cpc_section").agg(
        F.count("*").alias("count"))


def stream_cpc_section_counts(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None,
                              trigger: dict | None = None) -> StreamingQuery:
    log = UpdateLog(f"{out}/counts", ["cpc_section"], CPC_SCHEMA)
    counts = cpc_section_row_counts(read_appended(spark, source, files_per_batch))
    return run(counts, log.write_batch, f"{out}/checkpoint", "update", trigger)


def current_cpc_section_counts(spark: SparkSession, out: str) -> DataFrame:
    return UpdateLog(f"{out}/counts", ["cpc_section"], CPC_SCHEMA).latest(spark).orderBy("cpc_section")


def current_yearly_grants_at(spark: SparkSession, out: str, after: int = 2000) -> DataFrame:
    return current_yearly_grants(spark, yearly_grants_log(f"{out}/counts"), after)


# --- patents joined with their owners ------------------------------------------

def owned_patents(patent_stream: DataFrame, assignee_stream: DataFrame) -> DataFrame:
    """Patent rows with each owner of the patent: (patent_id, company_id, filing_date,
    year, file, row).

    Both sides stay in the join's state, so a partner counts however late it arrives
    on either side.  Owners that repeat are dropped before the join.  A patent that
    is corrected later gives a row per correction; ``file`` and ``row`` tell which
    came first."""
    day = strict_iso_date(F.col("patent_date"))
    patents = patent_stream.where(F.col("patent_id").isNotNull()).select(
        F.col("patent_id").cast("string").alias("patent_id"), F.date_format(day, "yyyy-MM-dd").alias("filing_date"),
        year_or_zero(day).cast("int").alias("year"), F.col("_file").alias("file"), F.col("_row").alias("row"))
    owners = assignee_stream.select(F.col("patent_id").cast("string").alias("patent_id"),
                                    F.col("assignee_id").cast("string").alias("company_id"))
    return patents.join(owners.dropna(how="any").dropDuplicates(["patent_id", "company_id"]), "patent_id")


def patent_owners_log(out: str) -> UpdateLog:
    schema = StructType([StructField(name, StringType()) for name in ("patent_id", "company_id", "filing_date")] + [
        StructField("year", IntegerType()), StructField("file", StringType()), StructField("row", LongType())])
    return UpdateLog(f"{out}/pairs", ["patent_id", "company_id"], schema)


def stream_patent_owners(spark: SparkSession, patents: str, assignees: str, out: str, files_per_batch: int | None = None,
                         trigger: dict | None = None) -> StreamingQuery:
    """Start joining the files appended to the folders ``patents`` and ``assignees``;
    results and checkpoint live under ``out``."""
    pairs = owned_patents(read_appended(spark, patents, files_per_batch), read_appended(spark, assignees, files_per_batch))
    return run(pairs, patent_owners_log(out).write_batch, f"{out}/checkpoint", "append", trigger)


def current_patent_owners(spark: SparkSession, out: str) -> DataFrame:
    """(patent_id, company_id, filing_date, year) of all pairs so far, dated by the
    patent's first row in the order of file paths."""
    first = F.min(F.struct("file", "row", "filing_date", "year")).alias("first")
    return patent_owners_log(out).log(spark).groupBy("patent_id", "company_id").agg(first).select(
        "patent_id", "company_id", "first.filing_date", "first.year")
