"""Reading the raw extracts.

Each extract is a Parquet file or folder (or a tab-separated text file with a
header).  Columns are found by name, so extra columns and any column order are
accepted.  Every reader attaches ``_seq``, the row's position in source order
-- files in ascending path order, rows in file order -- because curation keeps
the *first* row of every key.

``_seq`` comes from the scan alone: the file's path, which orders files as
they are, and Spark's exact row position inside it (the position alone where
there is one file).  No join ranks the files, however many there are.  For
Parquet it is deterministic, so a task recomputed after an executor loss gets
the same values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEQ = "_seq"

# File names (without extension) of the six raw extracts.
PATENT = "g_patent"
INVENTOR = "g_inventor_disambiguated"
ASSIGNEE = "g_assignee_disambiguated"
LOCATION = "g_location_disambiguated"
CPC = "g_cpc_current"
WIPO = "g_wipo_technology"
ALL_EXTRACTS = (PATENT, INVENTOR, ASSIGNEE, LOCATION, CPC, WIPO)


def is_missing_path(err: AnalysisException) -> bool:
    cls = err.getCondition() if hasattr(err, "getCondition") else None
    return cls == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err)


def with_parquet_order(df: DataFrame) -> DataFrame:
    """Attach ``_seq`` to a Parquet scan (must be applied to the scan itself)."""
    row = F.col("_metadata.row_index")
    if len(df.inputFiles()) <= 1:
        return df.withColumn(SEQ, row)
    return df.withColumn(SEQ, F.struct(F.col("_metadata.file_path").alias("_file"), F.lit(0).cast("long").alias("_block"),
                                       row.alias("_pos")))


def with_text_order(df: DataFrame) -> DataFrame:
    """Attach ``_seq`` to a text scan: (file path, split start, position).

    Spark packs file splits into partitions by size, so partition ids do not
    follow file order; the split start and the within-partition position do.
    """
    return df.withColumn(SEQ, F.struct(F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
                                       F.monotonically_increasing_id().alias("_pos")))


def read_parquet_extract(spark: SparkSession, path: str) -> DataFrame:
    return with_parquet_order(spark.read.parquet(path))


def read_tsv_extract(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a tab-separated extract with a header; every column is text.

    Doubled quotes inside quoted fields are kept; only an empty field is NULL,
    so 'NA' (Namibia) and 'null' stay text and ids keep leading zeros.  Set
    ``multi_line`` for files whose quoted fields hold newlines (free-text
    titles); such files cannot be split across tasks."""
    reader = (spark.read.option("sep", "\t").option("header", "true").option("quote", '"')
              .option("escape", '"').option("inferSchema", "false").option("multiLine", str(multi_line).lower())
              .option("nullValue", "").option("emptyValue", ""))
    return with_text_order(reader.csv(path))


def read_extract(spark: SparkSession, path: str, fmt: str = "parquet", multi_line: bool = False) -> DataFrame:
    if fmt == "parquet":
        return read_parquet_extract(spark, path)
    if fmt in ("tsv", "csv"):
        return read_tsv_extract(spark, path, multi_line=multi_line)
    raise ValueError(f"unknown extract format: {fmt}")


def read_optional(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """Like ``read_extract`` but None when the path does not exist.

    Only a missing path is tolerated; any other read error propagates."""
    try:
        return read_extract(spark, path, fmt)
    except AnalysisException as err:
        if is_missing_path(err):
            return None
        raise


@dataclass
class RawExtracts:
    """The six raw extracts of one data set; the technology ones may be
    absent (and, in a batch of new rows, any of them)."""

    patent: DataFrame | None
    inventor: DataFrame | None
    assignee: DataFrame | None
    location: DataFrame | None
    cpc: DataFrame | None
    wipo: DataFrame | None


def extract_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    suffix = {"parquet": ".parquet", "tsv": ".tsv", "csv": ".csv"}[fmt]
    return f"{data_dir.rstrip('/')}/{name}{suffix}"


def read_one(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    return read_extract(spark, extract_path(data_dir, name, fmt), fmt, multi_line=(fmt != "parquet" and name == PATENT))


def read_extracts(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> RawExtracts:
    """Read every extract of ``data_dir``; CPC, WIPO and locations are optional."""
    return RawExtracts(
        patent=read_one(spark, data_dir, PATENT, fmt),
        inventor=read_one(spark, data_dir, INVENTOR, fmt),
        assignee=read_one(spark, data_dir, ASSIGNEE, fmt),
        location=read_optional(spark, extract_path(data_dir, LOCATION, fmt), fmt),
        cpc=read_optional(spark, extract_path(data_dir, CPC, fmt), fmt),
        wipo=read_optional(spark, extract_path(data_dir, WIPO, fmt), fmt),
    )


def read_batch(spark: SparkSession, batch_dir: str, fmt: str = "parquet") -> RawExtracts:
    """The extracts present in one batch folder of newly arrived rows; any of
    them may be missing."""
    def optional(name: str) -> DataFrame | None:
        return read_optional(spark, extract_path(batch_dir, name, fmt), fmt)

    return RawExtracts(patent=optional(PATENT), inventor=optional(INVENTOR), assignee=optional(ASSIGNEE),
                       location=optional(LOCATION), cpc=optional(CPC), wipo=optional(WIPO))

