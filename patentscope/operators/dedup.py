"""Order-aware deduplication and source prefixes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patentscope.sources.extracts import SEQ


def first_by_key(df: DataFrame, keys: Sequence[str], columns: Sequence[str], order: str = SEQ) -> DataFrame:
    """The first row (smallest ``order``) of every non-null key, as
    ``keys + columns``.

    Planned as an aggregation with ``min_by``, so every map task reduces a key
    to one row before the shuffle: a key holding a third of all rows costs
    one row per task, not one giant group.  ``dropDuplicates`` would keep an
    arbitrary row instead.
    """
    keys, columns = list(keys), [c for c in columns if c not in keys]
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    if not columns:
        return present.select(*keys).distinct()
    first = present.groupBy(*keys).agg(F.min_by(F.struct(*columns), F.col(order)).alias("_first"))
    return first.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in columns])


def source_prefix(df: DataFrame, n: int, keep_order: bool = False) -> DataFrame:
    """The first ``n`` rows in source order, every column as stored.

    The prefix is a plain filter on ``_seq``, so no row is funnelled through a
    single task.  Within one Parquet file ``_seq`` counts the rows; otherwise row
    counts per file or split locate the last row first.  ``keep_order`` keeps the
    ``_seq`` column.
    """
    data_cols = df.columns if keep_order else [c for c in df.columns if c != SEQ]
    if n < 1:
        return df.select(*data_cols).limit(0)
    if dict(df.dtypes)[SEQ] != "bigint":
        return _prefix_of_splits(df, n, data_cols)
    return df.where(F.col(SEQ) < n).select(*data_cols)


def _prefix_of_splits(df: DataFrame, n: int, data_cols: list[str]) -> DataFrame:
    """``source_prefix`` for positions of the form (file path, split start,
    position in the task).  Rows of one split are read by one
    task in order, so their positions are consecutive: per-split counts and
    first positions (one row per split) locate the split holding row n and
    the position in it, and the prefix is again a plain filter."""
    seq = F.col(SEQ)
    splits = df.groupBy(seq["_file"].alias("f"), seq["_block"].alias("b")).agg(
        F.count("*").alias("rows"), F.min(seq["_pos"]).alias("p0"))
    before = F.coalesce(F.sum("rows").over(Window.orderBy("f", "b").rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0))
    bounds = splits.select("f", "b", "rows", "p0", before.alias("before"))
    cut_row = bounds.where((F.col("before") < n) & (F.col("before") + F.col("rows") >= n)).select(
        F.struct(F.col("f").alias("_file"), F.col("b").alias("_block"),
                 (F.col("p0") + (F.lit(n) - F.col("before"))).alias("_pos")).alias("cut"))
    cut = cut_row.scalar()
    return df.where(cut.isNull() | (seq < cut)).select(*data_cols)
