"""The summary document: totals plus short ordered lists as arrays of records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nest_records(df: DataFrame, order: Sequence[Column], fields: Sequence[str]) -> Column:
    """A scalar subquery: the rows of a *bounded* result (a top-k list, a
    yearly series) as an array of records in ``order``.  An empty result
    gives an empty array, not NULL."""
    keyed = df.select(F.struct(*order).alias("k"), F.struct(*fields).alias("r"))
    nested = keyed.agg(F.transform(F.array_sort(F.collect_list(F.struct("k", "r"))), lambda x: x["r"]).alias("a"))
    return nested.scalar()


def summary_report(totals: DataFrame, top_inventors: DataFrame, top_companies: DataFrame, top_countries: DataFrame,
                   yearly_trends: DataFrame) -> DataFrame:
    """One row: the three entity totals and the four lists.

    Rankings are ordered by count descending, then key descending; the
    trend by year."""
    spark = totals.sparkSession

    def ranked(top: DataFrame, key: str) -> Column:
        # The lists are top-k results, so numbering them is a window over k rows.
        pos = F.row_number().over(Window.orderBy(F.desc("patent_count"), F.desc(key)))
        return nest_records(top.withColumn("_pos", pos), [F.col("_pos")], [key, "patent_count"])

    t = totals.select(F.struct("total_patents", "total_inventors", "total_companies").alias("t")).scalar()
    return spark.range(1).select(
        t["total_patents"].alias("total_patents"), t["total_inventors"].alias("total_inventors"),
        t["total_companies"].alias("total_companies"),
        ranked(top_inventors, "name").alias("top_inventors"),
        ranked(top_companies, "name").alias("top_companies"),
        ranked(top_countries, "country").alias("top_countries"),
        nest_records(yearly_trends, [F.col("year")], ["year", "patent_count"]).alias("yearly_trends"))
