"""Approximate counts for very large inputs.

A HyperLogLog sketch of bounded size per group takes the place of a set of ids,
and sketches merge map-side.  Totals and leading names use sketches with 2**17
registers, whose error stays well below one percent; the many country groups use
smaller ones, set by their relative standard deviation ``rsd``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentscope.operators.curation import Bridge
from patentscope.operators.rankings import inventor_countries, inventor_pairs_with, top_k

SKETCH_BITS = 17
# Precision of the country groups.  rsd 0.01 means 2**14 registers (about 12 KB per group);
# below about 2.5 * 2**14 distinct values HyperLogLog++ switches to linear
# counting, which is nearly exact.  Smaller rsd values make Spark generate an
# aggregation buffer of thousands of fields and cost more than they save.
GROUP_RSD = 0.01


def _distinct(value: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, F.lit(SKETCH_BITS)))


def approx_distinct_ids(raw: DataFrame, key: str, alias: str) -> DataFrame:
    return raw.agg(_distinct(F.col(key).cast("string")).alias(alias))


def approx_entity_totals(patent: DataFrame, inventor: DataFrame, assignee: DataFrame, location: DataFrame) -> DataFrame:
    """Approximate distinct patents, inventors, companies and locations, one
    row; each total is a one-sketch scalar subquery over its extract."""
    parts = [(patent, "patent_id", "patents"), (inventor, "inventor_id", "inventors"),
             (assignee, "assignee_id", "companies"), (location, "location_id", "locations")]
    spark = patent.sparkSession
    return spark.range(1).select(*[approx_distinct_ids(raw, key, alias).scalar().alias(alias)
                                   for raw, key, alias in parts])


def approx_country_counts(bridge: Bridge, inventors: DataFrame, rsd: float = GROUP_RSD) -> DataFrame:
    """Approximate distinct bridge patents per known inventor country."""
    return (inventor_countries(bridge, inventors).groupBy("country")
            .agg(F.approx_count_distinct("patent_id", rsd).alias("patent_count")))


def approx_top_names(bridge: Bridge, inventors: DataFrame, k: int = 10,
                     slack: float = 0.9) -> DataFrame:
    """Leading inventor names by approximate distinct patents.

    Exact per-inventor link counts (plain counts: links are distinct pairs)
    give each name a lower bound (its best inventor) and an upper bound (the
    sum over its namesakes) on the true distinct count.  Only names whose
    upper bound reaches ``slack`` times the k-th largest lower bound can be
    among the leaders; only they get a sketch.  The candidate set is exact,
    not capped."""
    per_id = bridge.inventor_patents.groupBy("inventor_id").agg(F.count("*").alias("n"))
    named = per_id.join(inventors.select("inventor_id", "name"), "inventor_id")
    bounds = named.groupBy("name").agg(F.max("n").alias("lower"), F.sum("n").alias("upper"))
    kth_lower = (bounds.orderBy(F.desc("lower")).limit(k).agg(F.min("lower").alias("v"))).scalar()
    candidates = bounds.where(F.col("upper") >= F.lit(slack) * kth_lower).select("name")
    pairs = inventor_pairs_with(bridge, inventors, ["name"]).join(candidates, "name", "left_semi")
    counts = pairs.groupBy("name").agg(_distinct(F.col("patent_id")).alias("patent_count"))
    return top_k(counts, "patent_count", "name", k)
