"""Shapes of the per-entity count distributions: shares, bins, quartiles,
density and concentration.

Every operator first reduces the per-entity counts to a frequency table --
one row per distinct count value with the number of entities holding it.
That table is bounded by the largest count, not by the number of entities,
so the single-partition steps that follow (windows, quantiles, the density
grid) stay small at any scale.  Scalars (totals, extremes, quartiles) enter
as scalar subqueries.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patentscope.functions.columns import percent_half_up
from patentscope.operators.rankings import top_k
from patentscope.session import checkpoint_dir


def count_frequencies(counts: DataFrame, measure: str = "patent_count") -> DataFrame:
    """(value, entities): how many entities have each count value."""
    return counts.groupBy(F.col(measure).alias("value")).agg(F.count("*").alias("entities"))


def materialized_frequencies(counts: DataFrame, measure: str = "patent_count") -> DataFrame:
    """The frequency table, checkpointed to the cluster's checkpoint folder.

    It is small (one row per distinct count) and feeds several scalar
    subqueries; checkpointing computes the counts once and cuts lineage."""
    checkpoint_dir(counts.sparkSession)
    return count_frequencies(counts, measure).checkpoint(eager=True)


def distinct_count(counts: DataFrame, column: str = "countries") -> DataFrame:
    """One row: the number of rows of ``counts``."""
    return counts.agg(F.count("*").alias(column))


def country_intensity(counts: DataFrame, k: int = 30) -> DataFrame:
    """Top k countries with count / largest count of all countries."""
    largest = counts.select(F.max("patent_count")).scalar()
    return (top_k(counts, "patent_count", "country", k)
            .select("country", "patent_count", (F.col("patent_count") / largest.cast("double")).alias("intensity")))


def country_share(counts: DataFrame, k: int = 20) -> DataFrame:
    """Top k countries with their half-up share of the top k's summed count."""
    top = top_k(counts, "patent_count", "country", k)
    return (top.withColumn("_total", F.sum("patent_count").over(Window.partitionBy()))
            .select("country", "patent_count", percent_half_up("patent_count", "_total").alias("share")))


def country_rollup(counts: DataFrame, k: int = 10, root: str = "Countries") -> DataFrame:
    """Top k countries as leaves under one root whose count sums them."""
    top = top_k(counts, "patent_count", "country", k)
    rolled = top.rollup("country").agg(F.sum("patent_count").cast("long").alias("patent_count"),
                                       F.grouping("country").alias("_root"))
    is_root = F.col("_root") == 1
    return rolled.select(F.when(is_root, F.lit(root)).otherwise(F.col("country")).alias("label"),
                         F.when(is_root, F.lit(None).cast("string")).otherwise(F.lit(root)).alias("parent"),
                         "patent_count")


def _frequencies(counts_or_freq: DataFrame) -> DataFrame:
    if set(counts_or_freq.columns) == {"value", "entities"}:
        return counts_or_freq
    return count_frequencies(counts_or_freq)


def count_histogram(counts: DataFrame, max_bins: int = 20) -> DataFrame:
    """Entities per equal-width integer bin of their counts: width
    w = ceil((max - min + 1) / max_bins), bin i = floor((x - min) / w).

    Accepts per-entity counts or their frequency table."""
    freq = _frequencies(counts)
    b = freq.select(F.struct(F.min("value").alias("lo"),
                             F.ceil((F.max("value") - F.min("value") + F.lit(1)) / F.lit(max_bins))
                             .cast("long").alias("w"))).scalar()
    binned = freq.select(F.floor((F.col("value") - b["lo"]) / b["w"]).cast("long").alias("bin"), "entities")
    return (binned.groupBy("bin").agg(F.sum("entities").cast("long").alias("n"))
            .select((b["lo"] + F.col("bin") * b["w"]).cast("long").alias("bin_lo"),
                    (b["lo"] + (F.col("bin") + 1) * b["w"] - 1).cast("long").alias("bin_hi"), "n")
            .orderBy("bin_lo"))


def _quartiles(freq: DataFrame) -> DataFrame:
    """q1, median, q3 by linear interpolation at position p * (n - 1), from
    the frequency table (Spark's exact ``percentile`` with frequencies)."""
    q = F.percentile(F.col("value"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("entities"))
    return freq.agg(q.alias("q"), F.sum("entities").alias("n")).where(F.col("n") > 0).select(
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))


def box_stats(counts: DataFrame) -> DataFrame:
    """Quartiles, IQR, whiskers (furthest values within 1.5 IQR of the box)
    and the number of entities outside the whiskers' fences.

    Accepts per-entity counts or their frequency table."""
    freq = _frequencies(counts)
    # The quartiles enter once, as a column, rather than as a subquery per use.
    qs = _quartiles(freq).select(F.struct("q1", "median", "q3").alias("s")).scalar()
    framed = freq.select("value", "entities", qs.alias("_q"))
    q1, q3 = F.col("_q.q1"), F.col("_q.q3")
    iqr = q3 - q1
    lo_fence, hi_fence = q1 - F.lit(1.5) * iqr, q3 + F.lit(1.5) * iqr
    x = F.col("value")
    figures = framed.groupBy("_q").agg(
        F.min(F.when(x >= lo_fence, x)).cast("long").alias("lower_whisker"),
        F.max(F.when(x <= hi_fence, x)).cast("long").alias("upper_whisker"),
        F.coalesce(F.sum(F.when((x < lo_fence) | (x > hi_fence), F.col("entities"))), F.lit(0)).cast("long")
        .alias("outliers"))
    return figures.select(
        q1.cast("double").alias("q1"), F.col("_q.median").cast("double").alias("median"),
        q3.cast("double").alias("q3"), iqr.cast("double").alias("iqr"), "lower_whisker", "upper_whisker",
        "outliers")


def count_density(counts: DataFrame, points: int = 50) -> DataFrame:
    """Gaussian kernel density of the counts on an even grid of ``points``.

    Bandwidth h = 1.059 * min(s, IQR / 1.349) * n^(-1/5), with s the sample
    standard deviation; s alone when the IQR is 0; h = 1 when s is 0 or
    undefined.  The grid runs from min - 2h to max + 2h.  Each frequency row
    contributes to every grid point through an array transform, so the work
    is (distinct counts) x (points), whatever the number of entities.

    Accepts per-entity counts or their frequency table.
    """
    freq = _frequencies(counts)
    v, e = F.col("value"), F.col("entities")
    # One scalar subquery for the first-pass statistics, attached once as a
    # column; a second for the sum of squared deviations from the mean.
    first = freq.agg(F.struct(
        F.sum(e).alias("n"), (F.sum(v * e) / F.sum(e)).alias("mean"), F.min(v).alias("lo"), F.max(v).alias("hi"),
        F.percentile(v, F.array(F.lit(0.25), F.lit(0.75)), e).alias("q")).alias("st")).scalar()
    framed = freq.select("value", "entities", first.alias("_st"))
    ss = framed.agg(F.sum(e * F.pow(v - F.col("_st.mean"), 2))).scalar()
    n, lo, hi = F.col("_st.n"), F.col("_st.lo"), F.col("_st.hi")
    s = F.when(n > 1, F.sqrt(F.col("_ss") / (n - F.lit(1))))
    iqr = F.col("_st.q")[1] - F.col("_st.q")[0]
    spread = F.when(iqr > 0, F.least(s, iqr / F.lit(1.349))).otherwise(s)
    h = F.when(s.isNull() | (s == 0), F.lit(1.0)).otherwise(F.lit(1.059) * spread * F.pow(n, F.lit(-0.2)))
    with_h = framed.select("value", "entities", "_st", ss.alias("_ss")).select(
        "value", "entities", "_st", h.alias("_h"))
    start = lo - F.lit(2) * F.col("_h")
    step = (hi - lo + F.lit(4) * F.col("_h")) / F.lit(points - 1)
    norm = F.lit(1.0) / (n * F.col("_h") * F.lit(math.sqrt(2 * math.pi)))
    params = with_h.select("value", "entities", "_h", start.alias("_start"), step.alias("_step"),
                           norm.alias("_norm"))
    grid = F.sequence(F.lit(0), F.lit(points - 1))
    contrib = F.transform(grid, lambda j: F.col("entities") * F.exp(
        -F.pow(((F.col("_start") + j * F.col("_step")) - F.col("value")) / F.col("_h"), 2) / F.lit(2.0)))
    per_point = params.select(F.posexplode(contrib).alias("point", "c"), "_start", "_step", "_norm")
    return (per_point.groupBy("point", "_start", "_step", "_norm").agg(F.sum("c").alias("c"))
            .select(F.col("point").cast("int"), (F.col("_start") + F.col("point") * F.col("_step")).alias("x"),
                    (F.col("c") * F.col("_norm")).alias("density"))
            .orderBy("point"))


def concentration_curve(counts: DataFrame) -> DataFrame:
    """One row per distinct count, ascending: entities with it, entities up
    to it, and the share (in percent) of all counts held up to it.

    Accepts per-entity counts or their frequency table."""
    freq = _frequencies(counts)
    total = freq.select(F.sum(F.col("value") * F.col("entities"))).scalar()
    w = Window.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (freq.select(F.col("value").cast("long").alias("patent_count"), "entities",
                        F.sum("entities").over(w).cast("long").alias("cumulative_entities"),
                        (F.lit(100) * F.sum(F.col("value") * F.col("entities")).over(w)).cast("long").alias("_held"))
            .select("patent_count", "entities", "cumulative_entities",
                    (F.col("_held") / total.cast("double")).alias("cumulative_percent"))
            .orderBy("patent_count"))


def approx_quartiles(counts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate q1, median, q3 of the counts with ``percentile_approx``
    (rank error about n / accuracy); no row when there are no counts."""
    q = F.percentile_approx("patent_count", [0.25, 0.5, 0.75], accuracy)
    return counts.agg(q.alias("q"), F.count("*").alias("n")).where(F.col("n") > 0).select(
        F.col("q")[0].cast("double").alias("q1"), F.col("q")[1].cast("double").alias("median"),
        F.col("q")[2].cast("double").alias("q3"))


def claims_distribution(first_rows: DataFrame) -> DataFrame:
    """Patents per (patent_type, num_claims) of ``first_rows``, with the type's
    quartiles on each row.

    The quartiles are taken over the counts, one row per number of claims."""
    counts = first_rows.groupBy("patent_type", "num_claims").agg(F.count("*").alias("patents"))
    quartiles = F.percentile("num_claims", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("patents"))
    rows = counts.withColumn("q", quartiles.over(Window.partitionBy("patent_type")))
    return rows.select("patent_type", "num_claims", "patents", *[
        F.col("q")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))])
