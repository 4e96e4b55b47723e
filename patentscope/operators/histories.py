"""What changes over the years: where inventors work, who is active, and growth."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patentscope.operators.trends import dated_patents

# 2^14 registers (some 10 KB per summary) estimate within about one percent.
SUMMARY_BITS = 14
# Years that a span of steady growth has at least.
LEAST_YEARS = 3
LEAST_ERROR = 1e-9
EQUAL = 1e-6


def affiliations_at_grant(raw_inventor: DataFrame, co_links: DataFrame, patents: DataFrame) -> DataFrame:
    """Where each inventor worked, and for whom, at each date of a patent of theirs:
    (inventor_id, filing_date, company_id, company_date, location_id, location_date).

    Company and location are those of the latest patent up to that date that has
    any, with its date; of several on one date the smallest id counts.  They are
    null where none is known yet.

    An inventor's patents, companies and places all fall on the inventor's own
    dates.  They are reduced to one row per date and then filled forward in a single
    pass, so no row meets another, and an inventor has at most as many rows as there
    are grant dates."""
    mentions = raw_inventor.select(*[F.col(c).cast("string") for c in ("patent_id", "inventor_id", "location_id")]).dropna(
        subset=["patent_id", "inventor_id"]).groupBy("patent_id", "inventor_id").agg(F.min("location_id").alias("location"))
    owners = co_links.groupBy("patent_id").agg(F.min("company_id").alias("company"))
    dated = patents.where(F.col("filing_date").isNotNull()).select("patent_id", "filing_date")
    days = mentions.join(dated, "patent_id").join(owners, "patent_id", "left").groupBy("inventor_id", "filing_date").agg(
        F.min("company").alias("company"), F.min("location").alias("location"))
    so_far = Window.partitionBy("inventor_id").orderBy("filing_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def latest(name: str):
        known = F.when(F.col(name).isNotNull(), F.struct(F.col(name).alias("id"), F.col("filing_date").alias("day")))
        return F.last(known, ignorenulls=True).over(so_far)

    return days.select("inventor_id", "filing_date", latest("company").alias("company"), latest("location").alias("location")).select(
        "inventor_id", "filing_date", F.col("company.id").alias("company_id"), F.col("company.day").alias("company_date"),
        F.col("location.id").alias("location_id"), F.col("location.day").alias("location_date"))


def yearly_activity(inv_links: DataFrame, co_links: DataFrame, patents: DataFrame) -> DataFrame:
    """(year, inventors, companies): per grant year one summary of the inventors and one
    of the companies with a patent.  A summary is a sketch of bounded size, whatever
    the number of ids, and summaries of several years merge without counting anyone
    twice."""
    nobody = F.lit(None).cast("string")
    active = inv_links.select("patent_id", "inventor_id", nobody.alias("company_id")).unionByName(
        co_links.select("patent_id", nobody.alias("inventor_id"), "company_id"))
    return active.join(dated_patents(patents), "patent_id").groupBy("year").agg(
        F.hll_sketch_agg("inventor_id", F.lit(SUMMARY_BITS)).alias("inventors"),
        F.hll_sketch_agg("company_id", F.lit(SUMMARY_BITS)).alias("companies"))


def active_by_span(summaries: DataFrame, first: int, last: int) -> DataFrame:
    """(from_year, to_year, inventors, companies): estimated numbers of inventors and
    companies active in each span of years within ``first`` to ``last``, from the
    summaries of ``yearly_activity`` alone.  Spans without any have zeros."""
    years = F.sequence(F.lit(first), F.lit(last))
    spans = summaries.sparkSession.range(1).select(F.explode(years).alias("from_year")).select(
        "from_year", F.explode(F.sequence("from_year", F.lit(last))).alias("to_year"))
    # Every year counts towards the spans that begin up to it and end from it on.
    inside = summaries.where(F.col("year").between(first, last)).withColumn(
        "from_year", F.explode(F.sequence(F.lit(first), F.col("year").cast("int")))).withColumn(
        "to_year", F.explode(F.sequence(F.col("year").cast("int"), F.lit(last))))
    merged = inside.groupBy("from_year", "to_year").agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(c)).alias(c) for c in ("inventors", "companies")])
    return spans.join(merged, ["from_year", "to_year"], "left").fillna(0, ["inventors", "companies"])


@cache
def _splits(years: int) -> list[tuple[int, ...]]:
    """Every way to split so many years into spans, as the first places of all spans
    but the first; few spans come first, then early turning years."""
    def after(start: int) -> Iterator[tuple[int, ...]]:
        yield ()
        for turn in range(start + LEAST_YEARS, years - LEAST_YEARS + 1):
            yield from ((turn, *rest) for rest in after(turn))

    return sorted(after(0), key=lambda turns: (len(turns), turns))


def turning_points(counts: np.ndarray) -> list[tuple[int, float, float]]:
    """(place, slope before, slope after) of each turn in a yearly series.

    The logarithm of the counts is split into spans with a straight line each.  The
    best split has the least n ln(E) + 3 ln(n) spans, for n years and squared errors
    that sum to E: a further turn must explain clearly more than chance would."""
    y, n = np.log1p(counts), len(counts)
    errors, slopes = np.zeros((n + 1, n + 1)), np.zeros((n + 1, n + 1))
    for a in range(n):
        for b in range(a + LEAST_YEARS, n + 1):
            x, part = np.arange(b - a) - (b - a - 1) / 2, y[a:b] - y[a:b].mean()
            slopes[a, b] = part @ x / (x @ x)
            errors[a, b] = np.square(part - slopes[a, b] * x).sum()
    splits = _splits(n)
    total = np.array([sum(errors[a, b] for a, b in zip((0, *turns), (*turns, n))) for turns in splits])
    value = n * np.log(np.maximum(total, LEAST_ERROR)) + 3 * np.log(n) * np.array([len(turns) + 1 for turns in splits])
    turns = splits[int(np.argmax(value < value.min() + EQUAL))]
    edges = (0, *turns, n)
    return [(b, float(slopes[a, b]), float(slopes[b, c])) for a, b, c in zip(edges, edges[1:], edges[2:])]


def growth_turning_points(counts: DataFrame, first: int, last: int) -> DataFrame:
    """(kind, name, year, growth_before, growth_after): the years in which the growth of
    a series changed for good, with the yearly slopes of ln(1 + patents) before and
    after.  ``counts`` has (kind, name, year, patents); years without a row count as
    zero, and series without patents from ``first`` to ``last`` are left out.

    A series is one short array, whatever the number of patents behind it."""
    @F.pandas_udf("array<struct<place: int, before: double, after: double>>")
    def turns(series: pd.Series) -> pd.Series:
        return series.map(lambda values: [dict(zip(("place", "before", "after"), t)) for t in turning_points(np.asarray(values))])

    by_year = F.map_from_entries(F.collect_list(F.struct(F.col("year").cast("int"), F.col("patents").cast("double"))))
    series = counts.where(F.col("year").between(first, last) & (F.col("patents") > 0)).groupBy("kind", "name").agg(by_year.alias("known"))
    filled = F.transform(F.sequence(F.lit(first), F.lit(last)), lambda year: F.coalesce(F.element_at("known", year), F.lit(0.0)))
    return series.select("kind", "name", F.explode(turns(filled)).alias("turn")).select(
        "kind", "name", (F.col("turn.place") + first).alias("year"), F.col("turn.before").alias("growth_before"),
        F.col("turn.after").alias("growth_after"))
