"""Yearly trends and per-year breakdowns.

Series windows (running totals, growth) run over one row per year, which
stays tiny at any scale; they are the only unpartitioned windows here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patentscope.functions.columns import percent_half_up, strict_iso_date, year_or_zero
from patentscope.operators.curation import Bridge
from patentscope.operators.dedup import first_by_key
from patentscope.operators.rankings import company_pairs_with, inventor_countries
from patentscope.sources.extracts import SEQ


def dated_patents(patents: DataFrame) -> DataFrame:
    """(patent_id, year) of patents with a known year (year 0 is a missing date)."""
    return patents.where(F.col("year") != 0).select("patent_id", "year")


def yearly_counts(patents: DataFrame, after: int | None = 2000, through: int | None = 2025) -> DataFrame:
    """Patents per year with ``after < year <= through`` (either bound may be
    None), ascending; years without patents have no row."""
    cond = F.col("year") != 0
    if after is not None:
        cond = cond & (F.col("year") > after)
    if through is not None:
        cond = cond & (F.col("year") <= through)
    return (patents.where(cond).groupBy("year").agg(F.count("*").alias("patent_count"))
            .select(F.col("year").cast("int"), "patent_count").orderBy("year"))


def cumulative_patents(yearly: DataFrame) -> DataFrame:
    """Running total of ``patent_count`` by year."""
    w = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return yearly.select("year", "patent_count", F.sum("patent_count").over(w).cast("long").alias("cumulative"))


def yoy_growth(yearly: DataFrame) -> DataFrame:
    """Percent change from the previous listed year (not the previous calendar
    year); NULL on the first row."""
    prev = F.lag("patent_count").over(Window.orderBy("year"))
    growth = (F.try_divide(F.col("patent_count").cast("double"), prev.cast("double")) - F.lit(1.0)) * F.lit(100.0)
    return yearly.select("year", "patent_count", growth.alias("growth_rate")).orderBy("year")


def latest_growth(yearly: DataFrame) -> DataFrame:
    """Growth of the last year; 0 for a one-year series; no row when empty."""
    last = yoy_growth(yearly).orderBy(F.desc("year")).limit(1)
    return last.select(F.coalesce("growth_rate", F.lit(0.0)).alias("latest_growth"))


def recent_years(yearly: DataFrame, n: int = 5) -> DataFrame:
    """The last n years of a series, oldest first."""
    return yearly.orderBy(F.desc("year")).limit(n).orderBy("year")


def grants_per_issue_date(patents: DataFrame) -> DataFrame:
    """Patents per valid grant date, ascending."""
    return (patents.where(F.col("filing_date").isNotNull()).groupBy("filing_date")
            .agg(F.count("*").alias("patents")).orderBy("filing_date"))


def country_yearly_trends(bridge: Bridge, inventors: DataFrame, patents: DataFrame) -> DataFrame:
    """Distinct patents per (known inventor country, grant year)."""
    rows = inventor_countries(bridge, inventors).join(dated_patents(patents), "patent_id")
    return (rows.groupBy("country", "year").agg(F.count_distinct("patent_id").alias("patent_count"))
            .select("country", F.col("year").cast("int"), "patent_count"))


def company_yearly_trends(bridge: Bridge, companies: DataFrame, patents: DataFrame) -> DataFrame:
    """Distinct patents per (company name, grant year)."""
    named = company_pairs_with(bridge, companies)
    rows = named.select("patent_id", "name").join(dated_patents(patents), "patent_id")
    return (rows.groupBy("name", "year").agg(F.count_distinct("patent_id").alias("patent_count"))
            .select("name", F.col("year").cast("int"), "patent_count"))


def team_size_distribution(patents: DataFrame, inv_links: DataFrame) -> DataFrame:
    """Patents per (grant year, number of distinct inventors)."""
    sizes = inv_links.groupBy("patent_id").agg(F.count("*").alias("team_size"))
    rows = dated_patents(patents).join(sizes, "patent_id", "left")
    return (rows.groupBy("year", F.coalesce("team_size", F.lit(0)).cast("long").alias("team_size"))
            .agg(F.count("*").alias("patents")).select(F.col("year").cast("int"), "team_size", "patents"))


def inventor_career_span(inv_links: DataFrame, patents: DataFrame) -> DataFrame:
    """First and last grant year, patents and active years of every inventor
    with a dated patent.  Links are distinct pairs, so patents is a count."""
    rows = inv_links.join(dated_patents(patents), "patent_id")
    return rows.groupBy("inventor_id").agg(
        F.min("year").cast("int").alias("first_year"), F.max("year").cast("int").alias("last_year"),
        F.count("*").alias("patents"), F.count_distinct("year").alias("active_years"))


def patent_type_yearly_counts(raw_patent: DataFrame) -> DataFrame:
    """Patents per (patent type, grant year), type and date both from each
    patent's first row; patents without a valid date are left out."""
    firsts = first_patent_values(raw_patent, ["patent_type", "patent_date"])
    year = year_or_zero(strict_iso_date(F.col("patent_date")))
    return (firsts.select("patent_type", year.alias("year")).where(F.col("year") != 0)
            .groupBy("patent_type", "year").agg(F.count("*").alias("patents")))


def withdrawn_per_year(raw_patent: DataFrame) -> DataFrame:
    """Per grant year: patents, how many of them are withdrawn (their first
    row says so) and that share in percent, half up to two places."""
    firsts = first_patent_values(raw_patent, ["patent_date", "withdrawn"])
    year = year_or_zero(strict_iso_date(F.col("patent_date")))
    per_year = (firsts.select(year.alias("year"), (F.col("withdrawn") == 1).alias("w")).where(F.col("year") != 0)
                .groupBy("year").agg(F.count("*").alias("patents"), F.count_if("w").alias("withdrawn")))
    return per_year.select("year", "patents", "withdrawn", percent_half_up("withdrawn", "patents").alias("percentage"))


def first_patent_values(raw_patent: DataFrame, columns: list[str]) -> DataFrame:
    """(patent_id, *columns) from each patent's first row."""
    base = raw_patent.select(F.col("patent_id").cast("string").alias("patent_id"), *columns, SEQ)
    return first_by_key(base, ["patent_id"], columns)


def gender_share_per_year(raw_inventor: DataFrame, patents: DataFrame) -> DataFrame:
    """Inventor mentions per grant year and gender ('M', 'F' or 'unknown') with
    their percentage of the year; exact repeats of a row count once.

    Rows are partitioned on patent_id once, for both the dedup and the join."""
    columns = [c for c in raw_inventor.columns if c != SEQ]
    mentions = (raw_inventor.where(F.col("patent_id").isNotNull()).select(*columns).repartition("patent_id").distinct()
                .join(dated_patents(patents), "patent_id"))
    gender = F.when(F.col("gender_code").isin("M", "F"), F.col("gender_code")).otherwise("unknown")
    counts = mentions.groupBy(F.col("year").cast("int").alias("year"), gender.alias("gender")).agg(
        F.count("*").alias("mentions"))
    totals = counts.withColumn("_total", F.sum("mentions").over(Window.partitionBy("year")))
    return totals.select("year", "gender", "mentions", percent_half_up("mentions", "_total").alias("percentage"))


def first_patent_cohorts(career_spans: DataFrame) -> DataFrame:
    """Inventors per year of their first patent, and how many of them patented
    again in a later year."""
    return career_spans.groupBy("first_year").agg(
        F.count("*").alias("inventors"), F.count_if(F.col("last_year") > F.col("first_year")).alias("patented_again"))


def emerging_title_words(raw_patent: DataFrame) -> DataFrame:
    """Every word of the titles of 2016-2025 with the patents that use it in the
    last five of those years and in the five before, and the growth of its share."""
    firsts = first_patent_values(raw_patent, ["patent_title", "patent_date"]).where(F.col("patent_title").isNotNull())
    year = year_or_zero(strict_iso_date(F.col("patent_date")))
    titles = firsts.select("patent_title", year.alias("year")).where(F.col("year").between(2016, 2025)).select(
        "patent_title", (F.col("year") > 2020).alias("recent"))
    found = F.regexp_extract_all("patent_title", F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))
    counts = titles.select("recent", F.explode(F.array_distinct(F.transform(found, F.lower))).alias("word")).groupBy(
        "word").agg(F.count_if("recent").alias("recent_patents"), F.count_if(~F.col("recent")).alias("earlier_patents"))
    sizes = titles.agg(F.struct(F.count_if("recent").alias("recent"), F.count_if(~F.col("recent")).alias("earlier"))).scalar()
    growth = (F.col("recent_patents") / F.col("_n.recent")) / (F.col("earlier_patents") / F.col("_n.earlier"))
    return counts.withColumn("_n", sizes).select("word", "recent_patents", "earlier_patents", F.when(
        F.col("earlier_patents") > 0, F.when(F.col("recent_patents") == 0, 0.0).otherwise(growth)).alias("growth"))
