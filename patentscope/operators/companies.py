"""Companies and technology fields in one row each, and how people move between companies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patentscope.operators.curation import UNKNOWN, Bridge
from patentscope.operators.rankings import inventor_countries
from patentscope.operators.skew import key_load, salted_join
from patentscope.operators.technology import cpc_sections
from patentscope.operators.trends import dated_patents


def _leading(count: str, value: str) -> Column:
    """Aggregate: (-count, value) of the row with the largest count, ties to the
    smallest value."""
    return F.min(F.struct((-F.col(count)).alias("n"), F.col(value).alias("value")))


def company_profiles(companies: DataFrame, co_links: DataFrame, bridge: Bridge, patents: DataFrame,
                     inventors: DataFrame, cpc: DataFrame) -> DataFrame:
    """Every curated company with its patents, inventors, first and last grant
    year, main CPC section, main inventor country and number of co-owners.

    Each figure is counted per company with partial aggregation, so a large
    company reaches the final join as one row."""
    def main(values: DataFrame, column: str, name: str) -> DataFrame:
        counts = co_links.join(values, "patent_id").groupBy("company_id", column).agg(F.count("*").alias("n"))
        return counts.groupBy("company_id").agg(_leading("n", column)["value"].alias(name))

    sizes = co_links.join(dated_patents(patents), "patent_id", "left").groupBy("company_id").agg(
        F.count("*").alias("patents"), F.min("year").cast("int").alias("first_year"),
        F.max("year").cast("int").alias("last_year"))
    people = bridge.rows.groupBy("company_id").agg(F.count_distinct("inventor_id").alias("inventors"))
    others = co_links.select("patent_id", F.col("company_id").alias("other"))
    owners = (co_links.join(others, "patent_id").where(F.col("company_id") != F.col("other"))
              .groupBy("company_id").agg(F.count_distinct("other").alias("co_owners")))
    rows = companies.select("company_id", "name")
    for part in (sizes, people, owners, main(cpc_sections(cpc).distinct(), "cpc_section", "main_section"),
                 main(inventor_countries(bridge, inventors).distinct(), "country", "main_country")):
        rows = rows.join(part, "company_id", "left")
    return rows.na.fill(0, ["patents", "inventors", "co_owners"]).select(
        "company_id", "name", "patents", "inventors", "first_year", "last_year", "main_section", "main_country", "co_owners")


def technology_landscape(wipo: DataFrame, patents: DataFrame, co_links: DataFrame, inv_links: DataFrame,
                         inventors: DataFrame) -> DataFrame:
    """Every technology field with its patents (of 2021-2025 and of 2016-2020
    too), its companies, the leading company and inventor country, and the
    concentration of ownership (Herfindahl index: 1 when one company owns all)."""
    fields = wipo.where(F.col("wipo_field_title").isNotNull()).select(
        "wipo_field_title", F.col("patent_id").cast("string").alias("patent_id")).distinct()
    sizes = fields.join(dated_patents(patents), "patent_id", "left").groupBy("wipo_field_title").agg(
        F.count("patent_id").alias("patents"), F.count_if(F.col("year").between(2021, 2025)).alias("recent_patents"),
        F.count_if(F.col("year").between(2016, 2020)).alias("earlier_patents"))
    owned = fields.join(co_links, "patent_id").groupBy("wipo_field_title", "company_id").agg(F.count("*").alias("n"))
    share = F.col("n").cast("double")
    owners = owned.groupBy("wipo_field_title").agg(
        F.count("*").alias("companies"), _leading("n", "company_id").alias("company"),
        (F.sum(share * share) / F.pow(F.sum(share), F.lit(2))).alias("concentration"))
    known = inventors.where(F.col("country") != UNKNOWN).select("inventor_id", "country")
    countries = salted_join(inv_links, known, "inventor_id", key_load(inv_links, "inventor_id"), ["patent_id"]).select(
        "patent_id", "country").distinct()
    places = (fields.join(countries, "patent_id").groupBy("wipo_field_title", "country").agg(F.count("*").alias("n"))
              .groupBy("wipo_field_title").agg(_leading("n", "country").alias("place")))
    rows = sizes.join(owners, "wipo_field_title", "left").join(places, "wipo_field_title", "left")
    return rows.select(
        "wipo_field_title", "patents", "recent_patents", "earlier_patents",
        F.coalesce("companies", F.lit(0)).alias("companies"), F.col("company.value").alias("leading_company_id"),
        F.coalesce(-F.col("company.n"), F.lit(0)).alias("leading_company_patents"), "concentration",
        F.col("place.value").alias("leading_country"), F.coalesce(-F.col("place.n"), F.lit(0)).alias("leading_country_patents"))


def inventor_company_moves(bridge: Bridge, patents: DataFrame, companies: DataFrame) -> DataFrame:
    """Inventors who went from one company to another, per pair of companies.

    An inventor starts at a company with their earliest dated patent there, and
    moves from the companies of one start to those of their next.  The window
    runs over an inventor's distinct start dates only."""
    dates = patents.where(F.col("filing_date").isNotNull()).select("patent_id", "filing_date")
    starts = bridge.rows.join(dates, "patent_id").groupBy("inventor_id", "company_id").agg(F.min("filing_date").alias("start"))
    later = F.lead("start").over(Window.partitionBy("inventor_id").orderBy("start"))
    steps = starts.select("inventor_id", "start").distinct().withColumn("next", later).where(F.col("next").isNotNull())
    left = starts.join(steps, ["inventor_id", "start"]).select(
        "inventor_id", F.col("next").alias("start"), F.col("company_id").alias("from_company_id"))
    moves = left.join(starts, ["inventor_id", "start"]).groupBy(
        "from_company_id", F.col("company_id").alias("to_company_id")).agg(F.count("*").alias("inventors"))
    for side in ("from", "to"):
        names = companies.select(F.col("company_id").alias(f"{side}_company_id"), F.col("name").alias(f"{side}_name"))
        moves = moves.join(names, f"{side}_company_id")
    return moves.select("from_company_id", "to_company_id", "from_name", "to_name", "inventors")
