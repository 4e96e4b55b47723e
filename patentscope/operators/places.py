"""Where patents come from: map cells, owners' countries and pairs of countries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentscope.operators.curation import UNKNOWN, Bridge, with_country
from patentscope.operators.dedup import first_by_key
from patentscope.operators.rankings import inventor_countries
from patentscope.operators.skew import key_load, salted_join
from patentscope.sources.extracts import SEQ


def patent_hotspots(raw_inventor: DataFrame, raw_location: DataFrame) -> DataFrame:
    """Distinct patents and inventors per one-degree map cell, every mention at
    its own location.  Locations without valid coordinates are left out."""
    ids = ["patent_id", "inventor_id", "location_id"]
    mentions = raw_inventor.select(*[F.col(c).cast("string").alias(c) for c in ids]).dropna()
    located = first_by_key(raw_location.select(F.col("location_id").cast("string").alias("location_id"), "latitude",
                                               "longitude", SEQ), ["location_id"], ["latitude", "longitude"])
    # NaN is above every number, so the bounds leave it out.
    cells = located.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)).select(
        "location_id", F.floor("latitude").cast("int").alias("cell_latitude"),
        F.floor("longitude").cast("int").alias("cell_longitude"))
    rows = salted_join(mentions, cells, "location_id", key_load(mentions, "location_id"), ["patent_id"])
    return rows.groupBy("cell_latitude", "cell_longitude").agg(
        F.count_distinct("patent_id").alias("patents"), F.count_distinct("inventor_id").alias("inventors"))


def assignee_country_counts(raw_assignee: DataFrame, raw_location: DataFrame | None, co_links: DataFrame) -> DataFrame:
    """Distinct patents per country of the owner, taken from the location on the
    owner's first row."""
    base = raw_assignee.select(F.col("assignee_id").cast("string").alias("company_id"),
                               F.col("location_id").cast("string").alias("location_id"), SEQ)
    owners = with_country(first_by_key(base, ["company_id"], ["location_id"]), "company_id", raw_assignee, raw_location)
    known = owners.where(F.col("country") != UNKNOWN).select("company_id", "country")
    rows = salted_join(co_links, known, "company_id", key_load(co_links, "company_id"), ["patent_id"])
    return rows.groupBy("country").agg(F.count_distinct("patent_id").alias("patent_count"))


def country_collaboration_pairs(bridge: Bridge, inventors: DataFrame) -> DataFrame:
    """Patents with inventors of both of two countries, for every pair a < b.

    A patent has each country once, so it adds at most one row per pair."""
    countries = inventor_countries(bridge, inventors).distinct()
    a = countries.select("patent_id", F.col("country").alias("country_a"))
    b = countries.select("patent_id", F.col("country").alias("country_b"))
    pairs = a.join(b, "patent_id").where(F.col("country_a") < F.col("country_b"))
    return pairs.groupBy("country_a", "country_b").agg(F.count("*").alias("shared_patents"))
