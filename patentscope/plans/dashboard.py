"""The datasets behind the dashboard, from one load of the curated tables.

The per-name, per-company and per-country patent counts and the yearly
series are aggregated once and checkpointed; every dataset is then derived
from those four small-to-medium tables, never from the bridge again.  Each
dataset is written as Parquet to ``<run>/dashboard/<name>``, where the
dashboard reads it, and the headline figures are returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentscope.operators import distributions as dist
from patentscope.operators import rankings as rk
from patentscope.operators import trends as tr
from patentscope.operators.curation import Curated
from patentscope.session import checkpoint_dir
from patentscope.sources import sinks

# The widest slice the dashboard shows of each ranking (it re-slices at
# 5, 10, 15, 20 and 30 on screen).
DASHBOARD_TOP_K = 30


def shared_counts(curated: Curated) -> dict[str, DataFrame]:
    """The aggregates every dataset derives from, computed once."""
    checkpoint_dir(curated.patents.sparkSession)
    return {
        "names": rk.inventor_name_counts(curated.bridge, curated.inventors).checkpoint(),
        "companies": rk.company_name_counts(curated.bridge, curated.companies).checkpoint(),
        "countries": rk.country_counts(curated.bridge, curated.inventors).checkpoint(),
        "series": tr.yearly_counts(curated.patents, 2000, None).checkpoint(),
    }


def dashboard_frames(curated: Curated, counts: dict[str, DataFrame], k: int = DASHBOARD_TOP_K) -> dict[str, DataFrame]:
    """Every dataset of the dashboard as a lazy DataFrame over ``counts``."""
    names, companies, countries, series = (counts[c] for c in ("names", "companies", "countries", "series"))
    name_freq = dist.count_frequencies(names)
    company_freq = dist.count_frequencies(companies)
    return {
        "top_inventors": rk.top_k(names, "patent_count", "name", k),
        "top_companies": rk.top_k(companies, "patent_count", "name", k),
        "top_countries": rk.top_k(countries, "patent_count", "country", k),
        "yearly_series": series,
        "cumulative_patents": tr.cumulative_patents(series),
        "yoy_growth": tr.yoy_growth(series),
        "top_vs_rest_inventors": rk.top_vs_rest(names, "name", 5, "Top 5 Inventors", "All Other Inventors"),
        "top_vs_rest_companies": rk.top_vs_rest(companies, "name", 5, "Top 5 Companies", "All Other Companies"),
        "country_intensity": dist.country_intensity(countries, 30),
        "country_share": dist.country_share(countries, 20),
        "country_rollup": dist.country_rollup(countries, 10),
        "inventor_count_histogram": dist.count_histogram(name_freq, 20),
        "inventor_count_box_stats": dist.box_stats(name_freq),
        "company_count_density": dist.count_density(company_freq, 50),
        "concentration_curve": dist.concentration_curve(name_freq),
        "share_within_top": rk.share_within_top(names, "name", 10),
        "position_in_top": rk.position_in_top(names, "name", 10),
        "patent_details_preview": rk.details_preview(curated.relationships, curated.patents, curated.inventors,
                                                     curated.companies, 10),
    }


def headline(curated: Curated, counts: dict[str, DataFrame]) -> DataFrame:
    """One row: entity totals, number of known countries and the latest
    year-over-year growth (NULL without a yearly series)."""
    totals = rk.entity_totals(curated.patents, curated.inventors, curated.companies)
    t = totals.select(F.struct(*totals.columns).alias("t")).scalar()
    countries = counts["countries"].select(F.count("*")).scalar()
    growth = tr.latest_growth(counts["series"]).select("latest_growth").scalar()
    spark = curated.patents.sparkSession
    return spark.range(1).select(t["total_patents"].alias("total_patents"),
                                 t["total_inventors"].alias("total_inventors"),
                                 t["total_companies"].alias("total_companies"),
                                 countries.alias("countries"), growth.cast("double").alias("latest_growth"))


def dashboard_datasets(spark: SparkSession, curated: Curated, out: str, k: int = DASHBOARD_TOP_K) -> DataFrame:
    """Write every dataset under ``out/dashboard`` and the headline row as
    ``out/dashboard/headline``; returns the headline read back.

    The manifest comes last, so ``sinks.latest_run(spark, out_dir, "dashboard")``
    finds finished dashboards only."""
    counts = shared_counts(curated)
    frames = {**dashboard_frames(curated, counts, k), "headline": headline(curated, counts)}
    paths = {name: sinks.write_table(df, f"{out}/dashboard/{name}") for name, df in frames.items()}
    sinks.write_manifest(spark, f"{out}/dashboard", [(name, spark.read.parquet(path).count()) for name, path in paths.items()])
    return spark.read.parquet(paths["headline"])
