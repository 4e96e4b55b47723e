"""The whole batch run: raw extracts to curated tables, rankings, trends,
technology counts, CSV reports and the JSON summary.

The ranking inputs -- distinct patents per inventor name, company name and
inventor country -- are each aggregated once from the stored curated tables;
every report is then a top-k or a small series over them.  Bounded results
are checkpointed, so each CSV and the summary reuse them instead of
re-running the aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentscope.operators import rankings as rk
from patentscope.operators import technology as tech
from patentscope.operators import trends as tr
from patentscope.operators.curation import Curated
from patentscope.operators.reports import summary_report
from patentscope.plans.curation import curate_patent_tables, load_curated, read_outputs
from patentscope.session import checkpoint_dir
from patentscope.sources import extracts as ex
from patentscope.sources import sinks


def ranking_results(curated: Curated, k: int = 10) -> dict[str, DataFrame]:
    """The three top-k rankings, the four-table preview and the 2001-2025
    trend of curated tables (lazy)."""
    name_counts = rk.inventor_name_counts(curated.bridge, curated.inventors)
    company_counts = rk.company_name_counts(curated.bridge, curated.companies)
    country_counts = rk.country_counts(curated.bridge, curated.inventors)
    return {
        "top_inventors": rk.top_k(name_counts, "patent_count", "name", k),
        "top_companies": rk.top_k(company_counts, "patent_count", "name", k),
        "country_trends": rk.top_k(country_counts, "patent_count", "country", k),
        "join_results": rk.details_preview(curated.relationships, curated.patents, curated.inventors,
                                           curated.companies, 10),
        "yearly_trends": tr.yearly_counts(curated.patents, 2000, 2025),
    }


def technology_results(raw: ex.RawExtracts, k: int = 10) -> dict[str, DataFrame]:
    """CPC section row counts and the top WIPO fields, each only when its
    source and column are present."""
    out = {}
    if raw.cpc is not None and "cpc_section" in raw.cpc.columns:
        out["cpc_analysis"] = tech.cpc_section_counts(raw.cpc)
    if raw.wipo is not None and "wipo_field_title" in raw.wipo.columns:
        out["wipo_analysis"] = tech.wipo_top_fields(raw.wipo, k)
    return out


# The sort key of each CSV report: its query order.
REPORT_KEYS = {"top_inventors": "name", "top_companies": "name", "country_trends": "country",
               "wipo_analysis": "wipo_field_title"}


def _sort_columns(name: str) -> list:
    if name == "cpc_analysis":
        return [F.col("cpc_section")]
    if name in REPORT_KEYS:
        return [F.desc("patent_count"), F.desc(REPORT_KEYS[name])]
    return []


def patent_analysis_reports(spark: SparkSession, in_dir: str, out_dir: str, fmt: str = "parquet",
                            database: str | None = None, run_id: str | None = None, k: int = 10) -> DataFrame:
    """Run the whole batch analysis of the raw extracts in ``in_dir`` into a
    new run folder under ``out_dir``.  Returns (output, rows) for every
    output written; a missing optional technology source (or its column)
    drops that output."""
    run_id = run_id or sinks.new_run_id()
    out = sinks.run_dir(out_dir, run_id)
    tables = curate_patent_tables(spark, in_dir, out_dir, fmt, database, run_id, export_csv=True)
    table_rows = {r["table_name"]: r["row_count"] for r in tables.collect()}
    curated = load_curated(spark, out)
    raw = ex.read_extracts(spark, in_dir, fmt)
    checkpoint_dir(spark)
    results = {name: df.checkpoint() for name, df in {**ranking_results(curated, k),
                                                       **technology_results(raw, k)}.items()}
    counts = [("clean_patents", table_rows["patents"]), ("clean_inventors", table_rows["inventors"]),
              ("clean_companies", table_rows["companies"])]
    for name in ("top_inventors", "top_companies", "country_trends", "join_results", "cpc_analysis",
                 "wipo_analysis"):
        if name not in results:
            continue
        sinks.export_csv(results[name], f"{out}/{name}", _sort_columns(name), single_file=True)
        counts.append((name, results[name].count()))
    totals = rk.entity_totals(curated.patents, curated.inventors, curated.companies)
    report = summary_report(totals, results["top_inventors"], results["top_companies"], results["country_trends"],
                            results["yearly_trends"])
    sinks.write_json_document(report, f"{out}/patent_report")
    counts.append(("patent_report", 1))
    return sinks.write_manifest(spark, f"{out}/reports", counts)


PUBLISHED = ("clean_patents", "clean_inventors", "clean_companies", "top_inventors", "top_companies", "country_trends")


def published_datasets(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The tables and rankings of the latest complete batch run below
    ``out_dir``, with the ``yearly`` series of its patents: all from one run."""
    found = read_outputs(spark, sinks.latest_run(spark, out_dir, "reports"), PUBLISHED)
    return {**found, "yearly": tr.yearly_counts(found["clean_patents"], 2000, None)}


def published_sizes(spark: SparkSession, out_dir: str) -> DataFrame:
    """(dataset, rows) of ``published_datasets``."""
    sizes = None
    for name, df in published_datasets(spark, out_dir).items():
        size = df.agg(F.lit(name).alias("dataset"), F.count("*").alias("rows"))
        sizes = size if sizes is None else sizes.unionByName(size)
    return sizes
