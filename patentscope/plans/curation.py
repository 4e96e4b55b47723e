"""Curation job: raw extracts to the four published curated tables.

One run reads the raw extracts by column name, builds ``patents``,
``inventors``, ``companies`` and the ``patent_relationships`` bridge, writes
them as typed Parquet (``patents`` partitioned by ``year``, so year filters
prune whole folders), exports the three entity tables as CSV, points the
catalog tables at the new folders and finally writes the manifest.

The link tables behind the bridge (distinct patent-inventor and
patent-company pairs) are stored too: rankings need only the pairs that
occur in the bridge, which semi-joins on the links give without expanding
the m x n bridge rows again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from patentscope.operators import curation as cur
from patentscope.operators.skew import key_load
from patentscope.sources import extracts as ex
from patentscope.sources import sinks

ENTITY_TABLES = ("patents", "inventors", "companies", "patent_relationships")
LINK_TABLES = ("inventor_links", "company_links")
CSV_EXPORTS = {"patents": "clean_patents", "inventors": "clean_inventors", "companies": "clean_companies"}
SCHEMAS = {
    "patents": cur.PATENTS_SCHEMA,
    "inventors": cur.INVENTORS_SCHEMA,
    "companies": cur.COMPANIES_SCHEMA,
    "patent_relationships": cur.RELATIONSHIPS_SCHEMA,
    "inventor_links": "patent_id string, inventor_id string",
    "company_links": "patent_id string, company_id string",
}
PARTITIONING = {"patents": "year"}


@dataclass
class CurationRun:
    """Where one curation run put its tables."""

    path: str
    run_id: str

    def table_path(self, table: str) -> str:
        return f"{self.path}/{table}"


def curated_frames(raw: ex.RawExtracts) -> dict[str, DataFrame]:
    """The curated tables and link tables of ``raw``, lazily, in the
    published column order."""
    c = cur.curate(raw.patent, raw.inventor, raw.assignee, raw.location)
    return {
        "patents": c.patents,
        "inventors": c.inventors,
        "companies": c.companies,
        "patent_relationships": c.relationships,
        "inventor_links": c.inventor_links,
        "company_links": c.company_links,
    }


def write_curated(frames: dict[str, DataFrame], out: str) -> dict[str, str]:
    """Write every frame to ``out/<table>``; the bridge is built from the
    stored links, so its inputs are read back rather than recomputed."""
    paths = {}
    for table in LINK_TABLES + ("patents", "inventors", "companies"):
        if frames[table] is None:
            continue
        paths[table] = sinks.write_table(frames[table], f"{out}/{table}", PARTITIONING.get(table))
    spark = frames["patents"].sparkSession
    links = {t: spark.read.parquet(paths[t]) for t in LINK_TABLES if t in paths}
    bridge = (cur.build_relationships(links["inventor_links"], links["company_links"]) if "inventor_links" in links
              else cur.company_relationships(links["company_links"]))
    paths["patent_relationships"] = sinks.write_table(bridge, f"{out}/patent_relationships")
    return paths


def load_curated(spark: SparkSession, run_path: str) -> cur.Curated:
    """The curated tables of a finished run, read from storage."""
    def read(table: str) -> DataFrame:
        return spark.read.schema(SCHEMAS[table]).parquet(f"{run_path}/{table}")

    co_links = read("company_links")
    try:
        inv_links = read("inventor_links")
    except AnalysisException as err:
        if not ex.is_missing_path(err):
            raise
        # The inventor extract named no patents.
        return cur.Curated(patents=read("patents"), inventors=read("inventors"), companies=read("companies"),
                           bridge=cur.Bridge.from_table(read("patent_relationships")), company_links=co_links)
    bridge = cur.Bridge.from_links(inv_links, co_links)
    bridge.rows = read("patent_relationships")
    # Hot inventors and companies are counted on the stored links (a scan).
    bridge.inventor_load = key_load(inv_links, "inventor_id")
    bridge.company_load = key_load(co_links, "company_id")
    return cur.Curated(patents=read("patents"), inventors=read("inventors"), companies=read("companies"),
                       bridge=bridge, inventor_links=inv_links, company_links=co_links)


def curate_patent_tables(spark: SparkSession, in_dir: str, out_dir: str, fmt: str = "parquet",
                         database: str | None = None, run_id: str | None = None, export_csv: bool = True,
                         publish: bool = True) -> DataFrame:
    """Run curation from the raw extracts in ``in_dir`` into a new run folder
    under ``out_dir``; returns (table_name, row_count) of the four tables.

    With ``publish`` the catalog tables ``[database.]patents`` ... are
    repointed at the new folders.  Re-running on the same input gives the
    same tables in a new folder."""
    run_id = run_id or sinks.new_run_id()
    run = CurationRun(sinks.run_dir(out_dir, run_id), run_id)
    raw = ex.read_extracts(spark, in_dir, fmt)
    paths = write_curated(curated_frames(raw), run.path)
    if export_csv:
        for table, export in CSV_EXPORTS.items():
            stored = spark.read.schema(SCHEMAS[table]).parquet(paths[table])
            sinks.export_csv(stored, f"{run.path}/{export}")
    if publish:
        sinks.ensure_database(spark, database)
        for table in ENTITY_TABLES:
            sinks.publish_table(spark, sinks.qualified(database, table), paths[table])
    counts = [(t, spark.read.parquet(paths[t]).count()) for t in ENTITY_TABLES]
    return sinks.write_manifest(spark, run.path, counts, "table_name", "row_count")


# Column types of the CSV outputs of a curation or report run.
CSV_SCHEMAS = {
    "clean_patents": cur.PATENTS_SCHEMA,
    "clean_inventors": cur.INVENTORS_SCHEMA,
    "clean_companies": cur.COMPANIES_SCHEMA,
    "top_inventors": "name string, patent_count long",
    "top_companies": "name string, patent_count long",
    "country_trends": "country string, patent_count long",
    "join_results": "patent_id string, title string, inventor_name string, company_name string",
    "cpc_analysis": "cpc_section string, count long",
    "wipo_analysis": "wipo_field_title string, patent_count long",
}


def read_outputs(spark: SparkSession, run_path: str, names=None) -> dict[str, DataFrame]:
    """The CSV outputs of a finished run, typed; outputs the run did not
    write (an absent optional source) are left out."""
    out = {}
    for name in names or CSV_SCHEMAS:
        try:
            df = sinks.read_csv(spark, f"{run_path}/{name}", CSV_SCHEMAS[name])
            df.inputFiles()
        except AnalysisException as err:
            if not ex.is_missing_path(err):
                raise
            continue
        out[name] = df
    return out


def register_views(curated: cur.Curated, prefix: str = "") -> None:
    """Make the four curated tables queryable by name in this session."""
    curated.patents.createOrReplaceTempView(f"{prefix}patents")
    curated.inventors.createOrReplaceTempView(f"{prefix}inventors")
    curated.companies.createOrReplaceTempView(f"{prefix}companies")
    curated.relationships.createOrReplaceTempView(f"{prefix}patent_relationships")


def query_tables(spark: SparkSession, sql: str) -> DataFrame:
    """Run SQL text over the published or registered curated tables."""
    return spark.sql(sql)
