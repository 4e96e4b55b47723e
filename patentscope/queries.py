"""Every named query as ``fn(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the raw extracts (``g_patent.parquet`` and
friends).  Each function reads what it needs, curates lazily and returns the
result DataFrame without running it; Spark prunes unread columns at the
Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentscope.operators import approx as apx
from patentscope.operators import audits as aud
from patentscope.operators import companies as com
from patentscope.operators import curation as cur
from patentscope.operators import distributions as dist
from patentscope.operators import histories as hist
from patentscope.operators import identities as ids
from patentscope.operators import networks as net
from patentscope.operators import places as plc
from patentscope.operators import rankings as rk
from patentscope.operators import similarity as sim
from patentscope.operators import technology as tech
from patentscope.operators import trends as tr
from patentscope.operators.dedup import source_prefix as _prefix
from patentscope.operators.reports import summary_report as summary_doc
from patentscope.plans import curation as cur_job
from patentscope.plans import dashboard as dash_job
from patentscope.plans import field_classifier as clf
from patentscope.plans import links as link_job
from patentscope.plans import reports as rep_job
from patentscope.plans import validation as val_job
from patentscope.session import checkpoint_dir, checkpointed
from patentscope.sources import extracts as ex
from patentscope.sources import sinks


def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return ex.read_one(spark, data_dir, name)


def _location(spark: SparkSession, data_dir: str) -> DataFrame | None:
    return ex.read_optional(spark, ex.extract_path(data_dir, ex.LOCATION))


def _bridge(spark: SparkSession, data_dir: str) -> cur.Bridge:
    inventor, assignee = _raw(spark, data_dir, ex.INVENTOR), _raw(spark, data_dir, ex.ASSIGNEE)
    return cur.Bridge.from_links(cur.inventor_links(inventor), cur.company_links(assignee), inventor, assignee)


def _inventors(spark: SparkSession, data_dir: str) -> DataFrame:
    return cur.build_inventors(_raw(spark, data_dir, ex.INVENTOR), _location(spark, data_dir))


def _inventor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated inventors without countries, for the queries that need none: they
    read no locations."""
    return cur.inventor_firsts(_raw(spark, data_dir, ex.INVENTOR)).select("inventor_id", "name")


def _companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return cur.build_companies(_raw(spark, data_dir, ex.ASSIGNEE))


def _patents(spark: SparkSession, data_dir: str) -> DataFrame:
    return cur.build_patents(_raw(spark, data_dir, ex.PATENT))


def _patent_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated patents without titles, for the queries that only need years."""
    return cur.patent_dates(_raw(spark, data_dir, ex.PATENT))


def _name_counts(spark, data_dir):
    return rk.inventor_name_counts(_bridge(spark, data_dir), _inventor_names(spark, data_dir))


def _company_counts(spark, data_dir):
    return rk.company_name_counts(_bridge(spark, data_dir), _companies(spark, data_dir))


def _country_counts(spark, data_dir):
    return rk.country_counts(_bridge(spark, data_dir), _inventors(spark, data_dir))


# --- curation -------------------------------------------------------------

def build_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per patent: first-seen title, fixed abstract, strict grant date and its year."""
    return _patents(spark, data_dir)


def build_inventors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per inventor: full name and country of the first mention."""
    return _inventors(spark, data_dir)


def build_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per assignee: its first-seen organisation name, or 'Unknown'."""
    return _companies(spark, data_dir)


def inventor_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (patent_id, inventor_id) pairs of the raw mentions."""
    return cur.inventor_links(_raw(spark, data_dir, ex.INVENTOR))


def company_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (patent_id, company_id) pairs of the raw assignee rows."""
    return cur.company_links(_raw(spark, data_dir, ex.ASSIGNEE))


def build_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bridge: every inventor of a patent paired with every company of it."""
    return _bridge(spark, data_dir).rows


def build_relationships_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bridge plus patents with only inventors or only companies, the other side NULL."""
    return cur.build_relationships_outer(cur.inventor_links(_raw(spark, data_dir, ex.INVENTOR)),
                                         cur.company_links(_raw(spark, data_dir, ex.ASSIGNEE)))


def location_country_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first-listed country of every location id."""
    return cur.location_country_lookup(_location(spark, data_dir))


def source_prefix(spark: SparkSession, data_dir: str, n: int = 100_000) -> DataFrame:
    """The first n raw patent rows in source order, every column as stored."""
    return _prefix(_raw(spark, data_dir, ex.PATENT), n)


# --- rankings -------------------------------------------------------------

def inventor_name_patent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bridge patents per inventor name (namesakes merge), every name."""
    return _name_counts(spark, data_dir)


def company_name_patent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bridge patents per company name, every name."""
    return _company_counts(spark, data_dir)


def country_patent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bridge patents per known inventor country, every country."""
    return _country_counts(spark, data_dir)


def top_inventors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k inventor names with the most distinct bridge patents."""
    return rk.top_k(_name_counts(spark, data_dir), "patent_count", "name", k)


def top_inventors_by_id(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k individual inventors (by id, namesakes apart) with the most bridge patents."""
    counts = rk.inventor_name_counts(_bridge(spark, data_dir), None, by="id")
    top = rk.top_k(counts, "patent_count", "inventor_id", k)
    named = top.join(_inventor_names(spark, data_dir), "inventor_id")
    return rk.top_k(named.select("inventor_id", "name", "patent_count"), "patent_count", "inventor_id", k)


def top_companies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k company names with the most distinct bridge patents."""
    return rk.top_k(_company_counts(spark, data_dir), "patent_count", "name", k)


def top_countries(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k inventor countries with the most distinct bridge patents."""
    return rk.top_k(_country_counts(spark, data_dir), "patent_count", "country", k)


def inventor_share(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top inventor names with their share of the counts summed over all names."""
    return rk.share_of_all(_name_counts(spark, data_dir), "name", k)


def inventor_rank(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top inventor names with their rank by count, gaps after ties."""
    return rk.rank_with_gaps(_name_counts(spark, data_dir), "name", k)


def share_within_top(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ten inventor names with their share of the top ten's own total."""
    return rk.share_within_top(_name_counts(spark, data_dir), "name", k)


def position_in_top(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ten inventor names numbered 1 to 10 in ranking order."""
    return rk.position_in_top(_name_counts(spark, data_dir), "name", k)


def top_vs_rest_inventors(spark: SparkSession, data_dir: str, head: int = 5) -> DataFrame:
    """Patents of the five leading inventor names against all other names."""
    return rk.top_vs_rest(_name_counts(spark, data_dir), "name", head, "Top 5 Inventors", "All Other Inventors")


def top_vs_rest_companies(spark: SparkSession, data_dir: str, head: int = 5) -> DataFrame:
    """Patents of the five leading company names against all other names."""
    return rk.top_vs_rest(_company_counts(spark, data_dir), "name", head, "Top 5 Companies", "All Other Companies")


def leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading inventor name, company name and country, one row each."""
    return rk.leaders([("inventor", _name_counts(spark, data_dir), "name"),
                       ("company", _company_counts(spark, data_dir), "name"),
                       ("country", _country_counts(spark, data_dir), "country")])


def top_inventors_per_country(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k leading inventor names within every known inventor country."""
    bridge, inventors = _bridge(spark, data_dir), _inventors(spark, data_dir)
    known = inventors.where(inventors.country != cur.UNKNOWN)
    rows = rk.inventor_pairs_with(bridge, known, ["country", "name"])
    counts = rows.groupBy("country", "name").agg(F.count_distinct("patent_id").alias("patent_count"))
    return rk.top_within_groups(counts, "country", "name", "patent_count", k)


def company_inventor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct inventors and distinct patents of every company name in the bridge."""
    bridge, companies = _bridge(spark, data_dir), _companies(spark, data_dir)
    names = rk.company_pairs_with(bridge, companies).select("patent_id", "name").distinct()
    per_inventor = (names.join(bridge.inventor_patents, "patent_id").select("name", "inventor_id").distinct()
                    .groupBy("name").agg(F.count("*").alias("inventors")))
    patents = rk.company_name_counts(bridge, companies)
    return per_inventor.join(patents, "name").select("name", "inventors", "patent_count")


def company_country_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bridge patents per company name and inventor country."""
    bridge, companies = _bridge(spark, data_dir), _companies(spark, data_dir)
    names = rk.company_pairs_with(bridge, companies).select(
        "patent_id", F.col("name").alias("company_name")).distinct()
    countries = rk.inventor_countries(bridge, _inventors(spark, data_dir)).distinct()
    rows = names.join(countries, "patent_id")
    return rows.groupBy("company_name", "country").agg(F.count("*").alias("patent_count"))


# --- trends ---------------------------------------------------------------

def yearly_trends(spark: SparkSession, data_dir: str, after: int = 2000, through: int = 2025) -> DataFrame:
    """Patents granted per year, after ``after`` through ``through``."""
    return tr.yearly_counts(_patent_dates(spark, data_dir), after, through)


def yearly_series(spark: SparkSession, data_dir: str, after: int = 2000) -> DataFrame:
    """Patents granted per year after ``after``, no upper bound."""
    return tr.yearly_counts(_patent_dates(spark, data_dir), after, None)


def cumulative_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of patents per year after 2000."""
    return tr.cumulative_patents(yearly_series(spark, data_dir))


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent change in patents from each listed year to the next."""
    return tr.yoy_growth(yearly_series(spark, data_dir))


def latest_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The growth figure of the latest listed year."""
    return tr.latest_growth(yearly_series(spark, data_dir))


def recent_years(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The last n years of the 2001-2025 trend, oldest first."""
    return tr.recent_years(yearly_trends(spark, data_dir), n)


def grants_per_issue_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patents per valid grant date: the weekly issue calendar."""
    return tr.grants_per_issue_date(_patent_dates(spark, data_dir))


def country_yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patents per known inventor country and grant year."""
    return tr.country_yearly_trends(_bridge(spark, data_dir), _inventors(spark, data_dir),
                                    _patent_dates(spark, data_dir))


def company_yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patents per company name and grant year."""
    return tr.company_yearly_trends(_bridge(spark, data_dir), _companies(spark, data_dir),
                                    _patent_dates(spark, data_dir))


def team_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patents per grant year and number of distinct inventors."""
    return tr.team_size_distribution(_patent_dates(spark, data_dir), inventor_links(spark, data_dir))


def inventor_career_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last grant year, patents and active years of every inventor."""
    return tr.inventor_career_span(inventor_links(spark, data_dir), _patent_dates(spark, data_dir))


# --- technology -------------------------------------------------------------

def cpc_section_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification rows per CPC section (rows, not patents)."""
    return tech.cpc_section_counts(_raw(spark, data_dir, ex.CPC))


def cpc_section_patent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patents per CPC section."""
    return tech.cpc_section_patent_counts(_raw(spark, data_dir, ex.CPC))


def cpc_section_yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patents per CPC section and grant year."""
    return tech.cpc_section_yearly_trends(_raw(spark, data_dir, ex.CPC), _patent_dates(spark, data_dir))


def wipo_top_fields(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k technology fields with the most classification rows."""
    return tech.wipo_top_fields(_raw(spark, data_dir, ex.WIPO), k)


def wipo_field_patent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patents per technology field, every field."""
    return tech.wipo_field_patent_counts(_raw(spark, data_dir, ex.WIPO))


def wipo_sector_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patents and classification rows per technology sector."""
    return tech.wipo_sector_counts(_raw(spark, data_dir, ex.WIPO))


def country_cpc_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patents per known inventor country and CPC section."""
    return tech.country_cpc_matrix(_bridge(spark, data_dir), _inventors(spark, data_dir), _raw(spark, data_dir, ex.CPC))


def top_companies_per_cpc_section(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k leading company names within every CPC section."""
    return tech.top_companies_per_cpc_section(_bridge(spark, data_dir), _companies(spark, data_dir),
                                              _raw(spark, data_dir, ex.CPC), k)


# --- distributions ----------------------------------------------------------

def country_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of known inventor countries with bridge patents."""
    return dist.distinct_count(_country_counts(spark, data_dir), "countries")


def country_intensity(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """Leading countries with their counts scaled to 0..1 by the largest."""
    return dist.country_intensity(_country_counts(spark, data_dir), k)


def country_share(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Leading countries with their share of the leading countries' total."""
    return dist.country_share(_country_counts(spark, data_dir), k)


def country_rollup(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Leading countries as leaves under one summing root, for a hierarchy chart."""
    return dist.country_rollup(_country_counts(spark, data_dir), k)


def inventor_count_histogram(spark: SparkSession, data_dir: str, max_bins: int = 20) -> DataFrame:
    """Inventor names per equal-width bin of their patent counts."""
    return dist.count_histogram(dist.materialized_frequencies(_name_counts(spark, data_dir)), max_bins)


def inventor_count_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outliers of patents per inventor name."""
    return dist.box_stats(dist.materialized_frequencies(_name_counts(spark, data_dir)))


def company_count_density(spark: SparkSession, data_dir: str, points: int = 50) -> DataFrame:
    """Kernel density of patents per company name on an even grid."""
    return dist.count_density(dist.materialized_frequencies(_company_counts(spark, data_dir)), points)


def concentration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative share of all counts held by inventor names, smallest first."""
    return dist.concentration_curve(dist.materialized_frequencies(_name_counts(spark, data_dir)))


def entity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the curated patents, inventors and companies."""
    return rk.entity_totals(_patent_dates(spark, data_dir), _inventor_names(spark, data_dir), _companies(spark, data_dir))


# --- approximate ------------------------------------------------------------

def approx_entity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct patents, inventors, companies and locations (sketches)."""
    return apx.approx_entity_totals(_raw(spark, data_dir, ex.PATENT), _raw(spark, data_dir, ex.INVENTOR),
                                    _raw(spark, data_dir, ex.ASSIGNEE), _raw(spark, data_dir, ex.LOCATION))


def approx_country_patent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct bridge patents per known inventor country."""
    return apx.approx_country_counts(_bridge(spark, data_dir), _inventors(spark, data_dir))


def approx_inventor_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of patents per inventor name."""
    return dist.approx_quartiles(_name_counts(spark, data_dir))


def approx_top_inventors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Leading inventor names by approximate distinct patents."""
    return apx.approx_top_names(_bridge(spark, data_dir), _inventor_names(spark, data_dir), k)


def capped_top_inventors(spark: SparkSession, data_dir: str, k: int = 10, inventor_rows: int = 100_000,
                         assignee_rows: int = 50_000) -> DataFrame:
    """Top inventor names over only the first 100,000 inventor rows and
    50,000 assignee rows, for comparisons with figures computed from
    extracts capped that way."""
    inv = _prefix(_raw(spark, data_dir, ex.INVENTOR), inventor_rows, keep_order=True)
    asg = _prefix(_raw(spark, data_dir, ex.ASSIGNEE), assignee_rows, keep_order=True)
    bridge = cur.Bridge.from_links(cur.inventor_links(inv), cur.company_links(asg))
    return rk.top_k(rk.inventor_name_counts(bridge, cur.inventor_firsts(inv)), "patent_count", "name", k)


# --- details and audits -----------------------------------------------------

def patent_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bridge row of a curated patent with its title and both names."""
    return rk.patent_details(_bridge(spark, data_dir), _patents(spark, data_dir), _inventor_names(spark, data_dir),
                             _companies(spark, data_dir))


def patent_details_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Any n rows of ``patent_details``."""
    return rk.details_preview(_bridge(spark, data_dir).rows, _patents(spark, data_dir), _inventor_names(spark, data_dir),
                              _companies(spark, data_dir), n)


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge rows whose patent, inventor or company is not curated, per key."""
    inv = _raw(spark, data_dir, ex.INVENTOR)
    asg = _raw(spark, data_dir, ex.ASSIGNEE)
    return aud.audit_foreign_keys(cur.inventor_links(inv), cur.company_links(asg), _patents(spark, data_dir),
                                  cur.inventor_firsts(inv), cur.build_companies(asg))


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and repeated keys in the raw sources of every curated table."""
    return aud.audit_primary_keys([
        ("patents", _raw(spark, data_dir, ex.PATENT), "patent_id"),
        ("inventors", _raw(spark, data_dir, ex.INVENTOR), "inventor_id"),
        ("companies", _raw(spark, data_dir, ex.ASSIGNEE), "assignee_id"),
        ("locations", _raw(spark, data_dir, ex.LOCATION), "location_id"),
    ])


def validate_raw_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the offending raw rows; rows per (source, rule)."""
    return val_job.validate_raw_extracts(spark, data_dir, output_root(spark, data_dir, "validation"))


def inventor_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventors whose mentions spell the full name in several ways."""
    return aud.inventor_name_conflicts(_raw(spark, data_dir, ex.INVENTOR))


def location_country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations listed with several countries, and the one kept."""
    return aud.location_country_conflicts(_raw(spark, data_dir, ex.LOCATION))


# --- networks ---------------------------------------------------------------

def coinventor_pairs(spark: SparkSession, data_dir: str, min_shared: int = 2) -> DataFrame:
    """Pairs of inventors sharing at least ``min_shared`` patents."""
    pairs = net.shared_pairs(inventor_links(spark, data_dir), "inventor_id", min_shared)
    return pairs.select(F.col("a").alias("inventor_id_a"), F.col("b").alias("inventor_id_b"), "shared_patents")


def company_coassignment_pairs(spark: SparkSession, data_dir: str, min_shared: int = 1) -> DataFrame:
    """Pairs of companies owning patents together."""
    pairs = net.shared_pairs(company_links(spark, data_dir), "company_id", min_shared)
    return pairs.select(F.col("a").alias("company_id_a"), F.col("b").alias("company_id_b"), "shared_patents")


def inventor_collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected networks of inventors linked through shared patents."""
    return net.connected_components(inventor_links(spark, data_dir), "inventor_id")


# --- jobs that write ----------------------------------------------------------

OUTPUT_DIR_CONF = "spark.patentscope.outputDir"


def output_root(spark: SparkSession, data_dir: str, job: str) -> str:
    """Where a job over ``data_dir`` writes: ``spark.patentscope.outputDir``
    when set, else the session's warehouse folder, then ``<data set>/<job>``.
    Both are shared storage on a cluster."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or (spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
                                                     + "/patentscope")
    return f"{root.rstrip('/')}/{os.path.basename(data_dir.rstrip('/'))}/{job}"


def curate_patent_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate and publish the four tables; (table_name, row_count)."""
    return cur_job.curate_patent_tables(spark, data_dir, output_root(spark, data_dir, "curated"))


def patent_analysis_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch run; (output, rows) of every output written."""
    return rep_job.patent_analysis_reports(spark, data_dir, output_root(spark, data_dir, "reports"))


def load_published_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch analysis, then open what the latest complete run published,
    as a dashboard does when it starts; (dataset, rows) as read back."""
    out = output_root(spark, data_dir, "reports")
    rep_job.patent_analysis_reports(spark, data_dir, out)
    return rep_job.published_sizes(spark, out)


def dashboard_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate once, then write every dashboard dataset; the headline row."""
    out = output_root(spark, data_dir, "dashboard")
    run_id = sinks.new_run_id()
    cur_job.curate_patent_tables(spark, data_dir, out, run_id=run_id, export_csv=False, publish=False)
    run = sinks.run_dir(out, run_id)
    return dash_job.dashboard_datasets(spark, cur_job.load_curated(spark, run), run)


def summary_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The summary's one row, also written as a JSON document to a new run folder."""
    patents = _patent_dates(spark, data_dir)
    inventors, companies, bridge = _inventors(spark, data_dir), _companies(spark, data_dir), _bridge(spark, data_dir)
    report = summary_doc(rk.entity_totals(patents, inventors, companies),
                         rk.top_k(rk.inventor_name_counts(bridge, inventors), "patent_count", "name", k),
                         rk.top_k(rk.company_name_counts(bridge, companies), "patent_count", "name", k),
                         rk.top_k(rk.country_counts(bridge, inventors), "patent_count", "country", k),
                         tr.yearly_counts(patents, 2000, 2025))
    report = checkpointed(report)
    run = sinks.run_dir(output_root(spark, data_dir, "summary"), sinks.new_run_id())
    sinks.write_json_document(report, f"{run}/patent_report")
    return report


# --- technology-field classifier --------------------------------------------

def wipo_field_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled field rows (hash-split train/test) and predict a
    field for every patent; see ``held_out_accuracy`` for the evaluation."""
    rows = clf.labelled_texts(_raw(spark, data_dir, ex.PATENT), _raw(spark, data_dir, ex.WIPO))
    checkpoint_dir(spark)
    rows = rows.checkpoint()
    return clf.classify_fields(clf.train_field_classifier(rows), rows)


# --- further breakdowns -------------------------------------------------------

def patent_type_yearly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patents per patent type and grant year."""
    return tr.patent_type_yearly_counts(_raw(spark, data_dir, ex.PATENT))


def withdrawn_patents_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdrawn patents per grant year and their share."""
    return tr.withdrawn_per_year(_raw(spark, data_dir, ex.PATENT))


def assignee_type_patent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies and distinct bridge patents per owner kind."""
    return rk.owner_kind_counts(_bridge(spark, data_dir), _raw(spark, data_dir, ex.ASSIGNEE))


def cpc_section_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patents classified in both of two CPC sections, per pair."""
    return tech.cpc_section_pairs(_raw(spark, data_dir, ex.CPC))


def inventor_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventors whose mentions name locations in several countries."""
    return aud.inventor_relocations(_raw(spark, data_dir, ex.INVENTOR), _raw(spark, data_dir, ex.LOCATION),
                                    _inventors(spark, data_dir))


def claims_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patents per type and number of claims, with the type's quartiles."""
    return dist.claims_distribution(tr.first_patent_values(_raw(spark, data_dir, ex.PATENT), ["patent_type", "num_claims"]))


def patent_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patents that later rows correct, and what changed."""
    return aud.patent_corrections(_raw(spark, data_dir, ex.PATENT))


def emerging_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of recent patent titles and how much ground they gain."""
    return tr.emerging_title_words(_raw(spark, data_dir, ex.PATENT))


def inventor_gender_share_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventor mentions per grant year and gender, with their share."""
    return tr.gender_share_per_year(_raw(spark, data_dir, ex.INVENTOR), _patent_dates(spark, data_dir))


def inventor_first_patent_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventors per year of their first patent, and those who patented again."""
    return tr.first_patent_cohorts(inventor_career_span(spark, data_dir))


def inventor_company_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventors who went from one company to another, per pair of companies."""
    return com.inventor_company_moves(_bridge(spark, data_dir), _patent_dates(spark, data_dir), _companies(spark, data_dir))


def company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, years, inventors, main technology and country, and co-owners of every company."""
    return com.company_profiles(_companies(spark, data_dir), company_links(spark, data_dir), _bridge(spark, data_dir),
                                _patent_dates(spark, data_dir), _inventors(spark, data_dir), _raw(spark, data_dir, ex.CPC))


def technology_landscape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, growth, leaders and concentration of every technology field."""
    return com.technology_landscape(_raw(spark, data_dir, ex.WIPO), _patent_dates(spark, data_dir), company_links(spark, data_dir),
                                    inventor_links(spark, data_dir), _inventors(spark, data_dir))


def patent_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patents and inventors per one-degree map cell."""
    return plc.patent_hotspots(_raw(spark, data_dir, ex.INVENTOR), _raw(spark, data_dir, ex.LOCATION))


def assignee_country_patent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patents per country of the owner, every country."""
    return plc.assignee_country_counts(_raw(spark, data_dir, ex.ASSIGNEE), _location(spark, data_dir),
                                       company_links(spark, data_dir))


def country_collaboration_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of countries whose inventors share patents."""
    return plc.country_collaboration_pairs(_bridge(spark, data_dir), _inventors(spark, data_dir))


def near_duplicate_patents(spark: SparkSession, data_dir: str, least: float = 0.8) -> DataFrame:
    """Pairs of patents whose abstracts have nearly the same words, so that continuations
    aren't counted as inventions of their own."""
    abstracts = tr.first_patent_values(_raw(spark, data_dir, ex.PATENT), ["patent_abstract"])
    return sim.similar_pairs(abstracts, "patent_id", "patent_abstract", least)


def duplicate_inventor_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of inventor ids that may be one person: equal names, and companies or
    co-inventors in common."""
    return ids.duplicate_inventor_candidates(_inventor_names(spark, data_dir), inventor_links(spark, data_dir),
                                             company_links(spark, data_dir))


def merge_company_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every company with its group of spellings of one name, so that rankings don't split
    an owner."""
    raw = _raw(spark, data_dir, ex.ASSIGNEE)
    spellings = raw.select(F.col("assignee_id").alias("company_id"), F.col("disambig_assignee_organization").alias("name"))
    return ids.company_groups(spellings, _companies(spark, data_dir), company_links(spark, data_dir))


def technology_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPC classes and subclasses found together on patents more often than by chance."""
    cpc = _raw(spark, data_dir, ex.CPC)
    return tech.code_combinations(cpc, "class").union(tech.code_combinations(cpc, "subclass"))


# How much each company depends on one person, over the published tables.
KEY_INVENTORS = """
WITH owned AS (
  SELECT company_id, count(DISTINCT patent_id) AS patents FROM patent_relationships GROUP BY company_id),
shares AS (
  SELECT company_id, inventor_id, count(DISTINCT patent_id) AS patents FROM patent_relationships
  WHERE inventor_id IS NOT NULL GROUP BY company_id, inventor_id),
leading AS (
  SELECT company_id, min(struct(-patents AS least, inventor_id)) AS first FROM shares GROUP BY company_id)
SELECT owned.company_id, companies.name, owned.patents, first.inventor_id AS key_inventor_id,
       inventors.name AS key_inventor_name, -first.least AS key_inventor_patents,
       CAST(round(CAST(-100 * first.least AS DECIMAL(20, 0)) / owned.patents, 2) AS DOUBLE) AS percentage
FROM owned JOIN leading ON owned.company_id = leading.company_id
JOIN companies ON owned.company_id = companies.company_id
JOIN inventors ON first.inventor_id = inventors.inventor_id"""


def company_key_inventors(spark: SparkSession, data_dir: str, question: str = KEY_INVENTORS) -> DataFrame:
    """Publish the curated tables, then answer ``question``, SQL text over them: by default
    each company's leading inventor and that inventor's share of its patents."""
    cur_job.curate_patent_tables(spark, data_dir, output_root(spark, data_dir, "curated"), export_csv=False)
    return cur_job.query_tables(spark, question)


def publish_link_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the inventor and company links by patent, so that joins of them shuffle
    neither; (table_name, row_count) of both and of their join."""
    return link_job.publish_link_tables(spark, inventor_links(spark, data_dir), company_links(spark, data_dir),
                                        output_root(spark, data_dir, "links"))


def patent_type_claims_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median number of claims per patent type and grant year."""
    claims = tr.first_patent_values(_raw(spark, data_dir, ex.PATENT), ["patent_type", "num_claims"])
    dated = claims.join(_patent_dates(spark, data_dir).where("year > 0"), "patent_id")
    return dated.groupBy("patent_type", "year").agg(F.median("num_claims").alias("median_claims"))


def inventor_affiliation_at_grant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each inventor worked, and for whom, at each date of a patent of theirs."""
    return hist.affiliations_at_grant(_raw(spark, data_dir, ex.INVENTOR), company_links(spark, data_dir),
                                      _patent_dates(spark, data_dir))


def active_entities_by_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventors and companies active in every span of years from 2001 to 2025.  Stores one
    small summary per year and answers all spans from these."""
    path = f"{sinks.run_dir(output_root(spark, data_dir, 'activity'), sinks.new_run_id())}/yearly_activity"
    hist.yearly_activity(inventor_links(spark, data_dir), company_links(spark, data_dir),
                         _patent_dates(spark, data_dir)).write.parquet(path)
    return hist.active_by_span(spark.read.parquet(path), 2001, 2025)


def growth_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years from 2001 to 2025 in which the growth of a country or technology field changed
    for good."""
    countries = country_yearly_trends(spark, data_dir).select(
        F.lit("country").alias("kind"), F.col("country").alias("name"), "year", F.col("patent_count").alias("patents"))
    fields = tech.wipo_fields(_raw(spark, data_dir, ex.WIPO)).join(tr.dated_patents(_patent_dates(spark, data_dir)), "patent_id")
    fields = fields.groupBy(F.lit("field").alias("kind"), F.col("wipo_field_title").alias("name"), "year").agg(
        F.count_distinct("patent_id").alias("patents"))
    return hist.growth_turning_points(countries.unionByName(fields), 2001, 2025)
