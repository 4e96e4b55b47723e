"""The writing jobs: curation publishes typed tables and CSV exports that
round-trip odd text, reruns replace what readers see, the batch reports skip
only missing optional sources, and the dashboard reads one curated load."""

import glob
import json
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from patentscope import queries as q
from patentscope.plans import curation, dashboard, reports, validation
from patentscope.sources import extracts as ex
from patentscope.sources import sinks
from tests.compare import sorted_repr

# Invented rows whose text is hard to export: quotes, tabs, newlines,
# padding, commas, leading zeros and a country code that reads like a null.
ODD_PATENTS = {"patent_id": ["0001", "0002", "0003"],
               "patent_title": ['He said "hi"\tthen', "line one\nline two", "  padded, with comma  "],
               "patent_date": ["2019-02-05", "2020-13-01", "2021-06-01"]}
ODD_INVENTORS = {"patent_id": ["0001", "0002", "0003"], "inventor_id": ["i1", "i2", "i1"],
                 "disambig_inventor_name_first": ["Zoë", None, "Zoë"], "disambig_inventor_name_last": ["N", "Q", "N"],
                 "location_id": ["L1", "L2", "L1"]}
ODD_ASSIGNEES = {"patent_id": ["0001", "0002"], "assignee_id": ["a1", "a2"],
                 "disambig_assignee_organization": ['ACME "Labs"', None]}
ODD_LOCATIONS = {"location_id": ["L1", "L2"], "disambig_country": ["NA", ""]}


@pytest.fixture(scope="module")
def odd_input(tmp_path_factory):
    root = tmp_path_factory.mktemp("odd_input")
    for name, cols in [(ex.PATENT, ODD_PATENTS), (ex.INVENTOR, ODD_INVENTORS), (ex.ASSIGNEE, ODD_ASSIGNEES),
                       (ex.LOCATION, ODD_LOCATIONS)]:
        pq.write_table(pa.table(cols), str(root / f"{name}.parquet"))
    return str(root)


def rows(df):
    return sorted_repr(tuple(r) for r in df.collect())


def test_curation_publishes_and_round_trips_csv(spark, odd_input, tmp_path):
    out = str(tmp_path / "curated")
    counts = {r["table_name"]: r["row_count"]
              for r in curation.curate_patent_tables(spark, odd_input, out, database="odd_db").collect()}
    assert counts == {"patents": 3, "inventors": 2, "companies": 2, "patent_relationships": 2}
    assert rows(spark.table("odd_db.patents").select("patent_id", "title", "abstract", "filing_date", "year")) == \
        rows(q.build_patents(spark, odd_input))
    assert spark.table("odd_db.patents").where("year = 2019").count() == 1
    run = glob.glob(f"{out}/*/")[0].rstrip("/")
    assert sorted(os.path.basename(p) for p in glob.glob(f"{run}/patents/year=*")) == ["year=0", "year=2019",
                                                                                       "year=2021"]
    exported = curation.read_outputs(spark, run, ["clean_patents", "clean_inventors", "clean_companies"])
    assert rows(exported["clean_patents"]) == rows(q.build_patents(spark, odd_input))
    assert rows(exported["clean_inventors"]) == rows(q.build_inventors(spark, odd_input))
    assert rows(exported["clean_companies"]) == rows(q.build_companies(spark, odd_input))


def test_rerun_repoints_tables_and_keeps_the_old_run(spark, odd_input, tmp_path):
    out = str(tmp_path / "curated")
    curation.curate_patent_tables(spark, odd_input, out, database="rerun_db", export_csv=False)
    first = set(spark.table("rerun_db.companies").inputFiles())
    curation.curate_patent_tables(spark, odd_input, out, database="rerun_db", export_csv=False)
    second = set(spark.table("rerun_db.companies").inputFiles())
    assert first.isdisjoint(second) and len(glob.glob(f"{out}/*/_manifest")) == 2
    assert rows(spark.table("rerun_db.companies")) == rows(q.build_companies(spark, odd_input))


def test_sql_text_over_published_tables(spark, small_dir, tmp_path):
    curation.curate_patent_tables(spark, small_dir, str(tmp_path / "c"), database="sql_db", export_csv=False)
    top = curation.query_tables(spark, """
        SELECT i.name, COUNT(DISTINCT r.patent_id) AS patent_count
        FROM sql_db.patent_relationships r JOIN sql_db.inventors i ON r.inventor_id = i.inventor_id
        GROUP BY i.name ORDER BY patent_count DESC, i.name DESC LIMIT 10""")
    assert [tuple(r) for r in top.collect()] == [tuple(r) for r in q.top_inventors(spark, small_dir).collect()]


def test_reports_write_every_output(spark, small_dir, tmp_path):
    out = str(tmp_path / "reports")
    manifest = {r["output"]: r["rows"] for r in reports.patent_analysis_reports(spark, small_dir, out).collect()}
    assert set(manifest) == {"clean_patents", "clean_inventors", "clean_companies", "top_inventors",
                             "top_companies", "country_trends", "join_results", "cpc_analysis", "wipo_analysis",
                             "patent_report"}
    run = glob.glob(f"{out}/*/")[0].rstrip("/")
    outputs = curation.read_outputs(spark, run)
    assert [tuple(r) for r in outputs["top_inventors"].collect()] == \
        [tuple(r) for r in q.top_inventors(spark, small_dir).collect()]
    assert [tuple(r) for r in outputs["cpc_analysis"].collect()] == \
        [tuple(r) for r in q.cpc_section_counts(spark, small_dir).collect()]
    text = open(glob.glob(f"{run}/patent_report/part-*")[0]).read()
    doc = json.loads(text)
    assert "\n  " in text
    summary = q.summary_report(spark, small_dir).first().asDict(recursive=True)
    assert doc == summary
    # A later run that stopped after its tables is passed over.
    curation.curate_patent_tables(spark, small_dir, out, export_csv=False, publish=False)
    assert len(glob.glob(f"{out}/*/_manifest")) == 2
    assert sinks.latest_run(spark, out, "reports") == run
    found = reports.published_datasets(spark, out)
    assert rows(found["clean_inventors"]) == rows(q.build_inventors(spark, small_dir))
    assert rows(found["yearly"]) == rows(q.yearly_series(spark, small_dir))


def test_reports_skip_only_missing_optional_sources(spark, small_dir, tmp_path):
    partial = tmp_path / "partial"
    partial.mkdir()
    for name in (ex.PATENT, ex.INVENTOR, ex.ASSIGNEE, ex.LOCATION):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), partial / f"{name}.parquet")
    # A WIPO extract without the field-title column.
    pq.write_table(pa.table({"patent_id": ["1"], "wipo_field_sequence": [0]}), str(partial / f"{ex.WIPO}.parquet"))
    manifest = {r["output"] for r in reports.patent_analysis_reports(spark, str(partial), str(tmp_path / "o"))
                .collect()}
    assert "cpc_analysis" not in manifest and "wipo_analysis" not in manifest and "patent_report" in manifest


def test_extracts_without_patent_ids_or_id_headers(spark, odd_input, tmp_path):
    for name, cols, key in [(ex.INVENTOR, ODD_INVENTORS, "inventor_id"), (ex.ASSIGNEE, ODD_ASSIGNEES, "assignee_id")]:
        others = {c: v for c, v in cols.items() if c != key and (c != "patent_id" or name == ex.ASSIGNEE)}
        pq.write_table(pa.table({"id": cols[key], **others}), str(tmp_path / f"{name}.parquet"))
    for name in (ex.PATENT, ex.LOCATION):
        shutil.copy(os.path.join(odd_input, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    out = str(tmp_path / "curated")
    curation.curate_patent_tables(spark, str(tmp_path), out, export_csv=False, publish=False)
    curated = curation.load_curated(spark, sinks.latest_run(spark, out))
    assert rows(curated.inventors) == rows(q.build_inventors(spark, odd_input))
    assert rows(curated.companies) == rows(q.build_companies(spark, odd_input))
    assert {tuple(r) for r in curated.relationships.collect()} == {("0001", None, "a1"), ("0002", None, "a2")}


def test_dashboard_headline_and_datasets(spark, small_dir, tmp_path):
    out = str(tmp_path / "dash")
    curation.curate_patent_tables(spark, small_dir, out, run_id="r1", export_csv=False, publish=False)
    with pytest.raises(FileNotFoundError):
        sinks.latest_run(spark, out, "dashboard")
    head = dashboard.dashboard_datasets(spark, curation.load_curated(spark, f"{out}/r1"), f"{out}/r1").first()
    totals = q.entity_totals(spark, small_dir).first()
    assert (head["total_patents"], head["total_inventors"], head["total_companies"]) == tuple(totals)
    assert head["countries"] == q.country_count(spark, small_dir).first()["countries"]
    assert head["latest_growth"] == pytest.approx(q.latest_growth(spark, small_dir).first()["latest_growth"])
    assert sinks.latest_run(spark, out, "dashboard") == f"{out}/r1"
    written = {os.path.basename(p) for p in glob.glob(f"{out}/r1/dashboard/*")}
    assert {"top_inventors", "company_count_density", "concentration_curve", "patent_details_preview",
            "headline"} <= written
    hist = spark.read.parquet(f"{out}/r1/dashboard/inventor_count_histogram")
    assert rows(hist) == rows(q.inventor_count_histogram(spark, small_dir))


def test_validation_quarantines_offending_rows(spark, odd_input, tmp_path):
    out = str(tmp_path / "validation")
    counts = {(r["source"], r["rule"]): r["rows"]
              for r in validation.validate_raw_extracts(spark, odd_input, out, run_id="v1").collect()}
    assert counts[("g_patent", "bad_date")] == 1
    assert counts[("g_inventor_disambiguated", "null_inventor_id")] == 0
    quarantine = spark.read.parquet(f"{out}/v1/quarantine")
    bad = quarantine.where("rule = 'bad_date'").first()
    assert json.loads(bad["row"])["patent_date"] == "2020-13-01"
    assert quarantine.count() == sum(counts.values())
