"""Physical plans: no Python in batch plans, no nested-loop joins, column
pruning and filter pushdown into the Parquet scans, top-k without a global
sort, and no single-task step over entity-sized data in the rankings."""

import re

import pytest

from patentscope import queries as q

RANKINGS = ["top_inventors", "top_companies", "top_countries", "inventor_rank", "position_in_top",
            "top_inventors_per_country", "top_companies_per_cpc_section", "company_country_patents",
            "country_cpc_matrix", "inventor_name_patent_counts", "patent_details", "build_inventors",
            "coinventor_pairs", "company_yearly_trends"]
ALL_BATCH = RANKINGS + ["yearly_trends", "cpc_section_counts", "wipo_top_fields", "audit_foreign_keys",
                        "validate_raw_extracts", "inventor_count_box_stats", "concentration_curve",
                        "approx_top_inventors", "summary_report", "source_prefix"]


@pytest.fixture(scope="module")
def static_plan(spark, small_dir):
    def plan(name):
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            return getattr(q, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        finally:
            spark.conf.set("spark.sql.adaptive.enabled", "true")
    return plan


@pytest.mark.parametrize("name", ALL_BATCH)
def test_no_python_and_no_nested_loops(static_plan, name):
    plan = static_plan(name)
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", plan)
    assert not re.search(r"BroadcastNestedLoopJoin|CartesianProduct", plan)


@pytest.mark.parametrize("name", RANKINGS)
def test_rankings_never_funnel_into_one_task(static_plan, name):
    assert "SinglePartition" not in static_plan(name)


@pytest.mark.parametrize("name", ["top_inventors", "top_companies", "wipo_top_fields"])
def test_top_k_is_a_take_ordered(static_plan, name):
    assert "TakeOrderedAndProject" in static_plan(name)


def test_scans_read_only_needed_columns(static_plan):
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", static_plan("yearly_trends"))
    assert schemas and all("patent_title" not in s and "patent_abstract" not in s for s in schemas)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", static_plan("top_inventors"))
    assert all("gender_code" not in s and "latitude" not in s for s in schemas)


def test_filters_reach_the_scan(static_plan):
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(cpc_section\)", static_plan("cpc_section_counts"))
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(wipo_field_title\)", static_plan("wipo_top_fields"))
