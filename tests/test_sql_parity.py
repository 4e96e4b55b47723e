"""Every query with a SQL statement of its result returns the same rows as
that SQL run by DuckDB over the same raw files -- on the smallest data set
and on the one full of nulls, repeats and repeated keys."""

import pytest

from patentscope import queries as q
from patentscope import expected_sql as sql
from tests.compare import assert_same_multiset, duck_over, norm, rows_of

NAMES = [
    "build_patents", "build_inventors", "build_companies", "inventor_links", "company_links",
    "build_relationships", "build_relationships_outer", "location_country_lookup", "source_prefix",
    "inventor_name_patent_counts", "company_name_patent_counts", "country_patent_counts", "top_inventors",
    "top_inventors_by_id", "top_companies", "top_countries", "inventor_share", "inventor_rank", "share_within_top",
    "position_in_top", "top_vs_rest_inventors", "top_vs_rest_companies", "leaders", "top_inventors_per_country",
    "company_inventor_counts", "company_country_patents", "yearly_trends", "yearly_series", "cumulative_patents",
    "yoy_growth", "latest_growth", "recent_years", "grants_per_issue_date", "country_yearly_trends",
    "company_yearly_trends", "team_size_distribution", "inventor_career_span", "cpc_section_counts",
    "cpc_section_patent_counts", "cpc_section_yearly_trends", "wipo_top_fields", "wipo_field_patent_counts",
    "wipo_sector_counts", "country_cpc_matrix", "top_companies_per_cpc_section", "country_count",
    "country_intensity", "country_share", "country_rollup", "inventor_count_histogram", "inventor_count_box_stats",
    "concentration_curve", "entity_totals", "capped_top_inventors", "patent_details", "audit_foreign_keys",
    "audit_primary_keys", "validate_raw_extracts", "inventor_name_conflicts", "location_country_conflicts",
    "coinventor_pairs", "company_coassignment_pairs", "summary_report",
    "patent_type_yearly_counts", "withdrawn_patents_per_year", "assignee_type_patent_counts", "cpc_section_pairs",
    "inventor_relocations", "company_count_density", "inventor_collaboration_components",
    "claims_distribution", "patent_corrections", "emerging_title_words", "inventor_gender_share_per_year",
    "inventor_first_patent_cohorts", "inventor_company_moves", "company_profiles", "technology_landscape",
    "patent_hotspots", "assignee_country_patent_counts", "country_collaboration_pairs",
    "company_key_inventors", "publish_link_tables", "patent_type_claims_trend", "inventor_affiliation_at_grant",
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_set(request, data_root):
    import os
    path = os.path.join(data_root, request.param)
    return path, duck_over(path)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, data_set, name):
    path, con = data_set
    df = getattr(q, name)(spark, path)
    want = [tuple(norm(x) for x in r) for r in con.sql(getattr(sql, name.upper() + "_SQL")).fetchall()]
    assert_same_multiset(rows_of(df), want)


@pytest.mark.parametrize("name", ["top_inventors", "top_companies", "top_countries", "inventor_rank",
                                  "position_in_top", "yearly_trends", "recent_years", "cpc_section_counts",
                                  "wipo_top_fields", "grants_per_issue_date", "concentration_curve"])
def test_ordered_results_keep_sql_order(spark, data_set, name):
    """Where the result order is part of the answer, it matches row for row."""
    path, con = data_set
    got = rows_of(getattr(q, name)(spark, path))
    want = [tuple(norm(x) for x in r) for r in con.sql(getattr(sql, name.upper() + "_SQL")).fetchall()]
    assert got == want
