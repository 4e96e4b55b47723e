"""Shared-patent pairs and collaboration components against brute force, and
the approximate queries within their stated error bounds."""

import itertools
import os
import random

import pytest

from patentscope import queries as q
from patentscope.operators import networks as net


def invented_links(seed=3):
    """Made-up (patent, member) links: small teams, one very large patent, a
    long chain and isolated members, with repeated rows."""
    rng = random.Random(seed)
    links = []
    for p in range(60):
        links += [(f"p{p}", f"m{rng.randrange(40)}") for _ in range(rng.randrange(1, 5))]
    links += [("big", f"m{i}") for i in range(0, 40, 2)]
    links += [("big2", f"m{i}") for i in range(0, 20, 2)]
    links += [(f"chain{i}", f"c{i}") for i in range(30)] + [(f"chain{i}", f"c{i + 1}") for i in range(30)]
    links += [(f"far{i}", f"d{150 - i:03}") for i in range(150)] + [(f"far{i}", f"d{149 - i:03}") for i in range(150)]
    links += [("solo", "z1"), ("solo", "z1")]
    return links


def brute_pairs(links, min_shared):
    members = {}
    for p, m in set(links):
        members.setdefault(p, set()).add(m)
    shared = {}
    for ms in members.values():
        for a, b in itertools.combinations(sorted(ms), 2):
            shared[(a, b)] = shared.get((a, b), 0) + 1
    return {(a, b, n) for (a, b), n in shared.items() if n >= min_shared}


def brute_components(links):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_patent = {}
    for p, m in links:
        find(m)
        by_patent.setdefault(p, []).append(m)
    for ms in by_patent.values():
        for m in ms[1:]:
            ra, rb = find(ms[0]), find(m)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for m in parent:
        groups.setdefault(find(m), set()).add(m)
    return {(m, min(g), len(g)) for g in groups.values() for m in g}


@pytest.fixture(scope="module")
def links_df(spark):
    return spark.createDataFrame(invented_links(), "patent_id string, member string")


@pytest.mark.parametrize("min_shared,heavy", [(1, 1000), (2, 1000), (1, 5), (2, 5), (3, 5)])
def test_shared_pairs(links_df, min_shared, heavy):
    got = {tuple(r) for r in net.shared_pairs(links_df, "member", min_shared, heavy).collect()}
    assert got == brute_pairs(invented_links(), min_shared)


def test_components(links_df):
    got = {tuple(r) for r in net.connected_components(links_df, "member").collect()}
    assert got == brute_components(invented_links())


@pytest.fixture(scope="module")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_entity_totals_within_two_percent(spark, sf_dir):
    import duckdb
    got = q.approx_entity_totals(spark, sf_dir).first()
    con = duckdb.connect()
    for col, table, key in [("patents", "g_patent", "patent_id"), ("inventors", "g_inventor_disambiguated",
                                                                     "inventor_id"),
                            ("companies", "g_assignee_disambiguated", "assignee_id"),
                            ("locations", "g_location_disambiguated", "location_id")]:
        exact = con.sql(f"SELECT count(DISTINCT {key}) FROM '{sf_dir}/{table}.parquet'").fetchall()[0][0]
        assert abs(got[col] - exact) <= 0.02 * exact


def test_approx_country_counts_within_five_percent(spark, sf_dir):
    exact = {r["country"]: r["patent_count"] for r in q.country_patent_counts(spark, sf_dir).collect()}
    approx = {r["country"]: r["patent_count"] for r in q.approx_country_patent_counts(spark, sf_dir).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[c] - exact[c]) <= 0.05 * exact[c] for c in exact)


def test_approx_top_inventors_bounds(spark, sf_dir):
    exact = {r["name"]: r["patent_count"] for r in q.inventor_name_patent_counts(spark, sf_dir).collect()}
    c10 = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    rows = q.approx_top_inventors(spark, sf_dir).collect()
    assert len(rows) == min(10, len(exact))
    assert [r["patent_count"] for r in rows] == sorted((r["patent_count"] for r in rows), reverse=True)
    for r in rows:
        assert abs(r["patent_count"] - exact[r["name"]]) <= 0.02 * exact[r["name"]]
        assert exact[r["name"]] >= 0.96 * c10
    returned = {r["name"] for r in rows}
    assert all(n in returned for n, c in exact.items() if c > 1.05 * c10)


def test_approx_quartiles_rank_bounds(spark, sf_dir):
    values = sorted(r["patent_count"] for r in q.inventor_name_patent_counts(spark, sf_dir).collect())
    n = len(values)
    row = q.approx_inventor_count_quantiles(spark, sf_dir).first()
    for p, got in ((0.25, row["q1"]), (0.5, row["median"]), (0.75, row["q3"])):
        ranks = [i + 1 for i, v in enumerate(values) if v == got]
        assert any(abs(r - p * n) <= 0.01 * n + 1 for r in ranks)


def test_components_with_hot_members_split(spark, links_df):
    """The same answer when every member on more than two patents is salted."""
    spark.conf.set("spark.patentscope.skew.rowsPerSalt", "2")
    try:
        got = {tuple(r) for r in net.connected_components(links_df, "member").collect()}
    finally:
        spark.conf.unset("spark.patentscope.skew.rowsPerSalt")
    assert got == brute_components(invented_links())
