"""Curation and rankings on a hand-sized input whose answers are worked out
by hand, plus source order across several files and the column fallbacks."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from patentscope import queries as q
from patentscope.operators import curation as cur
from patentscope.operators import rankings as rk
from patentscope.sources import extracts as ex

NBSP = "\u00a0"  # no-break space

# Invented rows.  Row order is source order.
PATENT_ROWS = [
    ("04123456", "A title\t", "2019-02-05"),
    ("10000001", None, "2019-02-30"),
    ("04123456", "Correction", "2020-01-07"),
    ("D512345", "  Padded  ", "2019-6-4"),
    ("PP0001", 'Say "hi"\nnext', "2021-03-02 00:00:00"),
    ("10000002", "Ok", "2021-03-02"),
    ("10000002", "Ok", "2021-03-02"),
]
INVENTOR_ROWS = [
    ("04123456", 0, "fl1", " Ann\t", "Lee" + NBSP, "L1"),
    ("04123456", 1, "fl2", None, None, "L2"),
    ("10000002", 0, "fl1", "ANN", "LEE", "L3"),
    (None, 0, "fl3", "Bo", None, None),
    ("10000002", 1, None, "X", "Y", "L1"),
    ("99999999", 0, "fl4", "李", "雷", "L9"),
    ("04123456", 0, "fl1", " Ann\t", "Lee" + NBSP, "L1"),
]
LOCATION_ROWS = [("L1", "US"), ("L2", "NA"), ("L1", "CA"), ("L3", None), ("L3", "DE")]
ASSIGNEE_ROWS = [
    ("04123456", 0, "c1", "Acme Corp"),
    ("04123456", 1, "c2", None),
    ("10000002", 0, "c1", "ACME corp."),
    ("99999999", 0, "c3", "Zeta"),
    (None, 0, "c4", "NoPatent"),
]


def table(names, rows):
    return pa.table({n: [r[i] for r in rows] for i, n in enumerate(names)})


@pytest.fixture(scope="module")
def fixture_dir(tmp_path_factory):
    root = str(tmp_path_factory.mktemp("fixture"))
    pq.write_table(table(["patent_id", "patent_title", "patent_date"], PATENT_ROWS),
                   os.path.join(root, f"{ex.PATENT}.parquet"))
    pq.write_table(table(["patent_id", "inventor_sequence", "inventor_id", "disambig_inventor_name_first",
                          "disambig_inventor_name_last", "location_id"], INVENTOR_ROWS),
                   os.path.join(root, f"{ex.INVENTOR}.parquet"))
    pq.write_table(table(["location_id", "disambig_country"], LOCATION_ROWS),
                   os.path.join(root, f"{ex.LOCATION}.parquet"))
    pq.write_table(table(["patent_id", "assignee_sequence", "assignee_id", "disambig_assignee_organization"],
                         ASSIGNEE_ROWS), os.path.join(root, f"{ex.ASSIGNEE}.parquet"))
    return root


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_patents(spark, fixture_dir):
    assert as_set(q.build_patents(spark, fixture_dir)) == {
        ("04123456", "A title\t", "Abstract available", "2019-02-05", 2019),
        ("10000001", "Unknown", "Abstract available", None, 0),
        ("D512345", "  Padded  ", "Abstract available", None, 0),
        ("PP0001", 'Say "hi"\nnext', "Abstract available", None, 0),
        ("10000002", "Ok", "Abstract available", "2021-03-02", 2021),
    }


def test_inventors_and_companies(spark, fixture_dir):
    assert as_set(q.build_inventors(spark, fixture_dir)) == {
        ("fl1", "Ann\t Lee", "US"), ("fl2", "", "NA"), ("fl3", "Bo", "Unknown"), ("fl4", "李 雷", "Unknown")}
    assert as_set(q.build_companies(spark, fixture_dir)) == {
        ("c1", "Acme Corp"), ("c2", "Unknown"), ("c3", "Zeta"), ("c4", "NoPatent")}
    assert as_set(q.location_country_lookup(spark, fixture_dir)) == {("L1", "US"), ("L2", "NA"), ("L3", "Unknown")}


def test_bridge_pairs_every_inventor_with_every_company(spark, fixture_dir):
    assert as_set(q.build_relationships(spark, fixture_dir)) == {
        ("04123456", "fl1", "c1"), ("04123456", "fl1", "c2"), ("04123456", "fl2", "c1"), ("04123456", "fl2", "c2"),
        ("10000002", "fl1", "c1"), ("99999999", "fl4", "c3")}
    outer = as_set(q.build_relationships_outer(spark, fixture_dir))
    assert len(outer) == 6


def test_rankings_order_and_ties(spark, fixture_dir):
    assert [tuple(r) for r in q.top_inventors(spark, fixture_dir).collect()] == [
        ("Ann\t Lee", 2), ("李 雷", 1), ("", 1)]
    assert [tuple(r) for r in q.top_companies(spark, fixture_dir).collect()] == [
        ("Acme Corp", 2), ("Zeta", 1), ("Unknown", 1)]
    assert [tuple(r) for r in q.top_countries(spark, fixture_dir).collect()] == [("US", 2), ("NA", 1)]
    assert [tuple(r) for r in q.inventor_rank(spark, fixture_dir).collect()] == [
        ("Ann\t Lee", 2, 1), ("李 雷", 1, 2), ("", 1, 2)]
    assert [tuple(r) for r in q.inventor_share(spark, fixture_dir).collect()] == [
        ("Ann\t Lee", 2, 50.0), ("李 雷", 1, 25.0), ("", 1, 25.0)]


def test_audits(spark, fixture_dir):
    assert as_set(q.audit_foreign_keys(spark, fixture_dir)) == {
        ("patent_id", 1), ("inventor_id", 0), ("company_id", 0)}
    # L3 has one non-null country (its first row is null), so it is no conflict.
    assert as_set(q.location_country_conflicts(spark, fixture_dir)) == {("L1", "US", 2)}
    assert as_set(q.inventor_name_conflicts(spark, fixture_dir)) == {("fl1", "Ann\t Lee", 2)}


def test_first_row_follows_path_order_across_files(spark, tmp_path):
    """Files are read in ascending path order whatever their write order."""
    folder = tmp_path / f"{ex.PATENT}.parquet"
    folder.mkdir()
    pq.write_table(table(["patent_id", "patent_title", "patent_date"], [("1", "late", "2020-01-07")]),
                   str(folder / "part-2.parquet"))
    pq.write_table(table(["patent_id", "patent_title", "patent_date"],
                         [("2", "b-first", "2019-01-01"), ("1", "early", "2019-01-08")]),
                   str(folder / "part-1.parquet"))
    got = as_set(cur.build_patents(ex.read_one(spark, str(tmp_path), ex.PATENT)).select("patent_id", "title"))
    assert got == {("1", "early"), ("2", "b-first")}


def test_results_do_not_depend_on_partitioning(spark, fixture_dir):
    raw_inv = ex.read_one(spark, fixture_dir, ex.INVENTOR)
    raw_asg = ex.read_one(spark, fixture_dir, ex.ASSIGNEE)
    loc = ex.read_one(spark, fixture_dir, ex.LOCATION)

    def counts(inv, asg):
        bridge = cur.Bridge.from_links(cur.inventor_links(inv), cur.company_links(asg))
        return as_set(rk.inventor_name_counts(bridge, cur.build_inventors(inv, loc)))

    assert counts(raw_inv, raw_asg) == counts(raw_inv.repartition(5), raw_asg.repartition(3))


def test_fallbacks_for_missing_columns(spark, tmp_path):
    pq.write_table(pa.table({"patent_id": ["7", "7"]}), str(tmp_path / f"{ex.PATENT}.parquet"))
    pq.write_table(pa.table({"patent_id": ["7"], "inventor_id": ["i"]}), str(tmp_path / f"{ex.INVENTOR}.parquet"))
    pq.write_table(pa.table({"patent_id": ["7"], "assignee_id": ["a"]}), str(tmp_path / f"{ex.ASSIGNEE}.parquet"))
    d = str(tmp_path)
    assert as_set(q.build_patents(spark, d)) == {("7", "Patent 7", "Abstract available", None, 2020)}
    assert as_set(q.build_inventors(spark, d)) == {("i", "Inventor_i", "Unknown")}
    assert as_set(q.build_companies(spark, d)) == {("a", "Unknown")}
    assert ex.read_optional(spark, str(tmp_path / "absent.parquet")) is None


@pytest.mark.parametrize("n", [10, 2, 3, 50])
def test_preview_is_part_of_the_details(spark, fixture_dir, small_dir, n):
    for d in (fixture_dir, small_dir):
        bridge = q._bridge(spark, d)
        args = (bridge.rows, q._patents(spark, d), q._inventors(spark, d), q._companies(spark, d))
        full = [tuple(r) for r in rk.patent_details(cur.Bridge.from_table(args[0]), *args[1:]).collect()]
        got = [tuple(r) for r in rk.details_preview(*args, n=n).collect()]
        assert len(got) == min(n, len(full))
        remaining = list(full)
        for row in got:
            remaining.remove(row)
