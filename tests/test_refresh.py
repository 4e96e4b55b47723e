"""Incremental refresh ends equal to a full curation of all rows, across
stops, late locations, corrections and links arriving in different batches."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from patentscope.operators import curation as cur
from patentscope.plans import refresh
from patentscope.sources import extracts as ex
from tests.compare import sorted_repr

P, I, A, L = ex.PATENT, ex.INVENTOR, ex.ASSIGNEE, ex.LOCATION


def patents(rows):
    return {"patent_id": [r[0] for r in rows], "patent_title": [r[1] for r in rows],
            "patent_date": [r[2] for r in rows]}


def inventors(rows):
    keys = ["patent_id", "inventor_id", "disambig_inventor_name_first", "disambig_inventor_name_last", "location_id"]
    return {k: [r[i] for r in rows] for i, k in enumerate(keys)}


def assignees(rows):
    keys = ["patent_id", "assignee_id", "disambig_assignee_organization"]
    return {k: [r[i] for r in rows] for i, k in enumerate(keys)}


def locations(rows):
    return {"location_id": [r[0] for r in rows], "disambig_country": [r[1] for r in rows]}


# Invented rows: a correction and a repeat of a patent, a location that
# arrives after its inventors and is later listed again with another
# country, and links of one patent spread over two batches.
BATCHES = [
    {P: patents([("p1", "First", "2019-01-01")]),
     I: inventors([("p1", "i1", "Ann", "Lee", "L1"), ("p2", "i2", "Bo", None, "L2")]),
     A: assignees([("p1", "c1", "Acme")])},
    {P: patents([("p1", "Corrected", "2020-01-07"), ("p2", "Second", "2019-05-05")]),
     L: locations([("L1", "US"), ("L2", "NA")]),
     I: inventors([("p1", "i3", "Cy", "Do", "L1")]),
     A: assignees([("p2", "c2", "Zeta"), ("p1", "c1", "ACME")])},
    {L: locations([("L1", "CA"), ("L3", None)]),
     I: inventors([("p1", "i1", "ann", "lee", "L3"), ("p3", "i4", None, None, "L3")]),
     A: assignees([("p3", "c3", None), ("p3", "c1", "Acme")]),
     P: patents([("p2", "Again", "2019-05-05")])},
]


def write_batches(root):
    """Batch folders, plus the same rows as one folder per table whose files
    sort in batch order (the full input)."""
    folders = []
    for i, batch in enumerate(BATCHES):
        folder = os.path.join(root, f"batch_{i:03d}")
        for table, cols in batch.items():
            os.makedirs(os.path.join(folder, f"{table}.parquet"))
            pq.write_table(pa.table(cols), os.path.join(folder, f"{table}.parquet", "part-0.parquet"))
            full = os.path.join(root, "full", f"{table}.parquet")
            os.makedirs(full, exist_ok=True)
            pq.write_table(pa.table(cols), os.path.join(full, f"part-{i:03d}.parquet"))
        folders.append(folder)
    return folders, os.path.join(root, "full")


def full_tables(spark, full_dir):
    raw = ex.read_batch(spark, full_dir)
    c = cur.curate(raw.patent, raw.inventor, raw.assignee, raw.location)
    return {"patents": c.patents, "inventors": c.inventors, "companies": c.companies,
            "patent_relationships": c.relationships}


def assert_tables_equal(got, want):
    for name in want:
        assert sorted_repr(tuple(r) for r in got[name].collect()) == \
            sorted_repr(tuple(r) for r in want[name].collect()), name


def test_refresh_equals_full_curation_with_a_stop(spark, tmp_path):
    folders, full_dir = write_batches(str(tmp_path))
    state_dir = str(tmp_path / "state")
    first = refresh.refresh_curated_tables(spark, folders, state_dir, max_batches=1)
    assert {r["table_name"]: r["row_count"] for r in first.collect()}["patent_relationships"] == 1
    counts = refresh.refresh_curated_tables(spark, folders, state_dir)
    state = refresh.RefreshState(spark, state_dir)
    want = full_tables(spark, full_dir)
    assert_tables_equal(refresh.current_tables(state), want)
    assert {r["table_name"]: r["row_count"] for r in counts.collect()} == {k: v.count() for k, v in want.items()}
    inventors = {r["inventor_id"]: (r["name"], r["country"]) for r in want["inventors"].collect()}
    assert inventors == {"i1": ("Ann Lee", "US"), "i2": ("Bo", "NA"), "i3": ("Cy Do", "US"), "i4": ("", "Unknown")}


def test_interrupted_batch_is_redone_once(spark, tmp_path):
    folders, full_dir = write_batches(str(tmp_path))
    state_dir = str(tmp_path / "state")
    refresh.refresh_curated_tables(spark, folders, state_dir, max_batches=1)
    state = refresh.RefreshState(spark, state_dir)
    raw = ex.read_batch(spark, folders[1])
    # A stop after the batch's new patents were written, before its commit.
    new = cur.build_patents(raw.patent).join(state.table("patents", before=1).select("patent_id"), "patent_id",
                                             "left_anti")
    state.append("patents", 1, new)
    assert state.table("patents").count() == 1
    refresh.refresh_curated_tables(spark, folders, state_dir)
    assert_tables_equal(refresh.current_tables(state), full_tables(spark, full_dir))


def test_merged_batches_must_be_a_prefix(spark, tmp_path):
    folders, _ = write_batches(str(tmp_path))
    state_dir = str(tmp_path / "state")
    refresh.refresh_curated_tables(spark, folders, state_dir, max_batches=1)
    try:
        refresh.refresh_curated_tables(spark, folders[1:], state_dir)
    except ValueError:
        return
    raise AssertionError("a reordered batch list was accepted")
