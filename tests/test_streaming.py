"""Streaming counts over hand-made appended files: first rows win across
batches and restarts, repeats count once, and a replayed batch is not
written twice."""

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from patentscope.streaming import streams
from patentscope.streaming.update_log import UpdateLog


def append_file(folder, name, columns, arrival):
    """Write one Parquet file and give it a modification time that fixes its
    arrival order."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    pq.write_table(pa.table(columns), path)
    os.utime(path, (arrival, arrival))


def patents(ids, dates):
    """Made-up patent rows for the test."""
    return {"patent_id": ids, "patent_date": dates, "patent_type": ["utility"] * len(ids)}


@pytest.fixture()
def folders(tmp_path):
    return str(tmp_path / "source"), str(tmp_path / "out")


def test_yearly_grants_first_row_wins_across_restarts(spark, folders):
    source, out = folders
    base = time.time() - 1000
    # Within one file the first row of p1 (2019) wins over its correction.
    append_file(source, "a.parquet", patents(["p1", "p1", "p2"], ["2019-01-01", "2020-01-07", "2019-02-30"]), base)
    append_file(source, "b.parquet", patents(["p3", "p1"], ["2019-06-04", "2021-01-05"]), base + 1)
    streams.stream_yearly_grants(spark, source, out, files_per_batch=1).awaitTermination()
    first = {r["year"]: r["patent_count"] for r in streams.current_yearly_grants_at(spark, out).collect()}
    assert first == {2019: 2}
    # After a stop: a late patent from 2005, a repeat of p3 and an exact repeat of p2.
    append_file(source, "c.parquet", patents(["p4", "p3", "p2"], ["2005-03-01", "2024-01-02", "2019-02-30"]),
                base + 2)
    streams.stream_yearly_grants(spark, source, out, files_per_batch=1).awaitTermination()
    rows = streams.current_yearly_grants_at(spark, out).collect()
    assert [(r["year"], r["patent_count"]) for r in rows] == [(2005, 1), (2019, 2)]


def test_yearly_grants_need_no_state_per_task(spark, folders):
    source, out = folders
    append_file(source, "a.parquet", patents(["p1", "p2"], ["2019-01-01", "2019-02-05"]), time.time() - 1000)
    query = streams.stream_yearly_grants(spark, source, out)
    query.awaitTermination()
    assert query.lastProgress["numInputRows"] == 2 and not query.lastProgress["stateOperators"]


def test_a_batch_stopped_before_its_counts_counts_once(spark, folders, monkeypatch):
    known, log = streams.first_patents(f"{folders[1]}/patents"), streams.yearly_grants_log(f"{folders[1]}/counts")
    sink = streams.yearly_grants_sink(known, log)
    schema = "patent_id string, year int, _file string, _row long"
    sink(spark.createDataFrame([("p1", 2019, "a", 0)], schema), 0)
    batch = spark.createDataFrame([("p2", 2021, "b", 2), ("p2", 2020, "b", 1), ("p1", 2022, "b", 0)], schema)
    with monkeypatch.context() as stopped:
        stopped.setattr(log, "write_batch", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            sink(batch, 1)
    for _ in range(2):
        sink(batch, 1)
    assert {r["year"]: r["patent_count"] for r in log.summed(spark, "patent_count").collect()} == {2019: 1, 2020: 1}


def test_assignee_counts_count_distinct_pairs(spark, folders):
    source, out = folders
    base = time.time() - 1000
    cols = ["patent_id", "assignee_id", "assignee_sequence"]
    append_file(source, "a.parquet", dict(zip(cols, [["p1", "p1", "p2", None], ["c1", "c1", "c1", "c2"],
                                                     [0, 0, 0, 0]])), base)
    append_file(source, "b.parquet", dict(zip(cols, [["p1", "p3", "p3"], ["c1", "c2", None], [0, 0, 1]])), base + 1)
    streams.stream_assignee_patent_counts(spark, source, out, files_per_batch=1).awaitTermination()
    got = {r["company_id"]: r["patent_count"] for r in streams.current_assignee_patent_counts(spark, out).collect()}
    assert got == {"c1": 2, "c2": 1}


def test_cpc_counts_count_rows_including_repeats(spark, folders):
    source, out = folders
    base = time.time() - 1000
    append_file(source, "a.parquet", {"patent_id": ["p1", "p1", "p2"], "cpc_section": ["G", "G", None]}, base)
    append_file(source, "b.parquet", {"patent_id": ["p3"], "cpc_section": ["H"]}, base + 1)
    streams.stream_cpc_section_counts(spark, source, out, files_per_batch=1).awaitTermination()
    append_file(source, "c.parquet", {"patent_id": ["p4", "p5"], "cpc_section": ["G", "Y"]}, base + 2)
    streams.stream_cpc_section_counts(spark, source, out, files_per_batch=1).awaitTermination()
    rows = streams.current_cpc_section_counts(spark, out).collect()
    assert [(r["cpc_section"], r["count"]) for r in rows] == [("G", 3), ("H", 1), ("Y", 1)]


def test_replayed_batch_is_written_once(spark, tmp_path):
    log = UpdateLog(str(tmp_path / "log"), ["cpc_section"], streams.CPC_SCHEMA)
    batch = spark.createDataFrame([("G", 2), ("H", 1)], streams.CPC_SCHEMA)
    log.write_batch(batch, 0)
    log.write_batch(batch, 0)
    log.write_batch(spark.createDataFrame([("G", 5)], streams.CPC_SCHEMA), 1)
    assert log.log(spark).count() == 3
    assert sorted(tuple(r) for r in log.latest(spark).collect()) == [("G", 5), ("H", 1)]


def test_compacted_log_reads_the_same(spark, tmp_path):
    log = UpdateLog(str(tmp_path / "log"), ["year"], streams.YEARLY_SCHEMA)
    for batch_id, rows in enumerate([[(2019, 2), (2020, 1)], [(2019, 1)], [(2021, 4)]]):
        log.write_batch(spark.createDataFrame(rows, streams.YEARLY_SCHEMA), batch_id)
    before = sorted(tuple(r) for r in log.summed(spark, "patent_count").collect())
    log.compact(spark, log.last_batch(spark), summed_value="patent_count")
    log.write_batch(spark.createDataFrame([(2020, 5)], streams.YEARLY_SCHEMA), 3)
    after = sorted(tuple(r) for r in log.summed(spark, "patent_count").collect())
    assert before == [(2019, 3), (2020, 1), (2021, 4)]
    assert after == [(2019, 3), (2020, 6), (2021, 4)]


def test_compacted_latest_values(spark, tmp_path):
    log = UpdateLog(str(tmp_path / "log"), ["cpc_section"], streams.CPC_SCHEMA)
    log.write_batch(spark.createDataFrame([("G", 2), ("H", 1)], streams.CPC_SCHEMA), 0)
    log.write_batch(spark.createDataFrame([("G", 5)], streams.CPC_SCHEMA), 1)
    log.write_batch(spark.createDataFrame([("H", 3)], streams.CPC_SCHEMA), 2)
    log.compact(spark, 1)
    assert sorted(tuple(r) for r in log.latest(spark).collect()) == [("G", 5), ("H", 3)]


def test_patents_meet_their_owners_in_any_order(spark, tmp_path):
    left, right, out = (str(tmp_path / name) for name in ("patents", "assignees", "out"))
    base = time.time() - 1000
    # p1 comes before its owner and is corrected later, p2 comes after; p3 has no owner, p9 never comes.
    append_file(left, "a.parquet", patents(["p1", "p3", None], ["2019-01-01", "2019-01-08", "2019-01-08"]), base)
    append_file(right, "a.parquet", {"patent_id": ["p2", "p9", "p2", None], "assignee_id": ["c1", "c1", "c1", "c2"]}, base)
    streams.stream_patent_owners(spark, left, right, out, 1).awaitTermination()
    assert streams.current_patent_owners(spark, out).count() == 0
    append_file(left, "b.parquet", patents(["p2", "p1"], ["2019-02-30", "2020-01-07"]), base + 1)
    append_file(right, "b.parquet", {"patent_id": ["p1", "p1", "p2", "p1"], "assignee_id": ["c2", "c1", "c1", None]}, base + 1)
    streams.stream_patent_owners(spark, left, right, out, 1).awaitTermination()
    assert {tuple(r) for r in streams.current_patent_owners(spark, out).collect()} == {
        ("p1", "c2", "2019-01-01", 2019), ("p1", "c1", "2019-01-01", 2019), ("p2", "c1", None, 0)}
