"""Numbered batches survive a write that stopped half way."""

from patentscope.sources.batches import BatchTable


def test_an_unfinished_write_is_redone_in_full(spark, tmp_path):
    table = BatchTable(str(tmp_path / "t"), "x long", "batch")
    assert table.read(spark).count() == 0
    table.write(spark.range(2).toDF("x"), 0)
    # A stopped attempt: one of two rows has landed and no marker names it.
    spark.createDataFrame([(7,)], "x long").write.parquet(f"{table.path}/batch=1/attempt=stopped")
    assert sorted(r["x"] for r in table.read(spark).collect()) == [0, 1]
    assert not table.has(spark, 1)
    for _ in range(2):  # the second time is a replay
        table.write(spark.createDataFrame([(7,), (8,)], "x long"), 1)
    assert sorted(map(tuple, table.read(spark).collect())) == [(0, 0), (1, 0), (7, 1), (8, 1)]
