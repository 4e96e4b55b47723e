"""Published names are never without contents, and stored links join without a shuffle."""

import threading

from patentscope import queries as q
from patentscope.plans import links
from patentscope.sources import extracts, sinks


def test_readers_find_old_or_new_contents(spark, tmp_path):
    for n in (10, 20):
        spark.range(n).write.parquet(str(tmp_path / str(n)))
    sinks.publish_table(spark, "never_missing", str(tmp_path / "10"))
    seen, failed, done = set(), [], threading.Event()

    def read():
        while not done.is_set():
            try:
                seen.add(spark.table("never_missing").count())
            except Exception as err:  # any failure of a reader is what this test looks for
                failed.append(err)

    reader = threading.Thread(target=read)
    reader.start()
    for i in range(60):
        sinks.publish_table(spark, "never_missing", str(tmp_path / ("20" if i % 2 else "10")))
    done.set()
    reader.join()
    assert not failed and seen <= {10, 20} and seen


def test_stored_links_join_without_a_shuffle(spark, small_dir, tmp_path):
    args = spark, q.inventor_links(spark, small_dir), q.company_links(spark, small_dir), str(tmp_path)
    first = links.publish_link_tables(*args, database="links_db").collect()
    assert links.publish_link_tables(*args, database="links_db").collect() == first  # a rerun replaces them
    joined = links.joined_links(spark, "links_db")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == q.build_relationships(spark, small_dir).count()


def test_source_order_of_many_files(spark, tmp_path):
    """Rows are ordered by file path, then by position, and no join ranks the files."""
    for part in (2, 0, 1):
        spark.range(part * 100, part * 100 + 100, 1, 1).write.parquet(str(tmp_path / f"t/part={part}"))
    found = extracts.read_parquet_extract(spark, str(tmp_path / "t"))
    assert [r["id"] for r in found.orderBy("_seq").collect()] == list(range(300))
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
