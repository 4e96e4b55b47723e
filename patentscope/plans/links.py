"""Link tables stored for joining.

Both tables are bucketed by patent_id: rows of one patent lie in buckets of one number, so
jobs that join the tables, whenever they run, read matching buckets side by side and
shuffle neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patentscope.operators import curation as cur
from patentscope.sources import sinks


def store_links(links: DataFrame, table: str, path: str, buckets: int) -> None:
    """Write ``links`` to ``path`` as the new catalog table ``table``, in ``buckets``
    buckets by patent_id with one sorted file each."""
    dealt = links.repartition(buckets, "patent_id")
    dealt.write.bucketBy(buckets, "patent_id").sortBy("patent_id").option("path", path).format("parquet").saveAsTable(table)


def joined_links(spark: SparkSession, database: str | None = None) -> DataFrame:
    """The bridge (patent_id, inventor_id, company_id) from the published link tables."""
    inventors, companies = (spark.table(sinks.qualified(database, t)) for t in ("inventor_links", "company_links"))
    # A merge join keeps to the buckets even where one side would fit a broadcast.
    return cur.build_relationships(inventors.hint("merge"), companies)


def publish_link_tables(spark: SparkSession, inventor_links: DataFrame, company_links: DataFrame, out_dir: str,
                        buckets: int | None = None, database: str | None = None) -> DataFrame:
    """Publish both link tables as ``[database.]inventor_links`` and ``company_links``;
    (table_name, row_count) of each and of their join, ``patent_relationships``.

    Every run stores tables of its own, and the two names are views that are repointed
    once both are complete.  ``buckets`` defaults to the session's shuffle partitions;
    tables only join without a shuffle if they have equally many."""
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    run_id = sinks.new_run_id()
    sinks.ensure_database(spark, database)
    stored = {}
    for name, links in (("inventor_links", inventor_links), ("company_links", company_links)):
        stored[name] = sinks.qualified(database, f"{name}_{run_id.replace('-', '_').lower()}")
        store_links(links, stored[name], f"{sinks.run_dir(out_dir, run_id)}/{name}", buckets)
    for name, table in stored.items():
        sinks.point_view(spark, sinks.qualified(database, name), f"SELECT * FROM {table}")
    counts = [(name, spark.table(table).count()) for name, table in stored.items()]
    counts.append(("patent_relationships", joined_links(spark, database).count()))
    return sinks.write_manifest(spark, sinks.run_dir(out_dir, run_id), counts, "table_name", "row_count")
