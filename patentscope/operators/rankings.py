"""Per-entity patent counts and the rankings built on them.

Counts are distinct patents per inventor name, company name or inventor
country over the bridge.  Distinct counting is planned by Spark in two
shuffles -- first on (group, patent), then on group alone with partial
counts -- so a group holding a third of all rows never lands whole in one
task.  Rankings then order by count descending with ties broken by the key
descending, and cut with ``limit`` (a top-k sort, not a global sort).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patentscope.functions.columns import percent_half_up
from patentscope.operators.curation import UNKNOWN, Bridge
from patentscope.operators.dedup import first_by_key
from patentscope.operators.skew import key_load, salted_join
from patentscope.session import checkpointed
from patentscope.sources.extracts import SEQ


def inventor_pairs_with(bridge: Bridge, inventors: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Bridge (patent_id, inventor_id) pairs with ``columns`` of the
    inventor attached; a prolific inventor's pairs are split across tasks."""
    pairs = bridge.inventor_patents
    load = bridge.inventor_load if bridge.inventor_load is not None else key_load(pairs, "inventor_id")
    return salted_join(pairs, inventors.select("inventor_id", *columns), "inventor_id", load, ["patent_id"])


def company_pairs_with(bridge: Bridge, companies: DataFrame, columns: Sequence[str] = ("name",)) -> DataFrame:
    """Bridge (patent_id, company_id) pairs with ``columns`` of the company
    attached; a large company's pairs are split across tasks."""
    pairs = bridge.company_patents
    load = bridge.company_load if bridge.company_load is not None else key_load(pairs, "company_id")
    return salted_join(pairs, companies.select("company_id", *columns), "company_id", load, ["patent_id"])


def inventor_name_counts(bridge: Bridge, inventors: DataFrame, by: str = "name") -> DataFrame:
    """Distinct bridge patents per inventor ``name`` (namesakes merge) or per
    ``inventor_id`` (``by='id'``)."""
    pairs = bridge.inventor_patents
    if by == "id":
        return pairs.groupBy("inventor_id").agg(F.count_distinct("patent_id").alias("patent_count"))
    named = inventor_pairs_with(bridge, inventors, ["name"])
    return named.groupBy("name").agg(F.count_distinct("patent_id").alias("patent_count"))


def company_name_counts(bridge: Bridge, companies: DataFrame) -> DataFrame:
    """Distinct bridge patents per company name; 'Unknown' is a name too."""
    named = company_pairs_with(bridge, companies)
    return named.groupBy("name").agg(F.count_distinct("patent_id").alias("patent_count"))


def inventor_countries(bridge: Bridge, inventors: DataFrame) -> DataFrame:
    """(patent_id, country) for bridge inventors with a known country."""
    known = inventors.where(F.col("country") != UNKNOWN).select("inventor_id", "country")
    return inventor_pairs_with(bridge, known, ["country"]).select("patent_id", "country")


def country_counts(bridge: Bridge, inventors: DataFrame) -> DataFrame:
    """Distinct bridge patents per known inventor country."""
    return (inventor_countries(bridge, inventors).groupBy("country")
            .agg(F.count_distinct("patent_id").alias("patent_count")))


def top_k(df: DataFrame, measure: str = "patent_count", key: str | Sequence[str] = "name", k: int = 10) -> DataFrame:
    """The k rows with the largest ``measure``; ties by ``key`` descending."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.orderBy(F.desc(measure), *[F.desc(c) for c in keys]).limit(k)


def ordered_top_k(df: DataFrame, measure: str = "patent_count", key: str = "name", k: int = 10,
                  position: str = "position") -> DataFrame:
    """Top k with an explicit 1..k ``position`` column (ties get different
    positions).  The window runs over at most k rows."""
    top = top_k(df, measure, key, k)
    w = Window.orderBy(F.desc(measure), F.desc(key))
    return top.withColumn(position, F.row_number().over(w).cast("int"))


def share_of_all(counts: DataFrame, key: str = "name", k: int = 10) -> DataFrame:
    """Top k with each count as a percentage of the sum over *all* rows.

    The total is a scalar subquery (one value), not a window over every
    name."""
    total = counts.select(F.sum("patent_count").alias("s")).scalar()
    top = top_k(counts, "patent_count", key, k).withColumn("_total", total)
    return (top.select(key, "patent_count", percent_half_up("patent_count", "_total").alias("percentage"))
            .orderBy(F.desc("patent_count"), F.desc(key)))


def rank_with_gaps(counts: DataFrame, key: str = "name", k: int = 10) -> DataFrame:
    """Top k with ``rank`` = 1 + number of rows with a larger count.

    Ranking the top k alone gives the same ranks as ranking every row: a
    row's rank depends only on rows with larger counts, all of which are in
    the top k.  Exactly k rows are returned even across a tie."""
    top = top_k(counts, "patent_count", key, k)
    w = Window.orderBy(F.desc("patent_count"))
    return (top.withColumn("rank", F.rank().over(w).cast("int"))
            .select(key, "patent_count", "rank").orderBy("rank", F.desc(key)))


def share_within_top(counts: DataFrame, key: str = "name", k: int = 10) -> DataFrame:
    """Top k with each count as a percentage of the top k's own sum."""
    top = top_k(counts, "patent_count", key, k)
    w = Window.partitionBy()
    return (top.withColumn("_total", F.sum("patent_count").over(w))
            .select(key, "patent_count", percent_half_up("patent_count", "_total").alias("percentage"))
            .orderBy(F.desc("patent_count"), F.desc(key)))


def position_in_top(counts: DataFrame, key: str = "name", k: int = 10) -> DataFrame:
    """Top k numbered 1..k in ranking order."""
    return ordered_top_k(counts, "patent_count", key, k).select("position", key, "patent_count").orderBy("position")


def top_vs_rest(counts: DataFrame, key: str, head: int, top_label: str, rest_label: str) -> DataFrame:
    """The summed counts of the first ``head`` rows against all the others,
    each with its half-up percentage of the whole."""
    top = top_k(counts, "patent_count", key, head)
    top_sum = top.select(F.coalesce(F.sum("patent_count"), F.lit(0)).alias("s")).scalar()
    all_sum = counts.select(F.coalesce(F.sum("patent_count"), F.lit(0)).alias("s")).scalar()
    spark = counts.sparkSession
    rows = spark.range(1).select(
        F.explode(F.array(
            F.struct(F.lit(top_label).alias("category"), top_sum.cast("long").alias("patents")),
            F.struct(F.lit(rest_label).alias("category"), (all_sum - top_sum).cast("long").alias("patents")),
        )).alias("r")).select("r.*")
    return rows.withColumn("_total", all_sum.cast("long")).select(
        "category", "patents", percent_half_up("patents", "_total").alias("percentage"))


def top_within_groups(df: DataFrame, group: str, key: str, measure: str = "patent_count", k: int = 5) -> DataFrame:
    """The first k rows of every group, ordered by ``measure`` descending and
    ``key`` descending, numbered 1..k.

    ``row_number() <= k`` is planned with a partial per-group limit before the
    shuffle, so even the largest group sends at most k rows per task."""
    w = Window.partitionBy(group).orderBy(F.desc(measure), F.desc(key))
    ranked = df.withColumn("position", F.row_number().over(w))
    return ranked.where(F.col("position") <= k).select(group, F.col("position").cast("int"), key, measure)


def leaders(rankings: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """One row per (category, counts, key column): the first row of that
    ranking, with the key in column ``name``.  Empty rankings give no row."""
    parts = [top_k(counts, "patent_count", key, 1).select(F.lit(category).alias("category"),
                                                          F.col(key).alias("name"), "patent_count")
             for category, counts, key in rankings]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def entity_totals(patents: DataFrame, inventors: DataFrame, companies: DataFrame) -> DataFrame:
    """One row with the row counts of the three entity tables."""
    spark = patents.sparkSession
    return spark.range(1).select(patents.select(F.count("*")).scalar().alias("total_patents"),
                                 inventors.select(F.count("*")).scalar().alias("total_inventors"),
                                 companies.select(F.count("*")).scalar().alias("total_companies"))


def patent_details(bridge: Bridge, patents: DataFrame, inventors: DataFrame, companies: DataFrame) -> DataFrame:
    """Every bridge row whose patent is curated, with the patent title and
    the inventor and company names.

    Names are attached to the two link tables, and titles come last: no title
    passes through the joins on inventors and companies."""
    people = inventor_pairs_with(bridge, inventors, ["name"]).select("patent_id", F.col("name").alias("inventor_name"))
    owners = company_pairs_with(bridge, companies).select("patent_id", F.col("name").alias("company_name"))
    rows = people.join(owners, "patent_id").join(patents.select("patent_id", "title"), "patent_id")
    return rows.select("patent_id", "title", "inventor_name", "company_name")


def owner_kind_counts(bridge: Bridge, raw_assignee: DataFrame) -> DataFrame:
    """Per owner kind (``assignee_type`` of each assignee's first row; NULL
    when unknown): companies with bridge patents and their distinct bridge
    patents."""
    kinds = first_by_key(raw_assignee.select(F.col("assignee_id").cast("string").alias("company_id"),
                                             "assignee_type", SEQ), ["company_id"], ["assignee_type"])
    rows = company_pairs_with(bridge, kinds, ["assignee_type"])
    return rows.groupBy("assignee_type").agg(F.count_distinct("company_id").alias("companies"),
                                             F.count_distinct("patent_id").alias("patent_count"))


def details_preview(relationships: DataFrame, patents: DataFrame, inventors: DataFrame, companies: DataFrame,
                    n: int = 10) -> DataFrame:
    """Any ``min(n, N)`` rows of ``patent_details`` (N its row count)
    without joining the whole bridge.

    A few bridge rows are stored and joined to the titles and names of their ids
    only.  While too few of them have a curated patent, sixteen times as many
    are taken, up to the whole bridge."""
    wanted = 4 * n
    while True:
        rows = checkpointed(relationships.select("patent_id", "inventor_id", "company_id").limit(wanted))
        details = rows
        for table, key, name, column in ((patents, "patent_id", "title", "title"), (inventors, "inventor_id", "name", "inventor_name"),
                                         (companies, "company_id", "name", "company_name")):
            ids = rows.select(key).distinct()
            details = details.join(table.join(ids, key, "left_semi").select(key, F.col(name).alias(column)), key)
        found = checkpointed(details.select("patent_id", "title", "inventor_name", "company_name").limit(n))
        if found.count() >= n or rows.count() < wanted:
            return found
        wanted *= 16
