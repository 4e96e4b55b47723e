"""Collaboration networks: shared-patent pairs and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentscope.operators.components import component_labels
from patentscope.session import checkpointed

# Patents with more members than this are "heavy": their pairs are not
# enumerated wholesale, only those that are also linked through another
# patent (see ``shared_pairs``).
HEAVY_GROUP = 1_000


def _pairs_within(members: DataFrame, group: list[str], member: str) -> DataFrame:
    """(a, b, *group) for every two members a < b of each group."""
    left = members.select(*group, F.col(member).alias("a"))
    right = members.select(*group, F.col(member).alias("b"))
    return left.join(right, group).where(F.col("a") < F.col("b"))


def shared_pairs(links: DataFrame, member: str, min_shared: int = 2, heavy: int = HEAVY_GROUP) -> DataFrame:
    """Pairs of members (a < b) linked to at least ``min_shared`` common
    patents, with the exact number of shared patents.

    ``links`` holds distinct (patent_id, member) rows.  Patents with at most
    ``heavy`` members emit their pairs and the pair counts are aggregated
    map-side.  A heavy patent h never emits all its pairs when a pair needs a
    second patent: its pairs are found through each other patent q sharing
    members with it, as pairs within h n q (each of which then shares both h
    and q, so is a result row).  The count of a pair is its light patents
    plus the distinct heavy patents seen for it.
    """
    links = links.select("patent_id", F.col(member).alias("m")).distinct()
    sizes = links.groupBy("patent_id").agg(F.count("*").alias("size"))
    sized = links.join(sizes, "patent_id")
    light = sized.where(F.col("size") <= heavy).select("patent_id", "m")
    heavy_links = sized.where(F.col("size") > heavy).select(F.col("patent_id").alias("h"), "m")

    light_counts = _pairs_within(light, ["patent_id"], "m").groupBy("a", "b").agg(F.count("*").alias("c_light"))

    if min_shared <= 1:
        heavy_pairs = _pairs_within(heavy_links, ["h"], "m").select("a", "b", "h")
    else:
        other = links.select(F.col("patent_id").alias("q"), "m")
        overlap = heavy_links.join(other, "m").where(F.col("q") != F.col("h"))
        heavy_pairs = _pairs_within(overlap, ["h", "q"], "m").select("a", "b", "h")
    heavy_counts = heavy_pairs.distinct().groupBy("a", "b").agg(F.count("*").alias("c_heavy"))

    both = light_counts.join(heavy_counts, ["a", "b"], "full_outer")
    total = (F.coalesce("c_light", F.lit(0)) + F.coalesce("c_heavy", F.lit(0))).cast("long")
    return both.select("a", "b", total.alias("shared_patents")).where(F.col("shared_patents") >= min_shared)


def connected_components(links: DataFrame, member: str) -> DataFrame:
    """Connected components of members joined through shared patents.

    Each patent links its members to its smallest one, so a patent adds one edge
    per member and not one per pair; see ``components`` for the search.  Returns
    (member, component_id = smallest member id, component_size)."""
    pairs = checkpointed(links.select("patent_id", F.col(member).alias("m")).distinct())
    smallest = checkpointed(pairs.groupBy("patent_id").agg(F.min("m").alias("first")))
    labels = component_labels(pairs.join(smallest, "patent_id").select("m", "first"))
    alone = pairs.select(F.col("m").alias("node")).distinct().join(labels, "node", "left")
    found = checkpointed(alone.select("node", F.coalesce("component", "node").alias("component_id")))
    sizes = checkpointed(found.groupBy("component_id").agg(F.count("*").alias("component_size")))
    return found.join(sizes, "component_id").select(F.col("node").alias(member), "component_id", "component_size")
