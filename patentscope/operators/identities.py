"""Ids that may stand for one person or one company."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentscope.functions.columns import WHITE_SPACE_CLASS
from patentscope.operators.components import component_labels
from patentscope.operators.curation import UNKNOWN
from patentscope.session import checkpointed

# Links of namesakes for which one task finds the neighbours, whatever their number.
TASK_LINKS = 100_000
SYMBOLS = r"[^\p{L}\p{M}\p{N}]+"


def duplicate_inventor_candidates(names: DataFrame, inventor_links: DataFrame, company_links: DataFrame) -> DataFrame:
    """(inventor_id_a, inventor_id_b, shared_companies, shared_coinventors) for every two
    inventors of equal name with a company or a co-inventor in common.

    ``names`` holds (inventor_id, name).  Names are compared in lower case and with each
    run of white space as one space; empty ones match nothing.

    Only inventors whose name occurs twice are followed up.  They meet at the pair of name
    and neighbour, a company or a co-inventor, so even a very common name is spread over
    as many keys as its bearers have neighbours."""
    name = F.lower(F.regexp_replace("name", f"{WHITE_SPACE_CLASS}+", " "))
    named = names.select("inventor_id", name.alias("name")).where(F.trim("name") != "")
    common = named.groupBy("name").agg(F.count("*").alias("n")).where(F.col("n") > 1).select("name")
    namesakes = checkpointed(named.join(common, "name").select("inventor_id", "name"))
    # Their patents, each with the name to look under.
    patents = checkpointed(inventor_links.join(namesakes, "inventor_id").select("patent_id", "inventor_id", "name"))
    companies = patents.join(company_links, "patent_id").select("name", "inventor_id", F.col("company_id").alias("neighbour"),
                                                                F.lit(True).alias("company"))
    others = inventor_links.select("patent_id", F.col("inventor_id").alias("neighbour"))
    tasks = patents.count() // TASK_LINKS + 1
    teams = patents.repartition(tasks, "patent_id").join(others.repartition(tasks, "patent_id"), "patent_id")
    coinventors = teams.where(F.col("neighbour") != F.col("inventor_id")).select(
        "name", "inventor_id", "neighbour", F.lit(False).alias("company"))
    # Few neighbours repeat, so they are dealt out before repeats are dropped: doing it in
    # the join's tasks as well would hold nearly all neighbours found there in memory.
    neighbours = companies.union(coinventors)
    met = checkpointed(neighbours.repartition(tasks, *neighbours.columns).distinct())
    place = ["name", "neighbour", "company"]
    dealt = met.repartition(tasks, *place)
    pairs = dealt.withColumnRenamed("inventor_id", "inventor_id_a").join(
        dealt.withColumnRenamed("inventor_id", "inventor_id_b"), place).where(F.col("inventor_id_a") < F.col("inventor_id_b"))
    return pairs.groupBy("inventor_id_a", "inventor_id_b").agg(
        F.count_if("company").alias("shared_companies"), F.count_if(~F.col("company")).alias("shared_coinventors"))


def company_groups(spellings: DataFrame, companies: DataFrame, company_links: DataFrame) -> DataFrame:
    """Each company of ``companies`` with the group of companies that share its name up to
    case, punctuation and spaces: company_id, group_id, group_name, group_patents.

    ``spellings`` holds (company_id, name), a row per mention.  Companies belong together
    if any of their spellings match, also through a chain of others.  The group is known by
    its smallest company id and by its commonest spelling, first in code-point order among
    equals; 'Unknown' without any.  Names of symbols alone match none."""
    counted = checkpointed(spellings.where(F.col("company_id").isNotNull() & F.col("name").isNotNull()).groupBy(
        "company_id", "name").agg(F.count("*").alias("n")))
    keyed = counted.select("company_id", F.regexp_replace(F.lower("name"), SYMBOLS, "").alias("key")).where(F.col("key") != "")
    keyed = checkpointed(keyed.distinct())
    # A spelling links its companies to the first of them: one edge each, not one per pair.
    first = keyed.groupBy("key").agg(F.min("company_id").alias("first"))
    labels = component_labels(keyed.join(first, "key").select("company_id", "first"))
    grouped = checkpointed(companies.select("company_id").join(labels.toDF("company_id", "group_id"), "company_id", "left").select(
        "company_id", F.coalesce("group_id", "company_id").alias("group_id")))
    rows = counted.join(grouped, "company_id").groupBy("group_id", "name").agg(F.sum("n").alias("n"))
    group_names = rows.groupBy("group_id").agg(F.min(F.struct(-F.col("n"), "name"))["name"].alias("group_name"))
    patents = company_links.join(grouped, "company_id").select("group_id", "patent_id").distinct().groupBy("group_id").agg(
        F.count("*").alias("group_patents"))
    described = grouped.join(group_names, "group_id", "left").join(patents, "group_id", "left")
    return described.select("company_id", "group_id", F.coalesce("group_name", F.lit(UNKNOWN)).alias("group_name"),
                            F.coalesce("group_patents", F.lit(0)).alias("group_patents"))
