"""CPC and WIPO technology counts and their cross-tabulations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentscope.operators.curation import Bridge
from patentscope.operators.rankings import company_pairs_with, inventor_countries, top_k, top_within_groups
from patentscope.operators.trends import dated_patents
from patentscope.session import checkpointed


def cpc_sections(cpc: DataFrame) -> DataFrame:
    """(patent_id, cpc_section) rows with a section, repeats kept."""
    return cpc.where(F.col("cpc_section").isNotNull()).select(F.col("patent_id").cast("string"), "cpc_section")


def cpc_section_counts(cpc: DataFrame) -> DataFrame:
    """Classification rows per section (rows, not patents), by section."""
    return cpc_sections(cpc).groupBy("cpc_section").agg(F.count("*").alias("count")).orderBy("cpc_section")


def cpc_section_patent_counts(cpc: DataFrame) -> DataFrame:
    """Distinct patents per section, by section."""
    return (cpc_sections(cpc).groupBy("cpc_section").agg(F.count_distinct("patent_id").alias("patent_count"))
            .orderBy("cpc_section"))


def cpc_section_yearly_trends(cpc: DataFrame, patents: DataFrame) -> DataFrame:
    """Distinct patents per (section, grant year)."""
    rows = cpc_sections(cpc).join(dated_patents(patents), "patent_id")
    return (rows.groupBy("cpc_section", "year").agg(F.count_distinct("patent_id").alias("patent_count"))
            .select("cpc_section", F.col("year").cast("int"), "patent_count"))


def wipo_fields(wipo: DataFrame) -> DataFrame:
    return wipo.where(F.col("wipo_field_title").isNotNull()).select(F.col("patent_id").cast("string"),
                                                                    "wipo_field_title")


def wipo_top_fields(wipo: DataFrame, k: int = 10) -> DataFrame:
    """The k field titles with the most rows (named patent_count, counting
    rows), ties by title descending."""
    counts = wipo_fields(wipo).groupBy("wipo_field_title").agg(F.count("*").alias("patent_count"))
    return top_k(counts, "patent_count", "wipo_field_title", k)


def wipo_field_patent_counts(wipo: DataFrame) -> DataFrame:
    """Distinct patents per field title, every field."""
    return wipo_fields(wipo).groupBy("wipo_field_title").agg(F.count_distinct("patent_id").alias("patent_count"))


def wipo_sector_counts(wipo: DataFrame) -> DataFrame:
    """Distinct patents and rows per sector."""
    rows = wipo.where(F.col("wipo_sector_title").isNotNull())
    per_pair = rows.groupBy("wipo_sector_title", F.col("patent_id").cast("string").alias("patent_id")).agg(
        F.count("*").alias("n"))
    return per_pair.groupBy("wipo_sector_title").agg(
        F.count("patent_id").alias("patent_count"), F.sum("n").cast("long").alias("row_count"))


def country_cpc_matrix(bridge: Bridge, inventors: DataFrame, cpc: DataFrame) -> DataFrame:
    """Distinct patents per (known inventor country, CPC section).

    Both sides are reduced to distinct (patent, country) and (patent,
    section) first, so the join fans out at most countries x sections of
    one patent."""
    countries = inventor_countries(bridge, inventors).distinct()
    sections = cpc_sections(cpc).distinct()
    rows = countries.join(sections, "patent_id")
    return rows.groupBy("country", "cpc_section").agg(F.count("*").alias("patent_count"))


def top_companies_per_cpc_section(bridge: Bridge, companies: DataFrame, cpc: DataFrame, k: int = 5) -> DataFrame:
    """The k company names with the most distinct patents in every section."""
    names = company_pairs_with(bridge, companies).select("patent_id", "name").distinct()
    rows = names.join(cpc_sections(cpc).distinct(), "patent_id")
    counts = rows.groupBy("cpc_section", "name").agg(F.count("*").alias("patent_count"))
    return top_within_groups(counts, "cpc_section", "name", "patent_count", k)


def cpc_section_pairs(cpc: DataFrame) -> DataFrame:
    """Patents classified in both of two sections, for every pair a < b.

    Rows are first reduced to distinct (patent, section); a patent has at
    most one row per section, so its pairs are bounded by the fixed number of
    sections and the self-join cannot blow up."""
    sections = cpc_sections(cpc).distinct()
    a = sections.select("patent_id", F.col("cpc_section").alias("section_a"))
    b = sections.select("patent_id", F.col("cpc_section").alias("section_b"))
    pairs = a.join(b, "patent_id").where(F.col("section_a") < F.col("section_b"))
    return pairs.groupBy("section_a", "section_b").agg(F.count("*").alias("patent_count"))


def code_combinations(cpc: DataFrame, level: str, least: int = 2) -> DataFrame:
    """(level, codes, patents, lift): sets of two or three codes of the column
    ``cpc_<level>`` that ``least`` patents or more have together, and more often than
    independent codes would be (``lift`` above 1).

    Repeated codes of a patent count once.  Triples are looked for only among pairs that
    are frequent themselves."""
    codes = cpc.select("patent_id", F.col(f"cpc_{level}").alias("code")).dropna().distinct()
    codes = checkpointed(codes)
    single = checkpointed(codes.groupBy("code").agg(F.count("*").alias("n")))
    total = codes.select("patent_id").distinct().count()
    pairs = codes.toDF("patent_id", "a").join(codes.toDF("patent_id", "b"), "patent_id").where(F.col("a") < F.col("b"))
    frequent = checkpointed(pairs.groupBy("a", "b").agg(F.count("*").alias("patents")).where(F.col("patents") >= least))
    kept = checkpointed(pairs.join(frequent.select("a", "b"), ["a", "b"]))
    # Two frequent pairs of a patent with the same first code span a triple.
    triples = kept.join(kept.select("patent_id", "a", F.col("b").alias("c")), ["patent_id", "a"]).where(F.col("b") < F.col("c"))
    triples = triples.groupBy("a", "b", "c").agg(F.count("*").alias("patents")).where(F.col("patents") >= least)
    found = frequent.select("a", "b", F.lit(None).cast("string").alias("c"), "patents").union(triples)
    for name in ("a", "b", "c"):
        found = found.join(single.toDF(name, f"n_{name}"), name, "left")
    chance = F.col("n_a") / total * F.col("n_b") / total * F.coalesce(F.col("n_c") / total, F.lit(1.0))
    return found.select(F.lit(level).alias("level"), F.array_compact(F.array("a", "b", "c")).alias("codes"), "patents",
                        (F.col("patents") / total / chance).alias("lift")).where(F.col("lift") > 1)
