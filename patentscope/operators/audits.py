"""Data-quality audits of the raw extracts and the curated tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentscope.functions.columns import strict_iso_date
from patentscope.operators.curation import inventor_full_name, location_country_lookup
from patentscope.operators.dedup import first_by_key
from patentscope.operators.skew import key_load, salted_join
from patentscope.sources.extracts import SEQ


def key_profile(raw: DataFrame, key: str, entity: str) -> DataFrame:
    """One row: source rows, rows with a NULL key, distinct keys and keys on
    two or more rows.  One shuffle on the key with map-side counting."""
    per_key = raw.groupBy(F.col(key).cast("string").alias("k")).agg(F.count("*").alias("n"))
    return per_key.agg(
        F.lit(entity).alias("entity"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("source_rows"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_keys"),
        F.count("k").alias("distinct_keys"),
        F.count_if(F.col("k").isNotNull() & (F.col("n") >= 2)).alias("repeated_keys"))


def audit_primary_keys(sources: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """``key_profile`` of every (entity, raw source, key column)."""
    parts = [key_profile(raw, key, entity) for entity, raw, key in sources]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_foreign_keys(inv_links: DataFrame, co_links: DataFrame, patents: DataFrame, inventors: DataFrame,
                       companies: DataFrame) -> DataFrame:
    """Bridge rows whose patent, inventor or company is missing from its
    curated table, per key.

    A patent with m inventors and n companies has m x n bridge rows, so the
    orphan rows are counted from per-patent link counts without forming the
    bridge: sum(m * n) over orphan patents, and sum(orphan inventors * n) and
    sum(m * orphan companies) over all patents."""
    inv = (salted_join(inv_links, inventors.select("inventor_id", F.lit(True).alias("_known")), "inventor_id",
                       key_load(inv_links, "inventor_id"), ["patent_id"], "left")
           .groupBy("patent_id").agg(F.count("*").alias("m"), F.count_if(F.col("_known").isNull()).alias("m_orphan")))
    co = (salted_join(co_links, companies.select("company_id", F.lit(True).alias("_known")), "company_id",
                      key_load(co_links, "company_id"), ["patent_id"], "left")
          .groupBy("patent_id").agg(F.count("*").alias("n"), F.count_if(F.col("_known").isNull()).alias("n_orphan")))
    per_patent = inv.join(co, "patent_id").join(
        patents.select("patent_id", F.lit(True).alias("_patent")), "patent_id", "left")
    totals = per_patent.agg(
        F.coalesce(F.sum(F.when(F.col("_patent").isNull(), F.col("m") * F.col("n"))), F.lit(0)).cast("long")
        .alias("patent_id"),
        F.coalesce(F.sum(F.col("m_orphan") * F.col("n")), F.lit(0)).cast("long").alias("inventor_id"),
        F.coalesce(F.sum(F.col("m") * F.col("n_orphan")), F.lit(0)).cast("long").alias("company_id"))
    keys = ("patent_id", "inventor_id", "company_id")
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("fk"), F.col(c).alias("orphan_rows")) for c in keys
    ])).alias("r")).select("r.*")


def inventor_name_conflicts(raw_inventor: DataFrame) -> DataFrame:
    """Inventors whose mentions spell the full name in two or more ways, with
    the number of spellings and the name curation keeps (first mention)."""
    named = raw_inventor.select(F.col("inventor_id").cast("string").alias("inventor_id"),
                                inventor_full_name(raw_inventor).alias("name"), SEQ)
    variants = (named.where(F.col("inventor_id").isNotNull()).groupBy("inventor_id")
                .agg(F.count_distinct("name").alias("variants")).where(F.col("variants") >= 2))
    kept = first_by_key(named, ["inventor_id"], ["name"])
    return variants.join(kept, "inventor_id").select("inventor_id", "name", "variants")


def location_country_conflicts(raw_location: DataFrame) -> DataFrame:
    """Locations listed with two or more distinct countries, with the
    country curation keeps."""
    loc = raw_location.select(F.col("location_id").cast("string").alias("location_id"), "disambig_country", SEQ)
    conflicts = (loc.where(F.col("location_id").isNotNull()).groupBy("location_id")
                 .agg(F.count_distinct("disambig_country").alias("countries")).where(F.col("countries") >= 2))
    return conflicts.join(location_country_lookup(raw_location), "location_id").select(
        "location_id", "country", "countries")


def _later_repeats(raw: DataFrame, key: str) -> DataFrame:
    """Rows whose key already occurred on an earlier row (source order).

    Only the few repeated keys are joined back to the whole rows."""
    first = raw.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(SEQ).alias("_first"), F.count("*").alias("_n")).where(
        F.col("_n") > 1).drop("_n")
    return raw.join(first, key).where(F.col(SEQ) > F.col("_first")).drop("_first")


def flag_raw_rows(patent: DataFrame, inventor: DataFrame, assignee: DataFrame,
                  location: DataFrame | None) -> list[tuple[str, str, DataFrame]]:
    """(source, rule, offending raw rows) for every validation rule.

    A row breaking several rules appears under each of them."""
    patent_ids = patent.select(F.col("patent_id").cast("string").alias("patent_id")).where(
        F.col("patent_id").isNotNull()).distinct()
    out = [
        ("g_patent", "later_repeat", _later_repeats(patent, "patent_id")),
        ("g_patent", "bad_date", patent.where(strict_iso_date(F.col("patent_date")).isNull())),
        ("g_inventor_disambiguated", "null_inventor_id", inventor.where(F.col("inventor_id").isNull())),
        ("g_inventor_disambiguated", "null_patent_id", inventor.where(F.col("patent_id").isNull())),
        ("g_inventor_disambiguated", "unknown_patent",
         inventor.where(F.col("patent_id").isNotNull()).join(patent_ids, "patent_id", "left_anti")),
    ]
    if location is not None:
        listed = location.select("location_id").where(F.col("location_id").isNotNull()).distinct().withColumn("_listed", F.lit(True))
        placed = inventor.where(F.col("location_id").isNotNull())
        found = salted_join(placed, listed, "location_id", key_load(placed.select("location_id"), "location_id"), [SEQ], "left")
        out.append(("g_inventor_disambiguated", "unknown_location", found.where(F.col("_listed").isNull()).drop("_listed")))
    out += [
        ("g_assignee_disambiguated", "null_assignee_id", assignee.where(F.col("assignee_id").isNull())),
        ("g_assignee_disambiguated", "null_patent_id", assignee.where(F.col("patent_id").isNull())),
        ("g_assignee_disambiguated", "unknown_patent",
         assignee.where(F.col("patent_id").isNotNull()).join(patent_ids, "patent_id", "left_anti")),
    ]
    if location is not None:
        out.append(("g_location_disambiguated", "later_repeat", _later_repeats(location, "location_id")))
    return out


def quarantine_rows(flagged: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """All offending rows in one table: source, rule, source position and the
    raw row as JSON text."""
    parts = [df.select(F.lit(source).alias("source"), F.lit(rule).alias("rule"), F.col(SEQ).cast("string").alias("seq"),
                       F.to_json(F.struct(*[c for c in df.columns if c != SEQ])).alias("row"))
             for source, rule, df in flagged]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rule_counts(flagged: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Rows per (source, rule), zeros included."""
    parts = [df.agg(F.lit(source).alias("source"), F.lit(rule).alias("rule"), F.count("*").alias("rows"))
             for source, rule, df in flagged]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def inventor_relocations(raw_inventor: DataFrame, raw_location: DataFrame, inventors: DataFrame) -> DataFrame:
    """Inventors whose mentions name locations in two or more known
    countries, with the country curation keeps and the number of countries.

    Mentions are reduced to distinct (inventor, location) before the lookup,
    so a busy location is joined once per inventor, not once per mention."""
    lookup = location_country_lookup(raw_location)
    mentions = (raw_inventor.select(F.col("inventor_id").cast("string").alias("inventor_id"),
                                    F.col("location_id").cast("string").alias("location_id"))
                .dropna().distinct())
    load = key_load(raw_inventor.select(F.col("location_id").cast("string").alias("location_id")), "location_id")
    located = salted_join(mentions, lookup, "location_id", load, ["inventor_id"])
    countries = (located.where(F.col("country") != "Unknown")
                 .groupBy("inventor_id").agg(F.count_distinct("country").alias("countries"))
                 .where(F.col("countries") >= 2))
    return countries.join(inventors.select("inventor_id", "country"), "inventor_id").select(
        "inventor_id", "country", "countries")


def patent_corrections(raw_patent: DataFrame) -> DataFrame:
    """Patents whose last row differs from the first, which curation keeps: the
    names of the changed columns (``filename`` aside) and the latest title, date
    and withdrawal.

    Abstracts are compared by digest, so that they stay out of the shuffle."""
    columns = sorted(c for c in raw_patent.columns if c not in ("patent_id", "filename", SEQ))
    values = F.struct(*[F.sha2("patent_abstract", 256).alias(c) if c == "patent_abstract" else F.col(c) for c in columns])
    ends = raw_patent.where(F.col("patent_id").isNotNull()).groupBy(F.col("patent_id").cast("string").alias("patent_id")).agg(
        F.min_by(values, SEQ).alias("first"), F.max_by(values, SEQ).alias("last"))
    changed = F.array_compact(F.array(*[F.when(~F.col(f"first.{c}").eqNullSafe(F.col(f"last.{c}")), F.lit(c)) for c in columns]))
    return ends.select("patent_id", changed.alias("changed"), F.col("last.patent_title").alias("latest_title"),
                       F.col("last.patent_date").alias("latest_date"), F.col("last.withdrawn").alias("latest_withdrawn")).where(
        F.size("changed") > 0)
