"""Curation: raw extracts -> patents, inventors, companies and the bridge.

Every entity keeps the first row of its key in source order.  Ids stay exact
text (leading zeros kept); rows with a NULL id are not entities.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentscope.functions.columns import (
    fallback_label,
    first_present,
    full_name,
    iso_date_text,
    strict_iso_date,
    year_or_zero,
)
from patentscope.operators.dedup import first_by_key
from patentscope.operators.skew import key_load, salted_join
from patentscope.sources.extracts import SEQ

UNKNOWN = "Unknown"
ABSTRACT_PLACEHOLDER = "Abstract available"
DEFAULT_YEAR = 2020  # year given to every patent when the extract has no date column

PATENTS_SCHEMA = "patent_id string, title string, abstract string, filing_date string, year int"
INVENTORS_SCHEMA = "inventor_id string, name string, country string"
COMPANIES_SCHEMA = "company_id string, name string"
RELATIONSHIPS_SCHEMA = "patent_id string, inventor_id string, company_id string"


def _text(df: DataFrame, name: str):
    return F.col(name).cast("string")


def _first_patent_rows(raw: DataFrame, with_title: bool) -> DataFrame:
    """First row per patent_id with its title (when asked for) and the
    derived ``filing_date`` and ``year``."""
    title_col = first_present(raw, ["patent_title", "title"]) if with_title else None
    has_date = "patent_date" in raw.columns
    keep = [c for c in (title_col, "patent_date" if has_date else None) if c]
    base = raw.select(_text(raw, "patent_id").alias("patent_id"), *keep, SEQ)
    first = first_by_key(base, ["patent_id"], keep)
    cols = [F.col("patent_id")]
    if with_title:
        title = (F.coalesce(F.col(title_col), F.lit(UNKNOWN)) if title_col
                 else fallback_label("Patent ", F.col("patent_id")))
        cols += [title.alias("title"), F.lit(ABSTRACT_PLACEHOLDER).alias("abstract")]
    if has_date:
        date = strict_iso_date(F.col("patent_date"))
        filing, year = iso_date_text(date), year_or_zero(date)
    else:
        filing, year = F.lit(None).cast("string"), F.lit(DEFAULT_YEAR).cast("int")
    return first.select(*cols, filing.alias("filing_date"), year.alias("year"))


def build_patents(raw: DataFrame) -> DataFrame:
    """One row per patent_id from its first row: title ('Unknown' when null),
    constant abstract, strict yyyy-MM-dd grant date and its year (0 when the
    date is missing or invalid).

    Without a title column the title is 'Patent <id>'; without a date column
    the date is NULL and the year 2020."""
    return _first_patent_rows(raw, with_title=True)


def patent_dates(raw: DataFrame) -> DataFrame:
    """(patent_id, filing_date, year) exactly as in ``build_patents``, without
    carrying the titles through the first-row aggregation: what every yearly
    count needs, at a fraction of the shuffle."""
    return _first_patent_rows(raw, with_title=False)


def location_country_lookup(raw_location: DataFrame | None) -> DataFrame | None:
    """One row per location_id: the country of its first row as stored, or
    'Unknown' when that value is null.  None when locations are unavailable."""
    if raw_location is None or "disambig_country" not in raw_location.columns:
        return None
    base = raw_location.select(_text(raw_location, "location_id").alias("location_id"), "disambig_country", SEQ)
    first = first_by_key(base, ["location_id"], ["disambig_country"])
    return first.select("location_id", F.coalesce("disambig_country", F.lit(UNKNOWN)).alias("country"))


def inventor_full_name(raw_inventor: DataFrame):
    """The full-name expression for raw inventor rows (fallback 'Inventor_<id>')."""
    if {"disambig_inventor_name_first", "disambig_inventor_name_last"} <= set(raw_inventor.columns):
        return full_name(F.col("disambig_inventor_name_first"), F.col("disambig_inventor_name_last"))
    return fallback_label("Inventor_", F.col("inventor_id").cast("string"))


def inventor_firsts(raw_inventor: DataFrame) -> DataFrame:
    """(inventor_id, name, location_id) of every inventor's first mention."""
    has_loc = "location_id" in raw_inventor.columns
    base = raw_inventor.select(
        _text(raw_inventor, "inventor_id").alias("inventor_id"),
        inventor_full_name(raw_inventor).alias("name"),
        (_text(raw_inventor, "location_id") if has_loc else F.lit(None).cast("string")).alias("location_id"),
        SEQ)
    return first_by_key(base, ["inventor_id"], ["name", "location_id"])


def build_inventors(raw_inventor: DataFrame, raw_location: DataFrame | None) -> DataFrame:
    """One row per inventor_id from its first mention: full name, and the
    country of that mention's location ('Unknown' when the location is
    missing, unmatched or has no country)."""
    located = with_country(inventor_firsts(raw_inventor), "inventor_id", raw_inventor, raw_location)
    return located.select("inventor_id", "name", "country")


def with_country(firsts: DataFrame, key: str, raw: DataFrame, raw_location: DataFrame | None) -> DataFrame:
    """``firsts`` (key, location_id, ...) with the ``country`` of the location in
    place of its id, 'Unknown' where there is none.

    A metropolitan location holding a large share of the rows, counted on
    ``raw``, is split across tasks."""
    lookup = location_country_lookup(raw_location) if "location_id" in raw.columns else None
    if lookup is None:
        return firsts.drop("location_id").withColumn("country", F.lit(UNKNOWN))
    load = key_load(raw.select(_text(raw, "location_id").alias("location_id")), "location_id")
    # Rows without a location match none; a key of their own keeps them from
    # meeting in one task.
    spread = firsts.withColumn("location_id", F.coalesce("location_id", F.concat(F.lit("\0"), key)))
    joined = salted_join(spread, lookup, "location_id", load, [key], "left")
    return joined.withColumn("country", F.coalesce("country", F.lit(UNKNOWN))).drop("location_id")


def build_companies(raw_assignee: DataFrame, positional_fallback: bool = False) -> DataFrame:
    """One row per assignee id (as company_id) with its first-seen
    organisation name as stored, or 'Unknown'.

    The name comes from ``disambig_assignee_organization``, else
    ``raw_assignee_organization``.  Without either, names are 'Unknown' --
    unless ``positional_fallback`` asks for the extract's second column, for
    extracts whose name column carries another header."""
    name_col = first_present(raw_assignee, ["disambig_assignee_organization", "raw_assignee_organization"])
    if name_col is None and positional_fallback:
        data_cols = [c for c in raw_assignee.columns if c != SEQ]
        name_col = data_cols[1] if len(data_cols) > 1 else None
    name = F.col(name_col).cast("string") if name_col else F.lit(None).cast("string")
    base = raw_assignee.select(_text(raw_assignee, "assignee_id").alias("company_id"), name.alias("name"), SEQ)
    first = first_by_key(base, ["company_id"], ["name"])
    return first.select("company_id", F.coalesce("name", F.lit(UNKNOWN)).alias("name"))


def with_id(raw: DataFrame, name: str) -> DataFrame:
    """``raw`` with its id column called ``name``: without such a header, the
    first column is the id."""
    if name in raw.columns:
        return raw
    return raw.withColumnRenamed(next(c for c in raw.columns if c != SEQ), name)


def inventor_links(raw_inventor: DataFrame) -> DataFrame:
    """Distinct (patent_id, inventor_id) pairs with both ids present.

    The pairs are hash-partitioned on patent_id before the dedup: that one
    shuffle serves both the dedup and every later join of the links on
    patent_id (the bridge, its semi-joins), which then need no shuffle of
    their own."""
    pairs = raw_inventor.select(_text(raw_inventor, "patent_id").alias("patent_id"),
                                _text(raw_inventor, "inventor_id").alias("inventor_id")).dropna(how="any")
    return pairs.repartition("patent_id").distinct()


def company_links(raw_assignee: DataFrame) -> DataFrame:
    """Distinct (patent_id, company_id) pairs with both ids present,
    partitioned on patent_id like ``inventor_links``."""
    pairs = raw_assignee.select(_text(raw_assignee, "patent_id").alias("patent_id"),
                                _text(raw_assignee, "assignee_id").alias("company_id")).dropna(how="any")
    return pairs.repartition("patent_id").distinct()


def build_relationships(inv_links: DataFrame, co_links: DataFrame) -> DataFrame:
    """The bridge: every inventor of a patent paired with every company of it.

    Both inputs are distinct, so the join output is distinct as well."""
    return inv_links.join(co_links, "patent_id").select("patent_id", "inventor_id", "company_id")


def company_relationships(co_links: DataFrame) -> DataFrame:
    """The bridge when inventor mentions name no patents: the company links, with
    inventor_id NULL."""
    return co_links.select("patent_id", F.lit(None).cast("string").alias("inventor_id"), "company_id")


def build_relationships_outer(inv_links: DataFrame, co_links: DataFrame) -> DataFrame:
    """The bridge plus one-sided patents, with the missing side NULL."""
    return inv_links.join(co_links, "patent_id", "full_outer").select("patent_id", "inventor_id", "company_id")


@dataclass
class Bridge:
    """Access to the patent-inventor-company bridge.

    Rankings only need distinct (patent, inventor) or (patent, company) pairs
    that occur in the bridge.  Built from the links, those are semi-joins --
    the m x n bridge rows are never formed.  Built from a stored bridge table
    they are projections of it.
    """

    inventor_patents: DataFrame  # (patent_id, inventor_id), distinct
    company_patents: DataFrame  # (patent_id, company_id), distinct
    rows: DataFrame  # (patent_id, inventor_id, company_id)
    # Rows per inventor and per company on a cheap source (see operators.skew);
    # None means: count them on the pairs themselves.
    inventor_load: DataFrame | None = None
    company_load: DataFrame | None = None

    @classmethod
    def from_links(cls, inv_links: DataFrame, co_links: DataFrame, raw_inventor: DataFrame | None = None,
                   raw_assignee: DataFrame | None = None) -> Bridge:
        """The bridge of two link tables; with the raw extracts, the load of
        every inventor and company is counted on them (one scan each)."""
        return cls(
            inventor_patents=inv_links.join(co_links.select("patent_id"), "patent_id", "left_semi"),
            company_patents=co_links.join(inv_links.select("patent_id"), "patent_id", "left_semi"),
            rows=build_relationships(inv_links, co_links),
            inventor_load=(key_load(raw_inventor.select(_text(raw_inventor, "inventor_id").alias("inventor_id")),
                                    "inventor_id") if raw_inventor is not None else None),
            company_load=(key_load(raw_assignee.select(_text(raw_assignee, "assignee_id").alias("company_id")),
                                   "company_id") if raw_assignee is not None else None),
        )

    @classmethod
    def from_table(cls, relationships: DataFrame) -> Bridge:
        rel = relationships.where(F.col("patent_id").isNotNull())
        return cls(
            inventor_patents=rel.where(F.col("inventor_id").isNotNull()).select("patent_id", "inventor_id").distinct(),
            company_patents=rel.where(F.col("company_id").isNotNull()).select("patent_id", "company_id").distinct(),
            rows=relationships,
        )


@dataclass
class Curated:
    """The four curated tables plus the link tables behind the bridge."""

    patents: DataFrame
    inventors: DataFrame
    companies: DataFrame
    bridge: Bridge
    inventor_links: DataFrame | None = None
    company_links: DataFrame | None = None

    @property
    def relationships(self) -> DataFrame:
        return self.bridge.rows


def curate(patent: DataFrame, inventor: DataFrame, assignee: DataFrame, location: DataFrame | None) -> Curated:
    """All four curated tables from the raw extracts (lazy).

    Without patent ids among the inventor mentions there are no inventor links,
    and the bridge holds the company links alone."""
    inventor, assignee = with_id(inventor, "inventor_id"), with_id(assignee, "assignee_id")
    co_l = company_links(assignee)
    inv_l = inventor_links(inventor) if "patent_id" in inventor.columns else None
    return Curated(
        patents=build_patents(patent),
        inventors=build_inventors(inventor, location),
        companies=build_companies(assignee),
        bridge=Bridge.from_table(company_relationships(co_l)) if inv_l is None else Bridge.from_links(inv_l, co_l),
        inventor_links=inv_l,
        company_links=co_l,
    )
