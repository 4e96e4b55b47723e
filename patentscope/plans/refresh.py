"""Incremental refresh of the curated tables from batches of new raw rows.

Raw rows arrive as consecutive batches in source order (for instance weekly
folders), each holding any of the patent, inventor, assignee and location
extracts.  Every curated key keeps its first-seen row, so the tables only
ever grow: a batch contributes the keys not seen before, taken from their
first row within the batch.  The state is a set of append-only tables
partitioned by ``batch``:

* ``patents``, ``companies`` -- final rows;
* ``inventor_firsts`` -- (inventor_id, name, location_id) of each inventor's
  first mention; the country is looked up when the table is read, because a
  location may arrive after the inventors that name it;
* ``locations`` -- the first-listed country of every location;
* ``inventor_links``, ``company_links`` -- distinct pairs;
* ``patent_relationships`` -- bridge rows: new inventor links paired with all
  company links so far, plus old inventor links paired with new company links.

A batch is merged once its commit marker (``commits/batch=<n>``) is
written, which is its last step.  Readers see only committed batches, so the
tables stay consistent while a batch is being merged.  A stopped run is
simply run again: the unfinished batch is redone, skipping the tables whose
rows for it were finished (see ``sources.batches``), and computing new rows only
against earlier batches -- so nothing is lost or repeated.  After the last batch the
tables equal a full curation of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentscope.operators import curation as cur
from patentscope.sources import extracts as ex
from patentscope.sources.batches import BatchTable, read_written

STATE_SCHEMAS = {
    "patents": cur.PATENTS_SCHEMA,
    "companies": cur.COMPANIES_SCHEMA,
    "inventor_firsts": "inventor_id string, name string, location_id string",
    "locations": "location_id string, country string",
    "inventor_links": "patent_id string, inventor_id string",
    "company_links": "patent_id string, company_id string",
    "patent_relationships": cur.RELATIONSHIPS_SCHEMA,
}
COMMITS = "commits"
KEYS = {"patents": ["patent_id"], "companies": ["company_id"], "inventor_firsts": ["inventor_id"],
        "locations": ["location_id"], "inventor_links": ["patent_id", "inventor_id"],
        "company_links": ["patent_id", "company_id"]}


class RefreshState:
    """The append-only state tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def committed(self) -> list[tuple[int, str]]:
        """(batch number, source) of every merged batch, in order."""
        rows = read_written(self.spark, self._path(COMMITS), "source string, batch int").collect()
        return sorted((r["batch"], r["source"]) for r in rows)

    def _stored(self, name: str) -> BatchTable:
        return BatchTable(self._path(name), STATE_SCHEMAS[name], "batch")

    def _all(self, name: str) -> DataFrame:
        return self._stored(name).read(self.spark)

    def table(self, name: str, before: int | None = None) -> DataFrame:
        """A state table over committed batches (or batches below ``before``).
        The batch filter prunes whole partition folders."""
        limit = before if before is not None else len(self.committed())
        return self._all(name).where(F.col("batch") < limit).drop("batch")

    def batch_rows(self, name: str, batch: int) -> DataFrame:
        """The rows one batch added to ``name``."""
        return self._all(name).where(F.col("batch") == batch).drop("batch")

    def append(self, name: str, batch: int, rows: DataFrame) -> None:
        """Add this batch's new rows of ``name`` unless an earlier run of the
        batch finished writing them."""
        cols = [c.split()[0] for c in STATE_SCHEMAS[name].split(", ")]
        self._stored(name).write(rows.select(*cols), batch)

    def commit(self, batch: int, source: str) -> None:
        marker = self.spark.createDataFrame([(source,)], "source string")
        marker.coalesce(1).write.mode("append").parquet(f"{self._path(COMMITS)}/batch={batch}")


def _new_keys(rows: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    return rows.join(stored.select(*keys), keys, "left_anti")


def merge_batch(state: RefreshState, batch: int, raw: ex.RawExtracts, source: str) -> None:
    """Merge one batch of raw rows; every read of earlier state is limited to
    batches below ``batch``, so redoing a batch computes the same rows."""
    def old(name: str) -> DataFrame:
        return state.table(name, before=batch)

    if raw.patent is not None:
        state.append("patents", batch, _new_keys(cur.build_patents(raw.patent), old("patents"), KEYS["patents"]))
    if raw.location is not None:
        lookup = cur.location_country_lookup(raw.location)
        if lookup is not None:
            state.append("locations", batch, _new_keys(lookup, old("locations"), KEYS["locations"]))
    if raw.inventor is not None:
        firsts = cur.inventor_firsts(raw.inventor)
        state.append("inventor_firsts", batch, _new_keys(firsts, old("inventor_firsts"), KEYS["inventor_firsts"]))
        state.append("inventor_links", batch,
                     _new_keys(cur.inventor_links(raw.inventor), old("inventor_links"), KEYS["inventor_links"]))
    if raw.assignee is not None:
        state.append("companies", batch, _new_keys(cur.build_companies(raw.assignee), old("companies"),
                                                   KEYS["companies"]))
        state.append("company_links", batch,
                     _new_keys(cur.company_links(raw.assignee), old("company_links"), KEYS["company_links"]))
    # New bridge rows from the links as stored: this batch's inventor links
    # with every company link so far, and earlier inventor links with this
    # batch's company links.  The two parts are disjoint.
    this_inv, this_co = state.batch_rows("inventor_links", batch), state.batch_rows("company_links", batch)
    all_co = state.table("company_links", before=batch + 1)
    bridge = cur.build_relationships(this_inv, all_co).unionByName(
        cur.build_relationships(old("inventor_links"), this_co))
    state.append("patent_relationships", batch, bridge)
    state.commit(batch, source)


def current_tables(state: RefreshState) -> dict[str, DataFrame]:
    """The four curated tables as of the last merged batch."""
    firsts, locations = state.table("inventor_firsts"), state.table("locations")
    inventors = firsts.join(locations, "location_id", "left").select(
        "inventor_id", "name", F.coalesce("country", F.lit(cur.UNKNOWN)).alias("country"))
    return {"patents": state.table("patents"), "inventors": inventors, "companies": state.table("companies"),
            "patent_relationships": state.table("patent_relationships")}


def refresh_curated_tables(spark: SparkSession, batches: list[str], state_dir: str, fmt: str = "parquet",
                           max_batches: int | None = None) -> DataFrame:
    """Merge the batch folders not merged yet (at most ``max_batches`` of
    them) into the state under ``state_dir``; returns (table_name, row_count)
    of the current tables.

    ``batches`` lists every batch folder so far, oldest first; the merged
    ones must be its prefix."""
    state = RefreshState(spark, state_dir)
    done = state.committed()
    if [s for _, s in done] != list(batches[:len(done)]):
        raise ValueError("merged batches are not a prefix of the given batches")
    todo = list(enumerate(batches))[len(done):]
    if max_batches is not None:
        todo = todo[:max_batches]
    for n, folder in todo:
        merge_batch(state, n, ex.read_batch(spark, folder, fmt), folder)
    tables = current_tables(state)
    counts = [(name, df.count()) for name, df in tables.items()]
    return spark.createDataFrame(counts, "table_name string, row_count long")
