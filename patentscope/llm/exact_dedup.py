"""Exact duplicate texts.

Texts are grouped by a 128-bit content hash together with the text itself, so
two texts that share a hash but differ in a byte form two groups.  The grouping
is a partial aggregation: each task sends one row per distinct text however
many copies it has read, and a text that fills a third of the table is no
burden on any task.  The join that gives each row its group works on digests
only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentscope.llm.text import ascii_lower, keep_decided
from patentscope.session import checkpointed


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     keep: str = "smallest") -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id`` (the row of its group
    that stays: the ``smallest`` or ``largest`` id), ``group_size``, ``kept``,
    ``text_sha256`` and ``text_key`` (xxhash64 of the text as stored).

    Texts are equal when they agree after lower-casing A-Z; a null text counts
    as empty.  Rows without an id never outrank rows with one; rows that repeat
    both id and text are all marked ``kept``.  An empty table gives no rows."""
    stays = {"smallest": F.min, "largest": F.max}[keep]
    raw = F.coalesce(F.col(text_column), F.lit(""))
    texts = docs.select(F.col(id_column).alias("id"), ascii_lower(raw).alias("text"), F.xxhash64(raw).alias("text_key"))
    groups = texts.groupBy(F.unhex(F.md5("text")).alias("hash"), "text").agg(
        stays("id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = checkpointed(groups.select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    rows = texts.select("id", "text_key", F.unhex(F.md5("text")).alias("hash"), F.sha2("text", 256).alias("text_sha256"))
    return rows.join(groups, ["hash", "text_sha256"]).select(
        F.col("id").alias(id_column), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256", "text_key")


def drop_exact_duplicates(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """``docs`` with one row for each distinct text."""
    return keep_decided(docs, exact_duplicates(docs, keep=keep))
