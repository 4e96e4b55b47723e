"""Text and row helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from patentscope.session import checkpointed


@F.arrow_udf(StringType())
def ascii_lower(text: pa.Array) -> pa.Array:
    """``text`` with only A-Z lower-cased, whatever the locale."""
    return pc.ascii_lower(text)


def blocks(batches: Iterator[pa.RecordBatch], chars: int, texts: int = 1 << 15) -> Iterator[pa.RecordBatch]:
    """Batches with a ``text`` column cut into blocks of at most ``texts`` rows and
    ``chars`` characters; a longer text is a block of its own."""
    for batch in batches:
        sizes, at = pc.utf8_length(batch.column("text")).to_numpy(zero_copy_only=False), 0
        ends = np.cumsum(sizes)
        while at < len(sizes):
            stop = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + chars, side="right"))
            stop = min(max(stop, at + 1), at + texts, len(sizes))
            yield batch.slice(at, stop - at)
            at = stop


def split_words(texts: pa.Array) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """The words of a batch of texts, separated by ASCII white space and with A-Z
    lower-cased: (text each word is in, distinct words, each word's index there)."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64))
    data = np.frombuffer(b"".join(x.as_buffer() for x in texts).lower(), np.uint8)
    white = (data == 32) | ((data >= 9) & (data <= 13))
    # Runs of word and white bytes take turns; a text always begins a new one.
    new = np.diff(white, prepend=True)
    new[ends[ends < len(data)]] = True
    starts = np.flatnonzero(new)
    if len(data) and (not len(starts) or starts[0]):
        starts = np.insert(starts, 0, 0)
    runs = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [
        None, pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(data)]).filter(pa.array(~white[starts]))
    coded = runs.dictionary_encode()
    owner = np.searchsorted(ends, starts[~white[starts]], side="right")
    return owner, coded.dictionary.to_pylist(), coded.indices.to_numpy()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added while ``df`` has a column called so."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def keep_decided(docs: DataFrame, decisions: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that ``decisions`` (id, kept, text_key) keeps, with
    the columns of ``docs``.

    ``text_key`` is the xxhash64 of the row's text.  Rows are dropped with an
    anti-join on the ids to drop.  That list is stored first: its size is then
    known, and while it is short Spark broadcasts it and moves no text.  Ids
    that are null or occur more than once cannot be dropped by id alone: those
    few rows are matched on id and text, and of exact repeats one stays."""
    row, key, kept_key = (free_name(docs, name) for name in ("row", "key", "kept_key"))
    decisions = checkpointed(decisions.select(F.col(id_column).alias(row), "kept", F.col("text_key").alias(key)))
    shared = checkpointed(decisions.groupBy(row).agg(F.count("*").alias("times")).where(
        (F.col("times") > 1) | F.col(row).isNull()).select(row))
    dropped = checkpointed(decisions.where(~F.col("kept")).select(row).union(shared).where(F.col(row).isNotNull()))
    named = F.col(id_column)
    plain = docs.join(dropped, named == F.col(row), "left_anti").where(named.isNotNull())
    if shared.isEmpty():
        return plain
    unsure = docs.join(shared, named.eqNullSafe(F.col(row)), "left_semi").withColumn(
        key, F.xxhash64(F.coalesce("text", F.lit(""))))
    kept = decisions.where("kept").select(row, F.col(key).alias(kept_key))
    chosen = unsure.join(kept, named.eqNullSafe(F.col(row)) & (F.col(key) == F.col(kept_key)), "left_semi")
    return plain.unionByName(chosen.dropDuplicates([id_column, key]).drop(key))
