"""Near-duplicates by SimHash fingerprints within a Hamming radius.

Candidates come from a covering family of bit masks.  Every bit position gets
one of the 2^(r+1) vectors of r+1 bits; for each non-zero vector v, mask v
holds the positions whose vector has an odd overlap with v.  Two fingerprints
that differ in at most r positions leave at least one v orthogonal to the
vectors of all those positions, so they agree on that whole mask and meet in
its table.  No pair within the radius is missed.

Copies share a fingerprint and enter the tables once.  A bucket never emits its
pairs: it is searched breadth first, each member being found once, and gives one
link per member to the smallest of its cluster.  Buckets with more than
``SPLIT_ABOVE`` fingerprints are dealt again by a second covering family, which
keeps the guarantee.  Its vectors are the cubes of the first family's in a finite
field, so that masks of both overlap little: with a radius of 4, two masks leave
at most 20 of 64 bits free, and a bucket holds at most 2^20 fingerprints for any
amount of data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentscope.llm.text import keep_decided
from patentscope.operators.components import component_labels
from patentscope.session import checkpointed

# Shingles whose bits are counted at once; bounds memory on very long texts.
SHINGLES_AT_ONCE = 1 << 16
# Fingerprints a bucket may hold before it is dealt again.
SPLIT_ABOVE = 20_000


def fingerprint(text: str, width: int) -> int:
    """64-bit SimHash of the ``width``-word shingles of ``text``."""
    words = text.encode("utf-8", "surrogatepass").lower().split()  # on bytes: ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - width + 1)
    last = ends[width - 1:] if len(words) >= width else ends[-1:]
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, SHINGLES_AT_ONCE):
        spans = zip(starts[at:min(n, at + SHINGLES_AT_ONCE)].tolist(), last[at:at + SHINGLES_AT_ONCE].tolist())
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, fp, text_key) per row; ``fp`` is the fingerprint as a signed long."""
    def of_batches(batches):
        for batch in batches:
            values = np.array([fingerprint(t or "", width) for t in batch.column(1).to_pylist()], "<u8")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view("<i8")), batch.column(2)],
                                             ["id", "fp", "text_key"])

    text = F.coalesce(F.col(text_column), F.lit(""))
    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), text.alias("text"), F.xxhash64(text).alias("text_key")).mapInArrow(
        of_batches, f"id {kind}, fp long, text_key long")


def _remainder(value: int, divisor: int) -> int:
    """Of a division of polynomials whose coefficients are bits."""
    while value.bit_length() >= divisor.bit_length():
        value ^= divisor << (value.bit_length() - divisor.bit_length())
    return value


def cube(x: int, bits: int) -> int:
    """``x`` to the third power in the field of 2^``bits`` elements."""
    prime = next(q for q in range(1 << bits, 2 << bits) if all(_remainder(q, d) for d in range(2, 2 << bits // 2)))

    def times(a: int, b: int) -> int:
        product = 0
        for k in range(bits):
            product ^= (a << k) * (b >> k & 1)
        return _remainder(product, prime)

    return times(x, times(x, x))


def covering_masks(radius: int, second: bool = False) -> list[int]:
    """2^(radius+1) - 1 masks over 64 bits, as signed longs, of the first or the
    ``second`` family."""
    size = 1 << (radius + 1)
    vectors = [cube(p % size, radius + 1) if second else p % size for p in range(64)]
    masks = []
    for v in range(1, size):
        mask = sum(1 << p for p, x in enumerate(vectors) if (x & v).bit_count() % 2)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def clusters(values: np.ndarray, radius: int) -> np.ndarray:
    """For each of the distinct ``values`` the position of the first member of
    its cluster; members are linked at ``radius`` or fewer differing bits."""
    label = np.full(len(values), -1)
    left = np.arange(len(values))
    while len(left):
        root, queue, left = left[0], [left[0]], left[1:]
        label[root] = root
        while queue and len(left):
            near = np.bitwise_count(values[left] ^ values[queue.pop()]) <= radius
            found = left[near]
            label[found] = root
            queue.extend(found.tolist())
            left = left[~near]
    return label


def _links_in_buckets(buckets: DataFrame, radius: int) -> DataFrame:
    """(a, b) links between fingerprints from rows (table, key, fp), read bucket
    by bucket."""
    def of_batches(batches):
        held = None

        def links(part):
            # The rows of whole buckets; single members have no links.
            tables, keys, fps = part
            new = np.concatenate(([True], (tables[1:] != tables[:-1]) | (keys[1:] != keys[:-1]), [True]))
            edges = np.flatnonzero(new)
            for a, b in zip(edges[:-1][np.diff(edges) > 1], edges[1:][np.diff(edges) > 1]):
                label = clusters(fps[a:b], radius)
                apart = label != np.arange(b - a)
                yield fps[a:b][apart], fps[a:b][label[apart]]

        def batch_of(found):
            if found:
                a, b = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            part = [batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).to_numpy().view(np.uint64)]
            if not len(part[0]):
                continue
            if held is not None:
                part = [np.concatenate(x) for x in zip(held, part)]
            # The last bucket may go on in the next batch.
            last = (part[0] == part[0][-1]) & (part[1] == part[1][-1])
            cut = int(np.argmax(last))
            held = [x[cut:] for x in part]
            if cut:
                yield from batch_of(list(links([x[:cut] for x in part])))
        if held is not None:
            yield from batch_of(list(links(held)))

    return buckets.mapInArrow(of_batches, "a long, b long")


def _dealt(rows: DataFrame, masks: list[int], table: str = "table") -> DataFrame:
    """``rows`` (fp) once per mask."""
    tables = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(m).alias("m")) for i, m in enumerate(masks)]))
    spread = rows.withColumn("_t", tables)
    return spread.select(F.col("_t.i").alias(table), (F.col("fp").bitwiseAND(F.col("_t.m"))).alias("key"), "fp")


def near_duplicates(docs: DataFrame, width: int, radius: int, id_column: str = "doc_id", text_column: str = "text",
                    split_above: int = SPLIT_ABOVE) -> DataFrame:
    """One row per row of ``docs``: id, ``fingerprint`` (16 hex digits),
    ``component_id`` (the smallest id reachable over fingerprints that differ
    in at most ``radius`` bits) and ``text_key`` (xxhash64 of the text).

    Words are separated by ASCII white space and compared with A-Z lower-cased.
    Texts without a word, null ones included, have fingerprint zero and are
    linked like any other.  Ids can be of any type that has an order.  Rows
    without an id are labelled with their group but never name it.  An empty
    table gives no rows."""
    marks = checkpointed(fingerprints(docs, width, id_column, text_column))
    nodes = checkpointed(marks.groupBy("fp").agg(F.min("id").alias("first")))
    dealt = _dealt(nodes.select("fp"), covering_masks(radius))
    sizes = dealt.groupBy("table", "key").agg(F.count("*").alias("n")).where(F.col("n") > split_above)
    large = checkpointed(sizes.select("table", "key"))
    if large.isEmpty():
        buckets = dealt
    else:
        again = dealt.join(large, ["table", "key"], "left_semi").select("fp", F.col("table").alias("outer"))
        second = covering_masks(radius, second=True)
        first_masks = F.array(*[F.lit(m) for m in covering_masks(radius)])
        inner = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(m).alias("m")) for i, m in enumerate(second)]))
        both = F.element_at(first_masks, F.col("outer") + 1).bitwiseOR(F.col("_t.m"))
        finer = again.withColumn("_t", inner).select(
            (F.lit(1000) + F.col("outer") * 1000 + F.col("_t.i")).alias("table"),
            F.col("fp").bitwiseAND(both).alias("key"), "fp")
        buckets = dealt.join(large, ["table", "key"], "left_anti").unionByName(finer)
    ordered = buckets.repartition("table", "key").sortWithinPartitions("table", "key")
    labels = component_labels(_links_in_buckets(ordered, radius))
    groups = checkpointed(nodes.join(labels, nodes["fp"] == labels["node"], "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component")))
    names = checkpointed(groups.groupBy("component").agg(F.min("first").alias("component_id")))
    return marks.join(checkpointed(groups.join(names, "component").select("fp", "component_id")), "fp").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id",
        "text_key")


def drop_near_duplicates(docs: DataFrame, width: int, radius: int) -> DataFrame:
    """``docs`` with one row, the smallest id, of each group of near-duplicates."""
    found = near_duplicates(docs, width, radius)
    return keep_decided(docs, found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
