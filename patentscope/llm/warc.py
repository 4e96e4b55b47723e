"""Web archives as chunked record tables.

A payload is handled as rows of (record, chunk number, data), with the digest and
size so far on every row, so no step needs a whole payload at once and the last
row of a record tells its digest.  Payloads above the chunk size are written as
segments, which the WARC format calls continuation records.

Spark writes and reads the archives as text whose lines end in the blank line
that closes a WARC record.  They can therefore lie in any store Spark reaches.
They are compressed, so a file is read by one task from its start and its records
follow each other.  A payload that itself holds blank lines spans several lines
and is put together by its declared length.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentscope.session import checkpointed

CHUNK_BYTES = 1 << 20
END = b"\r\n\r\n"
CHUNK_ROW = ("record_id string, chunk int, last boolean, data binary, payload_bytes long, payload_digest string, "
             "record_type string, refers_to string, url string")
BATCH_BYTES = 8 << 20


def _digest(sha1) -> str:
    return base64.b32encode(sha1.digest()).decode()


def _batches(rows, schema: pa.Schema, size):
    """Rows gathered into record batches of about ``BATCH_BYTES``."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += size(row) + 100
        if total >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, total = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _chunks(payload: bytes, size: int):
    """(number, is last, data, digest so far) of a payload; at least one."""
    sha1 = hashlib.sha1()
    count = max(1, -(-len(payload) // size))
    for k in range(count):
        data = payload[k * size:(k + 1) * size]
        sha1.update(data)
        yield k, k == count - 1, data, _digest(sha1)


def payload_digests(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """(record_id, payload_bytes, payload_digest, key) per row of ``pages``
    (record_id, url, payload); ``key`` is the payload's xxhash64."""
    schema = pa.schema({"record_id": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
                        "key": pa.int64()})

    def of_batches(batches):
        for batch in batches:
            digests = [[d for *_, d in _chunks(p.as_py(), chunk_bytes)][-1] for p in batch.column(1)]
            sizes = [len(p.as_buffer()) if p.as_buffer() else 0 for p in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.string()), pa.array(sizes, pa.int64()),
                                              pa.array(digests, pa.string()), batch.column(2)], schema=schema)

    return pages.select("record_id", "payload", F.xxhash64("payload")).mapInArrow(
        of_batches, "record_id string, payload_bytes long, payload_digest string, key long")


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES) -> None:
    """Writes one record per row of ``pages`` (record_id long, url, payload binary).

    Of records with equal payloads of at least ``least_revisit_bytes``, the one
    with the largest id is a response and the others revisit it, without a
    payload of their own.  Rows that repeat id and payload are responses alike.
    A null payload counts as empty; a record without an id is a response."""
    pages = pages.select("record_id", F.coalesce("url", F.lit("")).alias("url"),
                         F.coalesce("payload", F.lit(b"")).alias("payload"))
    sums = checkpointed(payload_digests(pages, chunk_bytes))
    same = ["payload_digest", "payload_bytes"]
    latest = sums.where(F.col("payload_bytes") >= least_revisit_bytes).groupBy(*same).agg(
        F.max(F.col("record_id").cast("long")).alias("refers_to"))
    revisits = sums.join(checkpointed(latest), same).where(F.col("record_id").cast("long") != F.col("refers_to"))
    revisits = checkpointed(revisits.select(F.col("record_id").cast("long"), "key", "refers_to", "payload_digest").distinct())
    planned = pages.withColumn("key", F.xxhash64("payload")).join(revisits, ["record_id", "key"], "left").select(
        "record_id", "url", "refers_to", "payload_digest", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    schema = pa.schema({"value": pa.binary()})

    def record(kind: str, row: dict, fields: list[str], data: bytes) -> dict:
        url = re.sub(r"[\x00-\x20]+", "%20", row["url"])
        head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Target-URI: {url}", f"WARC-Date: {date}", *fields,
                f"Content-Length: {len(data)}"]
        return {"value": "\r\n".join(head).encode() + END + data}

    def records(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                name = f"WARC-Record-ID: <urn:page:{'' if row['record_id'] is None else row['record_id']}>"
                if row["refers_to"] is not None:
                    yield record("revisit", row, [name, f"WARC-Refers-To: <urn:page:{row['refers_to']}>",
                                                  f"WARC-Payload-Digest: sha1:{row['payload_digest']}"], b"")
                    continue
                origin = uuid.uuid4()
                for k, last, data, digest in _chunks(row["payload"], chunk_bytes):
                    fields = [name] if k == 0 else [f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>",
                                                    f"WARC-Segment-Origin-ID: <urn:uuid:{origin}>"]
                    if last:
                        fields.append(f"WARC-Payload-Digest: sha1:{digest}")
                    if not (k == 0 and last):
                        fields.append(f"WARC-Segment-Number: {k + 1}")
                    if k and last:
                        fields.append(f"WARC-Segment-Total-Length: {len(row['payload'])}")
                    yield record("continuation" if k else "response", row, fields, data)

    lines = planned.mapInArrow(lambda b: _batches(records(b), schema, lambda r: len(r["value"])), "value binary")
    lines.select(F.col("value").cast("string")).write.option("lineSep", END.decode()).option("compression", "gzip").text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The chunk table (``CHUNK_ROW``) of the archives in ``folder``.

    ``payload_bytes`` and ``payload_digest`` cover the record up to and with the
    chunk; a revisit has one empty chunk with the digest its header declares."""
    schema = pa.schema({"record_id": pa.string(), "chunk": pa.int32(), "last": pa.bool_(), "data": pa.binary(),
                        "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(),
                        "refers_to": pa.string(), "url": pa.string()})

    def rows(batches):
        head, left, start, whole = None, 0, {}, True
        for batch in batches:
            for value in batch.column(0):
                line = value.as_py()
                if head is not None:
                    line = line if fresh else END + line
                    # Data that ends in a line break runs into the blank line behind it, and
                    # the text is split too early: the surplus holds the next record's header.
                    data, line = line[:left], line[left + len(END):]
                    fresh, left = False, left - len(data)
                    sha1.update(data)
                    size += len(data)
                    revisit = start["WARC-Type"] == "revisit"
                    yield {"record_id": start["WARC-Record-ID"][len("<urn:page:"):-1] or None, "chunk": chunk,
                           "last": whole and left == 0, "data": data, "payload_bytes": size,
                           "payload_digest": head["WARC-Payload-Digest"][5:] if revisit else _digest(sha1),
                           "record_type": start["WARC-Type"], "url": start["WARC-Target-URI"],
                           "refers_to": start["WARC-Refers-To"][len("<urn:page:"):-1] if revisit else None}
                    chunk += 1
                    if left == 0:
                        head = None
                if head is None and line:
                    head = dict(x.split(": ", 1) for x in line.decode().split("\r\n")[1:])
                    left, fresh = int(head["Content-Length"]), True
                    if head["WARC-Type"] != "continuation":
                        start, sha1, size, chunk = head, hashlib.sha1(), 0, 0
                    number, total = head.get("WARC-Segment-Number"), head.get("WARC-Segment-Total-Length")
                    whole = number is None or total is not None

    lines = spark.read.option("lineSep", END.decode()).text(folder).select(F.col("value").cast("binary"))
    return lines.mapInArrow(lambda b: _batches(rows(b), schema, lambda r: len(r["data"])), CHUNK_ROW)


def record_summaries(chunks: DataFrame) -> DataFrame:
    """(record_id, payload_bytes, payload_digest, record_type, refers_to) per
    record; a revisit has the size of the response it refers to."""
    records = checkpointed(chunks.where("last").select(F.col("record_id").cast("long").alias("record_id"), "payload_bytes",
                                                       "payload_digest", "record_type", F.col("refers_to").cast("long")))
    sizes = records.where(F.col("record_type") == "response").select(
        F.col("record_id").alias("refers_to"), "payload_digest", F.col("payload_bytes").alias("full")).distinct()
    return records.join(sizes, ["refers_to", "payload_digest"], "left").select(
        "record_id", F.coalesce("full", "payload_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
