"""Toxicity by compression: which dictionary describes a text more briefly?

Two zstandard dictionaries are trained, one on ordinary text and one on toxic text.  A
window of a few words that compresses to fewer bytes with the toxic dictionary speaks
for toxicity.  The two share a base of ordinary text: what any text of the corpus looks
like then costs both the same, and only the rest of each dictionary makes a difference.

The toxic part is trained twice.  Most windows of toxic texts are ordinary too, so the
first dictionaries, each from one half of the toxic texts, pick the windows of the other
half that they shorten; a window never vouches for itself.  The second is trained on the
windows picked.

How many windows gain how many bytes is turned into a probability by a logistic
regression on labelled texts that no dictionary has seen.  Only this bounded sample of
labelled texts is fetched; all other work is spread over tasks.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentscope.llm.text import blocks
from patentscope.session import checkpointed

# Labelled texts of each class to learn from, and windows of each role among them.
SAMPLE_TEXTS = 4_000
SAMPLE_WINDOWS = 150_000
BLOCK_CHARS = 4_000_000

# Up to eight words; a longer word than 64 bytes counts as several.
WINDOW = re.compile(rb"(?:\s*[^\s]{1,64}){1,8}")
BASE_BYTES, CLASS_BYTES = 32_768, 4_096
# The trainer picks segments of so many bytes by how often their parts of so many occur.
SEGMENT, PART = 16, 6
LEAST_GAIN = 2
GAINS = (1, 2, 3, 4, 5, 7)
# Bytes are only comparable if matches are looked for thoroughly.  Frames carry no header
# fields, which would add the same bytes to every window.
PARAMETERS = dict(window_log=17, hash_log=16, chain_log=17, search_log=7, min_match=3, target_length=32,
                  strategy=zstandard.STRATEGY_BTOPT, write_content_size=0, write_checksum=0, write_dict_id=0,
                  format=zstandard.FORMAT_ZSTD1_MAGICLESS)


def windows(text: bytes) -> list[bytes]:
    """The words of ``text``, eight at a time."""
    return WINDOW.findall(b" " + text)


def dictionary(samples: list[bytes], size: int) -> bytes:
    """A dictionary trained on ``samples``; too few to train on are one as they are."""
    try:
        return zstandard.train_dictionary(size, samples, k=SEGMENT, d=PART).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def compressor(content: bytes):
    """A function that compresses a window with the dictionary ``content``."""
    parameters = zstandard.ZstdCompressionParameters(**PARAMETERS)
    if len(content) < 8:
        return zstandard.ZstdCompressor(compression_params=parameters).compress
    trained = zstandard.ZstdCompressionDict(content)
    trained.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=trained, compression_params=parameters).compress


def gains(found: list[bytes], ordinary, toxic) -> np.ndarray:
    """Bytes that each window is shorter with the toxic dictionary."""
    return np.fromiter((len(ordinary(w)) - len(toxic(w)) for w in found), np.int64, len(found))


def train_dictionaries(ordinary: tuple[list[bytes], list[bytes]], toxic: tuple[list[bytes], list[bytes]]) -> tuple[bytes, bytes]:
    """The ordinary and the toxic dictionary, from windows of two halves of each
    class's texts."""
    base = dictionary(ordinary[0], BASE_BYTES)
    plain = base + dictionary(ordinary[1], CLASS_BYTES)
    compress = compressor(plain)
    drafts = [compressor(base + dictionary(half, CLASS_BYTES)) for half in toxic]
    picked = []
    for half, draft in zip(toxic, reversed(drafts)):
        picked += [half[i] for i in np.flatnonzero(gains(half, compress, draft) >= LEAST_GAIN)]
    return plain, base + dictionary(picked or toxic[0] + toxic[1], CLASS_BYTES)


def window_features(docs: DataFrame, plain: bytes, toxic: bytes) -> DataFrame:
    """``docs`` (id, text and more) with ``features`` in place of the text: the shares
    of its windows with each of ``GAINS``, the mean gain and the number of windows."""
    others = [c for c in docs.columns if c != "text"]
    kinds = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in others)

    def of_text(text: bytes, with_plain, with_toxic) -> list[float]:
        gain = gains(windows(text), with_plain, with_toxic)
        # Short texts have few windows; a share of one or two says little.
        shares = [float((gain >= least).sum() / (len(gain) + 8)) for least in GAINS]
        return [*shares, float(gain.clip(-8, 8).sum() / (len(gain) + 8)), float(np.log1p(len(gain)))]

    def of_batches(batches):
        with_plain, with_toxic = compressor(plain), compressor(toxic)
        for block in blocks(batches, BLOCK_CHARS):
            found = [of_text(x.as_buffer().to_pybytes(), with_plain, with_toxic) for x in pc.utf8_lower(block.column("text"))]
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in others), pa.array(found, pa.list_(pa.float64()))],
                                             [*others, "features"])

    return docs.mapInArrow(of_batches, f"{kinds}, features array<double>")


def _labelled_sample(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """(toxic, part, text) of at most ``SAMPLE_TEXTS`` texts of each class, the same at
    each run; ``part`` deals them over five roles."""
    chance = F.xxhash64("id", F.lit("sample"))
    chosen = [labels.where(F.col("toxic") == kind).orderBy(chance, "id").limit(SAMPLE_TEXTS) for kind in (0, 1)]
    chosen = checkpointed(chosen[0].union(chosen[1]).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(5)).cast("int")))
    return checkpointed(rows.join(F.broadcast(chosen), "id").select("id", "toxic", "part", "text"))


def _sample_windows(sample: DataFrame) -> dict[tuple[int, int], list[bytes]]:
    """At most ``SAMPLE_WINDOWS`` windows for each class and half of the dictionaries'
    texts."""
    def of_batches(batches):
        for block in blocks(batches, BLOCK_CHARS):
            for row in range(len(block)):
                found = windows(pc.utf8_lower(block.column("text")[row]).as_buffer().to_pybytes())
                same = [pa.array([block.column(c)[row].as_py()] * len(found), pa.int32()) for c in ("toxic", "part")]
                yield pa.RecordBatch.from_arrays([*same, pa.array(found, pa.binary())], ["toxic", "part", "piece"])

    pieces = checkpointed(sample.where("part < 4").select("toxic", (F.col("part") % 2).alias("part"), "text").mapInArrow(
        of_batches, "toxic int, part int, piece binary"))
    found = {}
    for toxic in (0, 1):
        for part in (0, 1):
            some = pieces.where((F.col("toxic") == toxic) & (F.col("part") == part)).select("piece")
            some = some.orderBy(F.xxhash64("piece"), "piece").limit(SAMPLE_WINDOWS)
            found[toxic, part] = some.toArrow()["piece"].to_pylist()
    return found


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id and ``score``, the probability that it is toxic.

    ``labels`` has the same ids and ``toxic`` (1 or 0; other rows are ignored); the
    texts of at most ``SAMPLE_TEXTS`` of each kind are learned from.  The shares of the
    two kinds among all labels set the level of the scores.  A null text counts as
    empty and gets the score of a text without windows.  If one kind has no texts to
    learn from, each score is the share of toxic labels, or 0 without labels."""
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    known = labels.select(F.col(id_column).alias("id"), F.col("toxic").cast("int").alias("toxic")).where(
        F.col("id").isNotNull() & F.col("toxic").isin(0, 1))
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    sample = _labelled_sample(rows, known)
    unseen = {r["toxic"]: r["count"] for r in sample.where("part = 4").groupBy("toxic").count().collect()}
    if len(unseen) < 2:
        share = totals.get(1, 0) / max(sum(totals.values()), 1)
        return rows.select(F.col("id").alias(id_column), F.lit(float(share)).alias("score"))

    found = _sample_windows(sample)
    plain, toxic = train_dictionaries((found[0, 0], found[0, 1]), (found[1, 0], found[1, 1]))
    seen = window_features(sample.where("part = 4").select("toxic", "text"), plain, toxic)
    weight = F.when(F.col("toxic") == 1, totals[1] / unseen[1]).otherwise(totals[0] / unseen[0])
    seen = checkpointed(seen.withColumn("weight", weight / sum(totals.values())))
    model = LogisticRegression(labelCol="toxic", weightCol="weight", regParam=1e-4).fit(
        seen.withColumn("features", array_to_vector("features")))
    scored = window_features(rows, plain, toxic).withColumn("features", array_to_vector("features"))
    return model.transform(scored).select(F.col("id").alias(id_column), vector_to_array("probability")[1].alias("score"))
