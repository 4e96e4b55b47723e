"""Pairs of texts with nearly the same words.

The similarity of two texts is that of their word sets: words in both, divided by words
in either.  Comparing all texts with each other is out of the question, and so is
meeting on a shared rare word where the vocabulary is small: every word then occurs in a
fixed share of all texts, and the meetings grow with their square.  Texts meet instead
on whole bands of minimum hashes.  Two sets agree in one such hash with a chance equal to
their similarity, so similar sets very likely agree in all hashes of some band and others
hardly ever do.  Every pair that meets is then compared exactly.

Equal word sets are one set where they meet others; their texts are paired at the end.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentscope.session import checkpointed

WORD = r"[\p{L}\p{M}\p{N}]+"
# Hashes that must agree at once, and the share of pairs at the least similarity that no
# band may find.  Pairs above it are missed more rarely still.
BAND_HASHES = 8
MISSED = 0.01
# Bands that meet in one task, whatever the number of sets.
TASK_BANDS = 500_000


def word_set(text: str) -> F.Column:
    """The distinct words of the column ``text``, sorted: runs of letters, marks and
    numbers of any script, lower-cased."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))))


def _bands(sets: DataFrame, bands: int) -> DataFrame:
    """(key, set_id, size, low, high) for every band of each set's minimum hashes.

    ``low`` and ``high`` mark the set's words in 128 bits, so that two sets differ in at
    least as many words as their marks do in bits."""
    rng = np.random.default_rng(20)
    factors = rng.integers(0, 1 << 63, (bands, BAND_HASHES), np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)

    def of_batches(batches):
        for batch in batches:
            if not len(batch):
                continue
            words = batch.column("hashes")
            hashes = words.flatten().to_numpy().astype(np.int64).view(np.uint64)
            starts = (words.offsets.to_numpy()[:-1] - words.offsets[0].as_py()).astype(np.int64)
            bits, upper = np.uint64(1) << (hashes & np.uint64(63)), (hashes & np.uint64(64)) > 0
            marks = [pa.array(np.bitwise_or.reduceat(np.where(half, bits, np.uint64(0)), starts).view(np.int64)) for half in (~upper, upper)]
            for band in range(bands):
                key = np.full(len(batch), band, np.uint64)
                for factor in factors[band]:
                    least = np.minimum.reduceat((hashes * factor) >> np.uint64(20), starts)
                    key = (key ^ least) * np.uint64(0x9E3779B97F4A7C15)
                    key ^= key >> np.uint64(29)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch.column("set_id"), batch.column("size"), *marks],
                                                 ["key", "set_id", "size", "low", "high"])

    hashed = sets.select("set_id", F.size("words").alias("size"), F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    return hashed.mapInArrow(of_batches, "key long, set_id binary, size int, low long, high long")


def similar_sets(sets: DataFrame, least: float) -> DataFrame:
    """(set_a, set_b, similarity) for different sets of ``sets`` (set_id, words) with
    ``similarity`` of ``least`` or more, set_a < set_b.  Sets may repeat.

    Unlike sets that meet by chance grow with the square of the input.  They are told by
    their sizes and marks where they meet, and only the words of the others are fetched."""
    bands = math.ceil(math.log(MISSED) / math.log(1 - least ** BAND_HASHES)) if least < 1 else 1
    found = _bands(sets, bands).repartition(sets.count() * bands // TASK_BANDS + 1, "key").distinct()
    a, b = (found.select("key", *(F.col(c).alias(f"{c}_{side}") for c in ("set_id", "size", "low", "high"))) for side in "ab")
    # The smaller set bounds the words in both, the larger one those in either.
    fitting = F.least("size_a", "size_b") >= F.greatest("size_a", "size_b") * (least - 1e-9)
    apart = F.bit_count(F.col("low_a").bitwiseXOR(F.col("low_b"))) + F.bit_count(F.col("high_a").bitwiseXOR(F.col("high_b")))
    near = apart <= (F.col("size_a") + F.col("size_b")) * ((1 - least) / (1 + least) + 1e-9)
    met = checkpointed(a.join(b, "key").where((F.col("set_id_a") < F.col("set_id_b")) & fitting & near).select(
        F.col("set_id_a").alias("set_a"), F.col("set_id_b").alias("set_b")).distinct())
    wanted = checkpointed(met.select(F.col("set_a").alias("set_id")).union(met.select("set_b")).distinct())
    words = checkpointed(sets.join(wanted, "set_id").groupBy("set_id").agg(F.first("words").alias("words")))
    compared = met.join(words.toDF("set_a", "words_a"), "set_a").join(words.toDF("set_b", "words_b"), "set_b")
    both = F.size(F.array_intersect("words_a", "words_b"))
    return compared.select("set_a", "set_b", (both / (F.size("words_a") + F.size("words_b") - both)).alias("similarity")).where(
        F.col("similarity") >= least)


def similar_pairs(texts: DataFrame, id_column: str, text_column: str, least: float = 0.8) -> DataFrame:
    """(<id>_a, <id>_b, similarity) for every two ids a < b whose texts' word sets have
    a similarity of ``least`` or more.

    Ids must be unique.  Null texts and texts without words are similar to none.  Each
    similarity is exact; about one in a hundred pairs right at ``least`` is missed and
    fewer above it, but none with equal word sets."""
    worded = texts.select(F.col(id_column).alias("id"), word_set(text_column).alias("words")).where(F.size("words") > 0)
    # Half of the digest tells any number of sets apart.
    worded = checkpointed(worded.withColumn("set_id", F.unhex(F.substring(F.sha2(F.array_join("words", " "), 256), 1, 32))))
    members = worded.select("set_id", "id")
    near = similar_sets(worded.select("set_id", "words"), least)
    across = near.join(members.toDF("set_a", "a"), "set_a").join(members.toDF("set_b", "b"), "set_b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "similarity")
    equal = members.toDF("set_id", "a").join(members.toDF("set_id", "b"), "set_id").where(F.col("a") < F.col("b")).select(
        "a", "b", F.lit(1.0).alias("similarity"))
    return across.union(equal).toDF(f"{id_column}_a", f"{id_column}_b", "similarity")
