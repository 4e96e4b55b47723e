"""From raw documents to training tokens, in five stages.

Each stage takes the documents its predecessor kept and returns documents again,
except the last, which returns each document's token ids.  ``run`` writes every
stage to the checkpoint folder, so a lost executor repeats tasks of one stage
and no more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patentscope.llm import bpe, exact_dedup, mixing, quality, queries, simhash
from patentscope.session import checkpointed


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return quality.drop_low_quality(docs)


def exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each distinct text."""
    return exact_dedup.drop_exact_duplicates(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BITS)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats documents of small sources to reach the target weights; every
    document stays at least once."""
    return mixing.mix_sources(docs, repetition_limit=queries.REPETITION_LIMIT).select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's token ids."""
    return bpe.encode(docs, queries.rank_file())


STAGES = [
    ("quality rules", quality_rules),
    ("exact duplicates", exact_duplicates),
    ("near-duplicates", near_duplicates),
    ("source mix", source_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of the corpus made from the ``documents`` of ``data_dir``."""
    docs = queries.table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = checkpointed(stage(spark, docs, data_dir))
    return docs
