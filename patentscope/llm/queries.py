"""The corpus operators applied to the tables of a data folder.

Every function takes (spark, data_dir) and returns a DataFrame over all rows and
whole texts of its table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentscope.llm import (
    bpe, collocations, exact_dedup, fill_middle, licences, mixing, ngram_lm, pseudonyms, quality, simhash, toxicity,
    warc,
)
from patentscope.session import checkpoint_dir

# SimHash near-duplicates: words per shingle and differing bits allowed.
SHINGLE_WORDS = 4
MAX_BITS = 4
# Times a source's documents may be repeated for each use of the largest source.
REPETITION_LIMIT = 2.0
PSEUDONYM_KEY_CONF = "spark.patentscope.pseudonymKey"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def rank_file() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the equal text that stays, the newest (largest id)."""
    return exact_dedup.exact_duplicates(table(spark, data_dir, "documents"), keep="largest").drop("text_key")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text statistics and whether the quality rules keep it."""
    return quality.quality_verdicts(table(spark, data_dir, "documents")).drop("text_key")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near-duplicates."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BITS).drop("text_key")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of the mixed corpus, as often as each is used: small sources
    count for more, but are repeated at most twice as often as the largest."""
    mixed = mixing.mix_sources(table(spark, data_dir, "documents"), repetition_limit=REPETITION_LIMIT)
    return mixed.select("doc_id", "source", "mix_copy", "mix_order")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of tokens, with digests of its token ids and of
    the bytes they decode to."""
    return token_digest_rows(table(spark, data_dir, "documents"))


def token_digest_rows(docs: DataFrame) -> DataFrame:
    coded = bpe.decode(bpe.encode(docs, rank_file()), rank_file())
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every page to web archives in the checkpoint folder, equal payloads
    once, and tells what the archives hold."""
    pages = table(spark, data_dir, "pages").select(F.col("page_id").alias("record_id"), "url",
                                                   F.col("html").cast("binary").alias("payload"))
    folder = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    warc.write_archives(pages, folder)
    return warc.record_summaries(warc.read_archives(spark, folder)).withColumnRenamed("record_id", "page_id")


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability under a model that learned from nine tenths
    of them; the tenth held out is chosen by a checksum of the id."""
    training = F.crc32(F.col("doc_id").cast("string")) % 10 != 0
    return ngram_lm.score_texts(table(spark, data_dir, "documents"), training)


def pseudonymous_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with pseudonyms for personal numbers, dates and mail
    addresses.  The key comes from the setting ``PSEUDONYM_KEY_CONF``."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None) or "not a secret"
    return pseudonyms.pseudonymise(table(spark, data_dir, "documents"), key).select("doc_id", "text")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the licence families its notices name."""
    docs = table(spark, data_dir, "documents")
    found = licences.licence_notices(docs).groupBy("doc_id").agg(
        F.sort_array(F.collect_set("family")).alias("licences"), F.count("*").alias("n_notices"))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("licences", F.array().cast("array<string>")).alias("licences"),
        F.coalesce("n_notices", F.lit(0)).alias("n_notices"))


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training: form and lengths, with
    digests of the output and of the text restored from it."""
    return fill_in_middle_rows(table(spark, data_dir, "documents"))


def fill_in_middle_rows(docs: DataFrame) -> DataFrame:
    return fill_middle.restore_texts(fill_middle.fill_in_middle(docs)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2000 phrases whose parts attract each other most."""
    return collocations.collocations(table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being toxic, learned from the labels of four
    fifths of them; the fifth held out is chosen by a checksum of the id."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = toxicity.toxicity_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
