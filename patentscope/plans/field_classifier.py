"""Assign WIPO technology fields to patents from their title and abstract.

Training rows are the patents that have a labelled field row: the label is
the patent's primary field (lowest ``wipo_field_sequence`` among its rows
with a field title, trailing spaces trimmed).  The text is the title and
abstract of the patent's first row.  Features are hashed term frequencies
weighted by IDF; the model is multinomial naive Bayes, which trains in one
distributed aggregation pass whatever the data size (its per-class sums are
``classes x features`` doubles, independent of the number of patents).

Patents are split into train and held-out sets by a hash of their id, so the
split is the same on every run and every partitioning.  The job returns a
prediction for every patent -- labelled or not -- with its split, which
serves both uses: filling in unknown fields and measuring held-out accuracy.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, StopWordsRemover, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentscope.operators.dedup import first_by_key

# Words are runs of letters or digits in any script.
TOKEN_PATTERN = r"[^\p{L}\p{N}]+"
# Hashed vocabulary size.  Training keeps a dense classes x features buffer
# per task (35 fields x 2**16 doubles is about 18 MB).
NUM_FEATURES = 1 << 16
TEST_PERCENT = 20


def patent_texts(raw_patent: DataFrame) -> DataFrame:
    """(patent_id, text): title and abstract of each patent's first row."""
    cols = [c for c in ("patent_title", "patent_abstract") if c in raw_patent.columns]
    base = raw_patent.select(F.col("patent_id").cast("string").alias("patent_id"), *cols, "_seq")
    first = first_by_key(base, ["patent_id"], cols)
    return first.select("patent_id", F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in cols]).alias("text"))


def patent_fields(raw_wipo: DataFrame) -> DataFrame:
    """(patent_id, label, fields): the primary field and the set of all
    labelled fields of each patent with at least one field title."""
    rows = raw_wipo.where(F.col("wipo_field_title").isNotNull()).select(
        F.col("patent_id").cast("string").alias("patent_id"), F.col("wipo_field_sequence").alias("seq"),
        F.trim(F.col("wipo_field_title")).alias("field"))
    return rows.groupBy("patent_id").agg(F.min_by("field", "seq").alias("label"),
                                         F.array_sort(F.collect_set("field")).alias("fields"))


def labelled_texts(raw_patent: DataFrame, raw_wipo: DataFrame, test_percent: int = TEST_PERCENT) -> DataFrame:
    """Every patent's text with its labels (NULL when unlabelled) and split:
    'train', 'test' or 'unlabelled'."""
    rows = patent_texts(raw_patent).join(patent_fields(raw_wipo), "patent_id", "left")
    held_out = F.pmod(F.xxhash64("patent_id"), F.lit(100)) < test_percent
    split = (F.when(F.col("label").isNull(), F.lit("unlabelled"))
             .when(held_out, F.lit("test")).otherwise(F.lit("train")))
    return rows.withColumn("split", split)


def field_pipeline(num_features: int = NUM_FEATURES, smoothing: float = 1.0) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="label", outputCol="label_index", handleInvalid="skip"),
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=TOKEN_PATTERN, minTokenLength=2),
        StopWordsRemover(inputCol="tokens", outputCol="words"),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        NaiveBayes(featuresCol="features", labelCol="label_index", modelType="multinomial", smoothing=smoothing),
    ])


def train_field_classifier(rows: DataFrame, num_features: int = NUM_FEATURES) -> PipelineModel:
    """Fit the pipeline on the 'train' rows."""
    return field_pipeline(num_features).fit(rows.where(F.col("split") == "train"))


def classify_fields(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(patent_id, split, label, predicted_field, confidence, correct,
    in_fields) for every row; ``correct`` compares with the primary field,
    ``in_fields`` with any labelled field."""
    indexer = model.stages[0]
    unlabelled = rows.withColumn("label", F.lit(None).cast("string"))
    # The label indexer is skipped at prediction time so unlabelled rows stay.
    scored = PipelineModel(model.stages[1:]).transform(unlabelled.select("patent_id", "text"))
    named = IndexToString(inputCol="prediction", outputCol="predicted_field", labels=indexer.labels).transform(scored)
    confidence = F.array_max(vector_to_array("probability"))
    out = named.select("patent_id", "predicted_field", confidence.alias("confidence")).join(
        rows.select("patent_id", "split", "label", "fields"), "patent_id")
    return out.select("patent_id", "split", "label", "predicted_field", "confidence",
                      (F.col("predicted_field") == F.col("label")).alias("correct"),
                      F.array_contains(F.coalesce("fields", F.array().cast("array<string>")),
                                       F.col("predicted_field")).alias("in_fields"))


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """One row: held-out patents, primary-field accuracy, any-field accuracy
    and the share of the most common primary field (what always predicting
    that field would score)."""
    test = predictions.where(F.col("split") == "test")
    majority = (predictions.where(F.col("split") == "train").groupBy("label").count()
                .agg(F.max("count").alias("m"), F.sum("count").alias("n"))
                .select((F.col("m") / F.col("n")).alias("b")).scalar())
    return test.agg(F.count("*").alias("patents"), F.avg(F.col("correct").cast("double")).alias("accuracy"),
                    F.avg(F.col("in_fields").cast("double")).alias("any_field_accuracy"),
                    majority.alias("majority_share"))
