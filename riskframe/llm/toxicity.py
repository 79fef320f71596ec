"""Score documents for toxicity with a bidirectional recurrent network over words and characters.

The network is trained on a bounded sample of the labelled documents, then broadcast and applied to each full
document in overlapping windows. Scoring requires no shuffle and depends only on the text.
"""

from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import random_sort_key
from riskframe.llm.classifier import ClassifierSettings, WindowClassifier
from riskframe.llm.documents import chunked_text_udf, text_bytes, unique_column_name
from riskframe.sources.storage import materialize, temporary_tables

TOXICITY_THRESHOLD = 0.5
MAX_TRAINING_DOCUMENTS = 4000
MAX_TRAINING_BYTES = 12 << 20


def fit_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_bytes: int = MAX_TRAINING_BYTES,
    settings: ClassifierSettings = ClassifierSettings(),
) -> WindowClassifier:
    """Train a classifier on the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Documents are sampled by a hash of `doc_id`, up to `max_documents` untruncated texts and `max_bytes` in
    total, with half of each limit allocated to each class. Labels that are null or have a null id are ignored.
    Duplicate ids resolve to the maximum label (toxic) and the maximum text. If a class is missing from the
    sample, every text containing words is scored with the toxic base rate, which is 0 if there are no labels.
    """
    toxic = F.col("toxic").cast("int")
    sort_key = random_sort_key(["doc_id"], settings.seed, "toxicity")
    valid_labels = labels.filter(F.col("doc_id").isNotNull() & toxic.isin(0, 1))
    with temporary_tables():
        deduped_labels = materialize(
            valid_labels.groupBy("doc_id").agg(F.max(toxic).alias("toxic")),
            "toxicity-labels",
        )
        base_rate = deduped_labels.select(F.zeroifnull(F.avg("toxic"))).first()[0]
        negatives, positives = (
            deduped_labels.filter(toxic == label)
            .orderBy(sort_key)
            .limit(max_documents // 2)
            for label in (0, 1)
        )
        candidates = docs.select("doc_id", "text").join(
            F.broadcast(negatives.union(positives)), "doc_id"
        )
        candidates = (
            candidates.filter(text_bytes() <= max_bytes // 2)
            .groupBy("doc_id", "toxic")
            .agg(F.max("text").alias("text"))
        )
        candidates = materialize(candidates, "toxicity-sample")
        cumulative_bytes = F.sum("size").over(
            Window.partitionBy("toxic").orderBy(sort_key)
        )
        sizes = candidates.select(
            "doc_id", "toxic", text_bytes().alias("size")
        ).coalesce(1)
        selected_ids = sizes.select("doc_id", cumulative_bytes.alias("so_far")).filter(
            F.col("so_far") <= max_bytes // 2
        )
        sample = (
            candidates.join(F.broadcast(selected_ids), "doc_id", "left_semi")
            .toArrow()
            .sort_by("doc_id")
        )
    return WindowClassifier.fit(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), base_rate, settings
    )


def toxicity_score(
    spark: SparkSession, model: WindowClassifier, text: Column | str = "text"
) -> Column:
    """Return the text's maximum window score, from 0 to 1. Null texts and texts without words score 0."""
    broadcast_model = spark.sparkContext.broadcast(
        (asdict(model.settings), model.tags, model.table, model.weights)
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        settings, *model_params = broadcast_model.value
        return pa.array(
            WindowClassifier(ClassifierSettings(**settings), *model_params).score(texts)
        )

    return chunked_text_udf(score_batch, "double")(F.make_valid_utf8(text))


def score_toxicity(
    docs: DataFrame, model: WindowClassifier, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if the score is at least the threshold, else 0) for each row."""
    scored = docs.select(
        "doc_id", toxicity_score(docs.sparkSession, model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: WindowClassifier, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, with their columns unchanged."""
    score_col = unique_column_name(docs, "score")
    return (
        docs.withColumn(score_col, toxicity_score(docs.sparkSession, model))
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )
