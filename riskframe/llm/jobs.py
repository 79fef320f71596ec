"""Predefined jobs over a directory containing the Parquet tables `documents`, `labels` and `benchmark`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.classifier import WindowClassifier
from riskframe.llm.decontamination import find_contamination
from riskframe.llm.mixing import mix_sources
from riskframe.llm.sharding import SlotMap, build_shard_index
from riskframe.llm.simhash import near_duplicate_components
from riskframe.llm.suffixes import find_repeats
from riskframe.llm.token_files import TokenCorpus
from riskframe.llm.tokenization import TextEncoder
from riskframe.llm.toxicity import fit_toxicity_classifier, score_toxicity
from riskframe.sources.storage import new_unique_path
from riskframe.sources.tables import read_table

N_SHARDS = 8
EOS_TOKEN_ID = 2
N_FOLDS = 5


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component of near duplicates."""
    return near_duplicate_components(
        read_table(spark, data_dir, "documents", spread=True)
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, slot_map_dir: str | None = None
) -> DataFrame:
    """Assign each document to one of eight shards balanced by byte size; `slot` is its position in the shard.

    The slot map is saved to `slot_map_dir`, which defaults to a new directory in shared storage.
    """
    docs = read_table(spark, data_dir, "documents")
    slot_map_dir = slot_map_dir or new_unique_path(spark, "slot-map")
    SlotMap.plan(docs, N_SHARDS).save(spark, slot_map_dir)
    slot_map = SlotMap.load(spark, slot_map_dir)
    return build_shard_index(docs, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )


def token_id_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token ids in `doc_id` order, then read back each one's offset, length and checksum.

    The files are written to `output_dir`, which defaults to a new directory in shared storage.
    """
    docs = (
        read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .orderBy("doc_id")
    )
    corpus = TokenCorpus.write(
        docs,
        output_dir or new_unique_path(spark, "token-ids"),
        TextEncoder(spark, EOS_TOKEN_ID),
    )
    return corpus.checksums().select("doc_id", "start", "n_tokens", "ids_crc32")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. The `held_out` fifth is excluded from training and can be used for evaluation."""
    scores = score_toxicity(
        read_table(spark, data_dir, "documents", spread=True),
        toxicity_model(spark, data_dir),
    )
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> WindowClassifier:
    """Train the toxicity classifier on the labels that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity_classifier(read_table(spark, data_dir, "documents"), labels)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, a digest of the matched item ids, and a `contaminated` flag."""
    docs = read_table(spark, data_dir, "documents", spread=True)
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicated passages of 50 words or more, and its text with later occurrences removed."""
    return find_repeats(read_table(spark, data_dir, "documents", spread=True))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch in which each source's byte share is proportional to the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"), annotate=True)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % N_FOLDS == 0
