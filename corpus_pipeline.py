"""Pipeline that turns raw documents into token files for a training run.

Each stage takes a Spark session, the previous stage's output and the input table directory. Its output is
written to Parquet before the next stage reads it, so losing an executor recomputes at most one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.decontamination import drop_contaminated
from riskframe.llm.jobs import EOS_TOKEN_ID, toxicity_model
from riskframe.llm.mixing import mix_sources
from riskframe.llm.simhash import drop_near_duplicates
from riskframe.llm.token_files import TokenCorpus
from riskframe.llm.tokenization import TextEncoder
from riskframe.llm.toxicity import drop_toxic
from riskframe.sources.storage import (
    new_unique_path,
    create_scratch_dir,
    temporary_tables,
    write_table,
)
from riskframe.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in `sf_dir`. Null texts are kept."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the first document of each group. Null and blank texts form a single group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the `benchmark` table. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size. Null counts as a source."""
    return mix_sources(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row, including duplicates, as token IDs in the mixed order. A null text yields only the EOS token.

    Return each document's position and checksum as read back from the files, plus the output `folder`.
    """
    corpus = TokenCorpus.write(
        docs,
        new_unique_path(spark, "training-tokens"),
        TextEncoder(spark, EOS_TOKEN_ID),
    )
    return corpus.checksums().withColumn("folder", F.lit(corpus.folder))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix),
    ("token_id_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Extra columns pass through, and empty input gives empty output."""
    docs = read_table(spark, sf_dir, "documents", spread=True)
    scratch_dir = create_scratch_dir(spark, "corpus-stages")
    for name, stage in STAGES:
        with temporary_tables():
            docs = write_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
