"""Check query plans and partition sizes to verify that jobs scale to large, skewed tables."""

import re

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from riskframe.jobs import (
    attributions,
    encoding,
    evaluation,
    explanations,
    preparation,
    thresholds,
)
from riskframe.operators.ranking import Ranking

N_ROWS = 60_000
LARGE_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "48",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def large_cluster(spark):
    """Yield a session with many shuffle partitions and automatic broadcast joins disabled."""
    original_conf = {key: spark.conf.get(key) for key in LARGE_CLUSTER_CONF}
    for key, value in LARGE_CLUSTER_CONF.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in original_conf.items():
        spark.conf.set(key, value)


def _explain_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def _largest_partition_share(df: DataFrame) -> float:
    by_partition = df.withColumn("task", F.spark_partition_id()).groupBy("task")
    sizes = [
        row.n
        for row in by_partition.agg(
            F.count("*").alias("n"), F.max(F.hash(*df.columns))
        ).collect()
    ]
    return max(sizes) / sum(sizes)


def test_ranking_distributes_single_group_across_partitions(large_cluster):
    scores_df = large_cluster.range(N_ROWS).selectExpr(
        "'m' AS model", "0.5 + id * 1e-14 AS score", "id % 2 AS label"
    )
    assert _largest_partition_share(Ranking.of(scores_df, ["model"]).roc_points()) < 0.1


@pytest.mark.parametrize(
    "job",
    [
        preparation.duplicate_flags,
        encoding.onehot_fit,
        encoding.tfidf_fit,
        evaluation.roc_curves,
        evaluation.gini_by_partner,
        evaluation.decision_swap_sets,
        thresholds.hybrid_threshold,
        thresholds.partner_cost_thresholds,
        explanations.rejection_reasons,
        attributions.shap_interaction_pairs,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_has_no_single_partition_cross_join_or_row_wise_python_udf(
    spark, small_dir, capsys, job
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|BatchEvalPython",
        _explain_plan(job(spark, small_dir), capsys),
    )


def test_duplicates_are_flagged_with_a_single_scan(spark, small_dir, capsys):
    flagged_df = preparation.duplicate_flags(spark, small_dir)
    flagged_df.collect()
    assert (
        _explain_plan(flagged_df, capsys)
        .split("== Initial Plan ==")[0]
        .count("Scan parquet")
        == 1
    )
