import pytest
from pyspark.sql import functions as F

from riskframe.operators import relational

N_KEYS = 3000


@pytest.fixture
def fixed_partitions(spark):
    """Disable adaptive query execution so that shuffle partitions are not coalesced or split."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("hot_key", [-1, None, 0], ids=["unseen", "null", "once rare"])
def test_new_hot_key_does_not_skew_partitions(
    spark, no_broadcasts, fixed_partitions, monkeypatch, hot_key
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_KEYS", 10)
    lookup_df = spark.range(N_KEYS).selectExpr(
        "id as key", "id as frequency", "id * 7 as value"
    )
    join_key = F.when(F.col("id") % 2 == 0, F.lit(hot_key)).otherwise(
        F.floor(F.col("id") / 2)
    )
    skewed_df = spark.range(2 * N_KEYS, numPartitions=8).withColumn("key", join_key)
    actual = (
        relational.skew_aware_lookup(skewed_df, lookup_df, ["key"], "frequency")
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert sorted(actual.id) == list(range(2 * N_KEYS))
    is_matched = actual.key >= 0
    assert (
        actual.value[is_matched] == 7 * actual.key[is_matched]
    ).all() and actual.value[~is_matched].isna().all()
    assert actual.task.value_counts(normalize=True).max() < 0.1
