import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from shelfwright.operators.joins import lookup, many_to_many_join
from tests.support.frames import create_df, collect_sorted_tuples


def test_null_join_keys_do_not_match(spark):
    df = create_df(spark, [(1, "a"), (2, None), (3, "")], "id key")
    lookup_df = create_df(spark, [("a", "x"), (None, "y")], "key value")
    assert collect_sorted_tuples(lookup(df, lookup_df, "key"), "id", "value") == [
        (1, "x"),
        (2, None),
        (3, None),
    ]
    assert collect_sorted_tuples(lookup(df, lookup_df, "key", "left_anti"), "id") == [
        (2,),
        (3,),
    ]


def test_splits_skewed_key_when_lookup_table_is_aggregated_on_join_key(spark):
    session = spark.newSession()
    for config_key, value in {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }.items():
        session.conf.set(config_key, value)
    join_key = when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("key")
    df = session.range(60_000, numPartitions=8).select("id", join_key)
    joined_df = lookup(df, df.groupBy("key").count(), "key")
    result_rows = (
        joined_df.select("*", spark_partition_id().alias("task")).toArrow().to_pylist()
    )
    assert len(result_rows) == 60_000
    assert len({row["task"] for row in result_rows if row["key"] == 0}) > 1


@pytest.mark.parametrize("broadcast_up_to", ["-1", "10m"])
def test_splits_high_fan_out_key_across_partitions(spark, broadcast_up_to):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_up_to)
    df = session.range(300, numPartitions=1).selectExpr(
        "id", "if(id < 200, -1, id) AS key"
    )
    joined_df = many_to_many_join(
        df, df.selectExpr("key", "'same' AS value"), "key", fan_out=10
    )
    result_pdf = joined_df.select("id", spark_partition_id().alias("task")).toPandas()
    assert result_pdf.id.value_counts().to_dict() == {
        n: 200 if n < 200 else 1 for n in range(300)
    }
    assert result_pdf.task.value_counts().max() < 0.7 * len(result_pdf)
