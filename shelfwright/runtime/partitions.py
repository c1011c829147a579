"""Repartitioning helpers that preserve parallelism for small but compute-heavy datasets."""

from pyspark.sql import Column, DataFrame


def repartition_without_coalescing(
    df: DataFrame, *partition_cols: Column | str
) -> DataFrame:
    """Repartition with an explicit partition count so that AQE doesn't coalesce the result.

    Adaptive query execution coalesces small partitions, even if the next step fans out every row.
    The count is capped at two partitions per core, unless dynamic allocation may add executors.
    """
    spark = df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() != "true":
        num_partitions = min(num_partitions, 2 * spark.sparkContext.defaultParallelism)
    return df.repartition(num_partitions, *partition_cols)


def repartition_small_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a small, plain table scan across all cores to parallelize expensive parsing.

    Text compresses well, so a modest table may fit in one row group, which only one task can read.
    A scan with more partitions than cores is returned unchanged, without a shuffle.
    """
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(num_cores)
        if scan_df.rdd.getNumPartitions() <= num_cores
        else scan_df
    )
