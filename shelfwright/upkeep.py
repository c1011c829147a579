"""Maintenance commands for job outputs. Each takes the directory of a single output."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.sources.stored import VersionedOutput, StoredTable


def table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current contents of a stored table."""
    return StoredTable(spark, data_dir).read()


def output_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List an output's commits, newest first, and whether readers still use each one."""
    output = VersionedOutput(spark, data_dir)
    superseded = set(output.superseded_paths())
    rows = [
        (commit.path.rpartition("/")[2], commit.kind, commit.path not in superseded)
        for commit in reversed(output.commits())
    ]
    return spark.createDataFrame(rows, "folder string, kind string, in_use boolean")


def compact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a stored table into one plain Parquet directory. Its job must not be running."""
    StoredTable(spark, data_dir).compact()
    return output_versions(spark, data_dir)
