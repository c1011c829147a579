"""Helpers for creating and collecting small DataFrames in operator tests."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema


def create_df(spark: SparkSession, rows: list[tuple], columns: str) -> DataFrame:
    """Create a DataFrame from rows and space-separated column names.

    Timestamps use TIMESTAMP_NTZ, matching the source tables.
    """
    table = pa.table(list(map(list, zip(*rows))), names=columns.split())
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns or "*").collect()))
