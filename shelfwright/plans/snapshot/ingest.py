"""Ingestion of the shop's tables into a validated snapshot for downstream jobs."""

import json
from functools import partial, reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from shelfwright.runtime.scratch import new_scratch_path
from shelfwright.runtime.together import run_concurrently
from shelfwright.sources.database import ShopDatabase
from shelfwright.sources.schemas import SHOP_TABLES, TableSchema
from shelfwright.sources.shop import Shop, TableSource
from shelfwright.sources.stored import VersionedOutput

PROFILE_SCHEMA = "table_name string, column_name string, row_count bigint, null_count bigint, empty_count bigint"


class SnapshotError(ValueError):
    """Raised when source data fails validation. The message lists each failing table and column."""


def find_schema_mismatches(rows: DataFrame, schema: TableSchema) -> list[str]:
    """Return an error for each missing, unexpected or mistyped column, ignoring column order."""
    actual_types = dict(rows.dtypes)
    return [
        f"{schema.name}.{column} is {actual_types.get(column, 'absent')}"
        f" but should be {schema.columns.get(column, 'absent')}"
        for column in {**schema.columns, **actual_types}
        if actual_types.get(column) != schema.columns.get(column)
    ]


def key_faults(rows: DataFrame, schema: TableSchema) -> list[str]:
    """Return an error with an example value if the table has duplicate keys."""
    duplicate_keys = rows.groupBy(schema.key).count().filter(col("count") > 1)
    duplicate_count, example = duplicate_keys.agg(count("*"), F.min(schema.key)).first()
    return [
        f"{schema.name}.{schema.key} repeats {duplicate_count} value(s), e.g. {example}"
    ] * bool(duplicate_count)


def find_null_violations(profile: DataFrame) -> list[str]:
    """Return an error for each required column with nulls, given a profile (one row per column)."""
    required_columns = {
        (schema.name, column) for schema in SHOP_TABLES for column in schema.required
    }
    return [
        f"{row.table_name}.{row.column_name} is null in {row.null_count} row(s)"
        for row in profile.filter(col("null_count") > 0).collect()
        if (row.table_name, row.column_name) in required_columns
    ]


def profile_table(rows: DataFrame, schema: TableSchema) -> DataFrame:
    """Profile a table in a single pass, returning one `PROFILE_SCHEMA` row per column."""

    def profile_column(column: str, data_type: str) -> Column:
        is_empty = col(column) == "" if data_type == "string" else lit(False)
        return struct(
            lit(schema.name).alias("table_name"),
            lit(column).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(column)).alias("null_count"),
            count_if(is_empty).alias("empty_count"),
        )

    column_profiles = array(
        *[profile_column(*column) for column in schema.columns.items()]
    )
    return rows.agg(column_profiles.alias("columns")).select(inline("columns"))


def ingest_snapshot(source: TableSource, snapshots: VersionedOutput) -> DataFrame:
    """Copy the source into a new snapshot and return the snapshot's profile.

    Data checks and profiling run on the copy, so the source is read only once. The snapshot is
    published only if all checks pass; after a failure or interruption the previous one stays current.
    """
    spark = snapshots.spark
    source_dfs = run_concurrently(
        spark, *[partial(source.read_as_is, schema) for schema in SHOP_TABLES]
    )
    tables = list(zip(source_dfs, SHOP_TABLES))
    _raise_on_errors([find_schema_mismatches(rows, schema) for rows, schema in tables])

    def read_profile(snapshot_dir: str) -> DataFrame:
        return spark.read.schema(PROFILE_SCHEMA).parquet(f"{snapshot_dir}/profile")

    def write_and_validate_profile(snapshot: Shop) -> list[str]:
        profiles = [
            profile_table(snapshot.read(schema), schema) for schema in SHOP_TABLES
        ]
        reduce(DataFrame.union, profiles).write.parquet(f"{snapshot.data_dir}/profile")
        return find_null_violations(read_profile(snapshot.data_dir))

    def write_snapshot(snapshot_dir: str) -> None:
        snapshot = Shop(spark, snapshot_dir)
        write_tasks = [
            partial(rows.write.parquet, snapshot.path(schema))
            for rows, schema in tables
        ]
        run_concurrently(spark, *write_tasks)
        key_checks = [
            partial(key_faults, snapshot.read(s), s) for s in SHOP_TABLES if s.key
        ]
        _raise_on_errors(
            run_concurrently(
                spark, partial(write_and_validate_profile, snapshot), *key_checks
            )
        )

    return read_profile(snapshots.publish(write_snapshot))


def _raise_on_errors(error_lists: list[list[str]]) -> None:
    if any(error_lists):
        raise SnapshotError(
            "; ".join(error for errors in error_lists for error in errors)
        )


def shop_tables_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    connection_file: str | None = None,
) -> DataFrame:
    """Ingest a validated snapshot of the nine shop tables and return its profile.

    The source is a directory of Parquet tables or the `jdbc:` URL of the shop's database. Database
    credentials are read from `connection_file`, a JSON object of JDBC properties.
    """
    source = Shop(spark, data_dir)
    if data_dir.startswith("jdbc:"):
        properties = (
            json.loads(Path(connection_file).read_text()) if connection_file else {}
        )
        source = ShopDatabase(spark, data_dir, properties)
    return ingest_snapshot(
        source,
        VersionedOutput(spark, f"{output_dir or new_scratch_path(spark)}/snapshot"),
    )
