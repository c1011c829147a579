"""Helpers for comparing query results as multisets of rows."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from shelfwright.definitions import load_sql
from shelfwright.sources.schemas import FEED_TABLES, SHOP_TABLES


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_as_map(df: DataFrame, key: str, value: str) -> dict:
    """Collect the `key` and `value` columns into a dict, asserting that the keys are unique."""
    pairs = [(row[key], row[value]) for row in collect_rows(df.select(key, value))]
    assert len(dict(pairs)) == len(pairs), f"{key} repeats"
    return dict(pairs)


def run_duckdb_query(sql: str, data_dir: str) -> list[dict]:
    """Run a query in DuckDB with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for table in (*SHOP_TABLES, *FEED_TABLES):
            path = Path(data_dir, f"{table.name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_matches_reference_sql(df: DataFrame, sql_name: str, data_dir: str) -> None:
    assert_same_rows(collect_rows(df), run_duckdb_query(load_sql(sql_name), data_dir))


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, counting duplicates. Only floats use a tolerance."""
    if actual and expected:
        assert list(actual[0]) == list(expected[0]), "the columns differ"
    actual_groups = _group_float_values(actual)
    expected_groups = _group_float_values(expected)
    missing = [
        (key, expected_groups[key])
        for key in expected_groups
        if not _all_close(expected_groups[key], actual_groups.get(key, []))
    ]
    extra = [
        (key, actual_groups[key])
        for key in actual_groups
        if not _all_close(actual_groups[key], expected_groups.get(key, []))
    ]
    assert (
        not missing and not extra
    ), f"{len(missing)} missing, such as {missing[:2]}; {len(extra)} extra, such as {extra[:2]}"


def _group_float_values(rows: list[dict]) -> dict[tuple, list[list[float]]]:
    """Group the rows' float values, using each row's non-float values as the key."""
    groups = {}
    for row in rows:
        key = tuple(
            _to_hashable(value)
            for value in row.values()
            if not isinstance(value, float)
        )
        floats = [value for value in row.values() if isinstance(value, float)]
        groups.setdefault(key, []).append(floats)
    return groups


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(
            (name, _to_hashable(field_value)) for name, field_value in value.items()
        )
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value


def _all_close(left: list[list[float]], right: list[list[float]]) -> bool:
    return len(left) == len(right) and all(
        math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
        for left_row, right_row in zip(sorted(left), sorted(right))
        for a, b in zip(left_row, right_row, strict=True)
    )
