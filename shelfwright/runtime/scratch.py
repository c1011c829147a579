"""Checkpoints and scratch tables, kept on shared storage so that they survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Self
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from shelfwright.runtime.files import ManagedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_batch_scratch: ContextVar["ScratchTables | None"] = ContextVar(
    "batch_scratch", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir() or ""
    checkpoint_dir = (spark.conf.get(CHECKPOINT_DIR_KEY, None) or active_dir).rstrip(
        "/"
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shelfwright-")
    if not active_dir or urlsplit(checkpoint_dir).path not in active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique, unused path under the checkpoint directory."""
    return _create_scratch_folder(spark).path


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage with a reliable checkpoint.

    Use `ScratchTables` in loops instead: a checkpoint retains Spark's size estimate, each join
    multiplies those estimates, and after a few iterations that arithmetic dominates planning.
    """
    if scratch := _batch_scratch.get():
        return scratch.write(df)
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to a Parquet table that is deleted when the application exits.

    A regular checkpoint retains Spark's size estimate, which is inaccurate after a fan-out or an
    aggregation. A Parquet table reports its actual size, so it is broadcast only if it is small.
    """
    if scratch := _batch_scratch.get():
        return scratch.write(df)
    folder = _create_scratch_folder(df.sparkSession)
    materialized_df = _write(df, folder.path)
    folder.remove_at_exit()
    return materialized_df


class ScratchTables:
    """Context manager for temporary Parquet tables, which are deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = _create_scratch_folder(spark)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()

    def write(self, df: DataFrame) -> DataFrame:
        return _write(df, ManagedFolder(df.sparkSession, self._folder.path).path)


@contextmanager
def batch_scratch(spark: SparkSession) -> Iterator[ScratchTables]:
    """Yield scratch tables that also back `checkpoint` and `checkpoint_to_parquet` in this thread.

    Intended for batches that persist all their output and repeat indefinitely in one application.
    """
    with ScratchTables(spark) as scratch:
        token = _batch_scratch.set(scratch)
        try:
            yield scratch
        finally:
            _batch_scratch.reset(token)


def _create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    return ManagedFolder(spark, get_checkpoint_dir(spark), prefix="shelfwright-")


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
