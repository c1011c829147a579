"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

# Keep batches small: each has several copies, in the Python worker and in JVM off-heap memory.
BATCH_BYTES = 2**20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class WorkerSingleton:
    """An object lazily built once per Python worker from plain, bounded-size broadcast values."""

    def __init__(self, spark: SparkSession, factory: Callable, *arguments):
        self._build = factory
        self._sent = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self):
        cache = self._sent.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with temporary columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def extend_schema(df: DataFrame, extra_fields: str) -> str:
    """Return the DDL schema of `df` with `extra_fields` appended."""
    return f"{df.schema.toDDL()}, {extra_fields}"


def hash_to_slice(value: Column | str, num_slices: Column) -> Column:
    """Hash the value to a slice index in [0, `num_slices`)."""
    return pmod(xxhash64(value), num_slices).cast("int")


def explode_slices(num_slices: Column) -> Column:
    """Generate one row per slice index in [0, `num_slices`)."""
    return explode(sequence(lit(0), num_slices.cast("int") - 1))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_and_sort(
    df: DataFrame, keys: tuple[str, ...], *secondary_keys: str
) -> DataFrame:
    """Repartition by `keys` and sort within partitions so tasks can process groups sequentially.

    The partition count is fixed to prevent AQE coalescing, as small rows can be costly to process.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return df.repartition(num_partitions, *keys).sortWithinPartitions(
        *keys, *secondary_keys
    )


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Use the `lean_writes` Arrow batch size for results the caller writes, unless already set.

    The config is left on the session because Spark only reads it when the result is computed.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(BATCH_BYTES))


@contextmanager
def lean_writes(
    spark: SparkSession,
    rows_per_file: int | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> Iterator[None]:
    """Temporarily tune Spark for writes that pass all text through Python; results are unaffected.

    Workers get small Arrow batches, and shuffle files are deleted immediately, not at a later GC.
    """
    overrides = {
        _SHUFFLE_CLEANUP_CONF: "true",
        _ARROW_BATCH_BYTES_CONF: str(batch_bytes),
    }
    if rows_per_file:
        overrides["spark.sql.files.maxRecordsPerFile"] = str(rows_per_file)
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
