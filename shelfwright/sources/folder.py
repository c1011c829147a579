"""Executor-side I/O for a flat drop folder of text files delivered by an external system.

Spark's file sources skip empty files and names that begin with `_` or `.`, and can't move the files
they read, so tasks access the folder directly through PyArrow file systems. The task functions
don't reference this package, so it doesn't need to be installed on the executors.
"""

import os
import re
from collections.abc import Callable, Iterator
from itertools import batched, count

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from shelfwright.runtime import files
from shelfwright.runtime.partitions import repartition_without_coalescing

ENTRY_SCHEMA = "name string, is_dir boolean, modified_at timestamp_ntz, size long"
ENTRIES_PER_BATCH = 10_000
BYTES_PER_BATCH = 32 * 2**20


class DropFolder:
    """A folder on a local or mounted disk, HDFS, S3 or Google Cloud Storage."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.uri = re.sub("^s3a:", "s3:", files.resolve_uri(spark, path))

    def entries(self) -> DataFrame:
        """List the folder as `ENTRY_SCHEMA` rows. Materialize them if steps need a consistent view.

        Local and mounted folders are listed incrementally. Arrow lists other stores all at once.
        """
        uri = self.uri

        def iter_file_infos() -> Iterator[FileInfo]:
            fs, root = FileSystem.from_uri(uri)
            if isinstance(fs, LocalFileSystem):
                with os.scandir(root) as entries:
                    yield from (fs.get_file_info(entry.path) for entry in entries)
            else:
                yield from fs.get_file_info(FileSelector(root))

        def list_folder(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for infos in batched(iter_file_infos(), ENTRIES_PER_BATCH):
                yield pa.record_batch(
                    {
                        "name": [info.base_name for info in infos],
                        "is_dir": [not info.is_file for info in infos],
                        "modified_at": pa.array(
                            [info.mtime for info in infos], pa.timestamp("us")
                        ),
                        "size": pa.array([info.size for info in infos], pa.int64()),
                    }
                )

        return self.spark.range(1, numPartitions=1).mapInArrow(
            list_folder, ENTRY_SCHEMA
        )

    def read(self, entries_df: DataFrame) -> DataFrame:
        """Read the listed files in parallel and add their UTF-8 text as a `content` column."""
        uri = self.uri

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(uri)
            for batch in batches:
                contents, buffered_bytes = [], 0
                for end, name in enumerate(batch["name"].to_pylist(), start=1):
                    with fs.open_input_file(f"{root}/{name}") as file:
                        contents.append(file.read())
                    buffered_bytes += len(contents[-1])
                    if buffered_bytes >= BYTES_PER_BATCH or end == len(batch):
                        chunk = batch.slice(end - len(contents), len(contents))
                        yield chunk.append_column(
                            "content", pa.array(contents, pa.binary())
                        )
                        contents, buffered_bytes = [], 0

        listing_df = repartition_without_coalescing(
            entries_df.select("name", "is_dir", "modified_at", "size"), "name"
        )
        raw_df = listing_df.mapInArrow(read_files, f"{ENTRY_SCHEMA}, content binary")
        return raw_df.withColumn(
            "content", make_valid_utf8(col("content").cast("string"))
        )

    def archive(self, names_df: DataFrame, subfolder: str) -> None:
        """Move the named files into a subfolder. Idempotent, so full or partial retries are safe.

        Files are never overwritten: on a name collision, the first free suffix (`.1`, `.2`, ...)
        is appended.
        """
        files.make_folder(self.spark, f"{self.path}/{subfolder}")
        self._move(names_df, "", f"{subfolder}/")

    def stage(self, files_df: DataFrame, subfolder: str) -> "DropFolder":
        """Write (name, content) rows as UTF-8 files to a staging subfolder and return the folder."""

        def write_file(fs: FileSystem, root: str, name: str, content: str) -> None:
            with fs.open_output_stream(f"{root}/{name}", compression=None) as file:
                file.write(content.encode())

        staging = DropFolder(self.spark, f"{self.path}/{subfolder}")
        files.make_folder(self.spark, staging.path)
        staging.for_each(files_df.toDF("name", "content"), write_file)
        return staging

    def release(self, names_df: DataFrame, subfolder: str) -> None:
        """Move the named files out of a subfolder, with the same guarantees as `archive`."""
        self._move(names_df, f"{subfolder}/", "")

    def _move(
        self, names_df: DataFrame, source_prefix: str, target_prefix: str
    ) -> None:
        def move_file(fs: FileSystem, root: str, name: str) -> None:
            def is_absent(path: str) -> bool:
                return fs.get_file_info(path).type == FileType.NotFound

            source = f"{root}/{source_prefix}{name}"
            target = f"{root}/{target_prefix}{name}"
            if not is_absent(source):
                candidates = (
                    f"{target}.{suffix}" if suffix else target for suffix in count()
                )
                fs.move(source, next(filter(is_absent, candidates)))

        self.for_each(
            repartition_without_coalescing(names_df.toDF("name"), "name"), move_file
        )

    def for_each(self, df: DataFrame, action: Callable[..., None]) -> None:
        """Call `action(fs, root, **row)` for each row, where `root` is this folder's path.

        The action runs on the executors and is repeated for the same rows if a task is retried.
        """
        uri = self.uri

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(uri)
            for batch in batches:
                for row in batch.to_pylist():
                    action(fs, root, **row)
            return iter(())

        df.mapInArrow(process_partition, df.schema).write.save(
            format="noop", mode="append"
        )
