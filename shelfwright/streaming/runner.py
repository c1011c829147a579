"""Run Structured Streaming queries with a `foreachBatch` handler."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from shelfwright.runtime import files
from shelfwright.runtime.scratch import batch_scratch


@dataclass(frozen=True)
class TriggerConfig:
    """The maximum number of input files per micro-batch and the trigger interval.

    Without `poll_every`, the stream processes all available data and then stops.
    """

    files_per_batch: int = 10_000
    poll_every: timedelta | None = None


def consume_stream(
    stream: DataFrame,
    handler: Callable[[DataFrame, str], None],
    output_dir: str,
    name: str,
    pace: TriggerConfig = TriggerConfig(),
) -> None:
    """Call `handler` on each micro-batch, resuming from the stream's checkpoint.

    The handler also receives a batch name that is stable across replays.
    """
    spark = stream.sparkSession
    checkpoint_dir = f"{output_dir}/checkpoints/{name}"
    registry_dir = f"{output_dir}/_streams"
    has_run = name in files.list_names(spark, registry_dir)
    if has_run and not files.list_names(spark, checkpoint_dir):
        # Batch IDs would restart at 0, and the tables would skip those batches as replays.
        raise FileNotFoundError(
            f"{checkpoint_dir} is gone; restore it or use a new output folder"
        )

    def run_batch(df: DataFrame, batch_id: int | str) -> None:
        with batch_scratch(spark):
            handler(df, f"{name}-{batch_id}")

    writer = stream.writeStream.outputMode("update").foreachBatch(run_batch)
    if pace.poll_every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{pace.poll_every.total_seconds()} seconds"
        )
    query = writer.start(checkpointLocation=checkpoint_dir)
    try:
        if not has_run:
            files.create_empty(spark, f"{registry_dir}/{name}")
        query.awaitTermination()
    finally:
        query.stop()
    if not files.list_names(spark, f"{checkpoint_dir}/commits"):
        # No input has arrived yet. Run an empty batch to create the tables so they can be read.
        run_batch(spark.createDataFrame([], stream.schema), "start")
