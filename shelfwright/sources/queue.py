"""A message queue backed by a folder of text files, one message per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_replace, substring, xxhash64

from shelfwright.runtime import files

_RECEIPT_SCHEMA = "token string, body string"
_TOKEN_PREFIX_LENGTH = 40


class QueueFolder:
    """A queue that stores each message batch under `parcels/<id>/messages`, next to its receipts.

    The producer gives every message an idempotency token. A batch is staged and then renamed into
    place, so its messages and receipts appear atomically and a rerun can tell which tokens were
    sent. Batch IDs start with their token range, and `send` reads receipts only from batches with
    an overlapping range. Tokens should therefore start with their purpose, followed by a timestamp.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def send(self, messages_df: DataFrame) -> int:
        """Enqueue the (`token`, `body`) rows that weren't already sent and return their count."""
        staging = files.ManagedFolder(self.spark, f"{self.path}/_drafts")
        unsent_df = messages_df.select("token", "body")
        if batch_paths := self.parcels_in_reach(unsent_df):
            unsent_df = unsent_df.join(
                self._receipts(*batch_paths), "token", "left_anti"
            )
        try:
            unsent_df.write.parquet(f"{staging.path}/receipts")
            receipts_df = self._receipts(staging.path)
            count, min_token, max_token = _get_count_and_token_range(receipts_df)
            if count:
                receipts_df.select("body").write.text(f"{staging.path}/messages")
                batch_path = (
                    f"{self.path}/parcels/{min_token}-{max_token}-{staging.name}"
                )
                files.rename(self.spark, staging.path, batch_path)
            return count
        finally:
            staging.remove()

    def parcels_in_reach(self, messages_df: DataFrame) -> list[str]:
        """Return the paths of batches whose token range overlaps that of the messages.

        A batch with no range in its ID is always treated as overlapping.
        """
        names = files.list_names(self.spark, f"{self.path}/parcels")
        count, min_token, max_token = (
            _get_count_and_token_range(messages_df) if names else (0, None, None)
        )

        def overlaps_range(name: str) -> bool:
            *bounds, _ = name.split("-")
            return not bounds or (bounds[0] <= max_token and min_token <= bounds[1])

        return [
            f"{self.path}/parcels/{name}"
            for name in names
            if count and overlaps_range(name)
        ]

    def _receipts(self, *batch_paths: str) -> DataFrame:
        reader = self.spark.read.schema(_RECEIPT_SCHEMA)
        return reader.parquet(*(f"{batch_path}/receipts" for batch_path in batch_paths))

    def stream(self) -> DataFrame:
        """Read the queue as a stream of `message_id` and `body`. IDs are stable across replays."""
        lines_df = self.spark.readStream.option("maxFileAge", "36500d").text(
            f"{self.path}/parcels/*/messages"
        )
        return lines_df.select(
            xxhash64("_metadata.file_name", "value").alias("message_id"),
            col("value").alias("body"),
        )


def _get_count_and_token_range(
    messages_df: DataFrame,
) -> tuple[int, str | None, str | None]:
    """Return the row count and the min and max alphanumeric token prefix, safe for folder names."""
    token_prefix = substring(
        regexp_replace("token", "[^0-9A-Za-z]", ""), 1, _TOKEN_PREFIX_LENGTH
    )
    return messages_df.agg(
        F.count("*"), F.min(token_prefix), F.max(token_prefix)
    ).first()
