"""State persisted between micro-batches for deduplication and sessionization."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfwright.operators.joins import lookup
from shelfwright.operators.sessions import merge_sessions
from shelfwright.operators.spans import Span
from shelfwright.sources.stored import StoredTable


class DeduplicationStore:
    """Stores a stream's distinct rows. Duplicates must share the same `key` and `time` values."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], time: str):
        self._rows = StoredTable(spark, path, sorted_by=time)
        self._key = list(key)
        self._time = time

    def admit(self, df: DataFrame, batch: str) -> DataFrame:
        """Store and return rows not seen in earlier batches. A replay returns the same rows."""
        new_rows = df.distinct()
        existing = self._rows.read_existing(before=batch)
        if existing is not None:
            pruned = existing.filter(Span.of(df, self._time).holds(self._time))
            new_rows = new_rows.join(pruned, self._key, "left_anti")
        return self._rows.append(new_rows, batch)


class SessionTable:
    """Stores sessions with `key`, `start` and `end` columns; all other columns are counters."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        start: str,
        end: str,
        gap: timedelta,
    ):
        self._sessions = StoredTable(spark, path, key=[key, start], sorted_by=end)
        self._key = key
        self._start = start
        self._end = end
        self._gap = gap

    def add(self, events: DataFrame, batch: str) -> None:
        """Merge in events that use the session schema. A late event may merge two sessions."""
        existing = self._sessions.read_existing()
        if existing is not None:
            time_range = Span.of(events, self._start).widened(self._gap, self._gap)
            pruned = existing.filter(time_range.overlaps(self._start, self._end))
            existing = lookup(
                pruned, events.select(self._key).distinct(), self._key, "left_semi"
            )
            events = events.unionByName(existing)
        merged = merge_sessions(events, self._key, self._start, self._end, self._gap)
        self._sessions.upsert(merged, batch, delete=existing)

    def read(self) -> DataFrame:
        return self._sessions.read()
