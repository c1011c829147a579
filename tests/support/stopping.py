"""Fault injection that fails a job between two consecutive writes."""

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession


class StoppedOnPurpose(Exception):
    pass


class Stopper:
    """Wraps the commit function to raise `StoppedOnPurpose` after a commit under a watched path."""

    def __init__(self, create_empty: Callable[[SparkSession, str], None]):
        self._create_empty = create_empty
        self._watched = set()

    def create_empty(self, spark: SparkSession, path: str) -> None:
        self._create_empty(spark, path)
        if path.startswith(tuple(self._watched)):
            raise StoppedOnPurpose(path)

    def stops(self, job: Callable[[], object], after_writing: str) -> bool:
        """Run `job`, failing it after its first commit under the `after_writing` directory.

        Returns whether the failure was triggered.
        """
        self._watched.add(f"{after_writing}/")
        try:
            job()
        except (StoppedOnPurpose, StreamingQueryException) as error:
            if StoppedOnPurpose.__name__ not in f"{type(error)} {error}":
                raise
            return True
        finally:
            self._watched.discard(f"{after_writing}/")
        return False
