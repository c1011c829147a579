"""Versioned outputs with atomic commits, so an interrupted job never exposes partial results.

Every write goes to a new subfolder and is committed by creating an empty marker file of the same
name in the commit log, `_commits` (which rolls over to `_commits_1` and so on). Committed data is
never modified or deleted. Each output supports a single writer at a time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from shelfwright.operators.groups import last_by
from shelfwright.operators.spans import build_pruning_filter
from shelfwright.runtime import files

FULL, APPEND, UPSERT = "full", "append", "upsert"
MANIFEST = "_current.txt"
COMMITS_PER_PAGE = 256
# Compact this many same-tier commits into one of the next tier, so readers open fewer folders.
WRITES_PER_FOLD = 8

_COMPACTION_PREFIX = "fold."

Check = Callable[[DataFrame], None]


@dataclass(frozen=True)
class Commit:
    """A committed write: its sequence number, write mode, batch ID and data folder."""

    number: int
    kind: str
    batch: str
    path: str

    @property
    def first(self) -> int:
        """The sequence number of the oldest commit that this commit covers."""
        if self.batch.startswith(_COMPACTION_PREFIX):
            return int(self.batch.split(".")[2])
        return 0 if self.kind == FULL else self.number

    @property
    def tier(self) -> int:
        """The number of tiered compactions that this commit's rows have gone through."""
        return (
            int(self.batch.split(".")[1])
            if self.batch.startswith(_COMPACTION_PREFIX)
            else 0
        )


def _get_active_commits(commits: list[Commit]) -> list[Commit]:
    active_commits, end = [], len(commits)
    while end:
        active_commits.append(commits[end - 1])
        end = commits[end - 1].first
    return active_commits[::-1]


class VersionedOutput:
    """An output location that exposes the latest committed version of a set of files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._in_full_pages: list[Commit] = []

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first. Full log pages are cached and never listed again."""
        commits = self._in_full_pages
        while True:
            page = self._page(len(commits))
            commits = commits + list(
                map(self._commit_named, files.list_names(self.spark, page))
            )
            if self._page(len(commits)) == page:
                return commits
            self._in_full_pages = commits

    def publish(self, write_fn: Callable[[str], None]) -> str:
        """Call `write_fn` on a new folder, commit it as the current version, and return its path.

        `MANIFEST` then lists its files, relative to the output root, for external readers.
        """
        path = self._commit(FULL, write_fn, batch=None)
        folder = path.rpartition("/")[2]
        names = [
            name for name in files.list_names(self.spark, path) if name[0] not in "_."
        ]
        manifest_text = "".join(f"{folder}/{name}\n" for name in names)
        files.write_text(self.spark, f"{self.path}/{MANIFEST}", manifest_text)
        return path

    def current_path(self) -> str:
        """Return the data folder of the latest commit."""
        commits = self.commits()
        if not commits:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return commits[-1].path

    def superseded_paths(self) -> list[str]:
        """Return the folders that new readers no longer use, for the owner's retention policy."""
        commits = self.commits()
        active_commits = set(_get_active_commits(commits))
        return [commit.path for commit in commits if commit not in active_commits]

    def _commit_named(self, name: str) -> Commit:
        number, kind, _attempt, batch = name.split("-", 3)
        return Commit(int(number), kind, batch, f"{self.path}/{name}")

    def _commit(
        self, kind: str, write_fn: Callable[[str], None], batch: str | None
    ) -> str:
        commits = self.commits()
        for commit in commits:
            if commit.batch == batch:
                return commit.path
        prefix = f"{len(commits):09d}-{kind}-"
        suffix = f"-{batch or 'run'}"
        attempt = files.ManagedFolder(self.spark, self.path, prefix, suffix)
        try:
            write_fn(attempt.path)
            if len(self.commits()) != len(commits):
                raise RuntimeError(
                    f"another run has written to {self.path} in the meantime"
                )
        except Exception:
            attempt.remove()
            raise
        files.create_empty(self.spark, f"{self._page(len(commits))}/{attempt.name}")
        return attempt.path

    def _page(self, number: int) -> str:
        """Return the commit log folder for the given sequence number."""
        page = number // COMMITS_PER_PAGE
        return f"{self.path}/_commits_{page}" if page else f"{self.path}/_commits"


class StoredTable(VersionedOutput):
    """A versioned Parquet table that supports overwrites, plus either appends or upserts by key.

    Writes with a `batch` ID are idempotent, which makes replays after a failure safe.
    `sorted_by` sorts every file by that column, so readers that filter on it can skip most Parquet
    pages. `newest_by` lists SQL ordering expressions: each key keeps its highest-ranked row instead
    of the last one written, so writers don't have to read existing data. Only writers need to set
    these options.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        sorted_by: str | None = None,
        newest_by: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.key = list(key)
        self.sorted_by = sorted_by
        self.newest_by = list(newest_by)
        self._schemas = {}

    def replace(
        self, df: DataFrame, batch: str | None = None, check: Check | None = None
    ) -> DataFrame:
        """Overwrite the table and return the written rows, read back from storage.

        `check` validates the written data before the commit. If it raises, the table is unchanged.
        """
        return self._scan([self._write(FULL, df, batch, check)])

    def append(self, df: DataFrame, batch: str | None = None) -> DataFrame:
        """Append to the table and return the written rows, read back from storage."""
        if self.key:
            raise ValueError(f"{self.path} has a key, so rows are added with upsert")
        path = self._write(APPEND, df, batch)
        self._fold()
        return self._scan([path])

    def upsert(
        self, df: DataFrame, batch: str | None = None, delete: DataFrame | None = None
    ) -> None:
        """Delete the keys in `delete`, then upsert `df` by key, in one atomic commit.

        Only the changes are written. They are merged on read until the table is compacted.
        """
        if not self.key:
            raise ValueError(f"{self.path} has no key to upsert by")
        if self.newest_by and delete is not None:
            raise ValueError(
                f"{self.path} keeps the newest rows, so a deletion must be a row too"
            )
        commits = self.commits()
        if not commits:
            self._write(FULL, df, batch)
            return
        changes_df = df.withColumn("_present", lit(True))
        if delete is not None:
            tombstones_df = delete.select(*self.key, lit(False).alias("_present"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        merge_config = {"key": self.key} | (
            {"newest_by": self.newest_by} if self.newest_by else {}
        )
        commit_col = lit(len(commits)).alias("_commit", metadata=merge_config)
        self._write(UPSERT, changes_df.select("*", commit_col), batch)
        if self._is_worth_compacting():
            self.compact()
        self._fold()

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch: str | None = None,
    ) -> None:
        """Union `df` with the existing rows for its keys, apply `merge_fn` and upsert the result."""
        existing_df = self.read_matching(df)
        self.upsert(
            merge_fn(df if existing_df is None else df.unionByName(existing_df)), batch
        )

    def compact(self) -> None:
        """Rewrite the table as a single full commit with the same content."""
        self.replace(self._clustered(self.read()))

    def read(self) -> DataFrame:
        df = self.read_existing()
        if df is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return df

    def read_existing(self, before: str | None = None) -> DataFrame | None:
        """Read the table, optionally as it was just before the batch `before` was committed.

        Returns None if there were no commits at that point.
        """
        commits = _get_active_commits(
            list(takewhile(lambda commit: commit.batch != before, self.commits()))
        )
        if not commits:
            return None
        base_df = self._scan(
            [commit.path for commit in commits if commit.kind != UPSERT]
        )
        upserts = [commit for commit in commits if commit.kind == UPSERT]
        if not upserts:
            return base_df
        latest_df = changes_df = self._scan([commit.path for commit in upserts])
        merge_config = changes_df.schema["_commit"].metadata
        key = merge_config["key"]
        newest_by = merge_config.get("newest_by", [])
        if newest_by:
            matched_df = base_df.join(changes_df, key, "left_semi").withColumn(
                "_present", lit(True)
            )
            latest_df = changes_df.unionByName(matched_df, allowMissingColumns=True)
        if newest_by or upserts[1:] or upserts[0].tier:
            latest_df = last_by(
                latest_df, key, [*map(expr, newest_by), "_commit", "_present"]
            )
        unchanged_df = base_df.join(changes_df, key, "left_anti").select(
            base_df.columns
        )
        return unchanged_df.union(latest_df.filter("_present").select(base_df.columns))

    def read_matching(
        self, keys_df: DataFrame, before: str | None = None
    ) -> DataFrame | None:
        """Like `read_existing`, but filtered to the keys in `keys_df`."""
        existing_df = self.read_existing(before)
        if existing_df is None:
            return None
        if self.sorted_by in self.key:
            existing_df = existing_df.filter(
                build_pruning_filter(keys_df, self.sorted_by)
            )
        return existing_df.join(
            keys_df.select(*self.key).distinct(), self.key, "left_semi"
        )

    def _due_to_fold(self) -> list[Commit]:
        """Return the trailing commits of the same kind and tier, if there are enough to compact."""
        *earlier, last = _get_active_commits(self.commits())
        matching = takewhile(
            lambda c: (c.kind, c.tier) == (last.kind, last.tier), reversed(earlier)
        )
        candidates = [last, *matching][::-1]
        return candidates if len(candidates) >= WRITES_PER_FOLD else []

    def _fold(self) -> None:
        while commits := self._due_to_fold():
            df = self._clustered(self._scan([commit.path for commit in commits]))
            self._write(
                commits[0].kind,
                df,
                f"{_COMPACTION_PREFIX}{commits[0].tier + 1}.{commits[0].first}",
            )

    def _is_worth_compacting(self) -> bool:
        """Return whether compaction is due and the deltas are at least as large as the base.

        At that point, a full rewrite costs about as much as writing the deltas did.
        """
        if not self._due_to_fold():
            return False
        base_size, *delta_sizes = (
            files.size(self.spark, commit.path)
            for commit in _get_active_commits(self.commits())
        )
        return sum(delta_sizes) >= base_size

    def _clustered(self, df: DataFrame) -> DataFrame:
        return df.repartitionByRange(self.sorted_by) if self.sorted_by else df

    def _write(
        self, kind: str, df: DataFrame, batch: str | None, check: Check | None = None
    ) -> str:
        if self.sorted_by:
            df = df.sortWithinPartitions(self.sorted_by)

        def write_and_validate(folder: str) -> None:
            df.write.parquet(folder)
            if check:
                check(self.spark.read.schema(df.schema).parquet(folder))

        path = self._commit(kind, write_and_validate, batch)
        retained_paths = {
            commit.path for commit in _get_active_commits(self.commits())
        } & self._schemas.keys()
        self._schemas = {p: self._schemas[p] for p in retained_paths} | {
            path: df.schema
        }
        return path

    def _scan(self, paths: list[str]) -> DataFrame:
        # Use the cached schema when available to avoid a schema inference job.
        schema = self._schemas.get(paths[-1])
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*paths)
