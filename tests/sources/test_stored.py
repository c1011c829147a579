import pytest
from pyspark.sql.functions import assert_true, col

from shelfwright.sources import stored
from shelfwright.sources.queue import QueueFolder
from shelfwright.sources.stored import WRITES_PER_FOLD, StoredTable
from tests.support.frames import create_df, collect_sorted_tuples


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(spark, list(pairs), "key value")


def test_failed_write_preserves_previous_version(spark, output_dir, rows):
    table = StoredTable(spark, output_dir)
    table.replace(rows((1, "old")))
    with pytest.raises(Exception, match="broken"):
        table.replace(
            spark.range(4).select(assert_true(col("id") < 3, "broken").cast("int"))
        )
    assert collect_sorted_tuples(StoredTable(spark, output_dir).read()) == [(1, "old")]
    table.replace(rows((2, "new")))
    assert collect_sorted_tuples(table.read()) == [(2, "new")]
    assert len(table.superseded_paths()) == 1


def test_write_is_rejected_when_concurrent_writer_commits_first(
    spark, output_dir, rows
):
    slow_writer = StoredTable(spark, output_dir)
    fast_writer = StoredTable(spark, output_dir)
    with pytest.raises(RuntimeError, match="another run"):
        slow_writer.publish(lambda path: fast_writer.replace(rows((1, "fast"))))
    assert collect_sorted_tuples(slow_writer.read()) == [(1, "fast")]


def test_append_is_idempotent_per_batch_id(spark, output_dir, rows):
    table = StoredTable(spark, output_dir)
    table.append(rows((1, "a")), "first")
    table.append(rows((2, "b")), "second")
    assert collect_sorted_tuples(table.append(rows((9, "replayed")), "second")) == [
        (2, "b")
    ]
    assert collect_sorted_tuples(table.read()) == [(1, "a"), (2, "b")]
    assert collect_sorted_tuples(table.read_existing(before="second")) == [(1, "a")]


def test_upsert_updates_deletes_and_reinserts_rows(spark, output_dir, rows):
    table = StoredTable(spark, output_dir, key=["key"])
    table.upsert(rows((1, "a"), (2, "b"), (3, "c")))
    table.upsert(rows((1, "A"), (4, "d")), delete=rows((1, ""), (2, "")))
    assert collect_sorted_tuples(table.read()) == [(1, "A"), (3, "c"), (4, "d")]
    table.upsert(rows((2, "back")), delete=rows((4, "")))
    assert collect_sorted_tuples(table.read()) == [(1, "A"), (2, "back"), (3, "c")]


def test_upserts_are_compacted_into_one_version(spark, output_dir, rows):
    table = StoredTable(spark, output_dir, key=["key"])
    num_batches = WRITES_PER_FOLD + 1
    for batch_id in range(num_batches):
        table.upsert(rows((batch_id, "own"), (-1, str(batch_id))), f"batch-{batch_id}")
    table.upsert(rows((-1, "replayed")), "batch-3")
    assert len(table.superseded_paths()) == num_batches
    assert collect_sorted_tuples(table.read()) == [
        (-1, str(num_batches - 1)),
        *[(n, "own") for n in range(num_batches)],
    ]


def test_compaction_limits_directories_scanned(spark, output_dir, rows, monkeypatch):
    monkeypatch.setattr(stored, "WRITES_PER_FOLD", 3)
    monkeypatch.setattr(stored, "COMMITS_PER_PAGE", 10)
    table = StoredTable(spark, output_dir)
    for batch_id in range(30):
        table.append(rows((batch_id, "a")), f"batch-{batch_id}")
        assert len(table.commits()) - len(table.superseded_paths()) <= 6
    table = StoredTable(spark, output_dir)
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2
    assert collect_sorted_tuples(table.append(rows((-1, "replayed")), "batch-29")) == [
        (29, "a")
    ]
    assert collect_sorted_tuples(table.read(), "key") == [
        (batch_id,) for batch_id in range(30)
    ]
    assert table.read_existing(before="batch-26").count() == 26


def test_small_changes_are_compacted_without_rewriting_table(
    spark, output_dir, rows, monkeypatch
):
    monkeypatch.setattr(stored, "WRITES_PER_FOLD", 2)
    table = StoredTable(spark, output_dir, key=["key"], sorted_by="key")
    table.upsert(spark.range(5000).selectExpr("id AS key", "sha1(string(id)) AS value"))
    table.upsert(rows((1, "first"), (2, "first")))
    table.upsert(rows((1, "second")), delete=rows((0, ""), (2, "")))
    assert table.superseded_paths() == [commit.path for commit in table.commits()[1:3]]
    assert collect_sorted_tuples(
        StoredTable(spark, output_dir).read().filter("key < 3")
    ) == [(1, "second")]


def test_upsert_keeps_latest_record_regardless_of_write_order(spark, output_dir, rows):
    table = StoredTable(spark, output_dir, key=["key"], newest_by=["value"])
    table.upsert(rows((1, "b"), (2, "b"), (3, "b")))
    table.upsert(rows((1, "a"), (2, "c"), (4, "a")))
    assert collect_sorted_tuples(StoredTable(spark, output_dir).read()) == [
        (1, "b"),
        (2, "c"),
        (3, "b"),
        (4, "a"),
    ]


def test_invalid_operations_raise_errors(spark, output_dir, rows):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, output_dir).read()
    with pytest.raises(ValueError, match="no key"):
        StoredTable(spark, output_dir).upsert(rows((1, "a")))
    with pytest.raises(ValueError, match="has a key"):
        StoredTable(spark, output_dir, key=["key"]).append(rows((1, "a")))


def test_queue_deduplicates_messages_by_token(spark, output_dir):
    queue = QueueFolder(spark, output_dir)
    first_df = create_df(spark, [("t1", "same"), ("t2", "same")], "token body")
    second_df = create_df(spark, [("t2", "again"), ("t3", "new")], "token body")
    assert [
        queue.send(messages_df) for messages_df in (first_df, second_df, second_df)
    ] == [2, 1, 0]
    lines_df = spark.read.text(f"{output_dir}/parcels/*/messages")
    assert collect_sorted_tuples(lines_df) == [("new",), ("same",), ("same",)]


def test_send_skips_receipts_that_cannot_match(spark, output_dir):
    queue = QueueFolder(spark, output_dir)
    tokens = ("lookup 2024-06-01 a", "lookup 2024-06-02 a", "refresh 2024-06-02 a")
    batches = [create_df(spark, [(token, "body")], "token body") for token in tokens]
    for messages_df in batches:
        assert queue.parcels_in_reach(messages_df) == []
        queue.send(messages_df)
    assert [len(queue.parcels_in_reach(messages_df)) for messages_df in batches] == [
        1,
        1,
        1,
    ]
