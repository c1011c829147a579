"""Tests for per-task memory usage. All texts are synthetic."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, repeat

import corpus_pipeline
from shelfwright.llm.arrays import to_flat_bytes
from shelfwright.llm.minhash_dedup import cluster_near_duplicates
from shelfwright.llm.stretches import WindowRuns
from shelfwright.runtime.scratch import ScratchTables
from tests.llm.corpus import table

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def measure_max_batch_bytes(spark) -> int:
    """Return the size in bytes of the largest Arrow batch from a partition with 8 MB of text."""

    @arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    texts_df = spark.range(1000, 3000, numPartitions=1).select(
        repeat("id", 1000).alias("text")
    )
    return (
        texts_df.select(batch_bytes("text").alias("bytes"))
        .agg(F.max("bytes"))
        .first()[0]
    )


def test_sketching_uses_small_arrow_batches(spark, monkeypatch):
    session = spark.newSession()
    original_write = ScratchTables.write
    batch_sizes = []

    def spy_write(scratch, df):
        if not batch_sizes:
            batch_sizes.append(measure_max_batch_bytes(session))
        return original_write(scratch, df)

    monkeypatch.setattr(ScratchTables, "write", spy_write)
    cluster_near_duplicates(table(session, [(1, "a b c")], "doc_id long, text string"))
    assert batch_sizes[0] < 2 * 2**20
    assert session.conf.get(ARROW_BATCH_BYTES_KEY, None) is None


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.filter_quality, corpus_pipeline.dedup_passages]
)
@pytest.mark.parametrize("chosen, size", [(None, 2**20), ("3m", 3 * 2**20)])
def test_standalone_stage_defaults_to_small_batches(
    spark, tmp_path, stage, chosen, size
):
    session = spark.newSession()
    if chosen:
        session.conf.set(ARROW_BATCH_BYTES_KEY, chosen)
    table(session, [], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    stage(
        session,
        table(session, [(1, "a b c")], "doc_id long, text string"),
        str(tmp_path),
    )
    assert measure_max_batch_bytes(session) == pytest.approx(size, rel=0.05)


def test_sorting_duplicate_heavy_chunk_uses_bounded_memory():
    rng = random.Random(1)
    texts = [rng.randbytes(2000) for _ in range(500)] * 2
    ids = np.arange(len(texts))
    runs = WindowRuns.cut(*to_flat_bytes(pa.array(texts)), ids, 0 * ids, window=100)
    tracemalloc.start()
    try:
        repeated_mask = runs.repeated()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    is_duplicate = runs.places["doc_id"] >= 500
    assert (repeated_mask == runs.present() & is_duplicate[:, None]).all()
    assert peak_bytes < 20 * 2**20
