"""Corpus pipeline: quality filtering, three deduplication stages, and sequence packing.

Each stage consumes the output of the previous one. All stages except packing preserve the input
schema, including extra columns, and update `n_chars` when the text changes. Documents left empty
by a stage are dropped; documents whose text was already null or blank are passed through.
See each operator for how it handles null and duplicate ids. Empty input produces empty output.

Text is sent to Python workers in small batches, even when a stage is run and written on its own.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from shelfwright.functions.reuse import pushdown_barrier
from shelfwright.llm.frames import set_default_arrow_batch_size, lean_writes
from shelfwright.llm.line_dedup import drop_boilerplate
from shelfwright.llm.minhash_dedup import drop_near_duplicates
from shelfwright.llm.packing import pack_documents
from shelfwright.llm.quality import compute_document_statistics, fit_quality_model
from shelfwright.llm.queries import (
    BYTE_VOCABULARY_FILE,
    MIN_QUALITY_SCORE,
    SEQUENCE_LENGTH,
    is_holdout,
    read_table,
    get_tokenizer_path,
)
from shelfwright.llm.suffix_dedup import remove_repeated_passages
from shelfwright.runtime.scratch import checkpoint_to_parquet

# Low enough to catch any passage of over 50 words, high enough to skip common phrases.
MIN_DUPLICATE_BYTES = 100


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on `labels`; keep all if there are no labels."""
    set_default_arrow_batch_size(spark)
    labels = read_table(spark, sf_dir, "labels").filter(~is_holdout())
    model = fit_quality_model(compute_document_statistics(docs), labels)
    return docs.filter(model.score_text(col("text")) >= MIN_QUALITY_SCORE)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines, detected per source."""
    cleaned_df = drop_boilerplate(_rename_extra_columns(docs), host=col("source"))
    return _restore_input_schema(docs, cleaned_df, changed=col("n_dropped") > 0)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping one per cluster."""
    return drop_near_duplicates(docs, shingle_size=5, threshold=0.8)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each duplicate passage from all but the first document that contains it."""
    set_default_arrow_batch_size(spark)
    cleaned_df = remove_repeated_passages(
        _rename_extra_columns(docs), window=MIN_DUPLICATE_BYTES
    )
    return _restore_input_schema(docs, cleaned_df, changed=size("removed_spans") > 0)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks and assign each chunk a position in a training sequence."""
    return pack_documents(
        docs, get_tokenizer_path(BYTE_VOCABULARY_FILE), SEQUENCE_LENGTH
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_documents),
    ("suffix_array_dedup", dedup_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        with lean_writes(spark):
            docs = checkpoint_to_parquet(result_df)
    return docs


def _rename_extra_columns(docs: DataFrame) -> DataFrame:
    """Rename extra columns so that operator output columns cannot overwrite them."""
    core_columns = ("doc_id", "text", "source", "n_chars")
    names = [
        name if name in core_columns else f"extra_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return docs.toDF(*names)


def _restore_input_schema(
    docs: DataFrame, cleaned_df: DataFrame, changed: Column
) -> DataFrame:
    """Drop documents left blank by cleaning and restore the schema of `docs`."""
    filtered_df = cleaned_df.withColumn(
        "stays", pushdown_barrier(~changed | col("text").rlike(r"\S"))
    ).filter("stays")
    if "n_chars" in docs.columns:
        filtered_df = filtered_df.withColumn(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return filtered_df.select(_rename_extra_columns(docs).columns).toDF(*docs.columns)
