"""Queries that run each corpus operator on a directory of tables, with production parameters.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality) and
`embeddings` (vec_id, embedding, label). Vocabulary files are read from `tokenizer_dir`, which
defaults to the TOKENIZER_DIR environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from shelfwright.llm.embedding_dedup import cluster_similar_embeddings
from shelfwright.llm.frames import select_id_and_text
from shelfwright.llm.licenses import scan_licenses
from shelfwright.llm.line_dedup import drop_boilerplate
from shelfwright.llm.minhash_dedup import cluster_near_duplicates
from shelfwright.llm.neighbours import OneBitIndex
from shelfwright.llm.packing import split_into_pieces, pack_pieces
from shelfwright.llm.quality import compute_document_statistics, fit_quality_model
from shelfwright.llm.sentence_pieces import SentencePieceTokenizer
from shelfwright.llm.suffix_dedup import remove_repeated_bytes
from shelfwright.llm.token_store import TokenStore
from shelfwright.runtime.scratch import checkpoint_to_parquet, new_scratch_path

BYTE_VOCABULARY_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
MIN_QUALITY_SCORE = 0.3
SEQUENCE_LENGTH = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(directory, name)


def is_holdout() -> Column:
    """Return a predicate that selects the 20% of ids held out for evaluating the classifier."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and cluster within its label, at cosine similarity >= 0.93."""
    return cluster_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return counts and a hash of the rest."""
    documents_df = select_id_and_text(read_table(spark, data_dir, "documents"))
    n_bytes = zeroifnull(octet_length("text")).cast("long")
    return remove_repeated_bytes(documents_df, window=50).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    tokenizer = SentencePieceTokenizer(
        spark, get_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    )
    documents_df = select_id_and_text(read_table(spark, data_dir, "documents"))
    n_tokens = zeroifnull(array_size("ids")).cast("long").alias("n_tokens")
    return tokenizer.encode(documents_df, verify=True).select(
        "doc_id", n_tokens, "ids", "round_trip"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained without the held-out labels."""
    statistics_df = checkpoint_to_parquet(
        compute_document_statistics(read_table(spark, data_dir, "documents"))
    )
    labels_df = read_table(spark, data_dir, "labels").filter(~is_holdout())
    score = fit_quality_model(statistics_df, labels_df).score_statistics(
        col("statistics")
    )
    scored_df = statistics_df.select(
        "doc_id", is_holdout().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    documents_df = read_table(spark, data_dir, "documents")
    return cluster_near_duplicates(documents_df, shingle_size=3, threshold=0.85)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and checksum."""
    vocab_path = get_tokenizer_path(BYTE_VOCABULARY_FILE, tokenizer_dir)
    pieces_df = split_into_pieces(
        read_table(spark, data_dir, "documents"), vocab_path, SEQUENCE_LENGTH
    )
    checksum = crc32("ids").alias("ids_crc32")
    pieces_df = pieces_df.select("doc_id", "start", "length", checksum, "doc_tokens")
    return pack_pieces(pieces_df, SEQUENCE_LENGTH)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and the sentences that matched."""
    scanned_df = scan_licenses(
        select_id_and_text(read_table(spark, data_dir, "documents"))
    )
    return scanned_df.select(
        "doc_id", "licenses", "license_category", "license_sentences"
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to a token store and read back each document's offset and checksum."""
    vocab_path = get_tokenizer_path(BYTE_VOCABULARY_FILE, tokenizer_dir)
    store = TokenStore(spark, output_dir or new_scratch_path(spark))
    stored_df = store.write(
        read_table(spark, data_dir, "documents"), vocab_path
    ).documents()
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each vector whose id is divisible by 100."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return OneBitIndex.build(embeddings_df).search(
        embeddings_df.filter(col("vec_id") % 100 == 0), k=10
    )


def boilerplate_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines from each document."""
    cleaned_df = drop_boilerplate(
        read_table(spark, data_dir, "documents"), host=col("source")
    )
    return cleaned_df.select("doc_id", "source", "text", "n_lines", "n_dropped")
