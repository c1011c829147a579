"""Small test corpora and reference implementations of the operators. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"
SYLLABLES = ("an", "be", "cho", "dé", "fu", "gri", "ña", "ol", "pu", "ße", "tha", "wi")
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "x",
    "it's  two  spaces \n and  wide　 ones\u0085  \n",
    "nul\x00 bytes\x00\x00 \x1c\x1f here",
    "漢字 かな 🙂🙂 é \U0010ffff",
    "a<|endoftext|>b <|endoftext|> <s> <0x41>",
)
INVALID_VECTORS = (None, [], [0.0, -0.0], [1.0, None], [1.0, np.nan], [-np.inf, 1.0])


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add a column with the literal "mine" for each space-separated name in `column_names`."""
    return df.withColumns(dict.fromkeys(column_names.split(), lit("mine")))


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def generate_text(rng: random.Random, num_words: int) -> str:
    lengths = (rng.randint(1, 4) for _ in range(num_words))
    return " ".join("".join(rng.choices(SYLLABLES, k=length)) for length in lengths)


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.getrandbits(40)}"
    return " ".join(words)


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_near_duplicates(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    """Cluster near-duplicate documents by brute-force pairwise Jaccard similarity."""

    def get_shingles(text: str | None) -> set:
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall("[^\x20\x09-\x0d]+", lowered)
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(1, len(words) - shingle_size + 1))
            if words
        }

    doc_shingles = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(doc_shingles, 2)
        if None not in (src, dst)
        and a & b
        and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    cluster_ids = reference_connected_components(dict(doc_shingles), edges)
    return [
        (doc_id, len(shingles), cluster_ids[doc_id], cluster_ids[doc_id] == doc_id)
        for doc_id, shingles in doc_shingles
    ]


def reference_substring_dedup(rows: list[tuple], window_size: int) -> list[tuple]:
    """Return each row's ID, removed spans and remaining bytes, using an index of all windows."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(text) - window_size + 1):
            first_doc_by_window.setdefault(text[start : start + window_size], doc_id)
    results = []
    for doc_id, text in encoded_docs:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if (
                doc_id is not None
                and first_doc_by_window[text[start : start + window_size]] < doc_id
            ):
                removal_mask[start : start + window_size] = b"x" * window_size
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        results.append(
            (
                doc_id,
                spans,
                bytes(b for b, removed in zip(text, removal_mask) if not removed),
            )
        )
    return results


def reference_nearest_neighbours(
    rows: list[tuple], queries: list[tuple], k: int
) -> dict[tuple, tuple]:
    """Return the exact k nearest neighbours as {(query_id, rank): (vec_id, distance)}."""
    return {
        (query_id, rank): (vec_id, distance)
        for query_id, query, *_ in queries
        for rank, (distance, vec_id) in enumerate(
            sorted(
                (float(np.linalg.norm(np.subtract(vector, query))), vec_id)
                for vec_id, vector, *_ in rows
                if vec_id != query_id and len(vector) == len(query)
            )[:k],
            start=1,
        )
    }
