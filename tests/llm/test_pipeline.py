import random

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    apply_random_edits,
    generate_text,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_documents(spark, texts):
    rows = [
        (doc_id, text, "en", "site", None if text is None else len(text))
        for doc_id, text in texts
    ]
    return table(spark, rows, SCHEMA)


def write_labels(spark, data_dir, labels) -> str:
    table(spark, labels, "doc_id long, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_pipeline_removes_boilerplate_duplicates_and_low_quality_text(
    spark, tmp_path, token_ids
):
    rng = random.Random(11)
    clean = {doc_id: generate_text(rng, rng.randint(150, 300)) for doc_id in range(60)}
    passage = f"({generate_text(rng, 51)})"
    # Synthetic text, deliberately corrupted for this test.
    corrupted = {
        doc_id: generate_text(rng, 100).upper().replace(" ", "!! ")
        for doc_id in range(100, 120)
    }
    texts = (
        clean
        | corrupted
        | {doc_id: f"home and help\n{clean[doc_id]}" for doc_id in range(10)}
    )
    texts |= {70: clean[20], 71: apply_random_edits(rng, clean[21], 2), 72: passage}
    texts |= {30: passage + clean[30], 31: clean[31] + passage}
    make_documents(spark, texts.items()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    data_dir = write_labels(
        spark, tmp_path, [(doc_id, int(doc_id not in corrupted)) for doc_id in texts]
    )
    pieces_df = (
        corpus_pipeline.run(spark, data_dir)
        .filter("start = 0")
        .select("doc_id", "doc_tokens")
    )
    expected = clean | {30: texts[30]}
    assert to_multiset(pieces_df) == to_multiset(
        (doc_id, len(token_ids(text))) for doc_id, text in expected.items()
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_edge_case_rows_and_extra_columns(spark, tmp_path, stage):
    texts = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(random.Random(12), 60_000)]),
        (None, "no id"),
    ]
    input_df = make_documents(spark, texts).union(
        table(spark, [(None,) * 5] * 2, SCHEMA)
    )
    input_df = with_conflicting_columns(
        input_df, "row score kept n_lines n_dropped removed_spans site cut"
    )
    data_dir = write_labels(spark, tmp_path, [])
    output_df = stage(spark, input_df, data_dir)
    assert output_df.dtypes == input_df.dtypes and to_multiset(
        output_df
    ) == to_multiset(input_df)


def test_handles_empty_input(spark, tmp_path):
    table(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, write_labels(spark, tmp_path, [])).collect() == []
