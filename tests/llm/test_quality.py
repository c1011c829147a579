import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from shelfwright.llm.quality import (
    FourierFeatures,
    QualityModel,
    compute_document_statistics,
    fit_quality_model,
    fit_isotonic_curve,
)
from shelfwright.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_computes_statistics_for_short_text():
    actual = compute_text_statistics(pa.array([None, "Go go 12#\nété, go", ""]))
    stats_by_name = dict(zip(STATISTICS, actual[1]))
    assert not actual[[0, 2]].any()
    assert np.expm1(actual[1, :3]) == pytest.approx([19, 5, 3])
    assert actual[1, 3:10] * 19 == pytest.approx([6, 1, 2, 1, 1, 1, 4])
    assert (stats_by_name["immediate_repeats"], stats_by_name["distinct_words"]) == (
        0.2,
        0.6,
    )


def test_fourier_features_approximate_a_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((20, 3))
    features = FourierFeatures(np.zeros(3), rng.standard_normal((3, 5000)))(points)[
        :, :-1
    ]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.05)


def test_isotonic_fit_pools_adjacent_violators():
    knots, levels = fit_isotonic_curve(
        [(1, 0.0, 0.0), (1, 1.0, 1.0), (3, 6.0, 0.0), (2, 6.0, 2.0)]
    )
    assert (knots.tolist(), levels.tolist()) == ([0, 1.75, 3], [0, 0.25, 1])


def test_holdout_scores_are_accurate_and_calibrated_despite_noisy_labels(spark):
    rng = random.Random(10)
    # Synthetic text, deliberately corrupted for this test.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "## "),
        lambda text: text[:9] * 40,
    ]
    rows, labels = [], []
    for doc_id in range(1500):
        text, is_good = generate_text(rng, rng.randint(30, 200)), doc_id % 2
        rows.append((doc_id, text if is_good else rng.choice(corruptions)(text)))
        labels.append((doc_id, is_good if rng.random() < 0.9 else 1 - is_good))
    rows += [
        (None, text) for text in (*EDGE_CASE_TEXTS, generate_text(rng, 200_000))
    ] + rows[:2]
    labels = [*labels[:1200], labels[0], (1, 0), (2, None), (None, 1), (9999, 0)]
    documents = with_conflicting_columns(
        table(spark, rows), "statistics label quality score"
    )
    model = fit_quality_model(
        compute_document_statistics(documents), table(spark, labels, LABELS_SCHEMA)
    )
    scored = documents.select("doc_id", model.score_text(col("text"))).collect()
    assert len(scored) == len(rows) and all(0 <= score <= 1 for _, score in scored)
    bad_scores, good_scores = (
        np.array([dict(scored)[doc_id] for doc_id in range(1200, 1500)])
        .reshape(-1, 2)
        .T
    )
    assert (good_scores >= 0.5).mean() > 0.97 and (bad_scores < 0.5).mean() > 0.97
    assert (bad_scores.mean(), good_scores.mean()) == pytest.approx(
        (0.1, 0.9), abs=0.05
    )


@pytest.mark.parametrize(
    ("rows", "labels", "score"),
    [
        ([], [], 1),
        ([(1, "a")], [], 1),
        ([(1, "a")], [(1, 0)], 0),
        ([(1, None)] * 3, [(1, 1)], 1),
    ],
)
def test_score_is_constant_with_fewer_than_two_classes(spark, rows, labels, score):
    model = fit_quality_model(
        compute_document_statistics(table(spark, rows)),
        table(spark, labels, LABELS_SCHEMA),
    )
    assert set(
        model.probabilities(compute_text_statistics(pa.array(EDGE_CASE_TEXTS)))
    ) == {score}


def test_model_load_preserves_scores_and_rejects_changed_statistics(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(1)
    num_statistics = len(STATISTICS)
    path = str(tmp_path / "model")
    features = FourierFeatures(
        rng.random(num_statistics), rng.random((num_statistics, 4))
    )
    model = QualityModel(
        features, rng.random(9), np.array([-5.0, 5.0]), np.array([0.0, 1.0])
    )
    model.save(spark, path)
    statistics = compute_text_statistics(pa.array(EDGE_CASE_TEXTS))
    scores = QualityModel.load(spark, path).probabilities(statistics).tolist()
    assert len(set(scores)) > 3 and scores == model.probabilities(statistics).tolist()
    monkeypatch.setattr("shelfwright.llm.quality.STATISTICS", STATISTICS[::-1])
    with pytest.raises(ValueError, match="other statistics"):
        QualityModel.load(spark, path)
