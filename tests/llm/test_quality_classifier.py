"""Tests for the kernel ridge classifier and its calibration."""

import numpy as np
import pytest

from byline.llm import quality_classifier
from byline.llm.quality_classifier import (
    THRESHOLD,
    FourierFeatures,
    isotonic_fit,
    train_quality_model,
)
from byline.llm.text_statistics import STATISTICS, text_statistics
from tests.comparing import collect_sorted
from tests.llm.corpus import EDGE_CASE_DOCS, documents, junk, prose
from tests.samples import make_df

LABELS = "doc_id bigint, quality int, statistics string"


def measured(spark, rows):
    return documents(spark, rows, ["label", "fold", "quality"]).withColumn(
        "statistics", text_statistics("text")
    )


def corpus(doc_ids):
    return [
        (doc_id, (prose if doc_id % 4 else junk)(doc_id, 15 + doc_id % 200))
        for doc_id in doc_ids
    ]


def scores(spark, model, rows):
    return collect_sorted(
        measured(spark, rows).select("doc_id", model.score("statistics"))
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 5))
    features = FourierFeatures.draw(np.zeros(5), np.full(5, 2.0), 20_000, seed=1)(
        points
    )[:, :-1]
    kernel = np.exp(-(((points[:, None] - points) / 2) ** 2).mean(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.03


def test_isotonic_fit_matches_max_min_formula():
    rng = np.random.default_rng(3)
    weights = rng.integers(1, 9, 25).astype(float)
    totals = weights * (rng.random(25) + np.linspace(0, 1, 25))
    means = {
        (a, b): totals[a:b].sum() / weights[a:b].sum()
        for a in range(25)
        for b in range(a + 1, 26)
    }
    expected = [
        max(min(means[a, b] for b in range(i + 1, 26)) for a in range(i + 1))
        for i in range(25)
    ]
    assert isotonic_fit(totals, weights) == pytest.approx(expected)


def test_partitioned_training_matches_closed_form_ridge_solution(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "PARTITION_ROWS", 20)
    docs = measured(spark, corpus(range(200)))
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)]
    model = train_quality_model(
        docs, make_df(spark, labels, LABELS), n_features=32, penalty=0.5
    )
    features = model.features(
        np.array([row.statistics for row in docs.orderBy("doc_id").collect()])
    )
    expected = np.linalg.solve(
        features.T @ features + 0.5 * np.eye(33), features.T @ np.array(labels)[:, 1]
    )
    assert model.coefficients == pytest.approx(expected)


def test_noisy_labels_yield_calibrated_probabilities_for_held_out_and_edge_case_rows(
    spark,
):
    # Add label noise: one in five good texts is labelled as low quality.
    labels = [
        (doc_id, int(doc_id % 4 > 0 and doc_id % 5 > 0)) for doc_id in range(1200)
    ]
    labels += [(doc_id, 1) for doc_id, _ in EDGE_CASE_DOCS] + [(1, 0), (2, None)]
    model = train_quality_model(
        measured(spark, corpus(range(1200)) + EDGE_CASE_DOCS),
        make_df(spark, labels, LABELS),
    )
    held_out_scores = scores(spark, model, corpus(range(2000, 2400)))
    assert (
        np.mean(
            [
                (score >= THRESHOLD) == (doc_id % 4 > 0)
                for doc_id, score in held_out_scores
            ]
        )
        >= 0.98
    )
    assert np.mean(
        [score for doc_id, score in held_out_scores if doc_id % 4]
    ) == pytest.approx(0.8, abs=0.04)

    edge_case_scores = scores(spark, model, EDGE_CASE_DOCS)
    assert len(edge_case_scores) == len(EDGE_CASE_DOCS) and all(
        0 <= score <= 1 for _, score in edge_case_scores
    )
    assert [dict(edge_case_scores)[doc_id] for doc_id in (9001, 9002, 9003)] == [
        0,
        0,
        0,
    ]
    assert scores(spark, model, []) == []


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_empty_or_single_class_labels(spark, labels, score):
    model = train_quality_model(
        measured(spark, [(1, "some words")]),
        make_df(spark, labels, LABELS),
        n_features=8,
    )
    assert scores(spark, model, [(1, "other words")]) == [(1, score)]


def test_text_statistics_on_short_text(spark):
    stats = dict(
        zip(STATISTICS, measured(spark, [(1, "Ä Ä b1!\n\nÄ Ä b1!")]).first().statistics)
    )
    expected_ratios = {
        "stutter": 2 / 6,
        "top_word": 3 / 6,
        "repeated_line": 1 / 2,
        "capital": 4 / 16,
        "digit": 2 / 16,
    }
    assert {
        name: stats[f"{name}_share"] ** 2 for name in expected_ratios
    } == pytest.approx(expected_ratios)
