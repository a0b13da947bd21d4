"""Tests for the recurrent network and the toxicity model, using synthetic insults."""

import numpy as np
import pyarrow as pa
import pytest

from byline.llm import recurrent
from byline.llm.toxicity import THRESHOLD, train_toxicity_model
from byline.llm.word_windows import WINDOW_STRIDE, WINDOW_WORDS, tokenize
from tests.comparing import collect_sorted
from tests.llm.corpus import EDGE_CASE_DOCS, documents, insulting, prose
from tests.samples import make_df

LABELS = "doc_id bigint, toxic int, text string"


def corpus(doc_ids):
    return [
        (doc_id, (prose if doc_id % 5 else insulting)(doc_id, 20 + doc_id % 90))
        for doc_id in doc_ids
    ]


def scores(spark, model, rows):
    return collect_sorted(
        documents(spark, rows, ["score"]).select("doc_id", model.score("text"))
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(500)]
    labels += [(doc_id, 0) for doc_id, _ in EDGE_CASE_DOCS] + [
        (0, 0),
        (1, None),
        (2, 7),
        (77_777, 1),
    ]
    docs_df = documents(
        spark, corpus(range(500)) + EDGE_CASE_DOCS, ["label", "toxic", "draw"]
    )
    return train_toxicity_model(docs_df, make_df(spark, labels, LABELS))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, weight.shape)
        for name, weight in recurrent.initial_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    labels = np.array([0.0, 1.0, 1.0, 0.0])

    def loss():
        return np.logaddexp(
            0, recurrent.logits(weights, inputs) * (1 - 2 * labels)
        ).mean()

    grads, input_grads = recurrent.gradients(weights, inputs, labels)
    for values, analytic_grad in [
        *((weights[name], grads[name]) for name in weights),
        (inputs, input_grads),
    ]:
        for index in np.ndindex(values.shape):
            base_loss = loss()
            values[index] += 1e-6
            assert (loss() - base_loss) / 1e-6 == pytest.approx(
                analytic_grad[index], abs=1e-5
            )
            values[index] -= 1e-6


def test_windows_overlap_and_cover_each_text():
    lengths = [1, WINDOW_WORDS, WINDOW_WORDS + 1, WINDOW_WORDS + WINDOW_STRIDE, 500]
    tokens, _ = tokenize(
        pa.array(
            [" ".join(f"w{length}x{i}" for i in range(length)) for length in lengths]
        )
    )
    windows, offsets = tokens.windows()
    assert np.diff(offsets).tolist() == [1, 1, 2, 2, 21]
    for doc_windows, words in zip(
        np.split(windows, offsets[1:-1]),
        np.split(tokens.words, tokens.text_offsets[1:-1]),
    ):
        assert set(doc_windows.ravel()) - {0} == set(words)
        assert (
            doc_windows[:-1, WINDOW_STRIDE:] == doc_windows[1:, :-WINDOW_STRIDE]
        ).all()


def test_classifies_held_out_documents_accurately(spark, model):
    scored = scores(spark, model, corpus(range(1000, 1500)))
    assert (
        np.mean([(score >= THRESHOLD) == (doc_id % 5 == 0) for doc_id, score in scored])
        >= 0.99
    )


def test_detects_insult_at_end_of_long_text(spark, model):
    long_text = prose(1, 30_000)
    (_, clean), (_, toxic) = scores(
        spark, model, [(1, long_text), (2, f"{long_text} GRONKFACE, snivelwort")]
    )
    assert clean < THRESHOLD <= toxic


def test_scores_edge_cases_and_empty_input(spark, model):
    scored = scores(spark, model, EDGE_CASE_DOCS)
    assert len(scored) == len(EDGE_CASE_DOCS) and all(
        0 <= score < THRESHOLD for _, score in scored
    )
    assert [dict(scored)[doc_id] for doc_id in (9001, 9002, 9003)] == [0, 0, 0]
    assert scores(spark, model, []) == []


def test_training_on_bounded_sample_is_independent_of_partitioning(spark):
    docs_df = documents(spark, corpus(range(300)))
    labels_df = make_df(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)], LABELS
    )
    first, second = (
        train_toxicity_model(docs_df.repartition(n), labels_df, sample_documents=20)
        for n in (1, 7)
    )
    assert first.keys.equals(second.keys) and np.array_equal(
        first.weights["output"], second.weights["output"]
    )


@pytest.mark.parametrize("labels, score", [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_handles_empty_or_single_class_labels(spark, labels, score):
    model = train_toxicity_model(
        documents(spark, [(1, "some words")]), make_df(spark, labels, LABELS)
    )
    assert scores(spark, model, [(1, "other words"), (2, None)]) == [(1, score), (2, 0)]


def test_trains_on_one_empty_example_per_class(spark):
    model = train_toxicity_model(
        documents(spark, [(1, ""), (2, "")]), make_df(spark, [(1, 0), (2, 1)], LABELS)
    )
    assert 0 <= scores(spark, model, [(1, "word")])[0][1] <= 1
