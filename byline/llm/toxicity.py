"""Document toxicity scoring with a recurrent network over sliding windows.

Each word is represented by a word feature and character n-gram features. Every feature has a trained embedding
and an ``evidence`` value, the smoothed log-count ratio between toxic and clean texts (Wang and Manning,
ACL 2012). A document's score is the maximum over its windows, and training uses that top-scoring window.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from byline.llm import recurrent
from byline.llm.batches import (
    from_byte_buffer,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
)
from byline.llm.labels import binary_labels
from byline.llm.word_windows import WINDOW_WORDS, WordFeatureKeys, Tokens, tokenize
from byline.sources.workspace import materialize

THRESHOLD = 0.3
# Maximum number of documents and characters per class in the training sample.
SAMPLE_DOCUMENTS = 3000
SAMPLE_CHARS = 10_000_000

N_HIDDEN = 12
N_EMBEDDING = 4
MIN_FEATURE_COUNT = 3
# Smoothing pseudocount added to each feature's toxic count, and proportionally to its clean count.
PRIOR_COUNT = 2.0
# Log-count ratios for training texts are computed out of fold to prevent label leakage.
N_FOLDS = 10
# Each training round reselects the top-scoring windows, then runs N_STEPS steps at its learning rate.
LEARNING_RATES = (0.02, 0.01, 0.003)
N_STEPS = 120
EMBEDDING_RATE = 0.05
TRAINING_BATCH = 64
SCORING_BATCH = 1024


@dataclass(frozen=True)
class _Features:
    """Feature table row indices for a set of distinct words. Row 0 is reserved for unknown features."""

    words: np.ndarray
    chars: np.ndarray
    char_offsets: np.ndarray

    @classmethod
    def of(cls, feature_keys: WordFeatureKeys, vocabulary: pd.Index) -> _Features:
        words, chars = (
            vocabulary.get_indexer(keys).astype(np.int32) + 1
            for keys in feature_keys[:2]
        )
        return cls(words, chars, feature_keys.char_offsets)

    def subset(self, word_ids: np.ndarray) -> _Features:
        starts = self.char_offsets[word_ids]
        lengths = self.char_offsets[word_ids + 1] - starts
        return _Features(
            self.words[word_ids],
            self.chars[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths),
        )

    def inputs(self, evidence: np.ndarray, embeddings: np.ndarray) -> np.ndarray:
        """Build each word's input: word evidence, max character evidence, word embedding, mean character embedding."""
        starts = self.char_offsets[:-1]
        lengths = np.diff(self.char_offsets).astype(np.float32)
        char_max = np.maximum.reduceat(evidence[self.chars], starts)
        char_mean = (
            np.add.reduceat(embeddings.take(self.chars, axis=0), starts)
            / lengths[:, None]
        )
        return np.column_stack(
            [
                evidence[self.words],
                char_max,
                embeddings.take(self.words, axis=0),
                char_mean,
            ]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and its feature tables, whose size is bounded by the training sample."""

    keys: pd.Index
    evidence: np.ndarray
    embeddings: np.ndarray
    weights: recurrent.Weights

    def score(self, text: Column | str) -> Column:
        """Return the maximum toxicity probability, from 0 to 1, over all windows of a text.

        Null texts and texts with no words score 0. Scoring needs no shuffle and depends only on each row's
        text, so ids, other columns and duplicate rows have no effect.
        """
        return map_texts(text, self._score, "double")

    def _score(self, texts: pa.Array) -> pa.Array:
        tokens, feature_keys = tokenize(texts)
        windows, offsets = tokens.windows()
        inputs = _Features.of(feature_keys, self.keys).inputs(
            self.evidence, self.embeddings
        )
        probabilities = recurrent.sigmoid(
            _window_logits(self.weights, inputs, windows)
        ) * windows.any(axis=1)
        return pa.array(np.maximum.reduceat(probabilities, offsets[:-1]))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_chars: int = SAMPLE_CHARS,
    seed: int = 0,
) -> ToxicityModel:
    """Train on the texts in ``docs`` whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Whole texts are sampled by id hash, up to ``sample_documents`` and ``sample_chars`` per class, so the same
    rows produce the same model on any cluster. Exact and near duplicates are removed from the sample.

    Rows with a null id, text or label are skipped, and an id with conflicting labels is treated as toxic. With
    no toxic examples every text scores 0; with only toxic examples, every text containing a word scores 1.
    """
    texts, is_toxic, class_sizes = _draw_sample(
        docs, binary_labels(labels, "toxic"), sample_documents, sample_chars, seed
    )
    rng = np.random.default_rng(seed)
    weights = recurrent.initial_weights(2 + 2 * N_EMBEDDING, N_HIDDEN, rng)
    if is_toxic.all() or not is_toxic.any():
        weights["output_bias"][:] = np.inf if is_toxic.any() else -np.inf
        zero_embeddings = np.zeros((1, N_EMBEDDING), np.float32)
        return ToxicityModel(
            pd.Index([], dtype=np.uint64),
            zero_embeddings[:, 0],
            zero_embeddings,
            weights,
        )

    tokens, feature_keys = tokenize(texts)
    # Arrow would otherwise retain the texts and its working memory for the lifetime of the application.
    del texts
    pa.default_memory_pool().release_unused()
    keep_mask = _near_duplicate_keep_mask(tokens, is_toxic)
    tokens = tokens.of_texts(keep_mask)
    is_toxic = is_toxic[keep_mask]
    model = _fit(tokens, feature_keys, is_toxic, weights, rng)
    # Toxic texts are overrepresented in the sample, so correct the bias to match the corpus base rate.
    weights["output_bias"] += np.log(
        class_sizes[1] / class_sizes[0] * (~is_toxic).sum() / is_toxic.sum()
    )
    return model


def _draw_sample(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_chars: int, seed: int
) -> tuple[pa.Array, np.ndarray, dict[int, int]]:
    """Return a stratified sample of texts, their toxicity labels, and the corpus document count per label."""
    matched_labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample_key = pmod(xxhash64("doc_id", lit(seed)), lit(2**52)) / 2**52
    candidates = materialize(matched_labels.withColumn("draw", sample_key), "labels")
    class_sizes = dict(candidates.groupBy("label").count().collect())
    sampled_ids = candidates.limit(0)
    for label, size in class_sizes.items():
        # Prefilter to about twice the target size to keep the final sort small.
        prefiltered = candidates.where(
            (col("label") == label) & (col("draw") < 2 * max_docs / size)
        )
        sampled_ids = sampled_ids.union(
            prefiltered.orderBy("draw", "doc_id").limit(max_docs)
        )
    sampled_docs = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_ids), "doc_id")
        .where("text IS NOT NULL")
    )

    data = bytearray()
    offsets = [0]
    is_toxic = []
    budgets = {label: [max_docs, max_chars] for label in class_sizes}
    for row in (
        materialize(sampled_docs.distinct(), "sample")
        .orderBy("draw", "doc_id", "text")
        .toLocalIterator()
    ):
        remaining = budgets[row.label]
        if remaining[0] and len(row.text) <= remaining[1]:
            remaining[:] = remaining[0] - 1, remaining[1] - len(row.text)
            data += row.text.encode()
            offsets.append(len(data))
            is_toxic.append(row.label)
    return (
        from_byte_buffer(np.frombuffer(data, np.uint8), np.array(offsets)),
        np.array(is_toxic, bool),
        class_sizes,
    )


def _near_duplicate_keep_mask(tokens: Tokens, is_toxic: np.ndarray) -> np.ndarray:
    """Return False for each text whose bottom-k word trigram hashes mostly occur in earlier texts of its class."""
    seen: dict[bool, set[int]] = {False: set(), True: set()}
    keep_mask = []
    for label, (start, end) in zip(is_toxic.tolist(), pairwise(tokens.text_offsets)):
        words = tokens.words[start:end].astype(np.int64)
        sketch = set(
            np.sort(
                pd.util.hash_array(words[:-2] << 42 ^ words[1:-1] << 21 ^ words[2:])
            )[:16].tolist()
        )
        keep_mask.append(3 * len(sketch & seen[label]) <= 2 * len(sketch))
        seen[label] |= sketch
    return np.array(keep_mask)


def _fit(
    tokens: Tokens,
    feature_keys: WordFeatureKeys,
    is_toxic: np.ndarray,
    weights: recurrent.Weights,
    rng: np.random.Generator,
) -> ToxicityModel:
    folds = np.argsort(np.argsort(is_toxic, kind="stable")) % N_FOLDS
    vocabulary = _frequent_feature_keys(tokens, feature_keys)
    features = _Features.of(feature_keys, vocabulary)
    counts = np.zeros((N_FOLDS, 2, len(vocabulary) + 1), np.float32)
    for fold, label in np.ndindex(counts.shape[:2]):
        word_ids, doc_freqs = _document_frequencies(
            tokens.of_texts((folds == fold) & (is_toxic == label))
        )
        fold_features = features.subset(word_ids)
        np.add.at(counts[fold, label], fold_features.words, doc_freqs)
        np.add.at(
            counts[fold, label],
            fold_features.chars,
            np.repeat(doc_freqs, np.diff(fold_features.char_offsets)),
        )
    counts[..., 0] = 0
    totals = counts.sum(axis=0)
    evidence = [_log_count_ratios(totals - fold_counts) for fold_counts in counts]
    embeddings = np.zeros((len(vocabulary) + 1, N_EMBEDDING), np.float32)
    labels = is_toxic[np.argsort(folds, kind="stable")].astype(np.float32)
    optimizer = recurrent.Adam(weights)

    def select_top_windows(
        fold: int, is_trained: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ids and out-of-fold evidence of the top-scoring window of each text in a fold."""
        windows, offsets = tokens.of_texts(folds == fold).windows()
        word_ids, inverse = np.unique(windows, return_inverse=True)
        inputs = features.subset(word_ids).inputs(evidence[fold], embeddings)
        scores = (
            _window_logits(weights, inputs, inverse)
            if is_trained
            else inputs[inverse, :2].sum(axis=2).max(axis=1)
        )
        top_indices = [
            start + scores[start:end].argmax() for start, end in pairwise(offsets)
        ]
        return windows[top_indices], inputs[inverse[top_indices], :2]

    for round_no, learning_rate in enumerate(LEARNING_RATES):
        words, oof_evidence = map(
            np.concatenate,
            zip(*(select_top_windows(fold, round_no > 0) for fold in np.unique(folds))),
        )
        for batch_indices in rng.integers(len(labels), size=(N_STEPS, TRAINING_BATCH)):
            batch = features.subset(words[batch_indices].T.ravel())
            inputs = batch.inputs(evidence[0], embeddings).reshape(
                WINDOW_WORDS, TRAINING_BATCH, -1
            )
            inputs[..., :2] = oof_evidence[batch_indices].swapaxes(0, 1)
            weight_grads, input_grads = recurrent.gradients(
                weights, inputs, labels[batch_indices]
            )
            optimizer.step(weight_grads, learning_rate)
            _update_embeddings(
                embeddings, batch, input_grads.reshape(len(batch.words), -1)[:, 2:]
            )
    return ToxicityModel(vocabulary, _log_count_ratios(totals), embeddings, weights)


def _document_frequencies(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct word ids and the number of texts containing each."""
    counts = np.zeros(tokens.words.max(initial=0) + 1, np.float32)
    for start, end in pairwise(tokens.text_offsets):
        counts[tokens.words[start:end]] += 1
    return np.flatnonzero(counts), counts[counts > 0]


def _frequent_feature_keys(tokens: Tokens, feature_keys: WordFeatureKeys) -> pd.Index:
    """Return the keys of features seen at least ``MIN_FEATURE_COUNT`` times, counting each word once per text."""
    word_ids, doc_freqs = _document_frequencies(tokens)
    lengths = np.diff(feature_keys.char_offsets)
    capped_freqs = np.zeros(len(lengths), np.uint8)
    capped_freqs[word_ids] = np.minimum(doc_freqs, MIN_FEATURE_COUNT)
    char_keys = np.repeat(feature_keys.char_keys, np.repeat(capped_freqs, lengths))
    char_keys.sort()
    # A sorted key is frequent if it repeats MIN_FEATURE_COUNT - 1 positions later. Keep its first occurrence.
    shifted_keys = char_keys[MIN_FEATURE_COUNT - 1 :]
    is_frequent = char_keys[: len(shifted_keys)] == shifted_keys
    is_frequent[1:] &= ~is_frequent[:-1]
    return pd.Index(
        np.union1d(
            feature_keys.word_keys[capped_freqs == MIN_FEATURE_COUNT],
            shifted_keys[is_frequent],
        )
    )


def _log_count_ratios(counts: np.ndarray) -> np.ndarray:
    clean, toxic = counts
    return np.log(
        (toxic + PRIOR_COUNT)
        / (clean * (toxic.sum() / max(clean.sum(), 1)) + PRIOR_COUNT)
    )


def _update_embeddings(
    embeddings: np.ndarray, batch: _Features, grads: np.ndarray
) -> None:
    lengths = np.diff(batch.char_offsets)
    word_updates, char_updates = np.split(EMBEDDING_RATE * grads, 2, axis=1)
    np.subtract.at(embeddings, batch.words, word_updates)
    np.subtract.at(
        embeddings,
        batch.chars,
        np.repeat(char_updates / lengths[:, None].astype(np.float32), lengths, axis=0),
    )


def _window_logits(
    weights: recurrent.Weights, inputs: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    logits = np.empty(len(windows))
    for start in range(0, len(windows), SCORING_BATCH):
        batch = slice(start, start + SCORING_BATCH)
        logits[batch] = recurrent.logits(weights, inputs.take(windows[batch].T, axis=0))
    return logits
