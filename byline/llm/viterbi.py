"""Batch segmentation of words into vocabulary pieces using a vectorized Viterbi search in NumPy.

Under a unigram model the best path has the highest total score. A BPE model uses merge ranks instead, but its
segmentation is the only path on which every adjacent pair of pieces, re-encoded in isolation, yields the same
pair (Berglund and van der Merwe, Formalizing BPE Tokenization, NCMA 2023). The same search finds that path
when all other transitions score negative infinity.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

import numpy as np

NO_PIECE = -1
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_NO_MERGE_RANK = np.iinfo(np.int64).max - 1


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class Vocabulary:
    """Scored pieces, with ids assigned in input order. With ``merges``, a higher score means an earlier BPE merge.

    Each lookup table ends with a sentinel entry indexed by :data:`NO_PIECE`.
    """

    def __init__(self, scores: Mapping[str, float], merges: bool) -> None:
        pieces = list(scores)
        self._merges = merges
        self._lengths = np.array([*map(len, pieces), 1])
        self._scores = np.array([*scores.values(), -np.inf])
        self._hashes = np.array([_hash(piece) for piece in pieces], np.uint64)
        self._powers = _HASH_BASE ** np.arange(self._lengths.max() + 1, dtype=np.uint64)
        self._by_key = np.argsort(self._hashes)
        self._keys = self._hashes[self._by_key]
        bigrams = {
            first + second for piece in pieces for first, second in pairwise(piece)
        }
        self._inner_pairs = np.array(sorted({0, *map(_hash, bigrams)}), np.uint64)
        if merges:
            self._trace_merges(scores)

    def segment(
        self, chars: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Segment the words between ``offsets``. Return the piece id ending at each character and a coverage mask."""
        chars = chars.astype(np.uint64) + np.uint64(1)
        # Split at bigrams that occur in no piece. No piece can span them, and splitting keeps the words short.
        breaks = (
            np.flatnonzero(
                ~_search_sorted(self._inner_pairs, chars[:-1] * _HASH_BASE + chars[1:])[
                    1
                ]
            )
            + 1
        )
        boundaries = np.union1d(offsets, breaks)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        piece_ids = np.full(len(chars), NO_PIECE)
        is_covered = np.zeros(len(chars), bool)
        for length in np.unique(lengths):
            char_indices = starts[lengths == length, None] + np.arange(length)
            piece_ids[char_indices] = paths = self._best_paths(chars[char_indices])
            is_covered[char_indices] = paths[:, -1:] != NO_PIECE
        return piece_ids, is_covered

    def _best_paths(self, words: np.ndarray) -> np.ndarray:
        """Run Viterbi on equal-length words. Each row has piece ids at their end positions, or none if no path exists."""
        n_words, length = words.shape
        rows = np.arange(n_words)
        max_piece_length = len(self._powers) - 1
        best_scores = np.zeros((n_words, length + 1))
        backpointers = np.full((n_words, length + 1), NO_PIECE)
        # Column k holds the hash of the k + 1 characters before the current end position.
        hashes = np.empty((n_words, 0), np.uint64)
        for end in range(1, length + 1):
            char = words[:, end - 1 : end]
            hashes = np.hstack(
                [char, hashes[:, : max_piece_length - 1] * _HASH_BASE + char]
            )
            pieces = self._probe(hashes)
            starts = end - 1 - np.arange(hashes.shape[1])
            path_scores = best_scores[:, starts] + self._scores[pieces]
            if self._merges:
                row, column = np.nonzero(np.isfinite(path_scores) & (starts > 0))
                would_merge = self._would_fuse(
                    backpointers[row, starts[column]], pieces[row, column]
                )
                path_scores[row[would_merge], column[would_merge]] = -np.inf
            # Search in reverse so that ties go to the longest piece.
            best_column = path_scores.shape[1] - 1 - path_scores[:, ::-1].argmax(axis=1)
            best_scores[:, end], backpointers[:, end] = (
                path_scores[rows, best_column],
                pieces[rows, best_column],
            )

        paths = np.full(words.shape, NO_PIECE)
        position = np.where(np.isfinite(best_scores[:, length]), length, 0)
        while len(rows := rows[position[rows] > 0]):
            paths[rows, position[rows] - 1] = last_piece = backpointers[
                rows, position[rows]
            ]
            position[rows] -= self._lengths[last_piece]
        return paths

    def _probe(self, hashes: np.ndarray) -> np.ndarray:
        indices, found = _search_sorted(self._keys, hashes)
        return np.where(found, self._by_key[indices], NO_PIECE)

    def _would_fuse(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether BPE would merge across the boundary of two pieces before both are complete.

        Their merges are undone in reverse order. At each step, the two parts at the boundary merge if they form
        a piece that ranks before the merge just undone. Ties go to the leftmost merge.
        """
        would_merge = np.zeros(len(left), bool)
        active_pairs = np.arange(len(left))
        rank_limit = _NO_MERGE_RANK
        while len(active_pairs):
            merged = self._probe(
                self._hashes[left] * self._powers[self._lengths[right]]
                + self._hashes[right]
            )
            would_merge[active_pairs] = self._ranks[merged] < rank_limit
            left_rank = self._built[left]
            right_rank = self._built[right]
            undo_left = left_rank > right_rank
            is_active = ~would_merge[active_pairs] & (
                np.maximum(left_rank, right_rank) >= 0
            )
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)[is_active]
            left = np.where(undo_left, self._parts[left, 1], left)[is_active]
            right = np.where(undo_left, right, self._parts[right, 0])[is_active]
            active_pairs = active_pairs[is_active]
        return would_merge

    def _trace_merges(self, scores: Mapping[str, float]) -> None:
        """Record the two parts of each piece's final merge, and disable pieces that BPE can never produce."""
        piece_to_id = {piece: piece_id for piece_id, piece in enumerate(scores)}
        self._ranks = np.append(
            np.unique(-self._scores[:-1], return_inverse=True)[1], _NO_MERGE_RANK
        )
        self._built = np.where(self._lengths > 1, self._ranks, -1)
        self._parts = np.zeros((len(piece_to_id), 2), np.int64)
        for piece, piece_id in piece_to_id.items():
            parts = list(piece)
            while len(parts) > 2:
                merge_scores = [
                    scores.get(first + second, -np.inf)
                    for first, second in pairwise(parts)
                ]
                if max(merge_scores) == -np.inf:
                    break
                merge_index = merge_scores.index(max(merge_scores))
                parts[merge_index : merge_index + 2] = [
                    parts[merge_index] + parts[merge_index + 1]
                ]
            if len(parts) <= 2 and all(part in piece_to_id for part in parts):
                self._parts[piece_id] = piece_to_id[parts[0]], piece_to_id[parts[-1]]
            else:
                self._scores[piece_id] = -np.inf


def _hash(piece: str) -> int:
    value = 0
    for char in piece:
        value = (value * int(_HASH_BASE) + ord(char) + 1) % 2**64
    return value


def _search_sorted(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search the sorted ``keys``, returning each value's index and whether it was found."""
    indices = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return indices, keys[indices] == values
