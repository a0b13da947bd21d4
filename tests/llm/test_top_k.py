"""Test exact top-k inner product search against a brute-force reference."""

import math
import random

import pytest

from byline.llm.top_k import quantized, top_inner_products
from tests.comparing import assert_same_rows, collect_sorted
from tests.samples import make_df

VECTORS = "vec_id bigint, weights array<bigint>, score string, shard string"


def brute_force_top_k(queries, vectors, k):
    def drop_nulls(rows):
        return [
            (key, weights)
            for key, weights in rows
            if None not in (key, weights) and None not in weights
        ]

    scores = {key: {} for key, _ in drop_nulls(queries)}
    for query_id, query in drop_nulls(queries):
        for vec_id, vector in drop_nulls(vectors):
            if vec_id != query_id:
                score = sum(a * b for a, b in zip(query, vector))
                scores[query_id][vec_id] = max(
                    score, scores[query_id].get(vec_id, score)
                )
    return [
        (query_id, rank, *match)
        for query_id, query_scores in scores.items()
        for rank, match in enumerate(
            sorted(query_scores.items(), key=lambda match: (-match[1], match[0]))[:k], 1
        )
    ]


@pytest.mark.parametrize("block_rows, k", [(8192, 5), (7, 5), (40, 500)])
def test_matches_brute_force_on_sparse_dense_tied_and_edge_case_vectors(
    spark, block_rows, k
):
    rng = random.Random(2)
    rows = [
        (key, [rng.randint(-3, 3) * (rng.random() < 1 / dim) for dim in range(1, 12)])
        for key in range(100)
    ]
    rows += [(key, [2, 2]) for key in range(100, 150)]
    edge_cases = [
        (-1, []),
        (-2, [0, 0]),
        (-3, None),
        (-4, [1, None]),
        (None, [9]),
        (-5, [1] * 5000),
        (7, [5, 5]),
        rows[7],
    ]
    queries = rows[::6] + edge_cases
    vectors = rows + edge_cases
    result = top_inner_products(
        make_df(spark, queries, VECTORS),
        make_df(spark, vectors, VECTORS),
        k,
        block_rows,
    )
    assert_same_rows(result, brute_force_top_k(queries, vectors, k))


def test_returns_no_rows_for_empty_input_or_self_match(spark):
    single_df = make_df(spark, [(1, [1])], VECTORS)
    empty_df = make_df(spark, [], VECTORS)
    assert [
        collect_sorted(top_inner_products(*dfs, 3))
        for dfs in [
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        ]
    ] == [[], [], []]


def test_only_finite_vectors_are_quantized(spark):
    rows = [
        ([0.5, -0.001, 0.0039],),
        ([],),
        (None,),
        ([1.0, None],),
        ([math.nan],),
        ([-math.inf],),
    ]
    weights = (
        make_df(spark, rows, "embedding array<float>")
        .select(quantized("embedding", 256))
        .collect()
    )
    assert [row[0] for row in weights] == [[128, -1, 0], [], None, None, None, None]
