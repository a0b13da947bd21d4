"""Test named queries with no SQL equivalent on the sample tables: columns, keys, and error bounds or invariants."""

from collections import Counter

import numpy as np
import pytest

from byline.queries import analytics, loading
from tests.brute_force import PairNetwork
from tests.comparing import run_sql


@pytest.fixture(scope="module")
def authorships(tables):
    return run_sql(tables, "SELECT name, last_name, doi FROM graph_is_author")


@pytest.fixture(scope="module")
def exact(authorships):
    return PairNetwork(authorships)


def collect_by_key(df, expected_columns, n_key_cols):
    """Collect rows keyed by their first ``n_key_cols`` values, asserting the expected columns and unique keys."""
    rows = df.collect()
    assert df.columns == expected_columns.split() and len(
        {row[:n_key_cols] for row in rows}
    ) == len(rows)
    return {row[:n_key_cols]: row for row in rows}


def test_approx_frequent_surnames_are_within_error_bound(spark, tables, authorships):
    rows = collect_by_key(
        analytics.approx_frequent_surnames(spark, tables), "last_name n_authorships", 1
    )
    counts = Counter(row[1:2] for row in authorships)
    tolerance = len(authorships) / 1000
    assert {
        name for name, count in counts.items() if count >= 2 * tolerance
    } <= rows.keys()
    assert all(
        tolerance <= counts[name] and abs(row.n_authorships - counts[name]) <= tolerance
        for name, row in rows.items()
    )


def test_bulk_export_assigns_one_unique_id_per_node(spark, tables):
    columns = "edge_type doi code name last_name start_id end_id"
    rows = collect_by_key(loading.graph_bulk_export(spark, tables), columns, 5)
    node_joins = (
        "JOIN graph_publications USING (doi) JOIN graph_persons USING (name, last_name)"
    )
    expected_sql = f"""
        SELECT 'IS_IN', doi, code, NULL, NULL
        FROM graph_is_in JOIN graph_publications USING (doi) JOIN graph_categories USING (code)
        UNION SELECT 'IS_AUTHOR', doi, NULL, name, last_name FROM graph_is_author {node_joins}
        UNION SELECT 'SUBMITTED', doi, NULL, name, last_name FROM graph_submitted {node_joins}"""
    assert rows.keys() == set(run_sql(tables, expected_sql))
    id_pairs = set()
    for row in rows.values():
        endpoints = (
            [row.doi, (row.code,)]
            if row.edge_type == "IS_IN"
            else [(row.name, row.last_name), row.doi]
        )
        id_pairs |= set(zip(endpoints, row[5:]))
    assert (
        len(id_pairs)
        == len({node for node, _ in id_pairs})
        == len({node_id for _, node_id in id_pairs})
    )
