"""Test cleanup, deduplication and reconciliation of a stored graph. All names and DOIs are synthetic."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from byline.plans.fusion import merge_duplicate_nodes
from byline.plans.reconciliation import reconcile_dump
from byline.sources.store import REDIRECTS, GraphStore
from tests.comparing import assert_same_graph, assert_same_rows
from tests.samples import GRAPH, RECORDS, make_graph, record, write_records


@pytest.fixture
def store(spark, tmp_path):
    return GraphStore(spark, str(tmp_path / "graph"))


def populate_store(store, **rows):
    store.replace(store.head(), make_graph(store.spark, **rows).tables())


def publication(doi, year=None):
    return doi, None, None, year and date(year, 1, 1), None, None


def read_stored_values(folder):
    rows = (
        row
        for file in folder.glob("**/*.parquet")
        for row in pq.read_table(file).to_pylist()
    )
    return {value for row in rows for value in row.values()}


def test_free_space_lists_but_keeps_folders_from_other_runs(spark, store, tmp_path):
    populate_store(store, **GRAPH)
    reopened_store = GraphStore(spark, store.path)
    reopened_store.reset()
    assert len(reopened_store.free_space()) == 6 and "Moor" in read_stored_values(
        tmp_path / "graph"
    )


def test_node_merge_is_transitive_and_skips_dangling_endpoints(store):
    populate_store(
        store,
        publication=[
            publication("a", 2020),
            publication("A b"),
            publication("b C", 2020),
            publication("c ", 2019),
        ],
        person=[("Zoë", "Li"), ("ZOE", "LI"), ("Z.", "Li")],
        is_in=[("c ", "x"), ("A b", "x"), ("C", "x")],
        is_author=[
            ("Zoë", "Li", "c "),
            ("Zoë", "Li", "b C"),
            ("ZOE", "LI", "a"),
            ("zoe", "li", "A b"),
        ],
        submitted=[("ZOE", "LI", "C")],
    )
    expected = {
        "publication": [publication("a", 2020)],
        "person": [("Zoë", "Li"), ("Z.", "Li")],
        "is_in": [("a", "x"), ("C", "x")],
        "is_author": [("Zoë", "Li", "a"), ("zoe", "li", "a")],
        "submitted": [("Zoë", "Li", "C")],
    }
    redirects = [
        ("publication", doi, None, None, "a", None, None)
        for doi in ("A b", "b C", "c ")
    ]
    for _ in range(2):
        merge_duplicate_nodes(store)
        assert_same_graph(store.graph(), expected)
        assert_same_rows(
            store.read(REDIRECTS),
            [*redirects, ("person", None, "ZOE", "LI", None, "Zoë", "Li")],
        )


def test_reconciliation_uses_latest_record_with_known_code(spark, tmp_path):
    dump = [
        RECORDS[6]
        | {"title": "Renamed", "categories": "stat.CO q.RD", "comments": "3 pages"},
        RECORDS[6] | {"categories": "zz.none"},
        RECORDS[9],
        record(
            "10.1/new", None, "stat.CO stat.CO", ["Lee/K.", "Lee/K."], "Kim Lee", None
        ),
    ]
    path = write_records(tmp_path / "dump.json", dump)
    assert_same_rows(
        reconcile_dump(make_graph(spark, **GRAPH), path, str(tmp_path / "findings")),
        [
            (
                "publication",
                "10.1/e",
                None,
                None,
                None,
                "outdated",
                ["title", "n_pages"],
            ),
            ("is_in", "10.1/e", "q.RD", None, None, "missing", []),
            ("is_in", "10.1/e", "algo.LG", None, None, "stale", []),
            ("publication", "10.1/new", None, None, None, "missing", []),
            ("is_in", "10.1/new", "stat.CO", None, None, "missing", []),
            ("is_author", "10.1/new", None, "K.", "Lee", "missing", []),
            ("submitted", "10.1/new", None, "K.", "Lee", "missing", []),
        ],
    )
