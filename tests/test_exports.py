"""Tests for documents and exports. The edge-case keys are synthetic."""

import csv

from byline.analytics.audits import check_integrity
from byline.plans import documents, exports, repair
from byline.sources.store import GraphStore
from tests.comparing import assert_same_rows, get_executed_plan, collect_sorted
from tests.samples import GRAPH, make_graph

EDGE_CASE_STRINGS = [
    "",
    " padded ",
    'say "hi"',
    '""',
    "a,b",
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "#1",
    "é格",
    "null",
]


def test_bulk_export_preserves_keys_and_quarantines_dangling_edges(spark, tmp_path):
    authorships = [
        (key, key, doi)
        for key, doi in zip(EDGE_CASE_STRINGS, reversed(EDGE_CASE_STRINGS))
    ]
    graph = make_graph(
        spark,
        category=[(key, key) for key in EDGE_CASE_STRINGS],
        publication=[(key, None, key, None, 1, None) for key in EDGE_CASE_STRINGS],
        person=[(key, key) for key in EDGE_CASE_STRINGS],
        is_in=[*((key, key) for key in EDGE_CASE_STRINGS), ("", "no node")],
        is_author=[*authorships, ("no", "node", "")],
        submitted=authorships[:2],
    )
    exports.export_bulk_files(graph, str(tmp_path))
    edges = exports.read_bulk_edges(spark, str(tmp_path)).collect()

    expected = [("IS_IN", key, key, None, None) for key in EDGE_CASE_STRINGS]
    expected += [
        ("IS_AUTHOR", doi, None, name, last_name)
        for name, last_name, doi in authorships
    ]
    expected += [
        ("SUBMITTED", doi, None, name, last_name)
        for name, last_name, doi in authorships[:2]
    ]
    assert_same_rows([edge[:5] for edge in edges], expected)

    id_pairs = set()
    for edge in edges:
        paper = ("doi", edge.doi)
        category = ("code", edge.code)
        person = ("person", edge.name, edge.last_name)
        id_pairs |= set(
            zip(
                (paper, category) if edge.edge_type == "IS_IN" else (person, paper),
                edge[5:],
            )
        )
    assert (
        len(id_pairs)
        == len({node for node, _ in id_pairs})
        == len({node_id for _, node_id in id_pairs})
        == 3 * len(EDGE_CASE_STRINGS)
    )

    parts = tmp_path.glob("set_aside/is_author/part-*")
    assert [
        row["last_name"]
        for part in parts
        for row in csv.DictReader(part.read_text().splitlines())
    ] == ["node"]


def test_category_export_and_repair_leave_no_dangling_edges(spark, tmp_path):
    dangling = {
        "is_in": [("10.1/b", "no node"), ("no node", "algo.LG")],
        "is_author": [("no", "node", "10.1/b")],
    }
    graph = make_graph(
        spark,
        **GRAPH | {table: GRAPH[table] + rows for table, rows in dangling.items()}
    )
    target = GraphStore(spark, str(tmp_path / "part"))
    exports.export_category(graph, "algo.LG", target)
    assert collect_sorted(target.graph().publication, "doi") == [
        ("10.1/b",),
        ("10.1/c",),
        ("10.1/e",),
    ]

    def get_failed_checks(input_graph):
        return collect_sorted(
            check_integrity(input_graph, str(tmp_path / "failures")).filter(
                "n_failed > 0"
            ),
            "check_name",
        )

    assert get_failed_checks(graph) == [
        ("is_author_person",),
        ("is_in_category",),
        ("is_in_publication",),
    ]
    assert get_failed_checks(target.graph()) == []

    target.replace(target.head(), graph.tables())
    repair.repair_graph(target)
    assert get_failed_checks(target.graph()) == []


def test_document_lookup_uses_partition_pruning(spark, tmp_path):
    graph = make_graph(
        spark,
        **GRAPH
        | {"is_in": [*GRAPH["is_in"], ("10.1/d", "no node"), ("no node", "stat.CO")]}
    )
    documents.write_documents(graph, str(tmp_path))
    result_df = documents.lookup_documents(
        spark, str(tmp_path), ["10.1/d", "10.1/e", "no node"]
    )
    assert_same_rows(
        result_df.select("doi", "categories", "authors", "submitters"),
        [
            (
                "10.1/d",
                [("no node", None), GRAPH["category"][0]],
                [("P.", "Moor"), ("R.", "Moor")],
                [("P.", "Moor")],
            ),
            ("10.1/e", [("algo.LG", "Learning"), ("stat.CO", "Computation")], [], []),
        ],
    )
    assert "PartitionFilters: [shard" in get_executed_plan(result_df)
