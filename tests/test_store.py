"""Test atomic multi-table commits and the shared workspace for intermediate results."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, count, expr

from byline.sources import workspace
from byline.sources.store import Changes, GraphStore, Table, TableStore
from tests.comparing import assert_same_graph, assert_same_rows, collect_sorted
from tests.samples import GRAPH, make_df, make_graph, make_synthetic_graph
from tests.volume import scanned

ROW_SCHEMA = "key string, value int"


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(
        spark,
        str(tmp_path / "store"),
        {"keyed": Table(ROW_SCHEMA, key=["key"]), "log": Table(ROW_SCHEMA)},
    )


def append(store, rows, base=None):
    df = make_df(store.spark, rows, ROW_SCHEMA)
    store.append(base or store.head(), Changes({"keyed": df, "log": df}))


def test_append_upserts_by_key_and_compacts_small_folders(store, monkeypatch):
    monkeypatch.setattr("byline.sources.store.FAN_IN", 2)
    n_commits = 7
    for i in range(n_commits):
        append(store, [("shared", i), (f"own {i}", None)])
    unique_key_rows = [(f"own {i}", None) for i in range(n_commits)]
    assert_same_rows(store.read("keyed"), [("shared", n_commits - 1), *unique_key_rows])
    assert store.read("log").count() == 2 * n_commits
    assert len(store.head().folders["keyed"]) == 3


def test_append_bounds_write_amplification_and_never_rewrites_base(spark, store):
    store.replace(store.head(), {"log": make_df(spark, [("base", -1)], ROW_SCHEMA)})
    for i in range(64):
        store.append(
            store.head(), Changes({"log": make_df(spark, [("added", i)], ROW_SCHEMA)})
        )
    assert sorted(collect_sorted(store.read("log"), "value")) == [
        (i,) for i in range(-1, 64)
    ]
    write_counts = dict(
        spark.read.parquet(f"{store.path}/log/*").groupBy("value").count().collect()
    )
    assert (
        write_counts[-1] == 1
        and max(write_counts.values()) == 3
        and len(store.head().folders["log"]) == 2
    )


def test_reads_use_snapshot_isolation(store):
    append(store, [("a", 1)])
    snapshot_df = store.read("keyed")
    append(store, [("a", 2)])
    store.compact()
    assert (collect_sorted(snapshot_df), collect_sorted(store.read("keyed"))) == (
        [("a", 1)],
        [("a", 2)],
    )
    assert len(store.unused_folders()) == 4


def test_store_can_be_moved(spark, store, tmp_path):
    append(store, [("a", 1)])
    moved_store = TableStore(
        spark, str((tmp_path / "store").rename(tmp_path / "moved")), store.tables
    )
    assert (
        collect_sorted(moved_store.read("keyed")) == [("a", 1)]
        and not moved_store.unused_folders()
    )


def test_conflicting_commit_fails(store):
    base = store.head()
    append(store, [("a", 1)], base)
    with pytest.raises(FileExistsError):
        append(store, [("a", 2)], base)
    assert collect_sorted(store.read("log")) == [("a", 1)]


def test_commit_is_atomic_across_tables(store):
    valid_df = make_df(store.spark, [("a", 1)], ROW_SCHEMA)
    failing_df = valid_df.selectExpr("key", "int(raise_error('disk full')) AS value")
    with pytest.raises(Exception, match="disk full"):
        store.append(
            store.head(), Changes({"keyed": valid_df, "log": failing_df}, {"input": 1})
        )
    assert store.read("keyed").isEmpty() and not store.head().progress


def test_reset_preserves_schemas(spark, tmp_path):
    store = GraphStore(spark, str(tmp_path))
    graph = make_graph(spark, **GRAPH)
    store.replace(store.head(), graph.tables())
    for _ in range(2):
        store.reset()
        assert_same_graph(store.graph(), {})
        assert all(
            store.read(table_name).dtypes == df.dtypes
            for table_name, df in graph.tables().items()
        )


def get_elements_added_since(store, base):
    after, before = store.diverging(base)
    return after.without(before).elements()


def test_version_diff_does_not_scan_shared_persons_and_edges(spark, tmp_path):
    store = GraphStore(spark, str(tmp_path / "graph"))
    n_papers = 2000
    store.replace(store.head(), make_synthetic_graph(spark, n_papers).tables())
    base = store.head()
    store.append(base, Changes(make_graph(spark, **GRAPH).tables()))
    assert (
        scanned(spark, tmp_path, lambda: get_elements_added_since(store, base))
        < 1.1 * n_papers
    )


def test_incremental_diff_matches_full_snapshot_diff(spark, tmp_path, monkeypatch):
    def make_paper_tables(doi, title, *surnames):
        edges = [("A.", surname, doi) for surname in surnames]
        rows = {
            "person": [edge[:2] for edge in edges],
            "is_author": edges,
            "submitted": edges,
        }
        return make_graph(
            spark,
            category=[("a", title)],
            publication=[{"doi": doi, "title": title}],
            **rows,
        ).tables()

    monkeypatch.setattr("byline.sources.store.FAN_IN", 2)
    # Simulate corrupt data with duplicate rows and null keys.
    store = GraphStore(spark, str(tmp_path))
    valid_tables = make_paper_tables("x", "Old", "Ni")
    corrupt_tables = make_paper_tables(None, "Lost", None, "Li")
    store.replace(
        store.head(),
        {
            name: df.union(df).union(corrupt_tables[name])
            for name, df in valid_tables.items()
        },
    )
    # The first append overwrites a publication; the second compacts the folders written by the first.
    for updates in (
        make_paper_tables("x", "New", "Moor"),
        make_paper_tables("y", "Other", "Wang"),
    ):
        base = store.head()
        store.append(base, Changes(updates))
        assert collect_sorted(get_elements_added_since(store, base)) == collect_sorted(
            store.graph().without(store.graph(base)).elements()
        )
    store.reset()
    assert get_elements_added_since(store, base).isEmpty()


def test_temporary_workspace_removes_only_its_own_tables(spark):
    outer_df = workspace.materialize(spark.range(3))
    with workspace.temporary_workspace(spark):
        (inner_df,) = workspace.run_in_parallel(
            spark, [lambda: workspace.materialize(spark.range(3))]
        )
        file = Path(urlparse(inner_df.inputFiles()[0]).path)
        assert (
            file.is_relative_to(urlparse(workspace.shared_folder(spark)).path)
            and file.exists()
        )
    assert not file.exists() and outer_df.count() == 3


def test_iteration_state_stores_one_copy_of_each_row(spark):
    iteration_state = workspace.IterationState(spark)
    active_df = spark.range(4).selectExpr("id", "0 AS n_passes")
    for _ in range(3):
        updated_df = active_df.withColumn("n_passes", col("n_passes") + 1)
        active_df, metrics = iteration_state.store(
            updated_df, expr("n_passes <= id"), n_rows=count("*")
        )
    assert (collect_sorted(active_df), metrics) == ([(3, 3)], {"n_rows": 2})
    assert collect_sorted(iteration_state.result(active_df)) == [
        (0, 1),
        (1, 2),
        (2, 3),
        (3, 3),
    ]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    # Stub the Spark sessions to simulate running on a cluster.
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert workspace.shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
