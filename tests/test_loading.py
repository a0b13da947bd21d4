"""Tests for the batch jobs that load files into the graph store, and for the six graph reports."""

import pytest

from byline import schemas
from byline.plans import loading, preparation, reporting
from byline.plans.drills import FailingGraphStore, PlannedOutage
from byline.sources.staging import read_staged, list_staged_chunks
from byline.sources.store import CHANGE_LOG, GraphStore
from byline.sources.taxonomy_files import read_pages
from tests import samples
from tests.comparing import assert_same_graph, assert_same_rows, collect_sorted
from tests.samples import GRAPH, TAXONOMY_HTML, RECORDS, write_file, write_records

EXTENDED_TAXONOMY_HTML = TAXONOMY_HTML + "<h4>zz.none <span>(Known now)</span></h4>"


@pytest.fixture
def store(spark, tmp_path):
    return GraphStore(spark, str(tmp_path / "graph"))


@pytest.fixture
def taxonomy(tmp_path):
    return samples.write_categories(tmp_path / "taxonomy.json")


def write_handoff(spark, base_dir):
    preparation.clean_file(
        spark, write_records(base_dir / "raw.json", RECORDS), str(base_dir / "handoff")
    )
    return base_dir / "handoff"


def test_failed_load_commits_nothing_and_can_be_retried(
    spark, store, taxonomy, tmp_path
):
    handoff = write_handoff(spark, tmp_path)
    archive = tmp_path / "archive"
    with pytest.raises(PlannedOutage):
        loading.load_handoff(
            FailingGraphStore(spark, store.path), str(handoff), taxonomy, str(archive)
        )
    assert list(tmp_path.glob("graph/publication/*/part-*")) and handoff.exists()
    assert_same_graph(store.graph(), {})

    loading.load_handoff(store, str(handoff), taxonomy, str(archive))
    assert_same_graph(store.graph(), GRAPH)
    assert not handoff.exists() and list(archive.glob("*/part-*"))


def test_rerun_is_idempotent_but_redelivery_links_early_arriving_records(
    spark, store, taxonomy, tmp_path
):
    handoff = str(write_handoff(spark, tmp_path))
    loading.load_handoff(store, handoff, taxonomy)
    loading.load_handoff(store, handoff, taxonomy)
    assert_same_graph(store.graph(), GRAPH)

    loading.load_handoff(store, str(write_handoff(spark, tmp_path)), taxonomy)
    added = {
        "person": ("G.", "Ghost"),
        "is_author": ("G.", "Ghost", "10.1/c"),
        "submitted": ("G.", "Ghost", "10.1/c"),
    }
    assert_same_graph(
        store.graph(),
        GRAPH | {table: [*GRAPH[table], row] for table, row in added.items()},
    )


def test_malformed_handoff_is_not_partially_loaded(store, taxonomy, tmp_path):
    # Synthetic handoff file with a truncated second line.
    handoff = write_file(
        tmp_path / "handoff.json",
        '{"doi": "a", "categories": ["stat.CO"]}\n{"doi": "b", "cat',
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        loading.load_handoff(store, handoff, taxonomy)
    assert store.head().version == 0


def test_same_dump_can_be_reloaded_after_reset(store, taxonomy, tmp_path):
    dump_path = write_records(tmp_path / "dump.json", RECORDS)
    loading.build_from_dump(store, dump_path, taxonomy)
    store.reset()
    loading.build_from_dump(store, dump_path, taxonomy)
    assert_same_graph(store.graph(), GRAPH)


@pytest.fixture
def staged(tmp_path):
    """Stage two chunks with their taxonomy pages. Only the second page lists ``zz.none``."""
    for chunk_no, (records, page) in enumerate(
        [(RECORDS[:7], TAXONOMY_HTML), (RECORDS[7:], EXTENDED_TAXONOMY_HTML)], start=9
    ):
        write_records(tmp_path / "staging" / f"chunk_{chunk_no}.json", records)
        write_file(tmp_path / "pages" / f"page_{chunk_no}.html", page)
    return str(tmp_path / "staging"), str(tmp_path / "pages")


def test_each_chunk_uses_point_in_time_taxonomy(store, staged):
    loading.ingest_staged(store, *staged)
    graph = store.graph()
    assert graph.publication.filter("doi = '10.1/b'").first().title == "Ignored"
    assert_same_rows(graph.person, GRAPH["person"])


def test_incremental_run_ingests_only_new_chunks_and_pages(store, tmp_path):
    paths = str(tmp_path / "staging"), str(tmp_path / "pages")
    write_file(tmp_path / "pages" / "page_0.html", TAXONOMY_HTML)
    # Merging the first chunk twice would link the record that arrived before its publication existed.
    for chunk_no, records in enumerate([RECORDS, RECORDS[6:7]]):
        write_records(tmp_path / "staging" / f"chunk_{chunk_no}.json", records)
        loading.ingest_staged(store, *paths)
    write_records(tmp_path / "staging" / "chunk_2.json" / "part-00000.txt", RECORDS)
    loading.ingest_staged(store, *paths)
    assert store.head().version == 2

    write_file(tmp_path / "pages" / "page_1.html", EXTENDED_TAXONOMY_HTML)
    loading.ingest_staged(store, *paths, archive=str(tmp_path / "archive"))
    assert_same_graph(
        store.graph(),
        GRAPH | {"category": [*GRAPH["category"], ("zz.none", "Known now")]},
    )
    assert [path.name for path in tmp_path.glob("staging/*")] == ["chunk_2.json"]


def test_new_taxonomy_is_merged_without_reloading_handoff(
    spark, store, taxonomy, tmp_path
):
    handoff = str(write_handoff(spark, tmp_path))
    loading.load_handoff(store, handoff, taxonomy)
    loading.load_handoff(
        store,
        handoff,
        write_file(tmp_path / "taxonomy.json", '[{"code": "zz.none", "name": "New"}]'),
    )
    assert_same_graph(
        store.graph(), GRAPH | {"category": [*GRAPH["category"], ("zz.none", "New")]}
    )


def test_cycle_retains_handoff_until_loaded_and_logs_changes_exactly_once(
    spark, store, tmp_path
):
    paths = (
        str(tmp_path / "staging"),
        write_file(tmp_path / "page.html", TAXONOMY_HTML),
        str(tmp_path / "handoffs"),
    )
    write_records(tmp_path / "staging" / "chunk_0.json", RECORDS[:7])
    with pytest.raises(PlannedOutage):
        loading.run_cycle(FailingGraphStore(spark, store.path), *paths)
    assert (
        not list(tmp_path.glob("staging/*.json"))
        and len(list(tmp_path.glob("handoffs/handoff_*"))) == 1
    )

    loading.run_cycle(store, *paths)
    write_records(tmp_path / "staging" / "chunk_0.json", RECORDS[7:])
    for _ in range(2):
        loading.run_cycle(store, *paths)
    assert_same_graph(store.graph(), GRAPH)
    assert not list(tmp_path.glob("staging/*.json")) and not list(
        tmp_path.glob("handoffs/handoff_*")
    )
    change_log_df = store.read(CHANGE_LOG)
    assert change_log_df.filter("action = 'inserted'").count() == sum(
        map(len, GRAPH.values())
    )
    assert collect_sorted(
        change_log_df.filter("action = 'updated'"), "run_no", "title"
    ) == [(2, "Iron  films II")]


def test_processed_chunk_left_in_staging_is_not_reprocessed(spark, store, tmp_path):
    paths = (
        str(tmp_path / "staging"),
        write_file(tmp_path / "page.html", TAXONOMY_HTML),
        str(tmp_path / "handoffs"),
    )
    write_records(tmp_path / "staging" / "chunk_0.json", RECORDS)
    preparation.clean_chunks(spark, list_staged_chunks(spark, paths[0]), paths[2])
    loading.load_pending_handoffs(store, *paths[1:])
    loading.run_cycle(store, *paths)
    assert_same_graph(store.graph(), GRAPH)


def test_backfill_restages_records_valid_under_later_taxonomy(spark, staged, tmp_path):
    raw_df = read_staged(spark, staged[0])
    pages_df = read_pages(spark, staged[1])
    backfill_dir = str(tmp_path / "again")
    backfilled_df = preparation.backfill_rejected(
        raw_df, pages_df, samples.make_df(spark, [], schemas.CATEGORY), backfill_dir
    )
    assert collect_sorted(backfilled_df.drop("turn")) == [(9, "10.1/c", 10, "zz.none")]
    assert collect_sorted(
        read_staged(spark, backfill_dir), "chunk_no", "title", "submitter"
    ) == [(11, "Early", "G Ghost")]


def test_all_six_reports_return_expected_rows(spark, tmp_path):
    reports = reporting.write_reports(
        samples.make_graph(spark, **GRAPH), str(tmp_path), "stat.CO", samples.AUTHOR, 3
    )
    surnames = ["DArc", "Lee", "Moor", "Ni", "van Dam"]
    assert {name: collect_sorted(report_df) for name, report_df in reports.items()} == {
        "top_authors": [
            (1, "P.", "Moor", 3),
            (2, "", "ABC Team", 1),
            (3, "S.", "DArc", 1),
        ],
        "avg_authors_in_category": [(10 / 3,)],
        "author_top_categories": [
            (1, "stat.CO", "Computation", 3),
            (2, "algo.LG", "Learning", 1),
            (3, "solid.el", "Electrons", 1),
        ],
        "coauthors": [
            (1, "Wang", 2),
            *((rank, surname, 1) for rank, surname in enumerate(surnames, start=2)),
        ],
        "author_publications": [(1, "Sampling", 4), (2, "Iron  films II", 3)],
        "category_pairs": [
            (1, "algo.LG", "stat.CO", "Learning", "Computation", 2),
            (2, "stat.CO", "algo.LG", "Computation", "Learning", 2),
            (3, "solid.el", "solid.mag", "Electrons", "Magnets", 1),
        ],
    }


def test_reports_on_an_empty_graph(store, tmp_path):
    reports = reporting.write_reports(
        store.graph(), str(tmp_path / "reports"), "stat.CO", samples.AUTHOR
    )
    assert collect_sorted(reporting.digest(reports, "stat.CO")) == [
        ("avg_authors_in_category", 1, "stat.CO", None, None)
    ]
