"""Test the set-based merge against a sequential, record-by-record reference implementation."""

import random
from datetime import date

import pytest

from byline import schemas
from byline.operators.merge import Merge
from byline.plans.loading import build_graph_changes, build_merge
from byline.sources.store import Changes, GraphStore
from byline.sources.workspace import materialize
from tests.comparing import assert_same_graph, assert_same_rows
from tests.samples import make_df, make_graph, make_synthetic_graph
from tests.volume import scanned

RECORD_SCHEMA = (
    "turn bigint, doi string, report_number string, title string, update_date date, n_pages int, n_figures int, "
    f"categories array<string>, authors array<struct<{schemas.PERSON}>>, submitter struct<{schemas.PERSON}>"
)
STORED_ROWS = {
    "category": [("old", "Old"), ("both", "Stored name")],
    "publication": [
        ("d0", "R-1", "Stored", date(2020, 1, 2), 9, 1),
        ("untouched", None, None, None, None, None),
    ],
    "person": [("", "S0"), ("A", "S1")],
    "is_in": [("d0", "old"), ("no node", "no code")],
    "is_author": [("", "S0", "d0"), ("A", "S2", "d1")],
    "submitted": [("A", "S1", "d0")],
}
TAXONOMY_ENTRIES = [
    (3, "both", "Last name"),
    (1, "both", "First name"),
    (2, "new", "New"),
]


def generate_random_records(seed, n_records=80):
    """Generate records with frequent nulls and duplicates, using few DOIs and people so most keys collide."""
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.15 else value

    def random_person():
        return maybe_null(
            (
                maybe_null(rng.choice(["", "A", "a"])),
                maybe_null(f"S{rng.randrange(12)}"),
            )
        )

    records = []
    for seq_no in range(0, 3 * n_records, 3):
        doi = rng.choice([" ", "D0", *(f"d{i}" for i in range(20))])
        properties = [
            maybe_null(value)
            for value in ("R", f"T{seq_no % 4}", date(2020, 1, rng.randint(1, 3)), 5, 0)
        ]
        codes = rng.choices(
            ["old", "both", "new", "unknown", "NEW", "", None], k=rng.randrange(3)
        )
        authors = [random_person() for _ in range(rng.randrange(4))]
        records.append(
            (
                seq_no,
                doi,
                *properties,
                maybe_null(codes),
                maybe_null(authors),
                rng.choice([*authors[:1], random_person()]),
            )
        )
    return records


def load_sequentially(records):
    """Apply records one at a time and return the final graph, per-record outcomes and version history."""
    category_names = dict(STORED_ROWS["category"]) | {
        code: name for _, code, name in sorted(TAXONOMY_ENTRIES)
    }
    publications = {doi: properties for doi, *properties in STORED_ROWS["publication"]}
    graph = {
        table_name: set(STORED_ROWS[table_name])
        for table_name in ("person", "is_in", "is_author", "submitted")
    }
    initial_outcomes, versions = [], []
    for seq_no, doi, *properties, codes, authors, submitter in records:
        known_codes = category_names.keys() & (codes or [])
        if known_codes:
            versions.append(
                (doi, seq_no, properties, publications.get(doi, [None] * 5))
            )
            publications[doi] = properties
            graph["is_in"] |= {(doi, code) for code in known_codes}
        if doi in publications:
            valid_authors = {
                author for author in authors or [] if author and None not in author
            }
            graph["person"] |= valid_authors
            graph["is_author"] |= {(*author, doi) for author in valid_authors}
            if submitter in graph["person"]:
                graph["submitted"].add((*submitter, doi))
        initial_outcomes.append(
            (
                seq_no,
                doi,
                len(known_codes),
                (
                    "admitted"
                    if known_codes
                    else "attached" if doi in publications else None
                ),
            )
        )
    outcomes = [
        (*row[:3], row[3] or ("too_early" if row[1] in publications else "rejected"))
        for row in initial_outcomes
    ]
    nodes = {
        "category": list(category_names.items()),
        "publication": [(doi, *rest) for doi, rest in publications.items()],
    }
    return graph | nodes, outcomes, versions


def make_merge(graph, records):
    spark = graph.category.sparkSession
    return Merge(
        graph,
        make_df(spark, reversed(records), RECORD_SCHEMA),
        make_df(spark, TAXONOMY_ENTRIES, schemas.TAXONOMY_ENTRY),
    )


def load_in_batches(spark, path, batches):
    store = GraphStore(spark, str(path))
    store.replace(store.head(), make_graph(spark, **STORED_ROWS).tables())
    for batch in batches:
        store.append(store.head(), Changes(make_merge(store.graph(), batch).changes()))
    return store.graph()


@pytest.mark.parametrize("seed, cuts", [(1, []), (2, [0]), (3, [25, 50])])
def test_merge_is_independent_of_batch_boundaries(spark, tmp_path, seed, cuts):
    records = generate_random_records(seed)
    batches = [records[start:end] for start, end in zip([0, *cuts], [*cuts, None])]
    assert_same_graph(
        load_in_batches(spark, tmp_path, batches), load_sequentially(records)[0]
    )


def test_merge_matches_reference_without_broadcast_joins(spark, tmp_path, as_if_large):
    records = generate_random_records(4)
    assert_same_graph(
        load_in_batches(spark, tmp_path, [records]), load_sequentially(records)[0]
    )


def load_all_tables(store, batch):
    records_df = materialize(make_df(store.spark, reversed(batch), RECORD_SCHEMA))
    head = store.head()
    merge = build_merge(
        store,
        head,
        records_df,
        len(batch),
        make_df(store.spark, TAXONOMY_ENTRIES, schemas.TAXONOMY_ENTRY),
    )
    store.append(head, build_graph_changes(merge, {}))
    return store.graph()


@pytest.mark.parametrize("seed, broadcast_keys", [(7, 1000), (8, 0)])
def test_single_pass_load_matches_reference(
    spark, tmp_path, monkeypatch, seed, broadcast_keys
):
    monkeypatch.setattr("byline.operators.joins.BROADCAST_KEYS", broadcast_keys)
    store = GraphStore(spark, str(tmp_path))
    records = generate_random_records(seed)
    store.replace(store.head(), make_graph(spark, **STORED_ROWS).tables())
    for batch in (records[:40], [], records[40:]):
        load_all_tables(store, batch)
    assert_same_graph(store.graph(), load_sequentially(records)[0])


def test_load_scans_each_table_once_without_per_author_reads(spark, tmp_path):
    store = GraphStore(spark, str(tmp_path / "graph"))
    n_papers = 2000
    store.replace(store.head(), make_synthetic_graph(spark, n_papers).tables())
    authors = [("A", str(i)) for i in range(500)]
    batch = [
        {
            "turn": seq_no,
            "doi": f"10.9/{seq_no}",
            "categories": [code],
            "authors": authors,
            "submitter": authors[0],
        }
        for seq_no, code in enumerate(["new", "unknown"])
    ]
    # Five of the tables have one row per paper.
    assert (
        scanned(spark, tmp_path, lambda: load_all_tables(store, batch).category)
        < 5.1 * n_papers
    )


def test_record_outcomes_match_sequential_load(spark):
    records = generate_random_records(5)
    expected = load_sequentially(records)[1]
    assert {outcome for *_, outcome in expected} == {
        "admitted",
        "attached",
        "too_early",
        "rejected",
    }
    assert_same_rows(
        make_merge(make_graph(spark, **STORED_ROWS), records).outcomes(), expected
    )


def test_history_compares_each_version_with_previous(spark, as_if_large):
    records = generate_random_records(6)
    versions = load_sequentially(records)[2]
    expected = []
    for doi, seq_no, new, old in versions:
        seq_nos = [version[1] for version in versions if version[0] == doi] + [None]
        version_no = seq_nos.index(seq_no) + 1
        date_regressed = bool(new[2] and old[2] and new[2] < old[2])
        n_nulled = sum(
            new_value is None and old_value is not None
            for new_value, old_value in zip(new, old)
        )
        expected.append(
            (doi, version_no, seq_no, seq_nos[version_no], date_regressed, n_nulled)
        )
    history_df = make_merge(make_graph(spark, **STORED_ROWS), records).history()
    assert_same_rows(history_df.drop(*schemas.PUBLICATION_PROPERTIES), expected)
