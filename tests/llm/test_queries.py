"""End-to-end tests for the named queries on the sample tables."""

import re
import zlib
from collections import Counter

import duckdb
import pytest

from byline.llm import queries, queries_sql
from byline.llm.tables import SCHEMAS, read_table
from byline.sources.tables import table_path
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def database(tables):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{table_path(tables, name)}'"
        )
    return connection


@pytest.fixture(scope="module")
def texts(database):
    return dict(database.sql("SELECT doc_id, text FROM documents").fetchall())


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.exact_top_k, queries_sql.EXACT_TOP_K),
        (queries.quality_rules, queries_sql.REPETITION_COUNTS),
    ],
    ids=["exact_top_k", "quality_rules"],
)
def test_query_matches_reference_sql(spark, tables, database, query, sql):
    expected = database.sql(sql)
    assert_same_rows(
        query(spark, tables).select(*expected.columns), expected.fetchall()
    )


@pytest.mark.parametrize(
    "query, label, n_folds, fold, accuracy",
    [
        (queries.toxicity_scores, "toxic", 4, 2, 0.92),
        (queries.quality_scores, "quality", 3, 1, 0.97),
    ],
)
def test_classifier_accuracy_on_held_out_labels(
    spark, tables, texts, query, label, n_folds, fold, accuracy
):
    rows = (
        query(spark, tables)
        .join(read_table(spark, tables, "labels"), "doc_id", "left")
        .collect()
    )
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % n_folds == fold)
        for row in rows
    )
    is_correct = [
        row.predicted == row[label]
        for row in rows
        if row.held_out and row[label] is not None
    ]
    assert sum(is_correct) >= accuracy * len(is_correct)


def test_line_dedup_drops_frequent_lines_and_keeps_most_rare_lines(
    spark, tables, texts
):
    doc_freq = Counter(
        line
        for text in set(texts.values())
        for line in set(text.split("\n"))
        if line.strip()
    )
    rows = queries.line_dedup(spark, tables).collect()
    retained = {line for row in rows for line in row.text.split("\n")}
    rare = {line for line, count in doc_freq.items() if count < 5}
    assert (
        len(rows) == len(texts)
        and retained & doc_freq.keys() <= rare
        and len(rare - retained) < 0.005 * len(rare)
    )


def test_shards_preserve_texts_and_are_balanced(spark, tables, texts):
    rows = queries.byte_shards(spark, tables).collect()
    assert {row.doc_id: row.text_crc32 for row in rows} == {
        doc_id: zlib.crc32(text.encode()) for doc_id, text in texts.items()
    }
    sizes = [
        sum(row["size"] for row in rows if row.shard == shard)
        for shard in range(queries.N_SHARDS)
    ]
    assert max(sizes) - min(sizes) <= 2 * max(row["size"] for row in rows)


def test_exact_duplicates_share_simhash_group(spark, tables, texts):
    rows = queries.simhash_groups(spark, tables).collect()
    assert all(
        re.fullmatch("[0-9a-f]{16}", row.fingerprint) and row.component_id <= row.doc_id
        for row in rows
    )
    assert len({(texts[row.doc_id], row.component_id) for row in rows}) == len(
        set(texts.values())
    )


def test_sentencepiece_encoding_round_trips_every_document(spark, tables, texts):
    assert queries.sentence_pieces(spark, tables).filter("round_trip").count() == len(
        texts
    )


def test_packing_pads_less_than_one_percent(spark, tables, texts):
    rows = queries.packed_pieces(spark, tables).collect()
    n_tokens = sum(row.length for row in rows)
    assert {row.doc_id for row in rows} == texts.keys() and n_tokens == sum(
        r.doc_tokens for r in rows if not r.start
    )
    assert n_tokens > 0.99 * 2048 * len({row.sequence_id for row in rows})
