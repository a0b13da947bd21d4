"""Tests for splitting and scanning the dump. The malformed lines are synthetic."""

import json
from pathlib import Path

import pytest

from byline.plans import dump
from byline.sources.records import read_lines
from byline.sources.staging import COMPLETION_MARKER, read_staged, write_record_chunks
from tests.comparing import assert_same_rows, collect_sorted
from tests.samples import write_file

VALID_LINES = [
    json.dumps({"id": str(i % 7), "unused": {"n": i % 7}}) for i in range(10)
]
MALFORMED_LINES = ['{"id": "cut', "", "[1]"]


@pytest.fixture
def lines(spark, tmp_path):
    return read_lines(
        spark,
        write_file(
            tmp_path / "dump.json",
            "\n".join([*VALID_LINES[:2], *MALFORMED_LINES, *VALID_LINES[2:]]),
        ),
    )


def read_chunk_files(chunk_dir):
    return {
        path.name: path.read_text().splitlines() for path in chunk_dir.glob("*.json")
    }


def test_chunks_are_consecutive_and_overwrite_previous_run(spark, lines, tmp_path):
    chunk_dir = tmp_path / "chunks"
    dump.split_dump(lines, str(chunk_dir), n_chunks=4, chunk_size=4)
    assert read_chunk_files(chunk_dir) == {
        "chunk_0.json": VALID_LINES[:4],
        "chunk_1.json": VALID_LINES[4:8],
        "chunk_2.json": VALID_LINES[8:],
    }
    dump.split_dump(lines, str(chunk_dir), n_chunks=2, chunk_size=3)
    assert read_chunk_files(chunk_dir) == {
        "chunk_0.json": VALID_LINES[:3],
        "chunk_1.json": VALID_LINES[3:6],
    }
    quarantined_df = spark.read.parquet(f"{chunk_dir}/{dump.QUARANTINE_PATH}")
    assert_same_rows(
        quarantined_df.select("line_text"), [(line,) for line in MALFORMED_LINES]
    )


def test_large_chunks_are_written_as_directories_of_part_files(spark, lines, tmp_path):
    chunk_dir = tmp_path / "chunks"
    dump.split_dump(
        lines, str(chunk_dir), n_chunks=2, chunk_size=None, lines_per_file=2
    )
    assert [len(list(chunk.glob("part-*"))) for chunk in chunk_dir.glob("*.json")] == [
        3,
        3,
    ]
    staged_rows = read_staged(spark, str(chunk_dir)).orderBy("turn").collect()
    assert [(row.chunk_no, row.id) for row in staged_rows] == [
        (i // 5, str(i % 7)) for i in range(10)
    ]


@pytest.mark.parametrize("lines_per_file", [1000, 50])
def test_records_are_written_in_load_order(spark, tmp_path, lines_per_file):
    raw_df = spark.range(0, 600, 1, 4).selectExpr(
        "id * 7 % 600 AS seq", "array(10L, -1L, 9L)[int(id % 3)] AS chunk_no"
    )
    files = write_record_chunks(raw_df, str(tmp_path), lines_per_file)
    parts = [
        (chunk_no, part)
        for chunk_no, path in files
        for part in sorted(Path(path).glob("part-*")) or [Path(path)]
    ]
    contents = [(chunk_no, part.read_text().splitlines()) for chunk_no, part in parts]
    written_rows = [
        (chunk_no, json.loads(line)["seq"])
        for chunk_no, content in contents
        for line in content
    ]
    assert written_rows == sorted(raw_df.select("chunk_no", "seq").collect())
    assert max(len(content) for _, content in contents) <= 2 * lines_per_file
    mtimes = [
        next(Path(path).glob(COMPLETION_MARKER), Path(path)).stat().st_mtime
        for _, path in files
    ]
    assert len(files) == 3 and mtimes == sorted(set(mtimes))
    assert {str(path) for path in tmp_path.iterdir() if path.is_dir()} <= {
        file.path for file in files
    }


def test_line_order_is_preserved_across_files_and_splits(spark, tmp_path):
    json_lines = [json.dumps({"id": str(i)}) for i in range(1200)]
    for part in range(12):
        write_file(
            tmp_path / "dump" / f"part-{part}.json",
            "\n".join(json_lines[100 * part : 100 * part + 100]),
        )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "600")
    try:
        dump.split_dump_file(
            spark, str(tmp_path / "dump"), str(tmp_path / "chunks"), 2, 550
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert read_chunk_files(tmp_path / "chunks") == {
        "chunk_0.json": json_lines[:550],
        "chunk_1.json": json_lines[550:1100],
    }


def test_strict_split_fails_before_writing(lines, tmp_path):
    with pytest.raises(dump.MalformedDumpError, match="3 lines"):
        dump.split_dump(lines, str(tmp_path / "chunks"), strict=True)
    assert not (tmp_path / "chunks").exists()


def test_directory_with_unrelated_files_is_not_overwritten(lines, tmp_path):
    with pytest.raises(FileExistsError, match="dump.json"):
        dump.split_dump(lines, str(tmp_path))
    assert (tmp_path / "dump.json").exists()


@pytest.mark.parametrize("n_chunks, chunk_size", [(0, 5), (3, 0)])
def test_chunk_count_and_size_must_be_positive(lines, tmp_path, n_chunks, chunk_size):
    with pytest.raises(ValueError):
        dump.split_dump(lines, str(tmp_path / "chunks"), n_chunks, chunk_size)


def test_malformed_lines_are_quarantined_with_raw_text(spark, lines, tmp_path):
    scanned_df = dump.scan_dump(lines, str(tmp_path / "scanned"))
    assert scanned_df.filter("is_record").count() == len(VALID_LINES)
    quarantined_df = spark.read.parquet(str(tmp_path / "scanned" / "is_record=false"))
    assert collect_sorted(quarantined_df, "origin.line", "line_text") == list(
        enumerate(MALFORMED_LINES, start=2)
    )
