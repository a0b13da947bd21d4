"""Synthetic test data: a taxonomy page, ten records and the expected graph after loading them."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from byline.graph import Graph, Person
from byline.sources.store import GRAPH_TABLES

TAXONOMY_HTML = """
<h4>Category Name</h4>
<h3>zz.none <span>(Wrong level)</span></h3>
<h4>stat.CO <span>(Computation)</span></h4>
<H4 class="x">algo.LG <span>(Learning)</span></H4>
<h4>
  stat.ML <span class="n">(Learning)</span>
</h4>
<h4><a href="#s">solid.mag</a> <span>(Magnets)</span></h4>
<h4>solid.el <span>[Electrons]</span></h4>
<h4>q.RD <span>(R&amp;D (applied))</span></h4>
"""
CATEGORIES = [
    ("stat.CO", "Computation"),
    ("algo.LG", "Learning"),
    ("stat.ML", "Learning"),
    ("solid.mag", "Magnets"),
    ("solid.el", "Electrons"),
    ("q.RD", "R&D (applied)"),
]
AUTHOR = Person("P.", "Moor")


def record(
    doi, title, categories, authors, submitter, update_date, **extra_fields
) -> dict:
    authors_parsed = [[*author.split("/"), ""] for author in authors]
    fields = {
        "doi": doi,
        "title": title,
        "categories": categories,
        "authors_parsed": authors_parsed,
    }
    return {
        **fields,
        "submitter": submitter,
        "update_date": update_date,
        **extra_fields,
    }


RECORDS = [
    record(
        "10.1/a",
        "  Iron\n  films ",
        "solid.mag solid.el",
        ["Moor/P.", "D'Arc/S.", "Ni/N."],
        "Sam D'Arc",
        "2020-01-05",
        **{"comments": "12 pages, 3 figures", "report-no": "IS-J\\'7"},
    ),
    record(
        "10.1/b",
        "Sampling",
        "stat.CO algo.LG stat.ML",
        ["Wang/A.", "Wang/B.", "Moor/P."],
        "Bo Wang",
        "2021-03-01",
        comments="10+5 pages, 1 figure",
    ),
    record(None, "Null key", "stat.CO", ["Gone/X."], "X Gone", "2021-03-02"),
    record("", "Empty key", "stat.CO", ["Gone/X."], "X Gone", "2021-03-02"),
    # Unknown category code, and no publication exists for this DOI until a later record.
    record("10.1/c", "Early", "zz.none", ["Ghost/G."], "G Ghost", "2021-03-03"),
    record(
        "10.1/d",
        "Sampling",
        "stat.CO  stat.CO zz.none",
        ["Moor/P.", "Moor/P./Jr", "Moor/R."],
        "Pat Moor",
        "2021-03-04",
        comments="7pages, 2\n figures",
    ),
    record("10.1/e", "No authors", "stat.CO algo.LG", [], "Nobody", "2021-03-05"),
    # Last write wins despite the older update_date, and nulls overwrite existing values.
    record(
        "10.1/a",
        "Iron ' films II",
        "stat.CO",
        ["Ni/N.", "van Dam/J."],
        "Jan van Dam",
        "2019-01-01",
    ),
    # Unknown category code, but a publication already exists for this DOI.
    record(
        "10.1/b",
        "Ignored",
        "zz.none",
        ["Lee/K."],
        "Kim Lee",
        "2022-01-01",
        comments="99 pages",
    ),
    record("10.1/c", "Late", "algo.LG", ["ABC Team/"], "ABC Team", "n/a"),
]

_AUTHORS_BY_DOI = {
    "10.1/a": [("P.", "Moor"), ("S.", "DArc"), ("N.", "Ni"), ("J.", "van Dam")],
    "10.1/b": [("A.", "Wang"), ("B.", "Wang"), ("P.", "Moor"), ("K.", "Lee")],
    "10.1/c": [("", "ABC Team")],
    "10.1/d": [("P.", "Moor"), ("R.", "Moor")],
}
_CATEGORY_CODES_BY_DOI = {
    "10.1/a": ["solid.el", "solid.mag", "stat.CO"],
    "10.1/b": ["algo.LG", "stat.CO", "stat.ML"],
    "10.1/c": ["algo.LG"],
    "10.1/d": ["stat.CO"],
    "10.1/e": ["algo.LG", "stat.CO"],
}
GRAPH = {
    "category": CATEGORIES,
    "publication": [
        ("10.1/a", None, "Iron  films II", date(2019, 1, 1), None, None),
        ("10.1/b", None, "Sampling", date(2021, 3, 1), 5, None),
        ("10.1/c", None, "Late", None, None, None),
        ("10.1/d", None, "Sampling", date(2021, 3, 4), 7, 2),
        ("10.1/e", None, "No authors", date(2021, 3, 5), None, None),
    ],
    "person": sorted(
        {person for authors in _AUTHORS_BY_DOI.values() for person in authors}
    ),
    "is_in": [
        (doi, code) for doi, codes in _CATEGORY_CODES_BY_DOI.items() for code in codes
    ],
    "is_author": [
        (*person, doi) for doi, authors in _AUTHORS_BY_DOI.items() for person in authors
    ],
    "submitted": [
        ("A.", "Wang", "10.1/b"),
        ("K.", "Lee", "10.1/b"),
        ("P.", "Moor", "10.1/d"),
    ],
}


def make_arrow_table(rows, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    spark_schema = StructType.fromDDL(schema)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema))


def make_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Build a DataFrame via Arrow, so downstream jobs don't need a Python worker to read it."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_graph(spark: SparkSession, **rows) -> Graph:
    """Build a graph from rows keyed by table name. Omitted tables are empty."""
    return Graph(
        **{
            name: make_df(spark, rows.get(name, []), table.schema)
            for name, table in GRAPH_TABLES.items()
        }
    )


def make_synthetic_graph(spark: SparkSession, n_papers: int) -> Graph:
    """Build a graph of papers in one category, each with a distinct author who is also its submitter."""
    papers_df = spark.range(n_papers, numPartitions=1).selectExpr(
        "concat('10.9/', id) AS doi",
        "'stat.CO' AS code",
        "'' AS name",
        "string(id) AS last_name",
    )
    base_graph = make_graph(spark, category=CATEGORIES)
    papers_df = papers_df.unionByName(base_graph.publication, allowMissingColumns=True)
    tables = {
        name: papers_df.select(table.columns)
        for name, table in base_graph.tables().items()
    }
    return Graph(**tables | {"category": base_graph.category})


def make_overlapping_authorships(
    spark: SparkSession, team_size: int, n_papers: int
) -> DataFrame:
    """Build authorships for two teams that share half their members and write ``n_papers`` each."""
    pairs_df = spark.range(team_size * 3 // 2).selectExpr(
        "id", f"explode(sequence(0, {2 * n_papers - 1})) AS paper"
    )
    return pairs_df.where(
        f"if(paper < {n_papers}, id < {team_size}, id >= {team_size // 2})"
    ).selectExpr("'' AS name", "lpad(id, 5, '0') AS last_name", "string(paper) AS doi")


def write_file(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")
    return str(path)


def write_records(path: Path, records) -> str:
    return write_file(path, "".join(json.dumps(fields) + "\n" for fields in records))


def write_categories(path: Path) -> str:
    return write_file(
        path,
        json.dumps(
            [{"code": code, "name": name} for code, name in CATEGORIES], indent=1
        ),
    )
