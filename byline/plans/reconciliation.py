"""Reconcile the stored graph against a fresh dump. Loads never delete rows, so the two drift apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, expr, lit, max_by, struct

from byline.graph import Graph, union_graph_tables
from byline.operators.cleaning import clean
from byline.operators.joins import filter_by_keys, prefilter_by_key_hash
from byline.operators.taxonomy import with_known_codes
from byline.schemas import PERSON_KEY, PUBLICATION_PROPERTIES
from byline.sources.records import read_lines, parse_records
from byline.sources.workspace import (
    materialize,
    materialize_counted,
    save_table,
    temporary_workspace,
)


def reconcile_dump(graph: Graph, dump_path: str, output_path: str) -> DataFrame:
    """Compare the graph with each DOI's latest record in the dump and overwrite ``output_path`` with the findings.

    Only records with a code in the stored taxonomy count; DOIs without one are skipped. The ``finding`` is
    ``missing`` for data in the record but not in the graph, ``stale`` for an edge that is not in the record, and
    ``outdated`` for a publication whose ``fields`` differ. Returns the findings read back from ``output_path``.
    """
    spark = graph.category.sparkSession
    with temporary_workspace(spark):
        records = materialize(
            clean(parse_records(read_lines(spark, dump_path)), keep=["origin"]),
            "records",
        )
        valid_records = with_known_codes(records, graph.category).filter(
            "size(codes) > 0"
        )
        latest = max_by(
            struct(*PUBLICATION_PROPERTIES, "codes", "authors", "submitter"), "origin"
        )
        current, n_dois = materialize_counted(
            valid_records.groupBy("doi")
            .agg(latest.alias("last"))
            .select("doi", "last.*")
        )
        expected = {
            "is_in": current.selectExpr("doi", "explode(codes) AS code"),
            "is_author": current.selectExpr("doi", "inline(authors)"),
            "submitted": current.filter("submitter IS NOT NULL").select(
                "doi", "submitter.*"
            ),
        }
        findings = {
            kind: _diff_edges(
                edges, filter_by_keys(graph.tables()[kind], current, ["doi"], n_dois)
            )
            for kind, edges in expected.items()
        }
        stored = prefilter_by_key_hash(graph.publication, current, ["doi"], n_dois)
        findings["publication"] = _diff_publications(current, stored)
        return save_table(
            union_graph_tables(findings).select(
                "kind", "doi", "code", *PERSON_KEY, "finding", "fields"
            ),
            output_path,
        )


def _diff_edges(expected: DataFrame, stored: DataFrame) -> DataFrame:
    combined = expected.withColumn("is_stored", lit(False)).unionByName(
        stored.withColumn("is_stored", lit(True))
    )
    edge_flags = combined.groupBy(stored.columns).agg(
        expr("every(is_stored) AS stale"), expr("any(is_stored) AS present")
    )
    return edge_flags.filter("stale OR NOT present").selectExpr(
        *stored.columns,
        "if(stale, 'stale', 'missing') AS finding",
        "cast(array() AS array<string>) AS fields",
    )


def _diff_publications(current: DataFrame, stored: DataFrame) -> DataFrame:
    diff_exprs = (
        f"if(stored IS NULL OR {name} <=> stored.{name}, NULL, '{name}')"
        for name in PUBLICATION_PROPERTIES
    )
    return (
        current.join(
            stored.select("doi", struct(*PUBLICATION_PROPERTIES).alias("stored")),
            "doi",
            "left",
        )
        .withColumn("fields", array_compact(array(*map(expr, diff_exprs))))
        .filter("stored IS NULL OR size(fields) > 0")
        .selectExpr(
            "doi", "if(stored IS NULL, 'missing', 'outdated') AS finding", "fields"
        )
    )
