"""Entity resolution: merge nodes that represent the same publication or person under different spellings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc_nulls_last, expr, lit, min_by, struct

from byline.analytics.audits import find_doi_variants
from byline.functions.people import fold_name
from byline.graph import EDGE_KEYS, Graph
from byline.operators.components import connected_components
from byline.operators.joins import skew_join
from byline.operators.ranking import with_ascending_id
from byline.schemas import PERSON_KEY
from byline.sources.store import REDIRECTS, Changes, GraphStore
from byline.sources.workspace import run_in_parallel, materialize, temporary_workspace


def merge_duplicate_nodes(store: GraphStore) -> None:
    """Merge each group of duplicate nodes into one survivor, redirect their edges to it and commit the graph.

    The survivor keeps its own properties. Each removed key is mapped to its survivor's key in the store's
    redirects table. Dangling edge endpoints are left unchanged.
    """
    head = store.head()
    graph = store.graph(head)
    with temporary_workspace(store.spark):
        doi_redirects, person_redirects = run_in_parallel(
            store.spark,
            [
                partial(_build_doi_redirects, graph),
                partial(_build_person_redirects, graph),
            ],
        )
        tables = {
            "publication": skew_join(
                graph.publication, doi_redirects, "doi", "left_anti"
            ),
            "person": skew_join(
                graph.person, person_redirects, PERSON_KEY, "left_anti"
            ),
        }
        for edge_type in EDGE_KEYS:
            edges = _apply_redirects(graph.tables()[edge_type], doi_redirects, ["doi"])
            tables[edge_type] = (
                edges
                if edge_type == "is_in"
                else _apply_redirects(edges, person_redirects, PERSON_KEY)
            ).distinct()
        redirects = doi_redirects.withColumn("kind", lit("publication")).unionByName(
            person_redirects.withColumn("kind", lit("person")), allowMissingColumns=True
        )
        store.append(
            head, Changes({**tables, REDIRECTS: redirects}, whole=tables.keys())
        )


def _build_doi_redirects(graph: Graph) -> DataFrame:
    """Map publications that share a normalized DOI, directly or transitively, to one survivor.

    The survivor is the most recently updated publication, with ties broken by the lowest DOI.
    """
    variants = materialize(find_doi_variants(graph.publication))
    candidates = skew_join(graph.publication, variants, "doi", "left_semi").select(
        "doi", "update_date"
    )
    ranked = materialize(
        with_ascending_id(candidates, [desc_nulls_last("update_date"), "doi"], "node")
    )
    variant_nodes = variants.join(ranked, "doi").selectExpr("plain_doi", "node AS a")
    edges = skew_join(
        variant_nodes,
        variant_nodes.groupBy("plain_doi").agg(F.min("a").alias("b")),
        "plain_doi",
    )
    members = materialize(
        ranked.join(connected_components(materialize(edges.select("a", "b"))), "node")
    )
    survivors = members.groupBy("component").agg(
        min_by("doi", "node").alias("survivor_doi")
    )
    duplicates = skew_join(members, survivors, "component", where="doi != survivor_doi")
    return materialize(duplicates.select("doi", "survivor_doi"))


def _build_person_redirects(graph: Graph) -> DataFrame:
    """Map persons whose names differ only in case and accents to one survivor.

    The survivor is the person with the most publications, with ties broken by the name that sorts first.
    """
    normalized_name = struct(
        *(fold_name(column).alias(column) for column in PERSON_KEY)
    )
    publication_counts = graph.is_author.groupBy(PERSON_KEY).count()
    persons = materialize(
        graph.person.withColumn("folded", normalized_name).join(
            publication_counts, PERSON_KEY, "left"
        )
    )
    groups = (
        persons.groupBy("folded")
        .agg(
            expr("min(struct(-coalesce(count, 0), last_name, name)) AS best"),
            expr("count(*) AS n_members"),
        )
        .filter("n_members > 1")
    )
    duplicates = skew_join(
        persons,
        groups,
        "folded",
        where="name != best.name OR last_name != best.last_name",
    )
    return materialize(
        duplicates.selectExpr(
            *PERSON_KEY,
            *(f"best.{column} AS survivor_{column}" for column in PERSON_KEY),
        )
    )


def _apply_redirects(
    edges: DataFrame, redirects: DataFrame, key_cols: list[str]
) -> DataFrame:
    redirected_keys = {
        column: coalesce(f"survivor_{column}", column) for column in key_cols
    }
    return (
        skew_join(edges, redirects, key_cols, "left")
        .withColumns(redirected_keys)
        .select(edges.columns)
    )
