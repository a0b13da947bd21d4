"""Repair a graph with inconsistent tables, such as a copy taken while a load was running."""

from __future__ import annotations

from dataclasses import replace

from byline.operators.joins import skew_join
from byline.schemas import PERSON_KEY
from byline.sources.store import GraphStore
from byline.sources.workspace import materialize, temporary_workspace


def repair_graph(store: GraphStore) -> None:
    """Restore referential integrity and commit the result as a new version of the graph.

    A person row holds only a name, so missing persons are rebuilt from their edges. Missing authorships of
    submitters are restored too. Edges to a missing publication or category are dropped, as are persons
    left with no publication. Publications without a category are kept, since none can be inferred.
    """
    head = store.head()
    graph = store.graph(head)
    with temporary_workspace(store.spark):
        category_edges, author_edges, submitter_edges = (
            skew_join(edges, graph.publication, "doi", "left_semi")
            for edges in (graph.is_in, graph.is_author, graph.submitted)
        )
        is_author = materialize(author_edges.union(submitter_edges).distinct())
        repaired = replace(
            graph,
            person=is_author.select(PERSON_KEY).distinct(),
            is_in=skew_join(category_edges, graph.category, "code", "left_semi"),
            is_author=is_author,
            submitted=submitter_edges,
        )
        store.replace(head, repaired.tables(), head.progress)
