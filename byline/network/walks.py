"""Random walk scores: PageRank for authors, and personalized PageRank for publications related to an author."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from byline.graph import Person
from byline.network.authorships import Network
from byline.network.incidence import Incidence, offer, receive
from byline.operators.blocks import OWN, Arrays, Parcels, kept_rows
from byline.schemas import PERSON_KEY
from byline.sources.workspace import materialize, materialize_with_metrics

DAMPING = 0.85
PAGERANK_STEPS = 20
PERSONALIZED_PAGERANK_STEPS = 10
# Steps between materializations. Within one plan, Spark shuffles the network once and reuses it in every step.
STEPS_PER_PLAN = 5


def pagerank(
    network: Network, n_steps: int = PAGERANK_STEPS, damping: float = DAMPING
) -> DataFrame:
    """Compute PageRank for every author, with edges weighted by the number of shared papers.

    Each author sends an equal contribution to every co-author on every paper. An author receives the sum of
    all contributions on their papers minus their own, so author pairs are never generated.
    """
    n = max(network.n_persons, 1)
    incidence = Incidence(network)
    person_ids = network.persons.select("person")
    initial = incidence.at_persons(
        lambda persons, _: _emit_contributions(1 / n, damping, persons, {}), person_ids
    )
    contributions, metrics = materialize_with_metrics(initial, n_alone=F.sum("tally"))

    # Dangling nodes (authors without co-authors) all have the same score: the base score every author receives.
    base = 1 / n
    for step in range(1, n_steps + 1):
        base = (1 - damping + damping * base * (metrics["n_alone"] or 0)) / n
        contributions = incidence.at_persons(
            partial(_emit_contributions, base, damping), incidence.spread(contributions)
        )
        if step % STEPS_PER_PLAN == 0:
            contributions = materialize(contributions)
    scores = kept_rows(contributions, "person bigint, score double")
    return network.persons.join(scores, "person").select(*PERSON_KEY, "score")


def related_publications(
    network: Network,
    author: Person,
    n_steps: int = PERSONALIZED_PAGERANK_STEPS,
    damping: float = DAMPING,
) -> DataFrame:
    """Score publications by personalized PageRank on the person-paper graph, restarting at ``author``."""
    source = materialize(network.find(author))

    def propagate_to_papers(masses: DataFrame) -> DataFrame:
        return (
            network.to_papers(masses)
            .groupBy("paper")
            .agg(expr("sum(mass / n_papers) AS score"))
        )

    scores = propagate_to_papers(source.withColumn("mass", lit(1.0)))
    restart = source.withColumn("mass", lit(1 - damping))
    for step in range(2, n_steps + 1):
        received = network.to_persons(scores).selectExpr(
            "person", f"{damping!r}D * score / team_size AS mass"
        )
        scores = propagate_to_papers(
            received.union(restart).groupBy("person").agg(F.sum("mass").alias("mass"))
        )
        if step % STEPS_PER_PLAN == 0:
            scores = materialize(scores)
    author_papers = network.links.join(source, "person", "left_semi").select(
        "paper", "person"
    )
    return (
        scores.join(network.papers, "paper")
        .join(author_papers, "paper", "left")
        .selectExpr("doi", "score", "person IS NOT NULL AS is_own")
    )


def _emit_contributions(
    base: float, damping: float, persons: Arrays, received: Parcels
) -> Parcels:
    """Store each person's updated ``score`` and emit their outgoing PageRank contributions."""
    weight = persons["weight"]
    score = base + damping * (
        receive(persons, received, 1)[0] if received else np.zeros(len(weight))
    )
    contributions = (score / np.maximum(weight, 1))[np.newaxis]
    local_state = {
        "person": persons["person"],
        "score": score,
        "tally": np.sum(weight == 0),
    }
    return {
        OWN: local_state,
        **offer(persons, contributions, np.ones(contributions.shape, bool)),
    }
