"""Pairwise author queries: co-author edges, top co-authors, collaborator suggestions and similarity."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from byline.analytics.authors import team_sizes
from byline.analytics.reports import LIMIT
from byline.functions.people import matches_person
from byline.graph import Person
from byline.network.authorships import Network, both_ways
from byline.operators.joins import skew_join, tiled_join
from byline.operators.ranking import top_n, top_n_per_group, with_position_in_group
from byline.schemas import PERSON_KEY
from byline.sources.workspace import materialize

N_SUGGESTIONS = 20
MIN_AUTHOR_JACCARD = Fraction(4, 5)
SIMILAR_AUTHOR_MIN_PAPERS = 3


def coauthor_edges(authorships: DataFrame) -> DataFrame:
    """Build the weighted edge list of the co-author network, for tools that need one.

    The output is quadratic in team size, so each team is split into tiles that are distributed across
    the cluster. The other algorithms in this package do not need this table.
    """
    with_team_size = skew_join(
        authorships, team_sizes(authorships).filter("team_size > 1"), "doi"
    )
    left = with_team_size.selectExpr(
        "doi", "team_size", "name AS name1", "last_name AS last_name1"
    )
    right = authorships.selectExpr("doi", "name AS name2", "last_name AS last_name2")
    return (
        tiled_join(materialize(left), right, "doi")
        .filter(
            "last_name1 < last_name2 OR (last_name1 = last_name2 AND name1 < name2)"
        )
        .groupBy("name1", "last_name1", "name2", "last_name2")
        .agg(
            expr("count(*) AS n_publications"),
            expr("sum(1 / (team_size - 1)) AS strength"),
        )
    )


def top_coauthors(network: Network, limit: int = LIMIT) -> DataFrame:
    """Return each author's exact top co-authors by shared publications, with their total co-author count.

    Ties are broken by ascending name. Among authors with identical paper sets (``twins``), or who share only
    their ``home`` paper with an author, only the first ``limit + 1`` names can therefore qualify. The extra
    one allows for the author's self-pair.
    """

    def select_top_pairs(pairs: DataFrame, n: int) -> DataFrame:
        return top_n_per_group(
            pairs.drop("place"), ["person"], [desc("n_publications"), "other"], n
        )

    members, homes = network.members, network.homes
    coauthors = members.selectExpr(
        "paper", "person AS other", "home AS other_home", "weight AS other_weight"
    )
    endpoints = (
        "struct(person, weight), struct(other AS person, other_weight AS weight)"
    )
    non_home_pairs = both_ways(
        materialize(
            tiled_join(members.filter("paper != home"), coauthors, "paper")
            .filter("other_home = paper OR person < other")
            .groupBy(
                expr(f"least({endpoints}) AS lower"),
                expr(f"greatest({endpoints}) AS upper"),
            )
            .agg(
                expr("count(*) + max(int(home = other_home)) AS n"),
                expr("any(home != other_home) AS is_tie"),
            )
            .select("lower.*", "upper.*", "n", "is_tie")
            .toDF(
                "person", "weight", "other", "other_weight", "n_publications", "is_tie"
            )
        )
    )
    pair_counts = non_home_pairs.select("person", "other", "n_publications").union(
        homes.select("person", "person", "n_papers")
    )
    top_home_members = top_n_per_group(
        network.twins, ["home"], ["person"], limit + 1
    ).selectExpr("home", "person AS other")
    candidates = (
        network.with_first_twins(
            select_top_pairs(pair_counts, limit + 1).drop("place"), limit + 1
        )
        .union(
            skew_join(homes, top_home_members, "home").selectExpr(
                "person", "other", "1L"
            )
        )
        .groupBy("person", "other")
        .agg(F.max("n_publications").alias("n_publications"))
    )

    same_home_counts = skew_join(homes, network.home_sizes, "home").selectExpr(
        "person", "home_size - 1 AS n"
    )
    cross_home_counts = non_home_pairs.filter("is_tie").select("person", "other_weight")
    degrees = (
        same_home_counts.union(cross_home_counts)
        .groupBy("person")
        .agg(F.sum("n").alias("n_coauthors"))
    )
    expanded = network.for_all_twins(
        select_top_pairs(candidates, limit + 1).join(degrees, "person")
    ).filter("person != other")
    named = network.with_names(
        select_top_pairs(expanded, limit),
        "other",
        "coauthor_name",
        "coauthor_last_name",
    )
    return named.select(
        *PERSON_KEY,
        "place",
        "coauthor_name",
        "coauthor_last_name",
        "n_publications",
        "n_coauthors",
    )


def suggest_collaborators(
    authorships: DataFrame, author: Person, limit: int = N_SUGGESTIONS
) -> DataFrame:
    """Return the people with the most mutual co-authors with ``author``, excluding existing co-authors.

    For each candidate, the paper with the most mutual co-authors only needs a count. Mutual co-authors on
    their other papers are enumerated and deduplicated, but only for candidates who could reach the top ``limit``.
    """
    links = authorships.selectExpr("struct(last_name, name) AS person", "doi")
    author_papers = authorships.filter(matches_person(author)).select("doi")
    coauthors = materialize(
        links.join(author_papers, "doi", "left_semi").select("person").distinct()
    )
    mutual_links = skew_join(links, coauthors, "person", "left_semi").withColumnRenamed(
        "person", "mutual"
    )
    other_links = skew_join(links, coauthors, "person", "left_anti")
    candidate_links = materialize(
        skew_join(
            other_links,
            mutual_links.groupBy("doi").agg(count("*").alias("n_mutual")),
            "doi",
        )
    )

    bounds = materialize(
        candidate_links.groupBy("person").agg(
            expr("max(struct(n_mutual, doi)) AS best"), expr("sum(n_mutual) AS at_most")
        )
    )
    top_lower_bounds = (
        bounds.select("best.n_mutual").orderBy(desc("n_mutual")).take(limit)
    )
    candidates = materialize(
        bounds.filter(
            col("at_most") >= min((row.n_mutual for row in top_lower_bounds), default=0)
        )
    )
    other_papers = skew_join(
        candidate_links, candidates, "person", where="doi != best.doi"
    )
    extra_mutuals = (
        tiled_join(
            materialize(
                other_papers.selectExpr("person", "doi", "best.doi AS best_doi")
            ),
            mutual_links,
            "doi",
        )
        .selectExpr("person", "best_doi AS doi", "mutual")
        .distinct()
        .join(mutual_links, ["doi", "mutual"], "left_anti")
    )
    partial_counts = candidates.selectExpr("person", "best.n_mutual").union(
        extra_mutuals.selectExpr("person", "1L")
    )
    totals = partial_counts.groupBy("person").agg(F.sum("n_mutual").alias("n_mutual"))
    suggestions = top_n(totals, [desc("n_mutual"), "person"], limit)
    return suggestions.select("place", "person.name", "person.last_name", "n_mutual")


def find_similar_author_pairs(
    network: Network,
    threshold: Fraction = MIN_AUTHOR_JACCARD,
    min_papers: int = SIMILAR_AUTHOR_MIN_PAPERS,
) -> DataFrame:
    """Return all author pairs whose paper sets have a Jaccard similarity of at least ``threshold``.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006): with papers ordered by team size, similar
    authors must share a paper in their prefixes. Candidates therefore come from small teams, and no pair is
    missed. Authors with identical paper sets (``twins``) are compared once and expanded only in the result.
    """
    numerator, denominator = threshold.as_integer_ratio()
    eligible_authors = network.homes.filter(col("n_papers") >= min_papers).select(
        "person", "n_papers", "weight"
    )
    links = network.links.select("person", "paper")
    ranked = with_position_in_group(
        skew_join(links, eligible_authors, "person"), ["person"], ["paper"], "paper_no"
    )
    prefixes = materialize(
        ranked.filter(
            f"(n_papers - paper_no) * {denominator} >= n_papers * {numerator}"
        ).drop("paper_no")
    )
    candidates = (
        tiled_join(
            prefixes,
            prefixes.selectExpr("paper", "person AS other", "n_papers AS other_papers"),
            "paper",
        )
        .filter("person < other")
        .filter(
            f"least(n_papers, other_papers) * {denominator} >= greatest(n_papers, other_papers) * {numerator}"
        )
        .selectExpr("person", "other", "n_papers + other_papers AS n_links")
        .distinct()
    )
    verified = (
        skew_join(links, candidates, "person")
        .join(
            links.selectExpr("person AS other", "paper"),
            ["other", "paper"],
            "left_semi",
        )
        .groupBy("person", "other", "n_links")
        .count()
        .filter(f"count * {denominator} >= (n_links - count) * {numerator}")
    )
    similarities = verified.selectExpr(
        "person", "other", "count / (n_links - count) AS jaccard"
    ).union(eligible_authors.filter("weight > 1").selectExpr("person", "person", "1D"))
    for endpoint in ("person", "other"):
        twins = network.twins.selectExpr(
            f"twin AS {endpoint}", f"person AS {endpoint}_twin"
        )
        similarities = tiled_join(materialize(similarities), twins, endpoint)
    pairs = similarities.filter(
        "person != other OR person_twin < other_twin"
    ).selectExpr(
        "least(person_twin, other_twin) AS person",
        "greatest(person_twin, other_twin) AS other",
        "jaccard",
    )
    left_named = network.with_names(pairs, "person", "name1", "last_name1")
    named = network.with_names(left_named, "other", "name2", "last_name2")
    return named.select("name1", "last_name1", "name2", "last_name2", "jaccard")
