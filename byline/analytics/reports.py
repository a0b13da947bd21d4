"""The six standard reports on the graph.

Edges are counted without checking referential integrity. A node table is joined only when a report
includes one of its properties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, desc

from byline.functions.people import matches_person
from byline.graph import Graph, Person
from byline.operators.code_pairs import code_sets, count_pairs, in_both_orders
from byline.operators.joins import skew_join
from byline.operators.ranking import top_n, with_position
from byline.schemas import PERSON_KEY, PERSON_ORDER

# Default number of rows in a top-N report.
LIMIT = 5


def top_authors(is_author: DataFrame, limit: int = LIMIT) -> DataFrame:
    """Return the authors with the most publications."""
    counts = is_author.groupBy(PERSON_KEY).agg(count("*").alias("n_publications"))
    return top_n(counts, [desc("n_publications"), *PERSON_ORDER], limit)


def avg_authors_in_category(graph: Graph, code: str) -> DataFrame:
    """Return the mean team size of a category's publications that have authors, or null if there are none."""
    authorships = skew_join(
        graph.is_author, graph.is_in.filter(col("code") == code), "doi", "left_semi"
    )
    return authorships.groupBy("doi").count().agg(avg("count").alias("avg_authors"))


def author_top_categories(
    graph: Graph, author: Person, limit: int = LIMIT
) -> DataFrame:
    """Return an author's top categories by publication count. Codes that share a name are counted separately."""
    counts = (
        _filter_by_author(graph.is_in, graph, author)
        .groupBy("code")
        .agg(count("*").alias("n_publications"))
    )
    named = counts.join(graph.category, "code").selectExpr(
        "code", "name AS category_name", "n_publications"
    )
    return top_n(named, [desc("n_publications"), "code"], limit)


def coauthors(graph: Graph, author: Person) -> DataFrame:
    """Rank an author's co-authors, grouped by surname. Two with the same surname on a publication count twice."""
    coauthorships = _filter_by_author(
        graph.is_author.filter(~matches_person(author)), graph, author
    )
    counts = coauthorships.groupBy(col("last_name").alias("coauthor")).agg(
        count("*").alias("n_publications")
    )
    ranked = with_position(
        counts, [desc("n_publications"), "coauthor"], "place", start=1
    )
    return ranked.select("place", "coauthor", "n_publications")


def author_publications(graph: Graph, author: Person) -> DataFrame:
    """Rank an author's publication titles by category count, summing the counts of duplicate titles."""
    titles = _filter_by_author(graph.publication, graph, author).select("doi", "title")
    counts = (
        graph.is_in.join(titles, "doi")
        .groupBy("title")
        .agg(count("*").alias("n_categories"))
    )
    ranked = with_position(counts, [desc("n_categories"), "title"], "place", start=1)
    return ranked.select("place", "title", "n_categories")


def category_pairs(graph: Graph, limit: int = LIMIT) -> DataFrame:
    """Return the ordered pairs of differently named categories that share the most publications."""
    counts = count_pairs(
        code_sets(graph.is_in.join(graph.category, "code", "left_semi"), ["doi"]),
        "n_publications",
    )
    named = in_both_orders(counts, graph.category).select(
        "code1", "code2", "category1", "category2", "n_publications"
    )
    return top_n(named, [desc("n_publications"), "code1", "code2"], limit)


def _filter_by_author(df: DataFrame, graph: Graph, author: Person) -> DataFrame:
    return df.join(
        graph.is_author.filter(matches_person(author)).select("doi"), "doi", "left_semi"
    )
