"""The job that writes the six standard reports."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from byline.analytics import reports
from byline.graph import Graph, Person
from byline.sources.workspace import run_in_parallel, save_table


def write_reports(
    graph: Graph, output_dir: str, code: str, author: Person, limit: int = reports.LIMIT
) -> dict[str, DataFrame]:
    """Run all reports on the same graph, write each to its own table, and return the saved tables by name."""
    report_builders = {
        "top_authors": partial(reports.top_authors, graph.is_author, limit),
        "avg_authors_in_category": partial(
            reports.avg_authors_in_category, graph, code
        ),
        "author_top_categories": partial(
            reports.author_top_categories, graph, author, limit
        ),
        "coauthors": partial(reports.coauthors, graph, author),
        "author_publications": partial(reports.author_publications, graph, author),
        "category_pairs": partial(reports.category_pairs, graph, limit),
    }

    def write_report(name: str) -> DataFrame:
        return save_table(report_builders[name](), f"{output_dir}/{name}")

    results = run_in_parallel(
        graph.category.sparkSession,
        [partial(write_report, name) for name in report_builders],
    )
    return dict(zip(report_builders, results))


def digest(results: Mapping[str, DataFrame], code: str) -> DataFrame:
    """Union the results of :func:`write_reports` into one table with a rank, two labels and a measure per row."""
    null_label = lit(None).cast("string")
    columns_by_report = {
        "top_authors": ["place", "name", "last_name", "n_publications"],
        "avg_authors_in_category": [lit(1), lit(code), null_label, "avg_authors"],
        "author_top_categories": ["place", "code", "category_name", "n_publications"],
        "coauthors": ["place", "coauthor", null_label, "n_publications"],
        "author_publications": ["place", "title", null_label, "n_categories"],
        "category_pairs": ["place", "category1", "category2", "n_publications"],
    }
    normalized_reports = (
        results[name]
        .select(lit(name), *columns)
        .toDF("report", "place", "label1", "label2", "measure")
        .selectExpr(
            "report",
            "bigint(place) AS place",
            "label1",
            "label2",
            "double(measure) AS measure",
        )
        for name, columns in columns_by_report.items()
    )
    return reduce(DataFrame.unionByName, normalized_reports)
