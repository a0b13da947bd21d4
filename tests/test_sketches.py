"""Test sketch-based estimates against exact results."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from byline.analytics import sketches
from byline.queries import analytics
from tests.comparing import collect_sorted, run_sql
from tests.samples import GRAPH, make_graph


def test_author_estimates_are_within_five_percent(spark, tables):
    exact_counts = run_sql(
        tables,
        """SELECT code, coalesce(year(update_date)::VARCHAR, 'all'), count(DISTINCT (name, last_name))
           FROM graph_is_author JOIN graph_is_in USING (doi) JOIN graph_publications USING (doi)
           WHERE update_date IS NOT NULL GROUP BY code, ROLLUP (year(update_date))""",
    )
    estimates = {
        row[:2]: row.n_authors
        for row in analytics.approx_authors_per_category(spark, tables).collect()
    }
    assert estimates == pytest.approx(
        {row[:2]: row[2] for row in exact_counts}, rel=0.05, abs=2
    )


def test_incremental_load_merges_into_existing_sketches(spark):
    incremental_graph = make_graph(
        spark,
        publication=[("10.1/z", None, None, date(2021, 12, 31), None, None)],
        is_in=[("10.1/z", "stat.CO")],
        is_author=[("P.", "Moor", "10.1/z"), ("P.M", "oor", "10.1/z")],
    )
    author_sketches = (
        sketches.build_author_sketches(graph)
        for graph in (make_graph(spark, **GRAPH), incremental_graph)
    )
    estimates_df = sketches.estimate_distinct_authors(
        sketches.merge_sketches(*author_sketches)
    ).filter("code = 'stat.CO'")
    assert collect_sorted(estimates_df, "period", "n_authors") == [
        ("2019", 4),
        ("2021", 6),
        ("all", 9),
    ]


def test_page_quantile_rank_error_is_within_one_percent(spark, tables):
    page_counts = dict(
        run_sql(
            tables,
            """SELECT code, list(n_pages ORDER BY n_pages) FROM graph_is_in JOIN graph_publications USING (doi)
               WHERE n_pages IS NOT NULL GROUP BY code""",
        )
    )
    rows = analytics.approx_page_quantiles(spark, tables).collect()
    assert sorted(row[:2] for row in rows) == [
        (code, pct) for code in sorted(page_counts) for pct in sketches.PERCENTILES
    ]
    for code, percentile, n_values, n_pages in rows:
        min_rank = bisect_left(page_counts[code], n_pages) + 1
        max_rank = bisect_right(page_counts[code], n_pages)
        tolerance = 0.01 * n_values + 1
        assert n_values == len(page_counts[code]) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= n_values * percentile / 100 <= max_rank + tolerance
        )


def test_codes_without_page_counts_have_no_quantiles(spark):
    medians_df = sketches.page_quantiles(make_graph(spark, **GRAPH), percentiles=[50])
    assert collect_sorted(medians_df) == [
        ("algo.LG", 50, 1, 5),
        ("stat.CO", 50, 2, 5),
        ("stat.ML", 50, 1, 5),
    ]


def test_frequent_surnames_finds_heavy_hitters_in_long_tailed_data(spark):
    surname_expr = """CASE WHEN id % 3 = 0 THEN '' WHEN id % 1500 IN (1, 4, 7) THEN 'On the line'
                      WHEN id % 1500 = 2 THEN 'Too rare' ELSE string(id) END AS last_name"""
    n_rows = 300_000
    estimates = dict(
        sketches.frequent_surnames(
            spark.range(0, n_rows, 1, 4).selectExpr(surname_expr)
        ).collect()
    )
    assert estimates == pytest.approx(
        {"": n_rows / 3, "On the line": 0.002 * n_rows}, abs=0.001 * n_rows
    )
    assert sketches.frequent_surnames(make_graph(spark).is_author).isEmpty()
