"""Tests for model accuracy on held-out rows and model behaviour on small synthetic datasets."""

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from byline.learning import categories, pages, topics
from tests.comparing import collect_sorted
from tests.samples import make_df, make_graph

PAST = "update_date < DATE '2020-01-01'"
FUTURE = "update_date >= DATE '2020-01-01'"
TEXT_SCHEMA = (
    "seq bigint, chunk_no bigint, categories string, title string, abstract string"
)


def make_graph_from_papers(spark, papers):
    """Build a graph from one dict per paper. All keys are optional."""
    rows = defaultdict(list)
    for i, paper in enumerate(papers):
        doi, update_date = str(i), (
            date(paper["year"], 6, 1) if "year" in paper else None
        )
        rows["publication"].append(
            (doi, None, paper.get("title"), update_date, paper.get("pages"), None)
        )
        rows["is_in"] += [(doi, code) for code in paper.get("codes", [])]
        rows["is_author"] += [
            (*author.rpartition(" ")[::2], doi) for author in paper.get("authors", [])
        ]
    return make_graph(spark, **rows)


def group_rankings_by_person(df):
    """Group rows by person in rank order, asserting consecutive ranks and finite, non-increasing scores."""
    rankings = defaultdict(list)
    for row in sorted(df.collect(), key=lambda row: row.place):
        person_rows = rankings[row.name, row.last_name]
        assert row.place == len(person_rows) + 1 and math.isfinite(row.score)
        assert not person_rows or row.score <= person_rows[-1].score
        person_rows.append(row)
    return rankings


def test_last_chunk_is_excluded_from_training(spark):
    category_df = make_graph(
        spark, category=[("sky", "Sky"), ("sea", "Sea"), ("new", "New")]
    ).category
    train_rows = [
        (0, 0, "x sky sea", "Stars and moons", None),
        (1, 0, "sea", None, "Waves and fish"),
    ]
    test_rows = [
        (2, 0, None, "STARS", ""),
        (3, 1, "new", "fish", None),
        (4, 1, "new", "fish", None),
    ]
    predictions_df = categories.predict_main_code(
        make_df(spark, train_rows + test_rows, TEXT_SCHEMA), category_df
    )
    assert collect_sorted(predictions_df) == [
        (2, None, "sky"),
        (3, "new", "sea"),
        (4, "new", "sea"),
    ]
    untrained_predictions_df = categories.predict_main_code(
        make_df(spark, test_rows, TEXT_SCHEMA), category_df
    )
    assert collect_sorted(untrained_predictions_df) == [
        (2, None, None),
        (3, "new", None),
        (4, "new", None),
    ]


def test_held_out_page_counts_do_not_leak_into_predictions(spark):
    papers = [
        {"year": 2010, "pages": 7},
        {"year": 2021, "pages": 900, "codes": ["unseen"]},
        {"year": 2010, "pages": 0},
    ]
    predicted = {
        row.doi: row.predicted_pages
        for row in pages.impute_pages(make_graph_from_papers(spark, papers)).collect()
    }
    assert predicted == pytest.approx({"1": 7, "2": 7})


def test_recommendations_fall_back_to_popular_categories(spark):
    codes_by_author = {"All": "abcd", "Two": "ab", "Also": "a", "Hermit": "z"}
    papers = [
        {"year": 2015, "authors": [author], "codes": codes}
        for author, codes in codes_by_author.items()
    ]
    rankings = group_rankings_by_person(
        categories.recommend_codes(make_graph_from_papers(spark, papers))
    )
    recommended = {
        last_name: "".join(row.code for row in rows)
        for (_, last_name), rows in rankings.items()
    }
    assert recommended == {"All": "z", "Two": "cdz", "Also": "bcd", "Hermit": "abc"}


def test_rare_related_code_outranks_many_common_codes(spark):
    papers = [
        {"authors": [f"{name}{code}" for name in "ABC"], "codes": [f"common{code}"]}
        for code in range(1100)
    ]
    papers += [
        {"authors": ["Pioneer"], "codes": ["niche", "rarest"]},
        {"authors": ["Follower"], "codes": ["niche"]},
    ]
    rankings = group_rankings_by_person(
        categories.recommend_codes(
            make_graph_from_papers(spark, [{"year": 2015, **paper} for paper in papers])
        )
    )
    assert (
        rankings["", "Follower"][0].code == "rarest"
        and rankings["", "Follower"][0].score > 0
    )


def test_authors_with_same_category_distribution_share_cluster(spark):
    papers = [
        {"authors": ["Once", "Twice"], "codes": "ab"},
        {"authors": ["Twice"], "codes": "ab"},
    ]
    papers += [{"authors": ["Other"], "codes": "c"}, {"authors": ["Uncategorised"]}]
    clusters = dict(
        collect_sorted(
            categories.cluster_authors(make_graph_from_papers(spark, papers)),
            "last_name",
            "cluster_no",
        )
    )
    assert (
        clusters.keys() == {"Once", "Twice", "Other"}
        and clusters["Once"] == clusters["Twice"] != clusters["Other"]
    )


def test_topic_assignment_uses_rare_and_common_terms_in_large_vocabulary(spark):
    filler_titles = [" ".join(f"filler{i}x{j}" for j in range(100)) for i in range(510)]
    titles_by_code = {
        "sky": ["star"] * 200,
        "sea": ["wave tide"] * 30 + ["wave krill"],
        "other": filler_titles * 3,
    }
    papers = [
        {"year": 2000, "codes": [code], "title": title}
        for code, titles in titles_by_code.items()
        for title in titles
    ]
    papers += [
        {"year": 2001, "codes": ["sky"], "title": "krill"},
        {"year": 2002, "codes": ["sea"], "title": "star"},
    ]
    terms = dict(
        collect_sorted(
            topics.title_topics(make_graph_from_papers(spark, papers)).filter(
                "year > 2000"
            ),
            "year",
            "terms",
        )
    )
    assert (terms[2001][0], terms[2002][0]) == ("wave", "star")


def test_synthetic_topics_are_recovered_across_categories(spark):
    rng = random.Random(3)
    terms_by_topic = {
        "sky": [f"star{i}" for i in range(30)],
        "sea": [f"wave{i}" for i in range(30)],
    }
    # One in five titles is labelled with the other topic's category.
    assignments = (
        [("sky", "sky")] * 64
        + [("sea", "sky")] * 16
        + [("sea", "sea")] * 64
        + [("sky", "sea")] * 16
    )
    papers = [
        {
            "year": 2020,
            "codes": [code],
            "title": "On the " + " ".join(rng.sample(terms_by_topic[topic], 4)),
        }
        for topic, code in assignments
    ]
    rows = topics.title_topics(
        make_graph_from_papers(spark, [*papers, {"title": "?"}, {"codes": ["sky"]}])
    ).collect()
    publication_counts = Counter()
    for row in rows:
        (topic,) = (
            [
                name
                for name, terms in terms_by_topic.items()
                if set(row.terms) <= set(terms)
            ]
            if row.terms
            else [None]
        )
        publication_counts[topic, row.code] += row.n_publications
    assert publication_counts == Counter([*assignments, (None, None)])
    assert sum(row.share for row in rows) == pytest.approx(3)


@pytest.mark.parametrize(
    "model",
    [
        categories.recommend_codes,
        categories.cluster_authors,
        pages.impute_pages,
        topics.title_topics,
    ],
)
def test_empty_graph_returns_no_rows(spark, model):
    assert model(make_graph(spark)).collect() == []
