"""Test that expensive analyses keep shuffle volume low relative to input size."""

import random

import pytest
from byline.learning import categories, topics
from byline.sources.tables import read_graph
from tests.samples import make_df
from tests.test_learning import make_graph_from_papers
from tests.volume import measure_shuffle


@pytest.fixture(scope="module")
def graph(spark, tables):
    return read_graph(spark, tables)


@pytest.fixture
def per_authorship(spark, graph, tmp_path):
    """Measure a job's shuffle volume per authorship, with auto-broadcast off so small inputs don't hide shuffles."""
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    n_authorships = graph.is_author.count()
    original_threshold = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "-1")
    yield lambda job: {
        unit: total / n_authorships
        for unit, total in measure_shuffle(spark, tmp_path, job).items()
    }
    spark.conf.set(conf_key, original_threshold)


@pytest.fixture(scope="module")
def titled(spark):
    """Build a graph with many synthetic titles sampled from a small vocabulary."""
    rng = random.Random(5)
    vocab_by_code = {code: [f"{code}{i}" for i in range(20)] for code in ("sky", "sea")}
    samples = [
        (rng.sample(vocab_by_code[code], 4), code)
        for code in vocab_by_code
        for _ in range(1000)
    ]
    return make_graph_from_papers(
        spark,
        [
            {"year": 2020, "codes": [code], "title": " ".join(words)}
            for words, code in samples
        ],
    )


def test_title_topics_does_not_shuffle_per_title_scores(
    spark, titled, as_if_large, tmp_path
):
    assert (
        measure_shuffle(spark, tmp_path, lambda: topics.title_topics(titled))["rows"]
        < 10 * titled.publication.count()
    )


def test_recommend_codes_shuffles_only_top_candidates(
    graph, as_if_large, per_authorship
):
    assert per_authorship(lambda: categories.recommend_codes(graph))["rows"] < 15
