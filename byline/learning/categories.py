"""Category classification, category recommendation and author clustering."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    IndexToString,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    count,
    desc,
    expr,
    get,
    inline,
    monotonically_increasing_id,
)

from byline.analytics.authors import publications_by_code
from byline.functions.text import category_codes, words
from byline.graph import Graph
from byline.learning.history import CUTOFF, past_authorships
from byline.operators.blocks import count_blocks
from byline.operators.code_pairs import count_pairs
from byline.operators.joins import broadcast_if_small, skew_join
from byline.operators.ranking import top_n_per_group, with_position
from byline.operators.taxonomy import with_known_codes
from byline.schemas import PERSON_KEY
from byline.sources.workspace import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
)

# Feature hashing dimension. Bounds the model size regardless of vocabulary size.
N_WORD_FEATURES = 2**15
N_RECOMMENDATIONS = 3
# Shrinkage term added to each code's author count so that rare codes don't dominate.
SHRINKAGE_USERS = 10
# Approximate maximum number of (mix, code) scores aggregated per task.
SCORES_PER_TASK = 1_000_000
N_CLUSTERS = 12
SEED = 7


def with_main_code(raw: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``label_code``, the record's first category code that exists in the taxonomy."""
    validated = with_known_codes(
        raw.withColumn("categories", category_codes("categories")), categories
    )
    return validated.withColumn("label_code", get("codes", 0))


def predict_main_code(
    raw: DataFrame, categories: DataFrame, n_features: int = N_WORD_FEATURES
) -> DataFrame:
    """Predict the main category for unlabelled records and for the last chunk, which is held out for evaluation.

    Trains Naive Bayes on the remaining records, using binary TF-IDF features from the title and abstract.
    """
    tokens = words(concat_ws(" ", "title", "abstract"))
    records, metrics = materialize_with_metrics(
        with_main_code(raw, categories).select(
            "seq", "chunk_no", "label_code", array_distinct(tokens).alias("words")
        ),
        last=F.max("chunk_no"),
        first_labelled=expr("min(if(label_code IS NULL, NULL, chunk_no))"),
    )
    is_training = col("label_code").isNotNull() & (col("chunk_no") != metrics["last"])
    inference_df = records.filter(~is_training)
    if metrics["first_labelled"] in (None, metrics["last"]):
        return inference_df.selectExpr(
            "seq", "label_code", "string(NULL) AS predicted_code"
        )

    model = Pipeline(
        stages=[
            StringIndexer(inputCol="label_code", outputCol="label"),
            HashingTF(
                inputCol="words",
                outputCol="presence",
                numFeatures=n_features,
                binary=True,
            ),
            IDF(inputCol="presence", outputCol="features", minDocFreq=1),
            NaiveBayes(smoothing=0.5, rawPredictionCol="", probabilityCol=""),
        ]
    ).fit(records.filter(is_training))
    # StringIndexer is skipped when its input column is absent, so unseen and null labels don't raise errors.
    predictions = model.transform(
        inference_df.withColumnRenamed("label_code", "listed_code")
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_code", labels=model.stages[0].labels
    )
    return label_decoder.transform(predictions).selectExpr(
        "seq", "listed_code AS label_code", "predicted_code"
    )


def recommend_codes(
    graph: Graph, cutoff: date = CUTOFF, limit: int = N_RECOMMENDATIONS
) -> DataFrame:
    """Recommend the new codes each author is most likely to publish in after ``cutoff``, based on earlier data.

    Uses item-based collaborative filtering. A candidate's score is its average affinity to the author's
    existing codes, weighted by the author's category distribution (``mix``). Ties are broken by popularity.
    Each distinct distribution is scored only once.
    """
    codes, authors = _build_author_code_vectors(
        past_authorships(graph, cutoff), graph.is_in
    )
    profiles, n_profiles = materialize_counted(
        authors.select("mix")
        .distinct()
        .withColumn("mix_no", monotonically_increasing_id())
    )
    affinities, n_affinities = materialize_counted(
        _compute_code_affinities(codes, authors)
    )
    # Repartition before scoring so that only each profile's top codes are shuffled.
    partitioned = profiles.repartition(
        count_blocks(
            profiles.sparkSession, n_profiles * codes.count(), SCORES_PER_TASK
        ),
        "mix_no",
    )
    exploded = partitioned.selectExpr("mix_no", "mix.axis AS own", "inline(mix)")
    candidates = (
        skew_join(
            exploded,
            broadcast_if_small(affinities, n_affinities),
            "axis",
            where="NOT array_contains(own, other)",
        )
        .groupBy("mix_no", col("other").alias("axis"))
        .agg(expr("round(sum(share * affinity), 12) AS score"))
    )
    order_by = [desc("score"), "axis"]
    # If there are too few candidates, fall back to the most popular unused codes with a score of 0.
    fallback_expr = f"explode(slice(array_except(sequence(0L, {limit} + size(mix)), mix.axis), 1, {limit}))"
    scores = (
        top_n_per_group(candidates, ["mix_no"], order_by, limit)
        .drop("place")
        .union(profiles.selectExpr("mix_no", fallback_expr, "0D"))
        .repartition("mix_no")
        .groupBy("mix_no", "axis")
        .agg(F.max("score").alias("score"))
    )
    top_codes = skew_join(
        top_n_per_group(scores, ["mix_no"], order_by, limit), codes, "axis"
    )
    recommendations = top_codes.groupBy("mix_no").agg(
        expr("collect_list(struct(place, code, score)) AS best")
    )
    return skew_join(authors, recommendations.join(profiles, "mix_no"), "mix").select(
        *PERSON_KEY, inline("best")
    )


def cluster_authors(graph: Graph, n_clusters: int = N_CLUSTERS) -> DataFrame:
    """Cluster authors using k-means on the distinct category distributions, weighted by author count."""
    codes, authors = _build_author_code_vectors(graph.is_author, graph.is_in)
    n_features = codes.count()
    if not n_features:
        return authors.selectExpr(*PERSON_KEY, "0 AS n_codes", "0 AS cluster_no")

    def with_features(df: DataFrame) -> DataFrame:
        shares_expr = f"transform(sequence(0L, {n_features - 1}), axis -> coalesce(try_element_at(by_axis, axis), 0D))"
        dense = df.selectExpr("*", "explode(array(map_from_entries(mix))) AS by_axis")
        dense = dense.withColumn("dense", array_to_vector(expr(shares_expr)))
        # VectorAssembler converts mostly-zero vectors to sparse format.
        return (
            VectorAssembler(inputCols=["dense"], outputCol="features")
            .transform(dense)
            .drop("by_axis", "dense")
        )

    profiles = materialize(
        with_features(authors.groupBy("mix").count()).select("features", "count")
    )
    # The block solver fails if there are fewer distinct profiles than clusters.
    kmeans = KMeans(
        k=n_clusters,
        weightCol="count",
        maxIter=100,
        seed=SEED,
        solver="row",
        predictionCol="cluster_no",
    )
    clustered = kmeans.fit(profiles).transform(with_features(authors))
    return clustered.selectExpr(*PERSON_KEY, "size(mix) AS n_codes", "cluster_no")


def _compute_code_affinities(codes: DataFrame, authors: DataFrame) -> DataFrame:
    """For each co-occurring code pair, compute the smoothed fraction of ``axis`` authors who also use ``other``."""
    pairs = count_pairs(authors.selectExpr("mix.axis AS codes"), "n_shared")
    directed_pairs = pairs.selectExpr(
        "stack(2, code1, code2, code2, code1) AS (axis, other)", "n_shared"
    )
    affinity_expr = f"n_shared / (n_users + {SHRINKAGE_USERS}) AS affinity"
    return skew_join(directed_pairs, codes, "axis").selectExpr(
        "axis", "other", affinity_expr
    )


def _build_author_code_vectors(
    is_author: DataFrame, is_in: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the used codes indexed by descending popularity (``axis``) and each author's distribution (``mix``)."""
    publication_counts = materialize(publications_by_code(is_author, is_in))
    author_counts = publication_counts.groupBy("code").agg(count("*").alias("n_users"))
    codes = with_position(author_counts, [desc("n_users"), "code"], "axis")
    mix_expr = "transform(used, code -> struct(code.axis AS axis, code.n_publications / total AS share)) AS mix"
    authors = (
        skew_join(publication_counts, codes, "code")
        .groupBy(PERSON_KEY)
        .agg(
            expr("sort_array(collect_list(struct(axis, n_publications))) AS used"),
            expr("sum(n_publications) AS total"),
        )
        .selectExpr(*PERSON_KEY, mix_expr)
    )
    return codes, materialize(authors)
