"""Imputation of page counts missing from the comments field."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, Normalizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, greatest, least, lit

from byline.analytics.authors import team_sizes
from byline.graph import Graph
from byline.learning.history import CUTOFF
from byline.operators.code_pairs import code_sets
from byline.sources.workspace import materialize_with_metrics

_NUMERIC_FEATURES = {
    "log_team": "log1p(coalesce(team_size, 0))",
    "log_figures": "log1p(greatest(n_figures, 0))",
    "log_figures_squared": "pow(log1p(greatest(n_figures, 0)), 2)",
    "figures_unknown": "double(n_figures IS NULL)",
}


def impute_pages(graph: Graph, cutoff: date = CUTOFF) -> DataFrame:
    """Predict page counts for all publications outside the training set.

    Trains ridge regression on publications dated before ``cutoff`` that have a positive page count. The target
    is log-transformed to limit the influence of outliers and approximate the median. Predictions are clipped
    to the range seen in training.
    """
    publications, metrics = materialize_with_metrics(
        graph.publication.join(code_sets(graph.is_in, ["doi"]), "doi", "left")
        .join(team_sizes(graph.is_author), "doi", "left")
        .selectExpr(
            "doi",
            "n_pages",
            f"if(n_pages > 0 AND update_date < DATE '{cutoff.isoformat()}', ln(n_pages), NULL) AS label",
            "coalesce(codes, array('')) AS codes",
            *(f"{expr} AS {name}" for name, expr in _NUMERIC_FEATURES.items()),
        ),
        lowest=F.min("label"),
        highest=F.max("label"),
    )
    inference_df = publications.filter("label IS NULL")
    if metrics["lowest"] is None:
        return inference_df.selectExpr(
            "doi", "n_pages", "double(NULL) AS predicted_pages"
        )

    model = Pipeline(
        stages=[
            CountVectorizer(inputCol="codes", outputCol="code_flags"),
            Normalizer(inputCol="code_flags", outputCol="code_shares", p=1),
            VectorAssembler(
                inputCols=["code_shares", *_NUMERIC_FEATURES], outputCol="features"
            ),
            LinearRegression(regParam=0.001),
        ]
    ).fit(publications.filter("label IS NOT NULL"))
    predicted_pages = exp(
        greatest(lit(metrics["lowest"]), least("prediction", lit(metrics["highest"])))
    )
    return model.transform(inference_df).select(
        "doi", "n_pages", predicted_pages.alias("predicted_pages")
    )
