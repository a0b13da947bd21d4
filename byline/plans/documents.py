"""One denormalized document per publication, stored for lookup by DOI."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, first, lit, pmod, sort_array
from pyspark.sql.types import StructType

from byline.graph import Graph
from byline.operators.joins import shuffle_partitions, skew_join
from byline.schemas import PUBLICATION_PROPERTIES
from byline.sources.files import FileSystem, safe_overwrite_writer

DOCUMENTS_PER_SHARD = 1_000_000

_LAYOUT_FILE = "_layout.json"


def publication_documents(graph: Graph, n_shards: int) -> DataFrame:
    """Build one document per publication, with complete, sorted lists of its categories, authors and submitters.

    Nodes and edges are grouped in a single shuffle, with one partition per shard. Each group is only as
    large as the resulting document.
    """
    parts = [
        graph.publication.selectExpr(
            "doi", f"struct({', '.join(PUBLICATION_PROPERTIES)}) AS properties"
        ),
        skew_join(graph.is_in, graph.category, "code", "left").selectExpr(
            "doi", "struct(code, name) AS categories"
        ),
        graph.is_author.selectExpr("doi", "struct(last_name, name) AS authors"),
        graph.submitted.selectExpr("doi", "struct(last_name, name) AS submitters"),
    ]
    list_aggs = (
        sort_array(collect_list(name)).alias(name)
        for name in ("categories", "authors", "submitters")
    )
    reorder_name_fields = (
        "person -> named_struct('name', person.name, 'last_name', person.last_name)"
    )
    return (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)
        .repartition(n_shards, "doi")
        .groupBy("doi")
        .agg(first("properties", ignorenulls=True).alias("properties"), *list_aggs)
        .filter("properties IS NOT NULL")
        .selectExpr(
            "doi",
            "properties.*",
            "categories",
            f"transform(authors, {reorder_name_fields}) AS authors",
            f"transform(submitters, {reorder_name_fields}) AS submitters",
        )
        .withColumn("shard", _shard_id(col("doi"), n_shards))
    )


def write_documents(
    graph: Graph, path: str, documents_per_shard: int = DOCUMENTS_PER_SHARD
) -> None:
    """Write the documents sharded by DOI hash and sorted within each shard, overwriting previous output."""
    n_shards = max(
        graph.publication.count() // documents_per_shard + 1,
        shuffle_partitions(graph.publication),
    )
    documents = publication_documents(graph, n_shards)
    safe_overwrite_writer(
        documents.sortWithinPartitions("shard", "doi"), path, _LAYOUT_FILE
    ).partitionBy("shard").parquet(path)
    layout = {"n_shards": n_shards, "schema": documents.schema.jsonValue()}
    FileSystem(documents.sparkSession, path).write_text(
        f"{path}/{_LAYOUT_FILE}", json.dumps(layout)
    )


def lookup_documents(
    spark: SparkSession, path: str, dois: DataFrame | Sequence[str]
) -> DataFrame:
    """Look up documents by a DataFrame's ``doi`` column, or by a short list of DOIs using partition pruning."""
    layout = json.loads(FileSystem(spark, path).read_text(f"{path}/{_LAYOUT_FILE}"))
    documents = spark.read.schema(StructType.fromJson(layout["schema"])).parquet(path)
    if isinstance(dois, DataFrame):
        return documents.join(dois, "doi", "left_semi").drop("shard")
    shards = [_shard_id(lit(doi), layout["n_shards"]) for doi in dois]
    return documents.filter(
        col("shard").isin(shards) & col("doi").isin(list(dois))
    ).drop("shard")


def _shard_id(doi: Column, n_shards: int) -> Column:
    return pmod(F.hash(doi), lit(n_shards))
