"""Named queries that each run one operator with its production settings on the tables in a corpus folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, crc32, lit, lower, lpad, size

from byline.llm import quality_classifier, toxicity
from byline.llm.expressions import or_empty
from byline.llm.labels import in_fold
from byline.llm.line_templates import drop_template_lines
from byline.llm.packing import tokenize_into_pieces, pack_pieces
from byline.llm.quality_rules import apply_quality_rules
from byline.llm.sentence_pieces import encode_with_round_trip_check
from byline.llm.sharding import assign_shards
from byline.llm.simhash import near_duplicate_groups
from byline.llm.tables import read_table
from byline.llm.text_statistics import text_statistics
from byline.llm.top_k import quantized, top_inner_products
from byline.llm.word_cache import read_tokenizer
from byline.operators.joins import broadcast_if_small
from byline.sources.workspace import materialize

N_SHARDS = 8
QUERY_EVERY = 50
N_NEIGHBOURS = 5
VECTOR_SCALE = 256
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove recurring template lines from each document and report the dropped line numbers."""
    cleaned = drop_template_lines(read_table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id",
        "text",
        size("dropped_lines").alias("n_dropped_lines"),
        "dropped_lines",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability. A quarter of the documents are ``held_out`` from training."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(2, 4)
    model = toxicity.train_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    return _predict_held_out(docs, held_out, model.score("text"), toxicity.THRESHOLD)


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of eight byte-balanced shards, and include a checksum of its text.

    ``law`` is the balancing criterion. ``grown_shard`` is null because adding a shard would move every boundary.
    """
    sharded = assign_shards(
        read_table(spark, folder, "documents").select("doc_id", "text"), N_SHARDS
    )
    return sharded.select(
        "doc_id",
        "size",
        crc32(or_empty("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's repetition counts and filter result. Documents labelled good form the trusted set."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    trusted_ids = (
        read_table(spark, folder, "labels").filter("quality = 1").select("doc_id")
    )
    trusted_docs = docs.join(
        broadcast_if_small(trusted_ids, trusted_ids.count()), "doc_id", "left_semi"
    )
    return apply_quality_rules(docs, trusted_docs).drop("text")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint as 16 hex digits, with the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality. A third of them are ``held_out`` from training."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(1, 3)
    features = materialize(
        docs.select("doc_id", text_statistics("text").alias("statistics")), "statistics"
    )
    model = quality_classifier.train_quality_model(
        features, read_table(spark, folder, "labels").filter(~held_out)
    )
    return _predict_held_out(
        features, held_out, model.score("statistics"), quality_classifier.THRESHOLD
    )


def sentence_pieces(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they round-trip. Null text produces no ids."""
    encoding = encode_with_round_trip_check(
        col("text"), read_tokenizer(PIECE_MODEL, tokenizer_folder)
    )
    encoded = read_table(spark, folder, "documents").withColumn("encoded", encoding)
    return encoded.select(
        "doc_id", "encoded.*", array_size("encoded.ids").alias("n_tokens")
    )


def exact_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """For every 50th embedding, find the top five others by inner product, with vectors quantized to 1/256."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantized("embedding", VECTOR_SCALE).alias("weights")
    )
    return top_inner_products(
        vectors.filter(col("vec_id") % QUERY_EVERY == 0), vectors, N_NEIGHBOURS
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack document pieces into 2048-token sequences, returning each piece's position and a checksum of its ids."""
    pieces = tokenize_into_pieces(
        read_table(spark, folder, "documents"),
        read_tokenizer(BYTE_TOKENIZER, tokenizer_folder),
    )
    return (
        pack_pieces(pieces)
        .withColumn("ids", crc32("ids"))
        .withColumnRenamed("ids", "ids_crc32")
    )


def _predict_held_out(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
