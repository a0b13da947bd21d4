"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the documents returned by the previous stage, and the corpus folder, which holds the
labels. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from byline.llm import quality_classifier, toxicity
from byline.llm.line_templates import drop_template_lines
from byline.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from byline.llm.queries import BYTE_TOKENIZER
from byline.llm.simhash import drop_near_duplicates
from byline.llm.tables import read_table
from byline.llm.text_statistics import text_statistics
from byline.llm.word_cache import read_tokenizer
from byline.session import create_session
from byline.sources.workspace import materialize, save_table, temporary_workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a toxic text window. Null and empty texts are not toxic."""
    model = toxicity.train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.score("text") < toxicity.THRESHOLD)


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are classified as low quality or have null or blank text."""
    features = docs.select("doc_id", text_statistics("text").alias("statistics"))
    model = quality_classifier.train_quality_model(
        features, read_table(spark, sf_dir, "labels")
    )
    return docs.filter(
        model.score(text_statistics("text")) >= quality_classifier.THRESHOLD
    )


def remove_template_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop recurring template lines and recompute ``n_chars``. No document is dropped, and null texts stay null.

    Each template's first occurrence is kept, because near-duplicates are still present and would otherwise cause
    the original to be emptied. They keep the passages they share with it, so the next stage can still detect them.
    """
    cleaned = drop_template_lines(
        docs, keep_first=True, numbers_column=None, spare_near_copies=True
    )
    return cleaned.withColumn("n_chars", length("text").cast("bigint"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group. Null and blank texts form one group."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces and assign each a position in a sequence. Null texts are treated as empty."""
    pieces = tokenize_into_pieces(docs, read_tokenizer(BYTE_TOKENIZER))
    return pack_pieces(pieces).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_classifier", remove_low_quality),
    ("line_dedup", remove_template_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, materializing each stage's output in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Clean a corpus and write its training sequences."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="folder for one row per sequence, replacing earlier output"
    )
    options = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or create_session()
    with temporary_workspace(spark):
        save_table(assemble_sequences(run(spark, options.corpus)), options.output)


if __name__ == "__main__":
    main()
