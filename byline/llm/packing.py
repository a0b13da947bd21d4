"""Pack documents into training sequences using a cutting-stock plan.

A document is split only if it exceeds the sequence length or fits no efficient pattern. The plan is built from a
histogram of piece lengths, and pieces are assigned to sequences by rank, so no task has to see all documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    substring,
    when,
)
from tokenizers import Tokenizer, pre_tokenizers

from byline.llm.batches import (
    from_byte_buffer,
    add_package_to_worker_path,
    lengths_to_offsets,
    concat_ranges,
    text_slices,
)
from byline.llm.cutting_stock import cutting_plan, size_classes
from byline.llm.expressions import or_empty, unique_column_name
from byline.llm.word_cache import ID_TYPE, WordCache, ids_by_word
from byline.operators.ranking import with_position
from byline.sources.workspace import new_folder

SEQUENCE_LENGTH = 2048
END_ID = 1
# Number of size classes (rows of the linear program). Rounding lengths up to them wastes about three tokens per piece.
N_SIZES = 256
MAX_PADDING_RATIO = 0.01

_GROUP_WORDS = 1000
_LENGTH_PLAN_COLUMNS = ["length", "size", "first_loose_rank", "first_loose_position"]
_ALLOCATION_COLUMNS = ["size", "first_rank", "end_rank", "copies", "first_sequence"]


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: bytes,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, and split it every ``sequence_length`` tokens.

    ``tokenizer`` is the content of a ``tokenizers`` library file. Each piece has a ``doc_id``, its ``start`` offset
    in the document, its ``length``, its ``ids`` as little-endian 32-bit integers and the document's ``doc_tokens``.

    Null and empty texts produce one piece containing only ``end_id``. Every row is treated as a document, including
    duplicates and rows with a null id. Other columns are ignored, and empty input produces empty output.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    add_package_to_worker_path()
    texts = docs.select(col("doc_id").cast("bigint"), or_empty("text").alias("text"))
    tokenize_batches = partial(
        _tokenize_and_split,
        tokenizer=tokenizer,
        sequence_length=sequence_length,
        end_id=end_id,
    )
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint",
    )


def pack_pieces(
    pieces: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    n_sizes: int = N_SIZES,
    max_padding_ratio: float = MAX_PADDING_RATIO,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, both contiguous from 0.

    Patterns that leave more than ``max_padding_ratio`` of a sequence empty are discarded, for example when many
    duplicates have a length that no other piece complements. Their pieces are concatenated instead and split at
    sequence boundaries. Token ids are written once and shuffled once; planning uses only the lengths.

    Pieces are ranked by ``length``, ``doc_id`` and ``start``; null ids sort first and duplicate rows are placed
    separately. Empty input produces empty output. All input columns are preserved, except that existing
    ``sequence_id`` and ``offset`` columns are overwritten.
    """
    spark = pieces.sparkSession
    piece_id_col = unique_column_name(pieces, "piece")
    placement_col = unique_column_name(pieces, "place")
    indexed = pieces.withColumn(piece_id_col, monotonically_increasing_id())
    path = new_folder(spark, "pieces")
    # Use zstd: token ids are mostly zero bytes and frequent values, which only compress well with entropy coding.
    indexed.write.parquet(path, compression="zstd")
    materialized = spark.read.schema(indexed.schema).parquet(path)

    keys = materialized.select(
        "length", "doc_id", "start", col(piece_id_col).alias("piece")
    )
    # Safe to collect: there is at most one row per possible length.
    histogram = dict(keys.groupBy("length").count().collect())
    length_plan, allocations = _build_packing_plan(
        histogram, sequence_length, n_sizes, max_padding_ratio
    )
    ranked = with_position(keys, keys.columns, "rank").join(
        _create_plan_df(spark, length_plan, _LENGTH_PLAN_COLUMNS), "length"
    )
    planned = _place_by_pattern(
        ranked.join(_create_plan_df(spark, allocations, _ALLOCATION_COLUMNS), "size")
    )
    contiguous = _place_contiguously(
        ranked.filter("rank >= first_loose_rank"), sequence_length
    )

    placement = col(placement_col)
    bytes_per_id = ID_TYPE.itemsize
    placed = materialized.join(
        planned.unionByName(contiguous).select(struct("*").alias(placement_col)),
        col(piece_id_col) == placement.piece,
    )
    columns = {
        "start": col("start") + placement.skipped,
        "length": placement.length,
        "ids": substring(
            "ids",
            (placement.skipped * bytes_per_id + 1).cast("int"),
            (placement.length * bytes_per_id).cast("int"),
        ),
        "sequence_id": placement.sequence_id,
        "offset": placement.offset,
    }
    return placed.withColumns(columns).drop(piece_id_col, placement_col)


def assemble_sequences(
    packed: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = END_ID
) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, with ``ids``, ``n_tokens`` and piece ``offsets``.

    Sequences are padded to ``sequence_length``, unless their token count is a power of two; those are batched as is.
    """
    pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded = rpad(
        ids,
        sequence_length * ID_TYPE.itemsize,
        lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        when(bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
        "n_tokens",
        col("pieces.offset").alias("offsets"),
    )


def _build_packing_plan(
    histogram: dict[int, int],
    sequence_length: int,
    n_sizes: int,
    max_padding_ratio: float,
) -> tuple[list, list]:
    """Return the per-length plan and the rank ranges allocated to each pattern from each size class.

    The rows follow ``_LENGTH_PLAN_COLUMNS`` and ``_ALLOCATION_COLUMNS``, respectively.
    """
    size_by_length = size_classes(histogram, n_sizes)
    lengths = sorted(histogram)
    demand: Counter[int] = Counter()
    for length in lengths:
        demand[size_by_length[length]] += histogram[length]
    next_rank = dict(zip(demand, accumulate(demand.values(), initial=0)))
    allocations, next_sequence = [], 0
    for pattern, n_sequences in cutting_plan(demand, sequence_length):
        if (
            sum(size * copies for size, copies in pattern.items())
            >= (1 - max_padding_ratio) * sequence_length
        ):
            for size, copies in pattern.items():
                allocations.append(
                    (
                        size,
                        next_rank[size],
                        next_rank[size] + copies * n_sequences,
                        copies,
                        next_sequence,
                    )
                )
                next_rank[size] += copies * n_sequences
            next_sequence += n_sequences

    length_plan = []
    next_position = next_sequence * sequence_length
    for length, end_rank in zip(
        lengths, accumulate(histogram[length] for length in lengths)
    ):
        first_unallocated_rank = max(
            end_rank - histogram[length], next_rank[size_by_length[length]]
        )
        length_plan.append(
            (length, size_by_length[length], first_unallocated_rank, next_position)
        )
        next_position += length * max(end_rank - first_unallocated_rank, 0)
    return length_plan, allocations


def _place_by_pattern(candidates: DataFrame) -> DataFrame:
    sequence_id = expr("first_sequence + (rank - first_rank) div copies")
    assigned = candidates.filter("rank >= first_rank AND rank < end_rank").withColumn(
        "sequence_id", sequence_id
    )
    offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(desc("rank"))
    ) - col("length")
    return assigned.select(
        "piece", "sequence_id", offset.alias("offset"), expr("0L AS skipped"), "length"
    )


def _place_contiguously(unallocated: DataFrame, sequence_length: int) -> DataFrame:
    """Place pieces end to end, splitting any piece that crosses a sequence boundary into two rows."""
    positioned = unallocated.selectExpr(
        "piece",
        "length",
        "first_loose_position + (rank - first_loose_rank) * length AS begin",
    )
    sequence_ids_expr = f"sequence(begin div {sequence_length}, (begin + length - 1) div {sequence_length})"
    return (
        positioned.withColumn("sequence_id", explode(expr(sequence_ids_expr)))
        .withColumn("shift", col("begin") - col("sequence_id") * sequence_length)
        .selectExpr(
            "piece",
            "sequence_id",
            "greatest(shift, 0) AS offset",
            "greatest(-shift, 0) AS skipped",
            f"least(shift + length, {sequence_length}) - greatest(shift, 0) AS length",
        )
    )


def _create_plan_df(
    spark: SparkSession, rows: list[tuple[int, ...]], column_names: list[str]
) -> DataFrame:
    """Create a broadcast DataFrame of plan rows, bounded in size by the sequence length and number of size classes."""
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return broadcast(spark.createDataFrame(pa.table(list(columns), names=column_names)))


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch],
    tokenizer: bytes,
    sequence_length: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    encoder = byte_level_encoder(tokenizer)
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            ids, offsets = encoder.encode(batch["text"][row_slice])
            ids = np.insert(ids, offsets[1:], end_id)
            doc_tokens = np.diff(offsets) + 1
            n_pieces = -(-doc_tokens // sequence_length)
            doc_indices = np.repeat(np.arange(len(n_pieces)), n_pieces)
            starts = concat_ranges(np.zeros_like(n_pieces), n_pieces) * sequence_length
            lengths = np.minimum(doc_tokens[doc_indices] - starts, sequence_length)
            piece_ids = from_byte_buffer(
                ids.view(np.uint8), lengths_to_offsets(lengths) * ID_TYPE.itemsize
            ).cast(pa.binary())
            yield pa.record_batch(
                [
                    batch["doc_id"][row_slice].take(doc_indices),
                    starts,
                    lengths,
                    piece_ids,
                    doc_tokens[doc_indices],
                ],
                names=["doc_id", "start", "length", "ids", "doc_tokens"],
            )


@lru_cache(maxsize=1)
def byte_level_encoder(definition: bytes) -> WordCache:
    """Build a caching encoder that produces the same ids as the tokenizer.

    Texts are split into words only for plain byte-level tokenizers.
    """
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not any(
            token.lstrip
            or token.rstrip
            or not token.content.isascii()
            or set(token.content) & set(" \n,.")
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )

    def encode_texts(texts: list[str]) -> list[bytes]:
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]

    if not is_plain_byte_level:
        return WordCache(lambda data: np.empty(0, np.int64), encode_texts)
    # Each character of a byte-level token represents one byte.
    token_byte_lengths = np.array(
        [
            len(tokenizer.id_to_token(token_id) or "")
            for token_id in range(tokenizer.get_vocab_size())
        ]
    )

    def encode_words(words: list[str]) -> list[bytes]:
        # One call per word would be twice as slow, so encode words in groups and split the ids by byte offset.
        groups = [
            words[start : start + _GROUP_WORDS]
            for start in range(0, len(words), _GROUP_WORDS)
        ]
        encodings = tokenizer.encode_batch_fast(
            groups, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.concatenate([encoding.ids for encoding in encodings])
        word_offsets = lengths_to_offsets([len(word.encode()) for word in words])
        return ids_by_word(
            ids,
            np.searchsorted(lengths_to_offsets(token_byte_lengths[ids]), word_offsets),
        )

    return WordCache(_byte_level_word_starts, encode_words)


def _byte_level_word_starts(data: np.ndarray) -> np.ndarray:
    """Return offsets where the byte-level regex always splits.

    These are spaces or newlines after non-whitespace, and commas or periods after a lowercase ASCII letter.
    """
    spaces = np.flatnonzero((data[3:] == ord(" ")) | (data[3:] == ord("\n"))) + 3
    # Non-ASCII whitespace is either two bytes with lead byte 0xC2, or three with a lead byte from 0xE1 to 0xE3.
    after_space = (
        (data[spaces - 1] <= 0x20)
        | (data[spaces - 2] == 0xC2)
        | np.isin(data[spaces - 3], range(0xE1, 0xE4))
    )
    punctuation = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    after_letter = (data[punctuation - 1] >= ord("a")) & (
        data[punctuation - 1] <= ord("z")
    )
    return np.concatenate([spaces[~after_space], punctuation[after_letter]])
