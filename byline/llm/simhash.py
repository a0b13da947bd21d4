"""Near-duplicate detection using SimHash (Charikar, STOC 2002) and covering LSH (Pagh, SODA 2016)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    lit,
    map_from_arrays,
    sequence,
    size,
    transform,
    translate,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from byline.llm.batches import add_package_to_worker_path, map_texts
from byline.llm.expressions import let, unique_column_name, split_words
from byline.llm.link_groups import label_components
from byline.operators.joins import skew_join
from byline.sources.workspace import materialize, materialize_with_metrics

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SHINGLE_SEED = 42
N_BITS = 64
# Buckets with more distinct fingerprints than this are split further instead of being compared in one task.
BUCKET_SIZE = 256


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and the component id is the smallest
    ``doc_id`` in the connected component. There are no false negatives. Only fingerprints are shuffled, and they
    are deduplicated first, so the cost of a huge group depends only on its distinct fingerprints.

    Texts are not truncated. Null and blank texts have fingerprint zero, which is matched like any other. Each input
    row produces one output row, including duplicates and null ids; a component with only null ids gets a null id.
    Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = label_components(spanning_links(distinct, max_distance)).toDF(
        "fingerprint", "component"
    )
    labelled = materialize(distinct.join(components, "fingerprint", "left"))
    connected = labelled.filter("component IS NOT NULL")
    min_ids = connected.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    ids = skew_join(connected, min_ids, "component").select(
        "fingerprint", "component_id"
    )
    singletons = labelled.filter("component IS NULL").select("fingerprint", "first_id")
    return skew_join(fingerprints, ids.union(singletons), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each near-duplicate group, preserving all columns.

    Documents are identified by id, so all rows that share a retained id are kept, as are rows with a null id.
    """
    id_col = unique_column_name(docs, "later_id")
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    ids = groups.groupBy(col("doc_id").alias(id_col)).agg(
        expr("every(doc_id != component_id) AS is_copy")
    )
    # The number of duplicates grows with the corpus, so use a sort-merge join rather than a broadcast.
    duplicate_ids = materialize(ids.filter("is_copy").select(id_col)).hint("merge")
    return docs.join(duplicate_ids, col("doc_id") == col(id_col), "left_anti")


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a signed 64-bit SimHash, setting each bit that is set in more than half of the word shingle hashes.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _fingerprint(doc, shingle_words)
                for doc in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return map_texts(text, fingerprint_batch, "bigint")


def builtin_simhashes(texts: DataFrame, key: str) -> DataFrame:
    """Compute the :func:`simhash` of ``text`` as ``fingerprint`` per unique ``key``, without Python workers."""

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - SHINGLE_WORDS + 1, lit(1)))
        # Spark's fixed xxhash64 seed equals SHINGLE_SEED.
        hashes = transform(
            starts,
            lambda start: xxhash64(
                array_join(F.slice(words, start, SHINGLE_WORDS), " ")
            ),
        )
        return when(size(words) > 0, hashes).otherwise(array(_long_literal(0)))

    words = split_words(translate("text", ascii_uppercase, ascii_lowercase))
    shingles = texts.select(
        key, explode_outer(let(words, hash_shingles)).alias("shingle")
    )
    # Each sum packs the counters for two bit positions, one in each 32-bit half.
    half = N_BITS // 2
    sums = array(
        *(
            expr(f"sum(shiftrightunsigned(shingle, {bit}) & {1 << half | 1})")
            for bit in range(half)
        )
    )
    votes = f"shiftrightunsigned(sums[bit % {half}], bit - bit % {half}) & {(1 << half) - 1}"
    add_bit = (
        f"(bits, bit) -> bits | shiftleft(bigint(2 * ({votes}) > n_shingles), bit)"
    )
    bit_counts = shingles.groupBy(key).agg(
        sums.alias("sums"), count("*").alias("n_shingles")
    )
    return bit_counts.select(
        key,
        expr(f"aggregate(sequence(0, {N_BITS - 1}), 0L, {add_bit})").alias(
            "fingerprint"
        ),
    )


def covering_masks(max_distance: int, fixed_mask: int = 0) -> list[int]:
    """Build masks that extend ``fixed_mask`` such that any ``max_distance`` free bits are all excluded by some mask.

    Each free bit is assigned a non-zero vector of ``max_distance + 1`` bits, and the mask for a vector v contains
    the bits whose vector has an odd dot product with v. No ``max_distance`` vectors can span that space, so some v
    is orthogonal to all of them. Unit vectors are assigned first so that every mask gains at least one bit.
    """
    vectors = sorted(range(1, 2 ** (max_distance + 1)), key=int.bit_count)
    # The top bit is the sign bit, matching Spark's signed longs.
    free_bits = [
        value
        for value in (*(1 << bit for bit in range(N_BITS - 1)), -(1 << (N_BITS - 1)))
        if not fixed_mask & value
    ]
    return [
        fixed_mask
        + sum(
            bit
            for i, bit in enumerate(free_bits)
            if (vectors[i % len(vectors)] & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def spanning_links(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct fingerprints that give the same components as all matching pairs.

    Each covering mask defines one hash table. Members of an oversized bucket agree on its mask, so covering the
    remaining bits splits it without losing a pair within ``max_distance``. Each level more than halves the free bits.
    """
    if not 0 <= max_distance < bucket_size.bit_length():
        raise ValueError(
            "max_distance must lie between 0 and the binary logarithm of bucket_size"
        )
    add_package_to_worker_path()
    bucket_key = ["mask", "masked"]
    pending, masks, levels = (
        fingerprints.select("fingerprint", _long_literal(0).alias("mask")),
        [0],
        [],
    )
    while masks:
        child_masks = map_from_arrays(
            array(*map(_long_literal, masks)),
            array(
                *(
                    array(*map(_long_literal, covering_masks(max_distance, mask)))
                    for mask in masks
                )
            ),
        )
        hashed = pending.select(
            "fingerprint", explode(child_masks[col("mask")]).alias("mask")
        )
        # Deduplicate because two parent masks can produce the same child mask.
        hashed = (hashed.distinct() if levels else hashed).withColumn(
            "masked", expr("fingerprint & mask")
        )
        candidates = skew_join(
            hashed, hashed.groupBy(*bucket_key).count().filter("count > 1"), bucket_key
        )
        is_oversized = col("count") > bucket_size
        candidates, metrics = materialize_with_metrics(
            candidates, masks=collect_set(when(is_oversized, col("mask")))
        )
        levels.append(
            candidates.filter(~is_oversized)
            .groupBy(*bucket_key)
            .agg(collect_list("fingerprint").alias("members"))
        )
        pending, masks = candidates.filter(is_oversized), list(metrics["masks"])
    buckets = reduce(DataFrame.union, levels).select("members")
    return buckets.mapInArrow(
        partial(_link_buckets, max_distance=max_distance), "a bigint, b bigint"
    ).distinct()


def _long_literal(value: int) -> Column:
    return lit(value).cast("bigint")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    # bytes.lower() and bytes.split() only handle ASCII letters and whitespace.
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
    votes = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, N_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(votes > len(hashes) // 2).view(np.int64)[0])


def _link_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Link each member to the minimum of its component within the bucket, producing fewer edges than members."""
    for batch in batches:
        edges = [np.empty((2, 0), np.int64)]
        for bucket in batch["members"]:
            members = np.sort(bucket.values.to_numpy())
            adjacency = (
                np.bitwise_count((members[:, None] ^ members).view(np.uint64))
                <= max_distance
            )
            labels, min_labels = None, np.arange(len(members))
            while not np.array_equal(labels, min_labels):
                labels = min_labels[min_labels]
                min_labels = np.where(adjacency, labels, len(members)).min(axis=1)
            edges.append(
                np.stack([members[labels], members])[:, members[labels] != members]
            )
        yield pa.record_batch(list(np.concatenate(edges, axis=1)), names=["a", "b"])
