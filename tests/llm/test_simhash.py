"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
import re
from itertools import combinations, pairwise

import pytest
from xxhash import xxh64_intdigest

from byline.llm.link_groups import label_components
from byline.llm.simhash import (
    builtin_simhashes,
    covering_masks,
    drop_near_duplicates,
    near_duplicate_groups,
    simhash,
    spanning_links,
)
from tests.comparing import assert_same_rows, collect_sorted
from tests.llm.corpus import EDGE_CASE_DOCS, documents, prose
from tests.samples import make_df


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def fingerprint(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1))
        if words
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def min_component_labels(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
@pytest.mark.parametrize("fixed", [0, -(1 << 9)])
def test_masks_cover_all_bit_differences_within_max_distance(max_distance, fixed):
    masks = covering_masks(max_distance, fixed)
    free_bits = [1 << bit for bit in range(64) if not fixed >> bit & 1]
    assert all(mask != fixed and mask & fixed == fixed for mask in masks)
    assert all(
        any(not mask & sum(bits) for mask in masks)
        for bits in combinations(free_bits, max_distance)
    )


@pytest.mark.parametrize("max_distance, bucket_size", [(2, 256), (2, 4), (3, 16)])
def test_spanning_links_match_brute_force_components(spark, max_distance, bucket_size):
    rng, hashes = random.Random(5), set()
    for _ in range(3):
        centre, noisy_bits = rng.getrandbits(64), [63, *rng.sample(range(63), 17)]
        hashes |= {
            to_signed_int64(
                centre
                ^ sum(1 << bit for bit in rng.sample(noisy_bits, rng.randint(0, 7)))
            )
            for _ in range(200)
        }
    fingerprints_df = make_df(
        spark, [(value,) for value in hashes], "fingerprint bigint"
    )
    expected = min_component_labels(hashes, pairs_within_distance(hashes, max_distance))
    assert 3 < len(set(expected.values())) < len(hashes)
    assert (
        min_component_labels(
            hashes, spanning_links(fingerprints_df, max_distance, bucket_size).collect()
        )
        == expected
    )


@pytest.mark.parametrize("links_per_task", [10_000, 60])
def test_components_are_independent_of_edge_partitioning(spark, links_per_task):
    nodes = random.Random(3).sample(range(-1000, 1000), 400)
    edges = [
        *pairwise(nodes[:200]),
        *((nodes[200], dst) for dst in nodes[200:300]),
        *zip(nodes[300:350], nodes[350:]),
    ]
    labels = label_components(
        make_df(spark, edges + edges[:9], "a bigint, b bigint"), links_per_task
    ).collect()
    assert len(labels) == 400 and len({row.component for row in labels}) == 52
    assert min_component_labels(nodes, labels) == min_component_labels(nodes, edges)


def test_groups_exact_duplicates_near_duplicates_and_edge_case_rows(spark, as_if_large):
    article = prose(0, 1500)
    rows = [(i, f"{article} edit{i}") for i in range(20, 30)]
    rows += [(i, prose(1)) for i in range(100, 160)]
    rows += [
        (1, "Two Words"),
        (2, "two\n\nwords "),
        (3, "É a b c"),
        (4, "é a b c"),
        (-5, prose(9007)),
        *EDGE_CASE_DOCS,
    ]
    hashes = {text: fingerprint(text) for _, text in rows}
    labels = min_component_labels(
        hashes.values(), pairs_within_distance(set(hashes.values()), 2)
    )
    assert len(set(labels.values())) < len(labels)
    min_ids = {
        labels[hashes[text]]: doc_id
        for doc_id, text in sorted((row for row in rows if row[0]), reverse=True)
    }
    expected = [
        (doc_id, hashes[text], min_ids[labels[hashes[text]]]) for doc_id, text in rows
    ]
    assert_same_rows(
        near_duplicate_groups(documents(spark, rows, ["fingerprint", "component_id"])),
        expected,
    )


def test_drop_near_duplicates_keeps_lowest_doc_id_per_group(spark):
    rows = [
        (3, "a b c"),
        (2, "A B C"),
        (2, "A B C"),
        (4, None),
        (5, ""),
        (6, "other"),
        (None, "a b c"),
    ]
    docs = documents(spark, rows, ["later_id"])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(2,), (2,), (4,), (6,), (None,)]
    )


def test_empty_input(spark):
    assert collect_sorted(near_duplicate_groups(documents(spark, []))) == []


def test_builtin_simhashes_match_simhash(spark):
    texts = [text for _, text in EDGE_CASE_DOCS] + [
        "One",
        "Two WORDS",
        "ÄRGER im Büro",
        "Just four words here",
    ]
    docs = documents(spark, list(enumerate(texts)))
    assert dict(builtin_simhashes(docs, "doc_id").collect()) == dict(
        docs.select("doc_id", simhash("text")).collect()
    )
