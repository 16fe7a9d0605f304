"""Test MinHash near-duplicate grouping against all-pairs Jaccard similarity of shingle sets."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from smeltlake.llm.minhash import MinHash
from smeltlake.llm.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
    near_duplicate_groups,
)
from smeltlake.llm.stars import find_components
from smeltlake.session import create_small_df
from tests.llm.corpora import (
    corpus,
    lower,
    generate_text,
    read_sample_texts,
    split_on_whitespace,
    make_dirty_documents,
    with_edge_case_texts,
)
from tests.support import assert_same_rows


def shingles(text: str | None, width: int) -> set[tuple]:
    words = split_on_whitespace(lower(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_connected_components(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def reference_duplicate_groups(texts: dict, width: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}

    def is_near_duplicate(left: set, right: set) -> bool:
        passes_size_filter = (
            0 < 80 * max(len(left), len(right)) <= 100 * min(len(left), len(right))
        )
        return passes_size_filter and 100 * len(left & right) >= 80 * len(left | right)

    roots = find_connected_components(
        shingle_sets,
        [
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if is_near_duplicate(shingle_sets[a], shingle_sets[b])
        ],
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def numbered_words(*spans: range) -> str:
    return " ".join(f"w{number}" for span in spans for number in span)


def test_signature_agreement_estimates_jaccard_similarity():
    minhash = MinHash(shingle_words=1)
    texts = [
        numbered_words(range(start, start + 90))
        for base in range(0, 30_000, 100)
        for start in (base, base + 10)
    ]
    signatures = minhash.signatures(*minhash.shingle_sets(pa.array(texts)))
    agreement = (signatures[::2] == signatures[1::2]).mean(1)
    assert abs(agreement.mean() - 0.8) < 0.005 and agreement.std() < 1.15 * np.sqrt(
        0.8 * 0.2 / minhash.size
    )


def test_finds_connected_components_of_path_and_star_graphs(strained):
    nodes = random.Random(3).sample(range(-500, 500), 400)
    edges = [
        *zip(nodes[:40], nodes[1:41]),
        *((nodes[50], node) for node in nodes[50:300]),
        (nodes[350], nodes[351]),
    ]
    expected = [
        (node, root)
        for node, root in find_connected_components(nodes, edges).items()
        if node != root
    ]
    assert_same_rows(
        find_components(create_small_df(strained, edges, "one long, other long")),
        expected,
    )


def test_groups_match_reference_on_edge_cases_large_clusters_and_chains(strained):
    text = generate_text(1, 200)
    large_cluster = (
        [text] * 60
        + [f"{text} {number}" for number in range(60)]
        + [text.replace("a", "A").replace(" ", "\t ")]
    )
    chain = [numbered_words(range(start, start + 100)) for start in range(0, 60, 10)]
    at_threshold = [numbered_words(range(1000, 1000 + size)) for size in (14, 12)]
    below_threshold = [numbered_words(range(2000, 2000 + size)) for size in (104, 83)]
    texts = with_edge_case_texts(
        [
            *large_cluster,
            *chain,
            *at_threshold,
            *below_threshold,
            "ONE",
            "one two",
            None,
            "",
        ]
    )
    groups_df = group_near_duplicates(make_dirty_documents(corpus(strained, texts)))
    assert_same_rows(groups_df, reference_duplicate_groups(texts, 5))


def test_finds_duplicates_when_first_document_in_bucket_has_no_match(spark):
    """With one single-row band, texts with the same minimum hash share a bucket, the only source of candidate pairs."""
    minhash = MinHash(shingle_words=1, bands=1, band_rows=1)
    rng = random.Random(4)
    suffix_starts = (rng.randrange(100, 300) for _ in range(150))
    texts = [
        numbered_words(range(50), range(start, start + 12)) for start in suffix_starts
    ]
    min_hashes = minhash.signatures(
        *minhash.shingle_sets(pa.array([numbered_words(range(50)), *texts]))
    ).ravel()
    bucket_texts = dict(
        enumerate(
            text
            for text, hash_value in zip(texts, min_hashes[1:])
            if hash_value == min_hashes[0]
        )
    )

    expected = reference_duplicate_groups(bucket_texts, 1)
    assert (
        len(bucket_texts) > 40
        and 2
        < sum(is_canonical for *_, is_canonical in expected)
        < len(set(bucket_texts.values())) / 2
    )
    assert_same_rows(
        group_near_duplicates(corpus(spark, bucket_texts), minhash, block_docs=8),
        expected,
    )


def test_empty_input_returns_no_documents(spark):
    assert drop_near_duplicates(corpus(spark, {})).count() == 0


def test_groups_match_reference_on_sample_corpus(spark, medium_dir):
    assert_same_rows(
        near_duplicate_groups(spark, medium_dir),
        reference_duplicate_groups(read_sample_texts(medium_dir), 2),
    )
