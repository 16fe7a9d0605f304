"""Test that bin completion finds optimal packings and that sequence packing preserves every token."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import chain

from hypothesis import given, settings
from hypothesis import strategies as st

from smeltlake.llm.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    pack,
)
from smeltlake.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_chunks,
    packed_pieces,
)
from smeltlake.llm.tokens import word_vocabulary
from tests.llm.corpora import (
    corpus,
    generate_text,
    read_sample_texts,
    make_dirty_documents,
    with_edge_case_texts,
)
from tests.llm.test_token_store import checksum, reference_token_ids
from tests.support import assert_same_rows, records


def compute_min_bins(sizes: list[int], capacity: int) -> int:
    """Return the minimum bin count over all item orderings, using dynamic programming over subsets."""
    best = [(0, capacity)]
    for subset in range(1, 1 << len(sizes)):
        transitions = [
            (*best[subset ^ 1 << item], size)
            for item, size in enumerate(sizes)
            if subset >> item & 1
        ]
        best.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for n, load, size in transitions
            )
        )
    return best[-1][0]


def assert_valid_bins(bins, sizes, capacity) -> None:
    assert sorted(chain.from_iterable(bins)) == sorted(sizes) and all(
        0 < sum(items) <= capacity for items in bins
    )


def assert_packed(chunks: list[dict], texts: dict, capacity: int) -> int:
    expected = set()
    for doc_id, text in texts.items():
        ids = reference_token_ids(text)
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            expected.add((doc_id, chunk_index, start, len(chunk), checksum(chunk)))
    actual = [
        (row["doc_id"], row["piece"], row["start"], row["length"], row["ids_crc32"])
        for row in chunks
    ]
    assert sorted(actual) == sorted(expected)

    sequence_lengths = defaultdict(int)
    for row in sorted(chunks, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.one_of(
        st.lists(st.integers(1, 30), max_size=10),
        st.lists(st.integers(6, 16), min_size=6, max_size=11),
    )
)
def test_pack_minimizes_bin_count(sizes):
    bins = pack(sizes, 30, max_steps=10**6)
    assert_valid_bins(bins, sizes, 30)
    assert bin_count_lower_bound(sizes, 30) <= len(bins) == compute_min_bins(sizes, 30)


def test_pack_outperforms_best_fit_when_every_bin_must_be_full():
    rng, n_improved = random.Random(1), 0
    for _ in range(20):
        pairs = [(rng.randint(26, 45), rng.randint(26, 35)) for _ in range(8)]
        sizes = [size for pair in pairs for size in (*pair, 100 - sum(pair))]
        assert len(pack(sizes, 100, max_steps=10**6)) == 8
        n_improved += len(best_fit_decreasing(sizes, 100)) > 8
    assert n_improved > 15


def test_pack_is_no_worse_than_best_fit_at_step_limit():
    rng = random.Random(2)
    sizes = [rng.randint(250, 500) for _ in range(600)]
    for max_steps in (0, 50, 5000):
        bins = pack(sizes, 1000, max_steps)
        assert_valid_bins(bins, sizes, 1000)
        assert len(bins) <= len(best_fit_decreasing(sizes, 1000))


def test_packs_edge_cases_losslessly_regardless_of_partitioning(strained):
    texts = with_edge_case_texts(
        generate_text(seed % 30, 3 * (seed % 30)) for seed in range(90)
    )

    def chunk_and_pack(docs):
        return pack_chunks(
            chunk_documents(docs, word_vocabulary(), 128), 128, shard_pieces=200
        )

    packed_df = chunk_and_pack(make_dirty_documents(corpus(strained, texts)))
    chunks = records(packed_df)
    assert_packed(chunks, texts, 128)
    assert_same_rows(packed_df, chunk_and_pack(corpus(strained, texts).coalesce(1)))

    ids_by_position = {
        (row["sequence_id"], row["offset"]): row["ids"] for row in chunks
    }
    for sequence in records(assemble_sequences(packed_df)):
        assert sequence["ids"] == b"".join(
            ids_by_position.pop((sequence["sequence_id"], offset))
            for offset in sequence["offsets"]
        )
    assert not ids_by_position


def test_document_at_exact_capacity_is_not_split(spark):
    chunks_df = chunk_documents(
        corpus(spark, {1: "a " * 7, 2: "a " * 8}), word_vocabulary(), capacity=8
    )
    assert_same_rows(
        chunks_df.select("doc_id", "piece", "start", "length"),
        [(1, 0, 0, 8), (2, 0, 0, 8), (2, 1, 8, 1)],
    )


def test_empty_input_returns_no_chunks(spark):
    assert (
        pack_chunks(chunk_documents(corpus(spark, {}), word_vocabulary())).count() == 0
    )


def test_sample_corpus_packs_into_minimum_number_of_sequences(spark, medium_dir):
    chunks = records(packed_pieces(spark, medium_dir))
    assert assert_packed(chunks, read_sample_texts(medium_dir), 4096) == -(
        -sum(row["length"] for row in chunks) // 4096
    )
