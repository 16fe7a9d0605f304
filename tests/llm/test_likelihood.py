"""Test likelihood scores against reference context-tree weighting (CTW) and unigram models."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from smeltlake.llm.likelihood import likelihood_scores, score_likelihood
from tests.llm.corpora import (
    collect_by_doc_id,
    corpus,
    lower,
    generate_text,
    read_sample_table,
    read_sample_texts,
    split_on_whitespace,
    make_dirty_documents,
    with_edge_case_texts,
)


def get_bit_contexts(text: str | None, depth: int) -> list[tuple[str, bytes, int]]:
    """Return (bit prefix within the byte, preceding bytes in reverse, bit) for each bit of the text and its end marker."""
    padded = b"\xff" * depth + lower(text).encode() + b"\xff"
    byte_contexts = [
        (f"{padded[pos]:08b}", padded[pos - depth : pos][::-1])
        for pos in range(depth, len(padded))
    ]
    return [
        (bits[:bit_index], context, int(bits[bit_index]))
        for bits, context in byte_contexts
        for bit_index in range(8)
    ]


def compute_weighted_probability(
    events: list[tuple[bytes, int]], level: int, depth: int
) -> Fraction:
    """Compute the CTW probability of a bit sequence as an exact fraction, using the recursive definition."""
    kt_estimate = Fraction(1)
    bit_counts = [0, 0]
    children = defaultdict(list)
    for context, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * sum(bit_counts) + 2)
        bit_counts[bit] += 1
        children[context[level : level + 1]].append((context, bit))
    if level == depth:
        return kt_estimate
    return (
        kt_estimate
        + math.prod(
            compute_weighted_probability(child, level + 1, depth)
            for child in children.values()
        )
    ) / 2


def assert_unigram_scores(scores: dict, texts: dict, train_ids: set[int]) -> None:
    tokens = {
        doc_id: [*split_on_whitespace(lower(text)), None]
        for doc_id, text in texts.items()
    }
    counts = Counter(token for doc_id in train_ids for token in tokens[doc_id])
    n_train_tokens = counts.total()
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    assert scores.keys() == texts.keys()
    for doc_id, row in scores.items():
        token_counts = [counts[token] for token in tokens[doc_id]]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            len(token_counts),
            np.count_nonzero(token_counts),
            n_train_tokens,
        )
        assert row["base_score"] == pytest.approx(
            math.fsum(math.log10((n + 0.1) / smoothed_total) for n in token_counts),
            abs=1e-7,
        )


@pytest.mark.parametrize(("depth", "common_terms"), [(0, 0), (3, 20)])
def test_ctw_scores_match_reference(spark, depth, common_terms):
    texts = {
        1: "Abracadabra abra",
        2: "cadabra é",
        3: None,
        4: "a" * 40,
        5: "abra",
        6: "zébra\x00",
        7: "",
    }
    train_events = defaultdict(list)
    for bit_prefix, *event in (
        bit_context
        for doc_id in range(1, 5)
        for bit_context in get_bit_contexts(texts[doc_id], depth)
    ):
        train_events[bit_prefix].append(tuple(event))

    scores = collect_by_doc_id(
        score_likelihood(corpus(spark, texts), col("doc_id") < 5, depth, common_terms)
    )
    assert_unigram_scores(scores, texts, {1, 2, 3, 4})
    for doc_id, text in texts.items():
        bit_contexts = get_bit_contexts(text, depth)
        log10_p = math.fsum(
            math.log10(
                compute_weighted_probability(
                    [*train_events[prefix], tuple(event)], 0, depth
                )
                / compute_weighted_probability(train_events[prefix], 0, depth)
            )
            for prefix, *event in bit_contexts
        )
        assert scores[doc_id]["score"] == pytest.approx(log10_p, abs=1e-7)
        assert scores[doc_id]["bits_per_byte"] == pytest.approx(
            -log10_p * math.log2(10) / (len(bit_contexts) / 8)
        )


def test_scores_edge_cases_and_gives_duplicates_equal_scores(strained):
    texts = with_edge_case_texts(generate_text(seed % 10, 80) for seed in range(20))
    scores = collect_by_doc_id(
        score_likelihood(
            make_dirty_documents(corpus(strained, texts)),
            col("doc_id") % 3 != 0,
            common_terms=100,
        )
    )
    assert_unigram_scores(scores, texts, {doc_id for doc_id in texts if doc_id % 3})
    score_by_text = {
        text or "": scores[doc_id]["score"] for doc_id, text in texts.items()
    }
    assert all(
        scores[doc_id]["score"] == pytest.approx(score_by_text[text or ""])
        for doc_id, text in texts.items()
    )


def test_untrained_model_scores_eight_bits_per_byte_and_empty_input_returns_no_scores(
    spark,
):
    untrained_row = score_likelihood(
        corpus(spark, {1: "text"}), lit(None).cast("boolean"), depth=1
    ).first()
    assert (untrained_row.bits_per_byte, untrained_row.base_score) == pytest.approx(
        (8, 0)
    )
    assert score_likelihood(corpus(spark, {}), lit(True), depth=1).count() == 0


def test_held_out_sample_documents_have_low_bits_per_byte(spark, medium_dir):
    scores = collect_by_doc_id(likelihood_scores(spark, medium_dir))
    texts = read_sample_texts(medium_dir)
    train_ids = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10}
    assert {
        doc_id for doc_id, row in scores.items() if not row["held_out"]
    } == train_ids
    assert_unigram_scores(scores, texts, train_ids)

    high_quality_ids = {
        row["doc_id"]
        for row in read_sample_table(medium_dir, "labels")
        if row["quality"]
    }
    assert (
        np.median(
            [scores[doc_id]["bits_per_byte"] for doc_id in high_quality_ids - train_ids]
        )
        < 3
    )
