"""Test exact nearest-neighbor search and k-NN toxicity classification on held-out documents."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from smeltlake.llm.arrays import sizes_to_offsets
from smeltlake.llm.block_max import BlockMaxIndex
from smeltlake.llm.toxicity import score_toxicity, toxicity_scores, train_toxicity_model
from smeltlake.session import create_small_df
from tests.llm.corpora import (
    collect_by_doc_id,
    corpus,
    split_normalized_words,
    generate_text,
    read_sample_table,
    make_dirty_documents,
    with_edge_case_texts,
)

LABEL_SCHEMA = "doc_id long, toxic int"
# Made-up insults.
INSULTS = ["grobnik", "snarf", "blerg", "ÉKLOP"]


def generate_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"{generate_text(seed * 10 + part, 30)} {rng.choice(INSULTS)}!"
        for part in range(3)
    )


@pytest.mark.parametrize("block", [1, 8, 1000])
def test_index_top_k_matches_brute_force_including_ties(block):
    rng = np.random.default_rng(block)
    vectors = (
        rng.integers(1, 4, (400, 30))
        * (rng.random((400, 30)) < np.linspace(0.5, 0, 30))
        * 1.0
    )
    examples, queries = vectors[:300], vectors[300:]
    index = BlockMaxIndex(
        examples.nonzero()[1],
        examples[examples > 0],
        sizes_to_offsets((examples > 0).sum(1)),
        30,
        block,
    )
    for query in queries:
        scores = examples @ query
        expected = np.argsort(-scores, kind="stable")[
            : min(7, np.count_nonzero(scores))
        ]
        actual, actual_scores = index.search(np.flatnonzero(query), query[query > 0], 7)
        assert (actual.tolist(), actual_scores.tolist()) == (
            expected.tolist(),
            scores[expected].tolist(),
        )


def test_flags_toxic_documents_with_evidence_but_not_edge_cases(strained):
    single_insult_text = f"{generate_text(5, 5000)} snarf"
    base_texts = [
        generate_toxic_text(n) if n % 5 == 0 else generate_text(n, 90)
        for n in range(1, 300)
    ]
    texts = with_edge_case_texts(
        [*base_texts, single_insult_text, generate_toxic_text(5)]
    )
    is_toxic = {doc_id: (text or "").endswith("!") for doc_id, text in texts.items()}
    train_ids = list(texts)[:200]
    labels = [(doc_id, int(is_toxic[doc_id])) for doc_id in train_ids * 2] + [
        (None, 1),
        (10**9, 1),
        (train_ids[0], None),
    ]
    docs = make_dirty_documents(corpus(strained, texts))
    model = train_toxicity_model(
        docs, create_small_df(strained, labels, LABEL_SCHEMA), max_examples=180
    )
    assert len(model.doc_ids) == 180 and {word.lower() for word in INSULTS} <= set(
        model.space.terms.to_pylist()
    )

    predictions = collect_by_doc_id(score_toxicity(docs, model))
    assert {
        doc_id: bool(row["predicted"]) for doc_id, row in predictions.items()
    } == is_toxic
    assert len(
        {(texts[doc_id], row["score"]) for doc_id, row in predictions.items()}
    ) == len(set(texts.values()))

    terms = model.space.terms.to_pylist()
    tokenized_docs = [
        split_normalized_words((text or "").lower()) for text in texts.values()
    ]
    counts = np.array(
        [
            [
                1 + sum(word not in terms for word in doc_words),
                *map(doc_words.count, terms),
            ]
            for doc_words in tokenized_docs
        ]
    )
    idf = 1 + np.log((1 + len(texts)) / (1 + np.count_nonzero(counts, axis=0)))
    tfidf = (counts > 0) * (1 + np.log(np.maximum(counts, 1))) * idf
    vectors = dict(zip(texts, tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True)))
    for doc_id, row in predictions.items():
        top_similarities = sorted(
            (vectors[doc_id] @ vectors[example_id] for example_id in model.doc_ids),
            reverse=True,
        )[:10]
        assert [neighbor["cosine"] for neighbor in row["evidence"]] == pytest.approx(
            top_similarities
        )
        assert all(
            neighbor["is_toxic"] == is_toxic[neighbor["doc_id"]]
            for neighbor in row["evidence"]
        )


def test_untrained_model_flags_nothing_and_empty_input_returns_no_scores(spark):
    model = train_toxicity_model(
        corpus(spark, {}), create_small_df(spark, [], LABEL_SCHEMA)
    )
    assert tuple(score_toxicity(corpus(spark, {1: "text"}), model).first()) == (
        1,
        0.5,
        0,
        [],
    )
    assert score_toxicity(corpus(spark, {}), model).count() == 0


def test_held_out_sample_scores_are_accurate_and_calibrated(spark, large_dir):
    predictions = collect_by_doc_id(toxicity_scores(spark, large_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in predictions.items()
    )
    labels = [
        row
        for row in read_sample_table(large_dir, "labels")
        if predictions[row["doc_id"]]["held_out"]
    ]
    is_toxic = np.array([row["toxic"] == 1 for row in labels])
    scores = np.array([predictions[row["doc_id"]]["score"] for row in labels])
    assert (scores[is_toxic] >= 0.7).mean() > 0.85 and (
        scores[~is_toxic] >= 0.7
    ).mean() < 0.01
    assert abs(scores.mean() - is_toxic.mean()) < 0.02
