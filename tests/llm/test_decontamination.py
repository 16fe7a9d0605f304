"""Test the prefix-filtered join against a brute-force n-gram search."""

from __future__ import annotations

import hashlib
import random

import pytest

from smeltlake.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_contamination,
)
from smeltlake.session import create_small_df
from tests.llm.corpora import (
    collect_by_doc_id,
    corpus,
    split_normalized_words,
    generate_text,
    read_sample_table,
    read_sample_texts,
    make_dirty_documents,
    with_edge_case_texts,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def build_ngram_index(items: list[tuple]) -> dict[tuple, set]:
    ngram_index = {}
    for item_id, text in items:
        words = split_normalized_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    return ngram_index


def reference_search(
    text: str | None, ngram_index: dict[tuple, set], percent: int = 100
) -> tuple[list[int], list[str]]:
    def meets_threshold(ngram: tuple, span: tuple) -> bool:
        shingle_size = min(3, len(ngram))
        matches = [
            ngram[i : i + shingle_size] == span[i : i + shingle_size]
            for i in range(len(ngram) - shingle_size + 1)
        ]
        return len(ngram) == len(span) and 100 * sum(matches) >= percent * len(matches)

    words, hit_positions, item_ids = split_normalized_words(text), set(), set()
    for length in {len(ngram) for ngram in ngram_index}:
        for start in range(len(words) - length + 1):
            span = tuple(words[start : start + length])
            for ngram in (
                {span} & ngram_index.keys()
                if percent == 100
                else [
                    candidate
                    for candidate in ngram_index
                    if meets_threshold(candidate, span)
                ]
            ):
                hit_positions.update(range(start, start + length))
                item_ids |= ngram_index[ngram]
    return sorted(hit_positions), sorted(str(item_id) for item_id in item_ids - {None})


def assert_contamination_matches(
    actual: dict, texts: dict, items: list[tuple], percent: int = 100
) -> None:
    expected = {
        doc_id: reference_search(text, build_ngram_index(items), percent)
        for doc_id, text in texts.items()
    }
    assert {
        doc_id: (row["hit_words"], row["item_ids"]) for doc_id, row in actual.items()
    } == {
        doc_id: result if result[0] else (None, None)
        for doc_id, result in expected.items()
    }
    assert all(
        row["n_words"] == len(split_normalized_words(texts[doc_id]))
        for doc_id, row in actual.items()
    )


@pytest.mark.parametrize("limit", [0, 1000])
def test_handles_edge_case_documents_and_benchmark_items(strained, limit):
    question = generate_text(1, 25)
    null_id_text = generate_text(2, 12)
    items = [
        (10, question),
        (10, question),
        (9, question),
        (3, "One"),
        (4, "it's 12"),
        (5, None),
        (6, "?!"),
    ]
    items += [(None, null_id_text), (7, "nul inside")]
    nine_words, ten_words = (
        " ".join(split_normalized_words(question)[5:end]) for end in (14, 15)
    )
    reformatted = question.replace(" ", " -\n").replace("a", "A")
    texts = with_edge_case_texts(
        [
            question,
            question,
            nine_words,
            ten_words,
            f"{generate_text(3, 900)} {reformatted}",
            null_id_text,
        ]
    )
    benchmark = create_small_df(strained, items, BENCHMARK_SCHEMA)
    broadcast_limits = {"max_broadcast_shingles": limit, "max_broadcast_ids": limit}
    actual = find_contamination(
        make_dirty_documents(corpus(strained, texts)), benchmark, **broadcast_limits
    )
    assert_contamination_matches(collect_by_doc_id(actual), texts, items)


@pytest.mark.parametrize("percent", [100, 60])
def test_finds_all_matches_with_high_frequency_words(spark, percent):
    rng = random.Random(5)
    texts = {
        doc_id: " ".join(rng.choices("ab", k=rng.randrange(60))) for doc_id in range(60)
    }
    items = [
        (item_id, " ".join(rng.choices("ab", k=rng.randint(7, 14))))
        for item_id in range(6)
    ]
    actual = find_contamination(
        corpus(spark, texts),
        create_small_df(spark, items, BENCHMARK_SCHEMA),
        containment_percent=percent,
    )
    assert_contamination_matches(collect_by_doc_id(actual), texts, items, percent)


def test_drop_contaminated_handles_empty_inputs(spark):
    assert (
        drop_contaminated(
            corpus(spark, {1: "text"}), create_small_df(spark, [], BENCHMARK_SCHEMA)
        ).count()
        == 1
    )
    assert (
        drop_contaminated(
            corpus(spark, {}), create_small_df(spark, [(1, "text")], BENCHMARK_SCHEMA)
        ).count()
        == 0
    )


def test_report_matches_reference_on_sample_corpus(spark, medium_dir):
    ngram_index = build_ngram_index(
        [tuple(row.values()) for row in read_sample_table(medium_dir, "benchmark")]
    )
    expected = {}
    for doc_id, text in read_sample_texts(medium_dir).items():
        hit_positions, item_ids = reference_search(text, ngram_index)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected[doc_id] = (
            doc_id,
            len(split_normalized_words(text)),
            len(hit_positions),
            len(item_ids),
            digest,
            bool(hit_positions),
        )
    report = collect_by_doc_id(contamination_report(spark, medium_dir))
    assert {doc_id: tuple(row.values()) for doc_id, row in report.items()} == expected
    assert any(row["contaminated"] for row in report.values())
