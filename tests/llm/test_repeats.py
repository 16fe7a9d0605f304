"""Test suffix arrays against a naive sort, and repeated spans against brute-force sliding-window counts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltlake.llm import repeat_shards
from smeltlake.llm.repeats import (
    remove_repeats,
    repeated_spans,
    repeated_string_removal,
)
from smeltlake.llm.suffix_array import lcp_array, merge_runs, suffix_array
from tests.llm.corpora import (
    collect_by_doc_id,
    corpus,
    generate_text,
    read_sample_texts,
    make_dirty_documents,
    with_edge_case_texts,
)
from tests.support import assert_same_rows

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"ab" * 20, b"\xff" * 9, b"\0" * 30])
).map(b"".join)


def reference_spans(texts: dict, width: int) -> dict[int, list[tuple[int, int]]]:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    window_counts = Counter(
        text[offset : offset + width]
        for text in encoded.values()
        for offset in range(len(text) - width + 1)
    )
    spans = {doc_id: [] for doc_id in texts}
    for doc_id, text in encoded.items():
        for offset in range(len(text) - width + 1):
            if window_counts[text[offset : offset + width]] > 1:
                extends_last_span = spans[doc_id] and spans[doc_id][-1][1] >= offset
                spans[doc_id].append(
                    (
                        spans[doc_id].pop()[0] if extends_last_span else offset,
                        offset + width,
                    )
                )
    return spans


def between(text: str | None, spans: list[tuple[int, int]]) -> list[bytes]:
    bounds = [0, *(bound for span in spans for bound in span), None]
    return [
        (text or "").encode()[start:stop]
        for start, stop in zip(bounds[::2], bounds[1::2])
    ]


def assert_spans(spans_df, texts: dict, width: int) -> None:
    actual = {
        doc_id: [tuple(span.values()) for span in row["spans"]]
        for doc_id, row in collect_by_doc_id(spans_df).items()
    }
    assert actual == {
        doc_id: spans
        for doc_id, spans in reference_spans(texts, width).items()
        if spans
    }


@settings(deadline=None, database=None, max_examples=200)
@given(st.one_of(st.binary(max_size=60), REPETITIVE_BYTES))
def test_suffix_and_lcp_arrays_match_reference(text):
    content = np.frombuffer(text, np.uint8)
    order = suffix_array(content)
    assert order.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    expected = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip([len(text), *order], order)
    ]
    assert lcp_array(content, order).tolist() == expected


def test_merge_runs_returns_sorted_values_and_source_indices():
    merged, indices = merge_runs(
        [np.array([1, 5, 9]), np.array([0, 5]), np.array([2, 3, 10])]
    )
    assert (
        merged.tolist()
        == [0, 1, 2, 3, 5, 5, 9, 10]
        == np.array([1, 5, 9, 0, 5, 2, 3, 10])[indices].tolist()
    )


def test_excerpts_cover_each_window_once_and_identical_windows_share_anchor(
    monkeypatch,
):
    monkeypatch.setattr(repeat_shards, "CHUNK_WINDOWS", 700)
    texts = [
        generate_text(1, 300),
        "",
        "short",
        "x" * 900,
        generate_text(2, 20) + generate_text(1, 300),
        "y" * 50,
    ]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    covered, anchors = [], {}
    for excerpts in repeat_shards.extract_excerpts([batch], width=50):
        for doc_id, start, n_bytes, anchor, _ in zip(*excerpts.values()):
            for offset in range(start, start + n_bytes - 49):
                covered.append((doc_id, offset))
                assert (
                    anchors.setdefault(
                        texts[doc_id].encode()[offset : offset + 50], anchor
                    )
                    == anchor
                )
    assert covered == [
        (doc_id, offset)
        for doc_id, text in enumerate(texts)
        for offset in range(len(text.encode()) - 49)
    ]


def test_repeated_spans_match_reference_on_edge_cases(strained):
    passage = (
        generate_text(1, 200)
        .encode()[:400]
        .decode(errors="ignore")
        .replace("é", "e")
        .replace("ü", "u")
    )
    threshold_cases = [
        f"<{passage[:200]}>",
        f"[{passage[:200]}]",
        f"({passage[190:389]})",
        f"|{passage[190:389]}|",
    ]
    split_across_docs = [
        "1" + passage[::-1][:150],
        passage[::-1][150:300],
        "2" + passage[::-1][:150],
        passage[::-1][150:300],
    ]
    repeated_texts = [
        generate_text(2, 60) + generate_text(3, 40) + generate_text(2, 60),
        "ab" * 101,
        "cd" * 100 + "c",
        generate_text(4, 80),
        generate_text(4, 80),
    ]
    texts = with_edge_case_texts(
        [*threshold_cases, *split_across_docs, *repeated_texts]
    )
    assert_spans(
        repeated_spans(make_dirty_documents(corpus(strained, texts))), texts, 200
    )


def test_merges_frequent_passage_across_small_shards(strained):
    rng = random.Random(2)
    passage = generate_text(5, 7)
    texts = {
        doc_id: passage.join(generate_text(rng.randrange(150), 9) for _ in range(2))
        for doc_id in range(150)
    }
    assert_spans(
        repeated_spans(corpus(strained, texts), 70, shard_bytes=500, part_excerpts=10),
        texts,
        70,
    )


def test_remove_repeats_preserves_utf8_boundaries_and_schema(spark):
    passage = generate_text(1, 60)
    texts = {
        1: f"aé{passage}äb",
        2: f"cĩ{passage}öd",
        3: f" {passage}\n",
        4: None,
        5: "",
        6: "clean",
    }
    docs = make_dirty_documents(corpus(spark, texts))
    cleaned_df = remove_repeats(docs)
    assert cleaned_df.dtypes == docs.dtypes
    expected = [(1, "ab", 2), (2, "cd", 2), (4, None, 0), (5, "", 0), (6, "clean", 5)]
    assert_same_rows(cleaned_df.select("doc_id", "text", "n_chars"), expected)


def test_handles_empty_input_and_rejects_small_min_bytes(spark):
    assert remove_repeats(corpus(spark, {})).count() == 0
    with pytest.raises(ValueError, match="min_bytes"):
        repeated_spans(corpus(spark, {}), min_bytes=8)


def test_digests_match_reference_on_sample_corpus(spark, small_dir):
    texts, expected = read_sample_texts(small_dir), []
    for doc_id, spans in reference_spans(texts, 200).items():
        n_bytes = len(texts[doc_id].encode())
        deduplicated = b"".join(between(texts[doc_id], spans))
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(deduplicated),
                len(spans),
                hashlib.sha256(deduplicated).hexdigest(),
            )
        )
    assert_same_rows(repeated_string_removal(spark, small_dir), expected)
