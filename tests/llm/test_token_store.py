"""Test that token IDs round-trip through Simple-8b and the token store, and match the reference tokenizer."""

from __future__ import annotations

import os
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from smeltlake.llm import simple8b, tokens
from smeltlake.llm.token_store import (
    read_token_store,
    token_store_round_trip,
    write_token_store,
)
from smeltlake.llm.tokens import Vocabulary, word_vocabulary
from tests.llm.corpora import (
    collect_by_doc_id,
    corpus,
    generate_text,
    read_sample_texts,
    make_dirty_documents,
    with_edge_case_texts,
)

RUNS = st.lists(
    st.tuples(
        st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1)),
        st.integers(1, 300),
    )
)


@cache
def load_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def reference_token_ids(
    text: str | None, vocabulary: Vocabulary | None = None
) -> list[int]:
    vocabulary = vocabulary or word_vocabulary()
    return [
        *load_tokenizer(vocabulary.path)
        .encode(text or "", add_special_tokens=False)
        .ids,
        vocabulary.end_id,
    ]


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@settings(deadline=None, database=None, max_examples=150)
@given(
    RUNS,
    st.sampled_from([1, 8, 15, 60]),
    st.sampled_from([1, 7, 512]),
    st.integers(0, 900),
    st.integers(0, 2000),
)
def test_simple8b_round_trips_full_stream_and_slices(
    runs, max_code_bits, block_size, start, stop
):
    ids = np.array(
        [
            value
            for value, count in runs
            for _ in range(count if count > 150 else count % 3 + 1)
        ],
        np.uint32,
    )
    stream = simple8b.encode(ids, max_code_bits, block_size)
    assert simple8b.decode(stream).tolist() == ids.tolist()
    assert simple8b.decode(stream, start, stop).tolist() == ids[start:stop].tolist()


def test_simple8b_uses_densest_selector_and_escapes_large_ids():
    stream = simple8b.encode(np.array([0, 1, 2, 70_000, 4000], np.uint32))
    word = 11 << 60 | 1 | 2 << 12 | 3 << 24 | 0 << 36 | 4001 << 48
    index = np.array([0, 0, 1, 1], "<u4").tobytes()
    assert stream[16:] == index + word.to_bytes(8, "little") + (70_000).to_bytes(
        4, "little"
    )


def test_simple8b_rejects_corrupt_stream():
    stream = simple8b.encode(np.arange(1000, dtype=np.uint32))
    for corrupt_stream in (stream[:-5], stream[3:], b""):
        with pytest.raises(ValueError):
            simple8b.decode(corrupt_stream)


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.text(
            st.one_of(st.characters(codec="utf-8"), st.sampled_from(" \n\t's.ÁΣ"))
        ),
        min_size=1,
    )
)
def test_per_word_tokenization_matches_full_text_tokenization(texts):
    ids, offsets = word_vocabulary().encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(text) for text in texts
    ]


def test_word_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_BYTES", 4000)
    for seed in range(5):
        assert word_vocabulary().encode(pa.array([generate_text(seed, 90)]))[
            0
        ].tolist() == reference_token_ids(generate_text(seed, 90))


def test_stores_edge_cases_in_doc_id_order(strained, tmp_path):
    texts = with_edge_case_texts(generate_text(seed % 25, 150) for seed in range(40))
    write_token_store(
        make_dirty_documents(corpus(strained, texts)),
        str(tmp_path),
        word_vocabulary(),
        segment_ids=1500,
    )

    stored_rows = collect_by_doc_id(read_token_store(strained, str(tmp_path)))
    start = 0
    assert stored_rows.keys() == texts.keys()
    for doc_id in sorted(texts):
        ids = reference_token_ids(texts[doc_id])
        assert (
            stored_rows[doc_id]["start"],
            np.frombuffer(stored_rows[doc_id]["ids"], "<u4").tolist(),
        ) == (start, ids)
        start += len(ids)

    files = sorted((tmp_path / "segments").glob("*.parquet"))
    stored_doc_ids = [
        doc_id
        for file in files
        for segment_doc_ids in pq.read_table(file)["doc_ids"].to_pylist()
        for doc_id in segment_doc_ids
    ]
    assert len(files) > 1 and stored_doc_ids == sorted(texts)
    rows_in_range = collect_by_doc_id(
        read_token_store(strained, str(tmp_path), between=(30, 99))
    )
    assert rows_in_range == {
        doc_id: row for doc_id, row in stored_rows.items() if 30 <= doc_id <= 99
    }


def test_whitespace_preserving_tokenizer_encodes_full_text(spark, tmp_path):
    vocabulary = Vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=50256
    )
    write_token_store(
        corpus(spark, {1: "Two  spaces\n\nand lines"}), str(tmp_path), vocabulary
    )
    stored_row = read_token_store(spark, str(tmp_path)).first()
    assert np.frombuffer(stored_row.ids, "<u4").tolist() == reference_token_ids(
        "Two  spaces\n\nand lines", vocabulary
    )


def test_empty_input_writes_empty_store_that_is_not_overwritten(spark, tmp_path):
    write_token_store(corpus(spark, {}), str(tmp_path), word_vocabulary())
    assert read_token_store(spark, str(tmp_path)).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(corpus(spark, {1: "text"}), str(tmp_path), word_vocabulary())


def test_sample_corpus_round_trips(spark, small_dir):
    expected, start = {}, 0
    for doc_id, text in sorted(read_sample_texts(small_dir).items()):
        ids = reference_token_ids(text)
        expected[doc_id] = {
            "doc_id": doc_id,
            "start": start,
            "n_tokens": len(ids),
            "ids_crc32": checksum(ids),
        }
        start += len(ids)
    assert collect_by_doc_id(token_store_round_trip(spark, small_dir)) == expected
