"""Test that tokenization and lowercasing in Spark match plain Python for ASCII and non-ASCII characters."""

from __future__ import annotations

from smeltlake.llm.corpus import (
    PLAIN_WORD_PATTERN,
    WHITESPACE_TOKEN_PATTERN,
    ascii_lower,
    documents,
    words,
)
from tests.llm.corpora import (
    collect_by_doc_id,
    corpus,
    lower,
    split_normalized_words,
    split_on_whitespace,
    with_edge_case_texts,
)


def test_tokenization_and_lowercasing_match_python_reference(spark):
    texts = with_edge_case_texts(
        f"Ab{chr(code_point)}Cd" for code_point in range(0x180)
    )
    tokenized = documents(corpus(spark, texts)).select(
        "doc_id",
        ascii_lower("text").alias("lower"),
        words(ascii_lower("text"), PLAIN_WORD_PATTERN).alias("plain"),
        words("text", WHITESPACE_TOKEN_PATTERN).alias("spaced"),
    )
    assert collect_by_doc_id(tokenized) == {
        doc_id: {
            "doc_id": doc_id,
            "lower": lower(text),
            "plain": split_normalized_words(text),
            "spaced": split_on_whitespace(text),
        }
        for doc_id, text in texts.items()
    }
