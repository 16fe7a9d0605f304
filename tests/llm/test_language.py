"""Test language identification on held-out documents, within and across language families."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql.functions import col, when

from smeltlake.llm.corpus import bounded_sample
from smeltlake.llm.language import (
    build_one_vs_one_pairs,
    identify_languages,
    language_predictions,
    train_language_model,
)
from smeltlake.session import create_small_df
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    collect_by_doc_id,
    corpus,
    generate_text,
    read_sample_table,
    make_dirty_documents,
    with_edge_case_texts,
)
from tests.support import assert_same_rows

# Synthetic languages with real language codes. Languages in the same family differ by only two syllables.
SYLLABLES = {
    "es": "la de ra to mi ca ño ll",
    "pt-BR": "la de ra to mi ca ão lh",
    "it": "la de ra to mi ca zz gl",
    "de": "en st er ge ba ul sch ß",
    "nl": "en st er ge ba ul ij oo",
    "xx": "ка ло ми ру",
}


def generate_language_text(language: str, seed: int, n_words: int) -> str:
    return generate_text(seed, n_words, SYLLABLES[language].split())


def test_bounded_sample_caps_each_group_regardless_of_partitioning(strained):
    df = strained.range(3000).select(
        col("id").alias("doc_id"), when(col("id") >= 5, "large").alias("lang")
    )
    sample = bounded_sample(df, col("lang"), 20)
    assert_same_rows(sample.groupBy("lang").count(), [("large", 20), (None, 5)])
    assert_same_rows(sample, bounded_sample(df.repartition(7), col("lang"), 20))


def test_distinguishes_similar_languages_and_handles_edge_cases(strained):
    labelled = [
        (lang, generate_language_text(lang, seed, 60))
        for lang in SYLLABLES
        for seed in range(150 if lang == "de" else 12)
    ]
    labelled += [
        (None, generate_language_text("es", 1, 60)),
        ("zz", "123"),
        ("es", None),
    ]
    rows = [
        (doc_id, text, lang, None, None) for doc_id, (lang, text) in enumerate(labelled)
    ]
    model = train_language_model(
        make_dirty_documents(create_small_df(strained, rows, DOCUMENT_SCHEMA)),
        docs_per_language=30,
    )
    assert model.families == [("de", "nl"), ("es", "it", "pt-BR"), ("xx",)]
    assert (
        len(build_one_vs_one_pairs(model.families)) == len(model.weights) == 3 + 1 + 3
    )

    held_out = [
        (lang, generate_language_text(lang, seed, 25))
        for lang in SYLLABLES
        for seed in range(1000, 1010)
    ]
    held_out += [
        ("nl", generate_language_text("nl", 7, 40).upper()),
        (
            "it",
            generate_language_text("es", 8, 2000)
            + generate_language_text("it", 9, 250_000),
        ),
    ]
    texts = with_edge_case_texts([*(text for _, text in held_out), "12 + 34 = 🙂"])
    predictions = collect_by_doc_id(
        identify_languages(make_dirty_documents(corpus(strained, texts)), model)
    )
    assert [predictions[doc_id]["lang_pred"] for doc_id in texts][: len(held_out)] == [
        lang for lang, _ in held_out
    ]
    for doc_id, text in texts.items():
        if any(char.isalpha() for char in text or ""):
            assert (
                predictions[doc_id]["lang_pred"] in SYLLABLES
                and 0 < predictions[doc_id]["score"] <= 1
            )
        else:
            assert (predictions[doc_id]["lang_pred"], predictions[doc_id]["score"]) == (
                "und",
                0,
            )


def test_trains_on_single_language_or_empty_corpus(spark):
    docs = corpus(spark, {1: "some text"})
    empty_df = corpus(spark, {})
    assert_same_rows(
        identify_languages(docs, train_language_model(docs)), [(1, "en", 1.0)]
    )
    untrained_model = train_language_model(empty_df)
    assert_same_rows(identify_languages(docs, untrained_model), [(1, "und", 0.0)])
    assert identify_languages(empty_df, untrained_model).count() == 0


def test_held_out_accuracy_on_sample_corpus(spark, medium_dir):
    predictions = collect_by_doc_id(language_predictions(spark, medium_dir))
    docs = read_sample_table(medium_dir)
    assert len(predictions) == len(docs)
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    held_out = [row for row in docs if predictions[row["doc_id"]]["held_out"]]
    assert (
        np.mean(
            [predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out]
        )
        > 0.98
    )
