"""Test quality metrics against reference counts, and robust covariance estimation with many outliers."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from smeltlake.llm.mcd import RobustCovariance, chi_square_quantile
from smeltlake.llm.quality import drop_low_quality, evaluate_quality, quality_verdicts
from smeltlake.session import create_small_df
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    collect_by_doc_id,
    corpus,
    generate_text,
    read_sample_table,
    split_on_whitespace,
    make_dirty_documents,
    with_edge_case_texts,
)


def reference_counts(text: str | None) -> dict:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def assert_counts_match(results: dict, texts: dict) -> None:
    assert results.keys() == texts.keys()
    for doc_id, row in results.items():
        assert reference_counts(texts[doc_id]).items() <= row.items()
        assert not (row["kept"] and row["base_failed"])


def test_chi_square_quantiles_match_published_values():
    assert chi_square_quantile(0.975, 7) == pytest.approx(16.013, abs=1e-3)
    assert chi_square_quantile(0.5, 2) == pytest.approx(1.386, abs=1e-3)


def test_robust_covariance_detects_masked_outlier_cluster(strained):
    rng = np.random.default_rng(1)
    covariance = np.array([[400.0, 360, 0], [360, 400, 0], [0, 0, 100]])
    inliers = rng.multivariate_normal([0, 0, 0], covariance, 2400)
    points = np.vstack([inliers, rng.normal([40, -40, 0], 2, (600, 3))])
    rows = [
        (stratum, n, *(point + shift))
        for stratum, shift in (("a", 0), ("b", 500))
        for n, point in enumerate(points)
    ]
    points_df = create_small_df(
        strained, rows, "stratum string, number int, x double, y double, z double"
    )

    estimator = RobustCovariance(["x", "y", "z"])
    joined_df = points_df.join(estimator.fit(points_df), "stratum").orderBy(
        "stratum", "number"
    )
    robust_distances = np.sqrt(
        joined_df.select(estimator.squared_distance).toArrow()[0].to_numpy()
    ).reshape(2, -1)

    def compute_mahalanobis(fit_points: np.ndarray) -> np.ndarray:
        centered = points - fit_points.mean(0)
        return np.sqrt(
            np.einsum(
                "ni,ij,nj->n",
                centered,
                np.linalg.inv(np.cov(fit_points.T) + np.eye(3)),
                centered,
            )
        )

    assert (
        compute_mahalanobis(points)[2400:].max() < 3
        and robust_distances[:, 2400:].min() > 7
    )
    assert np.allclose(
        robust_distances, compute_mahalanobis(inliers), rtol=0.08, atol=0.05
    )


def test_counts_match_reference_on_edge_cases(strained):
    edge_cases = [
        "a a a a",
        "a b c a b",
        "x\n\nx\n \n \nx\r\nx",
        " ".join(map(str, range(49))),
        generate_text(0, 50),
    ]
    half_repeated = " ".join(map(str, [*range(15), *range(100, 130), *range(15)]))
    texts = with_edge_case_texts(
        [*edge_cases, half_repeated, half_repeated.replace("100 ", "")]
    )
    results = collect_by_doc_id(
        evaluate_quality(make_dirty_documents(corpus(strained, texts)))
    )
    assert_counts_match(results, texts)
    assert all(
        row["distance"] is None and row["kept"] != row["base_failed"]
        for row in results.values()
    )


def test_detects_outliers_per_source_and_pools_small_sources(spark):
    def generate_pipe_delimited_text(seed: int) -> str:
        return generate_text(seed, 150).replace(" ", "| ")

    rows = [(n, generate_text(n, 100 + n), "en", "news") for n in range(60)] + [
        (60, generate_pipe_delimited_text(60), "en", "news")
    ]
    rows += [
        (n, generate_pipe_delimited_text(n), "en", "tables") for n in range(100, 160)
    ]
    rows += [
        (n, generate_text(n, 200), "en", f"blog{n}" if n % 2 else None)
        for n in range(200, 250)
    ]
    rows += [
        (250, generate_text(250, 200).upper(), "en", "blog"),
        (300, generate_pipe_delimited_text(300), None, "news"),
    ]
    rows += [
        (n, generate_pipe_delimited_text(60), "en", "news") for n in range(400, 500)
    ]
    docs = create_small_df(
        spark, [(*row, None) for row in rows], DOCUMENT_SCHEMA
    ).withColumn("kept", lit("mine"))

    results = collect_by_doc_id(evaluate_quality(docs))
    assert {doc_id for doc_id, row in results.items() if not row["kept"]} == {
        60,
        250,
        *range(400, 500),
    }
    assert [results[n]["stratum"] for n in (0, 250, 300)] == [
        '{"lang":"en","source":"news"}',
        '{"lang":"en"}',
        None,
    ]


def test_empty_input_returns_no_rows_and_preserves_columns(spark):
    empty_df = corpus(spark, {})
    filtered_df = drop_low_quality(empty_df)
    assert filtered_df.count() == 0 and filtered_df.columns == empty_df.columns


def test_quality_filter_agrees_with_sample_corpus_labels(spark, medium_dir):
    results = collect_by_doc_id(quality_verdicts(spark, medium_dir))
    assert_counts_match(
        results, {row["doc_id"]: row["text"] for row in read_sample_table(medium_dir)}
    )
    labelled_results = [
        (row["quality"], results[row["doc_id"]])
        for row in read_sample_table(medium_dir, "labels")
    ]
    assert (
        np.mean(
            [
                row["kept"]
                for quality, row in labelled_results
                if quality and not row["base_failed"]
            ]
        )
        > 0.98
    )
    assert (
        np.mean([row["kept"] for quality, row in labelled_results if not quality]) < 0.1
    )
