"""Score document likelihood using language models trained on the corpus itself.

Noise and foreign-language text have high bits per byte, while boilerplate has low values, so a range
on this metric works as a quality filter. A smoothed word unigram model is the baseline for the context tree.
"""

from __future__ import annotations

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10, zeroifnull

from smeltlake.llm import context_tree
from smeltlake.llm.arrays import MEBIBYTE, Terms, split_words
from smeltlake.llm.corpus import documents, in_fold, read_table
from smeltlake.llm.runtime import materialize, materialize_result
from smeltlake.llm.term_tables import (
    MAX_COMMON_TERMS,
    TermSplitter,
    count_terms,
    sum_over_terms,
)

SMOOTHING = 0.1


def score_likelihood(
    docs: DataFrame,
    is_training: Column,
    depth: int = context_tree.DEPTH,
    common_terms: int = MAX_COMMON_TERMS,
) -> DataFrame:
    """Train on documents where `is_training` is true, then score all documents. ASCII letters are lowercased.

    - `score` is the log10 probability of the text's bytes and end-of-sequence (EOS) symbol under context-tree
      weighting. `bits_per_byte` is the code length per symbol. The model does not adapt within a text.
    - `base_score` is the log10 probability of the `n_tokens` tokens (words plus EOS) under a unigram
      model with add-0.1 smoothing. `n_known` of them appear among the `train_tokens` training tokens.

    Null or empty text is scored as EOS only, and identical texts get the same scores. With no training
    documents, every byte costs 8 bits. See `corpus` for how other edge cases are handled.
    """
    flagged_docs = docs.select(
        "doc_id", "text", coalesce(is_training, lit(False)).alias("is_training")
    )
    texts = documents(flagged_docs, "is_training")
    unigram_scores = materialize_result(
        docs.sparkSession, lambda: _unigram_scores(texts, common_terms)
    )
    return unigram_scores.join(
        materialize_result(
            docs.sparkSession, lambda: _context_tree_scores(texts, depth, common_terms)
        ),
        "doc_id",
    )


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a context tree and a unigram model on 90% of a corpus, then score every document with both."""
    held_out = in_fold(0, folds=10)
    scores = score_likelihood(read_table(spark, data_dir, "documents"), ~held_out)
    return scores.select(
        "doc_id", held_out.alias("held_out"), *scores.drop("doc_id").columns
    )


def _split_lowercase_words(texts: pa.Array) -> Terms:
    return split_words(pc.ascii_lower(texts))


def _unigram_scores(texts: DataFrame, common_terms: int) -> DataFrame:
    splitter = TermSplitter(_split_lowercase_words, "string", 6 * MEBIBYTE)
    count = col("count")
    term_counts = materialize(count_terms(texts, splitter))
    n_words, distinct_words = term_counts.agg(
        zeroifnull(F.sum(count)), count_if(count > 0)
    ).first()
    n_eos_tokens = texts.filter("is_training").count()
    train_tokens = n_words + n_eos_tokens
    vocab_size = distinct_words + (n_eos_tokens > 0)

    term_stats = term_counts.withColumns(
        {"known": (count > 0).cast("int"), "log10_count": log10(count + SMOOTHING)}
    )
    n_tokens = col("n_terms") + 1
    log10_total = math.log10(train_tokens + SMOOTHING * (vocab_size + 1))
    return sum_over_terms(
        texts, splitter, term_stats, ["known", "log10_count"], common_terms
    ).select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (col("known").cast("long") + int(n_eos_tokens > 0)).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (
            col("log10_count")
            + math.log10(n_eos_tokens + SMOOTHING)
            - n_tokens * log10_total
        ).alias("base_score"),
    )


def _context_tree_scores(texts: DataFrame, depth: int, common_terms: int) -> DataFrame:
    splitter = context_tree.make_byte_ngram_splitter(depth)
    ngram_probs = materialize(
        context_tree.compute_ngram_probabilities(
            materialize(count_terms(texts, splitter)), depth
        )
    )
    bits_per_byte = -col("log10_p") * math.log2(10) / col("n_terms")
    log_likelihoods = sum_over_terms(
        texts, splitter, ngram_probs, ["log10_p"], common_terms
    )
    return log_likelihoods.select(
        "doc_id", col("log10_p").alias("score"), bits_per_byte.alias("bits_per_byte")
    )
