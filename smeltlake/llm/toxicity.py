"""Score toxicity with k-nearest neighbours, returning the neighbours as evidence for moderators.

Neighbours are ranked by the exact cosine similarity of TF-IDF vectors. Over the full vocabulary,
that would measure topic and language, since abuse makes up only a few percent of the words. The
vocabulary is therefore limited to words associated with the toxic label, and all other words map
to one out-of-vocabulary (OOV) term. A long text with one isolated toxic term then stays close to
the non-toxic examples, while a short text with several does not.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    greatest,
    lit,
    log,
    octet_length,
    sha2,
)

from smeltlake.llm.arrays import (
    MEBIBYTE,
    Terms,
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    to_byte_buffer,
    slice_batches,
    split_words,
)
from smeltlake.llm.block_max import BlockMaxIndex
from smeltlake.llm.corpus import bounded_sample, documents, in_fold, read_table
from smeltlake.llm.runtime import Columns, map_batches, materialize
from smeltlake.storage.scratch import scratch_scope

THRESHOLD = 0.7
N_NEIGHBOURS = 10
# Prevents a neighbour at distance 0 from dominating the weighted vote.
DISTANCE_FLOOR = 0.05

# These limits cap the broadcast model at about 100 MB.
MAX_EXAMPLES = 20_000
MAX_TERMS = 20_000
MAX_TERM_BYTES = 64
MAX_POSTINGS = 2_500_000

# A word is selected if its G-test is significant at 0.1% and its toxicity odds ratio is at least MIN_ODDS_RATIO.
# More examples mean more words to test, so the G threshold also grows with the log of the example count.
MIN_G_STATISTIC = 10.83
MIN_ODDS_RATIO = 10.0

TEXT_BYTES_PER_CALL = 4 * MEBIBYTE
SEARCH_CACHE_SIZE = 1024
BYTE_CLASSES = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)
UNICODE_PUNCTUATION = "¡¿«»‘’‚“”„…–—、。！？，"

SparseVectors = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TfidfVectorizer:
    """Vocabulary terms and their inverse document frequencies. Term id 0 is the OOV term."""

    terms: pa.Array
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> SparseVectors:
        """Return L2-normalized TF-IDF vectors as (term ids, weights, offsets), using sublinear term frequency."""
        rows, term_ids, counts = _term_counts(texts, self.terms)
        weights = (1 + np.log(counts)) * self.idf[term_ids]
        return (
            term_ids,
            weights / np.sqrt(np.bincount(rows, weights**2))[rows],
            sizes_to_offsets(np.bincount(rows)),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Indexed training examples (non-toxic first) and a calibration curve from vote shares to probabilities."""

    space: TfidfVectorizer
    index: BlockMaxIndex
    doc_ids: np.ndarray
    is_toxic: np.ndarray
    curve: tuple[tuple[float, ...], tuple[float, ...]] = ((0.0,), (0.5,))

    def vote(self, neighbours: np.ndarray, similarities: np.ndarray) -> float:
        """Return the share of toxic neighbours, weighted by inverse cosine distance."""
        weights = 1 / (1 - similarities + DISTANCE_FLOOR)
        return (
            float(weights @ self.is_toxic[neighbours] / weights.sum())
            if len(neighbours)
            else 0.0
        )


def train_toxicity_model(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Index labelled documents and calibrate the scores. Document frequencies are counted over the whole corpus.

    Null labels and labels with no matching document are ignored. A document is toxic if any of its labels is.

    Args:
        labels_df: `doc_id` and `toxic`, which is 0 or 1.
        max_examples: Maximum number of labelled documents to train on, sampled by a hash of their id.
    """
    sc = docs_df.sparkSession.sparkContext
    texts_df = documents(docs_df)
    doc_labels_df = (
        labels_df.groupBy("doc_id")
        .agg((F.max(col("toxic").cast("int")) == 1).alias("is_toxic"))
        .dropna()
    )
    with scratch_scope():
        sample_df = materialize(
            bounded_sample(
                materialize(doc_labels_df.join(texts_df, "doc_id", "left_semi")),
                lit("all"),
                max_examples,
            )
        )
        examples_df = materialize(texts_df.join(broadcast(sample_df), "doc_id"))
        vectorizer = _fit_vectorizer(texts_df, _select_toxic_terms(examples_df))

        schema = (
            "doc_id long, is_toxic boolean, terms array<long>, weights array<double>"
        )
        vectors_df = materialize(
            map_batches(
                examples_df, partial(_vectorise, space=sc.broadcast(vectorizer)), schema
            )
        )
        model = _build_indexed_model(vectors_df.toArrow(), vectorizer)
        vote_fn = partial(_leave_one_out_votes, model=sc.broadcast(model))
        votes_df = map_batches(vectors_df, vote_fn, "share double, toxic int")
        calibration_bins = (
            votes_df.groupBy(F.round("share", 2))
            .agg(F.sum("toxic"), F.count("*"))
            .collect()
        )
    return (
        replace(model, curve=_fit_isotonic_curve(sorted(calibration_bins)))
        if calibration_bins
        else model
    )


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each document's probability `score`, `predicted` (score >= threshold) and nearest neighbours as `evidence`.

    Scores depend only on the full text, so identical texts score the same. A null or empty text scores
    like any text with only OOV words. Ties between neighbours go to non-toxic examples, then to lower
    ids. A model without examples returns 0.5. See `corpus` for how other irregular rows are handled.
    """
    map_fn = partial(
        _score_batches, model=docs_df.sparkSession.sparkContext.broadcast(model)
    )
    schema = "doc_id long, score double, evidence array<struct<doc_id long, cosine double, is_toxic boolean>>"
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return map_batches(documents(docs_df), map_fn, schema).select(
        "doc_id", "score", predicted, "evidence"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the toxicity labels, and score every document in the corpus."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(1, folds=3)
    model = train_toxicity_model(
        docs_df, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs_df, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def _tokenize_words(texts: pa.Array) -> Terms:
    """Split texts into lowercase words without punctuation. The expensive Unicode steps run on distinct words only."""
    text_bytes, offsets = to_byte_buffer(texts)
    raw_words = split_words(
        to_binary_array(BYTE_CLASSES[text_bytes], offsets).view(pa.large_string())
    )
    normalized = (
        pc.utf8_lower(pc.utf8_trim(raw_words.distinct, UNICODE_PUNCTUATION))
        .cast(pa.string())
        .dictionary_encode()
    )
    return Terms(
        normalized.dictionary,
        normalized.indices.to_numpy()[raw_words.codes],
        raw_words.bounds,
    )


def _term_counts(
    texts: pa.Array, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (row indices, term ids, counts), sorted by row and term id.

    Each text gets one extra OOV occurrence, so no vector is zero.
    """
    words = _tokenize_words(texts)
    code_to_term_id = (
        pc.index_in(words.distinct, terms).fill_null(-1).to_numpy().astype(np.int64) + 1
    )
    rows, codes, counts = words.counts(code_to_term_id > 0)
    oov_counts = np.diff(words.bounds) + 1 - np.bincount(rows, counts, len(texts))
    rows = np.append(rows, np.arange(len(texts)))
    term_ids = np.append(code_to_term_id[codes], np.zeros(len(texts), np.int64))
    order = np.lexsort((term_ids, rows))
    return rows[order], term_ids[order], np.append(counts, oov_counts)[order]


def _select_toxic_terms(examples_df: DataFrame) -> pa.Array:
    """Select words associated with the toxic label, by descending G statistic. Duplicate examples count once."""
    first_ids_df = (
        examples_df.groupBy(sha2("text", 256), "is_toxic")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id")
    )
    deduped_df = examples_df.join(broadcast(materialize(first_ids_df)), "doc_id")
    n_examples, n_toxic = deduped_df.agg(F.count("*"), count_if("is_toxic")).first()
    batch_counts_df = map_batches(
        deduped_df, _count_by_label, "word string, toxic long, harmless long"
    )
    word_counts_df = batch_counts_df.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("harmless").alias("harmless")
    )

    def entropy(*counts: Column) -> Column:
        return _x_log_x(sum(counts)) - sum(map(_x_log_x, counts))

    with_word = col("toxic"), col("harmless")
    without_word = n_toxic - with_word[0], n_examples - n_toxic - with_word[1]
    g_statistic = 2 * (
        entropy(lit(n_toxic), lit(n_examples - n_toxic))
        - entropy(*with_word)
        - entropy(*without_word)
    )
    odds_ratio = (
        (with_word[0] + 0.5)
        * (without_word[1] + 0.5)
        / ((with_word[1] + 0.5) * (without_word[0] + 0.5))
    )
    is_significant = g_statistic >= max(MIN_G_STATISTIC, 2 * math.log1p(n_examples))
    candidates_df = word_counts_df.filter(
        is_significant
        & (odds_ratio >= MIN_ODDS_RATIO)
        & (octet_length("word") <= MAX_TERM_BYTES)
    )
    top_terms = (
        candidates_df.orderBy(g_statistic.desc(), "word")
        .limit(MAX_TERMS)
        .select("word", sum(with_word).alias("postings"))
        .toArrow()
    )
    n_within_budget = np.searchsorted(
        np.cumsum(top_terms["postings"].to_numpy()), MAX_POSTINGS, "right"
    )
    return top_terms["word"].combine_chunks().cast(pa.string())[:n_within_budget]


def _x_log_x(count: Column) -> Column:
    return count * log(greatest(count, lit(1)))


def _fit_vectorizer(texts_df: DataFrame, terms: pa.Array) -> TfidfVectorizer:
    map_fn = partial(
        _count_document_frequencies,
        terms=texts_df.sparkSession.sparkContext.broadcast(terms),
    )
    doc_freqs = (
        map_batches(texts_df, map_fn, "number long, n_docs long")
        .groupBy("number")
        .sum("n_docs")
        .toArrow()
    )
    n_docs = np.zeros(len(terms) + 1)
    n_docs[doc_freqs[0].to_numpy()] = doc_freqs[1].to_numpy()
    return TfidfVectorizer(terms, 1 + np.log((1 + n_docs[0]) / (1 + n_docs)))


def _build_indexed_model(vectors: pa.Table, space: TfidfVectorizer) -> ToxicityModel:
    vectors = vectors.sort_by([("is_toxic", "ascending"), ("doc_id", "ascending")])
    terms, weights = (vectors[name].combine_chunks() for name in ("terms", "weights"))
    offsets = sizes_to_offsets(terms.value_lengths().to_numpy())
    index = BlockMaxIndex(
        terms.flatten().to_numpy(),
        weights.flatten().to_numpy(),
        offsets,
        len(space.idf),
    )
    return ToxicityModel(
        space, index, vectors["doc_id"].to_numpy(), vectors["is_toxic"].to_numpy()
    )


def _fit_isotonic_curve(
    calibration_bins: list[tuple[float, int, int]],
) -> tuple[tuple[float, ...], tuple[float, ...]]:
    """Fit a calibration curve with pool adjacent violators (PAVA). A pseudocount of 0.5 per class smooths small pools."""
    pools: list[tuple[float, float, int, int]] = []
    for share, toxic, total in calibration_bins:
        min_share = share
        while pools and pools[-1][2] * total >= toxic * pools[-1][3]:
            min_share, _, prev_toxic, prev_total = pools.pop()
            toxic, total = toxic + prev_toxic, total + prev_total
        pools.append((min_share, share, toxic, total))
    rates = np.maximum.accumulate(
        [(toxic + 0.5) / (total + 1) for *_, toxic, total in pools]
    )
    points = {
        share: float(rate) for pool, rate in zip(pools, rates) for share in pool[:2]
    }
    return tuple(points), tuple(points.values())


def _count_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in slice_batches(batches, TEXT_BYTES_PER_CALL):
        words = _tokenize_words(batch["text"])
        rows, codes, _ = words.counts(np.ones(len(words.distinct), bool))
        is_toxic = batch["is_toxic"].to_numpy(zero_copy_only=False)[rows]
        toxic, harmless = (
            np.bincount(codes[mask], minlength=len(words.distinct))
            for mask in (is_toxic, ~is_toxic)
        )
        yield {"word": words.distinct, "toxic": toxic, "harmless": harmless}


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch], terms: Broadcast[pa.Array]
) -> Iterator[Columns]:
    for batch in slice_batches(batches, TEXT_BYTES_PER_CALL):
        term_ids, n_docs = np.unique(
            _term_counts(batch["text"], terms.value)[1], return_counts=True
        )
        yield {"number": term_ids, "n_docs": n_docs}


def _vectorise(
    batches: Iterator[pa.RecordBatch], space: Broadcast[TfidfVectorizer]
) -> Iterator[Columns]:
    for batch in slice_batches(batches, TEXT_BYTES_PER_CALL):
        term_ids, weights, offsets = space.value.vectors(batch["text"])
        vectors = {
            "terms": to_list_array(term_ids, offsets),
            "weights": to_list_array(weights, offsets),
        }
        yield {"doc_id": batch["doc_id"], "is_toxic": batch["is_toxic"], **vectors}


def _leave_one_out_votes(
    batches: Iterator[pa.RecordBatch], model: Broadcast[ToxicityModel]
) -> Iterator[Columns]:
    """Yield each example's vote share with the example itself excluded, so its label doesn't leak into calibration."""

    def vote(doc_id: int, terms: pa.ListScalar, weights: pa.ListScalar) -> float:
        neighbours, similarities = model.value.index.search(
            terms.values.to_numpy(), weights.values.to_numpy(), N_NEIGHBOURS + 1
        )
        other_indices = np.flatnonzero(model.value.doc_ids[neighbours] != doc_id)[
            :N_NEIGHBOURS
        ]
        return model.value.vote(neighbours[other_indices], similarities[other_indices])

    for batch in batches:
        shares = list(
            map(vote, batch["doc_id"].to_pylist(), batch["terms"], batch["weights"])
        )
        yield {"share": shares, "toxic": batch["is_toxic"]}


def _score_batches(
    batches: Iterator[pa.RecordBatch], model: Broadcast[ToxicityModel]
) -> Iterator[Columns]:
    fitted = model.value

    # Cache the searches: most texts contain only OOV words and so have the same vector.
    @lru_cache(SEARCH_CACHE_SIZE)
    def search_and_vote(
        terms: bytes, weights: bytes
    ) -> tuple[np.ndarray, np.ndarray, float]:
        hits = fitted.index.search(
            np.frombuffer(terms, np.int64), np.frombuffer(weights), N_NEIGHBOURS
        )
        return *hits, fitted.vote(*hits)

    for batch in slice_batches(batches, TEXT_BYTES_PER_CALL):
        term_ids, weights, offsets = fitted.space.vectors(batch["text"])
        results = (
            search_and_vote(
                term_ids[start:stop].tobytes(), weights[start:stop].tobytes()
            )
            for start, stop in pairwise(offsets)
        )
        neighbours, similarities, shares = zip(*results)
        flat_neighbours = np.concatenate(neighbours)
        evidence = pa.StructArray.from_arrays(
            [
                fitted.doc_ids[flat_neighbours],
                np.concatenate(similarities),
                fitted.is_toxic[flat_neighbours],
            ],
            ["doc_id", "cosine", "is_toxic"],
        )
        yield {
            "doc_id": batch["doc_id"],
            "score": np.interp(shares, *fitted.curve),
            "evidence": to_list_array(
                evidence,
                sizes_to_offsets(
                    [len(doc_neighbours) for doc_neighbours in neighbours]
                ),
            ),
        }
