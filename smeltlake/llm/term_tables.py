"""Compute corpus-wide term counts and aggregate term values per document.

The term table grows with the corpus, so it can't be broadcast, but a shuffle join would send every
occurrence of the most frequent term to one task. To avoid this skew, a bounded number of the most
frequent terms is broadcast and looked up map-side. Only the remaining terms, none of which is a
hot key, are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, log2, octet_length, when

from smeltlake.llm.arrays import Terms, slice_batches, segment_sums
from smeltlake.llm.runtime import Columns, map_batches, materialize
from smeltlake.operators.skew import join_dimension

MAX_COMMON_TERMS = 1 << 19
MAX_COMMON_TERM_BYTES = 40


@dataclass(frozen=True)
class TermSplitter:
    """A function that splits texts into terms, the terms' Spark type, and the maximum text bytes per call."""

    split: Callable[[pa.Array], Terms]
    term_type: str
    text_bytes: int


def count_terms(texts_df: DataFrame, splitter: TermSplitter) -> DataFrame:
    """Count the occurrences of each `term` in all texts (`uses`) and in those marked `is_training` (`count`)."""
    schema = f"term {splitter.term_type}, uses long, count long"
    batch_counts_df = map_batches(
        texts_df, partial(_count_batch_terms, splitter=splitter), schema
    )
    return batch_counts_df.groupBy("term").agg(
        F.sum("uses").alias("uses"), F.sum("count").alias("count")
    )


def sum_over_terms(
    texts_df: DataFrame,
    splitter: TermSplitter,
    terms_df: DataFrame,
    value_cols: Sequence[str],
    max_common_terms: int = MAX_COMMON_TERMS,
) -> DataFrame:
    """Return each document's term count (`n_terms`) and the sum of each value column over its terms.

    Args:
        terms_df: One row per `term` in the texts, with its `uses` and the value columns. It is read several times.
        max_common_terms: Maximum number of terms to broadcast. Does not affect the result.
    """
    is_common = _is_common(terms_df, max_common_terms)
    common = (
        terms_df.filter(is_common)
        .select("term", *(col(name).cast("double") for name in value_cols))
        .toArrow()
    )
    map_fn = partial(
        _sum_common_terms,
        splitter=splitter,
        common=terms_df.sparkSession.sparkContext.broadcast(common),
    )
    schema = ", ".join(
        [
            f"doc_id long, n_terms long, term {splitter.term_type}",
            *(f"{name} double" for name in value_cols),
        ]
    )
    partials_df = materialize(
        map_batches(texts_df.select("doc_id", "text"), map_fn, schema)
    )

    rare_counts_df = partials_df.filter(col("term").isNotNull()).drop(*value_cols)
    rare_df = join_dimension(
        rare_counts_df,
        terms_df.filter(~is_common).select("term", *value_cols),
        ["term"],
        "inner",
    )
    rare_sums_df = rare_df.withColumns(
        {name: col(name) * col("n_terms") for name in value_cols}
    )
    combined_df = partials_df.filter(col("term").isNull()).unionByName(rare_sums_df)
    return combined_df.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in ("n_terms", *value_cols))
    )


def _is_common(terms_df: DataFrame, limit: int) -> Column:
    """Build a predicate matching at most `limit` of the most frequent short terms.

    Terms are selected in whole log-frequency buckets. Fewer than 256 bucket counts are collected.
    """
    bucket = when(
        octet_length(col("term").cast("string")) <= MAX_COMMON_TERM_BYTES,
        floor(4 * log2("uses")),
    )
    bucket_counts = sorted(
        terms_df.filter(bucket.isNotNull()).groupBy(bucket).count().collect(),
        reverse=True,
    )
    top_buckets = [
        row[0]
        for row, total in zip(
            bucket_counts, accumulate(row[1] for row in bucket_counts)
        )
        if total <= limit
    ]
    return (
        coalesce(bucket >= min(top_buckets), lit(False)) if top_buckets else lit(False)
    )


def _count_batch_terms(
    batches: Iterator[pa.RecordBatch], splitter: TermSplitter
) -> Iterator[Columns]:
    for batch in slice_batches(batches, splitter.text_bytes):
        terms = splitter.split(batch["text"])
        is_training = np.repeat(
            batch["is_training"].to_numpy(zero_copy_only=False), np.diff(terms.bounds)
        )
        train_counts = np.bincount(
            terms.codes[is_training], minlength=len(terms.distinct)
        )
        yield {
            "term": terms.distinct,
            "uses": np.bincount(terms.codes),
            "count": train_counts,
        }


def _sum_common_terms(
    batches: Iterator[pa.RecordBatch],
    splitter: TermSplitter,
    common: Broadcast[pa.Table],
) -> Iterator[Columns]:
    """For each document, yield one row of common-term sums (with a null `term`) and one row per rare term."""
    for batch in slice_batches(batches, splitter.text_bytes):
        terms, doc_ids = splitter.split(batch["text"]), batch["doc_id"].to_numpy()
        codes = pc.index_in(common.value["term"], terms.distinct)
        matched, codes = (
            common.value.drop_columns("term").filter(codes.is_valid()),
            codes.drop_null().to_numpy(),
        )

        def scatter_by_code(values: np.ndarray) -> np.ndarray:
            dense = np.zeros(len(terms.distinct), values.dtype)
            dense[codes] = values
            return dense

        is_common = scatter_by_code(np.ones(len(codes), bool))
        columns = {
            "n_terms": is_common,
            **{
                name: scatter_by_code(matched[name].to_numpy())
                for name in matched.column_names
            },
        }
        sums = {
            name: segment_sums(values[terms.codes], terms.bounds)
            for name, values in columns.items()
        }
        yield {"doc_id": doc_ids, **sums}
        rows, rare_codes, counts = terms.counts(~is_common)
        yield {
            "doc_id": doc_ids[rows],
            "n_terms": counts,
            "term": terms.distinct.take(rare_codes),
        }
