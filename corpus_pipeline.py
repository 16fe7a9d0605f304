"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage takes the Spark session, the previous stage's output documents, and the corpus directory.
Its result is materialized as Parquet and read back, so no stage is ever recomputed.

Stage order matters. Quality filtering runs first, so deduplication cannot retain a low-quality copy.
Near-duplicate removal precedes substring deduplication, which would otherwise erase every copy of
a duplicated document.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from smeltlake.llm.corpus import read_table
from smeltlake.llm.decontamination import drop_contaminated
from smeltlake.llm.near_duplicates import drop_near_duplicates
from smeltlake.llm.packing import chunk_documents, pack_chunks
from smeltlake.llm.quality import drop_low_quality
from smeltlake.llm.repeats import remove_repeats
from smeltlake.llm.runtime import materialize_result
from smeltlake.llm.tokens import word_vocabulary


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster.

    Documents that share 80% of their five-word shingles are clustered transitively.
    """
    return drop_near_duplicates(docs)


def remove_duplicate_substrings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated 200-byte substring and drop documents that become empty."""
    return remove_repeats(docs)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word-level 10-gram with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return each chunk with its IDs and position in a 4,096-token sequence."""
    return pack_chunks(chunk_documents(docs, word_vocabulary()))


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_strings", remove_duplicate_substrings),
    ("decontamination", decontaminate_documents),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in a corpus directory.

    Empty input produces an empty result. Null IDs, duplicate rows and extra columns are handled
    as described in `smeltlake.llm.corpus`. Every stage except the last preserves all columns.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
