"""Store a tokenized corpus on disk, sorted by ascending `doc_id`, at about two bytes per token id.

A store is a directory with two Parquet tables. Spark writes both, so any Spark-supported file
system works and task retries leave no partial or duplicate output.

- `segments`: one file per shard, with one row per run of consecutive documents and their token ids
  as a Simple-8b stream. Parquet is only the container, and its compression is disabled.
- `shards`: each shard's start offset in the global token sequence. It is written last, so a store
  without it is incomplete.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, zeroifnull

from smeltlake.llm import simple8b
from smeltlake.llm.arrays import (
    MEBIBYTE,
    to_binary_array,
    sizes_to_offsets,
    chunk_ranges,
    slice_batches,
)
from smeltlake.llm.corpus import documents, read_table
from smeltlake.llm.runtime import Columns, map_batches
from smeltlake.llm.tokens import TEXT_BYTES_PER_CALL, Vocabulary, word_vocabulary
from smeltlake.storage.scratch import create_scratch_folder

IDS_PER_SEGMENT = 1 << 18
SEGMENTS_SCHEMA = (
    "shard long, shard_offset long, first_doc_id long, last_doc_id long, n_tokens long,"
    " doc_ids array<long>, lengths array<long>, stream binary"
)
FULL_DOC_ID_RANGE = (-(2**63), 2**63 - 1)

# Segment rows are large, so row groups must be flushed after only a few rows to limit reader memory.
PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 8 * MEBIBYTE,
    "parquet.page.size.row.check.min": 1,
}


def write_token_store(
    docs_df: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    segment_ids: int = IDS_PER_SEGMENT,
) -> None:
    """Tokenize each text in full, append the end token, and write a new store. Fails if the store exists.

    A null or empty text is stored as just the end token. Documents are never split: one that exceeds
    the segment size gets its own segment. See `corpus` for how other irregular rows are handled.
    """
    sorted_df = (
        documents(docs_df).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    segments_df = map_batches(
        sorted_df,
        partial(_encode_shard, vocabulary=vocabulary, segment_ids=segment_ids),
        SEGMENTS_SCHEMA,
    )
    segments_df.write.options(**PARQUET_WRITE_OPTIONS).parquet(f"{path}/segments")

    # The unpartitioned window is safe: it has only one row per task of the write above.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shard_sizes_df = (
        _read_segments(docs_df.sparkSession, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    shard_sizes_df.withColumn(
        "shard_start", zeroifnull(F.sum("n_tokens").over(preceding_shards))
    ).write.parquet(f"{path}/shards")


def read_token_store(
    spark: SparkSession, path: str, between: tuple[int, int] = FULL_DOC_ID_RANGE
) -> DataFrame:
    """Read stored documents as `doc_id`, `start` (global token offset), `n_tokens` and `ids` (little-endian uint32).

    Args:
        between: Inclusive `doc_id` range to read. Files, segments and blocks outside it are skipped.
    """
    overlaps_range = (col("last_doc_id") >= between[0]) & (
        col("first_doc_id") <= between[1]
    )
    decoded_df = map_batches(
        _read_segments(spark, path).filter(overlaps_range),
        partial(_decode_segments, between=between),
        "doc_id long, shard long, shard_offset long, n_tokens long, ids binary",
    )
    shards_df = spark.read.schema("shard long, shard_start long").parquet(
        f"{path}/shards"
    )
    start = (col("shard_start") + col("shard_offset")).alias("start")
    return decoded_df.join(shards_df, "shard").select(
        "doc_id", start, "n_tokens", "ids"
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a corpus as Simple-8b token ids, and read back each document's offset, length and checksum."""
    path = create_scratch_folder(spark, "tokens")
    write_token_store(read_table(spark, data_dir, "documents"), path, word_vocabulary())
    return read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SEGMENTS_SCHEMA).parquet(f"{path}/segments")


def _encode_shard(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, segment_ids: int
) -> Iterator[Columns]:
    """Encode one partition as segment rows, using its first `doc_id` as the shard id."""
    shard_id, tokens_written = None, 0
    for batch in slice_batches(batches, TEXT_BYTES_PER_CALL):
        doc_ids = batch["doc_id"].to_numpy()
        shard_id = doc_ids[0] if shard_id is None else shard_id
        token_ids, offsets = vocabulary.encode(batch["text"])
        lengths = np.diff(offsets)
        for start, end in chunk_ranges(lengths, segment_ids):
            yield {
                "shard": [shard_id],
                "shard_offset": [tokens_written + offsets[start]],
                "first_doc_id": [doc_ids[start]],
                "last_doc_id": [doc_ids[end - 1]],
                "n_tokens": [offsets[end] - offsets[start]],
                "doc_ids": [doc_ids[start:end]],
                "lengths": [lengths[start:end]],
                "stream": [simple8b.encode(token_ids[offsets[start] : offsets[end]])],
            }
        tokens_written += len(token_ids)


def _decode_segments(
    batches: Iterator[pa.RecordBatch], between: tuple[int, int]
) -> Iterator[Columns]:
    for batch in batches:
        for segment in batch.to_struct_array():
            doc_ids = segment["doc_ids"].values.to_numpy()
            start = np.searchsorted(doc_ids, between[0])
            end = np.searchsorted(doc_ids, between[1], "right")
            if start >= end:
                continue
            offsets = sizes_to_offsets(segment["lengths"].values.to_numpy())[
                start : end + 1
            ]
            token_ids = simple8b.decode(
                segment["stream"].as_py(), offsets[0], offsets[-1]
            )
            yield {
                "doc_id": doc_ids[start:end],
                "shard": np.full(end - start, segment["shard"].as_py()),
                "shard_offset": segment["shard_offset"].as_py() + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(token_ids, offsets - offsets[0]),
            }
