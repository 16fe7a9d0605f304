"""Pack tokenized documents into training sequences, splitting only those longer than a sequence.

Chunks are hash-partitioned into shards of a fixed target size, and each shard is packed by bin completion.
A shard wastes about half a sequence out of several thousand. Only chunk keys and lengths are
shuffled for the search, not the token ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from smeltlake.llm import bin_completion
from smeltlake.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    slice_batches,
    expand_ranges,
)
from smeltlake.llm.corpus import documents, read_table
from smeltlake.llm.runtime import Columns, map_batches, map_groups, materialize
from smeltlake.llm.tokens import TEXT_BYTES_PER_CALL, Vocabulary, word_vocabulary

SEQUENCE_TOKENS = 4096
CHUNKS_PER_SHARD = 16_384
SEARCH_STEPS = 300_000


def chunk_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize documents into `doc_id`, `piece`, `start`, `length`, `ids` (little-endian uint32) and `ids_crc32`.

    Every document ends with the end-of-document token, so a null or empty text yields a one-token
    chunk. Only documents longer than `capacity` are split, into full chunks and a remainder. See
    `corpus` for how other edge cases are handled.
    """
    tokenize = partial(_tokenize_and_chunk, vocabulary=vocabulary, capacity=capacity)
    chunks = map_batches(
        documents(docs),
        tokenize,
        "doc_id long, piece int, start long, length long, ids binary",
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def pack_chunks(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    shard_pieces: int = CHUNKS_PER_SHARD,
    search_steps: int = SEARCH_STEPS,
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` in that sequence, leaving no gaps.

    Existing columns with these names are replaced. Chunks of equal length are ordered by `doc_id`
    and `piece`, so the result doesn't depend on the partitioning.

    Args:
        search_steps: Search budget per shard. A lower budget may produce more sequences, but never drops chunks.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    shards = max(1, -(-pieces.count() // shard_pieces))
    shard = pmod(xxhash64("doc_id", "piece"), lit(shards)).alias("shard")
    assignments = map_groups(
        pieces.select(shard, "doc_id", "piece", "length"),
        ["shard"],
        partial(
            _pack_shard, shards=shards, capacity=capacity, search_steps=search_steps
        ),
        "doc_id long, piece int, sequence_id long, offset long",
    )
    return pieces.join(assignments, ["doc_id", "piece"])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its `ids` and the `doc_ids` and `offsets` needed for attention masks."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    sequences = packed.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("n_tokens")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
        ids.alias("ids"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack a corpus into the fewest 4,096-token sequences the search finds, and return each chunk's assignment."""
    return pack_chunks(
        chunk_documents(
            read_table(spark, data_dir, "documents"), word_vocabulary()
        ).drop("ids")
    )


def _tokenize_and_chunk(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, capacity: int
) -> Iterator[Columns]:
    for batch in slice_batches(batches, TEXT_BYTES_PER_CALL):
        ids, doc_bounds = vocabulary.encode(batch["text"])
        chunk_counts = -(-np.diff(doc_bounds) // capacity)
        chunk_indices = expand_ranges(np.zeros_like(chunk_counts), chunk_counts)
        chunk_bounds = np.append(
            np.repeat(doc_bounds[:-1], chunk_counts) + chunk_indices * capacity,
            len(ids),
        )
        yield {
            "doc_id": np.repeat(batch["doc_id"].to_numpy(), chunk_counts),
            "piece": chunk_indices,
            "start": chunk_indices * capacity,
            "length": np.diff(chunk_bounds),
            "ids": to_binary_array(ids, chunk_bounds),
        }


def _pack_shard(
    pieces: pa.Table, shards: int, capacity: int, search_steps: int
) -> Columns:
    """Bin-pack a shard's chunk lengths, then match chunks to the resulting slots by sorting both by length."""
    pieces = pieces.sort_by(
        [("length", "ascending"), ("doc_id", "ascending"), ("piece", "ascending")]
    )
    lengths = pieces["length"].to_pylist()
    if lengths[0] < 1 or lengths[-1] > capacity:
        raise ValueError(f"pieces must hold 1 to {capacity} tokens")
    bins = bin_completion.pack(lengths, capacity, search_steps)
    slot_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    slot_counts = np.fromiter(map(len, bins), np.int64)
    shard_offsets = sizes_to_offsets(slot_lengths)[:-1]
    offsets = shard_offsets - np.repeat(
        shard_offsets[sizes_to_offsets(slot_counts)[:-1]], slot_counts
    )
    sequence_ids = (
        np.repeat(np.arange(len(bins)), slot_counts) * shards
        + pieces["shard"][0].as_py()
    )
    length_order = np.argsort(slot_lengths, kind="stable")
    return {
        "doc_id": pieces["doc_id"].to_numpy(),
        "piece": pieces["piece"].to_numpy(),
        "sequence_id": sequence_ids[length_order],
        "offset": offsets[length_order],
    }
