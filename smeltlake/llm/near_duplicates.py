"""Group exact and near duplicates with MinHash LSH, keeping the lowest `doc_id` in each group.

1. Deduplicate identical shingle sets, so exact duplicates add no comparison work.
2. Split signatures into bands and assign documents with a matching band to the same bucket.
3. Compare each bucket member with the bucket's lowest `doc_id`, first by signature and then by exact
   Jaccard similarity. This takes linear time and connects nearly all of a large near-duplicate group.
4. Compare signatures pairwise for bucket members that are still in different connected components.
   Matches form candidate groups, which are verified using the full shingle sets. This avoids shuffling
   a set once per band, capping bucket sizes, or losing an edge that would merge two components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    sequence,
    size,
    substring,
    xxhash64,
)

from smeltlake.llm.arrays import MEBIBYTE, to_binary_array, to_list_array, slice_batches
from smeltlake.llm.corpus import documents, read_table, exclude_documents
from smeltlake.llm.minhash import MINHASH_DTYPE, MinHash
from smeltlake.llm.runtime import Columns, map_batches, materialize, materialize_result
from smeltlake.llm.stars import find_components
from smeltlake.llm.tiles import find_edges_within_groups
from smeltlake.operators.skew import (
    find_hot_keys,
    join_dimension,
    join_stored_dimension,
)

BLOCK_DOCS = 1024
# When sizing blocks of full shingle sets, this many shingles count as one additional document.
SHINGLES_PER_DOC = 512
TEXT_BYTES_PER_CALL = MEBIBYTE // 2


def group_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_docs: int = BLOCK_DOCS
) -> DataFrame:
    """Return `n_shingles`, `component_id` and `kept` for each document.

    `component_id` is the lowest `doc_id` in the connected component, and `kept` flags that document.
    Two documents share an edge if their shingle sets meet the Jaccard threshold, ignoring ASCII case
    and whitespace. Text shorter than the shingle size yields one shingle. Text that is null or has no
    words yields no shingles or edges. See `corpus` for how other edge cases are handled.
    """
    texts = documents(docs)

    def build_groups() -> DataFrame:
        schema = "doc_id long, n_shingles long, fingerprint binary, signature binary"
        signatures = materialize(
            map_batches(texts, partial(_compute_signatures, minhash=minhash), schema)
        )
        with_canonical_ids = materialize(_with_canonical_doc_id(signatures))
        canonical_docs = with_canonical_ids.filter(
            "doc_id = original AND n_shingles > 0"
        ).drop("original")
        bucket_members = materialize(_bucket_members(canonical_docs, minhash))

        candidate_ids = bucket_members.select(
            explode(array("doc_id", "other")).alias("doc_id")
        ).distinct()
        candidate_docs = texts.join(candidate_ids, "doc_id", "left_semi")
        shingle_sets = materialize(
            map_batches(
                candidate_docs,
                partial(_compute_shingles, minhash=minhash),
                "doc_id long, shingles array<long>",
            )
        )

        candidate_pairs = _filter_by_signature(
            materialize(bucket_members.select("doc_id", "other").distinct()),
            canonical_docs,
            minhash,
        )
        components = find_components(
            _filter_by_jaccard(materialize(candidate_pairs), shingle_sets, minhash)
        )
        remaining_edges = _find_remaining_edges(
            bucket_members,
            components,
            canonical_docs,
            shingle_sets,
            minhash,
            block_docs,
        )
        components = find_components(components.union(remaining_edges))

        with_components = join_dimension(
            with_canonical_ids.drop("signature"),
            components.withColumnRenamed("doc_id", "original"),
            ["original"],
        )
        component_id = coalesce("component_id", "original")
        is_representative = component_id == col("doc_id")
        return with_components.select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            is_representative.alias("kept"),
        )

    return materialize_result(docs.sparkSession, build_groups)


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one document per near-duplicate group, preserving all columns."""
    return exclude_documents(
        docs, group_near_duplicates(docs, minhash).filter(~col("kept"))
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document in a corpus to a duplicate group, using an 80% Jaccard threshold on word bigrams."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=2)
    )


def _with_canonical_doc_id(signatures: DataFrame) -> DataFrame:
    """Add `original`, the lowest `doc_id` with the same shingle set. Documents with no shingles map to themselves."""
    fingerprint_groups = signatures.filter(col("n_shingles") > 0).groupBy("fingerprint")
    duplicate_groups = (
        fingerprint_groups.agg(
            F.min("doc_id").alias("original"), F.count("*").alias("size")
        )
        .filter("size > 1")
        .drop("size")
    )
    joined = join_stored_dimension(
        signatures, materialize(duplicate_groups), ["fingerprint"]
    )
    return joined.withColumn("original", coalesce("original", "doc_id")).drop(
        "fingerprint"
    )


def _slice_signature(signature_col: str, start: Column, count: int) -> Column:
    return substring(
        signature_col,
        start * MINHASH_DTYPE.itemsize + 1,
        lit(count * MINHASH_DTYPE.itemsize),
    )


def _bucket_members(canonical_docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Pair each LSH bucket member with the bucket's lowest `doc_id` as `other`, excluding self-pairs."""
    bands = canonical_docs.withColumn("band", explode(lit(list(range(minhash.bands)))))
    bucket = xxhash64(
        "band",
        _slice_signature(
            "signature", col("band") * minhash.band_rows, minhash.band_rows
        ),
    )
    entries = bands.select(bucket.alias("bucket"), "doc_id")
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("other"), F.count("*").alias("size")
    )
    return join_dimension(
        entries, buckets.filter("size > 1").drop("size"), ["bucket"], "inner"
    ).filter("doc_id != other")


def _join_pair_columns(pairs: DataFrame, doc_features: DataFrame) -> DataFrame:
    """Join features onto both sides of each pair. Columns for `other`, which may be a hot key, get the prefix `other_`."""
    other_features = doc_features.toDF(
        *(
            "other" if name == "doc_id" else f"other_{name}"
            for name in doc_features.columns
        )
    )
    return join_dimension(
        pairs.join(doc_features, "doc_id"),
        other_features,
        ["other"],
        "inner",
        find_hot_keys(pairs, ["other"]),
    )


def _filter_by_signature(
    pairs: DataFrame, canonical_docs: DataFrame, minhash: MinHash
) -> DataFrame:
    set_sizes = col("n_shingles"), col("other_n_shingles")
    positions = sequence(lit(0), lit(minhash.size - 1))
    matching_positions = F.filter(
        positions,
        lambda pos: _slice_signature("signature", pos, 1)
        == _slice_signature("other_signature", pos, 1),
    )
    is_candidate = minhash.reaches(least(*set_sizes), sum(set_sizes)) & (
        size(matching_positions) >= minhash.least_agreement
    )
    return (
        _join_pair_columns(pairs, canonical_docs)
        .filter(is_candidate)
        .select("doc_id", "other")
    )


def _filter_by_jaccard(
    pairs: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    intersection_size = size(array_intersect("shingles", "other_shingles")).cast("long")
    size_sum = size("shingles").cast("long") + size("other_shingles")
    return (
        _join_pair_columns(pairs, shingle_sets)
        .filter(minhash.reaches(intersection_size, size_sum))
        .select("doc_id", "other")
    )


def _find_remaining_edges(
    bucket_members: DataFrame,
    components: DataFrame,
    canonical_docs: DataFrame,
    shingle_sets: DataFrame,
    minhash: MinHash,
    block_docs: int,
) -> DataFrame:
    """Find verified edges between components still disconnected after comparison with each bucket's lowest `doc_id`."""

    def attach_components(df: DataFrame, group_col: str, weight: Column) -> DataFrame:
        component_id = coalesce("component_id", "doc_id").alias("component")
        with_components = df.join(components, "doc_id", "left")
        return materialize(
            with_components.select(
                col(group_col).alias("group"),
                "doc_id",
                component_id,
                weight.alias("weight"),
            )
        )

    candidate_edges = find_edges_within_groups(
        attach_components(bucket_members, "bucket", lit(1)),
        canonical_docs,
        minhash,
        block_docs,
    )
    candidate_groups = find_components(candidate_edges).toDF("leaf", "neighbourhood")
    group_members = candidate_groups.select(
        explode(array("leaf", "neighbourhood")).alias("doc_id"), "neighbourhood"
    ).distinct()
    weight = 1 + floor(col("n_shingles") / SHINGLES_PER_DOC)
    weighted_members = attach_components(
        group_members.join(canonical_docs, "doc_id"), "neighbourhood", weight
    )
    return find_edges_within_groups(
        weighted_members,
        canonical_docs.join(shingle_sets, "doc_id"),
        minhash,
        block_docs,
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[Columns]:
    for batch in slice_batches(batches, TEXT_BYTES_PER_CALL):
        shingles, offsets = minhash.shingle_sets(batch["text"])
        yield {
            "doc_id": batch["doc_id"],
            "n_shingles": np.diff(offsets),
            "fingerprint": [
                xxhash.xxh3_128_digest(shingles[start:stop])
                for start, stop in pairwise(offsets)
            ],
            "signature": to_binary_array(
                minhash.signatures(shingles, offsets).ravel(),
                np.arange(len(offsets)) * minhash.size,
            ),
        }


def _compute_shingles(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[Columns]:
    for batch in slice_batches(batches, TEXT_BYTES_PER_CALL):
        shingles, offsets = minhash.shingle_sets(batch["text"])
        yield {
            "doc_id": batch["doc_id"],
            "shingles": to_list_array(shingles.view(np.int64), offsets),
        }
