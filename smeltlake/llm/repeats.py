"""Remove long duplicate substrings from a corpus using suffix arrays (based on Lee et al., 2022).

A single suffix array over a corpus needs a very large machine, and comparing shards pairwise takes
quadratic time. Instead, the corpus is sharded by content so that identical strings are co-located:

1. Every 200-byte window has an anchor (a minimizer): the minimum hash of its 32-byte n-grams. Identical
   windows share an anchor. Adjacent windows usually do too, and are then grouped into an excerpt.
2. An excerpt whose anchor occurs nowhere else can't repeat. The others are shuffled by anchor and
   split into fixed-size shards. Frequent anchors are salted across many tasks.
3. Each shard builds its suffix array and longest common prefix (LCP) array to find its duplicate windows.
4. When an anchor spans several shards, their sorted windows are merged by binary search.

Hashes are only used to route data. Window equality is always checked on the actual bytes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_repeat,
    array_size,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    inline,
    length,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from smeltlake.functions.reuse import let
from smeltlake.llm import repeat_shards
from smeltlake.llm.arrays import MEBIBYTE
from smeltlake.llm.corpus import documents, deduplicate_by_id, read_table
from smeltlake.llm.runtime import (
    map_batches,
    map_groups,
    materialize,
    materialize_bucketed,
    materialize_result,
)
from smeltlake.operators.skew import join_dimension

MIN_BYTES = 200
SHARD_BYTES = MEBIBYTE // 2
EXCERPTS_PER_PART = 512

EXCERPTS_SCHEMA = "doc_id long, start int, n_bytes int, anchor long, echoes boolean"
SPANS_SCHEMA = "doc_id long, start int, stop int"
SORTED_RUNS_SCHEMA = "anchor long, part long, text binary, places array<int>, doc_ids array<long>, starts array<int>"


def repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    part_excerpts: int = EXCERPTS_PER_PART,
) -> DataFrame:
    """Return `doc_id` and maximal `spans` (`start` and `stop` UTF-8 byte offsets) for each document with repeats.

    A byte is in a span if it belongs to a substring of `min_bytes` that also occurs elsewhere, including
    in the same document. Every occurrence counts, including the first, so identical texts are fully covered.
    Shorter texts, including null and empty ones, have no spans. See `corpus` for how other edge cases
    are handled. `shard_bytes` and `part_excerpts` control task size and never change the result.
    """
    docs_with_spans = _with_spans(
        documents(docs), min_bytes, shard_bytes, part_excerpts
    )
    return docs_with_spans.select("doc_id", "spans").dropna()


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove `repeated_spans` from each document, preserving all columns and recomputing `n_chars` if present.

    Characters partly covered by a span are removed entirely. A document is dropped if removing its
    spans leaves only whitespace.
    """

    def slice_whole_characters(content: Column, start: Column, stop: Column) -> Column:
        return _slice_bytes(
            content,
            _utf8_boundary(content, start, 1),
            _utf8_boundary(content, stop, -1),
        )

    df = deduplicate_by_id(docs).select(
        col("doc_id").cast("long"), "text", struct("*").alias("row")
    )
    docs_with_spans = _with_spans(
        df.withColumn("row", col("row").withField("text", lit(""))), min_bytes
    )
    cleaned = docs_with_spans.withColumn(
        "rest",
        when(col("spans").isNotNull(), _text_without_spans(slice_whole_characters)),
    )
    cleaned_row = col("row").withField("text", col("rest"))
    if "n_chars" in docs.columns:
        cleaned_row = cleaned_row.withField(
            "n_chars", length("rest").cast(docs.schema["n_chars"].dataType)
        )
    original_row = col("row").withField("text", col("text"))
    row = when(col("rest").isNull(), original_row).when(
        col("rest").rlike(r"\S"), cleaned_row
    )
    return cleaned.select(inline(array_compact(array(row))))


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of at least 200 bytes, and return each document's removal counts and a hash of its remaining text."""
    docs_with_spans = _with_spans(
        documents(read_table(spark, data_dir, "documents")), MIN_BYTES
    )
    removed_bytes = aggregate(
        "spans", lit(0), lambda total, span: total + span.stop - span.start
    )
    remaining_text = when(col("spans").isNull(), col("text")).otherwise(
        _text_without_spans(_slice_bytes)
    )
    return docs_with_spans.select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        zeroifnull(removed_bytes).cast("long").alias("n_removed"),
        zeroifnull(array_size("spans")).cast("long").alias("n_spans"),
        sha2(remaining_text.cast("binary"), 256).alias("kept_sha256"),
    )


def _with_spans(
    df: DataFrame,
    width: int,
    shard_bytes: int = SHARD_BYTES,
    part_excerpts: int = EXCERPTS_PER_PART,
) -> DataFrame:
    """Add `spans` to a DataFrame with `doc_id` and `text`. The texts are bucketed, so two joins shuffle them only once."""
    if not repeat_shards.NGRAM_BYTES <= width <= repeat_shards.CHUNK_WINDOWS:
        raise ValueError(
            f"min_bytes must be from {repeat_shards.NGRAM_BYTES} to {repeat_shards.CHUNK_WINDOWS}"
        )
    spark = df.sparkSession
    df = materialize_bucketed(df, "doc_id")
    texts = df.select("doc_id", col("text").cast("binary")).dropna()

    def build() -> DataFrame:
        candidates = texts.join(
            materialize_result(spark, lambda: _find_candidate_positions(texts, width)),
            "doc_id",
        )
        excerpts = _slice_candidate_excerpts(candidates).withColumn(
            "parts", ceil(col("uses") / part_excerpts)
        )
        partitioned = excerpts.repartition(
            "anchor", pmod(xxhash64("doc_id", "start"), "parts")
        )
        search = partial(
            repeat_shards.search_shards, width=width, shard_bytes=shard_bytes
        )
        shard_results = materialize(
            map_batches(
                partitioned.sortWithinPartitions("anchor"),
                search,
                f"{SPANS_SCHEMA}, {SORTED_RUNS_SCHEMA}",
            )
        )

        runs = shard_results.filter(col("anchor").isNotNull())
        cross_shard_spans = map_groups(
            runs,
            ["anchor", "part"],
            partial(repeat_shards.merge_shards, width=width),
            SPANS_SCHEMA,
        )
        return _merge_spans(
            shard_results.filter(col("anchor").isNull())
            .select(*cross_shard_spans.columns)
            .union(cross_shard_spans)
        )

    return df.join(materialize_result(spark, build), "doc_id", "left")


def _find_candidate_positions(texts: DataFrame, width: int) -> DataFrame:
    """Collect each document's possibly repeated excerpts into `places`, with corpus-wide anchor counts in `uses`."""
    positions = materialize(
        map_batches(
            texts, partial(repeat_shards.extract_excerpts, width=width), EXCERPTS_SCHEMA
        )
    )
    anchors = positions.groupBy("anchor").agg(
        count("*").alias("uses"), bool_or("echoes").alias("may_repeat")
    )
    candidates = join_dimension(
        positions, anchors.filter("uses > 1 OR may_repeat"), ["anchor"], "inner"
    )
    position_list = collect_list(struct("start", "n_bytes", "anchor", "uses")).alias(
        "places"
    )
    return candidates.groupBy("doc_id").agg(position_list)


def _slice_candidate_excerpts(candidates: DataFrame) -> DataFrame:
    excerpt = substring("text", col("start") + 1, col("n_bytes")).alias("excerpt")
    return candidates.select("doc_id", "text", inline("places")).select(
        "doc_id", "start", "anchor", "uses", excerpt
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans within each document."""
    window_spec = Window.partitionBy("doc_id").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flags = spans.withColumn("after_gap", col("start") > prev_max_stop)
    with_run_ids = with_gap_flags.withColumn(
        "run", count_if("after_gap").over(window_spec)
    )
    runs = with_run_ids.groupBy("doc_id", "run").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )
    return runs.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "stop"))).alias("spans")
    )


def _text_without_spans(
    slice_func: Callable[[Column, Column, Column], Column],
) -> Column:
    """Concatenate the text outside a row's spans. Casts between binary and string don't validate or alter the bytes."""

    def concat_segments(content: Column) -> Column:
        starts = array_prepend("spans.stop", 0)
        stops = array_append("spans.start", length(content))
        return array_join(
            zip_with(
                starts,
                stops,
                lambda start, stop: slice_func(content, start, stop).cast("string"),
            ),
            "",
        )

    return let(col("text").cast("binary"), concat_segments)


def _slice_bytes(content: Column, start: Column, stop: Column) -> Column:
    return substring(content, start + 1, greatest(stop - start, lit(0)))


def _utf8_boundary(content: Column, offset: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary from `offset` in the given direction."""

    def skip_continuation_byte(position: Column, _: Column) -> Column:
        is_continuation = substring(content, position + 1, lit(1)).between(
            lit(b"\x80"), lit(b"\xbf")
        )
        return when(is_continuation, position + direction).otherwise(position)

    return aggregate(array_repeat(lit(0), 3), offset, skip_continuation_byte)
