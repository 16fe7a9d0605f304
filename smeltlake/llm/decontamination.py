"""Detect benchmark contamination in training documents with a prefix-filtered set similarity join.

Each benchmark item is split into sliding windows, represented as sets of positional shingles. A document
span that shares `k` of a window's `n` shingles must contain one of the `n - k + 1` rarest
(Chaudhuri et al., 2006; Xiao et al., 2008). Only this prefix is joined with the corpus, so a phrase
common to all documents generates no candidates. Candidates that fail the length or position filter
are dropped, and the rest are verified word by word.

Everything runs in Spark SQL functions. One scan of the corpus finds each shingle's frequency and the
documents containing it. A second extracts the context around candidates, which is the only text shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from smeltlake.llm.corpus import (
    MAX_BROADCAST_IDS,
    PLAIN_WORD_PATTERN,
    ascii_lower,
    documents,
    read_table,
    exclude_documents,
    words,
)
from smeltlake.llm.runtime import materialize, materialize_result
from smeltlake.operators.skew import join_dimension

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

# Maximum number of 64-bit hashes to broadcast. Larger benchmarks use a shuffle join.
MAX_BROADCAST_SHINGLES = 4_000_000


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    containment_percent: int = 100,
    max_broadcast_shingles: int = MAX_BROADCAST_SHINGLES,
    max_broadcast_ids: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Find benchmark passages in each document.

    Returns one row per document with `n_words` and the sorted arrays `hit_words` (zero-based word
    positions) and `item_ids` (strings). Both arrays are null for clean documents.

    Matching ignores ASCII case and punctuation. An item shorter than a window forms a single window.
    Documents and items with null text or no words never match. Duplicate items count once, and items
    with a null ID contribute to `hit_words` but not `item_ids`. See `corpus` for other edge cases.

    Args:
        benchmark: Benchmark items with `item_id` and `text` columns.
        containment_percent: Percentage of a window's shingles that a span of the same length must
            match at the same positions. Values below 100 also detect passages with substituted words.
        max_broadcast_shingles, max_broadcast_ids: Broadcast thresholds. They never affect the result.
    """
    texts = documents(docs)

    def build_result() -> DataFrame:
        windows = materialize(_build_benchmark_windows(benchmark, window_words))
        lengths = [
            row[0] for row in windows.select(size("phrase")).distinct().collect()
        ] or [1]
        shingles = materialize(_window_shingles(windows))
        scan = materialize(
            _find_shingle_matches(
                _document_shingles(texts, lengths),
                _get_shingle_hashes(shingles, max_broadcast_shingles),
            )
        )
        occurrences = scan.dropna(subset="shingle")
        word_counts = scan.dropna(subset="n_words").drop("shingle")

        frequencies = occurrences.groupBy("shingle").count()
        prefixes = materialize(
            _select_prefix_shingles(
                join_dimension(shingles, frequencies, ["shingle"]), containment_percent
            )
        )
        prefix_hashes = _get_shingle_hashes(prefixes, max_broadcast_shingles)
        candidate_docs = _filter_candidate_documents(
            texts,
            occurrences.join(prefix_hashes, "shingle", "left_semi"),
            max_broadcast_ids,
        )
        candidates = materialize(
            _with_context(
                _document_shingles(candidate_docs, lengths), max(lengths) - 1
            ).join(prefix_hashes, "shingle")
        )
        matches = materialize(
            _verify_candidates(
                join_dimension(candidates, prefixes, ["shingle"], "inner"),
                containment_percent,
            )
        )
        return word_counts.join(
            _aggregate_hits(join_dimension(matches, windows, ["phrase"], "inner")),
            "doc_id",
            "left",
        )

    return materialize_result(docs.sparkSession, build_result)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents that contain a window of any benchmark item, keeping all columns."""
    return exclude_documents(
        docs, find_contamination(docs, benchmark).dropna(subset="hit_words")
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the contaminated words and matched benchmark items for each document in a corpus."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        zeroifnull(array_size("hit_words")).cast("long").alias("n_hit"),
        zeroifnull(array_size("item_ids")).cast("long").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        col("hit_words").isNotNull().alias("contaminated"),
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select(
        col("item_id").cast("string"),
        words(ascii_lower("text"), PLAIN_WORD_PATTERN).alias("words"),
    )
    starts = sequence(lit(1), greatest(lit(1), size("words") - window_words + 1))
    exploded = items.filter(array_size("words") > 0).withColumn(
        "start", explode(starts)
    )
    return exploded.select(
        "item_id", F.slice("words", col("start"), window_words).alias("phrase")
    ).distinct()


def _shingle_width() -> Column:
    """Return the number of words per shingle for a window."""
    return least(size("phrase"), lit(SHINGLE_WORDS))


def _shingle_offsets() -> Column:
    return sequence(lit(0), size("phrase") - _shingle_width())


def _min_matching_shingles(percent: int) -> Column:
    """Return the minimum number of a window's shingles that must match."""
    return greatest(lit(1), ceil(size(_shingle_offsets()) * percent / 100)).cast("int")


def _hash_shingle(words_col: str, start: Column, width: Column) -> Column:
    shingle_words = (
        when(width > i, get(words_col, start + i)) for i in range(SHINGLE_WORDS)
    )
    return xxhash64(width, *shingle_words)


def _window_shingles(windows: DataFrame) -> DataFrame:
    exploded = (
        windows.select("phrase")
        .distinct()
        .withColumn("offset", explode(_shingle_offsets()))
    )
    return exploded.withColumn(
        "shingle", _hash_shingle("phrase", col("offset"), _shingle_width())
    )


def _get_shingle_hashes(shingles: DataFrame, max_broadcast: int) -> DataFrame:
    hashes = shingles.select("shingle").distinct()
    return broadcast(hashes) if hashes.count() <= max_broadcast else hashes


def _document_shingles(texts: DataFrame, window_lengths: Sequence[int]) -> DataFrame:
    """Generate shingles at each word position for the widths these windows use, plus an end-of-document row."""
    widths = sorted({min(length, SHINGLE_WORDS) for length in window_lengths})
    tokenized = texts.select(
        "doc_id", words(ascii_lower("text"), PLAIN_WORD_PATTERN).alias("words")
    )
    positions = tokenized.withColumn("width", explode(lit(widths)))
    positions = positions.withColumn("place", explode(sequence(lit(0), size("words"))))
    is_end = (col("place") == size("words")) & (col("width") == widths[0])
    return positions.withColumns(
        {
            "shingle": _hash_shingle("words", col("place"), col("width")),
            "is_end": is_end,
        }
    )


def _find_shingle_matches(doc_shingles: DataFrame, hashes: DataFrame) -> DataFrame:
    """Return a `shingle` row for each occurrence of one of `hashes`, and an `n_words` row for each document."""
    joined = doc_shingles.join(
        hashes.toDF("wanted"), col("shingle") == col("wanted"), "left"
    )
    n_words = when(col("is_end"), col("place").cast("long")).alias("n_words")
    return joined.filter("is_end OR wanted IS NOT NULL").select(
        "doc_id", col("wanted").alias("shingle"), n_words
    )


def _filter_candidate_documents(
    texts: DataFrame, occurrences: DataFrame, max_broadcast: int
) -> DataFrame:
    """Filter to documents with a matching shingle, if their IDs can be broadcast.

    Otherwise return all documents, since a full scan is cheaper than a shuffle.
    """
    ids = materialize(occurrences.select("doc_id").distinct())
    return (
        texts.join(broadcast(ids), "doc_id", "left_semi")
        if ids.count() <= max_broadcast
        else texts
    )


def _with_context(doc_shingles: DataFrame, radius: int) -> DataFrame:
    """Attach enough surrounding words to each shingle to cover any window containing it."""
    context_start = greatest(lit(0), col("place") - radius)
    return doc_shingles.select(
        "shingle",
        "doc_id",
        "place",
        size("words").alias("n_words"),
        context_start.alias("context_start"),
        F.slice("words", context_start + 1, 2 * radius + 1).alias("context"),
    )


def _select_prefix_shingles(shingles: DataFrame, percent: int) -> DataFrame:
    """Select enough of each window's rarest shingles that any match must contain at least one."""
    by_frequency = sort_array(
        collect_list(struct(zeroifnull("count").alias("count"), "shingle", "offset"))
    )
    ordered = shingles.groupBy("phrase").agg(by_frequency.alias("shingles"))
    prefix = F.slice(
        "shingles", 1, size("shingles") - _min_matching_shingles(percent) + 1
    )
    return ordered.select("phrase", inline(prefix)).drop("count")


def _verify_candidates(candidates: DataFrame, percent: int) -> DataFrame:
    """Align each window with the document at the matched shingle and compare the words rather than their hashes."""
    start = col("place") - col("offset")
    in_bounds = (start >= 0) & (start + size("phrase") <= col("n_words"))

    def shingle_matches(offset: Column) -> Column:
        doc_shingle = F.slice(
            "context", start - col("context_start") + offset + 1, _shingle_width()
        )
        return doc_shingle == F.slice("phrase", offset + 1, _shingle_width())

    is_contained = when(
        in_bounds,
        size(F.filter(_shingle_offsets(), shingle_matches))
        >= _min_matching_shingles(percent),
    )
    return candidates.filter(is_contained).select(
        "doc_id", "phrase", start.alias("start")
    )


def _aggregate_hits(matches: DataFrame) -> DataFrame:
    matched_spans = collect_set(sequence("start", col("start") + size("phrase") - 1))
    return matches.groupBy("doc_id").agg(
        sort_array(array_distinct(flatten(matched_spans))).alias("hit_words"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
