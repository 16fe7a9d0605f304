"""Reject documents that are too short, too repetitive, or outliers for their language and source.

Fixed thresholds don't generalize across domains: junk in news text may be normal in a code forum.
Each language and source therefore gets its own robust covariance estimate, and multivariate outliers
are rejected. Everything runs in SQL functions, and no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from smeltlake.functions.reuse import let
from smeltlake.llm.corpus import (
    WHITESPACE_TOKEN_PATTERN,
    documents,
    read_table,
    exclude_documents,
    words,
)
from smeltlake.llm.mcd import RobustCovariance, chi_square_quantile
from smeltlake.llm.runtime import materialize, materialize_result
from smeltlake.operators.skew import join_dimension, join_stored_dimension

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOL_PATTERN = "[#*$%&|<>]"

MIN_STRATUM_DOCS = 40
# Text statistics are much heavier-tailed than a normal distribution, so a typical quantile would reject good documents.
OUTLIER_QUANTILE = 1 - 1e-9

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Log and arcsine square root transforms stabilize the variance. Each divisor is a difference considered negligible.
FEATURE_EXPRESSIONS = {
    "size": "ln(n_words) / 0.5",
    "word_length": "ln(word_chars / n_words) / 0.08",
    "symbols": "asin(sqrt(n_symbols / word_chars)) / 0.025",
    "capitals": "asin(sqrt(n_capitals / word_chars)) / 0.06",
    "digits": "asin(sqrt(n_digits / word_chars)) / 0.06",
    "dup_lines": "asin(sqrt(n_dup_lines / n_lines)) / 0.12",
    "repeats": "asin(sqrt(n_repeat_words / n_words)) / 0.12",
}


def evaluate_quality(
    docs: DataFrame,
    outlier_quantile: float = OUTLIER_QUANTILE,
    min_stratum_docs: int = MIN_STRATUM_DOCS,
) -> DataFrame:
    """Return each document's counts, `base_failed`, `kept`, `stratum` and Mahalanobis `distance` in that stratum.

    A document fails the base rules if it has fewer than 50 words (including null and empty texts) or
    more than half its words are in repeated windows. It gets a null distance and is excluded from fitting.
    Feature vectors are deduplicated before fitting, so duplicate documents don't bias the estimate.

    A source with too few documents in a language, or a null source, is pooled with the other such
    sources of that language. A pool that is still too small, or has a null language, falls back to a
    catch-all pool. If that is also too small, its documents are kept with a null distance. See `corpus`
    for how other edge cases are handled.
    """
    estimator = RobustCovariance(list(FEATURE_EXPRESSIONS))
    max_distance = (
        chi_square_quantile(outlier_quantile, len(FEATURE_EXPRESSIONS)) ** 0.5
    )

    def build() -> DataFrame:
        stats = materialize(text_statistics(docs))
        passed = stats.filter(~col("base_failed"))
        feature_columns = {
            name: expr(expression) for name, expression in FEATURE_EXPRESSIONS.items()
        }
        features = materialize(
            _assign_strata(passed, min_stratum_docs).withColumns(feature_columns)
        )
        distinct_features = (
            features.filter(col("stratum").isNotNull())
            .select("stratum", *FEATURE_EXPRESSIONS)
            .distinct()
        )
        scored = join_stored_dimension(
            features, estimator.fit(materialize(distinct_features)), ["stratum"]
        )
        scored = scored.withColumn("distance", sqrt(F.abs(estimator.squared_distance)))
        is_kept = (
            ~col("base_failed") & (zeroifnull("distance") <= max_distance)
        ).alias("kept")
        all_docs = scored.unionByName(
            stats.filter("base_failed"), allowMissingColumns=True
        )
        return all_docs.select(
            "doc_id", *COUNT_COLUMNS, "base_failed", is_kept, "stratum", "distance"
        )

    return materialize_result(docs.sparkSession, build)


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """Return the documents that pass `evaluate_quality`, preserving all columns."""
    return exclude_documents(docs, evaluate_quality(docs).filter(~col("kept")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document in a corpus and report whether it fails the base rules or the robust distance check."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Compute counts over each document's full text and flag documents that fail the base rules."""
    lines = F.filter(
        split("text", "\n"), lambda line: line.rlike(WHITESPACE_TOKEN_PATTERN)
    )
    tokenized = documents(docs, "lang", "source").withColumns(
        {"words": words("text", WHITESPACE_TOKEN_PATTERN), "lines": lines}
    )
    tokenized = tokenized.withColumn("window_keys", _window_keys())
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_window_words(),
        "n_lines": size("lines"),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_digits": regexp_count("text", lit("[0-9]")),
    }
    stats = tokenized.select(
        "doc_id",
        "lang",
        "source",
        *(n.cast("long").alias(name) for name, n in counts.items()),
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return stats.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
    )


def _window_words(start: Column) -> list[Column]:
    return [get("words", start + offset) for offset in range(REPEAT_WINDOW)]


def _window_keys() -> Column:
    """Build a key per window (hash in the high bits, start in the low bits), sorted so equal hashes are adjacent."""
    return sort_array(
        transform(
            "words",
            lambda _, start: shiftleft(xxhash64(*_window_words(start)), 31) + start,
        )
    )


def _count_repeated_window_words() -> Column:
    """Count words in repeated windows. Only the few windows with a duplicate hash are re-sorted and compared by text."""
    keys = col("window_keys")
    duplicate_indices = F.filter(
        sequence(lit(0), size(keys)),
        lambda i: _same_hash(get(keys, i), get(keys, i - 1)),
    )
    candidate_keys = array_distinct(
        flatten(transform(duplicate_indices, lambda i: F.slice(keys, i, 2)))
    )

    def decode_window(key: Column) -> Column:
        start = key.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *_window_words(start)).alias("phrase"), start.alias("start")
        )

    def count_covered_words(windows: Column) -> Column:
        def is_repeated(window: Column, i: Column) -> Column:
            return window.phrase.isin(
                get(windows, i - 1).phrase, get(windows, i + 1).phrase
            )

        starts = F.filter(windows, is_repeated).start
        positions = transform(
            starts, lambda start: sequence(start, start + (REPEAT_WINDOW - 1))
        )
        return size(array_distinct(flatten(positions)))

    return let(
        sort_array(transform(candidate_keys, decode_window)), count_covered_words
    )


def _same_hash(key: Column, other: Column) -> Column:
    return shiftright(key.bitwiseXOR(other), 31) == 0


def _assign_strata(df: DataFrame, min_docs: int) -> DataFrame:
    """Add a JSON `stratum` label to each row, omitting null or pooled fields."""
    source = when(col("lang").isNotNull(), col("source")).alias("source")
    keyed = df.withColumn("group", to_json(struct("lang", source)))
    groups = materialize(
        keyed.groupBy("group", "lang").count().withColumn("stratum", col("group"))
    )
    for fallback in (to_json(struct("lang")), lit("{}"), lit(None)):
        sizes = groups.groupBy("stratum").agg(F.sum("count").alias("n_docs"))
        stratum = when(col("n_docs") >= min_docs, col("stratum")).otherwise(fallback)
        groups = materialize(
            join_dimension(groups, sizes, ["stratum"])
            .withColumn("stratum", stratum)
            .drop("n_docs")
        )
    return join_stored_dimension(
        keyed, groups.select("group", "stratum"), ["group"]
    ).drop("group")
