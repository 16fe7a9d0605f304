"""Detect licenses and rights notices in documents so that restricted content can be filtered out.

A single pass tokenises each text and looks up the rule keywords. A rule's regex runs only if its
keyword is present, so most documents skip pattern matching. Everything uses built-in Spark SQL
functions, and only match positions are shuffled, in a single shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode_outer,
    from_json,
    lit,
    octet_length,
    posexplode_outer,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from smeltlake.functions.reuse import let
from smeltlake.llm.corpus import (
    PLAIN_WORD_PATTERN,
    ascii_lower,
    documents,
    read_table,
    words,
)
from smeltlake.llm.license_rules import RULES, Rule

RULE_ARRAY_TYPE = (
    "array<struct<number int, label string, keyword string, pattern string, priority int, confidence double,"
    " is_base boolean>>"
)


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return `n_words`, base phrase statistics, `labels`, `score` and `detections` for each document.

    `n_base`, `first_word`, `last_word` and `base_labels` summarise all base phrase matches, using the
    zero-based word offsets at which they start. `detections` excludes matches that overlap a
    higher-priority match or are contained in another match of equal priority. `labels` combines the
    base and detection labels, and `score` is the highest confidence among the detections.

    Text with no matches, including null or empty text, gets empty labels, null offsets and a score
    of 0. See `corpus` for how other edge cases are handled.
    """
    is_detection = (
        ~_is_suppressed({rule.priority for rule in rules}) & col("label").isNotNull()
    )
    matches = _find_rule_matches(docs, rules).withColumn("stands", is_detection)
    is_base = col("is_base")
    is_detection = col("stands")

    def collect_labels(condition: Column) -> Column:
        return array_join(sort_array(collect_set(when(condition, col("label")))), ",")

    return matches.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        count_if(is_base).alias("n_base"),
        F.min(when(is_base, col("first_word"))).alias("first_word"),
        F.max(when(is_base, col("first_word"))).alias("last_word"),
        collect_labels(is_base).alias("base_labels"),
        collect_labels(is_base | is_detection).alias("labels"),
        F.max(when(is_detection, col("confidence")).otherwise(0.0)).alias("score"),
        sort_array(
            collect_list(when(is_detection, struct("first_word", "last_word", "label")))
        ).alias("detections"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document in a corpus with the licenses and rights notices it contains."""
    return scan_licenses(read_table(spark, data_dir, "documents")).drop("detections")


def _find_rule_matches(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each match with its rule and word span. Unmatched documents and candidate rules yield null match fields.

    Wrapping a rule's matches in delimiters and splitting on them produces alternating unmatched and
    matched segments. The number of spaces in the preceding segments gives a match's word offset.
    """
    indexed_rules = [
        {"number": index, **asdict(rule)} for index, rule in enumerate(rules)
    ]
    rule_array = from_json(lit(json.dumps(indexed_rules)), RULE_ARRAY_TYPE)
    matched_keywords = array_intersect("words", array_distinct(rule_array.keyword))
    candidate_rules = let(
        matched_keywords,
        lambda keywords: F.filter(
            rule_array, lambda rule: array_contains(keywords, rule.keyword)
        ),
    )

    tokenised = documents(docs).select(
        "doc_id", words(ascii_lower("text"), PLAIN_WORD_PATTERN).alias("words")
    )
    normalised = tokenised.select(
        "doc_id",
        size("words").cast("long").alias("n_words"),
        concat(lit(" "), array_join("words", " "), lit(" ")).alias("text"),
        candidate_rules.number.alias("numbers"),
    )
    doc_rule_pairs = normalised.withColumn("number", explode_outer("numbers"))
    whole_word_pattern = concat(
        lit("(?<= )(?:"), rule_array[col("number")].pattern, lit(")(?= )")
    )
    segments = split(regexp_replace("text", whole_word_pattern, lit("|$0|")), r"\|")
    space_counts = transform(
        segments,
        lambda segment: octet_length(segment)
        - octet_length(replace(segment, lit(" "))),
    )
    segment_rows = doc_rule_pairs.select(
        "doc_id",
        "n_words",
        "number",
        posexplode_outer(space_counts).alias("part", "spaces"),
    )

    last_word = (
        F.sum("spaces").over(Window.partitionBy("doc_id", "number").orderBy("part")) - 1
    )
    is_match = col("part") % 2 == 1
    with_offsets = segment_rows.repartition("doc_id").withColumn(
        "last_word", when(is_match, last_word)
    )
    rule = rule_array[when(is_match, col("number"))]
    return with_offsets.filter(is_match | (zeroifnull("part") == 0)).select(
        "doc_id",
        "n_words",
        (col("last_word") - col("spaces")).alias("first_word"),
        "last_word",
        *(
            rule[name].alias(name)
            for name in ("number", "label", "priority", "confidence", "is_base")
        ),
    )


def _is_suppressed(priorities: set[int]) -> Column:
    """Flag matches overridden by another match, using forward and backward windows to avoid pairwise comparisons."""
    first_word = col("first_word")
    last_word = col("last_word")
    priority = col("priority")
    priority_window = Window.partitionBy("doc_id", "priority").orderBy(
        first_word, last_word.desc(), "number"
    )
    suppressed = (
        F.max(last_word).over(
            priority_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        >= last_word
    )
    forward_window, backward_window = (
        Window.partitionBy("doc_id").orderBy(order)
        for order in (first_word.asc(), first_word.desc())
    )
    for level in sorted(priorities)[:-1]:
        overlaps_preceding = (
            F.max(when(priority > level, last_word)).over(forward_window) >= first_word
        )
        overlaps_following = (
            F.min(when(priority > level, first_word)).over(backward_window) <= last_word
        )
        suppressed |= (priority == level) & (overlaps_preceding | overlaps_following)
    return coalesce(suppressed, lit(False))
