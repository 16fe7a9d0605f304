"""Tests for the general-purpose operators, using brute-force Python reference results and skewed keys."""

from __future__ import annotations

import bisect
import random
import statistics
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from smeltlake.operators import running, scd, skew
from smeltlake.operators.as_of import as_of_join
from smeltlake.operators.change_feed import change_feed
from smeltlake.operators.components import connected_components
from smeltlake.operators.order_stats import medians, with_rank
from smeltlake.operators.ranges import smallest_values
from smeltlake.session import create_small_df
from smeltlake.storage.merge import prefilter_by_first_key, semi_join_on_keys
from smeltlake.storage.scratch import repeat_until
from tests.support import assert_same_rows, get_executed_plan, rows

ITEM_SCHEMA = "key string, position int, value int"
LOG = scd.ChangeLog(("key",), "sequence", ("is_gone", "position"), delete="is_gone")


@pytest.fixture(scope="module")
def items() -> list[tuple]:
    """Return skewed rows: about a third have the key `hot` and a fifth have a null key."""
    rng = random.Random(3)
    keys = ["hot"] * 5 + [None] * 3 + [f"k{i}" for i in range(7)]
    return [
        (rng.choice(keys), position, rng.choice([*range(-60, 60)] + [None] * 30))
        for position in range(450)
    ]


@pytest.fixture(params=["spark", "strained"])
def session(request):
    return request.getfixturevalue(request.param)


def get_max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition."""
    row_counts = Counter(
        partition_id
        for partition_id, *_ in df.select(spark_partition_id(), "*").collect()
    )
    return max(row_counts.values()) / row_counts.total()


def test_running_aggregates_match_brute_force(session, items):
    aggregations = {
        "so_far": running.total("value", running.THROUGH_CURRENT_ROW),
        "lowest_before": running.least("value", running.PRECEDING),
        "highest_after": running.greatest("value", running.FOLLOWING),
        "previous": running.nearest("value", running.PRECEDING),
        "following": running.nearest("value", running.FOLLOWING),
    }

    def compute_expected_row(key, position, value) -> tuple:
        preceding = [
            v for k, p, v in items if k == key and p < position and v is not None
        ]
        following = [
            v for k, p, v in items if k == key and p > position and v is not None
        ]
        running_total = (
            sum(preceding, value or 0) if preceding or value is not None else None
        )
        neighbours = preceding[-1] if preceding else None, (
            following[0] if following else None
        )
        return (
            key,
            position,
            value,
            running_total,
            min(preceding, default=None),
            max(following, default=None),
            *neighbours,
        )

    result_df = running.scan(
        create_small_df(session, items, ITEM_SCHEMA),
        ["key"],
        ["position"],
        aggregations,
    )
    assert_same_rows(result_df, [compute_expected_row(*item) for item in items])


def test_running_scan_distributes_single_hot_key_across_partitions(strained):
    single_key_df = strained.range(20_000).select(lit("hot").alias("key"), "id")
    assert (
        get_max_partition_share(
            running.scan(
                single_key_df,
                ["key"],
                ["id"],
                {"sum": running.total("id", running.PRECEDING)},
            )
        )
        < 0.4
    )


@pytest.mark.parametrize(
    "key, shuffles", [("id % 500", 1), ("CASE WHEN id % 3 > 0 THEN id % 500 END", 3)]
)
def test_sort_parallelism_scales_with_input_size_without_extra_shuffle(
    spark, key, shuffles
):
    low_threshold_session = spark.newSession()
    low_threshold_session.conf.set(skew.HOT_KEY_ROWS_SETTING, "400")
    low_threshold_session.conf.set("spark.smeltlake.rowsPerSort", "1000")
    input_df = low_threshold_session.range(20_000).selectExpr(f"{key} AS key", "id")
    result_df = running.scan(
        input_df,
        ["key"],
        ["id"],
        {"sum": running.total("id", running.THROUGH_CURRENT_ROW)},
    )
    assert get_executed_plan(result_df).count("Exchange") == shuffles
    assert get_max_partition_share(result_df) < 0.1
    assert_same_rows(
        result_df,
        input_df.selectExpr("*", "sum(id) OVER (PARTITION BY key ORDER BY id) AS sum"),
    )


def test_dimension_join_distributes_duplicate_rows_across_partitions(strained):
    duplicates_df = strained.range(200_000, numPartitions=32).select(
        (col("id") * 0).alias("key")
    )
    joined_df = skew.join_dimension(
        duplicates_df,
        create_small_df(strained, [(0, "a"), (1, "b")], "key bigint, name string"),
        ["key"],
    )
    assert get_max_partition_share(joined_df) < 0.6


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_plain_join(strained, items, how, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    facts_df = create_small_df(strained, items, ITEM_SCHEMA)
    dimension_df = create_small_df(
        strained,
        [("hot", "a"), ("k1", "b"), ("absent", "c")],
        "key string, name string",
    )
    assert_same_rows(
        skew.join_stored_dimension(facts_df, dimension_df, ["key"], how),
        facts_df.join(dimension_df, ["key"], how),
    )


def test_medians_are_exact(session, items):
    values_by_key = {
        key: [v for k, _, v in items if k == key and v is not None]
        for key, _, _ in items
    }
    result_df = medians(create_small_df(session, items, ITEM_SCHEMA), ["key"], "value")
    assert dict(rows(result_df)) == {
        key: statistics.median(values) for key, values in values_by_key.items()
    }


def test_rank_is_equal_for_ties_and_orders_nulls_last(session, items):
    def compute_rank(key, value) -> int:
        return 1 + sum(
            k == key and v is not None and (value is None or v > value)
            for k, _, v in items
        )

    ranked_df = with_rank(
        create_small_df(session, items, ITEM_SCHEMA), ["key"], "value", "rank"
    )
    assert_same_rows(
        ranked_df,
        [
            (key, position, value, compute_rank(key, value))
            for key, position, value in items
        ],
    )


@pytest.mark.parametrize("size", [0, 1, 7, 8, 21])
def test_binary_search_matches_bisect(spark, size):
    even_values = smallest_values(spark.range(size), col("id") * 2, limit=100)
    counts_df = even_values.count_up_to(spark.range(-1, 45), col("id"), "count")
    assert dict(rows(counts_df)) == {
        value: bisect.bisect(range(0, 2 * size, 2), value) for value in range(-1, 45)
    }


def test_as_of_join_includes_updates_at_or_before_fact_time(spark):
    facts = [
        (1, "a", 9),
        (2, "a", 10),
        (3, "a", 99),
        (4, "a", None),
        (5, None, 99),
        (6, "b", 99),
    ]
    updates = [("a", 10, 1), ("a", 20, 2), ("a", None, 4), (None, 1, 8)]
    result_df = as_of_join(
        create_small_df(spark, facts, "id int, key string, at int"),
        create_small_df(spark, updates, "key string, at int, amount int"),
        ["key"],
        "at",
        "id",
        {"amount": running.total},
    )
    assert dict(rows(result_df.select("id", "amount"))) == {
        1: None,
        2: 1,
        3: 3,
        4: None,
        5: None,
        6: None,
    }


def test_key_range_prefilter_keeps_all_matches_with_few_false_positives(spark):
    target_df = spark.range(100_000)
    sparse_keys_df = spark.range(0, 100_000, 2000)
    recent_keys_df = spark.range(90_000, 100_000, 2)
    assert_same_rows(
        prefilter_by_first_key(target_df, sparse_keys_df, ["id"]), sparse_keys_df
    )
    candidate_keys = {
        key
        for (key,) in rows(prefilter_by_first_key(target_df, recent_keys_df, ["id"]))
    }
    assert (
        set(range(90_000, 100_000, 2)) <= candidate_keys <= set(range(90_000, 100_000))
    )


def test_semi_join_is_null_safe(spark, items):
    keys_df = create_small_df(spark, [["k1"], [None], [None]], "key string")
    result_df = semi_join_on_keys(
        create_small_df(spark, items, ITEM_SCHEMA), keys_df, ["key"]
    )
    assert_same_rows(result_df, [item for item in items if item[0] in ("k1", None)])


def test_connected_components_of_long_path_and_star_graphs(strained):
    path_nodes = random.Random(5).sample(range(60), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:], strict=False),
        *((500, leaf) for leaf in range(100, 200)),
        (900, 900),
    ]
    roots = dict(
        rows(connected_components(create_small_df(strained, edges, "a int, b int")))
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 200), 500], 100
    )


def test_repeat_until_keeps_only_last_iteration_on_disk(spark):
    files = []

    def is_done(df) -> bool:
        files.append(Path(urlparse(df.inputFiles()[0]).path))
        return df.first().id == 2

    assert rows(
        repeat_until(spark.range(1), lambda df: df.selectExpr("id + 1 AS id"), is_done)
    ) == [(2,)]
    assert [path.exists() for path in files] == [False, False, True]


def test_scd_history_orders_by_sequence_and_leaves_gaps_after_deletes(spark):
    changes = [
        ("a", 30, False),
        ("a", 10, False),
        ("a", 20, True),
        ("a", 20, False),
        ("a", 10, False),
    ]
    indexed_changes = [
        (position, *change)
        for position, change in enumerate([*changes, ("a", None, True), ("b", 5, True)])
    ]
    changes_df = create_small_df(
        spark,
        indexed_changes,
        "position int, key string, sequence int, is_gone boolean",
    )
    versions_df = scd.build_history(changes_df, LOG).filter(~LOG.is_delete)
    assert_same_rows(
        versions_df.select("position", "start_at", "end_at"),
        [(4, 10, 20), (0, 30, None)],
    )
    assert_same_rows(scd.current_state(changes_df, LOG).select("position"), [(0,)])


@pytest.mark.parametrize("inline_limit", [100, 1])
def test_next_truncate_is_found_below_and_above_inline_limit(
    strained, monkeypatch, inline_limit
):
    monkeypatch.setattr(scd, "MAX_INLINE_TRUNCATES", inline_limit)
    truncates_df = create_small_df(
        strained, [[10], [10], [50], [51], [None]], "truncated_at bigint"
    )
    result_df = scd.with_next_truncate(
        strained.range(100).toDF("start_at"), truncates_df
    )
    assert dict(rows(result_df)) == {
        start_at: min((t for t in (10, 50, 51) if t >= start_at), default=None)
        for start_at in range(100)
    }


def test_change_feed_uses_null_safe_comparison(spark):
    before_df = create_small_df(
        spark, [(1, "same"), (2, None), (3, None), (4, None)], "id int, text string"
    )
    after_df = create_small_df(
        spark, [(1, "same"), (2, None), (3, ""), (5, None)], "id int, text string"
    )
    expected = [
        (3, "update_preimage", None),
        (3, "update_postimage", ""),
        (4, "delete", None),
        (5, "insert", None),
    ]
    assert_same_rows(change_feed(before_df, after_df, ["id"]), expected)
