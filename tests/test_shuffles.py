"""Tests that unnecessary shuffles and aggregations are avoided. All rows are synthetic test data."""

from __future__ import annotations

from smeltlake.operators.dedup import split_duplicate_candidates
from smeltlake.storage.lake import Dataset, Lake
from tests.support import assert_same_rows, get_executed_plan


def test_only_rows_with_duplicate_keys_need_shuffle(strained):
    input_df = strained.range(1012).selectExpr(
        "id", "CASE WHEN id < 1010 THEN string(id % 1000) END AS key"
    )
    unique_df, duplicates_df = split_duplicate_candidates(input_df, ["key"])
    assert "Exchange hashpartitioning" not in get_executed_plan(unique_df)
    assert_same_rows(unique_df, input_df.filter("id BETWEEN 10 AND 999"))
    assert_same_rows(duplicates_df, input_df.filter("id NOT BETWEEN 10 AND 999"))


def test_change_feed_reads_appends_without_shuffle(strained, tmp_path):
    lake = Lake(strained, str(tmp_path))
    dataset = Dataset("silver", "items", "Some items.", keys=("id",))
    for start in (0, 2):
        lake.table(dataset).append(
            strained.range(start, start + 2).selectExpr("id", "-id AS value")
        )
    changes_df = lake.change_feed(dataset)
    assert sorted(changes_df.collect()) == [
        (1 + key // 2, key, "insert", -key) for key in range(4)
    ]
    assert "Exchange" not in get_executed_plan(changes_df).partition("Initial Plan")[0]
