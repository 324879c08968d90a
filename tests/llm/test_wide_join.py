import re

import pytest

from oddbeat.llm.tables import MAX_BROADCAST_ROWS, stored
from oddbeat.llm.wide_join import MAX_FILTER_BYTES, join_wide, split_by_bloom_filter
from oddbeat.session import overridden_settings
from oddbeat.sources.small import create_dataframe
from tests.support.compare import assert_same_rows, get_executed_plan

KEYS = [None, None, *[9] * 1000, *range(-1000, 1000)]
LOOKUP_VALUES = {None: "none"} | {key: f"mark {key}" for key in range(-900, 3000, 3)}
JOIN_STRATEGY_CONFS = {
    "broadcast": {MAX_BROADCAST_ROWS.key: len(LOOKUP_VALUES)},
    "filter": {},
    "crowded filter": {MAX_FILTER_BYTES.key: 512},
    "shuffle": {MAX_FILTER_BYTES.key: 0},
}


@pytest.fixture(scope="module")
def rows(spark):
    return stored(
        create_dataframe(
            spark, [(key, f"text {key}") for key in KEYS], "key BIGINT, text STRING"
        )
    )


@pytest.fixture(scope="module")
def table(spark):
    return stored(
        create_dataframe(spark, LOOKUP_VALUES.items(), "key BIGINT, mark STRING")
    )


@pytest.mark.parametrize("way", JOIN_STRATEGY_CONFS)
@pytest.mark.parametrize("keep_unmatched", [False, True])
def test_all_strategies_match_reference_join(
    spark, rows, table, long_lookups, way, keep_unmatched
):
    expected_keys = [key for key in KEYS if keep_unmatched or key in LOOKUP_VALUES]
    expected_rows = [
        {"key": key, "text": f"text {key}", "mark": LOOKUP_VALUES.get(key)}
        for key in expected_keys
    ]
    with overridden_settings(spark, JOIN_STRATEGY_CONFS[way]):
        assert_same_rows(
            join_wide(rows, table, ["key"], keep_unmatched=keep_unmatched),
            expected_rows,
        )


def test_join_handles_empty_inputs(rows, table, long_lookups):
    assert join_wide(rows, table.limit(0), ["key"]).isEmpty()
    assert join_wide(rows, table.limit(0), ["key"], keep_unmatched=True).count() == len(
        KEYS
    )
    assert join_wide(rows.limit(0), table, ["key"], keep_unmatched=True).isEmpty()


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(106_400), spark.range(6400), ["id"], blocks=100
    )
    assert unmatched_df.filter("id < 6400").isEmpty()
    assert candidates_df.count() == 106_400 - unmatched_df.count() < 6400 + 1000


@pytest.mark.parametrize("keep_unmatched", [False, True])
def test_bloom_filter_is_applied_before_shuffle(
    rows, table, long_lookups, keep_unmatched
):
    plan = get_executed_plan(
        join_wide(rows, table, ["key"], keep_unmatched=keep_unmatched)
    )
    plan_nodes = re.findall(
        r"SortMergeJoin|BroadcastHashJoin|\bExchange|FileScan", plan
    )
    assert plan_nodes[:4] == [
        "SortMergeJoin",
        "Exchange",
        "BroadcastHashJoin",
        "FileScan",
    ]
