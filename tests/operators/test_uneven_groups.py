"""Test row positions, running totals, quantiles and sampling on skewed groups with many ties."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from oddbeat.operators import quantiles
from oddbeat.operators.groups import join_group_columns, count_by_group
from oddbeat.operators.ordering import with_position, with_running_totals
from oddbeat.operators.quantiles import Distribution, quantiles_by_group
from oddbeat.operators.sampling import with_stratified_sample, with_train_test_split
from oddbeat.sources import small
from tests.support.compare import get_executed_plan

_RNG = random.Random(3)
_KEYS = _RNG.choices(["hot", None, "b", "c", "d"], [20, 6, 5, 4, 0.3], k=600)
ROWS = [(i, key, float(_RNG.randrange(9))) for i, key in enumerate(_KEYS)]


@pytest.fixture
def rows(spark):
    return small.create_dataframe(spark, ROWS, "id BIGINT, key STRING, value DOUBLE")


def values_by_key() -> dict:
    groups = defaultdict(list)
    for _, key, value in ROWS:
        groups[key].append(value)
    return groups


def test_positions_and_lead_values(rows, any_limits):
    ranked_df = with_position(rows, ["key"], ["value"], {"later": ("value", 30)})
    assert Counter(map(tuple, ranked_df.drop("id").collect())) == Counter(
        (key, value, pos, len(values), next(iter(sorted(values)[pos + 30 :]), None))
        for key, values in values_by_key().items()
        for pos, value in enumerate(sorted(values))
    )


def test_positions_without_partition_keys(rows, any_limits):
    assert all(row.pos == row.id for row in with_position(rows, [], ["id"]).collect())


def test_running_totals(rows, any_limits):
    totals_df = with_running_totals(
        rows, ["key"], ["id"], {"total": "value", "seen": "1L"}
    )
    assert Counter(
        map(tuple, totals_df.select("key", "seen", "total").collect())
    ) == Counter(
        (key, running_count, total)
        for key, values in values_by_key().items()
        for running_count, total in enumerate(accumulate(values), start=1)
    )


def test_large_group_of_duplicates_is_split_across_partitions(spark, tight_limits):
    duplicates_df = spark.range(0, 4000, 1, 8).selectExpr("1 AS key", "0 AS value")
    ranked_df = with_position(duplicates_df, ["key"], ["value"]).withColumn(
        "task", spark_partition_id()
    )
    actual = ranked_df.collect()
    assert sorted(row.pos for row in actual) == list(range(4000))
    assert max(Counter(row.task for row in actual).values()) <= 1500


def test_join_group_columns_matches_each_row_exactly_once(rows, any_limits):
    joined_df = join_group_columns(rows, count_by_group(rows, ["key"]), ["key"])
    groups = values_by_key()
    assert sorted(map(tuple, joined_df.collect())) == [
        (*row, len(groups[row[1]])) for row in ROWS
    ]


def test_quantiles_by_group(rows, any_limits):
    actual = quantiles_by_group(
        rows, ["key"], "id", {"low": 0, "odd": 0.37, "high": 1}
    ).collect()
    assert len(actual) == 5
    for key, _, *quantile_values in actual:
        ids = [row_id for row_id, row_key, _ in ROWS if row_key == key]
        assert quantile_values == pytest.approx(np.quantile(ids, [0, 0.37, 1]))


@pytest.mark.parametrize(
    "values",
    [
        [4.0],
        [0.5] * 100 + [0.6],
        [-1e300, 1e300, *(2.0**-power for power in range(40))],
        [_RNG.gauss(0, 1) for _ in range(500)],
    ],
)
def test_exact_quantiles_over_several_passes(spark, monkeypatch, values):
    monkeypatch.setattr(quantiles, "BINS_PER_PASS", 16)
    values_df = small.create_dataframe(
        spark, [[value] for value in [*values, None]], "value DOUBLE"
    )
    probabilities = [0, 0.5, 0.9, 1]
    assert Distribution(values_df, "value").quantiles(probabilities) == pytest.approx(
        np.quantile(values, probabilities), rel=1e-12, abs=0
    )


def test_quantiles_of_empty_input_are_none(rows):
    assert Distribution(rows.filter("false"), "value").quantiles([0.5]) == [None]


@pytest.mark.parametrize(
    ("size", "test_rows"), [(0, 0), (1, 1), (10, 3), (20_001, 5001)]
)
def test_train_test_split_is_exact_without_shuffle(spark, size, test_rows):
    split_df = with_train_test_split(spark.range(size), "id")
    assert split_df.filter("subset = 'test'").count() == test_rows
    assert "Exchange" not in get_executed_plan(split_df)


def test_train_test_split_depends_on_seed_but_not_partitioning(spark):
    def collect_test_set(df, seed):
        return set(
            with_train_test_split(df, "id", seed=seed)
            .filter("subset = 'test'")
            .collect()
        )

    ids_df = spark.range(2000)
    assert (
        collect_test_set(ids_df, 1)
        == collect_test_set(ids_df.repartition(7), 1)
        != collect_test_set(ids_df, 2)
    )


def test_stratified_sample_size_is_exact_per_group(spark, any_limits):
    group_sizes = {"a": 199, "b": 200, "c": 1000, "d": 5999, None: 400}
    keys = [key for key, size in group_sizes.items() for _ in range(size)]
    input_df = small.create_dataframe(spark, enumerate(keys), "id BIGINT, key STRING")
    result, repartitioned_result = (
        sorted(with_stratified_sample(df, ["key"], 0.005, "id", seed=5).collect())
        for df in (input_df, input_df.repartition(3))
    )
    assert result == repartitioned_result and len(result) == len(keys)
    assert Counter(row.key for row in result if row.picked) == {
        "b": 1,
        "c": 5,
        "d": 29,
        None: 2,
    }
