import random

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from hostweave.operators.ranking import with_row_index, with_exclusive_prefix_sum
from hostweave.operators.statistics import CLEANING_LEVELS, exact_quantiles
from hostweave.session import session_settings
from tests.building import frame

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def weighted_rows():
    rng = random.Random(1)
    keys = rng.sample(range(5000), 300)
    return [
        (rng.choice(["hot", "hot", "hot", "cold", None]), key, rng.randrange(4))
        for key in keys
    ]


def test_row_index_spans_partitions_and_restarts_per_group(spark, weighted_rows):
    df = frame(spark, weighted_rows, "team string, key int, weight bigint")
    with session_settings(spark, NO_COALESCE_SETTINGS):
        global_df = with_row_index(df, "place", ["key"])
        grouped_df = with_row_index(df, "place", ["key"], by=["team"])
        assert global_df.rdd.getNumPartitions() > 1
    assert [row.place for row in global_df.orderBy("key").collect()] == list(range(300))
    for row in grouped_df.collect():
        assert row.place == sum(
            team == row.team and key < row.key for team, key, _ in weighted_rows
        )
    assert grouped_df.count() == 300


def test_exclusive_prefix_sum_spans_partitions(spark, weighted_rows):
    df = frame(spark, weighted_rows, "team string, key int, weight bigint")
    with session_settings(spark, NO_COALESCE_SETTINGS):
        totals = with_exclusive_prefix_sum(
            df, "before", "weight", ["key"], by=["team"]
        ).collect()
    assert len(totals) == 300
    for row in totals:
        assert row.before == sum(
            weight
            for team, key, weight in weighted_rows
            if team == row.team and key < row.key
        )


def test_quantiles_are_exact_after_repeated_range_subdivision(spark):
    rng = np.random.default_rng(0)
    columns = {
        "crowded": np.append(1 + rng.random(599) * 1e-9, 1.01),
        "tied": rng.choice([0.0, -0.0, 0.0, 7.0], 600),
        "wide": rng.standard_cauchy(600) * 10.0 ** rng.integers(-200, 200, 600),
    }
    teams = np.arange(600) % 2
    rows = [
        *zip(teams, *columns.values()),
        (None, 5.0, 5.0, 5.0),
        (0, np.nan, np.inf, None),
    ]
    df = frame(spark, rows, "team int, crowded double, tied double, wide double")
    actual = exact_quantiles(
        df, list(columns), CLEANING_LEVELS, by=["team"], sortable_values=4
    ).collect()
    assert len(actual) == 6
    for row in actual:
        expected = np.quantile(
            columns[row.measure][teams == row.team], list(CLEANING_LEVELS.values())
        )
        assert row.present == 300
        np.testing.assert_allclose(
            [row[name] for name in CLEANING_LEVELS], expected, rtol=1e-13
        )


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(strategies.lists(strategies.floats(-1e300, 1e300), min_size=1, max_size=30))
def test_median_of_arbitrary_doubles_lies_between_middle_values(spark, values):
    (row,) = exact_quantiles(
        frame(spark, [(value,) for value in values], "x double"), ["x"], {"median": 0.5}
    ).collect()
    assert (
        sorted(values)[(len(values) - 1) // 2]
        <= row.median
        <= sorted(values)[len(values) // 2]
    )
