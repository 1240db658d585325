from collections import Counter

import pytest

from hostweave.operators.features import (
    indicator_columns,
    indicator_tables,
    unpivot_indicators,
    select_graph_columns,
    with_flow_features,
    with_protocol_indicators,
)
from hostweave.operators.histograms import histograms
from hostweave.operators.imputation import impute_by_column, impute_by_label
from hostweave.operators.outliers import count_outliers, replace_outliers
from hostweave.operators.profiling import find_duplicate_groups, quality_summary
from hostweave.operators.sampling import sample_per_label, sample_uniform
from tests.building import frame
from tests.comparing import collect_sorted_rows

INF, NAN = float("inf"), float("nan")


def table(spark, schema, *columns):
    return frame(
        spark,
        [(row_id, *row) for row_id, row in enumerate(zip(*columns))],
        f"row_id bigint, {schema}",
    )


def column_values(flows, column):
    return [value for _, value in collect_sorted_rows(flows.select("row_id", column))]


def test_column_imputation_uses_median_for_numbers_and_smallest_mode_for_strings(spark):
    flows = table(
        spark,
        "label string, x double, void double, dst_port int",
        ["b", "a", None, ""],
        [1, NAN, 4, -INF],
        [None, NAN, None, None],
        [80, None, 80, 80],
    )
    imputation = impute_by_column(flows)
    assert collect_sorted_rows(imputation.flows.drop("row_id")) == [
        ("", 2.5, None, 80),
        ("", 4, None, 80),
        ("a", 2.5, None, None),
        ("b", 1, None, 80),
    ]
    assert (imputation.missing_before, imputation.missing_after) == (8, 5)


def test_global_median_is_computed_after_per_label_imputation(spark):
    flows = table(
        spark,
        "label string, x double",
        [*"aaabbc", None, None],
        [1, INF, None, 10, 20, None, None, 0.5],
    )
    assert column_values(impute_by_label(flows).flows, "x") == [
        1,
        1,
        1,
        10,
        20,
        1,
        1,
        0.5,
    ]


def test_low_and_high_outliers_are_replaced_with_99th_percentile(spark):
    replacement = replace_outliers(
        table(spark, "x double", [-100, 1, 2, 3, 4, 5, 6, 7, 200, INF]), ["x"]
    )
    assert column_values(replacement.flows, "x") == pytest.approx(
        [184.56, 1, 2, 3, 4, 5, 6, 7, 184.56, None]
    )
    assert replacement.rule.limits["x"][:2] == (-10, 18) and replacement.replaced == 2


def test_constant_single_value_and_all_null_columns_have_no_outliers(spark):
    flows = table(
        spark,
        "constant double, single double, void double",
        [0.1] * 7,
        [5] + [None] * 6,
        [None] * 7,
    )
    counts = count_outliers(flows, flows.columns[1:], "zscore")
    assert collect_sorted_rows(
        counts.select(
            "measure", "present", "sample_deviation", "low_outliers", "high_outliers"
        )
    ) == [
        ("constant", 7, 0, 0, 0),
        ("single", 1, None, 0, 0),
        ("void", 0, None, 0, 0),
    ]


def test_features_with_missing_input_columns_are_skipped(spark):
    schema = "flow_duration double, total_fwd_packets double, protocol int"
    flows = table(spark, schema, [-1, 0, INF], [1] * 3, [17, None, 6])
    features = with_protocol_indicators(with_flow_features(flows))
    assert features.columns[4:] == ["log_flow_duration", "proto_6", "proto_17"]
    assert [row[4:] for row in collect_sorted_rows(features)] == [
        (None, 0, 1),
        (0, 0, 0),
        (None, 1, 0),
    ]
    expected_columns = [
        "row_id",
        "protocol",
        "flow_duration",
        "total_fwd_packets",
        "proto_6",
        "proto_17",
    ]
    assert select_graph_columns(features).columns == expected_columns


def test_samples_have_exact_sizes_and_are_independent_of_partitioning(spark):
    flows = table(
        spark, "label string", ["a"] * 900 + ["b"] * 8 + ["c"] * 2 + [None] * 90
    )
    assert Counter(column_values(sample_per_label(flows, 30), "label")) == {
        "a": 10,
        "b": 8,
        "c": 2,
    }
    sampled_rows = collect_sorted_rows(sample_uniform(flows, 25))
    assert len(sampled_rows) == 25 and sampled_rows == collect_sorted_rows(
        sample_uniform(flows.repartition(3), 25)
    )
    assert sample_uniform(flows, 0).isEmpty()


def test_duplicate_detection_treats_null_nan_and_infinity_as_equal(spark):
    flows = table(
        spark,
        "note string, x double",
        [None, None, None, "a", "a ", "a"],
        [None, NAN, INF, 1, 1, 1],
    )
    assert collect_sorted_rows(find_duplicate_groups(flows)) == [(0, 2, 3), (3, 5, 2)]
    assert collect_sorted_rows(quality_summary(flows)) == [(6, 6, 3, 0, 0, 0, 0, 2)]


def test_histograms_include_upper_bound_and_widen_zero_width_range(spark):
    binned = histograms(
        table(spark, "x double, y double", [0, 1, 4], [7, 7, NAN]), ["x", "y"], bins=2
    )
    assert collect_sorted_rows(binned.drop("density")) == [
        ("x", 0, 0, 4, 2),
        ("x", 1, 0, 4, 1),
        ("y", 0, 6.5, 7.5, 0),
        ("y", 1, 6.5, 7.5, 2),
    ]


def test_high_cardinality_protocol_column_gets_all_indicators(spark):
    protocols = [None, -1, 6, 17, *range(1000, 2100)]
    flows = table(spark, "protocol int", protocols)
    assert indicator_columns(with_protocol_indicators(flows.filter("row_id < 5"))) == [
        f"proto_{code}" for code in (-1, 6, 17, 1000)
    ]
    tables = indicator_tables(flows)
    assert sum(map(indicator_columns, tables), []) == [
        f"proto_{code}" for code in protocols[1:]
    ]
    assert max(len(df.columns) for df in tables) == 514
    indicators = unpivot_indicators(*tables)
    assert indicators.count() == len(protocols) * (len(protocols) - 1)
    assert (
        collect_sorted_rows(indicators.filter("is_set = 1"))
        == [(n, f"proto_{code}", 1) for n, code in enumerate(protocols)][1:]
    )
