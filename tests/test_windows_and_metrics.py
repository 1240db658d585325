import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hostweave.functions.times import parse_flow_time
from hostweave.operators.metrics import (
    classification_report,
    evaluation_summary,
    split_metrics,
    with_predictions,
)
from hostweave.operators.splits import SplitSettings, stratified_split
from hostweave.operators.windows import WindowSettings, assign_windows, choose_windows
from hostweave.sources.reports import figures
from tests.building import frame
from tests.comparing import collect_sorted_rows

SCORE_SCHEMA = "y int, logit_0 double, logit_1 double"


def test_parse_flow_time_accepts_only_the_three_supported_formats(spark):
    valid_times = {
        "2024-03-05 09:07:30": 1709629650,
        "05/03/2024 09:07:30": 1709629650,
        "5/3/2024 9:07": 1709629620,
        "10/3/2024 2:30": 1710037800,
        "1/1/1970 0:00": 0,
    }
    invalid_times = [
        *(
            None,
            "",
            "5/3/",
            " 5/3/2024 9:07",
            "5/3/2024 9:07\n",
            "5/3/2024 9:7",
            "2024-3-5 09:07:30",
        ),
        *(
            "31/02/2024 10:15",
            "5/13/2024 9:07",
            "5/3/2024 24:00",
            "5/3/2024 9:07:60",
            "0/3/2024 9:07",
        ),
        *(
            "0000-00-00 00:00:00",
            "2023-02-29 00:00:00",
            "2024-03-05 24:00:00",
            "2024-03-05 09:07:60",
        ),
    ]
    times_df = frame(
        spark, [(text,) for text in [*valid_times, *invalid_times]], "time_text string"
    )
    parsed = dict(
        times_df.select("time_text", F.unix_seconds(parse_flow_time())).collect()
    )
    assert parsed == valid_times | dict.fromkeys(invalid_times)


def test_windows_start_at_the_first_flow_with_both_addresses(spark):
    times = ["1/1/2024 0:02", "1/1/2024 0:06:59", "1/1/2024 0:07", "junk"]
    rows = [(row_id, "a", "b", "BENIGN", time) for row_id, time in enumerate(times)]
    rows.append((9, "a", None, "", "1/1/2024 0:00"))
    flows_df = frame(
        spark,
        rows,
        "row_id bigint, src_ip string, dst_ip string, label string, time_text string",
    )
    assert collect_sorted_rows(
        assign_windows(flows_df).select("row_id", "time_window")
    ) == [(0, 0), (1, 0), (2, 1)]


def test_sampled_window_below_min_flows_is_not_replaced(spark):
    windowed_df = frame(
        spark,
        [(window,) for window in [0, 0, 1, 1, 4, 5, 5, 7, 7, 8, 9]],
        "time_window bigint",
    )
    window_rows = collect_sorted_rows(
        choose_windows(windowed_df, WindowSettings(min_flows=2, max_snapshots=3))
    )
    assert [
        (window, is_snapshot)
        for window, _, is_sampled, is_snapshot in window_rows
        if is_sampled
    ] == [
        (0, True),
        (4, False),
        (7, True),
    ]


def test_metrics_are_computed_from_valid_predictions_only(spark):
    cases = [(1, 0.9), (1, 0.4), (0, 0.6), (0, 0.4), (0, 0.5), (0, 0.1)]
    invalid_rows = [(1, math.nan, 0), (0, 0, math.inf), (1, None, 0), (2, 0, 1)]
    scores_df = frame(
        spark,
        [(y, math.log(1 - p), math.log(p)) for y, p in cases] + invalid_rows,
        SCORE_SCHEMA,
    )
    counts = {"nodes": 6, "tn": 3, "fp": 1, "fn": 1, "tp": 1}
    metrics = {
        "loss": 0.541213,
        "accuracy": 2 / 3,
        "precision": 0.5,
        "recall": 0.5,
        "f1": 0.5,
        "roc_auc": 11 / 16,
    }
    assert figures(evaluation_summary(scores_df)) == pytest.approx(counts | metrics)
    single_run_df = scores_df.selectExpr("*", "'a' AS run_name", "'test' AS split_name")
    assert figures(split_metrics(single_run_df))["weighted_loss"] == pytest.approx(
        0.533616
    )


def test_metrics_handle_extreme_logits_and_a_single_class(spark):
    scores_df = frame(spark, [(0, 4000, -4000), (0, -4000, 4000)], SCORE_SCHEMA)
    assert collect_sorted_rows(with_predictions(scores_df).select("probability")) == [
        (0,),
        (1,),
    ]
    summary = figures(evaluation_summary(scores_df))
    assert (summary["loss"], summary["recall"], summary["roc_auc"]) == (4000, 0, 0)
    report_df = classification_report(scores_df.filter("logit_0 > 0"))
    assert collect_sorted_rows(report_df.select("report_row", "f1")) == [
        ("0", 1),
        ("macro avg", 1),
        ("weighted avg", 1),
    ]


def test_split_sizes_follow_the_ratios_exactly(spark):
    hosts_df = frame(
        spark, [(f"h{i}", int(i < 90)) for i in range(97)], "ip string, y int"
    )
    split_df = stratified_split(hosts_df, SplitSettings(0.7, 0.1, 0.2, seed=7))
    assert Counter(collect_sorted_rows(split_df.drop("ip"))) == {
        (1, "train"): 63,
        (1, "val"): 9,
        (1, "test"): 18,
        (0, "train"): 4,
        (0, "val"): 1,
        (0, "test"): 2,
    }
    with pytest.raises(ValueError, match="add up to 1"):
        SplitSettings(0.7, 0.2, 0.2)
