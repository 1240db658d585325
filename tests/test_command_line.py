from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hostweave.cli import Command, parse_arguments
from hostweave.plans.graph_merging import read_merged_edges
from hostweave.plans.settings import Settings
from hostweave.sources.versions import current_version
from hostweave.streaming import graph, scoring
from tests.building import (
    SIX_HOST_FLOWS,
    SMALL_FLOW_SCHEMA,
    arrow_table,
    frame,
    make_hub_network,
    make_feed,
    make_sensor_file,
)

SMALL_RUN_CONFIG = """
[preprocess]
sample_size = 80
imputation = "column"
handle_outliers = false
[graph]
centralities = false
directed = false
[model]
hidden_dim = 4
input_features = ["out_degree", "in_degree"]
[split]
seed = 5
"""


@pytest.fixture
def run(spark, tmp_path):
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / "monday.csv").write_bytes(
        make_sensor_file(make_hub_network(flows=200))
    )
    (tmp_path / "feed").mkdir()
    pq.write_table(
        arrow_table(make_feed(), "flow_feed"), tmp_path / "feed" / "part.parquet"
    )
    (tmp_path / "settings.toml").write_text(SMALL_RUN_CONFIG)

    def run_job(job, *options):
        common_args = [
            "--workspace",
            f"{tmp_path}/work",
            "--settings",
            f"{tmp_path}/settings.toml",
        ]
        return Command(spark, parse_arguments([job, *common_args, *options])).run()

    return run_job


@pytest.mark.parametrize(
    "text", ["[trainig]", "[training]\nepochs = 3", "[model]\nmodel_type = 'gin'"]
)
def test_invalid_settings_are_rejected(text):
    with pytest.raises(ValueError):
        Settings.from_toml(text)


def test_example_settings_match_defaults():
    assert (
        Settings.from_toml(
            (Path(__file__).parents[1] / "settings.example.toml").read_text()
        )
        == Settings()
    )


def test_merge_and_watch_graph_record_counts_match(spark, tmp_path, run):
    pq.write_table(
        arrow_table(SIX_HOST_FLOWS, SMALL_FLOW_SCHEMA), tmp_path / "flows.parquet"
    )
    merge_output = run(
        "merge", "--feed", f"{tmp_path}/feed", "--flows", f"{tmp_path}/flows.parquet"
    )["output"]
    stream_output = run("watch-graph", "--feed", f"{tmp_path}/feed")["output"]
    assert (
        sum(
            edge.weight
            for edge in read_merged_edges(spark, merge_output)
            .filter("merge_action = 'inserted'")
            .collect()
        )
        == 73
    )
    assert (
        sum(
            edge.weight
            for edge in graph.get_edge_table(spark, stream_output).read().collect()
        )
        == 73
    )
    assert (
        sum(
            host.out_degree
            for host in graph.get_host_table(spark, stream_output).read().collect()
        )
        == 73
    )


def test_imported_model_scores_streaming_traffic(spark, tmp_path, tiny_tables, run):
    run("adopt", "--tables", tiny_tables, "--name", "sage_mean")
    scores = scoring.get_score_table(
        spark, run("watch-scores", "--feed", f"{tmp_path}/feed")["output"]
    ).read()
    assert (
        scores.filter("probability BETWEEN 0 AND 1")
        .select("window_start")
        .distinct()
        .count()
        == 3
    )


def test_screen_scores_capture_with_imported_model(spark, tmp_path, tiny_tables, run):
    run("adopt", "--tables", tiny_tables, "--name", "gcn")
    summary = run("screen", "--files", f"{tmp_path}/drop")
    predictions = spark.read.parquet(
        f"{current_version(spark, summary['output'])}/verdicts"
    ).collect()
    addresses = {
        flow[ip_column]
        for flow in make_hub_network(flows=200)
        for ip_column in ("src_ip", "dst_ip")
    }
    assert sorted(row.ip for row in predictions) == sorted(addresses)
    assert (summary["hosts"], summary["flagged"]) == (
        len(predictions),
        sum(row.probability > 0.5 for row in predictions),
    )


def test_training_another_model_leaves_graph_and_existing_runs_unchanged(tmp_path, run):
    def read_output_files() -> dict:
        output_dirs = (tmp_path / "work/graph", tmp_path / "work/compare/gcn")
        return {
            path: path.read_bytes()
            for output_dir in output_dirs
            for path in output_dir.rglob("*")
            if path.is_file()
        }

    pq.write_table(
        arrow_table(make_hub_network(), SMALL_FLOW_SCHEMA), tmp_path / "flows.parquet"
    )
    run("graph", "--flows", f"{tmp_path}/flows.parquet")
    (first_run,), files_before = (
        run("compare", "--model", "gcn", "--epochs", "1")["comparison"],
        read_output_files(),
    )
    comparison = run("compare", "--model", "sage", "--epochs", "1")["comparison"]
    assert read_output_files() == files_before and [
        entry["model_type"] for entry in comparison
    ] == ["gcn", "sage"]
    assert comparison[0]["val_loss"] == pytest.approx(first_run["val_loss"])


def test_categorize_trains_attack_category_classifier(tmp_path, run):
    pq.write_table(
        arrow_table(make_hub_network(), SMALL_FLOW_SCHEMA), tmp_path / "flows.parquet"
    )
    metrics = run(
        "categorize", "--flows", f"{tmp_path}/flows.parquet", "--epochs", "1"
    )["test_metrics"]
    assert (
        len(metrics["classification_report"]) == 3
        and len(metrics["confusion_matrix"]) == 9
    )
