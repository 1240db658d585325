"""Compare queries that have no SQL equivalent against brute-force implementations on the same tables."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from hostweave.operators.features import BEHAVIOUR_FEATURES
from hostweave.queries import (
    cleaning,
    graphs,
    ingestion,
    profiling,
    scoring,
    snapshots,
    streams,
)
from hostweave.schema import MEASURES
from tests import brute_force, dense_models
from tests.brute_force import Graph, read_rows
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def flows(tables):
    return sorted(read_rows(tables, "flows"), key=lambda flow: flow["row_id"])


@pytest.fixture(scope="module")
def graph(flows):
    return Graph(flows)


@pytest.fixture(scope="module")
def hosts(graph):
    return graph.hosts(centralities=True)


@pytest.fixture(scope="module")
def files(tables):
    return read_rows(tables, "flow_files")


def reference_embeddings(model, graph, hosts):
    metadata, tensors = model
    model_type = metadata["model_type"].replace("temporal", "gcn")
    inputs = dense_models.model_input(hosts, metadata["input_features"])
    return dense_models.embed(
        tensors, model_type, metadata["aggregator"], graph.adjacency, inputs
    )


def reference_scores(model, graph, hosts):
    logits = dense_models.linear(
        model[1], "head", reference_embeddings(model, graph, hosts)
    )
    return [
        host | prediction
        for host, prediction in zip(hosts, dense_models.predictions_from_logits(logits))
    ]


def test_ingest_flow_files(spark, tables, files):
    loaded = brute_force.load_flows(files)
    attributes = [
        {name: flow[name] for name in flow if name not in MEASURES} for flow in loaded
    ]
    expected = [
        attrs | {"measure": name, "value": flow[name]}
        for attrs, flow in zip(attributes, loaded)
        for name in MEASURES
    ]
    assert_same_rows(ingestion.ingest_flow_files(spark, tables), expected, tolerance=0)


def test_ingest_manifest(spark, tables, files):
    assert_same_rows(
        ingestion.ingest_manifest(spark, tables), brute_force.parse_files(files)
    )


def test_flow_file_columns(spark, tables, files):
    occurrences = defaultdict(list)
    for file in brute_force.parse_files(files):
        for name, raw_name in zip(file["names"], file["header"]):
            occurrences[name].append((raw_name, file["records"]))
    expected = [
        {
            "column_name": name,
            "column_position": position,
            "files": len(entries),
            "spellings": len(dict(entries)),
        }
        | {"records": sum(record_count for _, record_count in entries)}
        for position, (name, entries) in enumerate(occurrences.items())
    ]
    assert_same_rows(ingestion.flow_file_columns(spark, tables), expected)


def test_stream_ingest_flow_files(spark, tables, files):
    loaded = pd.DataFrame(brute_force.load_flows(files))
    loaded["is_attack"] = (
        loaded.label.map(brute_force.clean_label) != "BENIGN"
    ).astype(int)
    expected = loaded.groupby(["file_name", "is_attack"], as_index=False).agg(
        records=("row_id", "size"),
        src_hosts=("src_ip", "nunique"),
        total_fwd_packets=("total_fwd_packets", "sum"),
    )
    assert_same_rows(
        streams.stream_ingest_flow_files(spark, tables), expected.to_dict("records")
    )


def test_preprocess_flows(spark, tables, files):
    loaded = [
        flow | {"label": brute_force.clean_label(flow["label"])}
        for flow in brute_force.load_flows(files)
    ]
    flows_pdf = pd.DataFrame(loaded)
    values = flows_pdf[list(MEASURES)].astype(float)
    values = values.fillna(values.groupby(flows_pdf.label).transform("median"))
    values = values.fillna(values.median())
    flags = values.filter(like="flag")
    derived = [
        values.total_fwd_packets / (values.total_backward_packets + 1),
        values.total_length_of_fwd_packets / (values.total_length_of_bwd_packets + 1),
        flags.sum(axis=1),
        (flags > 0).sum(axis=1).astype(float),
    ]
    values = values.assign(**dict(zip(BEHAVIOUR_FEATURES, derived))).replace(
        [np.inf, -np.inf], np.nan
    )
    q1, q3, p99 = (values.quantile(level) for level in (0.25, 0.75, 0.99))
    values = values.mask(
        (values < q1 - 3 * (q3 - q1)) | (values > q3 + 3 * (q3 - q1)), p99, axis=1
    )
    values = (values - values.median()) / (
        values.quantile(0.75) - values.quantile(0.25)
    ).replace(0, 1)

    taxonomy = {row["label"]: row for row in read_rows(tables, "attack_taxonomy")}
    taxonomy[None] = {"label_id": -1, "attack_category": "Unknown"}
    for flow in loaded:
        new_entry = {
            "label_id": max(entry["label_id"] for entry in taxonomy.values()) + 1,
            "attack_category": "Other",
        }
        flow |= taxonomy.setdefault(flow["label"], new_entry) | {
            "is_attack": int(flow["label"] != "BENIGN")
        }
    scaled = values.astype(object).where(values.notna(), None).to_dict("records")
    assert_same_rows(
        ingestion.preprocess_flows(spark, tables),
        [flow | row for flow, row in zip(loaded, scaled)],
    )


def test_exploration_report(spark, tables, files):
    loaded = brute_force.load_flows(files)
    graph = Graph(loaded)
    n = len(graph.ips)
    m = int(graph.adjacency.sum())
    malicious = sum(host["y"] for host in graph.hosts())
    expected = {
        "records": len(loaded),
        "attack_records": sum(
            brute_force.clean_label(flow["label"]) != "BENIGN" for flow in loaded
        ),
        "hosts": n,
        "edges": m,
        "avg_degree": 2 * m / n,
        "density": m / (n * (n - 1)),
        "benign_hosts": n - malicious,
        "malicious_hosts": malicious,
        "imbalance_ratio": malicious / (n - malicious),
    }
    assert_same_rows(ingestion.exploration_report(spark, tables), [expected])


def test_build_temporal_snapshots(spark, tables, flows):
    expected = [
        host | {"time_window": window}
        for window, window_flows in brute_force.snapshots(flows).items()
        for host in Graph(window_flows).hosts(centralities=True)
    ]
    assert_same_rows(snapshots.build_temporal_snapshots(spark, tables), expected)


def estimates_by_id(df, graph):
    return df.toPandas().set_index("ip").loc[graph.ips]


def test_approx_port_diversity(spark, tables, graph, hosts):
    exact = pd.DataFrame(hosts).set_index("ip")
    estimate = estimates_by_id(graphs.approx_port_diversity(spark, tables), graph)
    assert estimate.out_degree.equals(exact.out_degree) and estimate.in_degree.equals(
        exact.in_degree
    )
    for name in ("unique_dst_ports", "unique_src_ports"):
        assert (
            (estimate[name] - exact[name]).abs() <= np.maximum(0.05 * exact[name], 2)
        ).all()
        assert ((estimate[name] == 0) == (exact[name] == 0)).all()


def test_approx_measure_quantiles(spark, tables, flows):
    rows = profiling.approx_measure_quantiles(spark, tables).collect()
    assert sorted(row.measure for row in rows) == sorted(MEASURES)
    for row in rows:
        values = np.array([flow[row.measure] for flow in flows], float)
        values = np.sort(values[np.isfinite(values)])
        assert row.present == len(values)
        for name, level in {"q1": 0.25, "median": 0.5, "q3": 0.75, "p99": 0.99}.items():
            ranks = [
                np.floor((level - 0.001) * len(values)),
                np.ceil((level + 0.001) * len(values)) + 1,
            ]
            low, high = values[np.clip(ranks, 1, len(values)).astype(int) - 1]
            assert low <= row[name] <= high


def test_sample_uniform(spark, tables, flows):
    sampled_ids = [
        row.row_id for row in cleaning.sample_uniform(spark, tables).collect()
    ]
    assert len(sampled_ids) == len(set(sampled_ids)) == len(flows) // 10
    quartile_counts = np.bincount(
        4
        * np.searchsorted([flow["row_id"] for flow in flows], sampled_ids)
        // len(flows)
    )
    assert np.abs(quartile_counts / len(sampled_ids) - 0.25).max() < 1.8 / np.sqrt(
        len(sampled_ids)
    )


def test_sample_per_label(spark, tables, flows):
    label_counts = Counter(flow["label"] for flow in flows if flow["label"] is not None)
    quota = len(flows) // 10 // len(label_counts)
    sample = cleaning.sample_per_label(spark, tables).collect()
    assert Counter(row.label for row in sample) == {
        label: min(count, quota) for label, count in label_counts.items()
    }
    assert len({row.row_id for row in sample}) == len(sample)


@pytest.mark.parametrize(
    "name", ["gcn", "gat", "sage_mean", "sage_max", "sage_lstm", "hybrid"]
)
def test_saved_model_scores(spark, tables, graph, hosts, name):
    query = getattr(scoring, f"{name}_score")
    assert_same_rows(
        query(spark, tables),
        reference_scores(dense_models.read_model(tables, name), graph, hosts),
    )


def test_model_roundtrip(spark, tables, graph, hosts):
    assert_same_rows(
        scoring.model_roundtrip(spark, tables),
        reference_scores(dense_models.read_model(tables, "gcn"), graph, hosts),
    )


def test_host_embeddings(spark, tables, graph, hosts):
    values = reference_embeddings(dense_models.read_model(tables, "gcn"), graph, hosts)
    expected = [
        {"ip": graph.ips[host], "dim": dim, "value": value}
        for (host, dim), value in np.ndenumerate(values)
    ]
    assert_same_rows(scoring.host_embeddings(spark, tables), expected)


def test_gat_attention(spark, tables, graph, hosts):
    metadata, tensors = dense_models.read_model(tables, "gat")
    inputs = dense_models.model_input(hosts, metadata["input_features"])
    expected = [
        {
            "src_ip": graph.ips[src],
            "dst_ip": graph.ips[dst],
            "head": head,
            "attention": weights[dst, src],
        }
        for head, (weights, _) in enumerate(
            dense_models.attention(tensors, "conv1", graph.adjacency, inputs)
        )
        for dst, src in zip(*weights.nonzero())
    ]
    assert_same_rows(scoring.gat_attention(spark, tables), expected)


def test_batch_normalize_hosts(spark, tables, graph, hosts):
    metadata, tensors = dense_models.read_model(tables, "gcn")
    inputs = dense_models.model_input(hosts, metadata["input_features"])
    values = dense_models.convolve(
        tensors, "conv1", "gcn", "none", graph.adjacency, inputs
    )
    means = 0.9 * tensors["norm1.mean"] + 0.1 * values.mean(axis=0)
    variances = 0.9 * tensors["norm1.var"] + 0.1 * values.var(axis=0, ddof=1)
    expected = [
        {"ip": graph.ips[host], "dim": dim, "normalized": value}
        | {"running_mean": means[dim], "running_var": variances[dim]}
        for (host, dim), value in np.ndenumerate(
            dense_models.normalise(tensors, "norm1", values, training=True)
        )
    ]
    assert_same_rows(scoring.batch_normalize_hosts(spark, tables), expected)


def test_recall_by_attack_category(spark, tables, graph, hosts):
    flagged = {
        host["ip"]
        for host in reference_scores(
            dense_models.read_model(tables, "gcn"), graph, hosts
        )
        if host["prediction"]
    }
    categories = {
        row["label"]: row["attack_category"]
        for row in read_rows(tables, "attack_taxonomy")
    }
    categories[None] = "Unknown"
    ips_by_category = defaultdict(set)
    for flow in graph.flows:
        ips_by_category[
            categories.get(brute_force.clean_label(flow["label"]), "Other")
        ] |= {flow["src_ip"], flow["dst_ip"]}
    expected = [
        {
            "attack_category": category,
            "hosts": len(ips),
            "flagged_hosts": len(ips & flagged),
        }
        | {"flagged_share": len(ips & flagged) / len(ips)}
        for category, ips in ips_by_category.items()
    ]
    assert_same_rows(scoring.recall_by_attack_category(spark, tables), expected)


def test_snapshot_embeddings_and_sequence_score(spark, tables, flows):
    model = dense_models.read_model(tables, "temporal")
    window_graphs = {
        window: Graph(window_flows)
        for window, window_flows in brute_force.snapshots(flows).items()
    }
    pooled = {
        window: reference_embeddings(model, graph, graph.hosts()).mean(axis=0)
        for window, graph in window_graphs.items()
    }
    expected = [
        {
            "time_window": window,
            "dim": dim,
            "hosts": len(window_graphs[window].ips),
            "pooled": value,
        }
        for window, vector in pooled.items()
        for dim, value in enumerate(vector)
    ]
    assert_same_rows(scoring.snapshot_embeddings(spark, tables), expected)

    outputs = dense_models.lstm(
        model[1], "lstm2", dense_models.lstm(model[1], "lstm1", list(pooled.values()))
    )
    predictions = dense_models.predictions_from_logits(
        dense_models.linear(model[1], "head", outputs.reshape(-1, 128))
    )
    expected = [
        {"time_window": window, "sequence_length": length, **prediction}
        for length, (window, prediction) in enumerate(zip(pooled, predictions), start=1)
    ]
    assert_same_rows(scoring.temporal_sequence_score(spark, tables), expected)
    rows_with_vectors = zip(expected, outputs)
    expected = [
        row | {"dim": dim, "embedding": value}
        for row, vector in rows_with_vectors
        for dim, value in enumerate(vector)
    ]
    assert_same_rows(scoring.temporal_sequence_embedding(spark, tables), expected)


def test_screen_new_capture(spark, tables, files):
    loaded = brute_force.load_flows(files)
    values = pd.DataFrame(loaded)[list(MEASURES)].astype(float)
    values = values.fillna(values.median())
    q1, q3, p99 = (values.quantile(level) for level in (0.25, 0.75, 0.99))
    values = values.mask(
        (values < q1 - 3 * (q3 - q1)) | (values > q3 + 3 * (q3 - q1)), p99, axis=1
    )
    graph = Graph(
        [flow | cleaned for flow, cleaned in zip(loaded, values.to_dict("records"))]
    )
    expected = reference_scores(
        dense_models.read_model(tables, "gcn"), graph, graph.hosts()
    )
    assert_same_rows(scoring.screen_new_capture(spark, tables), expected)


def test_evaluate_saved_model(spark, tables, graph, hosts):
    scored_hosts = reference_scores(
        dense_models.read_model(tables, "gcn_full"), graph, hosts
    )
    scored_hosts.sort(
        key=lambda host: hashlib.md5(f"42:{host['ip']}".encode()).hexdigest()
    )
    test_hosts = []
    for y in (0, 1):
        class_hosts = [host for host in scored_hosts if host["y"] == y]
        held_out = class_hosts[3 * len(class_hosts) // 5 :]
        test_hosts += held_out[len(held_out) // 2 :]
    test = pd.DataFrame(test_hosts)
    tn, fp, fn, tp = np.bincount(2 * test.y + test.prediction, minlength=4)
    expected = {"test_hosts": len(test), "tn": tn, "fp": fp, "fn": fn, "tp": tp} | {
        "loss": -np.log(
            np.where(test.y, test.probability, 1 - test.probability)
        ).mean(),
        "accuracy": (tn + tp) / len(test),
        "precision": tp / max(tp + fp, 1),
        "recall": tp / max(tp + fn, 1),
        "f1": 2 * tp / max(2 * tp + fp + fn, 1),
        "roc_auc": brute_force.roc_auc(
            test.y.to_numpy(), (test.logit_1 - test.logit_0).round(9).to_numpy()
        ),
    }
    assert_same_rows(scoring.evaluate_saved_model(spark, tables), [expected])


def test_stream_window_scores(spark, tables):
    model = dense_models.read_model(tables, "gcn")
    windows = defaultdict(list)
    for flow in brute_force.filter_addressed_flows(
        brute_force.deduplicate_records(read_rows(tables, "flow_feed"))
    ):
        if flow["started_at"] is not None:
            windows[pd.Timestamp(flow["started_at"]).floor("300s")].append(flow)
    window_graphs = {
        start: Graph(window_flows)
        for start, window_flows in windows.items()
        if len(window_flows) >= 10
    }
    expected = [
        host | {"window_start": start}
        for start, graph in window_graphs.items()
        for host in reference_scores(model, graph, graph.hosts())
    ]
    assert_same_rows(streams.stream_window_scores(spark, tables), expected)
