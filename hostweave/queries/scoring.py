"""Queries that score hosts and snapshots with saved models."""

from pyspark.sql import DataFrame, SparkSession

from hostweave.models import temporal
from hostweave.models.architecture import Model
from hostweave.models.scoring import (
    first_layer_attention,
    normalize_first_layer,
    score_hosts,
)
from hostweave.models.store import load_checkpoint, load_saved_model
from hostweave.operators.graph import GraphSettings, HostGraph
from hostweave.operators.incidents import flagged_share_by_category
from hostweave.plans.evaluation import evaluate, published_summary
from hostweave.plans.graph_building import (
    featured_graph,
    publish_graph,
    snapshot_graphs,
)
from hostweave.plans.screening import screen_capture
from hostweave.plans.training import adopt_model, checkpoints_of
from hostweave.queries.ingestion import drop_folder
from hostweave.scratch import scratch_path
from hostweave.sources.flow_files import FlowFiles
from hostweave.sources.tables import read_table

_SCORE_COLUMNS = ("ip", "logit_0", "logit_1", "probability", "prediction")


def read_saved_model(spark: SparkSession, tables: str, name: str) -> Model:
    return load_saved_model(
        read_table(spark, tables, "saved_models"),
        read_table(spark, tables, "model_tensors"),
        name,
    )


def _load_graph_and_model(
    spark: SparkSession, tables: str, name: str
) -> tuple[HostGraph, Model]:
    model = read_saved_model(spark, tables, name)
    graph_builder = (
        snapshot_graphs
        if model.architecture.model_type == "temporal"
        else featured_graph
    )
    settings = GraphSettings.for_features(model.architecture.input_features)
    return graph_builder(read_table(spark, tables, "flows"), settings), model


def _score_with_saved_model(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return score_hosts(*_load_graph_and_model(spark, tables, name)).select(
        *_SCORE_COLUMNS
    )


def gcn_score(spark: SparkSession, tables: str) -> DataFrame:
    """Score each host with the saved graph convolutional network (GCN)."""
    return _score_with_saved_model(spark, tables, "gcn")


def gat_score(spark: SparkSession, tables: str) -> DataFrame:
    """Score each host with the saved graph attention network (GAT)."""
    return _score_with_saved_model(spark, tables, "gat")


def sage_mean_score(spark: SparkSession, tables: str) -> DataFrame:
    """Score each host with the saved GraphSAGE model that uses mean aggregation over in-neighbours."""
    return _score_with_saved_model(spark, tables, "sage_mean")


def sage_max_score(spark: SparkSession, tables: str) -> DataFrame:
    """Score each host with the saved GraphSAGE model that uses max aggregation over in-neighbours."""
    return _score_with_saved_model(spark, tables, "sage_max")


def sage_lstm_score(spark: SparkSession, tables: str) -> DataFrame:
    """Score each host with the saved GraphSAGE model that uses LSTM aggregation over in-neighbours."""
    return _score_with_saved_model(spark, tables, "sage_lstm")


def hybrid_score(spark: SparkSession, tables: str) -> DataFrame:
    """Score each host with the saved hybrid model that fuses GCN, GAT and GraphSAGE-mean embeddings."""
    return _score_with_saved_model(spark, tables, "hybrid")


def host_embeddings(
    spark: SparkSession, tables: str, model_name: str = "gcn"
) -> DataFrame:
    """Return each host's embedding, one row per dimension, for clustering or similarity search."""
    scores = score_hosts(*_load_graph_and_model(spark, tables, model_name))
    return scores.selectExpr("ip", "posexplode(embedding) AS (dim, value)")


def model_roundtrip(
    spark: SparkSession, tables: str, model_name: str = "gcn"
) -> DataFrame:
    """Write a saved model as a checkpoint, reload it and score each host."""
    (graph, model), output = _load_graph_and_model(
        spark, tables, model_name
    ), scratch_path(spark, "adopted-model")
    adopt_model(spark, model, output)
    return score_hosts(
        graph, load_checkpoint(spark, checkpoints_of(output)).state.best_model
    ).select(*_SCORE_COLUMNS)


def gat_attention(spark: SparkSession, tables: str) -> DataFrame:
    """Return the GAT's first-layer attention weights over each host's in-neighbours."""
    return first_layer_attention(*_load_graph_and_model(spark, tables, "gat"))


def batch_normalize_hosts(spark: SparkSession, tables: str) -> DataFrame:
    """Batch-normalize first-layer activations over all hosts and return them with updated running statistics."""
    normalized = normalize_first_layer(*_load_graph_and_model(spark, tables, "gcn"))
    return normalized.select("ip", "dim", "normalized", "running_mean", "running_var")


def recall_by_attack_category(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the fraction of hosts involved in each attack category that the saved GCN flags."""
    flows, taxonomy = (
        read_table(spark, tables, name) for name in ("flows", "attack_taxonomy")
    )
    return flagged_share_by_category(flows, taxonomy, gcn_score(spark, tables))


def snapshot_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Mean-pool host embeddings into one embedding per snapshot."""
    return temporal.snapshot_embeddings(
        *_load_graph_and_model(spark, tables, "temporal")
    )


def temporal_sequence_score(spark: SparkSession, tables: str) -> DataFrame:
    """Score the sequence ending at each snapshot with the saved temporal model."""
    return temporal.score_sequence(*_load_graph_and_model(spark, tables, "temporal"))


def temporal_sequence_embedding(spark: SparkSession, tables: str) -> DataFrame:
    """Return the saved temporal model's sequence embedding after each snapshot, one row per dimension."""
    embeddings = temporal.sequence_embeddings(
        *_load_graph_and_model(spark, tables, "temporal")
    )
    exploded = embeddings.selectExpr(
        "time_window", "sequence_length", "posexplode(embedding) AS (dim, embedding)"
    )
    return exploded.select("time_window", "dim", "sequence_length", "embedding")


def screen_new_capture(
    spark: SparkSession, tables: str, exports: FlowFiles | None = None
) -> DataFrame:
    """Classify each host in the sensor files with the saved GCN, without labels or training."""
    workspace = scratch_path(spark, "screening")
    adopt_model(spark, read_saved_model(spark, tables, "gcn"), workspace)
    return screen_capture(
        exports or drop_folder(spark, tables),
        checkpoints_of(workspace),
        f"{workspace}/screen",
    )


def evaluate_saved_model(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate the saved model that uses all 15 features on the stored graph's held-out test hosts."""
    graph, model = _load_graph_and_model(spark, tables, "gcn_full")
    workspace = scratch_path(spark, "evaluation")
    evaluate(publish_graph(graph, f"{workspace}/graph"), model, f"{workspace}/results")
    return published_summary(spark, f"{workspace}/results").withColumnRenamed(
        "nodes", "test_hosts"
    )
