"""Host scoring and inspection of a model's first layer."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostweave.functions.logits import argmax_sql, log_sum_exp_sql
from hostweave.functions.sql import number
from hostweave.models.aggregates import batch_moments
from hostweave.models.architecture import Model
from hostweave.models.dense import batch_normalize, dense_transform
from hostweave.models.edge_table import PartSizes
from hostweave.models.layers import Attention
from hostweave.models.network import LayerGroup, Network
from hostweave.models.passes import Pass
from hostweave.models.pooling import ATTENTION_SLOPE
from hostweave.operators.graph import HostGraph
from hostweave.operators.metrics import with_predictions
from hostweave.scratch import reliable_checkpoint, prepare_lookup_table


def score_hosts(
    graph: HostGraph,
    model: Model,
    sizes: PartSizes = PartSizes(),
    embeddings: bool = True,
) -> DataFrame:
    """Return the nodes with their ``embedding``, two logits, ``probability`` of being malicious and ``prediction``.

    If ``embeddings`` is False, the head runs in the task that computes each embedding, and only the logits are stored
    and joined.
    """
    if model.architecture.model_type == "temporal":
        raise ValueError("A temporal model scores sequences of snapshots, not hosts")
    if embeddings:
        return with_binary_predictions(
            with_logits(embed_hosts(graph, model, sizes), model), model
        )
    network = Network.of(graph, model, sizes=sizes).with_step(
        LayerGroup([model.architecture.head()]).update
    )
    return with_binary_predictions(
        _with_outputs(graph, network, model).withColumnRenamed("vector", "logits"),
        model,
    )


def classify_hosts(
    graph: HostGraph, model: Model, sizes: PartSizes = PartSizes()
) -> DataFrame:
    """Return the nodes with their ``embedding``, multiclass ``probabilities`` and ``prediction``.

    The prediction is the index of the most probable class. Ties go to the lowest index.
    """
    scored = with_logits(embed_hosts(graph, model, sizes), model).selectExpr(
        "*", f"{log_sum_exp_sql('logits')} AS log_total"
    )
    return scored.selectExpr(
        "* EXCEPT (logits, log_total)",
        "transform(logits, logit -> exp(logit - log_total)) AS probabilities",
        f"{argmax_sql('probabilities')} AS prediction",
    )


def embed_hosts(
    graph: HostGraph, model: Model, sizes: PartSizes = PartSizes()
) -> DataFrame:
    """Return the nodes with their embedding as ``vector``. All layers run as a single query over the stored edges."""
    return _with_outputs(graph, Network.of(graph, model, sizes=sizes), model)


def _with_outputs(graph: HostGraph, network: Network, model: Model) -> DataFrame:
    outputs, _ = network.apply(Pass(network.edges, model.tensors))
    return graph.nodes.join(reliable_checkpoint(outputs.computed()), "node_id")


def with_logits(embeddings: DataFrame, model: Model) -> DataFrame:
    """Rename ``vector`` to ``embedding`` and add the ``logits`` array computed by the model's head."""
    with_embedding = embeddings.withColumn("embedding", F.col("vector"))
    logits = dense_transform(
        with_embedding, model.tensors["head.weight"], model.tensors["head.bias"]
    )
    return logits.withColumnRenamed("vector", "logits")


def with_binary_predictions(scored: DataFrame, model: Model) -> DataFrame:
    """Split a binary classifier's ``logits`` into two columns, and add ``probability`` and ``prediction``."""
    if len(model.architecture.classes) != 2:
        raise ValueError(
            f"A verdict needs a model with two classes, not {model.architecture.classes}"
        )
    return with_predictions(
        scored.selectExpr(
            "* EXCEPT (logits)", "logits[0] AS logit_0", "logits[1] AS logit_1"
        )
    )


def _dot_product_sql(vector: str, weights: np.ndarray) -> str:
    weight_literals = ", ".join(map(number, weights))
    return f"aggregate(zip_with({vector}, array({weight_literals}), (x, w) -> x * w), 0D, (a, b) -> a + b)"


def first_layer_attention(graph: HostGraph, model: Model) -> DataFrame:
    """Return the ``attention`` weight that the destination assigns to the source, for each edge and ``head``.

    Every host has exactly one self-loop. The softmax uses an aggregation and a join to avoid collecting all edges of a
    high-degree host.
    """
    layer = next(
        (
            layer
            for layer in model.architecture.levels()[0]
            if isinstance(layer, Attention)
        ),
        None,
    )
    if layer is None:
        raise ValueError(
            f"A {model.architecture.model_type} model has no attention layer"
        )
    host_scores = [
        f"array({', '.join(_dot_product_sql('inputs', row) for row in layer.score_weights(model.tensors, endpoint))}) AS as_{endpoint}"
        for endpoint in ("src", "dst")
    ]
    hosts = graph.nodes.withColumn("inputs", model.inputs()).selectExpr(
        "node_id", "ip", *host_scores
    )
    hosts = prepare_lookup_table(hosts)
    edges = (
        graph.arcs()
        .filter("src != dst")
        .union(graph.nodes.select(*graph.keys, "node_id", "node_id"))
    )
    for endpoint in ("src", "dst"):
        edges = edges.join(
            hosts.selectExpr(
                f"node_id AS {endpoint}", f"ip AS {endpoint}_ip", f"as_{endpoint}"
            ),
            endpoint,
        )
    raw_scores = [f"as_src[{head}] + as_dst[{head}]" for head in range(layer.heads)]
    head_scores = ", ".join(
        f"greatest({score}, {ATTENTION_SLOPE}D * ({score}))" for score in raw_scores
    )
    edges = reliable_checkpoint(
        edges.selectExpr(
            *graph.keys, "dst", "src_ip", "dst_ip", f"array({head_scores}) AS scores"
        )
    )
    scores = edges.selectExpr("*", "posexplode(scores) AS (head, score)")
    # Summing within buckets of similar scores prevents exp() overflow without an extra pass to find the maximum.
    buckets = scores.withColumn("base", F.expr("64D * floor(score / 64)")).groupBy(
        "dst", "head", "base"
    )
    buckets = buckets.agg(F.expr("sum(exp(score - base)) AS mass"))
    buckets = buckets.withColumn(
        "peak", F.max("base").over(Window.partitionBy("dst", "head"))
    )
    totals = buckets.groupBy("dst", "head", "peak").agg(
        F.expr("sum(mass * exp(base - peak)) AS total")
    )
    with_totals = scores.join(prepare_lookup_table(totals), ["dst", "head"])
    return with_totals.selectExpr(
        *graph.keys,
        "src_ip",
        "dst_ip",
        "head",
        "exp(score - peak) / total AS attention",
    )


def normalize_first_layer(
    graph: HostGraph, model: Model, sizes: PartSizes = PartSizes()
) -> DataFrame:
    """Return the first layer's output per host and ``dim``, batch-normalised over all hosts as in training.

    ``running_mean`` and ``running_var`` are the model's statistics after one update with this graph.
    """
    layer = model.architecture.levels()[0][0]
    if layer.norm is None:
        raise ValueError("The model has no batch normalisation")
    network = Network.of(graph, model, sizes=sizes)
    layer_group = LayerGroup([layer])
    pooled, _ = layer_group.pool(Pass(network.edges, model.tensors), network.inputs)
    results = reliable_checkpoint(layer_group.results(model.tensors, pooled).computed())
    gamma, beta, *running_stats = (
        model.tensors[f"{layer.norm}.{name}"]
        for name in ("gamma", "beta", "mean", "var")
    )
    moments = batch_moments(results)
    mean, variance = (
        F.lit(stat)[F.col("dim")] for stat in moments.blended_into(*running_stats)
    )
    hosts = graph.nodes.join(batch_normalize(results, moments, gamma, beta), "node_id")
    values = hosts.selectExpr(
        *graph.keys, "node_id", "ip", "posexplode(vector) AS (dim, normalized)"
    )
    return values.withColumns(
        {"running_mean": mean, "running_var": F.when(F.lit(moments.rows > 1), variance)}
    )
