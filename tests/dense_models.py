"""Dense full-graph reference implementations of the models. ``adjacency[j, i]`` is 1 for an edge from j to i."""

import numpy as np

from tests.brute_force import read_rows


def read_model(tables_dir: str, name: str) -> tuple[dict, dict[str, np.ndarray]]:
    (metadata,) = (
        row
        for row in read_rows(tables_dir, "saved_models")
        if row["model_name"] == name
    )
    rows = [
        row
        for row in read_rows(tables_dir, "model_tensors")
        if row["model_name"] == name
    ]
    return metadata, {
        row["tensor_name"]: np.reshape(row["weights"], row["shape"]) for row in rows
    }


def model_input(hosts: list[dict], features) -> np.ndarray:
    return np.log1p(
        np.maximum([[host[name] for name in features] for host in hosts], 0)
    )


def lstm(tensors, name: str, sequence: np.ndarray) -> np.ndarray:
    hidden = cell = np.zeros(tensors[f"{name}.w_hh"].shape[1])
    outputs = []
    for x_t in sequence:
        gates = (
            tensors[f"{name}.w_ih"] @ x_t
            + tensors[f"{name}.w_hh"] @ hidden
            + tensors[f"{name}.bias"]
        )
        i, f, g, o = np.split(gates, 4)
        cell = cell / (1 + np.exp(-f)) + np.tanh(g) / (1 + np.exp(-i))
        outputs.append(hidden := np.tanh(cell) / (1 + np.exp(-o)))
    return np.array(outputs)


def linear(tensors, name: str, x: np.ndarray) -> np.ndarray:
    return x @ tensors[f"{name}.weight"].T + tensors[f"{name}.bias"]


def _neighbourhoods(adjacency: np.ndarray) -> np.ndarray:
    return np.maximum(adjacency.T, np.eye(len(adjacency)))


def attention(
    tensors, name: str, adjacency: np.ndarray, x: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the attention matrix (destination by source) and projected features for each head."""
    heads = []
    projected = np.hsplit(
        x @ tensors[f"{name}.weight"].T, len(tensors[f"{name}.att_src"])
    )
    for z, att_src, att_dst in zip(
        projected, tensors[f"{name}.att_src"], tensors[f"{name}.att_dst"]
    ):
        scores = (z @ att_dst)[:, None] + z @ att_src
        weights = np.exp(np.where(scores > 0, scores, 0.2 * scores)) * _neighbourhoods(
            adjacency
        )
        heads.append((weights / weights.sum(axis=1, keepdims=True), z))
    return heads


def convolve(
    tensors,
    name: str,
    layer_type: str,
    aggregator: str,
    adjacency: np.ndarray,
    x: np.ndarray,
) -> np.ndarray:
    if layer_type == "gcn":
        neighbour_mask = _neighbourhoods(adjacency)
        degrees = neighbour_mask.sum(axis=1)
        return linear(
            tensors, name, neighbour_mask / np.sqrt(np.outer(degrees, degrees)) @ x
        )
    if layer_type == "gat":
        heads = [weights @ z for weights, z in attention(tensors, name, adjacency, x)]
        return np.hstack(heads) + tensors[f"{name}.bias"]
    aggregate = {
        "mean": lambda messages: messages.mean(axis=0),
        "max": lambda messages: messages.max(axis=0),
        "lstm": lambda messages: lstm(tensors, f"{name}.lstm", messages)[-1],
    }[aggregator]
    aggregated = np.array(
        [
            aggregate(x[column > 0]) if column.any() else 0 * x[0]
            for column in adjacency.T
        ]
    )
    return linear(tensors, name, aggregated) + x @ tensors[f"{name}.root"].T


def normalise(tensors, name: str, x: np.ndarray, training: bool) -> np.ndarray:
    if f"{name}.gamma" not in tensors:
        return x
    mean, variance = (
        (x.mean(axis=0), x.var(axis=0))
        if training
        else (tensors[f"{name}.mean"], tensors[f"{name}.var"])
    )
    return (
        tensors[f"{name}.gamma"] * (x - mean) / np.sqrt(variance + 1e-5)
        + tensors[f"{name}.beta"]
    )


def embed(
    tensors,
    model_type: str,
    aggregator: str,
    adjacency,
    x,
    training: bool = False,
    prefix: str = "",
) -> np.ndarray:
    if model_type == "hybrid":
        embeddings = [
            embed(tensors, branch, "mean", adjacency, x, training, f"{branch}.")
            for branch in ("gcn", "gat", "sage")
        ]
        return np.maximum(
            normalise(
                tensors,
                "fusion_norm",
                linear(tensors, "fusion", np.hstack(embeddings)),
                training,
            ),
            0,
        )
    layer = 1
    while f"{prefix}conv{layer}.weight" in tensors:
        if layer > 1:
            x = np.where(
                x > 0, x, np.expm1(np.minimum(x, 0)) if model_type == "gat" else 0
            )
        x = convolve(
            tensors, f"{prefix}conv{layer}", model_type, aggregator, adjacency, x
        )
        x = normalise(tensors, f"{prefix}norm{layer}", x, training)
        layer += 1
    return x


def predictions_from_logits(logits: np.ndarray) -> list[dict]:
    return [
        {
            "logit_0": logit_0,
            "logit_1": logit_1,
            "probability": 1 / (1 + np.exp(logit_0 - logit_1)),
            "prediction": int(logit_1 > logit_0),
        }
        for logit_0, logit_1 in logits
    ]


def balanced_loss(logits: np.ndarray, y: np.ndarray) -> float:
    losses = np.logaddexp.reduce(logits, axis=1) - logits[np.arange(len(y)), y]
    return np.average(losses, weights=1 / np.bincount(y)[y])


def convolution_gradients(
    tensors, adjacency: np.ndarray, x: np.ndarray, y: np.ndarray
) -> tuple[float, dict]:
    """Compute the class-balanced loss and gradients of a three-layer GCN in training mode."""
    neighbour_mask = _neighbourhoods(adjacency)
    norm_adjacency = neighbour_mask / np.sqrt(
        np.outer(neighbour_mask.sum(axis=1), neighbour_mask.sum(axis=1))
    )
    forward_cache = []
    for layer in (1, 2, 3):
        aggregated = norm_adjacency @ x
        conv_out = linear(tensors, f"conv{layer}", aggregated)
        x = normalise(tensors, f"norm{layer}", conv_out, training=True)
        relu_mask = (x > 0) | (layer == 3)
        forward_cache.append((layer, aggregated, conv_out, relu_mask))
        x = x * relu_mask
    logits = linear(tensors, "head", x)
    weights = 1 / np.bincount(y)[y]
    d_logits = (np.exp(logits - np.logaddexp(*logits.T)[:, None]) - np.eye(2)[y]) * (
        weights / weights.sum()
    )[:, None]
    gradients = {"head.weight": d_logits.T @ x, "head.bias": d_logits.sum(axis=0)}
    d_x = d_logits @ tensors["head.weight"]
    for layer, aggregated, conv_out, relu_mask in reversed(forward_cache):
        d_x = d_x * relu_mask
        std = np.sqrt(conv_out.var(axis=0) + 1e-5)
        x_hat = (conv_out - conv_out.mean(axis=0)) / std
        d_centred = d_x - d_x.mean(axis=0) - x_hat * (d_x * x_hat).mean(axis=0)
        d_conv_out = tensors[f"norm{layer}.gamma"] / std * d_centred
        gradients |= {
            f"norm{layer}.gamma": (d_x * x_hat).sum(axis=0),
            f"norm{layer}.beta": d_x.sum(axis=0),
        }
        gradients |= {
            f"conv{layer}.weight": d_conv_out.T @ aggregated,
            f"conv{layer}.bias": d_conv_out.sum(axis=0),
        }
        d_x = norm_adjacency.T @ d_conv_out @ tensors[f"conv{layer}.weight"]
    return balanced_loss(logits, y), gradients
