"""Model architectures, and models that pair an architecture with its tensors."""

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from hostweave.functions.sql import number
from hostweave.models.layers import (
    Attention,
    Convolution,
    Dense,
    NeighbourMax,
    NeighbourMean,
    NeighbourSequence,
    WideningAttention,
)
from hostweave.models.lstm import Lstm
from hostweave.schema import HOST_FEATURES, TRAFFIC_FEATURES

ENCODERS = ("gcn", "gat", "sage")
MODEL_TYPES = (*ENCODERS, "hybrid", "temporal")
AGGREGATORS = {"mean": NeighbourMean, "max": NeighbourMax, "lstm": NeighbourSequence}

# Tensors are broadcast to every executor, so their total size is capped at 256 MB.
MAX_VALUES = 32_000_000

_NORMALISED_INIT_GAIN = 0.2


@dataclass(frozen=True)
class Architecture:
    """The type and dimensions of a model.

    ``gcn``, ``gat`` and ``sage`` are stacks of graph layers with a linear head. ``hybrid`` runs one stack of each
    (the attention stack at half width with two heads) and fuses their embeddings. ``temporal`` mean-pools the
    embeddings of an ``encoder`` stack per snapshot and feeds the sequence to stacked LSTMs. The head outputs one
    logit per class, and the label ``y`` is an index into ``classes``.
    """

    model_type: str = "gcn"
    input_features: tuple[str, ...] = TRAFFIC_FEATURES
    hidden_dim: int = 128
    num_layers: int = 3
    num_heads: int = 4
    aggregator: str = "mean"
    batch_norm: bool = True
    encoder: str = "gcn"
    lstm_layers: int = 2
    classes: tuple[str, ...] = ("benign", "malicious")

    def __post_init__(self):
        object.__setattr__(self, "input_features", tuple(self.input_features))
        object.__setattr__(self, "classes", tuple(self.classes))
        choices = [
            (self.model_type, MODEL_TYPES),
            (self.encoder, ENCODERS),
            (self.aggregator, tuple(AGGREGATORS)),
        ]
        for value, allowed in choices + [
            (name, HOST_FEATURES) for name in self.input_features
        ]:
            if value not in allowed:
                raise ValueError(f"{value!r} is not one of {allowed}")
        if self.model_type == "hybrid" and self.aggregator == "lstm":
            raise ValueError(
                "A hybrid model pools its senders by the mean or the maximum"
            )
        if sum(np.prod(shape) for shape in self.shapes().values()) > MAX_VALUES:
            raise ValueError(
                f"The model has over {MAX_VALUES} values and is too large to broadcast"
            )

    def levels(self) -> list[tuple[Dense, ...]]:
        """Return the layers that compute a host's embedding, grouping parallel layers into one level."""
        if self.model_type != "hybrid":
            encoder_type = (
                self.encoder if self.model_type == "temporal" else self.model_type
            )
            return [
                (layer,)
                for layer in self._stack(
                    encoder_type, "", self.hidden_dim, self.num_heads
                )
            ]
        widths = {
            "gcn": self.hidden_dim,
            "gat": self.hidden_dim // 2,
            "sage": self.hidden_dim,
        }
        levels = zip(
            *(
                self._stack(encoder, f"{encoder}.", width, heads=2)
                for encoder, width in widths.items()
            )
        )
        return [
            *levels,
            (
                Dense(
                    "fusion",
                    sum(widths.values()),
                    self.hidden_dim,
                    self._norm("fusion_norm"),
                    "relu",
                ),
            ),
        ]

    def head(self) -> Dense:
        return Dense("head", self.hidden_dim, len(self.classes))

    def lstms(self) -> tuple[Lstm, ...]:
        depth = self.lstm_layers if self.model_type == "temporal" else 0
        return tuple(
            Lstm(f"lstm{level}", self.hidden_dim, self.hidden_dim)
            for level in range(1, depth + 1)
        )

    def width(self) -> int:
        """Return the maximum width of a host's vector across all levels."""
        return max(sum(layer.width for layer in level) for level in self.levels())

    def shapes(self) -> dict[str, tuple[int, ...]]:
        modules = [
            *(layer for level in self.levels() for layer in level),
            *self.lstms(),
            self.head(),
        ]
        return {
            name: shape for module in modules for name, shape in module.shapes().items()
        }

    def _norm(self, name: str) -> str | None:
        return name if self.batch_norm else None

    def _stack(self, encoder: str, prefix: str, width: int, heads: int) -> list[Dense]:
        depth, layers = max(self.num_layers, 2), []
        for level in range(1, depth + 1):
            is_hidden = level < depth
            kwargs = {
                "name": f"{prefix}conv{level}",
                "in_width": layers[-1].width if layers else len(self.input_features),
                "norm": self._norm(f"{prefix}norm{level}"),
                "activation": (
                    ("elu" if encoder == "gat" else "relu") if is_hidden else None
                ),
                "dropped": is_hidden,
            }
            if encoder == "gat":
                layer_heads = heads if is_hidden else 1
                attention_cls = (
                    WideningAttention if kwargs["in_width"] < width else Attention
                )
                layers.append(
                    attention_cls(
                        width=width * layer_heads, heads=layer_heads, **kwargs
                    )
                )
            else:
                layers.append(
                    (Convolution if encoder == "gcn" else AGGREGATORS[self.aggregator])(
                        width=width, **kwargs
                    )
                )
        return layers


@dataclass(frozen=True)
class Model:
    """An architecture and the tensors it declares.

    Each input feature is transformed with ``ln(1 + max(v, 0))``, then standardised with its centre and scale from
    ``input_scaling``, if present.
    """

    architecture: Architecture
    tensors: dict[str, np.ndarray]
    input_scaling: dict[str, tuple[float, float]] = field(default_factory=dict)

    def __post_init__(self):
        for name, shape in self.architecture.shapes().items():
            if name not in self.tensors:
                raise ValueError(f"The model lacks the tensor {name}")
            if self.tensors[name].shape != shape:
                raise ValueError(
                    f"The tensor {name} has the shape {self.tensors[name].shape} instead of {shape}"
                )

    def inputs(self) -> Column:
        """Build a host's input vector from the feature columns of a node table."""
        feature_exprs = []
        for name in self.architecture.input_features:
            centre, scale = self.input_scaling.get(name, (0.0, 1.0))
            feature_exprs.append(
                f"({log_feature_sql(name)} - {number(centre)}) / {number(scale)}"
            )
        return F.expr(f"array({', '.join(feature_exprs)})")


def log_feature_sql(name: str) -> str:
    return f"log1p(greatest(double({name}), 0))"


def is_trainable(tensor_name: str) -> bool:
    """Return True for every tensor except batch norm running statistics."""
    return not tensor_name.endswith((".mean", ".var"))


def init_tensors(architecture: Architecture, seed: int) -> dict[str, np.ndarray]:
    """Initialise Glorot-uniform weights, zero biases, and batch norms with unit scale and zero shift.

    Batch norm cancels the scale of the preceding weights, so smaller weights give the same output with a higher
    effective learning rate (van Laarhoven 2017). These weights and their running variances are initialised small,
    so training takes fewer epochs.
    """
    rng, tensors = np.random.default_rng(seed), {}
    for name, shape in architecture.shapes().items():
        suffix = name.rpartition(".")[2]
        if len(shape) == 2:
            is_normalised = (
                architecture.batch_norm
                and suffix in ("weight", "root")
                and name != "head.weight"
            )
            bound = (6 / sum(shape)) ** 0.5 * (
                _NORMALISED_INIT_GAIN if is_normalised else 1
            )
            tensors[name] = rng.uniform(-bound, bound, shape)
        else:
            tensors[name] = np.full(
                shape,
                {"gamma": 1.0, "var": (_NORMALISED_INIT_GAIN / 2) ** 2}.get(
                    suffix, 0.0
                ),
            )
    return tensors
