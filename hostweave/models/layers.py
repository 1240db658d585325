"""Layer types: their parameter tensors and their message, neighbour pooling and update functions."""

from dataclasses import dataclass, replace
from typing import ClassVar

import numpy as np

from hostweave.models.dense import Moments, Normalization, DenseUpdate
from hostweave.models.dropout import Dropout
from hostweave.models.lstm import Lstm
from hostweave.models.pooling import MaxPooling, Pooling, SoftmaxPooling
from hostweave.models.vectors import Tensors


@dataclass(frozen=True)
class Dense:
    """A linear layer followed by optional batch normalisation (``norm``), ``activation`` and dropout (``dropped``)."""

    name: str
    in_width: int
    width: int
    norm: str | None = None
    activation: str | None = None
    dropped: bool = False

    # Names of the weight matrices, each of which multiplies one slice of the pooled vector.
    matrices: ClassVar[tuple[str, ...]] = ("weight",)
    pools_with_tensors: ClassVar[bool] = False

    @property
    def pooled_width(self) -> int:
        return len(self.matrices) * self.in_width or self.width

    def shapes(self) -> dict[str, tuple[int, ...]]:
        norm_params = ("gamma", "beta", "mean", "var") if self.norm else ()
        return {
            f"{self.name}.weight": (self.width, self.in_width),
            f"{self.name}.bias": (self.width,),
            **{f"{self.norm}.{name}": (self.width,) for name in norm_params},
        }

    def offer(self, tensors: Tensors) -> DenseUpdate:
        """Return the transform from a host's input to the message it sends along its edges."""
        return DenseUpdate(
            bias=np.zeros(self.in_width, tensors[f"{self.name}.bias"].dtype),
            site=f"{self.name}.offer",
        )

    def pooling(self, dropout: Dropout) -> Pooling | None:
        return None

    def update(
        self,
        tensors: Tensors,
        dropout: Dropout = Dropout(),
        moments: Moments | None = None,
    ) -> DenseUpdate:
        """Return the transform for pooled vectors. Without ``moments``, batch norm uses its running statistics."""
        weight = (
            np.hstack([tensors[f"{self.name}.{name}"] for name in self.matrices])
            if self.matrices
            else None
        )
        norm = None
        if self.norm:
            gamma, beta, *running_stats = (
                tensors[f"{self.norm}.{name}"]
                for name in ("gamma", "beta", "mean", "var")
            )
            norm = Normalization(
                gamma,
                beta,
                *((moments.mean, moments.variance) if moments else running_stats),
            )
        bias = tensors[f"{self.name}.bias"]
        return DenseUpdate(
            weight,
            bias,
            norm,
            self.activation,
            dropout if self.dropped else Dropout(),
            self.name,
        )

    def offer_gradients(self, tensors: Tensors, gradients: Tensors) -> Tensors:
        """Map the gradients of the ``offer`` transform to gradients of the layer's parameters."""
        return {}

    def update_gradients(self, gradients: Tensors) -> Tensors:
        """Map the gradients of the ``update`` transform to gradients of the layer's parameters."""
        d_params = {
            f"{self.norm or self.name}.{name}": value
            for name, value in gradients.items()
            if name != "weight"
        }
        blocks = (
            np.hsplit(gradients["weight"], len(self.matrices)) if self.matrices else ()
        )
        return d_params | {
            f"{self.name}.{name}": block for name, block in zip(self.matrices, blocks)
        }


class Convolution(Dense):
    """GCN layer: sums over a host and its senders with symmetric degree normalisation (Kipf and Welling 2017)."""

    def pooling(self, dropout):
        return Pooling(["symmetric"])


class NeighbourMean(Dense):
    """GraphSAGE layer: combines a host's vector with the mean of its senders' vectors (Hamilton et al. 2017)."""

    matrices = ("root", "weight")

    def shapes(self):
        return {**super().shapes(), f"{self.name}.root": (self.width, self.in_width)}

    def pooling(self, dropout):
        return Pooling(["own", "mean"])


class NeighbourMax(NeighbourMean):
    """GraphSAGE layer that pools sender vectors by element-wise maximum."""

    def pooling(self, dropout):
        return MaxPooling()


class NeighbourSequence(NeighbourMean):
    """GraphSAGE layer that runs an ``lstm`` over sender vectors in id order and takes its final output."""

    pools_with_tensors = True

    @property
    def lstm(self) -> Lstm:
        return Lstm(f"{self.name}.lstm", self.in_width, self.in_width)

    def shapes(self):
        return {**super().shapes(), **self.lstm.shapes()}


@dataclass(frozen=True)
class Attention(Dense):
    """GAT layer: applies multi-head softmax attention over a host and its senders (Velickovic et al. 2018).

    The linear projection runs before pooling. Attention scores are also linear in a host's input, so they are computed
    as extra rows of the same weight matrix.
    """

    heads: int = 1

    matrices = ()
    pools_with_tensors = True

    def shapes(self):
        att_shape = (self.heads, self.width // self.heads)
        return {
            **super().shapes(),
            f"{self.name}.att_src": att_shape,
            f"{self.name}.att_dst": att_shape,
        }

    def score_weights(self, tensors: Tensors, endpoint: str) -> np.ndarray:
        """Return the per-head weights that project a host's input to its ``src`` or ``dst`` attention score."""
        return (
            tensors[f"{self.name}.att_{endpoint}"][:, None] @ self._per_head(tensors)
        )[:, 0]

    def offer(self, tensors):
        rows = [
            self.score_weights(tensors, "dst"),
            self.score_weights(tensors, "src"),
            tensors[f"{self.name}.weight"],
        ]
        return DenseUpdate(
            weight := np.vstack(rows),
            np.zeros_like(weight[:, 0]),
            site=f"{self.name}.offer",
        )

    def pooling(self, dropout):
        return SoftmaxPooling(
            heads=self.heads, dropout=dropout, site=f"{self.name}.attention"
        )

    def offer_gradients(self, tensors, gradients):
        (*d_scores, d_weight), d_params = (
            np.vsplit(gradients["weight"], [self.heads, 2 * self.heads]),
            {},
        )
        for name, d_score in zip(
            (f"{self.name}.att_dst", f"{self.name}.att_src"), d_scores
        ):
            d_params[name] = (self._per_head(tensors) @ d_score[..., None])[..., 0]
            d_weight = d_weight + (tensors[name][..., None] * d_score[:, None]).reshape(
                d_weight.shape
            )
        return d_params | {f"{self.name}.weight": d_weight}

    def _per_head(self, tensors: Tensors) -> np.ndarray:
        return tensors[f"{self.name}.weight"].reshape(self.heads, -1, self.in_width)


class WideningAttention(Attention):
    """Equivalent of ``Attention`` for inputs narrower than one head.

    A head's weighted sum commutes with its linear projection, so each head pools the input and projects the result.
    """

    @property
    def pooled_width(self):
        return self.heads * self.in_width

    def offer(self, tensors):
        score_weights = [
            self.score_weights(tensors, "dst"),
            self.score_weights(tensors, "src"),
        ]
        rows = score_weights + self.heads * [
            np.eye(self.in_width, dtype=score_weights[0].dtype)
        ]
        return DenseUpdate(
            weight := np.vstack(rows),
            np.zeros_like(weight[:, 0]),
            site=f"{self.name}.offer",
        )

    def update(self, tensors, dropout=Dropout(), moments=None):
        blocks = self._per_head(tensors)
        block_diagonal = np.einsum(
            "hoi,hg->hogi", blocks, np.eye(self.heads, dtype=blocks.dtype)
        )
        return replace(
            super().update(tensors, dropout, moments),
            weight=block_diagonal.reshape(self.width, -1),
        )

    def offer_gradients(self, tensors, gradients):
        rows = [
            gradients["weight"][: 2 * self.heads],
            np.zeros((self.width, self.in_width)),
        ]
        return super().offer_gradients(tensors, {"weight": np.vstack(rows)})

    def update_gradients(self, gradients):
        blocks = np.einsum(
            "hohi->hoi",
            gradients["weight"].reshape(self.heads, -1, self.heads, self.in_width),
        )
        return super().update_gradients(gradients) | {
            f"{self.name}.weight": blocks.reshape(self.width, -1)
        }
