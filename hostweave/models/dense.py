"""Per-host layer operations: linear transform, batch normalisation, activation and dropout."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostweave.models.dropout import Dropout
from hostweave.models.vectors import (
    Tensors,
    concat_columns,
    split_columns,
    to_arrow,
    to_numpy,
)
from hostweave.scratch import ship_package

ACTIVATIONS = (None, "relu", "elu")
NORM_EPSILON = 1e-5
NORM_MOMENTUM = 0.1


@dataclass(frozen=True)
class Moments:
    """A row count with the mean and population variance of each dimension."""

    rows: int
    mean: np.ndarray | float
    variance: np.ndarray | float

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Moments":
        """Compute moments by centring in the input dtype, then adding the residual mean in double precision."""
        centred = matrix - (approx_mean := matrix.mean(axis=0))
        residual = centred.mean(axis=0).astype(np.float64)
        sum_squares = np.einsum("ij,ij->j", centred, centred).astype(np.float64)
        return cls(
            len(matrix),
            approx_mean + residual,
            np.maximum(sum_squares / len(matrix) - residual**2, 0),
        )

    def together_with(self, other: "Moments") -> "Moments":
        """Merge the moments of two sets of rows (Chan et al. 1979)."""
        count = self.rows + other.rows
        delta = other.mean - self.mean
        weight = other.rows / max(count, 1)
        variance = (
            (1 - weight) * self.variance
            + weight * other.variance
            + weight * (1 - weight) * delta**2
        )
        return Moments(count, self.mean + weight * delta, variance)

    def blended_into(
        self, mean: np.ndarray, variance: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the running mean and variance after one momentum update, using the unbiased sample variance."""
        momentum = NORM_MOMENTUM * bool(self.rows)
        sample_variance = self.variance * self.rows / max(self.rows - 1, 1)
        return mean + momentum * (self.mean - mean), variance + momentum * (
            sample_variance - variance
        )


@dataclass(frozen=True)
class Normalization:
    """Batch normalisation with precomputed statistics."""

    gamma: np.ndarray | float
    beta: np.ndarray | float
    mean: np.ndarray | float
    variance: np.ndarray | float

    @property
    def deviation(self) -> np.ndarray:
        return np.sqrt(self.variance + NORM_EPSILON)

    def standardised(self, matrix: np.ndarray) -> np.ndarray:
        return (matrix - np.asarray(self.mean, matrix.dtype)) / self.deviation.astype(
            matrix.dtype
        )

    def normalized(self, matrix: np.ndarray) -> np.ndarray:
        return self.standardised(matrix) * self.gamma + self.beta


@dataclass(frozen=True)
class DenseUpdate:
    """A linear transform, batch norm, activation and dropout, applied to a batch in that order. Each is optional."""

    weight: np.ndarray | None = None
    bias: np.ndarray | float = 0.0
    norm: Normalization | None = None
    activation: str | None = None
    dropout: Dropout = Dropout()
    site: str = ""

    def __post_init__(self):
        if self.activation not in ACTIVATIONS:
            raise ValueError(f"{self.activation!r} is not one of {ACTIVATIONS}")

    def linear(self, inputs: np.ndarray) -> np.ndarray:
        return _affine(inputs, self.weight, self.bias)

    def outputs(self, inputs: np.ndarray, ids: np.ndarray | None = None) -> np.ndarray:
        values = self._scaled(self._unit(inputs)) if self.norm else self.linear(inputs)
        if self.activation:
            np.maximum(
                values,
                _elu_derivative(values) - 1 if self.activation == "elu" else 0,
                out=values,
            )
        if self.dropout.rate:
            values *= self.dropout.factors(self.site, values, ids)
        return values

    def sums(
        self, inputs: np.ndarray, ids: np.ndarray, d_outputs: np.ndarray
    ) -> Tensors:
        """Compute one batch's partial sums. ``gradients`` and ``backward`` need their totals over all rows."""
        x_hat, gradient = self._after_norm(inputs, ids, d_outputs)
        sums = {"gradient": gradient.sum(axis=0)}
        if self.weight is not None:
            sums["gradient by input"] = gradient.T @ inputs
        if self.norm:
            sums |= {
                "rows": len(inputs),
                "gradient by unit": np.einsum("ij,ij->j", gradient, x_hat),
            }
            if self.weight is not None:
                sums |= {"input": inputs.sum(axis=0), "unit by input": x_hat.T @ inputs}
        return sums

    def gradients(self, sums: Tensors) -> Tensors:
        """Compute the gradients of ``weight`` and ``bias``.

        Batch norm cancels the bias, so when it is enabled ``gamma`` and ``beta`` replace ``bias``.
        """
        if self.norm:
            gradients = {"gamma": sums["gradient by unit"], "beta": sums["gradient"]}
        else:
            gradients = {"bias": sums["gradient"]}
        if self.weight is not None:
            d_weight = sums["gradient by input"].reshape(self.weight.shape).T
            if self.norm:
                x_hat_by_input = sums["unit by input"].reshape(self.weight.shape).T
                d_weight = self._through_norm(
                    d_weight, sums["input"][:, None], x_hat_by_input, sums
                )
            gradients["weight"] = d_weight.T
        return gradients

    def backward(
        self, inputs: np.ndarray, ids: np.ndarray, d_outputs: np.ndarray, sums: Tensors
    ) -> np.ndarray:
        """Compute the input gradient. Batch norm statistics must come from the same rows as ``sums``."""
        x_hat, gradient = self._after_norm(inputs, ids, d_outputs)
        if self.norm:
            gradient = self._through_norm(gradient, 1, x_hat, sums)
        return gradient if self.weight is None else gradient @ self.weight

    def _unit(self, inputs: np.ndarray) -> np.ndarray:
        """Return ``x_hat``, the standardised output of the linear transform."""
        x_hat = _affine(
            inputs, self.weight, (self.bias - self.norm.mean).astype(inputs.dtype)
        )
        x_hat /= self.norm.deviation.astype(x_hat.dtype)
        return x_hat

    def _scaled(self, x_hat: np.ndarray) -> np.ndarray:
        values = x_hat * self.norm.gamma
        values += self.norm.beta
        return values

    def _after_norm(
        self, inputs: np.ndarray, ids: np.ndarray, d_outputs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``x_hat`` (None without batch norm) and the gradient of the pre-activation values."""
        x_hat = self._unit(inputs) if self.norm else None
        gradient = d_outputs
        if self.activation:
            values = self._scaled(x_hat) if self.norm else self.linear(inputs)
            derivative = (
                values > 0 if self.activation == "relu" else _elu_derivative(values)
            )
            gradient = np.multiply(gradient, derivative, out=values)
        if self.dropout.rate:
            gradient = gradient * self.dropout.factors(self.site, gradient, ids)
        return x_hat, gradient

    def _through_norm(
        self,
        gradient: np.ndarray,
        mean_weight: np.ndarray,
        x_hat: np.ndarray,
        sums: Tensors,
    ) -> np.ndarray:
        """Backpropagate through batch norm, subtracting the terms due to the batch mean and variance.

        The operation is linear, so it also applies to summed gradients.
        """
        factors = (
            sums["gradient"] / sums["rows"],
            sums["gradient by unit"] / sums["rows"],
            1 / self.norm.deviation,
        )
        mean_term, variance_term, inv_std = (
            factor.astype(gradient.dtype) for factor in factors
        )
        corrected = gradient - mean_weight * mean_term
        corrected -= x_hat * variance_term
        corrected *= self.norm.gamma * inv_std
        return corrected


def _affine(
    inputs: np.ndarray, weight: np.ndarray | None, bias: np.ndarray | float
) -> np.ndarray:
    """Apply an affine transform, returning a new matrix that is safe to modify in place."""
    if weight is None:
        return inputs + bias
    results = inputs @ weight.T
    results += bias
    return results


def _elu_derivative(values: np.ndarray) -> np.ndarray:
    return np.exp(clipped := np.minimum(values, 0), out=clipped)


@dataclass(frozen=True)
class ParallelUpdates:
    """Parallel dense updates, each applied to its own slice of the input vector. Every bias must be a vector."""

    members: Sequence[DenseUpdate]

    def linear(self, inputs: np.ndarray) -> np.ndarray:
        return concat_columns(
            [update.linear(x) for update, x in self._with_slices(inputs)]
        )

    def outputs(self, inputs: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return concat_columns(
            [update.outputs(x, ids) for update, x in self._with_slices(inputs)]
        )

    def sums(
        self, inputs: np.ndarray, ids: np.ndarray, d_outputs: np.ndarray
    ) -> Tensors:
        return {
            f"{update.site}: {name}": total
            for update, x, d_out in self._with_slices(inputs, d_outputs)
            for name, total in update.sums(x, ids, d_out).items()
        }

    def gradients(self, sums: Tensors) -> list[Tensors]:
        return [
            update.gradients(_select_update_sums(update, sums))
            for update in self.members
        ]

    def backward(
        self, inputs: np.ndarray, ids: np.ndarray, d_outputs: np.ndarray, sums: Tensors
    ) -> np.ndarray:
        slices = self._with_slices(inputs, d_outputs)
        return concat_columns(
            [
                update.backward(x, ids, d_out, _select_update_sums(update, sums))
                for update, x, d_out in slices
            ]
        )

    def _with_slices(
        self, inputs: np.ndarray, *output_grads: np.ndarray
    ) -> Iterator[tuple]:
        shapes = [
            2 * update.bias.shape if update.weight is None else update.weight.shape
            for update in self.members
        ]
        out_widths, in_widths = zip(*shapes)
        return zip(
            self.members,
            split_columns(inputs, in_widths),
            *(split_columns(matrix, out_widths) for matrix in output_grads),
        )


def _select_update_sums(update: DenseUpdate, sums: Tensors) -> Tensors:
    return {
        name.partition(": ")[2]: total
        for name, total in sums.items()
        if name.startswith(f"{update.site}: ")
    }


def dense_transform(
    vectors: DataFrame,
    weight: np.ndarray,
    bias: np.ndarray | float = 0.0,
    activation: str | None = None,
    dropout: Dropout = Dropout(),
) -> DataFrame:
    """Replace each ``vector`` with ``activation(weight @ vector + bias)``. Dropout requires a ``node_id`` column."""
    update = DenseUpdate(weight, bias, activation=activation, dropout=dropout)
    return _apply_vector_kernel(
        vectors, update.outputs, *(["node_id"] if dropout.rate else [])
    )


def batch_normalize(
    vectors: DataFrame,
    moments: Moments,
    gamma: np.ndarray | float = 1.0,
    beta: np.ndarray | float = 0.0,
) -> DataFrame:
    """Normalise each dimension of the ``vector`` column to standard deviation ``gamma`` and mean ``beta``."""
    return _apply_vector_kernel(
        vectors, Normalization(gamma, beta, moments.mean, moments.variance).normalized
    )


def _apply_vector_kernel(
    vectors: DataFrame, kernel: Callable[..., np.ndarray], *extra_cols: str
) -> DataFrame:
    ship_package(vectors.sparkSession)

    def run_kernel(*columns):
        matrix, *extra_args = map(to_numpy, columns)
        return to_arrow(kernel(matrix, *extra_args).astype(matrix.dtype, copy=False))

    return vectors.withColumn(
        "vector",
        F.arrow_udf(run_kernel, vectors.schema["vector"].dataType)(
            "vector", *extra_cols
        ),
    )
