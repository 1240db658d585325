"""Saved models and training checkpoints. Each tensor is stored as a row with its name, shape and row-major values."""

import io
import math
from collections import defaultdict
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import asdict, dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostweave import files
from hostweave.models.architecture import Architecture, Model
from hostweave.models.optimization import Progress, TrainingState
from hostweave.sources.versions import RollingVersions, current_version


def load_saved_model(models: DataFrame, tensors: DataFrame, name: str) -> Model:
    """Load a model from the architecture and tensor tables. Raise if anything is missing or has the wrong shape."""
    model_row = models.filter(F.col("model_name") == name).drop("model_name").first()
    if model_row is None:
        raise LookupError(f"There is no saved model named {name!r}")
    architecture = Architecture(
        **{key: value for key, value in model_row.asDict().items() if value != "none"}
    )
    tensor_filter = (F.col("model_name") == name) & F.expr(
        f"tensor_name IN {tuple(architecture.shapes())}"
    )
    rows = (
        tensors.filter(tensor_filter)
        .select("tensor_name", "shape", "weights")
        .toArrow()
    )
    return Model(
        architecture, dict(zip(rows["tensor_name"].to_pylist(), _rows_to_arrays(rows)))
    )


def _rows_to_arrays(rows: pa.Table) -> list[np.ndarray]:
    arrays = []
    for name, shape, values in zip(
        rows["tensor_name"], rows["shape"].to_pylist(), rows["weights"]
    ):
        if len(values) != math.prod(shape):
            raise ValueError(
                f"The tensor {name} has {len(values)} values, which do not fill the shape {shape}"
            )
        arrays.append(values.values.to_numpy().reshape(shape))
    return arrays


@dataclass(frozen=True)
class Checkpoint:
    """A training state and its metadata (``notes``), such as the split and training settings."""

    state: TrainingState
    notes: dict[str, Any]


def load_checkpoint(spark: SparkSession, root: str) -> Checkpoint:
    """Load the latest complete checkpoint under ``root``."""
    version_dir = current_version(spark, root)
    metadata = files.read_json(spark, f"{version_dir}/checkpoint.json")
    rows = pq.read_table(
        io.BytesIO(files.read_bytes(spark, f"{version_dir}/tensors.parquet"))
    )
    tensors_by_role = defaultdict(dict)
    for role, name, array in zip(
        rows["role"].to_pylist(), rows["tensor_name"].to_pylist(), _rows_to_arrays(rows)
    ):
        tensors_by_role[role][name] = array
    architecture = Architecture(**metadata["architecture"])
    scaling = metadata["input_scaling"]
    best = Model(architecture, tensors_by_role["best"], scaling)
    latest = (
        Model(architecture, tensors_by_role["latest"], scaling)
        if tensors_by_role["latest"]
        else best
    )
    progress = Progress(**metadata["progress"])
    state = TrainingState(
        latest,
        best,
        tensors_by_role["first_moment"],
        tensors_by_role["second_moment"],
        progress,
    )
    return Checkpoint(state, metadata["notes"])


class CheckpointWriter:
    """Publishes self-contained checkpoints of one run, and removes its own earlier ones as they are superseded.

    Files are written asynchronously while the next epoch runs. Exiting the ``with`` block waits for the last write.
    """

    def __init__(self, spark: SparkSession, root: str, **notes: Any):
        self._spark = spark
        self._versions = RollingVersions(spark, root)
        self._notes = notes
        self._background = ThreadPoolExecutor(max_workers=1)
        self._pending: Future | None = None

    def __enter__(self) -> "CheckpointWriter":
        return self

    def __exit__(self, *_) -> None:
        self._background.shutdown()
        self._await_pending()

    def save(self, state: TrainingState) -> None:
        tensors_by_role = {
            "best": state.best_model.tensors,
            "latest": {} if state.model is state.best_model else state.model.tensors,
            "first_moment": state.first_moments,
            "second_moment": state.second_moments,
        }
        rows = [
            {
                "role": role,
                "tensor_name": name,
                "shape": np.int32(tensor.shape),
                "weights": tensor.ravel(),
            }
            for role, tensors in tensors_by_role.items()
            for name, tensor in tensors.items()
        ]
        buffer = io.BytesIO()
        pq.write_table(pa.Table.from_pylist(rows), buffer, use_dictionary=False)
        metadata = {
            "architecture": asdict(state.model.architecture),
            "input_scaling": state.model.input_scaling,
            "notes": self._notes,
            "progress": asdict(state.progress),
        }
        self._await_pending()
        self._pending = self._background.submit(
            self._publish, buffer.getvalue(), metadata
        )

    def _await_pending(self) -> None:
        if self._pending is not None:
            self._pending.result()

    def _publish(self, parquet_bytes: bytes, metadata: dict[str, Any]) -> None:
        with self._versions.new_version(supersedes_earlier=True) as version_dir:
            files.write_bytes(
                self._spark, f"{version_dir}/tensors.parquet", parquet_bytes
            )
            files.write_json(self._spark, f"{version_dir}/checkpoint.json", metadata)
