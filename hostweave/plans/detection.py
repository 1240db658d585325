"""End-to-end intrusion detection: preprocess sensor files, build the host graph, train a model and score hosts."""

import time
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from hostweave import files
from hostweave.operators.graph import HostGraph
from hostweave.plans.evaluation import (
    evaluate_checkpoint,
    published_metrics,
    published_scores,
)
from hostweave.plans.graph_building import build_graph, read_published_graph
from hostweave.plans.preprocessing import preprocess, unscaled_flows
from hostweave.plans.settings import Settings
from hostweave.plans.training import (
    checkpoints_of,
    results_of,
    resume_classifier,
    train_classifier,
)
from hostweave.sources.flow_files import FlowFiles
from hostweave.sources.taxonomy import standard_taxonomy
from hostweave.sources.versions import new_version

MODES = ("full", "preprocess", "graph", "train", "resume", "evaluate")


@dataclass(frozen=True)
class Detection:
    """Detection pipeline backed by a workspace directory.

    Each phase reads the previous phase's published output, so it can run on its own, including after an interruption.
    Training and evaluation use the graph in ``graph_folder``, which defaults to the workspace graph.
    """

    spark: SparkSession
    workspace: str
    settings: Settings = Settings()
    graph_folder: str | None = None

    def run(
        self,
        mode: str = "full",
        exports: FlowFiles | None = None,
        taxonomy: DataFrame | None = None,
        flows: DataFrame | None = None,
        checkpoints: str | None = None,
    ) -> dict:
        """Run one phase (``full`` runs preprocess, graph and train), then publish and return a run summary.

        ``flows`` and ``checkpoints`` override the workspace inputs for graph building and evaluation, respectively.
        """
        if mode not in MODES:
            raise ValueError(f"Unknown mode {mode!r}; choose one of {MODES}")
        spark = self.spark
        settings = self.settings
        start_time = time.monotonic()
        processed_dir, graph_dir, model_dir = (
            f"{self.workspace}/{name}" for name in ("processed", "graph", "model")
        )
        summary = {"mode": mode, "settings": asdict(settings)}
        if mode in ("full", "preprocess"):
            if exports is None:
                raise ValueError(f"The mode {mode} needs sensor files to read")
            taxonomy = standard_taxonomy(spark) if taxonomy is None else taxonomy
            preprocess(
                exports, taxonomy, processed_dir, settings.preprocess, for_graph=True
            )
        if mode in ("full", "graph"):
            build_graph(
                unscaled_flows(spark, processed_dir) if flows is None else flows,
                graph_dir,
                settings.graph,
            )
        if mode in ("full", "train"):
            train_classifier(
                self.graph(),
                model_dir,
                settings.model,
                settings.training,
                settings.split,
            )
        if mode == "resume":
            resume_classifier(
                self.graph(), model_dir, max_epochs=settings.training.max_epochs
            )
        if mode in ("full", "train", "resume"):
            summary["test_metrics"] = published_metrics(spark, results_of(model_dir))
        if mode == "evaluate":
            checkpoints = checkpoints or checkpoints_of(model_dir)
            summary["test_metrics"] = evaluate_checkpoint(
                self.graph(), checkpoints, f"{self.workspace}/evaluation"
            )
        summary["elapsed_seconds"] = time.monotonic() - start_time
        with new_version(spark, f"{self.workspace}/runs") as version_dir:
            files.write_json(spark, f"{version_dir}/summary.json", summary)
        return summary

    def graph(self) -> HostGraph:
        return read_published_graph(
            self.spark, self.graph_folder or f"{self.workspace}/graph"
        )

    def verdicts(self) -> DataFrame:
        """Return each host's class, split, logits, probability and prediction from the latest training run."""
        return published_scores(self.spark, results_of(f"{self.workspace}/model"))
