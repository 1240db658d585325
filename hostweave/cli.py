"""Command-line interface: ``python -m hostweave JOB --workspace FOLDER ...``."""

import argparse
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hostweave.models.optimization import SCHEDULES
from hostweave.models.store import load_saved_model
from hostweave.operators.graph import GraphSettings
from hostweave.operators.incidents import host_categories
from hostweave.plans.categories import train_category_classifier
from hostweave.plans.comparison import HOST_MODELS, compare_models
from hostweave.plans.detection import Detection
from hostweave.plans.evaluation import published_metrics
from hostweave.plans.exploration import explore
from hostweave.plans.forecasting import train_forecaster
from hostweave.plans.graph_building import (
    prepare_model_graph,
    build_snapshots,
    featured_graph,
    snapshot_graphs,
)
from hostweave.plans.graph_merging import initialize_graph_store, merge_feed
from hostweave.plans.ingestion import ingest
from hostweave.plans.preprocessing import unscaled_flows
from hostweave.plans.screening import screen_capture
from hostweave.plans.settings import Settings
from hostweave.plans.training import (
    adopt_model,
    checkpoints_of,
    results_of,
    trained_model,
)
from hostweave.session import build_session
from hostweave.sources.flow_files import (
    FlowFiles,
    open_drop_folder,
    with_standard_names,
)
from hostweave.sources.reports import figures
from hostweave.sources.tables import TABLE_SCHEMAS, read_table, stream_parquet
from hostweave.sources.taxonomy import standard_taxonomy
from hostweave.sources.versions import is_published
from hostweave.streaming import cleaning, graph, ingestion, monitor, scoring
from hostweave.streaming.runtime import StreamSettings, await_all

_OPTIONS = {
    "files": {
        "required": True,
        "help": "folder of sensor CSV files, or a .parquet archive of one",
    },
    "feed": {
        "required": True,
        "help": "Parquet folder that the collector writes flows to",
    },
    "flows": {
        "help": "Parquet flow table, with a row_id, to use instead of the workspace's processed flows"
    },
    "taxonomy": {"help": "Parquet attack taxonomy to use instead of the standard one"},
    "graph": {"help": "folder of a stored graph to use instead of the workspace's"},
    "checkpoints": {"help": "checkpoint folder to use instead of the workspace's"},
    "tables": {
        "required": True,
        "help": "folder with the Parquet tables saved_models and model_tensors",
    },
    "name": {"required": True, "help": "name of the saved model"},
    "model": {"choices": HOST_MODELS, "help": "model type"},
    "epochs": {"type": int, "help": "epoch limit"},
    "schedule": {"choices": SCHEDULES, "help": "learning rate schedule"},
    "interval": {
        "help": "keep running, with a batch every so often, such as '1 minute'"
    },
}

_TRAINING_OPTIONS = ("model", "epochs", "schedule")

# Job name -> (description, supported options).
_JOBS = {
    "full": (
        "preprocess, build the graph and train",
        ("files", "taxonomy", *_TRAINING_OPTIONS),
    ),
    "preprocess": ("clean and label sensor files", ("files", "taxonomy")),
    "graph": ("build the host graph", ("flows",)),
    "train": ("train a host classifier on the graph", ("graph", *_TRAINING_OPTIONS)),
    "resume": ("continue a stopped training run", ("graph", "epochs")),
    "evaluate": (
        "score the graph with a checkpoint and report test metrics",
        ("graph", "checkpoints"),
    ),
    "compare": (
        "train all model types, or one again, and pick the best",
        ("graph", *_TRAINING_OPTIONS),
    ),
    "categorize": (
        "train a model that tells each host's kind of attack",
        ("flows", "taxonomy", *_TRAINING_OPTIONS),
    ),
    "screen": (
        "flag the hosts of a new capture with a checkpoint, without labels",
        ("files", "checkpoints"),
    ),
    "adopt": ("make a saved model the workspace's checkpoint", ("tables", "name")),
    "ingest": ("load sensor files into one table without cleaning", ("files",)),
    "explore": ("summarise a new capture", ("files", "taxonomy")),
    "snapshots": ("store one host graph per time window", ("flows",)),
    "forecast": ("train the snapshot-sequence model", ("flows",)),
    "merge": ("merge a feed into a growing host graph", ("feed", "flows")),
    "watch-files": (
        "append arriving sensor files to a flow table",
        ("files", "interval"),
    ),
    "watch-graph": ("keep edges, hosts and window edges current", ("feed", "interval")),
    "watch-attacks": (
        "count live flows per window and attack category",
        ("feed", "taxonomy", "interval"),
    ),
    "watch-cleaning": (
        "clean live flows with statistics of stored ones",
        ("feed", "flows", "interval"),
    ),
    "watch-scores": (
        "score the hosts of every live window",
        ("feed", "checkpoints", "interval"),
    ),
}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="hostweave", description="Find the hosts involved in attacks from flows."
    )
    parser.set_defaults(**dict.fromkeys(_OPTIONS))
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, (description, options) in _JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=description, description=description
        )
        job_parser.add_argument(
            "--workspace", required=True, help="folder for the output of all jobs"
        )
        job_parser.add_argument(
            "--settings", type=Path, help="TOML file that changes default settings"
        )
        for option in options:
            job_parser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser.parse_args(argv)


class Command:
    """A CLI invocation that resolves job inputs from the parsed arguments and runs the selected job."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self.given = args
        self.workspace = args.workspace
        settings = (
            Settings.from_toml(args.settings.read_text())
            if args.settings
            else Settings()
        )
        for section, key, value in (
            ("model", "model_type", args.model),
            ("training", "max_epochs", args.epochs),
            ("training", "schedule", args.schedule),
        ):
            settings = (
                settings
                if value is None
                else settings.adjusted({section: {key: value}})
            )
        self.settings, self.model_folder = settings, f"{self.workspace}/model"

    def run(self) -> dict:
        """Run the job and return a summary to print."""
        spark = self.spark
        job = self.given.job
        settings = self.settings
        output_dir = f"{self.workspace}/{job}"
        match job:
            case "adopt":
                model_tables = (
                    read_table(spark, self.given.tables, name)
                    for name in ("saved_models", "model_tensors")
                )
                model = load_saved_model(*model_tables, self.given.name)
                adopt_model(
                    spark, model, self.model_folder, settings.split, settings.graph
                )
                return {"output": checkpoints_of(self.model_folder)}
            case "compare":
                graph_dir = self.given.graph or f"{self.workspace}/graph"
                model_type = self.given.model
                run_settings = settings.model, settings.training, settings.split
                runs = compare_models(
                    spark,
                    graph_dir,
                    output_dir,
                    [model_type] if model_type else HOST_MODELS,
                    *run_settings,
                )
                return {"output": output_dir, "comparison": runs}
            case "categorize":
                flows = self._flows()
                graph_settings = GraphSettings.for_features(
                    settings.model.input_features, settings.graph
                )
                training_data = prepare_model_graph(
                    featured_graph(flows, graph_settings)
                ), host_categories(flows, self._taxonomy())
                train_category_classifier(
                    *training_data,
                    output_dir,
                    settings.model,
                    settings.training,
                    settings.split,
                )
                return {
                    "output": output_dir,
                    "test_metrics": published_metrics(spark, results_of(output_dir)),
                }
            case "screen":
                predictions = screen_capture(
                    self._exports(), self._checkpoints(), output_dir
                )
                counts = predictions.selectExpr(
                    "count(*) AS hosts", "count_if(prediction = 1) AS flagged"
                )
                return {"output": output_dir, **figures(counts)}
            case "ingest":
                return {
                    "output": output_dir,
                    "records": ingest(self._exports(), output_dir).count(),
                }
            case "explore":
                return {
                    "output": output_dir,
                    **figures(explore(self._exports(), self._taxonomy(), output_dir)),
                }
            case "snapshots":
                return {
                    "output": build_snapshots(
                        self._flows(), output_dir, settings.graph, settings.windows
                    )
                }
            case "forecast":
                graph_settings = GraphSettings.for_features(
                    settings.forecaster.input_features, settings.graph
                )
                snapshots = prepare_model_graph(
                    snapshot_graphs(self._flows(), graph_settings, settings.windows)
                )
                train_forecaster(
                    snapshots,
                    output_dir,
                    settings.forecaster,
                    settings.forecaster_training,
                    settings.split,
                )
                return {
                    "output": output_dir,
                    "test_metrics": published_metrics(spark, results_of(output_dir)),
                }
            case "merge":
                if not is_published(spark, output_dir):
                    initialize_graph_store(self._flows(), output_dir)
                merge_feed(spark.read.parquet(self.given.feed), output_dir)
                return {"output": output_dir}
            case _ if job.startswith("watch-"):
                await_all(
                    self._start_streams(
                        output_dir,
                        StreamSettings(self.given.interval, windows=settings.windows),
                    )
                )
                return {"output": output_dir}
        return Detection(spark, self.workspace, settings, self.given.graph).run(
            job,
            exports=self._exports() if self.given.files else None,
            taxonomy=self._taxonomy(),
            flows=self._flows() if self.given.flows else None,
            checkpoints=self.given.checkpoints,
        )

    def _start_streams(self, output_dir: str, settings: StreamSettings) -> list:
        spark, job = self.spark, self.given.job
        if job == "watch-files":
            return ingestion.FolderWatcher(
                spark, self.given.files, output_dir, self.settings.files
            ).start(settings)
        feed = stream_parquet(spark, self.given.feed, TABLE_SCHEMAS["flow_feed"])
        if job == "watch-graph":
            start_funcs = (
                graph.start_edges,
                graph.start_hosts,
                graph.start_window_edges,
            )
            return [
                query
                for start in start_funcs
                for query in start(feed, output_dir, settings)
            ]
        if job == "watch-attacks":
            return monitor.start_monitor(feed, self._taxonomy(), output_dir, settings)
        if job == "watch-cleaning":
            if not is_published(spark, f"{output_dir}/statistics"):
                cleaning.Cleaner.fit(self._flows()).save(
                    spark, f"{output_dir}/statistics"
                )
            return cleaning.start_cleaning(
                feed, f"{output_dir}/statistics", output_dir, settings
            )
        model, graph_settings = trained_model(spark, self._checkpoints())
        return scoring.start_scoring(feed, model, output_dir, settings, graph_settings)

    def _checkpoints(self) -> str:
        return self.given.checkpoints or checkpoints_of(self.model_folder)

    def _exports(self) -> FlowFiles:
        return open_drop_folder(self.spark, self.given.files, self.settings.files)

    def _taxonomy(self) -> DataFrame:
        return (
            self.spark.read.parquet(self.given.taxonomy)
            if self.given.taxonomy
            else standard_taxonomy(self.spark)
        )

    def _flows(self) -> DataFrame:
        if self.given.flows:
            return with_standard_names(self.spark.read.parquet(self.given.flows))
        return unscaled_flows(self.spark, f"{self.workspace}/processed")


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("hostweave").setLevel(logging.INFO)
    print(
        json.dumps(
            Command(build_session(f"hostweave {args.job}"), args).run(), indent=2
        )
    )
