"""Batch inference: score the hosts in a new capture's sensor files with a saved model. No labels are required."""

from pyspark.sql import DataFrame

from hostweave.models.scoring import score_hosts
from hostweave.operators.graph import GraphSettings
from hostweave.operators.imputation import fit_imputer
from hostweave.operators.outliers import fit_outlier_rule
from hostweave.plans.graph_building import prepare_model_graph, featured_graph
from hostweave.plans.ingestion import write_manifest
from hostweave.plans.training import trained_model
from hostweave.schema import ATTACK_FEATURES, ENDPOINT_TYPES
from hostweave.scratch import release, staged
from hostweave.sources.flow_files import FlowFiles
from hostweave.sources.versions import new_version

# Host features use only these measures. Each is cleaned independently, so the others can be dropped.
_INPUT_MEASURES = ("flow_duration", "total_fwd_packets", "total_backward_packets")


def screen_capture(exports: FlowFiles, checkpoints: str, output: str) -> DataFrame:
    """Return per-host predictions and publish them as ``verdicts`` alongside the file ``manifest``.

    Median imputation and outlier replacement are fitted on the new capture. The graph is built the same way as the
    checkpoint's training graph.
    """
    spark = exports.files.sparkSession
    model, graph_settings = trained_model(spark, checkpoints)
    features = model.architecture.input_features
    if label_derived_features := [name for name in features if name in ATTACK_FEATURES]:
        raise ValueError(
            f"The model reads features that need labels: {label_derived_features}"
        )
    with new_version(spark, output) as version_dir:
        write_manifest(exports, version_dir)
        loaded = staged(
            exports.flows().select("row_id", *ENDPOINT_TYPES, *_INPUT_MEASURES)
        )
        imputed = fit_imputer(loaded, _INPUT_MEASURES).apply(loaded)
        cleaned = fit_outlier_rule(imputed, _INPUT_MEASURES).apply(imputed)
        graph = prepare_model_graph(
            featured_graph(
                cleaned, GraphSettings.for_features(features, graph_settings)
            )
        )
        degree_exprs = (
            f"bigint({name}) AS {name}" for name in ("out_degree", "in_degree")
        )
        predictions = score_hosts(graph, model).selectExpr(
            "ip", *degree_exprs, "probability", "prediction"
        )
        predictions.write.parquet(f"{version_dir}/verdicts")
        release(loaded)
    return spark.read.schema(predictions.schema).parquet(f"{version_dir}/verdicts")
