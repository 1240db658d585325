"""Preprocess raw sensor files into a cleaned, labelled and scaled flow table with a data quality report."""

from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hostweave import files
from hostweave.functions.labels import clean_label
from hostweave.operators.features import (
    INDICATORS_PER_TABLE,
    indicator_tables,
    distinct_protocols_agg,
    select_graph_columns,
    with_flow_features,
    with_protocol_indicators,
)
from hostweave.operators.imputation import (
    impute_by_column,
    impute_by_label,
    missing_count_aggs,
)
from hostweave.operators.labels import encode_labels, label_dictionary, unlisted_labels
from hostweave.operators.outliers import (
    OUTLIER_METHODS,
    OutlierRule,
    fit_outlier_rule,
    fit_rule_and_quartiles,
)
from hostweave.operators.profiling import record_digest
from hostweave.operators.sampling import sample_per_label, sample_uniform
from hostweave.operators.scaling import SCALING_METHODS, Scaler, fit_scaler
from hostweave.plans.ingestion import read_published_flows, write_manifest
from hostweave.schema import measure_columns
from hostweave.scratch import release, staged
from hostweave.session import run_concurrently
from hostweave.sources.flow_files import FlowFiles
from hostweave.sources.flow_tables import read_flows, write_flows
from hostweave.sources.reports import write_quality_report
from hostweave.sources.versions import current_version, new_version

_IMPUTATIONS = {"label": impute_by_label, "column": impute_by_column}


@dataclass(frozen=True)
class PreprocessSettings:
    """Options for the preprocessing steps. For labelled data, ``sample_size`` is split equally across labels."""

    sample_size: int | None = None
    seed: int = 42
    imputation: str = "label"
    engineer_features: bool = True
    handle_outliers: bool = True
    outlier_method: str = "iqr"
    outlier_threshold: float = 3.0
    scale: bool = True
    scaling_method: str = "robust"
    file_format: str = "csv"

    def __post_init__(self):
        for value, allowed in (
            (self.imputation, tuple(_IMPUTATIONS)),
            (self.outlier_method, OUTLIER_METHODS),
            (self.scaling_method, SCALING_METHODS),
        ):
            if value not in allowed:
                raise ValueError(f"{value!r} is not one of {allowed}")


@dataclass
class _Journal:
    """Run metadata: steps in execution order, metrics for the quality report, and fitted statistics."""

    steps: list[str] = field(default_factory=list)
    figures: dict[str, int] = field(default_factory=dict)
    fitted: dict[str, Any] = field(default_factory=dict)


def preprocess(
    exports: FlowFiles,
    taxonomy: DataFrame,
    output: str,
    settings: PreprocessSettings = PreprocessSettings(),
    for_graph: bool = False,
) -> DataFrame:
    """Run the preprocessing steps, then publish and return the processed flows.

    The output contains ``flows``, the file ``manifest``, ``quality_report``, ``unlisted_labels`` and the fitted
    ``statistics.json``. Each step is fitted on the full output of the previous step. Counts are observed during writes
    to avoid extra scans. ``for_graph`` also saves the flows before scaling, for ``unscaled_flows`` to read.
    One-hot protocol columns beyond ``INDICATORS_PER_TABLE`` are written to ``further_indicators``.
    """
    spark = taxonomy.sparkSession
    report = _Journal(["load_files"])
    with new_version(spark, output) as version_dir:
        sampled, _ = run_concurrently(
            spark,
            lambda: _sample_flows(exports.flows(), settings, report),
            lambda: write_manifest(exports, version_dir),
        )
        missing_obs = Observation()
        protocol_obs = Observation()
        sampled = sampled.withColumn("label", clean_label())
        loaded = staged(
            sampled.observe(missing_obs, *missing_count_aggs(sampled)).observe(
                protocol_obs, distinct_protocols_agg()
            )
        )
        flows, label_lookup = run_concurrently(
            spark,
            lambda: _impute_flows(loaded, missing_obs.get, settings, report),
            lambda: label_dictionary(loaded, taxonomy),
        )
        flows = encode_labels(flows, label_lookup)
        report.steps.append("encode_labels")
        if settings.engineer_features:
            (protocol_codes,) = map(list, protocol_obs.get.values())
            flows = with_protocol_indicators(
                with_flow_features(flows), protocol_codes[:INDICATORS_PER_TABLE]
            )
            if overflow_codes := protocol_codes[INDICATORS_PER_TABLE:]:
                for index, table in enumerate(
                    indicator_tables(loaded, overflow_codes), 1
                ):
                    write_flows(
                        table,
                        f"{version_dir}/further_indicators/{index}",
                        settings.file_format,
                    )
            report.steps.append("engineer_features")
        flows = staged(flows)
        release(loaded)

        rule, quartiles = _fit_outlier_rule(flows, settings, report)
        scaler = _scaler(cleaned := rule.apply(flows), quartiles, settings, report)
        observed = flows.observe(
            outlier_obs := Observation(),
            F.sum(rule.outliers_in_row()).alias("outliers_replaced"),
        )
        processed = select_graph_columns(scaler.apply(rule.apply(observed)))
        digest, *_ = run_concurrently(
            spark,
            lambda: record_digest(scaler.apply(cleaned)),
            lambda: write_flows(
                processed, f"{version_dir}/flows", settings.file_format
            ),
            lambda: unlisted_labels(label_lookup).write.json(
                f"{version_dir}/unlisted_labels"
            ),
        )
        if for_graph and settings.scale:
            write_flows(
                select_graph_columns(cleaned),
                f"{version_dir}/unscaled_flows",
                "parquet",
            )
        run_metadata = {"steps": report.steps, **report.figures, **outlier_obs.get}
        write_quality_report(
            flows, f"{version_dir}/quality_report", digest, **run_metadata
        )
        files.write_json(spark, f"{version_dir}/statistics.json", report.fitted)
        release(flows, digest)
    return read_published_flows(spark, output)


def unscaled_flows(spark: SparkSession, output: str) -> DataFrame:
    """Read the unscaled processed flows for graph building, since packet totals are meaningless after scaling."""
    version_dir = current_version(spark, output)
    is_scaled = "scaler" in files.read_json(spark, f"{version_dir}/statistics.json")
    return read_flows(
        spark, f"{version_dir}/unscaled_flows" if is_scaled else f"{version_dir}/flows"
    )


def _sample_flows(
    flows: DataFrame, settings: PreprocessSettings, report: _Journal
) -> DataFrame:
    if settings.sample_size is None:
        return flows
    flows = staged(flows)
    row_count, labelled_count = flows.selectExpr("count(*)", "count(label)").collect()[
        0
    ]
    if row_count <= settings.sample_size:
        return flows
    sample_fn = sample_per_label if labelled_count else sample_uniform
    report.steps.append(sample_fn.__name__)
    return sample_fn(flows, settings.sample_size, settings.seed)


def _impute_flows(
    flows: DataFrame,
    missing_counts: dict[str, int],
    settings: PreprocessSettings,
    report: _Journal,
) -> DataFrame:
    imputation = _IMPUTATIONS[settings.imputation](flows, missing_counts)
    report.steps.append(f"impute_by_{settings.imputation}")
    report.figures["missing_before_imputation"] = imputation.missing_before
    report.figures["missing_after_imputation"] = imputation.missing_after
    report.fitted["imputer"] = asdict(imputation.imputer)
    return imputation.flows


def _fit_outlier_rule(
    flows: DataFrame, settings: PreprocessSettings, report: _Journal
) -> tuple[OutlierRule, dict]:
    """Fit the outlier rule and return it with any post-replacement quartiles computed during the fit."""
    if not settings.handle_outliers:
        return OutlierRule({}), {}
    measures = measure_columns(flows)
    method = settings.outlier_method
    threshold = settings.outlier_threshold
    if method == "iqr":
        rule, quartiles = fit_rule_and_quartiles(flows, measures, threshold)
    else:
        rule = fit_outlier_rule(flows, measures, method, threshold)
        quartiles = {}
    report.steps.append(f"replace_outliers_{method}")
    report.fitted["outlier_rule"] = asdict(rule)
    return rule, quartiles


def _scaler(
    flows: DataFrame, quartiles: dict, settings: PreprocessSettings, report: _Journal
) -> Scaler:
    if not settings.scale:
        return Scaler({})
    scaler = fit_scaler(
        flows, measure_columns(flows), settings.scaling_method, quartiles
    )
    report.steps.append(f"scale_{settings.scaling_method}")
    report.fitted["scaler"] = asdict(scaler)
    return scaler
