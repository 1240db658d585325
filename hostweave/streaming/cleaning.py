"""Clean live flows using statistics fitted once on a stored capture."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hostweave import files
from hostweave.operators.imputation import Imputer, fit_imputer
from hostweave.operators.outliers import OutlierRule, fit_rule_and_quartiles
from hostweave.operators.scaling import Scaler, fit_scaler
from hostweave.schema import VOLUME_MEASURES
from hostweave.sources.versions import current_version, new_version
from hostweave.streaming.runtime import (
    StreamSettings,
    append_to_table,
    deduplicate_feed,
)


@dataclass(frozen=True)
class Cleaner:
    """Median imputation, outlier replacement and robust scaling. Ignores labels, as live flows may be unlabelled."""

    imputer: Imputer
    outlier_rule: OutlierRule
    scaler: Scaler

    @classmethod
    def fit(
        cls, flows: DataFrame, measures: Sequence[str] = VOLUME_MEASURES
    ) -> "Cleaner":
        """Fit each stage on the output of the previous stages."""
        imputer = fit_imputer(flows, measures)
        rule, quartiles = fit_rule_and_quartiles(
            imputed_df := imputer.apply(flows), measures
        )
        return cls(
            imputer,
            rule,
            fit_scaler(rule.apply(imputed_df), measures, quartiles=quartiles),
        )

    def apply(self, flows: DataFrame) -> DataFrame:
        return self.scaler.apply(self.outlier_rule.apply(self.imputer.apply(flows)))

    def save(self, spark: SparkSession, path: str) -> None:
        with new_version(spark, path) as version_dir:
            files.write_json(spark, f"{version_dir}/statistics.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Cleaner":
        stats = files.read_json(
            spark, f"{current_version(spark, path)}/statistics.json"
        )
        return cls(
            Imputer(**stats["imputer"]),
            OutlierRule(**stats["outlier_rule"]),
            Scaler(**stats["scaler"]),
        )


def start_cleaning(
    feed: DataFrame,
    stats_path: str,
    output: str,
    settings: StreamSettings = StreamSettings(),
) -> list[StreamingQuery]:
    """Deduplicate flows, apply the ``Cleaner`` saved at ``stats_path`` and append them to ``cleaned_flows``."""
    cleaner = Cleaner.load(feed.sparkSession, stats_path)
    return [
        append_to_table(
            cleaner.apply(deduplicate_feed(feed)), output, "cleaned_flows", settings
        )
    ]


def cleaned_flows(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(f"{output}/cleaned_flows")
