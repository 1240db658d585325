"""Data quality profiling for flow tables: missing values and duplicate records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostweave.functions.labels import clean_label, is_attack
from hostweave.functions.sql import quoted, with_expressions
from hostweave.operators.imputation import nullify_non_finite
from hostweave.operators.reshaping import unpivot_missing_values, name_at
from hostweave.operators.statistics import fill_missing_measures
from hostweave.schema import measure_columns
from hostweave.scratch import broadcast_if_small, reliable_checkpoint
from hostweave.session import bind_to_session, clone_session

# Metadata columns that identify a record's source and are not part of its content.
_PROVENANCE_COLUMNS = ("row_id", "file_name")

QUALITY_METRICS = (
    "total_records",
    "missing_cells",
    "duplicate_records",
    "attack_ratio",
    "unique_src_ips",
    "unique_dst_ips",
    "quality_score",
)


def _content_columns(flows: DataFrame) -> list[str]:
    return [name for name in flows.columns if name not in _PROVENANCE_COLUMNS]


def _distinct_records(flows: DataFrame) -> DataFrame:
    map_cols = [name for name, dtype in flows.dtypes if dtype.startswith("map")]
    normalized = with_expressions(
        flows, {name: f"sort_array(map_entries({quoted(name)}))" for name in map_cols}
    )
    return (
        nullify_non_finite(normalized)
        .groupBy(*map(quoted, _content_columns(flows)))
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            F.count("*").alias("copies"),
        )
    )


def _materialize_with_codegen_limit(df: DataFrame) -> DataFrame:
    """Checkpoint with a codegen size limit, as grouping by every column generates a method too large to JIT compile."""
    session = clone_session(
        df.sparkSession, {"spark.sql.codegen.hugeMethodLimit": "8000"}
    )
    return reliable_checkpoint(bind_to_session(session, df))


def find_duplicate_groups(flows: DataFrame) -> DataFrame:
    """Return one row per group of flows with identical content columns. Missing values compare equal."""
    return _materialize_with_codegen_limit(
        _distinct_records(flows)
        .filter("copies > 1")
        .select("first_row_id", "last_row_id", "copies")
    )


def record_digest(flows: DataFrame) -> DataFrame:
    """Build the quality report input in one scan: IPs, label, missing cell count and row count per distinct record."""
    content_cols = _content_columns(flows)
    missing_count = f"size(array_remove(array({', '.join(f'{quoted(name)} IS NULL' for name in content_cols)}), false)) AS gaps"
    select_exprs = (
        name if name in content_cols else f"string(NULL) AS {name}"
        for name in ("src_ip", "dst_ip", "label")
    )
    return _materialize_with_codegen_limit(
        _distinct_records(flows).selectExpr(*select_exprs, missing_count, "copies")
    )


def quality_summary(flows: DataFrame, digest: DataFrame | None = None) -> DataFrame:
    """Return one row with the table size, missing cell and duplicate counts, attack ratio and distinct IP counts.

    The quality score is 100 minus 100 times the mean number of missing cells per record, so it can be negative.
    """
    attack_flag = is_attack() if "label" in flows.columns else F.lit(0)
    summary = (record_digest(flows) if digest is None else digest).agg(
        F.expr("coalesce(sum(copies), 0) AS total_records"),
        F.expr("coalesce(sum(copies * gaps), 0) AS missing_cells"),
        F.expr("coalesce(sum(copies - 1), 0) AS duplicate_records"),
        (F.sum(attack_flag * F.col("copies")) / F.sum("copies")).alias("attack_ratio"),
        *(
            F.count_distinct(name).alias(f"unique_{name}s")
            for name in ("src_ip", "dst_ip")
        ),
    )
    scored = summary.withColumn(
        "quality_score", F.expr("100 - try_divide(100 * missing_cells, total_records)")
    )
    return scored.select(
        *QUALITY_METRICS, F.lit(len(_content_columns(flows))).alias("total_columns")
    )


def flows_per_label(flows: DataFrame, weight_sql: str = "1") -> DataFrame:
    """Count flows per cleaned label, including null. ``weight_sql`` gives the number of flows each row represents."""
    label = clean_label() if "label" in flows.columns else F.lit(None).cast("string")
    return flows.groupBy(label.alias("label")).agg(
        F.expr(f"sum({weight_sql}) AS num_flows")
    )


def missing_value_profile(flows: DataFrame) -> DataFrame:
    """Count the missing cells per column and how many are filled by each step of per-label imputation."""
    content_cols = _content_columns(flows)
    measures = measure_columns(flows)
    missing_counts = (
        unpivot_missing_values(flows, content_cols, keep=["label"])
        .groupBy(clean_label().alias("label"), "slot")
        .agg(F.count("*").alias("missing"), F.count("value").alias("non_finite"))
    )
    label_counts = reliable_checkpoint(flows_per_label(flows))
    total_records = label_counts.selectExpr("coalesce(sum(num_flows), 0)").collect()[0][
        0
    ]
    per_column = (
        missing_counts.join(broadcast_if_small(label_counts), "label", "left")
        .groupBy(name_at(content_cols).alias("measure"))
        .agg(
            F.sum("missing").alias("missing"),
            F.sum("non_finite").alias("non_finite"),
            F.expr("sum(if(missing < num_flows, missing, 0)) AS within_label"),
        )
    )
    fillable = F.col("measure").isin(measures) & (F.col("missing") < total_records)
    return (
        fill_missing_measures(per_column, content_cols)
        .fillna(0)
        .withColumn("fillable", fillable)
        .selectExpr(
            "measure AS column_name",
            "missing - non_finite AS null_cells",
            "non_finite AS non_finite_cells",
            "if(fillable, within_label, 0) AS filled_by_label",
            "if(fillable, missing - within_label, 0) AS filled_globally",
            "if(fillable, 0, missing) AS missing_after",
        )
    )
