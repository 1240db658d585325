"""Per-flow feature engineering and column selection for graph building."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostweave.functions.sql import present, with_expressions
from hostweave.operators.reshaping import unpivot_measures, union_by_name
from hostweave.schema import ENDPOINT_TYPES, INDICATOR_PREFIX, MEASURES, measure_columns

# Feature name -> (numerator, denominator), computed as numerator / (denominator + 1).
_RATIOS = {
    "fwd_bwd_packet_ratio": ("total_fwd_packets", "total_backward_packets"),
    "fwd_bwd_length_ratio": (
        "total_length_of_fwd_packets",
        "total_length_of_bwd_packets",
    ),
    "packet_length_cv": ("packet_length_std", "fwd_packet_length_mean"),
}

GRAPH_MEASURES = MEASURES[: MEASURES.index("max_packet_length") + 1]
BEHAVIOUR_FEATURES = (
    "fwd_bwd_packet_ratio",
    "fwd_bwd_length_ratio",
    "total_flags",
    "flag_diversity",
)
GRAPH_COLUMNS = (
    "row_id",
    *ENDPOINT_TYPES,
    "time_text",
    "label",
    "label_id",
    "attack_category",
    "is_attack",
    *GRAPH_MEASURES,
    *BEHAVIOUR_FEATURES,
)

# An IP header allows 256 protocols, but a corrupt export can contain any number of values. Each gets a column, so
# beyond this limit the columns are split across several tables to bound the width of the query plan.
INDICATORS_PER_TABLE = 512


def with_flow_features(flows: DataFrame) -> DataFrame:
    """Add direction ratios, packet length variation, flag counts and log duration.

    A feature is skipped if its input columns are absent. Missing input values produce null,
    except that missing flags count as not set.
    """
    measures = measure_columns(flows)
    features = {
        name: f"try_divide({present(numerator)}, {present(denominator)} + 1)"
        for name, (numerator, denominator) in _RATIOS.items()
        if numerator in measures and denominator in measures
    }
    flags = [
        present(name)
        for name in measures
        if "flag" in name and name not in BEHAVIOUR_FEATURES
    ]
    if flags:
        features["total_flags"] = " + ".join(f"coalesce({flag}, 0)" for flag in flags)
        features["flag_diversity"] = " + ".join(
            f"if({flag} > 0, 1, 0)" for flag in flags
        )
    if "flow_duration" in measures:
        features["log_flow_duration"] = f"log1p({present('flow_duration')})"
    return with_expressions(flows, features)


def distinct_protocols_agg() -> Column:
    """Return an aggregate of the distinct protocols in numeric order, used to name the indicator columns."""
    return F.expr("sort_array(collect_set(protocol))")


def with_protocol_indicators(
    flows: DataFrame, protocols: Sequence[int] | None = None
) -> DataFrame:
    """One-hot encode ``protocols`` as columns such as ``proto_17``, by default all in the table in numeric order."""
    if "protocol" not in flows.columns:
        return flows
    protocols = (
        flows.select(distinct_protocols_agg()).first()[0]
        if protocols is None
        else protocols
    )
    return with_expressions(
        flows,
        {
            f"{INDICATOR_PREFIX}{code}": f"int(protocol <=> {code})"
            for code in protocols
        },
    )


def indicator_tables(
    flows: DataFrame, protocols: Sequence[int] | None = None
) -> list[DataFrame]:
    """Split the protocol indicators across tables of bounded width, each with ``row_id`` and ``protocol``."""
    base_df = flows.select("row_id", "protocol")
    protocols = (
        base_df.select(distinct_protocols_agg()).first()[0]
        if protocols is None
        else protocols
    )
    return [
        with_protocol_indicators(base_df, batch)
        for batch in batched(protocols, INDICATORS_PER_TABLE)
    ] or [base_df]


def unpivot_indicators(*tables: DataFrame) -> DataFrame:
    """Unpivot the tables' indicator columns into rows of ``row_id``, ``indicator_name`` and ``is_set``."""
    unpivoted = union_by_name(
        unpivot_measures(table, indicator_columns(table), ["row_id"])
        for table in tables
    )
    return unpivoted.selectExpr(
        "row_id", "measure AS indicator_name", "int(value) AS is_set"
    )


def indicator_columns(flows: DataFrame) -> list[str]:
    return [name for name in flows.columns if name.startswith(INDICATOR_PREFIX)]


def select_graph_columns(flows: DataFrame) -> DataFrame:
    """Select the columns used downstream, skipping any that are absent."""
    return flows.select(
        *(name for name in GRAPH_COLUMNS if name in flows.columns),
        *indicator_columns(flows),
    )
