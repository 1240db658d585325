"""Score the hosts in each window of live traffic with a saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hostweave.models.architecture import Model
from hostweave.models.scoring import score_hosts
from hostweave.operators.graph import GraphSettings
from hostweave.plans.graph_building import prepare_model_graph, featured_graph
from hostweave.scratch import broadcast_if_small, reliable_checkpoint
from hostweave.streaming.graph import filter_windows_by_min_flows, windowed_flows
from hostweave.streaming.runtime import StreamSettings, start_foreach_batch
from hostweave.streaming.upserts import HOURLY_PARTITION_EXPR, UpsertTable


def get_score_table(spark: SparkSession, output: str) -> UpsertTable:
    return UpsertTable(
        spark, f"{output}/window_scores", ("window_start", "ip"), HOURLY_PARTITION_EXPR
    )


def start_scoring(
    feed: DataFrame,
    model: Model,
    output: str,
    settings: StreamSettings = StreamSettings(),
    training_graph_settings: GraphSettings = GraphSettings(),
) -> list[StreamingQuery]:
    """Upsert host scores into the score table, building each graph the same way as the model's training graph.

    A single flow can change the score of any host in its window. Flows are therefore upserted by window and record ID,
    which also deduplicates them, and each micro-batch rescores only the affected windows in one job keyed by window.
    """
    flow_table = UpsertTable(
        feed.sparkSession,
        f"{output}/window_flows",
        ("window_start", "record_id"),
        HOURLY_PARTITION_EXPR,
    )
    score_table = get_score_table(feed.sparkSession, output)
    graph_settings = GraphSettings.for_features(
        model.architecture.input_features, training_graph_settings
    )

    def rescore_windows(batch_df: DataFrame) -> None:
        flow_table.upsert(batch_df.dropDuplicates(["record_id"]))
        windows = reliable_checkpoint(batch_df.select("window_start").distinct())
        affected_flows = flow_table.read(near=windows).join(
            broadcast_if_small(windows), "window_start", "left_semi"
        )
        flows = reliable_checkpoint(
            filter_windows_by_min_flows(affected_flows, "1", settings.windows.min_flows)
        )
        scores = score_hosts(
            prepare_model_graph(
                featured_graph(flows, graph_settings, ("window_start",), "record_id")
            ),
            model,
        )
        score_table.upsert(
            scores.select("window_start", "ip", "probability", "prediction")
        )

    return [
        start_foreach_batch(
            windowed_flows(feed, settings),
            rescore_windows,
            output,
            "window_scores",
            settings,
        )
    ]
