"""Incrementally merge new flows into a stored host graph without reprocessing earlier flows.

The store keeps per-edge sums and counts instead of means, plus a ledger of processed record IDs. A merge writes only
new hosts, changed edges and new ledger entries, and publishes all three tables together to keep them consistent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostweave.operators.edges import (
    EDGE_KEYS,
    merge_totals_aggs,
    edge_features,
    edge_totals,
    prepare_graph_flows,
)
from hostweave.operators.graph import with_node_ids
from hostweave.operators.hosts import host_vertices
from hostweave.schema import EDGE_FEATURES
from hostweave.scratch import broadcast_if_small, reliable_checkpoint
from hostweave.sources.keyed_tables import KeyedTable, TableStore
from hostweave.sources.versions import is_published

_EDGE_ID_COLUMNS = ["src_id", "dst_id"]
_EMPTY_TABLES = {
    "hosts": KeyedTable(["node_id"], "node_id div 1000000"),
    "edges": KeyedTable(_EDGE_ID_COLUMNS, "src_id div 1000000"),
    "ledger": KeyedTable(["record_id"]),
}


def initialize_graph_store(flows: DataFrame, folder: str) -> None:
    """Initialize a graph store with the hosts and edges of a flow table."""
    if is_published(flows.sparkSession, folder):
        raise FileExistsError(f"There is a graph in {folder} already")
    hosts = host_vertices(flows)
    empty_ledger = flows.sparkSession.range(0).toDF("record_id")
    changes = {
        "hosts": hosts,
        "edges": _edge_totals_for_merge(flows, hosts, merge=0),
        "ledger": empty_ledger,
    }
    _publish(TableStore(flows.sparkSession, folder), _EMPTY_TABLES, changes)


def merge_feed(feed: DataFrame, folder: str) -> None:
    """Deduplicate the feed and merge unprocessed records into the store. Existing hosts keep their IDs."""
    store = TableStore(feed.sparkSession, folder)
    tables = store.tables()
    deduplicated = prepare_graph_flows(feed).dropDuplicates(["record_id"])
    new_flows = reliable_checkpoint(
        deduplicated.join(store.read(tables["ledger"]), "record_id", "left_anti")
    )
    if new_flows.isEmpty():
        return

    existing_hosts = store.read(tables["hosts"])
    new_hosts = host_vertices(new_flows, "record_id", existing_hosts)
    deltas = reliable_checkpoint(
        _edge_totals_for_merge(
            new_flows, existing_hosts.unionByName(new_hosts), tables["edges"].changes
        )
    )
    matched = store.read(tables["edges"]).join(
        broadcast_if_small(deltas.select(*_EDGE_ID_COLUMNS)),
        _EDGE_ID_COLUMNS,
        "left_semi",
    )
    merge_id_aggs = F.min("first_merge").alias("first_merge"), F.max(
        "last_merge"
    ).alias("last_merge")
    edges = (
        matched.unionByName(deltas)
        .groupBy(*EDGE_KEYS, *_EDGE_ID_COLUMNS)
        .agg(*merge_totals_aggs(), *merge_id_aggs)
    )
    _publish(
        store,
        tables,
        {"hosts": new_hosts, "edges": edges, "ledger": new_flows.select("record_id")},
    )


def read_merged_hosts(spark: SparkSession, folder: str) -> DataFrame:
    store = TableStore(spark, folder)
    return store.read(store.tables()["hosts"])


def read_merged_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Read the edges with their features and their ``merge_action`` from the latest merge that added records."""
    store = TableStore(spark, folder)
    table = store.tables()["edges"]
    latest_merge = max(table.changes - 1, 1)
    action = f"CASE {latest_merge} WHEN first_merge THEN 'inserted' WHEN last_merge THEN 'updated' ELSE 'unchanged' END"
    return edge_features(store.read(table)).selectExpr(
        *EDGE_KEYS, *_EDGE_ID_COLUMNS, *EDGE_FEATURES, f"{action} AS merge_action"
    )


def _edge_totals_for_merge(flows: DataFrame, hosts: DataFrame, merge: int) -> DataFrame:
    return with_node_ids(edge_totals(flows), hosts).selectExpr(
        "*", f"{merge} AS first_merge", f"{merge} AS last_merge"
    )


def _publish(
    store: TableStore, tables: dict[str, KeyedTable], changes: dict[str, DataFrame]
) -> None:
    store.publish(
        {name: store.upserted(table, changes[name]) for name, table in tables.items()}
    )
