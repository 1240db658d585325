"""The host graph: a table of nodes and a table of edges."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostweave.operators.edges import (
    EDGE_KEYS,
    edge_totals,
    frequent_edges,
    prepare_graph_flows,
    last_flow_edges,
    undirected_edges,
)
from hostweave.operators.hosts import host_traffic_with_ids
from hostweave.operators.hubs import HostLookup
from hostweave.schema import CENTRALITY_FEATURES, EDGE_FEATURES
from hostweave.scratch import reliable_checkpoint, prepare_lookup_table


@dataclass(frozen=True)
class GraphSettings:
    """Settings for building edges from flows and computing structural host features.

    ``min_flows`` applies to aggregated edges only. ``path_samples`` estimates betweenness and closeness from
    about that many sources per host, for graphs too large for all-pairs shortest paths.
    """

    directed: bool = True
    aggregate_edges: bool = True
    min_flows: int = 1
    self_loops: bool = False
    edge_features: bool = True
    centralities: bool = True
    path_samples: int | None = None

    @classmethod
    def for_features(
        cls, features: Sequence[str], base: "GraphSettings | None" = None
    ) -> "GraphSettings":
        """Return the cheapest settings that produce these host features, taking all other options from ``base``."""
        needs_centralities = any(name in CENTRALITY_FEATURES for name in features)
        return replace(
            base or cls(), edge_features=False, centralities=needs_centralities
        )


@dataclass(frozen=True)
class HostGraph:
    """A single graph, or a series with one graph per value of ``keys``.

    ``nodes`` has ``node_id``, ``ip`` and host features. ``edges`` has ``src_id``, ``dst_id`` and edge features,
    with one row per pair; an undirected edge is stored in one direction only. Operators expect ``node_id`` to
    be unique across the whole table, so that a series can be processed as one graph of disconnected subgraphs.
    ``settings`` records the settings that ``host_graph`` used to build it.
    """

    nodes: DataFrame
    edges: DataFrame
    directed: bool = True
    keys: tuple[str, ...] = ()
    settings: GraphSettings = GraphSettings()

    def with_nodes(self, nodes: DataFrame) -> "HostGraph":
        return replace(self, nodes=nodes)

    def links(self) -> DataFrame:
        """Return the edges as ``src`` and ``dst``, excluding self-loops."""
        return self.edges.filter("src_id != dst_id").selectExpr(
            *self.keys, "src_id AS src", "dst_id AS dst"
        )

    def arcs(self) -> DataFrame:
        """Return arcs from ``src`` to ``dst``, including self-loops and both directions of undirected edges."""
        forward = self.edges.selectExpr(*self.keys, "src_id AS src", "dst_id AS dst")
        if self.directed:
            return forward
        return forward.union(self.links().select(*self.keys, "dst", "src"))


def host_graph(
    flows: DataFrame,
    settings: GraphSettings = GraphSettings(),
    keys: Sequence[str] = (),
    order_col: str = "row_id",
) -> HostGraph:
    """Build a graph from a flow table, with dense ids, traffic features and class labels.

    Host features cover all flows, including those of pruned edges. Hosts left without edges are retained.
    """
    nodes = host_traffic_with_ids(flows, keys, order_col).fillna(
        0.0, ["avg_flow_duration"]
    )
    if settings.aggregate_edges:
        edges = frequent_edges(edge_totals(flows, keys), settings.min_flows)
        precedence = None
    else:
        edges = last_flow_edges(flows, keys, order_col)
        precedence = F.col("last_seen")
    if not settings.directed:
        edges = undirected_edges(edges, keys, precedence)
    features = EDGE_FEATURES if settings.edge_features else ("weight", "is_attack")
    edges = with_node_ids(edges, nodes, keys, "total_degree").select(
        *keys, "src_id", "dst_id", *features
    )
    return HostGraph(
        nodes, reliable_checkpoint(edges), settings.directed, tuple(keys), settings
    )


def address_graph(
    flows: DataFrame,
    directed: bool = True,
    min_flows: int = 1,
    keys: Sequence[str] = (),
) -> HostGraph:
    """Build a lightweight graph for structural analysis in one scan, using IP addresses as node ids.

    The only node feature is ``attack_ratio``, and the only edge features are ``weight`` and ``is_attack``.
    """
    totals = reliable_checkpoint(
        edge_totals(
            prepare_graph_flows(flows).select(*keys, *EDGE_KEYS, "is_attack"), keys
        )
    )
    prefix = [F.col(key).cast("string") for key in keys]
    nodes = (
        totals.withColumn("ip", F.explode(F.array("src_ip", "dst_ip")))
        .groupBy(*keys, "ip")
        .agg(F.expr("sum(attack_flows) / sum(num_flows) AS attack_ratio"))
        .withColumn("node_id", F.concat_ws("|", *prefix, "ip") if keys else F.col("ip"))
    )
    edges = frequent_edges(totals, min_flows)
    if not directed:
        edges = reliable_checkpoint(undirected_edges(edges, keys))
    id_columns = [
        F.concat_ws("|", *prefix, f"{endpoint}_ip").alias(f"{endpoint}_id")
        for endpoint in ("src", "dst")
    ]
    return HostGraph(
        nodes,
        edges.select(*keys, *id_columns, "weight", "is_attack"),
        directed,
        tuple(keys),
    )


def with_node_ids(
    edges: DataFrame,
    nodes: DataFrame,
    keys: Sequence[str] = (),
    degree_col: str | None = None,
) -> DataFrame:
    """Add ``src_id`` and ``dst_id`` by looking up the addresses of each edge.

    Hubs are detected from ``degree_col``, in which case ``nodes`` should already be materialized. If it is
    omitted, degrees are first counted from the edges.
    """
    if degree_col is None:
        edges = reliable_checkpoint(edges)
        degrees = (
            edges.selectExpr(*keys, "explode(array(src_ip, dst_ip)) AS ip")
            .groupBy(*keys, "ip")
            .count()
        )
        nodes = reliable_checkpoint(
            nodes.select(*keys, "ip", "node_id").join(degrees, [*keys, "ip"])
        )
        degree_col = "count"
    lookup = HostLookup(nodes.select(*keys, "ip", "node_id", degree_col), degree_col)
    for endpoint, opposite in (("src", "dst"), ("dst", "src")):
        join_keys = {key: key for key in keys} | {f"{endpoint}_ip": "ip"}
        edges = lookup.join(
            edges, join_keys, [f"node_id AS {endpoint}_id"], spread_by=f"{opposite}_ip"
        )
    return edges


def with_self_loops(graph: HostGraph) -> DataFrame:
    """Return the edges plus a self-loop per host, flagged ``added`` with all features 1, even if one already exists."""
    unit_features = [
        f"{dtype}(1) AS {name}"
        for name, dtype in graph.edges.dtypes
        if name in EDGE_FEATURES
    ]
    loops = graph.nodes.selectExpr(
        *graph.keys,
        "node_id AS src_id",
        "node_id AS dst_id",
        *unit_features,
        "true AS added",
    )
    return graph.edges.withColumn("added", F.lit(False)).unionByName(loops)


def restart_node_ids(graphs: HostGraph) -> HostGraph:
    """Reindex node ids from 0 within each graph of a series, so that each graph can be used independently."""
    keys = list(graphs.keys)
    offsets = prepare_lookup_table(
        graphs.nodes.groupBy(*keys).agg(F.min("node_id").alias("start"))
    )

    def shift_ids(df: DataFrame, *id_columns: str) -> DataFrame:
        local_ids = {name: F.col(name) - F.col("start") for name in id_columns}
        return df.join(offsets, keys).withColumns(local_ids).drop("start")

    return replace(
        graphs,
        nodes=shift_ids(graphs.nodes, "node_id"),
        edges=shift_ids(graphs.edges, "src_id", "dst_id"),
    )
