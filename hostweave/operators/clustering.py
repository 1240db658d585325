"""Triangle counts and clustering coefficients. Self-loops and flow counts are ignored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostweave.operators.graph import HostGraph
from hostweave.operators.hubs import HostLookup
from hostweave.scratch import reliable_checkpoint


def with_clustering(graph: HostGraph) -> DataFrame:
    """Return the nodes with their ``neighbours`` and ``triangles`` counts and ``clustering`` coefficient.

    In a directed graph a triangle counts once for each choice of one edge per side (Fagiolo 2007).
    """
    edges = graph.links().selectExpr(
        "least(src, dst) AS one", "greatest(src, dst) AS other"
    )
    edges = reliable_checkpoint(
        edges.groupBy("one", "other").agg(F.count("*").alias("ways"))
    )
    degrees = reliable_checkpoint(
        edges.selectExpr("explode(array(one, other)) AS node_id", "ways")
        .groupBy("node_id")
        .agg(
            F.count("*").alias("neighbours"),
            F.expr("double(sum(ways)) * sum(ways) - sum(ways * ways) AS edge_pairs"),
        )
    )
    max_triangles_sql = "edge_pairs" if graph.directed else "edge_pairs / 2"
    coefficients = degrees.join(
        _count_triangles(edges, degrees), "node_id", "left"
    ).selectExpr(
        "node_id",
        "neighbours",
        "triangles",
        f"try_divide(triangles, {max_triangles_sql}) AS clustering",
    )
    return graph.nodes.join(coefficients, "node_id", "left").fillna(
        0, ["neighbours", "triangles", "clustering"]
    )


def _count_triangles(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Count triangles per host, orienting edges towards the higher-degree endpoint so each triangle is found once.

    With m edges, no out-degree then exceeds sqrt(2m), which bounds the adjacency lists being intersected. Hubs have
    the shortest lists, which are replicated so that the many edges joining to them do not cause skew.
    """
    degree_lookup = HostLookup(degrees, "neighbours")
    for endpoint, opposite in (("one", "other"), ("other", "one")):
        edges = degree_lookup.join(
            edges,
            {endpoint: "node_id"},
            [f"neighbours AS {endpoint}_degree"],
            spread_by=opposite,
        )
    oriented_edges = reliable_checkpoint(
        edges.selectExpr(
            "if(one_degree <= other_degree, one, other) AS low",
            "if(one_degree <= other_degree, other, one) AS middle",
            "least(one_degree, other_degree) AS neighbours",
            "ways",
        )
    )
    adjacency_lists = oriented_edges.groupBy("low", "neighbours").agg(
        F.expr("collect_list(middle) AS above"),
        F.expr("collect_list(if(ways = 2, middle, NULL)) AS mutual"),
    )
    adjacency_lookup = HostLookup(reliable_checkpoint(adjacency_lists), "neighbours")
    for endpoint, opposite in (("low", "middle"), ("middle", "low")):
        aliased_columns = [f"above AS above_{endpoint}", f"mutual AS mutual_{endpoint}"]
        oriented_edges = adjacency_lookup.join(
            oriented_edges, {endpoint: "low"}, aliased_columns, spread_by=opposite
        )
    triangles = oriented_edges.withColumn(
        "high", F.explode(F.array_intersect("above_low", "above_middle"))
    )
    weight_sql = "ways * if(array_contains(mutual_low, high), 2, 1) * if(array_contains(mutual_middle, high), 2, 1)"
    triangle_nodes = triangles.selectExpr(
        "array(low, middle, high) AS corners", f"{weight_sql} AS weight"
    )
    triangle_nodes = triangle_nodes.selectExpr("explode(corners) AS node_id", "weight")
    return triangle_nodes.groupBy("node_id").agg(F.sum("weight").alias("triangles"))
