"""Tests for how many objects a Python worker's garbage collector scans between training tasks."""

import gc
from contextlib import ExitStack
from operator import add

from hostweave.models.blocks import Blocks
from hostweave.models.edge_table import EdgeTable
from hostweave.operators.graph import host_graph
from tests.building import frame, make_hub_network


def test_gc_after_a_step_skips_frozen_modules(spark):
    graph = host_graph(frame(spark, make_hub_network()))
    table = Blocks.of(EdgeTable.of(graph, width=1)).packed(
        graph.nodes.select("node_id", "y")
    )
    with ExitStack() as cleanup:
        scan_ratios = table.reduced(
            lambda _: [len(gc.get_objects()) / max(gc.get_freeze_count(), 1)],
            add,
            [],
            cleanup,
        )
    assert scan_ratios and max(scan_ratios) < 0.5
