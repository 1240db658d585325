"""Test queries on a nine-flow dataset against hand-computed results."""

import pyarrow.parquet as pq
import pytest

from hostweave.queries import profiling, snapshots
from hostweave.sources.taxonomy import STANDARD_TAXONOMY
from tests.building import SIX_HOST_FLOWS, SMALL_FLOW_SCHEMA, arrow_table
from tests.comparing import collect_sorted_rows

FLOWS = [dict(zip(SMALL_FLOW_SCHEMA.split()[::2], flow)) for flow in SIX_HOST_FLOWS]


def write_test_tables(folder, flows) -> str:
    pq.write_table(arrow_table(flows, "flows"), folder / "flows.parquet")
    pq.write_table(
        arrow_table(STANDARD_TAXONOMY, "attack_taxonomy"),
        folder / "attack_taxonomy.parquet",
    )
    return str(folder)


def test_missing_value_profile(spark, tmp_path):
    missing_durations = {1: None, 2: float("nan"), 9: None}
    flows = [
        flow | {"flow_duration": missing_durations.get(flow["row_id"], 1)}
        for flow in FLOWS
    ]
    profile = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            profiling.missing_value_profile(spark, write_test_tables(tmp_path, flows))
        )
    }
    assert profile["flow_duration"] == (2, 1, 1, 2, 0)
    assert (profile["dst_ip"], profile["idle_min"], profile["label"]) == (
        (1, 0, 0, 0, 1),
        (9, 0, 0, 0, 9),
        (0,) * 5,
    )


def test_window_port_scanners(spark, tmp_path):
    timestamps = ["5/3/2024 9:00", "5/3/2024 9:04", "5/3/2024 9:05"]
    flows = [
        flow | {"row_id": row_id, "time_text": timestamps[row_id // len(FLOWS)]}
        for row_id, flow in enumerate(FLOWS * 3)
    ]
    expected = [
        (0, 1, "A", 2, 1, 4),
        (0, 2, "C", 2, 2, 4),
        (0, 3, "B", 1, 2, 4),
        (0, 4, "E", 1, 2, 4),
    ]
    assert (
        collect_sorted_rows(
            snapshots.window_port_scanners(spark, write_test_tables(tmp_path, flows))
        )
        == expected
    )
