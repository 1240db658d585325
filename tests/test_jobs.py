"""End-to-end job tests: published output, and behaviour on interruption and rerun."""

import shutil
from dataclasses import replace

import pytest

from hostweave import files
from hostweave.operators import features
from hostweave.plans import preprocessing
from hostweave.plans.graph_merging import (
    initialize_graph_store,
    merge_feed,
    read_merged_edges,
    read_merged_hosts,
)
from hostweave.sources.flow_files import open_drop_folder
from hostweave.sources.flow_tables import read_flows
from hostweave.sources.taxonomy import standard_taxonomy
from hostweave.sources.versions import RollingVersions, current_version, new_version
from tests.building import SIX_HOST_FLOWS, frame
from tests.comparing import read_published_json, collect_sorted_rows


def test_interrupted_write_keeps_previous_version_current(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        current_version(spark, str(tmp_path))
    with new_version(spark, str(tmp_path)) as folder:
        files.write_json(spark, f"{folder}/value.json", "first")
    with pytest.raises(KeyboardInterrupt), new_version(spark, str(tmp_path)) as folder:
        files.write_json(spark, f"{folder}/value.json", "stopped")
        raise KeyboardInterrupt
    assert read_published_json(spark, tmp_path, "value.json") == "first"
    with new_version(spark, str(tmp_path)) as folder:
        files.write_json(spark, f"{folder}/value.json", "rerun")
    assert read_published_json(spark, tmp_path, "value.json") == "rerun"


def test_run_deletes_only_its_own_superseded_versions(spark, tmp_path):
    with new_version(spark, str(tmp_path)):
        pass
    versions = RollingVersions(spark, str(tmp_path))
    for _ in range(4):
        with versions.new_version(supersedes_earlier=True):
            pass
    assert sorted(folder.name for folder in tmp_path.iterdir()) == [
        "v00000001",
        "v00000004",
        "v00000005",
    ]


def test_merge_preserves_ids_and_deduplicates_records(spark, tmp_path):
    def make_feed_df(*records):
        rows = [
            dict(zip(("record_id", "src_ip", "dst_ip"), record), flow_duration=50)
            for record in records
        ]
        return frame(spark, rows, "flow_feed")

    store = str(tmp_path)
    initialize_graph_store(frame(spark, SIX_HOST_FLOWS), store)
    initial_files = set(read_merged_edges(spark, store).inputFiles())
    first_batch = make_feed_df(
        (1, "A", "Y"), (2, "A", "B"), (2, "A", "B"), (3, "Z", "A"), (4, None, "X")
    )
    merge_feed(first_batch, store)
    merged = collect_sorted_rows(read_merged_edges(spark, store))
    assert merged[0] == ("A", "B", 0, 1, 3, 10, 30, 0, 1, "updated")
    assert (
        spark.read.parquet(
            *set(read_merged_edges(spark, store).inputFiles()) - initial_files
        ).count()
        == 3
    )
    shutil.rmtree(tmp_path / "v00000001")
    merge_feed(first_batch, store)
    assert collect_sorted_rows(read_merged_edges(spark, store)) == merged
    merge_feed(make_feed_df((2, "A", "B"), (5, "X", "Y")), store)
    assert collect_sorted_rows(read_merged_edges(spark, store))[0] == (
        *merged[0][:-1],
        "unchanged",
    )
    assert collect_sorted_rows(read_merged_hosts(spark, store)) == list(
        enumerate("ABCEDFZYX")
    )


def test_protocol_indicators_overflow_into_additional_tables(
    spark, tmp_path, monkeypatch
):
    for module in (features, preprocessing):
        monkeypatch.setattr(module, "INDICATORS_PER_TABLE", 2)
    header = "Source IP,Destination IP,Protocol,Flow Duration,Label"
    protocols = [6, 300, -1, 17, 6, None, 70_000]
    records = (
        f"a,b,{'' if code is None else code},{10 * index},BENIGN"
        for index, code in enumerate(protocols)
    )
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop/one.csv").write_text("\n".join([header, *records]))
    exports = open_drop_folder(spark, f"{tmp_path}/drop")
    output = f"{tmp_path}/processed"
    settings = preprocessing.PreprocessSettings(
        imputation="column", handle_outliers=False, scale=False
    )
    flows = preprocessing.preprocess(
        exports, standard_taxonomy(spark), output, settings
    )
    overflow_tables = [
        read_flows(spark, f"{current_version(spark, output)}/further_indicators/{n}")
        for n in (1, 2)
    ]
    for table, codes in zip([flows, *overflow_tables], [(-1, 6), (17, 300), (70_000,)]):
        assert (columns := features.indicator_columns(table)) == [
            f"proto_{code}" for code in codes
        ]
        expected = [
            (row_id, *(int(protocol == code) for code in codes))
            for row_id, protocol in enumerate(protocols)
        ]
        assert collect_sorted_rows(table.select("row_id", *columns)) == expected
