"""Compare streaming output with batch results under out-of-order input, multiple micro-batches and crash recovery."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hostweave.queries import streams, streams_sql
from hostweave.queries.scoring import read_saved_model
from hostweave.scratch import get_checkpoint_dir
from hostweave.sources.tables import TABLE_SCHEMAS, read_table, stream_parquet
from hostweave.streaming import cleaning, graph, ingestion, monitor, scoring
from hostweave.streaming.runtime import await_all
from hostweave.streaming.upserts import UpsertTable
from tests import brute_force
from tests.building import arrow_table, frame, make_feed
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tests.test_flow_files import DROP_FOLDER_FILES, DROP_FOLDER_ROWS, write_drop_folder

FEED_RECORDS = make_feed()


@pytest.fixture(scope="module")
def feed_tables(spark, tmp_path_factory, tiny_tables):
    folder = tmp_path_factory.mktemp("tables")
    pq.write_table(arrow_table(FEED_RECORDS, "flow_feed"), folder / "flow_feed.parquet")
    for name in ("flows", "attack_taxonomy", "saved_models", "model_tensors"):
        pq.write_table(
            pq.read_table(f"{tiny_tables}/{name}.parquet"), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture
def deliver(spark, tmp_path):
    """Run a job on the first half of the feed, simulate a crash just before the commit, and restart it on the rest."""

    def run(start_job) -> str:
        (tmp_path / "feed").mkdir()
        feed = stream_parquet(spark, f"{tmp_path}/feed", TABLE_SCHEMAS["flow_feed"])
        pq.write_table(
            arrow_table(FEED_RECORDS[:45], "flow_feed"),
            tmp_path / "feed" / "first.parquet",
        )
        await_all(start_job(feed, f"{tmp_path}/out"))
        commits = list(tmp_path.glob("out/progress/*/commits/*0*"))
        assert commits
        for commit in commits:
            commit.unlink()
        pq.write_table(
            arrow_table(FEED_RECORDS[45:], "flow_feed"),
            tmp_path / "feed" / "second.parquet",
        )
        await_all(start_job(feed, f"{tmp_path}/out"))
        return f"{tmp_path}/out"

    return run


def assert_matches_sql(df, tables, statement):
    expected = run_sql(tables, statement)
    assert_same_rows(df.select(*expected.column_names), expected)


def test_edges(spark, deliver, feed_tables):
    output = deliver(graph.start_edges)
    assert_matches_sql(
        graph.get_edge_table(spark, output).read(),
        feed_tables,
        streams_sql.STREAM_EDGE_UPSERT,
    )


def test_hosts(spark, deliver, feed_tables):
    hosts = graph.get_host_table(spark, deliver(graph.start_hosts)).read()
    assert_matches_sql(hosts, feed_tables, streams_sql.STREAM_HOST_FEATURES)


def test_window_edges(spark, deliver, feed_tables):
    edges = graph.snapshot_edges(spark, deliver(graph.start_window_edges))
    assert_matches_sql(edges, feed_tables, streams_sql.STREAM_WINDOW_EDGES)


def test_monitor(spark, deliver, feed_tables):
    taxonomy = read_table(spark, feed_tables, "attack_taxonomy")
    output = deliver(lambda feed, output: monitor.start_monitor(feed, taxonomy, output))
    counts = monitor.get_count_table(spark, output).read()
    assert_matches_sql(counts, feed_tables, streams_sql.STREAM_ATTACK_MONITOR)
    late_count = sum(row.late_flows for row in counts.collect())
    assert collect_sorted_rows(
        monitor.read_quarantined_records(spark, output).groupBy("reason").count()
    ) == [("late", late_count), ("no start", 1)]


def test_cleaning(spark, deliver, feed_tables, tmp_path):
    cleaning.Cleaner.fit(read_table(spark, feed_tables, "flows")).save(
        spark, f"{tmp_path}/fitted"
    )
    output = deliver(
        lambda feed, output: cleaning.start_cleaning(feed, f"{tmp_path}/fitted", output)
    )
    assert_matches_sql(
        cleaning.cleaned_flows(spark, output),
        feed_tables,
        streams_sql.STREAM_CLEAN_FLOWS,
    )


def test_late_flows_trigger_window_rescoring(spark, deliver, feed_tables):
    model = read_saved_model(spark, feed_tables, "gcn")
    initial_files = set(Path(get_checkpoint_dir(spark)).glob("blocks-*"))
    output = deliver(lambda feed, output: scoring.start_scoring(feed, model, output))
    assert set(Path(get_checkpoint_dir(spark)).glob("blocks-*")) == initial_files
    single_batch_scores = streams.stream_window_scores(spark, feed_tables)
    assert single_batch_scores.select("window_start").distinct().count() == 3
    assert_same_rows(scoring.get_score_table(spark, output).read(), single_batch_scores)


def test_folder_watcher_loads_each_file_once_and_matches_batch_ingestion(
    spark, tmp_path
):
    watcher = ingestion.FolderWatcher(spark, f"{tmp_path}/drop", f"{tmp_path}/out")
    for new_files in (list(DROP_FOLDER_FILES)[::2], list(DROP_FOLDER_FILES)[1::2], []):
        write_drop_folder(tmp_path / "drop", new_files)
        await_all(watcher.start())
        for commit in tmp_path.glob("out/progress/*/commits/*1*"):
            commit.unlink()
        for old_version in sorted(tmp_path.glob("out/v0*"))[:-1]:
            shutil.rmtree(old_version)
    assert_same_rows(
        watcher.manifest().drop("reason"), brute_force.parse_files(DROP_FOLDER_ROWS)
    )
    flows = watcher.flows().drop("record_number", "extra_fields", "is_attack")
    assert_same_rows(flows, brute_force.load_flows(DROP_FOLDER_ROWS))


def test_upsert_keeps_latest_row_without_rewriting_unaffected_partitions(
    spark, tmp_path
):
    table = UpsertTable(spark, str(tmp_path), ["key"], part="key div 10", fan_in=2)
    initial_df = frame(spark, [(-15, "old")], "key int, value string")
    table.upsert(initial_df)
    initial_files = table.read().inputFiles()
    for rows in (
        [(1, "a"), (2, "b")],
        [(2, None)],
        [],
        [(3, "c")],
        [(1, "d")],
        [(3, "e")],
    ):
        table.upsert(frame(spark, rows, "key int, value string"))
    assert collect_sorted_rows(table.read()) == [
        (-15, "old"),
        (1, "d"),
        (2, None),
        (3, "e"),
    ]
    assert table.read(near=initial_df).inputFiles() == initial_files
    assert len(list(tmp_path.glob("data/*/_part=0"))) == 2
