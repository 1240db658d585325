import pytest

from hostweave.plans.ingestion import ingest
from hostweave.scratch import reliable_checkpoint
from hostweave.sources.flow_files import (
    FileFilter,
    FlowFiles,
    from_file_rows,
    from_listing,
    with_standard_names,
)
from hostweave.sources.flow_tables import read_flows, write_flows
from hostweave.sources.folders import list_folder_files
from tests import brute_force
from tests.building import frame, make_hub_network, make_sensor_file
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.measuring import stages_run

# Synthetic test files, several of which are deliberately corrupted.
DROP_FOLDER_FILES = {
    "a (1)+%20.csv": b" Source IP ,Fwd Header Length,Fwd Header Length,Flow Bytes/s,VLAN,Label\r\n"
    b'x,1,2,Infinity,7, BENIGN\r\n\r\nNA,NaN,null,12f,,""\r\ny,0x1p3,1e999, 2.5e1 \r\n,,,,,\r\n',
    "b.csv": b'\xef\xbb\xbf\nLABEL,"Destination Port",Src IP\n"Ran\xc3\xa7on, ""staged""",99999999999,a"b\n"cut, off',
    "c.csv": b"Label,Protocol\nRan\xc3\xa7on,6\nWeb Attack \x96 XSS,6.5\n",
    "header.csv": b"Label\n\n",
    "nothing.csv": b"",
    "ragged.csv": b"Label,Protocol\nBENIGN,6\nBENIGN,6,\n",
    "capture.PCAP_export.csv": b"Label\nBENIGN\n",
    "broken.csv.gz": b"not gzip at all",
    "[x]{y}*.csv": b"Label\nBot\n",
    "_a.csv": b"Label\nBot\n",
    ".hidden.csv": b"Label\nBot\n",
    "2024-03-05T09:07.csv": b"Label\nBot\n",
    "Marked Latin.csv": b"\xef\xbb\xbfProtocol,Label\n6,\x96\n",
    "Marked alone.csv": b"\xef\xbb\xbf\r\nLabel\n\x96\n",
    "upper.CSV": b"Label\nBENIGN\n",
    "Zürich.csv": make_sensor_file(make_hub_network()),
}
DROP_FOLDER_ROWS = [
    {"file_name": name, "file_bytes": content}
    for name, content in DROP_FOLDER_FILES.items()
]


def write_drop_folder(folder, file_names=DROP_FOLDER_FILES) -> str:
    (folder / "day=1").mkdir(parents=True, exist_ok=True)
    (folder / "day=1" / "nested.csv").write_bytes(b"Label\nBot\n")
    for name in file_names:
        (folder / name).write_bytes(DROP_FOLDER_FILES[name])
    return str(folder)


@pytest.fixture(params=["rows", "folder"])
def exports(request, spark, tmp_path):
    if request.param == "rows":
        return from_file_rows(frame(spark, DROP_FOLDER_ROWS, "flow_files"))
    return from_listing(
        list_folder_files(spark, write_drop_folder(tmp_path / "drop")), piece_bytes=16
    )


def test_each_file_is_parsed_with_its_own_header_and_encoding(exports, tmp_path):
    manifest = exports.manifest().toArrow()
    assert_same_rows(
        manifest.drop_columns("reason"), brute_force.parse_files(DROP_FOLDER_ROWS)
    )
    reasons = {row["file_name"]: row["reason"] for row in manifest.to_pylist()}
    assert reasons["ragged.csv"] == "a record has 3 fields but the header has 2"
    assert reasons["nothing.csv"] == "there is no header line"

    flows = ingest(exports, f"{tmp_path}/out").toArrow().sort_by("row_id")
    assert_same_rows(
        flows.drop_columns("extra_fields"), brute_force.load_flows(DROP_FOLDER_ROWS)
    )
    assert flows["label"][-4:].to_pylist() == [
        'Rançon, "staged"',
        "cut, off",
        "RanÃ§on",
        "Web Attack \x96 XSS",
    ]
    assert flows["extra_fields"][-8:-6].to_pylist() == [
        [("vlan", "7")],
        [("vlan", None)],
    ]


def test_unreadable_file_does_not_affect_other_files(spark, tmp_path):
    listing = list_folder_files(
        spark, write_drop_folder(tmp_path, ["_a.csv", "c.csv", "upper.CSV"])
    )
    for file_name in ("c.csv", "upper.CSV"):
        (tmp_path / file_name).unlink()
    flow_files = from_listing(listing)
    statuses = collect_sorted_rows(
        flow_files.manifest().selectExpr(
            "file_name", "status", "reason LIKE 'it cannot be read%'"
        )
    )
    assert statuses == [
        ("_a.csv", "loaded", None),
        ("c.csv", "failed", True),
        ("upper.CSV", "excluded", False),
    ]
    assert collect_sorted_rows(flow_files.records().select("file_name", "label")) == [
        ("_a.csv", "Bot")
    ]


def test_sensor_headers_are_mapped_to_standard_column_names(spark):
    headers = [
        " Source IP",
        "Flow Bytes/s ",
        "Fwd Header Length",
        "FWD HEADER LENGTH",
        "Timestamp",
    ]
    df = spark.range(1).selectExpr(*["id"] * 5).toDF(*headers)
    expected_columns = [
        "src_ip",
        "flow_bytes_s",
        "fwd_header_length",
        "fwd_header_length_1",
        "time_text",
    ]
    assert with_standard_names(df).columns == expected_columns


def test_file_name_filter_is_configurable(spark):
    flow_files = from_file_rows(
        frame(spark, DROP_FOLDER_ROWS, "flow_files"),
        FileFilter("c*.cs?", excluded_words=()),
    )
    loaded = flow_files.manifest().filter("status = 'loaded'").select("file_name")
    assert collect_sorted_rows(loaded) == [("c.csv",), ("capture.PCAP_export.csv",)]


@pytest.mark.parametrize(
    "name, error", [("upper.CSV", FileNotFoundError), ("ragged.csv", ValueError)]
)
def test_raises_when_no_records_can_be_loaded(spark, name, error):
    with pytest.raises(error):
        from_file_rows(
            frame(spark, [(name, DROP_FOLDER_FILES[name])], "flow_files")
        ).flows()


def test_csv_round_trip_preserves_strings_and_numeric_precision(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " pad\t",
        '"hi", you',
        '"',
        "a\\",
        "two\nlines",
        "dos\r\nend",
        "\r",
        "#",
        "null",
        "é中",
    ]
    numbers = [
        0.1 + 0.2,
        5e-324,
        -1.7976931348623157e308,
        123456789012345680.0,
        None,
    ] * 3
    rows = [
        (row_id, text, value)
        for row_id, (text, value) in enumerate(zip(texts, numbers))
    ]
    flows = frame(
        spark, [*rows, (99, "x", float("nan"))], "row_id bigint, label string, x double"
    )
    write_flows(flows, f"{tmp_path}/f")
    assert collect_sorted_rows(read_flows(spark, f"{tmp_path}/f")) == [
        *rows,
        (99, "x", None),
    ]


def test_merged_columns_does_not_duplicate_header_per_column(spark):
    rows = [
        ("b.csv", b"Label,VLAN\nBot,1\n"),
        ("c.csv", b"Label,VLAN\nBot,1\nBot,2\n"),
        ("a.csv", b"vlan\n3\n"),
    ]
    flow_files = from_file_rows(frame(spark, rows, "flow_files"))
    checkpointed = FlowFiles(reliable_checkpoint(flow_files.files), flow_files.lines)
    assert collect_sorted_rows(checkpointed.merged_columns()) == [
        ("label", 1, 2, 3, 1),
        ("vlan", 0, 3, 4, 2),
    ]
    header = ",".join(f"A rather long column name {i}" for i in range(100)).encode()
    wide_file = from_file_rows(
        frame(spark, [("a.csv", header + b"\n1\n")], "flow_files")
    )
    copies = wide_file.files.selectExpr(
        "* EXCEPT (file_name)", "explode(sequence(1, 200)) AS number"
    )
    replicated_files = FlowFiles(
        reliable_checkpoint(copies.selectExpr("*", "string(number) AS file_name")),
        wide_file.lines,
    )
    with stages_run(spark) as stages:
        assert [row.files for row in replicated_files.merged_columns().collect()] == [
            200
        ] * 100
    assert max(stage.peakExecutionMemory() for stage in stages) < 80 << 20
