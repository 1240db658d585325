"""Single-machine reference implementations of file loading and graph metrics, based directly on their definitions."""

import csv
import math
import re
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq

from hostweave.schema import FLOW_TYPES


def read_rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def deduplicate_records(feed: list[dict]) -> list[dict]:
    return sorted(
        {row["record_id"]: row for row in feed}.values(),
        key=lambda row: row["record_id"],
    )


def parse_file(name: str, content: bytes) -> dict:
    """Parse a file into its manifest entry, plus its ``header``, column ``names`` and typed ``rows``."""
    entry = {
        "file_name": name,
        "size_bytes": len(content),
        "encoding": None,
        "header_fields": None,
    }
    entry |= {"records": 0, "header": [], "names": [], "rows": []}
    if not name.endswith(".csv") or re.search("html|zip|txt|pcap", name.lower()):
        return entry | {"status": "excluded"}
    try:
        text, encoding = content.decode("utf-8-sig"), "utf-8"
    except UnicodeDecodeError:
        text, encoding = content.decode("latin-1"), "latin-1"
    lines = [next(csv.reader([line])) for line in re.split("\r?\n|\r$", text) if line]
    if not lines or any(len(fields) > len(lines[0]) for fields in lines):
        return entry | {"status": "failed"}
    if len(lines) == 1:
        return entry | {"status": "empty"}
    header = [field.strip() for field in lines[0]]
    names = []
    name_counts = Counter()
    for field in header:
        base_name = re.sub("[^a-z0-9]+", "_", field.lower())
        base_name = re.sub(
            "^timestamp$",
            "time_text",
            re.sub("^source_(ip|port)$", r"src_\1", base_name),
        )
        base_name = re.sub("^destination_(ip|port)$", r"dst_\1", base_name)
        names.append(
            f"{base_name}_{name_counts[base_name]}"
            if name_counts[base_name]
            else base_name
        )
        name_counts[base_name] += 1
    records = [dict(zip(names, fields)) for fields in lines[1:]]
    rows = [
        {
            column: _parse_field(record.get(column), dtype)
            for column, dtype in FLOW_TYPES.items()
        }
        for record in records
    ]
    counts = {"header_fields": len(header), "records": len(rows)}
    return (
        entry
        | counts
        | {
            "status": "loaded",
            "encoding": encoding,
            "header": header,
            "names": names,
            "rows": rows,
        }
    )


def _parse_field(field: str | None, dtype: str):
    if field in (None, "", "NA", "NaN", "null", "Infinity", "-Infinity"):
        return None
    if dtype == "string":
        return field
    try:
        value = int(field) if dtype == "int" else float(field)
    except ValueError:
        return None
    return (
        value
        if math.isfinite(value) and (dtype == "double" or abs(value) < 2**31)
        else None
    )


def parse_files(files: list[dict]) -> list[dict]:
    return [
        parse_file(*file)
        for file in sorted((file["file_name"], file["file_bytes"]) for file in files)
    ]


def load_flows(files: list[dict]) -> list[dict]:
    records = [
        {"file_name": file["file_name"], **row}
        for file in parse_files(files)
        for row in file["rows"]
    ]
    return [{"row_id": row_id, **record} for row_id, record in enumerate(records)]


def clean_label(label: str | None) -> str | None:
    return None if label is None else re.sub("[\ufffd\x96\u2013]", "-", label.strip())


def filter_addressed_flows(flows: list[dict]) -> list[dict]:
    return [
        flow
        for flow in flows
        if flow["src_ip"] is not None and flow["dst_ip"] is not None
    ]


def snapshots(flows: list[dict]) -> dict[int, list[dict]]:
    """Group flows into five-minute windows, sorted by time and ``row_id``. Drop windows with fewer than ten flows."""
    timestamped = [
        (timestamp, flow["row_id"], flow)
        for flow in filter_addressed_flows(flows)
        if (timestamp := _parse_timestamp(flow["time_text"]))
    ]
    timestamped.sort(key=lambda entry: entry[:2])
    windows = defaultdict(list)
    for timestamp, _, flow in timestamped:
        windows[int((timestamp - timestamped[0][0]).total_seconds()) // 300].append(
            flow
        )
    return {
        window: window_flows
        for window, window_flows in windows.items()
        if len(window_flows) >= 10
    }


def _parse_timestamp(text: str | None) -> datetime | None:
    for fmt in ("%Y-%m-%d %H:%M:%S", "%d/%m/%Y %H:%M:%S", "%d/%m/%Y %H:%M"):
        try:
            return datetime.strptime(text or "", fmt)
        except ValueError:
            continue
    return None


class Graph:
    """A host graph built from ordered flows and stored as a dense adjacency matrix."""

    def __init__(self, flows: list[dict], directed: bool = True):
        self.flows = filter_addressed_flows(flows)
        self.ips = list(
            dict.fromkeys(
                flow[endpoint]
                for endpoint in ("src_ip", "dst_ip")
                for flow in self.flows
            )
        )
        self.ids = {ip: node_id for node_id, ip in enumerate(self.ips)}
        self.adjacency = np.zeros((len(self.ips), len(self.ips)))
        for flow in self.flows:
            self.adjacency[self.ids[flow["src_ip"]], self.ids[flow["dst_ip"]]] = 1
        if not directed:
            self.adjacency = np.maximum(self.adjacency, self.adjacency.T)

    def hosts(self, centralities: bool = False) -> list[dict]:
        sent = defaultdict(list)
        received = defaultdict(list)
        for flow in self.flows:
            sent[flow["src_ip"]].append(flow)
            received[flow["dst_ip"]].append(flow)
        metrics = self.centralities() if centralities else {}
        return [
            {"node_id": node_id, "ip": ip, **_traffic_features(sent[ip], received[ip])}
            | {name: values[node_id] for name, values in metrics.items()}
            for node_id, ip in enumerate(self.ips)
        ]

    def shortest_paths(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distance (-1 if unreachable) and number of shortest paths for every ordered pair of hosts."""
        frontier = np.eye(len(self.ips))
        distance = frontier.astype(int) - 1
        path_counts = frontier.copy()
        while frontier.any():
            frontier = (frontier @ self.adjacency) * (distance < 0)
            distance[frontier > 0] = distance.max() + 1
            path_counts += frontier
        return distance, path_counts

    def centralities(self) -> dict[str, np.ndarray]:
        n = len(self.ips)
        distance, path_counts = self.shortest_paths()
        betweenness = np.zeros(n)
        for host in range(n):
            sources = np.flatnonzero(distance[:, host] > 0)
            targets = np.flatnonzero(distance[host] > 0)
            pairs = np.ix_(sources, targets)
            on_shortest_path = (
                distance[sources, host][:, None] + distance[host, targets]
                == distance[pairs]
            )
            betweenness[host] = (
                np.outer(path_counts[sources, host], path_counts[host, targets])
                / path_counts[pairs]
            )[on_shortest_path].sum()
        reached_by = (distance > 0).sum(axis=0)
        total_distance = np.maximum(distance, 0).sum(axis=0)
        edges = self.adjacency * (1 - np.eye(n))
        symmetric = edges + edges.T
        degree = symmetric.sum(axis=0)
        reciprocal_degree = (edges * edges.T).sum(axis=0)
        return {
            "reached_by": reached_by,
            "total_distance": total_distance,
            "betweenness": betweenness / max((n - 1) * (n - 2), 1),
            "closeness": reached_by**2 / np.maximum(total_distance * (n - 1), 1),
            "clustering": ((symmetric @ symmetric) * symmetric).sum(axis=0)
            / np.maximum(2 * (degree * (degree - 1) - 2 * reciprocal_degree), 1),
        }


def _traffic_features(sent: list[dict], received: list[dict]) -> dict:
    def get_finite_values(flows, column):
        return [
            flow[column]
            for flow in flows
            if flow.get(column) is not None and math.isfinite(flow[column])
        ]

    attack_counts = [
        sum(clean_label(flow["label"]) != "BENIGN" for flow in flows)
        for flows in (sent, received)
    ]
    return {
        "out_degree": len(sent),
        "in_degree": len(received),
        "total_degree": len(sent) + len(received),
        "attack_ratio": sum(attack_counts) / (len(sent) + len(received)),
        "attack_as_src": attack_counts[0],
        "attack_as_dst": attack_counts[1],
        "total_fwd_packets": sum(get_finite_values(sent, "total_fwd_packets")),
        "total_bwd_packets": sum(get_finite_values(received, "total_backward_packets")),
        "avg_flow_duration": np.mean(get_finite_values(sent, "flow_duration") or [0]),
        "unique_dst_ports": len(set(get_finite_values(sent, "dst_port"))),
        "unique_src_ports": len(set(get_finite_values(received, "src_port"))),
        "out_in_ratio": len(sent) / (len(received) + 1),
        "y": int(sum(attack_counts) > 0),
    }


def roc_auc(y: np.ndarray, scores: np.ndarray) -> float:
    signs = np.sign(scores[y == 1][:, None] - scores[y == 0])
    return (signs.mean() + 1) / 2 if signs.size else 0.0
