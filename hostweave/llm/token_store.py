"""Store token ids in raw binary shards, with a minimal perfect hash index for constant-time document lookup.

    shards/00000.bin   little-endian token ids, concatenated without separators in ascending document id order
    index/00000.mph    one hash partition of the document ids: the key count (8 bytes), the displacements (4 bytes
                       each) and one INDEX_ENTRY_DTYPE record per key
    catalog/           Parquet table with the location of every document, for bulk reads
    store.json         the token id width and the number of index files; written last to mark the store as complete

Tasks write each file directly under a unique temporary name and rename it on completion. File contents depend only on
the input, so failed or duplicate task attempts are safe.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hostweave import files, task_files
from hostweave.llm import perfect_hash
from hostweave.llm.batches import (
    Batches,
    Columns,
    binary_to_buffers,
    map_batches,
    lengths_to_offsets,
    iter_chunk_ranges,
    run_offsets,
)
from hostweave.llm.documents import doc_id, order_id
from hostweave.llm.hashing import splitmix64
from hostweave.llm.shuffling import (
    count_bounds_below,
    integers,
    compute_range_bounds,
    get_shuffle_partitions,
    stored,
)
from hostweave.llm.tokenizing import PackedTokens

DOCUMENTS_PER_SHARD = 200_000
KEYS_PER_INDEX_FILE = 1_000_000

# Offsets are measured in tokens: ``offset`` within the shard and ``start`` within the whole store.
INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("start", "<i8"),
        ("offset", "<i8"),
        ("n_tokens", "<i4"),
        ("shard", "<i4"),
    ]
)

_LOCATION_FIELDS = INDEX_ENTRY_DTYPE.names[1:]
_LOCATION_SCHEMA = (
    "doc_id bigint, start bigint, offset bigint, n_tokens bigint, shard int"
)
_FINGERPRINT_SEED = 1 << 40
_SPARK_HASH_SEED = 42
_TOKEN_BATCH_SIZE = 1 << 21


@dataclass(frozen=True)
class TokenStore:
    folder: str
    id_bytes: int
    index_files: int

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenStore":
        return cls(
            files.qualify_path(spark, folder),
            **files.read_json(spark, f"{folder}/store.json"),
        )

    def get(self, key: int) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not found. Uses four small reads and does not need Spark."""
        keys = np.array([key], "<i8")
        partition_id = (
            xxh64_intdigest(keys.tobytes(), _SPARK_HASH_SEED) >> 1
        ) % self.index_files
        with task_files.open_file(self.folder, _index_file(partition_id)) as index:
            if not (num_keys := int.from_bytes(index.read_at(8, 0), "little")):
                return None
            displacement = np.frombuffer(
                index.read_at(
                    4, 8 + 4 * perfect_hash.compute_buckets(keys, num_keys)[0]
                ),
                "<i4",
            )
            slot = perfect_hash.compute_slots(keys, displacement, num_keys)[0]
            entry = np.frombuffer(
                index.read_at(
                    INDEX_ENTRY_DTYPE.itemsize,
                    _entries_offset(num_keys) + slot * INDEX_ENTRY_DTYPE.itemsize,
                ),
                INDEX_ENTRY_DTYPE,
            )[0]
        if entry["fingerprint"] != splitmix64(keys, _FINGERPRINT_SEED)[0]:
            return None
        with task_files.open_file(self.folder, _shard_file(entry["shard"])) as shard:
            payload = shard.read_at(
                int(entry["n_tokens"]) * self.id_bytes, entry["offset"] * self.id_bytes
            )
        return np.frombuffer(payload, f"<u{self.id_bytes}")

    def locate(self, keys: DataFrame) -> DataFrame:
        """Return ``start``, ``offset``, ``n_tokens`` and ``shard`` for each distinct ``doc_id`` found in the index."""
        lookup_keys = _with_index_partition(
            keys.select(doc_id()).dropna().distinct(), self.index_files
        )
        partitioned_keys = lookup_keys.repartitionById(
            self.index_files, "part"
        ).sortWithinPartitions("part")
        return map_batches(
            partitioned_keys,
            partial(_look_up_locations, folder=self.folder),
            _LOCATION_SCHEMA,
        )

    def read(self, locations: DataFrame) -> DataFrame:
        """Add a ``payload`` column, read from the shards, to rows from ``locate`` or the catalog."""
        sorted_locations = locations.repartition("shard").sortWithinPartitions(
            "shard", "offset"
        )
        read_payloads = partial(
            _read_payloads, folder=self.folder, id_bytes=self.id_bytes
        )
        return map_batches(
            sorted_locations, read_payloads, f"{_LOCATION_SCHEMA}, payload binary"
        )

    def read_all(self, spark: SparkSession) -> DataFrame:
        """Read every document through the index, falling back to the catalog for those not reachable by id."""
        catalog = spark.read.schema(_LOCATION_SCHEMA).parquet(f"{self.folder}/catalog")
        indexed_locations = stored(self.locate(catalog))
        return self.read(
            indexed_locations.unionByName(
                catalog.join(indexed_locations, "start", "left_anti")
            )
        )


def write_token_store(tokens: PackedTokens, keys: DataFrame, folder: str) -> TokenStore:
    """Write a new token store to ``folder``, which must not already exist.

    ``keys`` is any DataFrame with the same ``doc_id`` values; it is used to plan the shards without tokenizing twice.
    Every row is stored. Rows with a null id come last and are not indexed; a duplicate id resolves to its first row.
    """
    spark = keys.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(f"A token store is never overwritten: {folder}")
    num_rows = keys.count()
    shuffle_partitions = get_shuffle_partitions(keys)
    num_shards, num_index_files = (
        max(math.ceil(num_rows / rows_per_file), min(shuffle_partitions, num_rows), 1)
        for rows_per_file in (DOCUMENTS_PER_SHARD, KEYS_PER_INDEX_FILE)
    )
    store = TokenStore(
        files.qualify_path(spark, folder), tokens.id_bytes, num_index_files
    )

    # An id that equals several range bounds is a hot key, so its rows are spread across the corresponding shards.
    bounds = compute_range_bounds(keys, order_id(), num_shards)
    key = F.col("order_id")
    first_shard = count_bounds_below(key, bounds)
    last_shard = count_bounds_below(key, bounds, or_equal=True)
    sharded_rows = tokens.rows.select("*", order_id())
    sharded_rows = sharded_rows.withColumn(
        "shard",
        (first_shard + F.pmod("row_hash", last_shard - first_shard + 1)).cast("int"),
    )
    sorted_rows = sharded_rows.repartitionById(
        num_shards, "shard"
    ).sortWithinPartitions("shard", "order_id", "row_hash")
    write_shards = partial(_write_shards, folder=store.folder, id_bytes=store.id_bytes)
    locations = stored(map_batches(sorted_rows, write_shards, _LOCATION_SCHEMA))

    shard_sizes = dict(locations.groupBy("shard").sum("n_tokens").collect())
    shard_starts = integers(
        list(
            accumulate(
                (shard_sizes.get(shard, 0) for shard in range(num_shards)), initial=0
            )
        )
    )
    catalog = locations.withColumn(
        "start", shard_starts[F.col("shard")] + F.col("offset")
    )
    catalog.write.parquet(f"{folder}/catalog")

    first_locations = (
        catalog.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min(F.struct(*_LOCATION_FIELDS)).alias("place"))
    )
    all_partitions = spark.range(num_index_files).selectExpr("int(id) AS part")
    entries = _with_index_partition(
        first_locations.select("doc_id", "place.*"), num_index_files
    ).unionByName(all_partitions, allowMissingColumns=True)

    def write_index(partition: pa.Table) -> pa.Table:
        _write_index(
            partition.drop_null().sort_by("doc_id"),
            store.folder,
            partition["part"][0].as_py(),
        )
        return partition.select(["part"])[:1]

    entries.repartitionById(num_index_files, "part").groupBy("part").applyInArrow(
        write_index, "part int"
    ).count()
    files.write_json(
        spark,
        f"{folder}/store.json",
        {"id_bytes": store.id_bytes, "index_files": num_index_files},
    )
    return store


def _with_index_partition(keys: DataFrame, num_partitions: int) -> DataFrame:
    return keys.withColumn(
        "part",
        (F.shiftrightunsigned(F.xxhash64("doc_id"), 1) % num_partitions).cast("int"),
    )


def _shard_file(shard: int) -> str:
    return f"shards/{shard:05d}.bin"


def _index_file(partition_id: int) -> str:
    return f"index/{partition_id:05d}.mph"


def _entries_offset(num_keys: int) -> int:
    return 8 + 4 * perfect_hash.bucket_count(num_keys)


def _group_batches_by_key(
    batches: Batches, key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group batches already sorted by ``key``, yielding each key value with a lazy iterator over its batch slices."""
    slices = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(run_offsets(batch[key].to_numpy()))
    )
    return groupby(slices, lambda batch: batch[key][0].as_py())


def _write_shards(batches: Batches, folder: str, id_bytes: int) -> Iterator[Columns]:
    for shard, shard_batches in _group_batches_by_key(batches, "shard"):
        with task_files.created(folder, _shard_file(shard)) as stream:
            for batch in shard_batches:
                data, offsets = binary_to_buffers(batch["payload"])
                offsets = (stream.tell() + offsets) // id_bytes
                stream.write(data)
                locations = {
                    "shard": batch["shard"],
                    "offset": offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
                yield {"doc_id": batch["doc_id"], **locations}


def _write_index(locations: pa.Table, folder: str, partition_id: int) -> None:
    keys = locations["doc_id"].to_numpy()
    num_keys = locations.num_rows
    displacements = perfect_hash.find_displacements(keys)
    slots = perfect_hash.compute_slots(
        keys, displacements[perfect_hash.compute_buckets(keys, num_keys)], num_keys
    )
    entries = np.empty(num_keys, INDEX_ENTRY_DTYPE)
    entries["fingerprint"][slots] = splitmix64(keys, _FINGERPRINT_SEED)
    for name in _LOCATION_FIELDS:
        entries[name][slots] = locations[name].to_numpy()
    with task_files.created(folder, _index_file(partition_id)) as stream:
        stream.write(
            num_keys.to_bytes(8, "little") + displacements.tobytes() + entries.tobytes()
        )


def _look_up_locations(batches: Batches, folder: str) -> Iterator[Columns]:
    for partition_id, partition_batches in _group_batches_by_key(batches, "part"):
        with task_files.open_file(folder, _index_file(partition_id)) as index:
            content = index.read()
        num_keys = int.from_bytes(content[:8], "little")
        displacements = np.frombuffer(
            content, "<i4", perfect_hash.bucket_count(num_keys), 8
        )
        entries = np.frombuffer(
            content, INDEX_ENTRY_DTYPE, num_keys, _entries_offset(num_keys)
        )
        for keys in (
            batch["doc_id"].to_numpy() for batch in partition_batches if num_keys
        ):
            candidates = entries[
                perfect_hash.compute_slots(
                    keys,
                    displacements[perfect_hash.compute_buckets(keys, num_keys)],
                    num_keys,
                )
            ]
            is_match = candidates["fingerprint"] == splitmix64(keys, _FINGERPRINT_SEED)
            yield {
                "doc_id": keys[is_match],
                **{name: candidates[name][is_match] for name in _LOCATION_FIELDS},
            }


def _read_payloads(batches: Batches, folder: str, id_bytes: int) -> Iterator[Columns]:
    for shard, shard_batches in _group_batches_by_key(batches, "shard"):
        with task_files.open_file(folder, _shard_file(shard)) as stream:
            for batch in shard_batches:
                counts, offsets = (
                    batch["n_tokens"].to_numpy(),
                    batch["offset"].to_numpy(),
                )
                for start, end in iter_chunk_ranges(
                    lengths_to_offsets(counts), _TOKEN_BATCH_SIZE
                ):
                    payloads = map(
                        stream.read_at,
                        counts[start:end] * id_bytes,
                        offsets[start:end] * id_bytes,
                    )
                    yield {
                        **{
                            name: batch[name][start:end]
                            for name in ("doc_id", *_LOCATION_FIELDS)
                        },
                        "payload": list(payloads),
                    }
