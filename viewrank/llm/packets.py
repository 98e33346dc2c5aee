"""Shuffle NumPy arrays between groups in a Spark job.

Using one row per token would shuffle several times the size of the corpus. Instead, a *packet* is
a single row that carries whole compressed arrays from a sender to a destination address.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrank.llm.frames import shuffle_cleanup
from viewrank.sources.parquet import write_files
from viewrank.sources.scratch import scratch_folder

PACKET_SCHEMA = (
    "address long, sender long, sums map<string, double>, data binary, kind string"
)

# Packets for one address, keyed by kind and sorted by sender. Arrays are exposed as attributes.
Inbox = dict[str, list[SimpleNamespace]]


def make_packet(
    kind: str, address: int, sender: int, sums: dict | None = None, **arrays
) -> dict:
    """Build a packet row. :func:`aggregate_sums` totals the ``sums`` values across packets."""
    sums = [(name, float(value)) for name, value in (sums or {}).items()]
    return {
        "address": address,
        "sender": sender,
        "sums": sums,
        "data": _pack(arrays),
        "kind": kind,
    }


def to_record_batch(packets: Iterable[dict]) -> pa.RecordBatch:
    """Convert packets to an Arrow record batch that a task can return to Spark."""
    types = (
        pa.int64(),
        pa.int64(),
        pa.map_(pa.string(), pa.float64()),
        pa.binary(),
        pa.string(),
    )
    schema = pa.schema(zip(("address", "sender", "sums", "data", "kind"), types))
    return pa.RecordBatch.from_pylist(list(packets), schema)


def map_by_address(
    packet_dfs: list[DataFrame],
    handler: Callable[[int, Inbox], pa.Table],
    schema: str,
    num_partitions: int,
) -> DataFrame:
    """Shuffle packets by address and apply ``handler`` to each inbox to produce output rows.

    Non-negative addresses are partitioned round-robin, since hash collisions would cause skew.
    """

    def process_group(group: pa.Table) -> pa.Table:
        inbox = defaultdict(list)
        for i in np.argsort(group["sender"].to_numpy(), kind="stable").tolist():
            kind, sender, data = (
                group[name][i].as_py() for name in ("kind", "sender", "data")
            )
            inbox[kind].append(SimpleNamespace(sender=sender, **dict(_unpack(data))))
        return handler(group["address"][0].as_py(), inbox)

    address = F.col("address")
    partition_id = F.pmod(
        F.when(address >= 0, address).otherwise(F.hash(address)), F.lit(num_partitions)
    )
    packets = reduce(DataFrame.unionByName, packet_dfs).withColumn(
        "task", partition_id.cast("int")
    )
    grouped = packets.repartitionById(num_partitions, "task").groupBy("task", "address")
    return grouped.applyInArrow(process_group, schema)


def exchange(
    packet_dfs: list[DataFrame],
    handler: Callable[[int, Inbox], Iterable[dict]],
    num_partitions: int,
) -> DataFrame:
    """Shuffle packets by address and apply ``handler`` to each inbox to produce new packets."""
    return map_by_address(
        packet_dfs,
        lambda *args: pa.table(to_record_batch(handler(*args))),
        PACKET_SCHEMA,
        num_partitions,
    )


def materialize_packets(packets: DataFrame) -> DataFrame:
    """Write packets to shared scratch storage, split by kind so each can be read separately."""
    spark = packets.sparkSession
    location = scratch_folder(spark, "packets")
    with shuffle_cleanup(spark):
        write_files(packets, location, split_by="kind")
    return spark.read.schema(PACKET_SCHEMA).parquet(location)


def filter_by_kind(packets: DataFrame, kind: str) -> DataFrame:
    """Return the packets of the given kind."""
    return packets.filter(F.col("kind") == kind)


def aggregate_sums(packets: DataFrame) -> dict[str, float]:
    """Total the packets' ``sums`` by key. Missing keys default to 0."""
    return defaultdict(
        float, packets.select(F.explode("sums")).groupBy("key").sum().collect()
    )


def _pack(arrays: dict[str, np.ndarray]) -> bytes:
    """Serialize arrays, downcasting non-negative integers and compressing each byte plane separately."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    header, blocks = [], []
    for name, values in arrays.items():
        downcast = values = np.asarray(values)
        if values.dtype.kind == "i" and values.size and values.min() >= 0:
            downcast = values.astype(np.min_scalar_type(values.max()))
        header.append((name, values.dtype.str, downcast.dtype.str, values.shape))
        for plane in downcast.ravel().view(np.uint8).reshape(-1, downcast.itemsize).T:
            blocks.append(compressor.compress(plane.tobytes()))
            blocks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([json.dumps(header).encode(), b"\n", *blocks, compressor.flush()])


def _unpack(data: bytes) -> Iterator[tuple[str, np.ndarray]]:
    header, _, compressed = data.partition(b"\n")
    decompressor = zstandard.ZstdDecompressor().decompressobj()
    raw = np.frombuffer(decompressor.decompress(compressed), np.uint8)
    for name, dtype, stored_dtype, shape in json.loads(header):
        itemsize = np.dtype(stored_dtype).itemsize
        count = int(np.prod(shape))
        planes = raw[: itemsize * count].reshape(itemsize, count)
        raw = raw[itemsize * count :]
        yield name, planes.T.ravel().view(stored_dtype).astype(dtype).reshape(shape)
