"""Shuffle large numbers of small numeric records by batching them into a few rows.

A Spark row costs several times as much as a pair of numbers, so each task packs all records for one address into
one compressed row, a message, and Spark groups the messages by address. With more addresses than ``fan_out``,
messages would become tiny, so they are first routed to address ranges, where they are merged and split again.
"""

import struct
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from formline.llm.arrays import find_run_offsets
from formline.llm.runtime import chunk_slices, lean_worker, map_batches, stored
from formline.sources.shipping import ship_library

MESSAGE_SCHEMA = "kind string, address bigint, payload binary"

type Records = dict[str, np.ndarray]

_ARROW_SCHEMA = pa.schema(
    {"kind": pa.string(), "address": pa.int64(), "payload": pa.binary()}
)
# Per column: name, original dtype, storage dtype and compressed size.
_COLUMN_HEADER = struct.Struct("<24s3s3sI")
_RELAY_BYTES = 8 << 20
_SUM_BATCH_SIZE = 2000


def pack(records: Records) -> bytes:
    """Serialize float, boolean or non-negative integer columns, compressing each byte plane separately."""
    compressor = zstandard.ZstdCompressor(level=1)
    parts = []
    for name, values in records.items():
        storage_dtype = (
            np.min_scalar_type(values.max(initial=0))
            if values.dtype.kind in "iu"
            else values.dtype
        )
        planes = (
            values.astype(storage_dtype)
            .view(np.uint8)
            .reshape(-1, storage_dtype.itemsize)
            .T
        )
        body = b"".join(compressor.compress(plane.tobytes()) for plane in planes)
        parts += [
            _COLUMN_HEADER.pack(
                name.encode(),
                values.dtype.str.encode(),
                storage_dtype.str.encode(),
                len(body),
            ),
            body,
        ]
    return b"".join(parts)


def unpack(payload: bytes) -> Records:
    decompressor = zstandard.ZstdDecompressor()
    records = {}
    remaining = memoryview(payload)
    while remaining:
        name, original_dtype, storage_dtype, size = _COLUMN_HEADER.unpack_from(
            remaining
        )
        body = remaining[_COLUMN_HEADER.size :][:size]
        remaining = remaining[_COLUMN_HEADER.size + size :]
        planes = np.frombuffer(
            decompressor.decompressobj(read_across_frames=True).decompress(body),
            np.uint8,
        )
        values = (
            planes.reshape(np.dtype(storage_dtype.decode()).itemsize, -1)
            .T.ravel()
            .view(storage_dtype.decode())
        )
        records[name.rstrip(b"\0").decode()] = values.astype(original_dtype.decode())
    return records


def _unpack_all(payloads: Iterable[pa.BinaryScalar]) -> Records:
    parts = [unpack(payload.as_py()) for payload in payloads]
    names = list(parts[0]) if parts else []
    return {name: np.concatenate([part.pop(name) for part in parts]) for name in names}


def build_message(kind: str, address: int, **records: np.ndarray) -> pa.RecordBatch:
    """Build a message for a single address. Its columns may differ in length."""
    return pa.record_batch([[kind], [address], [pack(records)]], _ARROW_SCHEMA)


def _split_by_address(
    kind: str, to: np.ndarray, records: Records, stride: int
) -> Iterator[pa.RecordBatch]:
    """Yield one message per range of ``stride`` addresses, preserving record order."""
    if stride > 1:
        records, to = records | {"to": to}, to // stride
    order = np.argsort(to.astype(np.min_scalar_type(to.max(initial=0))), kind="stable")
    for indices in np.split(order, find_run_offsets(to[order])[1:])[:-1]:
        yield build_message(
            kind,
            int(to[indices[0]]),
            **{name: values[indices] for name, values in records.items()},
        )


def _relay_messages(
    batches: Iterable[pa.RecordBatch], kind: str, stride: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pc.not_equal(batch["kind"], kind))
        payloads = batch["payload"].filter(pc.equal(batch["kind"], kind))
        for chunk in chunk_slices(payloads, _RELAY_BYTES):
            records = _unpack_all(payloads[chunk])
            yield from _split_by_address(kind, records.pop("to"), records, stride)


def filter_by_kind(messages_df: DataFrame, *kinds: str) -> DataFrame:
    return messages_df.filter(col("kind").isin(*kinds))


@dataclass(frozen=True)
class Route:
    """Routes records of one ``kind`` to destinations in ``range(addresses)``."""

    kind: str
    addresses: int
    fan_out: int

    def _strides(self) -> list[int]:
        strides = [1]
        while strides[0] * self.fan_out < self.addresses:
            strides.insert(0, strides[0] * self.fan_out)
        return strides

    def send(self, to: np.ndarray, **records: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Batch records into messages for the first hop towards their addresses. Runs inside a task."""
        return _split_by_address(self.kind, to, records, self._strides()[0])

    def arrived(self, messages_df: DataFrame) -> DataFrame:
        """Relay this route's messages to their final addresses, passing other kinds through unchanged."""
        for stride in self._strides()[1:]:
            rebalanced_df = messages_df.hint(
                "rebalance", "address"
            ).sortWithinPartitions("address")
            messages_df = map_batches(
                rebalanced_df,
                partial(_relay_messages, kind=self.kind, stride=stride),
                MESSAGE_SCHEMA,
            )
        return messages_df


class Inbox:
    """The messages delivered to a single address."""

    def __init__(self, messages: pa.Table):
        self.address: int = messages["address"][0].as_py()
        self._parcels = messages

    def read(self, kind: str) -> Records:
        """Return all records of one kind, or an empty dict if no message matches. Message order is not guaranteed."""
        matching_rows = np.flatnonzero(pc.equal(self._parcels["kind"], kind).to_numpy())
        return _unpack_all(self._parcels["payload"][row] for row in matching_rows)


def process_messages(
    handler: Callable[[Inbox], Iterable[pa.RecordBatch]],
    *message_dfs: DataFrame,
    pass_on: Iterable[str] = (),
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Group messages by address and apply ``handler`` to each inbox. By default the output rows are messages too.

    Messages whose kind is in ``pass_on`` are passed through unchanged.
    """
    ship_library(message_dfs[0].sparkSession)

    def handle_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        messages = pa.Table.from_batches(batches)
        is_passthrough = pc.is_in(messages["kind"], pa.array(pass_on, pa.string()))
        yield from (
            batch
            for batch in messages.filter(is_passthrough).to_batches()
            if len(batch)
        )
        if not pc.all(is_passthrough).as_py():
            with lean_worker():
                yield from handler(Inbox(messages))

    return (
        reduce(DataFrame.union, message_dfs)
        .groupBy("address")
        .applyInArrow(handle_group, schema)
    )


def sum_payloads(messages_df: DataFrame) -> Records:
    """Sum payload columns element-wise. Each column must have the same length in every message."""

    def sum_columns(payloads: Iterable[bytes]) -> Records:
        sums = {}
        for payload in sorted(payloads):
            sums |= {
                name: sums.get(name, 0) + values
                for name, values in unpack(payload).items()
            }
        return sums

    def sum_batches(batches):
        return (
            build_message("sums", 0, **sum_columns(batch["payload"].to_pylist()))
            for batch in batches
        )

    while (
        len(rows := messages_df.orderBy("address").limit(_SUM_BATCH_SIZE + 1).collect())
        > _SUM_BATCH_SIZE
    ):
        messages_df = stored(
            map_batches(
                messages_df.repartition(1 + messages_df.count() // _SUM_BATCH_SIZE),
                sum_batches,
                MESSAGE_SCHEMA,
            )
        )
    return sum_columns(row.payload for row in rows)
