"""Shuffle large numbers of small records as compressed blocks.

A Spark row costs about 30 bytes in a shuffle, while a token's record holds about four bytes of
information. Records are therefore packed into one row per destination. Within a task they are a
matrix of 64-bit integers, with one row per field and one column per record.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from reelwise.kernels.arrays import Batches
from reelwise.llm.words import extend_hashes, release_memory

BLOCK_SCHEMA = "shard long, records long, block binary"
REPLICA_BLOCK_SCHEMA = "replica long, records long, block binary, shard long"
# Approximate number of records a task unpacks at a time when it does not need a whole shard.
CHUNK_RECORDS = 500_000
NARROW_BYTES = 5

BatchTransform = Callable[[Batches], Batches]


def pack_records(records: np.ndarray) -> bytes:
    """Compress each byte plane of each field separately, so that small values take little space.

    Values are zigzag-encoded. Wide values, such as hashes, would only add noise to the planes, so
    they are replaced by a zero placeholder and appended at full width at the end.
    """
    narrow = np.ascontiguousarray(records << 1, "<i8")
    narrow ^= -(records < 0).view(np.int8)
    is_wide = narrow.view("<u8") >= 256**NARROW_BYTES - 1
    narrow += 1
    narrow *= ~is_wide
    fields = narrow.view(np.uint8).reshape(*records.shape, 8)
    parts = [
        *(plane for field in fields for plane in field.T[:NARROW_BYTES]),
        records[is_wide],
    ]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        sum(part.nbytes for part in parts)
    )
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    compressed = [
        compressor.compress(part.tobytes()) + compressor.flush(flush_mode)
        for part in parts
    ]
    return b"".join([bytes([len(records)]), *compressed, compressor.flush()])


def unpack_blocks(blocks: pa.Table | pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield the record matrix of each `BLOCK_SCHEMA` row."""
    for num_records, block in zip(blocks["records"].to_pylist(), blocks["block"]):
        yield _unpack_block(block.as_py(), num_records)


def _unpack_block(block: bytes, num_records: int) -> np.ndarray:
    """Decode the output of `pack_records`, in place because one block may hold a whole shard."""
    num_fields = block[0]
    decompressed = np.frombuffer(zstandard.decompress(block[1:]), np.uint8)
    planes, wide = np.split(decompressed, [num_fields * NARROW_BYTES * num_records])
    narrow = np.zeros((num_fields, num_records, 8), np.uint8)
    for byte_index in range(NARROW_BYTES):
        narrow[..., byte_index] = planes.reshape(num_fields, NARROW_BYTES, num_records)[
            :, byte_index
        ]
    records = narrow.view("<i8")[..., 0]
    records -= 1
    is_wide = records < 0
    signs = -(narrow[..., 0] & 1).view(np.int8)
    records >>= 1
    records ^= signs
    records[is_wide] = wide.view(np.int64)
    return records


def iter_record_chunks(
    batches: Iterable[pa.Table | pa.RecordBatch],
) -> Iterator[np.ndarray]:
    """Unpack a stream of blocks and yield their records in chunks of about `CHUNK_RECORDS`."""
    buffer, num_buffered = [], 0
    for records in (records for batch in batches for records in unpack_blocks(batch)):
        buffer.append(records)
        num_buffered += records.shape[1]
        if num_buffered >= CHUNK_RECORDS:
            buffer, num_buffered = [np.hstack(buffer)], 0
            yield buffer.pop()
    if buffer:
        yield np.hstack(buffer)


def hash_records(fields: np.ndarray) -> np.ndarray:
    """Return one 64-bit hash per record, computed over all its fields."""
    initial_hashes = np.zeros(fields.shape[1], np.uint64)
    return reduce(extend_hashes, fields.view(np.uint64), initial_hashes).view(np.int64)


def sum_by_key(
    fields: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct records, their summed `values`, and each input record's group index."""
    keys = hash_records(fields)
    order = np.argsort(keys)
    is_first = np.append(True, np.diff(keys[order]) != 0)
    starts = np.flatnonzero(is_first)
    group_indices = np.empty_like(order)
    group_indices[order] = np.cumsum(is_first) - 1
    sums = np.add.reduceat(values.take(order, axis=-1), starts, axis=-1)
    return fields.take(order[starts], axis=1), sums, group_indices


@dataclass(frozen=True)
class Exchange:
    """A multi-hop shuffle that routes each record to one of `shards` shards.

    A task splits its records into at most `fan_out` blocks, to avoid tiny blocks. With more shards
    than that, records are first routed to a range of shards and split further in later hops.
    """

    shards: int
    fan_out: int = 512

    def send(self, shard_ids: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
        """Pack records into `BLOCK_SCHEMA` rows for the first hop. Runs inside a task."""
        release_memory()
        return _blocks(records, shard_ids, self._strides()[0])

    def deliver(self, blocks: DataFrame) -> DataFrame:
        """Run the remaining hops on `send` output, so each row holds only its `shard`'s records."""
        for stride in self._strides()[1:]:
            blocks = _rebalance_by_shard(blocks).mapInArrow(
                partial(_forward_records, stride=stride), BLOCK_SCHEMA
            )
        return blocks

    def deliver_between(
        self,
        df: DataFrame,
        producer: BatchTransform,
        consumer: BatchTransform,
        schema: str,
    ) -> DataFrame:
        """Apply `producer` to `df`, `deliver` its blocks, then apply `consumer` to output `schema`.

        `consumer` is fused with the preceding step. Running it as a separate step would require a
        second Python process per core.
        """
        step = producer
        for stride in self._strides()[1:]:
            df, step = _rebalance_by_shard(df.mapInArrow(step, BLOCK_SCHEMA)), partial(
                _forward_records, stride=stride
            )
        return df.mapInArrow(lambda batches: consumer(step(batches)), schema)

    def _strides(self) -> list[int]:
        strides = [1]
        while strides[0] * self.fan_out < self.shards:
            strides.insert(0, strides[0] * self.fan_out)
        return strides


def to_replicas(batches: Batches) -> Batches:
    """Split blocks across their shard's `replicas` by hashing each record's last field.

    A null `replicas` means a single replica. Blocks cannot be assigned whole: a retried task may
    pack its records differently, and replicas that had read the first attempt's output would then
    miss some records and duplicate others.
    """
    for batch in batches:
        unskewed = batch.filter(batch["replicas"].is_null()).select(
            ["records", "block", "shard"]
        )
        yield unskewed.add_column(0, "replica", pa.repeat(0, len(unskewed)))
        skewed = batch.filter(batch["replicas"].is_valid())
        for shard, replicas, records in zip(
            skewed["shard"], skewed["replicas"], unpack_blocks(skewed)
        ):
            replica_blocks = _blocks(
                records, hash_records(records[-1:]) % replicas.as_py(), stride=1
            )
            replica_blocks = replica_blocks.rename_columns(
                ["replica", "records", "block"]
            )
            yield replica_blocks.append_column(
                "shard", pa.repeat(shard, len(replica_blocks))
            )


def to_listed_replicas(busy: pa.Table, batches: Batches) -> Batches:
    """Apply `to_replicas` to `BLOCK_SCHEMA` rows, looking up each shard's `replicas` in `busy`."""
    for batch in batches:
        replicas = busy["replicas"].take(pc.index_in(batch["shard"], busy["shard"]))
        yield from to_replicas(
            [batch.append_column("replicas", replicas.combine_chunks())]
        )


def _rebalance_by_shard(blocks: DataFrame) -> DataFrame:
    return blocks.hint("rebalance", "shard").sortWithinPartitions("shard")


def _forward_records(batches: Batches, stride: int) -> Batches:
    return (
        _blocks(chunk[:-1], chunk[-1], stride) for chunk in iter_record_chunks(batches)
    )


def _blocks(records: np.ndarray, shard_ids: np.ndarray, stride: int) -> pa.RecordBatch:
    """Pack one block per `stride` shards. Until the last hop, the shard id is an extra field."""
    range_ids = shard_ids // stride
    order = np.argsort(
        range_ids.astype(np.min_scalar_type(range_ids.max())), kind="stable"
    )
    starts = np.flatnonzero(np.diff(range_ids[order], prepend=-1))
    records = records if stride == 1 else np.vstack([records, shard_ids])
    groups = np.split(order, starts[1:])
    packed = pa.array(
        [pack_records(records.take(indices, axis=1)) for indices in groups], pa.binary()
    )
    counts = np.diff(starts, append=len(order))
    return pa.record_batch(
        {"shard": range_ids[order[starts]], "records": counts, "block": packed}
    )
