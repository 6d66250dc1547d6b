"""Shuffle integer pairs as compressed packets, which is much smaller and faster than one row per pair."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import run_offsets
from tillhouse.operators.frames import get_parallelism

# Pairs are stored as int64 arrays with two rows: document keys and values.
PairReader = Callable[[Iterable[pa.RecordBatch]], Iterable[np.ndarray]]

PAIRS_PER_BUCKET = 1 << 19
BUCKETS_PER_TASK = 8
FAN_OUT = 1024


def shuffle_into_buckets(
    rows: DataFrame,
    read: PairReader,
    hash_fn: Callable[[np.ndarray], np.ndarray],
    total: int,
) -> DataFrame:
    """Hash-partition the pairs that ``read`` extracts from ``rows`` into buckets for :func:`iter_buckets`.

    ``hash_fn`` returns a 32-bit hash per pair, and pairs with the same hash share a bucket. The
    bucket count scales with ``total``, an upper bound on the number of pairs, so bucket size does
    not grow with the data. Above ``FAN_OUT`` buckets the shuffle runs in multiple stages,
    partitioning by bucket range first, so that packets do not shrink as the data grows.
    """
    num_buckets = max(get_parallelism(rows), ceil(total / PAIRS_PER_BUCKET))

    def build_packets(
        source: DataFrame, reader: PairReader, range_width: int
    ) -> DataFrame:
        def encode_batches(batches):
            for pairs in _coalesce_arrays(reader(batches)):
                yield _encode_packets(
                    pairs, (hash_fn(pairs) * num_buckets >> 32) // range_width
                )

        return source.mapInArrow(encode_batches, "bucket int, packet binary")

    range_width = 1
    while range_width * FAN_OUT < num_buckets:
        range_width *= FAN_OUT
    packets = build_packets(rows, read, range_width)
    while range_width := range_width // FAN_OUT:
        packets = build_packets(
            packets.hint("rebalance", "bucket").sortWithinPartitions("bucket"),
            _iter_packets,
            range_width,
        )
    num_partitions = max(get_parallelism(rows), num_buckets // BUCKETS_PER_TASK)
    return packets.repartitionById(num_partitions, "bucket").sortWithinPartitions(
        "bucket"
    )


def iter_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield one array of decoded pairs for each bucket in a partition."""
    packets = (
        row
        for batch in batches
        for row in zip(batch["bucket"].to_pylist(), batch["packet"])
    )
    for _, bucket_rows in groupby(packets, lambda row: row[0]):
        yield np.hstack([_decode_packet(packet.as_py()) for _, packet in bucket_rows])


def _iter_packets(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        _decode_packet(packet.as_py())
        for batch in batches
        for packet in batch["packet"]
    )


def _coalesce_arrays(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for pairs in parts:
        buffer.append(pairs)
        count += pairs.shape[1]
        if count >= PAIRS_PER_BUCKET:
            yield np.hstack(buffer)
            buffer, count = [], 0
    if count:
        yield np.hstack(buffer)


def _encode_packets(pairs: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Encode one packet per bucket. Keys are delta-encoded, and all integers are byte-shuffled before compression."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max())), kind="stable"
    )
    keys = pairs[0][order]
    values = pairs[1][order]
    bucket_ids = bucket_ids[order]
    offsets = run_offsets(bucket_ids)
    compressor = zstandard.ZstdCompressor(level=1)
    packets = []
    for start, stop in pairwise(offsets):
        payload = np.stack([np.diff(keys[start:stop], prepend=0), values[start:stop]])
        packets.append(
            compressor.compress(
                payload.view(np.uint8).reshape(2, -1, 8).transpose(0, 2, 1).tobytes()
            )
        )
    return pa.record_batch(
        {"bucket": bucket_ids[offsets[:-1]].astype(np.int32), "packet": packets}
    )


def _decode_packet(packet: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packet), np.uint8).reshape(
        2, 8, -1
    )
    pairs = byte_planes.transpose(0, 2, 1).copy().view(np.int64).reshape(2, -1)
    np.cumsum(pairs[0], out=pairs[0])
    return pairs
