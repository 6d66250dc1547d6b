"""Store a corpus as a single entropy-coded stream of token ids, ordered by document id.

    <path>/blocks/shard=000000/   One Parquet row per independent :mod:`tillhouse.llm.rans` block,
                                  with its document ids, document lengths and stream offset
    <path>/frequencies/           Corpus-wide frequency table shared by all blocks

Shards are ordered by name. The frequency table is written last, so a directory
without it is an incomplete write.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    split_bytes,
    to_struct_array,
)
from tillhouse.llm.corpus import (
    Workspace,
    as_numpy,
    split_batches,
    with_row_key,
    iter_slices,
)
from tillhouse.llm.rans import FrequencyTable
from tillhouse.operators.frames import aggregate_scalar, get_parallelism, project

_BLOCK_SCHEMA = (
    "start bigint, doc_ids array<bigint>, lengths array<bigint>, block binary"
)
_MAX_BATCH_BYTES = 4 << 20


class _BroadcastCallable:
    """Wrap a function for broadcasting, so it is deserialized once per worker instead of once per task."""

    def __init__(self, func: Callable):
        self._pickled = cloudpickle.dumps(func)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def write_tokens(
    documents_df: DataFrame,
    path: str,
    encode: Callable[[pa.Array], pa.ListArray],
    eos_id: int,
    block_ids: int = 1 << 20,
    shard_bytes: int = 1 << 27,
) -> None:
    """Write each row's token ids, followed by ``eos_id``, to a new directory accessible to all executors.

    ``encode`` is a tokenizer's ``encode_batch``. Each block holds whole documents totalling about
    ``block_ids`` tokens, and each shard covers about ``shard_bytes`` of text. Null or empty text
    produces only ``eos_id``. Duplicate rows are preserved, and rows with a null ``doc_id`` sort last.
    """
    spark = documents_df.sparkSession
    keyed_df = with_row_key(documents_df.select("doc_id", "text"))
    num_shards = max(
        get_parallelism(keyed_df),
        ceil(
            (aggregate_scalar(keyed_df, "sum(octet_length(text))") or 0) / shard_bytes
        ),
    )
    texts_df = project(keyed_df, "key", "text", doc_id="bigint(doc_id)")
    sorted_df = texts_df.repartitionByRange(num_shards, "key").sortWithinPartitions(
        "key"
    )
    broadcast_encoder = spark.sparkContext.broadcast(_BroadcastCallable(encode))
    with Workspace(spark) as workspace:
        staged_df = workspace.save_bulk(
            sorted_df.mapInArrow(
                lambda batches: _stage_blocks(
                    batches, broadcast_encoder.value, eos_id, block_ids
                ),
                f"shard bigint, {_BLOCK_SCHEMA}, size bigint, counts array<struct<id bigint, count bigint>>",
            )
        )
        freq_table = FrequencyTable.from_counts(
            _sum_by_index(staged_df.selectExpr("inline(counts)"), "id", "count")
        )
        shard_offsets = lengths_to_offsets(_sum_by_index(staged_df, "shard", "size"))
        blocks_df = staged_df.drop("size", "counts").mapInArrow(
            lambda batches: _encode_blocks(batches, freq_table, shard_offsets),
            f"shard string, {_BLOCK_SCHEMA}",
        )
        indexed_df = project(
            blocks_df, "*", first_id="array_min(doc_ids)", last_id="array_max(doc_ids)"
        )
        writer = indexed_df.sortWithinPartitions("shard", "start").write
        writer.parquet(
            f"{path}/blocks", partitionBy="shard", compression="uncompressed"
        )
    frequencies = pa.table(
        {
            "id": np.arange(len(freq_table.frequencies)),
            "frequency": freq_table.frequencies.astype(np.int64),
        }
    )
    spark.createDataFrame(frequencies).coalesce(1).write.parquet(f"{path}/frequencies")


def read_tokens(
    spark: SparkSession, path: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, stream offset ``start``, and token ``ids`` as little-endian 32-bit integers.

    Blocks are decoded in parallel, and a corrupt block fails the read. ``doc_id_range`` limits the
    read to an inclusive range of document ids, skipping blocks and segments with no matches.
    """
    freq_table = FrequencyTable(
        _sum_by_index(spark.read.parquet(f"{path}/frequencies"), "id", "frequency")
    )
    blocks_df = spark.read.schema(
        f"{_BLOCK_SCHEMA}, first_id bigint, last_id bigint"
    ).parquet(f"{path}/blocks")
    if doc_id_range:
        blocks_df = blocks_df.filter(
            f"last_id >= {doc_id_range[0]} AND first_id <= {doc_id_range[1]}"
        )
    return blocks_df.mapInArrow(
        lambda batches: _decode_blocks(batches, freq_table, doc_id_range),
        "doc_id bigint, start bigint, ids binary",
    )


def _sum_by_index(df: DataFrame, index_col: str, value_col: str) -> np.ndarray:
    """Sum ``value_col`` into a dense array indexed by ``index_col``, bounded by the vocabulary size or shard count."""
    indices, values = as_numpy(df.groupBy(index_col).sum(value_col))
    sums = np.zeros(indices.max(initial=-1) + 1, np.int64)
    sums[indices] = values
    return sums


def _stage_blocks(
    batches, encode, eos_id: int, block_ids: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's blocks and token counts, lightly compressed until corpus-wide frequencies are available."""
    start = 0
    compressor = zstandard.ZstdCompressor(level=1)
    for batch in split_batches(batches, _MAX_BATCH_BYTES):
        encoded = encode(batch["text"])
        for block_slice in iter_slices(encoded, block_ids):
            lengths = encoded[block_slice].value_lengths().to_numpy().astype(np.int64)
            token_ids = np.insert(
                encoded[block_slice].flatten().to_numpy(), np.cumsum(lengths), eos_id
            ).astype("<u4")
            counts = np.bincount(token_ids)
            distinct_ids = np.flatnonzero(counts)
            columns = {
                "shard": [TaskContext.get().partitionId()],
                "start": [start],
                "doc_ids": to_list_array(batch["doc_id"][block_slice], [len(lengths)]),
                "lengths": [lengths + 1],
                "block": [
                    compressor.compress(
                        token_ids.view("<u2").reshape(-1, 2).T.tobytes()
                    )
                ],
                "size": [len(token_ids)],
                "counts": to_list_array(
                    to_struct_array(id=distinct_ids, count=counts[distinct_ids]),
                    [len(distinct_ids)],
                ),
            }
            yield pa.record_batch(columns)
            start += len(token_ids)


def _iter_single_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows))


def _encode_blocks(
    batches, freq_table: FrequencyTable, shard_offsets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for row in _iter_single_rows(batches):
        shard, start, block = (
            row[name][0].as_py() for name in ("shard", "start", "block")
        )
        low, high = (
            np.frombuffer(zstandard.decompress(block), "<u2")
            .reshape(2, -1)
            .astype(np.uint32)
        )
        position_cols = {
            "shard": [f"{shard:06d}"],
            "start": [shard_offsets[shard] + start],
        }
        index_cols = {"doc_ids": row["doc_ids"], "lengths": row["lengths"]}
        yield pa.record_batch(
            position_cols
            | index_cols
            | {"block": [freq_table.encode(high << 16 | low)]}
        )


def _decode_blocks(
    batches, freq_table: FrequencyTable, doc_id_range: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    for row in _iter_single_rows(batches):
        doc_ids = row["doc_ids"].flatten()
        offsets = lengths_to_offsets(row["lengths"].flatten().to_numpy())
        if doc_id_range:
            non_null_ids = doc_ids.drop_null().to_numpy()
            lo = np.searchsorted(non_null_ids, doc_id_range[0])
            hi = np.searchsorted(non_null_ids, doc_id_range[1], "right")
            doc_ids = doc_ids[lo:hi]
            offsets = offsets[lo : hi + 1]
        if len(doc_ids):
            token_ids = freq_table.decode(
                row["block"][0].as_py(), offsets[0], offsets[-1]
            )
            starts = row["start"][0].as_py() + offsets[:-1]
            packed_ids = split_bytes(token_ids, 4 * (offsets - offsets[0]))
            yield pa.record_batch(
                {"doc_id": doc_ids, "start": starts, "ids": packed_ids}
            )
