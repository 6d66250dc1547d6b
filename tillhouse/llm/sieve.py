"""Prefilter join input with a bounded-size bitmap (a single-hash Bloom filter) to drop rows that cannot match."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from tillhouse.llm.corpus import as_numpy
from tillhouse.operators.frames import aliased_exprs, project

HashFilter = Callable[[np.ndarray], np.ndarray]

_BITS_PER_VALUE = 1024
_MOST_BITS = 1 << 27


def build_hash_filter(rows: DataFrame, hash_expr: str) -> HashFilter:
    """Build an approximate membership test for the rows' hashes, with no false negatives, for use on executors.

    It reads a broadcast bitmap of at most 16 MB, so the false positive rate grows with the row count.
    False positives cost time but never change a result, because an exact join always follows.
    """
    num_bits = min(1 << ((rows.count() + 1) * _BITS_PER_VALUE).bit_length(), _MOST_BITS)
    bit_masks = project(
        rows,
        cell=f"({hash_expr} & {num_bits - 1}) >> 6",
        bit=f"shiftleft(1L, int({hash_expr} & 63))",
    )
    cells, values = as_numpy(
        bit_masks.groupBy("cell").agg(*aliased_exprs(bits="bit_or(bit)"))
    )
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[cells] = values
    bitmap_broadcast = rows.sparkSession.sparkContext.broadcast(bitmap)
    return (
        lambda hashes: (
            bitmap_broadcast.value[(hashes & (num_bits - 1)) >> 6] >> (hashes & 63)
        )
        & 1
        == 1
    )


def join_document_text(rows: DataFrame, documents: DataFrame) -> DataFrame:
    """Join ``text`` onto materialized rows, one per ``key``, prefiltering documents to minimize the shuffle."""
    might_contain = build_hash_filter(rows, "xxhash64(key)")

    def prefilter(batches):
        return (
            batch.filter(might_contain(batch["mark"].to_numpy())).select(
                ["key", "text"]
            )
            for batch in batches
        )

    texts = project(documents, "key", "text", mark="xxhash64(key)").mapInArrow(
        prefilter, "key bigint, text string"
    )
    # A broadcast join would put the prefilter and the next step in one task, which would need two Python workers.
    return rows.join(texts.hint("merge"), "key")
