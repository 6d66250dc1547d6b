from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, read_table, random_text
from tillhouse.llm import queries
from tillhouse.llm.byte_pair_encoding import BytePairModel
from tillhouse.llm.rans import PRECISION, FrequencyTable
from tillhouse.llm.token_files import read_tokens, write_tokens
from tillhouse.llm.word_encoding import resolve_tokenizer_path


@cache
def models(name=queries.BYTE_PAIR_MODEL):
    reference = Tokenizer.from_file(resolve_tokenizer_path(name))
    reference.encode_special_tokens = True
    return (
        BytePairModel.load(resolve_tokenizer_path(name)),
        lambda text: reference.encode(text or "", add_special_tokens=False).ids,
    )


def expected_token_bytes(text):
    return np.array([*models()[1](text), 2], "<u4").tobytes()


def write(spark, rows, path, **options):
    model = BytePairModel.load(resolve_tokenizer_path(queries.BYTE_PAIR_MODEL))
    write_tokens(
        make_documents(spark, rows), str(path), model.encode_batch, 2, **options
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.text(" \r\n\t\x1c\x85\xa0'.stlre1é", max_size=40)
        | st.just("a<|endoftext|>")
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    for model, reference in (models(), models("word_bpe_49k.json")):
        assert model.encode_batch(pa.array(texts, pa.string())).to_pylist() == [
            reference(text) for text in texts
        ]


@pytest.mark.parametrize("count", [1, 2, 257, 70_001, 600_000])
@pytest.mark.parametrize("vocabulary", [1, 3, 200_000])
def test_blocks_support_full_and_range_decoding_and_compress_near_entropy(
    count, vocabulary
):
    ids = np.random.default_rng(count).zipf(1.3, count) % vocabulary
    counts = np.bincount(ids)
    table = FrequencyTable.from_counts(counts)
    block = table.encode(ids)
    assert table.frequencies.sum() == 1 << PRECISION
    assert np.array_equal(table.decode(block), ids)
    assert np.array_equal(
        table.decode(block, count // 2, count - count // 9),
        ids[count // 2 : count - count // 9],
    )
    assert len(block) < 1.08 * -np.log2(counts[ids] / count).sum() / 8 + count / 20 + 64


def test_detects_corruption_and_frequency_table_mismatch():
    table = FrequencyTable.from_counts(np.array([5, 0, 3]))
    block = table.encode(np.array([0, 2] * 300))
    for offset in range(len(block)):
        with pytest.raises(ValueError, match="damaged"):
            # Flip one bit to simulate corruption.
            table.decode(
                block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
            )
    with pytest.raises(ValueError, match="another"):
        FrequencyTable.from_counts(np.array([3, 0, 5])).decode(block)
    with pytest.raises(ValueError, match="missing"):
        table.encode(np.array([1]))


def test_files_are_sorted_by_doc_id_and_support_range_reads(spark, tmp_path):
    texts = {3 * i: random_text(i, i % 40) for i in reversed(range(300))}
    write(spark, texts, tmp_path, block_ids=500)
    files = sorted(tmp_path.glob("blocks/*/*.parquet"))
    stored_doc_ids = [
        doc_id
        for file in files
        for block in pq.ParquetFile(file).read()["doc_ids"].to_pylist()
        for doc_id in block
    ]
    assert len(files) > 1 and stored_doc_ids == sorted(texts)
    actual = dict(
        collect_tuples(read_tokens(spark, str(tmp_path), (100, 450)), "doc_id", "ids")
    )
    assert actual == {
        doc_id: expected_token_bytes(text)
        for doc_id, text in texts.items()
        if 100 <= doc_id <= 450
    }


def test_stored_tokens_match_reference_on_sample_data(spark, sample_folder):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_table(sample_folder, "documents", "doc_id", "text")
    ):
        token_bytes = expected_token_bytes(text)
        expected.append((doc_id, start, len(token_bytes) // 4, crc32(token_bytes)))
        start += len(token_bytes) // 4
    assert_same_rows(
        collect_tuples(queries.stored_tokens(spark, sample_folder)), expected
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_round_trip(spark, tmp_path, rows):
    write(spark, rows, tmp_path)
    actual = sorted(
        collect_tuples(read_tokens(spark, str(tmp_path)), "start", "doc_id", "ids")
    )
    assert_same_rows(
        [row[1:] for row in actual],
        [(doc_id, expected_token_bytes(text)) for doc_id, text in rows],
    )
    assert [row[1] for row in actual] == sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert all(
        row[0] + len(row[2]) // 4 == next_row[0]
        for row, next_row in zip(actual, actual[1:])
    )
