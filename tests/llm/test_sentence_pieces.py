import random
import struct
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    random_words,
    read_table,
    random_text,
)
from tillhouse.llm import queries
from tillhouse.llm.sentence_pieces import SentencePieceModel
from tillhouse.llm.word_encoding import resolve_tokenizer_path


@cache
def models():
    model_proto = Path(resolve_tokenizer_path(queries.PIECE_MODEL)).read_bytes()
    return SentencePieceModel(model_proto), SentencePieceProcessor(
        model_proto=model_proto
    )


def make_synthetic_model(model_type, extra_type=1):
    """Build a serialized SentencePiece model with random pieces and scores and no byte fallback."""

    def encode_field(field_number, payload):
        return bytes([8 * field_number + 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    rng = random.Random(0)
    texts = {
        "▁",
        "a",
        "b",
        "c",
        "▁a",
        "c▁",
        "▁ab",
        *(word[:4] for word in random_words("pieces", 120, letters="abc")),
    }
    random_score = (
        (lambda: -rng.randint(1, 1 << 12) / 256)
        if model_type == 1
        else (lambda: -rng.randint(1, 9))
    )
    pieces = [
        encode_piece("<unk>", 0, 2),
        encode_piece("ccccc", -1, extra_type),
        *(encode_piece(text, random_score(), 1) for text in sorted(texts)),
    ]
    return (
        b"".join(pieces)
        + encode_field(2, bytes([0x18, model_type]))
        + encode_field(3, encode_field(1, b"identity"))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text(" \r\n\t.-=*aelnrst▁", max_size=80), max_size=8))
def test_encode_and_decode_match_sentencepiece(texts):
    model, reference = models()
    ids = model.encode_batch(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert model.decode_batch(ids).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


def test_encoding_matches_sentencepiece_across_vocabulary():
    (model, reference), rng = models(), random.Random(0)
    texts = [
        reference.decode(rng.choices(range(259, 32000), k=12)) for _ in range(5000)
    ]
    assert model.encode_batch(pa.array(texts)).to_pylist() == reference.encode(texts)


@pytest.mark.parametrize("model_type", [1, 2], ids=["unigram", "bpe with tied scores"])
def test_encoding_matches_sentencepiece_for_synthetic_models(model_type):
    model_proto = make_synthetic_model(model_type)
    texts = [random_text(seed, seed % 9, letters="aaabbbcccé") for seed in range(500)]
    expected = SentencePieceProcessor(model_proto=model_proto).encode(texts)
    assert (
        SentencePieceModel(model_proto).encode_batch(pa.array(texts)).to_pylist()
        == expected
    )


def test_rejects_model_with_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        SentencePieceModel(make_synthetic_model(1, extra_type=4))


def test_decodes_null_control_and_invalid_ids():
    ids = pa.array([None, [], [1, 272, 2], [258], [None, 99_999]], pa.list_(pa.int32()))
    assert models()[0].decode_batch(ids).to_pylist() == ["", "", "the", "�", "⁇  ⁇ "]


def test_piece_ids_match_sentencepiece_on_sample_data(spark, sample_folder):
    expected = {
        doc_id: models()[1].encode(text)
        for doc_id, text in read_table(sample_folder, "documents", "doc_id", "text")
    }
    actual = {
        doc_id: rest
        for doc_id, *rest in collect_tuples(queries.piece_ids(spark, sample_folder))
    }
    assert actual == {doc_id: [ids, len(ids), True] for doc_id, ids in expected.items()}


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_round_trip(spark, rows):
    model = models()[0]
    decoded = (
        make_documents(spark, rows)
        .withColumn("ids", model.encode("text"))
        .select("doc_id", model.decode("ids"))
    )
    assert_same_rows(
        collect_tuples(decoded),
        [(doc_id, (text or "").replace("▁", " ")) for doc_id, text in rows],
    )
