"""Tests for SentencePiece encoding and decoding, checked against the sentencepiece library."""

import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from playlore.llm import queries
from playlore.llm.corpus import resolve_tokenizer_path
from playlore.llm.piece_lattice import Lattice, build_suffix_array
from playlore.llm.piece_model import parse_model
from playlore.llm.pieces import PieceCodec, PieceTokenizer
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_stored_rows,
    make_texts_df,
    with_clashing_columns,
)
from tests.support import assert_rows

TEXT_FRAGMENTS = [*" \n▁abcthe.-=1é日🙂\0", "    ", "ing", " the"]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)


def encode_proto_field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def encode_proto_piece(piece: str, score: float, kind: int = 1) -> bytes:
    return encode_proto_field(
        1,
        encode_proto_field(1, piece.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, kind),
    )


def unigram_model() -> bytes:
    """Build a synthetic unigram model. Its scores sum without rounding error, so ties are exact."""
    rng = random.Random(0)
    vocab = "▁ a b c t h e ab bc abc th he the ▁the ▁a ▁▁ ing ca aa".split()
    encoded_pieces = b"".join(
        encode_proto_piece(piece, -rng.randint(1, 64) / 8) for piece in vocab
    )
    return (
        encode_proto_piece("<unk>", 0, kind=2)
        + encoded_pieces
        + encode_proto_field(2, b"\x18\x01")
        + encode_proto_field(3, b"\x18\x01")
    )


def bpe_model() -> bytes:
    return Path(resolve_tokenizer_path(queries.PIECE_MODEL_FILE)).read_bytes()


@pytest.fixture(scope="module", params=[bpe_model, unigram_model])
def both(request):
    return PieceCodec(request.param()), SentencePieceProcessor(
        model_proto=request.param()
    )


@settings(max_examples=150, deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=6))
def test_encode_and_decode_match_sentencepiece(both, texts):
    codec, reference = both
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [
        reference.decode(token_ids) for token_ids in ids.to_pylist()
    ]


@given(st.lists(st.sampled_from([0, 0, 0, 97, 255]), max_size=90), st.integers(1, 40))
def test_suffix_array_is_sorted_to_requested_depth(values, depth):
    suffix_array = build_suffix_array(np.array(values, np.uint8), depth)
    prefixes = [bytes(values[i : i + depth]).ljust(depth, b"\0") for i in suffix_array]
    assert prefixes == sorted(prefixes) and sorted(suffix_array) == list(
        range(len(values))
    )


def test_pieces_can_span_chunk_boundaries():
    text = generate_text(1, 60, "fr") + " 日本語 " + "=" * 40
    data = np.frombuffer(f" {text}".encode(), np.uint8)
    lattice = Lattice(parse_model(bpe_model()), slab_bytes=13)
    ids, _ = lattice.best_cut(data, np.array([0, len(data)]))
    assert ids.tolist() == SentencePieceProcessor(model_proto=bpe_model()).encode(text)


def test_rejects_models_with_custom_pieces():
    with pytest.raises(ValueError, match="custom pieces"):
        parse_model(unigram_model() + encode_proto_piece("<tag>", 0, kind=4))


def test_round_trip_handles_edge_cases_and_empty_input(spark):
    tokenizer = PieceTokenizer(spark, resolve_tokenizer_path(queries.PIECE_MODEL_FILE))
    round_trip_col = tokenizer.decode(tokenizer.encode("text"))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(0, 800_000)),
        (1, "again"),
        (1, "again"),
    ]
    docs = with_clashing_columns(make_texts_df(spark, rows))
    assert_rows(
        docs.select("doc_id", round_trip_col),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    assert make_texts_df(spark, []).select(round_trip_col).collect() == []
    null_ids_df = spark.sql("SELECT CAST(NULL AS array<int>) AS ids")
    assert_rows(null_ids_df.select(tokenizer.decode("ids")), [("",)])


def test_query_matches_sentencepiece_on_sample_documents(spark, tiny_tables):
    reference = SentencePieceProcessor(model_proto=bpe_model())
    ids_by_doc = {
        doc["doc_id"]: reference.encode(doc["text"])
        for doc in read_stored_rows(tiny_tables, "documents")
    }
    expected = [
        (doc_id, len(token_ids), token_ids, True)
        for doc_id, token_ids in ids_by_doc.items()
    ]
    assert_rows(queries.piece_round_trip(spark, tiny_tables), expected)
