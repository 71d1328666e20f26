"""Tests for the tokenizer transducer: parity with the SentencePiece library and encode/decode round trips."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from holdfast.llm import jobs
from holdfast.llm.corpus import tokenizer_file
from holdfast.llm.sentence_pieces import (
    DEFAULT_MODEL,
    decode_pieces,
    encode_pieces,
    load_transducer,
)
from holdfast.llm.transducer import compile_model
from tests.comparison import assert_same_rows, rows, values
from tests.llm.texts import COLLIDING_COLUMN_NAMES, EDGE_CASE_ROWS

EDGE_CASE_FRAGMENTS = (
    " ",
    " ",
    "   ",
    " " * 17,
    "▁",
    "\n",
    "\r",
    ";",
    "a",
    "aaa",
    "the",
    "tion",
    "=",
    "====",
    "é",
    "7",
    "漢",
    "🧬",
)
# Characters that the standard normalization rules expand, compose, fold, remove or replace with spaces.
NORMALIZATION_FRAGMENTS = (
    "Ａ",
    "ﬁ",
    "½",
    "e",
    "E",
    "́",
    "̣",
    "ᄀ",
    "ᅡ",
    "ᆨ",
    "\x01",
    "\t",
    "\xa0",
    "¨",
    "ｶ",
    "ﾞ",
)


@pytest.fixture
def model() -> ModelProto:
    return ModelProto.FromString(Path(tokenizer_file(DEFAULT_MODEL)).read_bytes())


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=tokenizer_file(DEFAULT_MODEL))


@pytest.fixture(scope="module")
def transducer():
    return load_transducer()


def make_random_texts(fragments: tuple[str, ...], count: int) -> list[str]:
    rng = Random(1)
    return ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(count)]


def test_encoding_matches_library_for_ties_and_unknown_characters(
    documents, transducer, library
):
    vocabulary = tuple(
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, len(library))
    )
    texts = make_random_texts(EDGE_CASE_FRAGMENTS, 3_000) + make_random_texts(
        vocabulary, 3_000
    )
    encoded_df = encode_pieces(documents(*enumerate(texts)), transducer).orderBy(
        "doc_id"
    )
    assert values(encoded_df, "piece_ids") == library.encode(texts)


@pytest.mark.parametrize(
    ("prefix", "squeeze"), [(False, False), (False, True), (True, True)]
)
def test_normalizer_respects_model_settings(model, documents, prefix, squeeze):
    (
        model.normalizer_spec.add_dummy_prefix,
        model.normalizer_spec.remove_extra_whitespaces,
    ) = (prefix, squeeze)
    texts = make_random_texts(
        tuple(fragment for fragment in EDGE_CASE_FRAGMENTS if fragment != "▁"), 500
    )
    encoded_df = encode_pieces(
        documents(*enumerate(texts)), compile_model(model.SerializeToString())
    ).orderBy("doc_id")
    assert values(encoded_df, "piece_ids") == SentencePieceProcessor(
        model_proto=model.SerializeToString()
    ).encode(texts)


def test_merges_consecutive_unknown_characters_without_byte_fallback(model, documents):
    model.trainer_spec.byte_fallback = False
    del model.pieces[3:259]
    texts = make_random_texts(EDGE_CASE_FRAGMENTS, 500)
    encoded_df = encode_pieces(
        documents(*enumerate(texts)), compile_model(model.SerializeToString())
    ).orderBy("doc_id")
    assert values(encoded_df, "piece_ids") == SentencePieceProcessor(
        model_proto=model.SerializeToString()
    ).encode(texts)


def test_unigram_model_finds_best_scoring_path(model):
    model.trainer_spec.model_type, rng = model.trainer_spec.UNIGRAM, Random(2)
    for piece in model.pieces[259:]:
        piece.score = -rng.uniform(2, 12)
    serialized = model.SerializeToString()
    compiled = compile_model(serialized)
    reference = SentencePieceProcessor(model_proto=serialized)
    for text in make_random_texts(EDGE_CASE_FRAGMENTS, 500):
        paths = compiled.shortest_path(text, opens_text=True), reference.encode(text)
        assert reference.decode(paths[0]) == reference.decode(paths[1])
        assert sum(map(reference.get_score, paths[0])) == pytest.approx(
            sum(map(reference.get_score, paths[1]))
        )


@pytest.mark.parametrize(
    ("rule", "squeeze"),
    [("identity", False), ("nmt_nfkc", True), ("nmt_nfkc_cf", False)],
)
def test_character_maps_and_user_defined_pieces_match_library(
    model, documents, rule, squeeze
):
    normalizer_model = ModelProto.FromString(
        SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
    )
    model.normalizer_spec.precompiled_charsmap = (
        normalizer_model.normalizer_spec.precompiled_charsmap
    )
    model.normalizer_spec.remove_extra_whitespaces = squeeze
    user_pieces = ("<Sep>", "<Sep>Ａ", "\n\n", "🧬7", "▁ﬁ=")
    for text in user_pieces:
        model.pieces.add(piece=text, type=model.SentencePiece.USER_DEFINED)
    serialized = model.SerializeToString()
    compiled = compile_model(serialized)
    reference = SentencePieceProcessor(model_proto=serialized)

    texts = [
        "",
        "\x01",
        *make_random_texts(
            (*EDGE_CASE_FRAGMENTS, *NORMALIZATION_FRAGMENTS, *user_pieces, "<Se"), 2_000
        ),
    ]
    decoded_rows = (
        decode_pieces(encode_pieces(documents(*enumerate(texts)), compiled), compiled)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.piece_ids for row in decoded_rows] == reference.encode(texts)
    assert all("<Sep>" in row.decoded for row in decoded_rows if "<Sep>" in row.text)


def test_rejects_unsupported_model(model):
    model.trainer_spec.model_type, model.trainer_spec.treat_whitespace_as_suffix = (
        model.trainer_spec.UNIGRAM,
        True,
    )
    model.pieces[300].type = model.SentencePiece.USER_DEFINED
    with pytest.raises(ValueError, match="end of words, user-defined"):
        compile_model(model.SerializeToString())


def test_handles_edge_case_rows_column_name_collisions_and_empty_input(
    odd_docs, documents, transducer, library
):
    result_df = decode_pieces(
        encode_pieces(odd_docs.withColumn("piece_ids", odd_docs.text), transducer),
        transducer,
    )
    expected_ids = [library.encode(text or "") for _, text in EDGE_CASE_ROWS]
    expected = [
        (
            *row,
            *["mine"] * len(COLLIDING_COLUMN_NAMES),
            piece_ids,
            library.decode(piece_ids),
        )
        for row, piece_ids in zip(EDGE_CASE_ROWS, expected_ids)
    ]
    assert_same_rows(result_df, expected)
    assert rows(decode_pieces(encode_pieces(documents(), transducer), transducer)) == []


def test_only_literal_whitespace_marker_fails_round_trip(documents, transducer):
    verified_df = encode_pieces(
        documents(*enumerate([None, "  two\n🧬 ", "a▁b"])), transducer, verify=True
    )
    assert values(verified_df.orderBy("doc_id"), "round_trips") == [True, True, False]


def test_decodes_unknown_and_invalid_ids_to_placeholders(table, transducer, library):
    sequences = [
        None,
        [],
        [1, *library.encode("hi"), 2],
        [0, None, -1, 10**6],
        [library.piece_to_id("<0xFF>")],
    ]
    decoded_df = decode_pieces(
        table("piece_ids array<int>", *zip(sequences)), transducer
    )
    assert values(decoded_df, "decoded") == ["", "", "hi", "⁇  ⁇  ⁇  ⁇ ", "�"]


def test_job_matches_library_and_round_trips(spark, medium, sql_rows, library):
    encoded_docs = [
        (doc_id, library.encode(text))
        for doc_id, text in sql_rows(medium, "SELECT doc_id, text FROM documents")
    ]
    assert_same_rows(
        jobs.sentence_pieces(spark, medium),
        [
            (doc_id, len(piece_ids), True, piece_ids)
            for doc_id, piece_ids in encoded_docs
        ],
    )
