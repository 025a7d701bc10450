"""Tests for the streaming Viterbi tokenizer: parity with SentencePiece and lossless round trips."""

import os
import random
import struct
from itertools import cycle, islice
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from lakegauge.llm.piece_codec import (
    UNKNOWN_TEXT,
    Encoder,
    StreamingViterbi,
    decode,
    encode,
    encode_verified,
)
from lakegauge.llm.piece_model import NORMAL, UNKNOWN, USER_DEFINED, PieceModel
from lakegauge.llm.queries import PIECE_MODEL_FILE, document_pieces
from lakegauge.sources.tables import load_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    make_documents,
    with_clashing_columns,
)
from tests.support import get_executed_plan


@pytest.fixture(scope="module")
def content() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE).read_bytes()


def encode_proto_field(field_number: int, value: bytes) -> bytes:
    return bytes([field_number * 8 + 2, len(value)]) + value


def encode_piece_fields(pieces: list[tuple]) -> bytes:
    """Serialize pieces as protobuf fields that extend the vocabulary when appended to a model file."""
    messages = (
        encode_proto_field(1, text.encode()) + struct.pack("<BfBB", 21, score, 24, kind)
        for text, score, kind in pieces
    )
    return b"".join(encode_proto_field(1, message) for message in messages)


def make_small_model(
    seed: int, model_type: int, removes_spaces: bool = False, kind: int = NORMAL
) -> bytes:
    """Build a serialized model with random pieces and scores. Odd seeds let pieces span word boundaries."""
    rng = random.Random(seed)
    alphabet = "ab▁" if seed % 2 else "ab"
    multichar_pieces = (
        rng.choice("ab▁") + "".join(rng.choices(alphabet, k=rng.randint(1, 4)))
        for _ in range(40)
    )
    pieces = [
        ("<unk>", 0, UNKNOWN),
        *(
            (text, -rng.randint(1, 40) / 4, kind)
            for text in sorted({*"ab▁", *multichar_pieces})
        ),
    ]
    return (
        encode_piece_fields(pieces)
        + encode_proto_field(2, bytes([24, model_type]))
        + encode_proto_field(3, bytes([32, removes_spaces]))
    )


def assert_same_ids(model_proto: bytes, texts: list[str]) -> None:
    actual = Encoder(PieceModel.parse(model_proto)).encode_block(
        [text.encode() for text in texts]
    )
    assert actual.to_pylist() == SentencePieceProcessor(model_proto=model_proto).encode(
        texts, num_threads=1
    )


def test_token_ids_match_sentencepiece(content):
    rng = random.Random(0)
    fragments = [
        " ",
        "  ",
        "\n",
        "\t",
        "the",
        "ing",
        "e",
        "s",
        "tion",
        "A",
        "é",
        "😀",
        "漢",
        "𒀀",
        "▁",
        "12",
        "--",
        "<s>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(2000)]
    char_runs = [char * length for char in " =a" for length in range(70)]
    assert_same_ids(
        content,
        [*texts, *char_runs, "".join(rng.choices("etaoinshr", k=20_000)), "-" * 20_001],
    )


@pytest.mark.parametrize("seed", range(6))
@pytest.mark.parametrize("model_type", [1, 2], ids=["unigram", "bpe"])
def test_small_models_match_sentencepiece_on_unknown_characters_and_ties(
    seed, model_type
):
    rng = random.Random(seed)
    texts = [
        "".join(rng.choices("aaaabbbb  x", k=rng.randrange(150))) for _ in range(200)
    ]
    assert_same_ids(make_small_model(seed, model_type, removes_spaces=seed > 3), texts)


@pytest.mark.parametrize(
    ("rule", "removes_spaces"),
    [("nmt_nfkc", True), ("nfkc", False), ("nmt_nfkc_cf", False)],
)
def test_normalization_matches_sentencepiece(content, rule, removes_spaces):
    normalizer = SentencePieceNormalizer(
        rule_name=rule,
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=removes_spaces,
    )
    rng = random.Random(0)
    fragments = [
        *" \t\n\x01\xa0\u3000\u200b\u0301\u0323\u0302\u1100\u1161\u11a8▁eAﬁ①㍿ｶﾞ¨𝐀😀",
        "word",
        "<Ａ>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)]
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x20000)]))
    model_proto = (
        content
        + encode_piece_fields([("<Ａ>", 0, USER_DEFINED)])
        + normalizer.serialized_model_proto()
    )
    assert_same_ids(model_proto, [*texts, all_chars])


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("model_type", [1, 2], ids=["unigram", "bpe"])
def test_user_defined_pieces_are_not_split(seed, model_type):
    symbols = ["<a>", "<a>b", "<b▁a>", "\n", "\n\n"]
    model_proto = make_small_model(seed, model_type) + encode_piece_fields(
        [(text, 0, USER_DEFINED) for text in symbols]
    )
    rng = random.Random(seed)
    fragments = [*"aabb x<>", "<a>", "<b a>", "x\n", "x\n\n"]
    assert_same_ids(
        model_proto,
        ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(300)],
    )


def test_user_defined_pieces_decode_verbatim(spark, content):
    model = PieceModel.parse(
        content + encode_piece_fields([("<turn>", 0, USER_DEFINED)])
    )
    docs_df = make_documents(spark, [(1, "one<turn>two")]).coalesce(1)
    ((ids, round_trips),) = docs_df.select(encode_verified(col("text"), model)).first()
    assert round_trips and len(model.pieces) - 1 in ids


@pytest.mark.parametrize("is_bpe", [True, False])
def test_segments_infinite_stream_with_bounded_lookahead(content, is_bpe):
    model = PieceModel(PieceModel.parse(content).pieces, is_bpe)
    consumed_chars = []
    stream = (
        consumed_chars.append(char) or char
        for char in cycle("nospacesanywhereinthisstreamoftext")
    )
    emitted_length = 0
    max_piece_length = max(len(text) for text, _, _ in model.pieces)
    for piece in islice(StreamingViterbi(model).segment(stream), 5000):
        emitted_length += len(piece)
        assert len(consumed_chars) - emitted_length <= 2 * max_piece_length


def test_edge_case_rows_round_trip_losslessly(spark, content):
    model = PieceModel.parse(content)
    encoded_df = with_clashing_columns(
        make_documents(spark, EDGE_CASE_ROWS)
    ).withColumn("ids", encode(col("text"), model))
    assert_clashing_columns_preserved(encoded_df)
    actual = encoded_df.select("ids", decode(col("ids"), model)).coalesce(2).collect()
    reference_tokenizer = SentencePieceProcessor(model_proto=content)
    assert actual == [
        (reference_tokenizer.encode(text or ""), text or "")
        for _, text in EDGE_CASE_ROWS
    ]


def test_literal_whitespace_marker_fails_round_trip_check(spark, content):
    verified = encode_verified(col("text"), PieceModel.parse(content))
    actual = (
        make_documents(spark, enumerate(["a b", "a▁b", None]))
        .coalesce(1)
        .select(verified["round_trips"])
        .collect()
    )
    assert actual == [(True,), (False,), (True,)]


def test_decode_handles_null_special_and_invalid_ids(spark, content):
    reference_tokenizer = SentencePieceProcessor(model_proto=content)
    word_id = reference_tokenizer.piece_to_id("▁word")
    invalid_byte_id = reference_tokenizer.piece_to_id("<0xFF>")
    rows = [
        (None,),
        ([1, word_id, 2],),
        ([word_id, 0, None, -1, 10**6],),
        ([invalid_byte_id],),
    ]
    ids_df = spark.createDataFrame(rows, "ids array<bigint>").coalesce(1)
    actual = ids_df.select(decode(col("ids"), PieceModel.parse(content))).collect()
    assert actual == [("",), ("word",), ("word" + UNKNOWN_TEXT * 4,), ("�",)]


@pytest.mark.parametrize(
    "unfit",
    [
        make_small_model(0, 3),
        make_small_model(0, 1, kind=5),
        make_small_model(0, 1) + encode_proto_field(3, bytes([40, 0])),
        make_small_model(0, 1) + encode_proto_field(5, encode_proto_field(2, b"map")),
        b"\x0f",
        b"\x08\xff",
    ],
    ids=[
        "words",
        "unused pieces",
        "unmarked spaces",
        "map for decoding",
        "no model",
        "cut off",
    ],
)
def test_rejects_unsupported_or_malformed_models(unfit):
    with pytest.raises(ValueError):
        PieceModel.parse(unfit)


def test_document_pieces_encodes_each_document_once(spark, small_dir, content):
    result_df = document_pieces(spark, small_dir)
    assert get_executed_plan(result_df).count("apply(") == 1
    rows = result_df.join(load_table(spark, small_dir, "documents"), "doc_id").collect()
    reference_tokenizer = SentencePieceProcessor(model_proto=content)
    assert len(rows) == 200
    assert all(
        row.round_trips
        and row.ids == reference_tokenizer.encode(row.text)
        and row.n_tokens == len(row.ids)
        for row in rows
    )
