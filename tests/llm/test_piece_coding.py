import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from boreline.llm import queries
from boreline.llm.piece_coding import BatchEncoder
from boreline.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from tests.llm.support import index_by_id, documents, generate_text, table, no_deadline

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  a   b  ",
    "\n\ttab",
    "<s> </s> <unk> <0x41>",
    "日本語 🙂 é\x00",
]
EDGE_CASE_TEXTS += [" " * 99, generate_text(0, 80_000)]


@pytest.fixture(scope="module")
def codec():
    return queries.load_default_codec()


@pytest.fixture(scope="module")
def both(codec):
    return PieceModel.parse(codec.content).tokenizer(), SentencePieceProcessor(
        model_proto=codec.content
    )


def encode_protobuf_field(field_number, value):
    def encode_varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(field_number << 3) + encode_varint(value)


def build_model_file(
    byte_fallback,
    add_dummy_prefix,
    remove_extra_whitespaces,
    algorithm=UNIGRAM,
    user_defined=(),
):
    """Return a small serialized SentencePiece model with synthetic pieces and scores."""
    rng = random.Random(0)
    normal_pieces = "▁ a b c s < > x 0 4 1 ▁a ab bc abc ▁ab ca ▁c cab".split()
    pieces = [("<unk>", 0.0, UNKNOWN), ("<s>", 0.0, CONTROL), ("</s>", 0.0, CONTROL)]
    pieces += [(f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256 * byte_fallback)]
    pieces += [(piece, -rng.uniform(2, 9), NORMAL) for piece in normal_pieces]
    pieces += [(piece, 0.0, USER_DEFINED) for piece in user_defined]
    piece_fields = [
        encode_protobuf_field(
            1,
            encode_protobuf_field(1, text.encode())
            + encode_protobuf_field(2, score)
            + encode_protobuf_field(3, piece_type),
        )
        for text, score, piece_type in pieces
    ]
    trainer_spec = encode_protobuf_field(3, algorithm) + encode_protobuf_field(
        35, byte_fallback
    )
    normalizer_spec = encode_protobuf_field(
        3, add_dummy_prefix
    ) + encode_protobuf_field(4, remove_extra_whitespaces)
    return b"".join(
        [
            *piece_fields,
            encode_protobuf_field(2, trainer_spec),
            encode_protobuf_field(3, normalizer_spec),
        ]
    )


def test_corpus_encoding_matches_reference_and_round_trips(spark, data_root):
    result = queries.sentencepiece_tokens(spark, str(data_root / "sf0.001")).toPandas()
    assert len(result) == queries.read_corpus(spark, data_root / "sf0.001").count()
    assert result.parity.all() and result.round_trip.all()


def test_edge_case_encoding_matches_reference_and_round_trips(spark, codec, both):
    encoded_df = codec.encode(documents(spark, enumerate(EDGE_CASE_TEXTS)))
    encoded_by_id = index_by_id(encoded_df)
    decoded_by_id = index_by_id(codec.decode(encoded_df))
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert encoded_by_id[doc_id].token_ids == both[1].encode(text or "")
        assert encoded_by_id[doc_id].n_tokens == len(encoded_by_id[doc_id].token_ids)
        assert decoded_by_id[doc_id].text == (text or "")


def test_literal_space_marker_fails_round_trip_check(spark, codec):
    result = codec.encode(
        documents(spark, [(None, "a▁b")] * 2), round_trip=True, parity=True
    ).collect()
    assert [(row.doc_id, row.round_trip, row.parity) for row in result] == [
        (None, False, True)
    ] * 2


def test_decode_skips_control_null_and_out_of_range_ids(spark, codec, both):
    rows = [
        (1, [1, None, *both[1].encode("hello there"), -4, 10**6, 2]),
        (2, None),
        (3, []),
    ]
    decoded_by_id = index_by_id(
        codec.decode(
            table(spark, rows, doc_id=pa.int64(), token_ids=pa.list_(pa.int32()))
        )
    )
    assert [decoded_by_id[doc_id].text for doc_id in (1, 2, 3)] == [
        "hello there",
        "",
        "",
    ]


@no_deadline
@given(st.text() | st.text(" -=*.\nael▁", max_size=60))
def test_tokenizer_matches_reference_on_arbitrary_text(both, text):
    assert both[0].encode(text).ids == both[1].encode(text)


@pytest.fixture(scope="module")
def encoder(codec):
    return BatchEncoder(PieceModel.parse(codec.content))


@no_deadline
@given(st.lists(st.text() | st.text(" -\nae▁", max_size=200), min_size=1, max_size=20))
def test_batch_word_deduplication_preserves_token_ids(both, encoder, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == both[1].encode(texts)


@pytest.mark.parametrize(
    "options", [(1, 1, 1), (0, 1, 0), (1, 0, 0), (0, 0, 1), (1, 1, 0)]
)
def test_unigram_models_match_reference(options):
    model_proto = build_model_file(*options)
    rng = random.Random(1)
    batch_encoder = BatchEncoder(PieceModel.parse(model_proto))
    reference = SentencePieceProcessor(model_proto=model_proto)
    fragments = ["a", "b", "c", " ", " ", "é", "\n", "<s>", "<0x41>"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(500)]
    assert batch_encoder.encode(pa.array(texts)).to_pylist() == reference.encode(texts)


@pytest.mark.parametrize("rules", ["nmt_nfkc", "nfkc_cf"])
def test_models_with_character_map_match_reference(rules):
    model_proto = (
        build_model_file(1, 1, 1)
        + SentencePieceNormalizer(rule_name=rules).serialized_model_proto()
    )
    batch_encoder = BatchEncoder(PieceModel.parse(model_proto))
    reference = SentencePieceProcessor(model_proto=model_proto)
    alphabet = "abA \n\t\x01\xa0\u200bａﬁ½ｶﾞ\u0301\u0302\u0331\u1112\u1161\u11ab"
    rng = random.Random(2)
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 14))) for _ in range(5000)]
    assert batch_encoder.encode(pa.array(texts)).to_pylist() == reference.encode(texts)


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
@pytest.mark.parametrize("rules", ["identity", "nmt_nfkc_cf"])
def test_user_defined_pieces_are_not_split(algorithm, rules):
    model_proto = build_model_file(
        1, 1, rules != "identity", algorithm, user_defined=["<B>", "<B>>", "\n", "▁▁"]
    )
    model_proto += (
        SentencePieceNormalizer(rule_name=rules).serialized_model_proto()
        if rules != "identity"
        else b""
    )
    batch_encoder = BatchEncoder(PieceModel.parse(model_proto))
    reference = SentencePieceProcessor(model_proto=model_proto)
    fragments = [*"abcB  \n<>é", "<B>", "<s>"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(2000)]
    token_ids = batch_encoder.encode(pa.array(texts)).to_pylist()
    assert token_ids == reference.encode(texts)
    assert batch_encoder.decode(token_ids) == [
        reference.decode(row) for row in token_ids
    ]


@pytest.mark.parametrize(
    "content",
    [b"\xff", b"", build_model_file(0, 1, 1, algorithm=3)],
    ids=["junk", "empty", "word"],
)
def test_rejects_invalid_or_unsupported_model_files(content):
    with pytest.raises(ValueError):
        PieceModel.parse(content)
