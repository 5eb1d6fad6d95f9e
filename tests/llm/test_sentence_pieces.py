"""Pieces and their places against the library's own encoding, also with a large character map."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from corpora import documents, no_documents, odd_documents
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from ledgerline.llm.sentence_pieces import PieceEncoder, _decode_ids, decode_texts, encode_texts, read_model

# Made up: blanks in all places, accents apart from their letters, ligatures, wide letters and signs without a piece.
PARTS = ["a", "The", " ", "  ", "\t", "\n", "é", "é", "ﬁ", "Ａ", "①", "한", "ᄒ", "ᅡ", "一", "　", "▁", "\U0001f600", "​", "<s>", "</s>", "2024", " ", "ｶ", "ﾞ", "\x00", "㍿"]


def texts(n: int) -> list[str]:
    r = random.Random(5)
    return ["", " ", "  ", " a ", "  a  b  "] + ["".join(r.choices(PARTS, k=r.randrange(1, 30))) for _ in range(n)]


@pytest.fixture(scope="module")
def model() -> bytes:
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def varied(model: bytes, fallback: bool = True, suffix: bool = False, own: str = "", **spec) -> bytes:
    """The model with other rules for its texts."""
    proto = ModelProto.FromString(model)
    mapped = ModelProto.FromString(SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto())
    proto.normalizer_spec.precompiled_charsmap = mapped.normalizer_spec.precompiled_charsmap
    for name, value in spec.items():
        setattr(proto.normalizer_spec, name, value)
    proto.trainer_spec.treat_whitespace_as_suffix = suffix
    if not fallback:
        proto.trainer_spec.byte_fallback = False
        for piece in proto.pieces:
            piece.type = piece.NORMAL if piece.type == piece.BYTE else piece.type
    if own:
        proto.pieces[500].piece, proto.pieces[500].type = own, ModelProto.SentencePiece.USER_DEFINED
    return proto.SerializeToString()


@pytest.mark.parametrize(
    "change",
    [None, {}, {"remove_extra_whitespaces": True}, {"add_dummy_prefix": False}, {"suffix": True, "remove_extra_whitespaces": True}, {"fallback": False}, {"own": "ﬁA"}],
)
def test_ids_and_places_equal_the_library(model, change):
    model = model if change is None else varied(model, **change)
    library, own = SentencePieceProcessor(model_proto=model), PieceEncoder(model)
    for text in texts(600):
        ids, starts, ends = own.encode(text.encode())
        want = library.encode_as_offset_mapping(text)
        assert ids.tolist() == want["ids"] == library.encode(text), text
        at = np.cumsum([0] + [len(c.encode()) for c in text])
        whole = [i for i, piece in enumerate(ids.tolist()) if not library.is_byte(piece)]
        assert [(starts[i], ends[i]) for i in whole] == [tuple(at[list(want["offsets"][i])]) for i in whole], text


def test_rows(spark, model):
    library = SentencePieceProcessor(model_proto=model)
    given = texts(200)
    encoded = encode_texts(documents(spark, given), model)
    for row in decode_texts(encoded, model).collect():
        ids = library.encode(given[row["doc_id"]])
        assert (row["ids"], row["decoded"]) == (ids, library.decode(ids) if ids else "")
    for row in encoded.collect():
        assert b"".join(given[row["doc_id"]].encode()[a:b] for a, b in zip(row["starts"], row["ends"])) == given[row["doc_id"]].encode()


def test_odd_rows(spark, model):
    rows = decode_texts(encode_texts(odd_documents(spark), model), model).collect()
    assert len(rows) == 10 and sum(not r["ids"] for r in rows) == 3
    assert encode_texts(no_documents(spark), model).count() == 0


def test_ids_are_decoded_as_arrays():
    class Pieces:
        def decode(self, ids):
            assert isinstance(ids, np.ndarray)
            return " ".join(map(str, ids))

    lists = pa.array([[5, 6], [], None, [7]], pa.list_(pa.int32()))
    assert [_decode_ids(Pieces(), ids) for ids in lists] == ["5 6", "", "", "7"]
