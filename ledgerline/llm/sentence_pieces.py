"""Encoding texts with a SentencePiece model, with the bytes of the text that every piece stands for.

A model changes a text before it cuts it: its compiled character map replaces
the longest known run of bytes at each place, and blanks are marked, joined or
added.  Doing this here, and not in the library, records where every byte of
the result comes from.  The library then cuts the changed text as it is, and
the lengths of the pieces lead back to bytes of the original.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, NormalizerSpec

from ledgerline.llm.words import blocks
from ledgerline.plans.inputs import table

_BLANK, _MARK = 0x20, "▁".encode()
_BYTES = np.arange(256)
_USER_DEFINED = ModelProto.SentencePiece.USER_DEFINED


def read_character_map(compiled: bytes) -> dict[bytes, bytes]:
    """All replacements of a model's compiled character map.

    The map is the size of a double-array trie, the trie and its replacements,
    each ended by a zero byte.  A unit of the trie holds the byte that leads to
    it, the way to its children and whether a key ends there; the unit below
    zero then says where the replacement begins.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    trie, texts = np.frombuffer(compiled, "<u4", size // 4, 4), compiled[4 + size :]
    below = lambda at, unit: int(at ^ (unit >> 10) << ((unit & 0x200) >> 6))
    found, todo = {}, [(below(0, int(trie[0])), b"")]
    while todo:
        node, key = todo.pop()
        children = node ^ _BYTES[1:]
        inside = children[children < len(trie)]
        for child in inside[(trie[inside] & 0x800000FF) == (inside ^ node)].tolist():
            unit, longer = int(trie[child]), key + bytes([child ^ node])
            next_node = below(child, unit)
            if unit >> 8 & 1:
                start = int(trie[next_node]) & 0x7FFFFFFF
                found[longer] = texts[start : texts.index(0, start)]
            todo.append((next_node, longer))
    return found


class Normalizer:
    """Changes texts as a model wants them; ``source`` names the original place of every byte, and the end."""

    def __init__(self, model: ModelProto):
        self.spec, self.suffix = model.normalizer_spec, model.trainer_spec.treat_whitespace_as_suffix
        own = {p.piece.replace(_MARK.decode(), " ").encode() for p in model.pieces if p.type == _USER_DEFINED}
        # Pieces that a user defined stay as they are, and come before all replacements.
        self.maps = [m for m in ({x: x for x in own}, read_character_map(self.spec.precompiled_charsmap)) if m]
        self.longest = max((len(k) for m in self.maps for k in m), default=0)
        self.begins = np.zeros(1 << 16, bool)  # may a key begin with these two bytes?
        for key in (k for m in self.maps for k in m):
            self.begins[key[0] << 8 | key[1] if len(key) > 1 else (key[0] << 8) + _BYTES] = True

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        text, source = self._replace(text) if self.maps else (text, np.arange(len(text) + 1))
        if self.spec.remove_extra_whitespaces:
            blank = np.frombuffer(text, np.uint8) == _BLANK
            keep = np.flatnonzero(~(blank & np.concatenate(([True], blank[:-1]))) if len(text) else blank)
            end = len(text)
            if len(keep) and blank[keep[-1]]:
                end, keep = keep[-1], keep[:-1]
            text, source = np.frombuffer(text, np.uint8)[keep].tobytes(), source[np.append(keep, end)]
        if text and self.spec.add_dummy_prefix:
            text = text + b" " if self.suffix else b" " + text
            source = np.append(source, source[-1]) if self.suffix else np.insert(source, 0, source[0])
        if self.spec.escape_whitespaces:
            widths = np.where(np.frombuffer(text, np.uint8) == _BLANK, len(_MARK), 1)
            text, source = text.replace(b" ", _MARK), np.repeat(source, np.append(widths, 1))
        return text, source

    def _replace(self, text: bytes) -> tuple[bytes, np.ndarray]:
        data = np.frombuffer(text + b"\0", np.uint8).astype(np.int32)
        parts, sources, done = [], [], 0
        for at in np.flatnonzero(self.begins[data[:-1] << 8 | data[1:]]).tolist():
            if at >= done and (hit := self._longest_prefix(text, at)):
                length, new = hit
                parts += text[done:at], new
                sources += np.arange(done, at), np.full(len(new), at)
                done = at + length
        return b"".join([*parts, text[done:]]), np.concatenate([*sources, np.arange(done, len(text) + 1)])

    def _longest_prefix(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        for known in self.maps:
            for length in range(self.longest, 0, -1):
                if (new := known.get(text[at : at + length])) is not None and at + length <= len(text):
                    return length, new
        return None


class PieceEncoder:
    """A model, given as its file's bytes."""

    def __init__(self, model: bytes):
        self.normalize = Normalizer(ModelProto.FromString(model))
        self.decode = SentencePieceProcessor(model_proto=model).decode
        proto = ModelProto.FromString(model)
        proto.normalizer_spec.CopyFrom(NormalizerSpec(name="identity", add_dummy_prefix=False, remove_extra_whitespaces=False, escape_whitespaces=False))
        self.cut = SentencePieceProcessor(model_proto=proto.SerializeToString())
        # A piece for a byte stands for one byte of a character that has no piece.
        self.lengths = np.array([1 if self.cut.is_byte(i) else len(p.piece.encode()) for i, p in enumerate(proto.pieces)])
        self.unknown = None if proto.trainer_spec.byte_fallback else self.cut.unk_id()

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the pieces of ``text``, and the first byte of each and the byte after it."""
        normal, source = self.normalize(text)
        ids = self.cut.encode_as_numpy(normal.decode())
        if self.unknown is not None and (ids == self.unknown).any():
            chars = np.append(np.flatnonzero(np.frombuffer(normal, np.int8) >= -64), len(normal))
            ends = chars[[end for _, end in self.cut.encode_as_offset_mapping(normal.decode())["offsets"]]]
        else:
            ends = np.cumsum(self.lengths[ids])
        return ids, source[np.append(0, ends)[:-1]], source[ends]


@lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    """Made once for each Python worker, not for each task."""
    return PieceEncoder(model)


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(arrays).astype(np.int32)))


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Pieces of every row's text: ``doc_id, ids, starts, ends``.

    Piece ``i`` stands for the bytes from ``starts[i]`` to ``ends[i]`` of the
    text in UTF-8, end exclusive.  No begin or end ids are added.  Null and
    empty texts have no pieces; repeated rows give repeated results.  The model
    is sent to every worker.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches):
        pieces = encoder(shared.value)
        for block in blocks(batches):
            found = zip(*(pieces.encode(t or b"") for t in block.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), *map(_lists, found)], ["doc_id", "ids", "starts", "ends"])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(encode, "doc_id long, ids array<int>, starts array<int>, ends array<int>")


def _decode_ids(pieces: PieceEncoder, ids: pa.ListScalar) -> str:
    """The text of one list of ids, which the model reads from Arrow's memory without a Python object for each."""
    return pieces.decode(ids.values.to_numpy()) if ids.values else ""


def decode_texts(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``ids`` and the ``decoded`` text of every row; without ids it is empty."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(batches):
        pieces = encoder(shared.value)
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                yield one.append_column("decoded", pa.array([_decode_ids(pieces, one.column("ids")[0])]))

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded string")


def encoded_documents(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Number and digest of every document's pieces, and the digest of the text decoded from them.

    ``model_file`` is ``piece_bpe_32k.model`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names, unless given.
    """
    model = read_model(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    done = decode_texts(encode_texts(table(spark, tables_dir, "documents"), model), model)
    return done.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
