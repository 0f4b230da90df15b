"""Byte-level BPE encoding and decoding with a sentencepiece model built straight from a rank vocabulary.

Every byte is mapped to one printable character, so a token of any bytes becomes an ordinary sentencepiece
piece. Pieces are scored by negative rank: sentencepiece then merges the pair of lowest rank first, leftmost on
ties, which is what byte-level BPE does. Normalisation is the identity and no prefix is added. Texts are first
split into pre-tokens, which are encoded one by one; decoding maps ids back to pieces and pieces back to bytes.

Null and empty texts have no tokens. Other columns pass through unchanged, repeated rows stay repeated.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as proto

#: How the vocabulary's training data was cut into pre-tokens.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded pre-tokens that a task remembers before it starts afresh.
CACHE_SIZE = 100_000
#: Texts that a task encodes or decodes at once.
PART_ROWS = 64
#: First of the 256 consecutive characters that stand for the byte values (all letters of one script block).
FIRST_CHARACTER = 0x4E00


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def vocabulary_path(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """A rank file of ``folder``, by default of the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def as_characters(data: bytes) -> str:
    return "".join(chr(FIRST_CHARACTER + byte) for byte in data)


def as_bytes(piece: str) -> bytes:
    return bytes(ord(character) - FIRST_CHARACTER for character in piece)


def build_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids equal the ranks."""
    if sorted(ranks.values()) != list(range(len(ranks))):
        raise ValueError("ranks must be 0, 1, 2, ...")
    model = proto.ModelProto()
    for token, rank in sorted(ranks.items(), key=lambda entry: entry[1]):
        model.pieces.add(piece=as_characters(token), score=-float(rank))
    model.pieces.add(piece="<unk>", score=0.0, type=proto.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = proto.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class Codec:
    """Encoder and decoder of one task; token ids are packed as little-endian unsigned 32-bit integers."""

    def __init__(self, model: bytes, pattern: str = SPLIT_PATTERN):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(pattern).findall
        self.tokens = [as_bytes(self.processor.id_to_piece(i)) for i in range(self.processor.get_piece_size() - 1)]
        # A pre-token that is a piece itself is one token, whatever its merges would give.
        self.whole = {token: np.uint32(rank).tobytes() for rank, token in enumerate(self.tokens)}
        self.cache: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = [self.split(text) for text in texts]
        if len(self.cache) > CACHE_SIZE:
            self.cache.clear()
        new = []
        for pretoken in set(chain.from_iterable(cut)).difference(self.cache):
            data = pretoken.encode()
            if data in self.whole:
                self.cache[pretoken] = self.whole[data]
            else:
                new.append((pretoken, as_characters(data)))
        encoded = self.processor.encode([characters for _, characters in new], num_threads=1)
        for (pretoken, _), ids in zip(new, encoded, strict=True):
            self.cache[pretoken] = np.array(ids, dtype="<u4").tobytes()
        return [b"".join(map(self.cache.__getitem__, pretokens)) for pretokens in cut]

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, dtype="<u4").tolist()))


def _parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Short pieces of each batch, so that a task holds the tokens of few texts at once."""
    for values in batches:
        yield from (values.slice(at, PART_ROWS) for at in range(0, len(values), PART_ROWS))
        pa.default_memory_pool().release_unused()


def encode(text: Column, model: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Packed token ids of each text, as a binary column."""

    @F.arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(model, pattern)
        for texts in _parts(batches):
            yield pa.array(codec.encode(texts.fill_null("").to_pylist()), pa.binary())

    return encoded(text)


def decode(token_ids: Column, model: bytes) -> Column:
    """The bytes that packed token ids stand for, as a binary column; null ids give null."""

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(model)
        for packed in _parts(batches):
            yield pa.array([None if ids is None else codec.decode(ids) for ids in packed.to_pylist()], pa.binary())

    return decoded(token_ids)


def round_trip(text: Column, model: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Struct of the packed ``token_ids`` of each text and the bytes they are ``decoded`` to, in one pass."""

    @F.arrow_udf("struct<token_ids:binary,decoded:binary>")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(model, pattern)
        for texts in _parts(batches):
            packed = codec.encode(texts.fill_null("").to_pylist())
            yield pa.StructArray.from_arrays(
                [pa.array(packed, pa.binary()), pa.array(map(codec.decode, packed), pa.binary())],
                ["token_ids", "decoded"])

    return coded(text)


def tokenize(docs: DataFrame, model: bytes, text: str = "text", token_ids: str = "token_ids") -> DataFrame:
    """``docs`` with the packed token ids of each text in ``token_ids`` (which replaces a column of that name)."""
    return docs.withColumn(token_ids, encode(F.col(text), model))
