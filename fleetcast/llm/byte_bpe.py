"""Byte-level BPE encoding and decoding in linear time.

Merging the lowest-ranked pair again and again is quadratic on long words.
This encoder finds the same tokens by search: an Aho-Corasick automaton lists
the longest vocabulary token that starts at every byte, and tokens are chained
from left to right, falling back to the next shorter token whenever a token
cannot follow the one before it.  Two tokens can be neighbours exactly when
merging their joined bytes gives the two tokens back, and a chain in which all
neighbours can be is the one that merging produces, so every byte position
needs to be tried once only.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Splits text into the pieces that are encoded on their own.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

#: Entries that each Python worker remembers of encoded pieces and token pairs.
MEMO_SIZE = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBpe:
    """Encoder and decoder for one table of token ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        missing = [i for i in range(256) if bytes([i]) not in ranks]
        if missing:
            raise ValueError(f"the ranks lack single bytes: {missing[:5]}")
        self._ranks = ranks
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(pattern).findall
        self._pairs: dict[int, bool] = {}
        self._pieces: dict[str, bytes] = {}
        self._automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            # a token that merging never builds cannot be part of an encoding
            if len(token) == 1 or self._merge(token) == [token]:
                self._automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self._automaton.make_automaton()

    def _merge(self, data: bytes) -> list[bytes]:
        """Plain merging, for the short strings of a token or a token pair."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranked = [self._ranks.get(a + b, 1 << 60) for a, b in zip(parts, parts[1:])]
            lowest = min(ranked)
            if lowest == 1 << 60:
                break
            at = ranked.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _adjacent(self, left: int, right: int) -> bool:
        key = left << 32 | right
        known = self._pairs.get(key)
        if known is None:
            if len(self._pairs) >= MEMO_SIZE:
                self._pairs.clear()
            a, b = self._bytes[left], self._bytes[right]
            known = self._pairs[key] = self._merge(a + b) == [a, b]
        return known

    def _encode_piece(self, data: bytes) -> list[int]:
        whole = self._ranks.get(data)
        if whole is not None:
            return [whole]
        # tokens by start, shortest first: the automaton reports them by end
        starts: list[list[tuple[int, int]]] = [[] for _ in data]
        for end, match in self._automaton.iter(data.decode("latin-1")):
            starts[end + 1 - match[0]].append(match)
        tokens: list[int] = []
        ends = [0]
        reached = bytearray(len(data) + 1)
        while ends[-1] < len(data):
            at = ends[-1]
            options = starts[at]
            while options:
                length, token = options.pop()
                if not reached[at + length] and (not tokens or self._adjacent(tokens[-1], token)):
                    reached[at + length] = 1
                    tokens.append(token)
                    ends.append(at + length)
                    break
            else:
                tokens.pop()
                ends.pop()
        return tokens

    def encode_packed(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        known, pieces = self._pieces, self._split(text)
        try:
            return b"".join(map(known.__getitem__, pieces))
        except KeyError:
            pass
        packed = []
        for piece in pieces:
            ids = known.get(piece)
            if ids is None:
                ids = np.array(self._encode_piece(piece.encode("utf-8", "replace")), "<u4").tobytes()
                if len(piece) <= 64:
                    if len(known) >= MEMO_SIZE:
                        known.clear()
                    known[piece] = ids
            packed.append(ids)
        return b"".join(packed)

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_packed(text), "<u4").tolist()

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self._bytes.__getitem__, ids))


@lru_cache(maxsize=2)
def _encoder(ranks_id: int, shared) -> ByteBpe:
    """One encoder for each broadcast table and Python worker."""
    return ByteBpe(shared.value)


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode the ids again.

    Returns one row per input row: the id column, ``token_ids`` (binary, ids as
    little-endian unsigned 32-bit integers), ``n_tokens``, ``ids_sha256`` and
    ``decoded_sha256``.  A null text counts as empty and has no tokens; other
    columns are not read.  The rank table is a fixed vocabulary file, broadcast
    once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    key = hash(frozenset(ranks.items()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(key, shared)
        for batch in batches:
            # a few hundred texts at a time bound the memory of a worker
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                packed, decoded = [], []
                for text in part.column(1):
                    ids = encoder.encode_packed(text.as_py() or "")
                    packed.append(ids)
                    decoded.append(hashlib.sha256(encoder.decode(np.frombuffer(ids, "<u4").tolist())).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(packed, pa.binary()),
                        pa.array([len(ids) // 4 for ids in packed], pa.int64()),
                        pa.array([hashlib.sha256(ids).hexdigest() for ids in packed], pa.string()),
                        pa.array(decoded, pa.string()),
                    ],
                    names=["id", "token_ids", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = picked.schema["id"].dataType.simpleString()
    return picked.mapInArrow(
        encode, f"id {kind}, token_ids binary, n_tokens long, ids_sha256 string, decoded_sha256 string"
    ).withColumnRenamed("id", id_col)
