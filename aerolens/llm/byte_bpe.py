"""Byte-level BPE encoding and decoding with a segment tree of pair ranks.

A piece of text starts as single bytes.  Merging always takes the neighbouring
pair of lowest rank, the leftmost on a tie.  A segment tree over the byte
positions holds each live pair's ``(rank, position)``; its root is the next merge,
and a merge changes three leaves: the merged token's pair, its left neighbour's
and the one of the token that went.  So a piece of n bytes takes O(n log n) steps,
however long it is.

Many short pieces are merged side by side: their trees are the columns of one
array, and every step merges one pair in each of them.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.llm.pieces import SPLIT_PATTERN, PieceCoder, unpack
from aerolens.llm.vocabularies import vocabulary_path
from aerolens.sources.tables import table_path

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SIDE_BY_SIDE_BYTES = 64
NO_PAIR = np.int64(1) << 62
_POSITION_BITS = 32


class BytePairEncoder:
    """Encodes pieces by merge ranks and decodes ids; ``ranks`` maps tokens to ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.names = [str(i) for i in range(len(self.tokens))]
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {
            ranks[token[:i]] << _POSITION_BITS | ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.pairs = pairs
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece, packed as little-endian unsigned 32-bit integers."""
        out: list[bytes] = [b""] * len(pieces)
        by_size: dict[int, list[int]] = {}
        raw = [p.encode() for p in pieces]
        for i, piece in enumerate(raw):
            if (whole := self.ranks.get(piece)) is not None:
                out[i] = whole.to_bytes(4, "little")
            elif len(piece) > SIDE_BY_SIDE_BYTES:
                out[i] = np.array(self.merge_one(piece), "<u4").tobytes()
            else:
                by_size.setdefault(1 << (len(piece) - 1).bit_length(), []).append(i)
        for size, members in by_size.items():
            for at in range(0, len(members), 4096):
                chunk = members[at : at + 4096]
                for i, ids in zip(chunk, self.merge_many([raw[i] for i in chunk], size)):
                    out[i] = ids
        return out

    def merge_one(self, piece: bytes) -> list[int]:
        """Merge one piece of any length."""
        n = len(piece)
        size = 1 << (n - 1).bit_length()
        token: list[int] = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        pairs, none = self.pairs, int(NO_PAIR)

        def leaf(i: int) -> int:
            j = after[i]
            rank = pairs.get(token[i] << _POSITION_BITS | token[j]) if j < n else None
            return none if rank is None else rank << _POSITION_BITS | i

        tree = [none] * size + [leaf(i) for i in range(n)] + [none] * (size - n)
        for i in range(size - 1, 0, -1):
            tree[i] = min(tree[2 * i], tree[2 * i + 1])

        def update(i: int, value: int) -> None:
            i += size
            tree[i] = value
            while i > 1:
                i >>= 1
                low = min(tree[2 * i], tree[2 * i + 1])
                if tree[i] == low:
                    break
                tree[i] = low

        while tree[1] != none:
            i, rank = tree[1] & 0xFFFFFFFF, tree[1] >> _POSITION_BITS
            gone = after[i]
            token[i], after[i] = rank, after[gone]
            token[gone] = -1
            if after[i] < n:
                before[after[i]] = i
            update(gone, none)
            update(i, leaf(i))
            if before[i] >= 0:
                update(before[i], leaf(before[i]))
        return [t for t in token if t >= 0]

    def _leaves(self, left: np.ndarray, right: np.ndarray, position: np.ndarray) -> np.ndarray:
        key = left << _POSITION_BITS | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        found = (self.pair_keys[at] == key) & (right >= 0) & (left >= 0)
        return np.where(found, self.pair_ranks[at] << _POSITION_BITS | position, NO_PAIR)

    def merge_many(self, pieces: list[bytes], size: int) -> list[bytes]:
        """Merge pieces of at most ``size`` bytes (a power of two), one column each."""
        count = len(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, count)
        raw = np.frombuffer(b"".join(p.ljust(size, b"\0") for p in pieces), np.uint8).reshape(count, size)
        rows = np.arange(size + 1)[:, None]
        # Row ``size`` stands for "past the end" and keeps the token -1.
        token = np.full((size + 1, count), -1, np.int64)
        token[:size] = np.where(rows[:size] < lengths, self.byte_ids[raw.T], -1)
        after = np.where(rows + 1 < lengths, rows + 1, size)
        before = np.where(rows > 0, rows - 1, size) + np.zeros(count, np.int64)
        tree = np.full((2 * size, count), NO_PAIR, np.int64)
        tree[size : 2 * size - 1] = self._leaves(token[: size - 1], token[1:size], rows[: size - 1])
        for i in range(size - 1, 0, -1):
            np.minimum(tree[2 * i], tree[2 * i + 1], out=tree[i])

        def update(position: np.ndarray, value: np.ndarray, column: np.ndarray) -> None:
            node = position + size
            tree[node, column] = value
            while node[0] > 1:
                node = node >> 1
                tree[node, column] = np.minimum(tree[2 * node, column], tree[2 * node + 1, column])

        column = np.flatnonzero(tree[1] != NO_PAIR)
        while len(column):
            root = tree[1, column]
            i, rank = root & 0xFFFFFFFF, root >> _POSITION_BITS
            gone = after[i, column]
            following = after[gone, column]
            token[i, column], token[gone, column] = rank, -1
            after[i, column], before[following, column] = following, i
            update(gone, np.full(len(column), NO_PAIR), column)
            update(i, self._leaves(rank, token[following, column], i), column)
            left = before[i, column]
            has_left = left < size
            left, i, rank, column_left = left[has_left], i[has_left], rank[has_left], column[has_left]
            if len(left):
                update(left, self._leaves(token[left, column_left], rank, left), column_left)
            column = column[tree[1, column] != NO_PAIR]

        kept = token[:size].T >= 0
        ends = (np.cumsum(kept.sum(1)) * 4).tolist()
        packed = token[:size].T[kept].astype("<u4").tobytes()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def rank_coder(path: str) -> tuple[BytePairEncoder, PieceCoder]:
    """The encoder of a rank file (base64 token and rank per line), once per process."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoder = BytePairEncoder(ranks)
    return encoder, PieceCoder(SPLIT_PATTERN, encoder.encode_pieces)


def encode_texts(docs: DataFrame, ranks_path: str, keep_ids: bool = True) -> DataFrame:
    """Token ids of every whole text, and a digest of the text decoded from them.

    Returns ``doc_id``, ``ids`` (array, only with ``keep_ids``), ``n_tokens``,
    ``ids_sha256`` (of the decimal ids joined by commas) and ``decoded_sha256``.
    One row per input row, repeated rows included; a null or empty text has no
    tokens.  Other columns are ignored, whatever their names.
    """
    fields = [
        pa.field("doc_id", pa.int64()),
        pa.field("ids", pa.list_(pa.int32())),
        pa.field("n_tokens", pa.int64()),
        pa.field("ids_sha256", pa.string()),
        pa.field("decoded_sha256", pa.string()),
    ]
    types = "doc_id long, ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string"
    if not keep_ids:
        fields.pop(1)
        types = types.replace("ids array<int>, ", "")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, coder = rank_coder(ranks_path)
        names = encoder.names.__getitem__
        for batch in batches:
            rows = []
            for packed in coder.encode_all(t.as_py() for t in batch.column("text")):
                ids = unpack(packed).tolist()
                sha = hashlib.sha256(",".join(map(names, ids)).encode()).hexdigest()
                row = (len(ids), sha, hashlib.sha256(encoder.decode(ids)).hexdigest())
                rows.append((ids, *row) if keep_ids else row)
            columns = zip(*rows) if rows else [[] for _ in fields[1:]]
            arrays = [pa.array(list(c), f.type) for c, f in zip(columns, fields[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], schema=pa.schema(fields))

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return source.mapInArrow(run, types)


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents; per document the token count and both digests."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return encode_texts(docs, vocabulary_path(RANKS_FILE), keep_ids=False)
