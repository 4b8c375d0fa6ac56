"""Pack tokenized documents into sequences by vector best-fit.

A piece of a document takes three resources of a sequence: tokens, one place for a
document, and attention work (the square of its length).  All three follow from the
piece's length, so pieces of equal length are interchangeable and the packing needs
only the number of pieces of each length.  That histogram has at most as many rows
as a sequence has tokens, however large the corpus is.

The packing fills one sequence at a time.  Of the lengths that fit within every
residual capacity it takes the one whose demand, as a vector, leaves the smallest
weighted residual norm, or has the largest weighted dot product with the residual.
The finished sequence is a pattern, applied as often as the remaining pieces allow.
Pieces then get their places from their rank among the pieces of equal length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolens.llm.store import RunFolder
from aerolens.llm.vocabularies import library_coder, vocabulary_path
from aerolens.sources.tables import table_path

VOCABULARY = "word_bpe_49k.json"
END_ID = 0
RANK_GROUP = 200_000

PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids_crc32 long"


@dataclass(frozen=True)
class Capacity:
    """What a sequence holds.  By default only its tokens limit it."""

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.05, 0.05)
    rule: str = "norm"

    @property
    def limits(self) -> np.ndarray:
        return np.array(
            [self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], np.float64
        )


def plan_patterns(counts: dict[int, int], capacity: Capacity) -> list[tuple[int, int, int, int, int, int]]:
    """Sequences for the pieces counted per length.

    Returns rows (length, first rank, copies per sequence, first sequence, offset of
    the first copy, times): pieces of that length from that rank on go to ``times``
    sequences in turn, so many copies into each.
    """
    lengths = np.array(sorted(counts), np.int64)
    left = np.array([counts[x] for x in lengths.tolist()], np.int64)
    used = np.zeros_like(left)
    limits = capacity.limits
    demand = np.stack([lengths, np.ones_like(lengths), lengths**2], 1) / limits
    if (demand > 1 + 1e-12).any():
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    weights = np.array(capacity.weights)
    rows, sequence = [], 0
    while (left > 0).any():
        residual, taken = np.ones(3), np.zeros_like(left)
        while True:
            fits = np.flatnonzero((left > taken) & (demand <= residual + 1e-12).all(1))
            if not len(fits):
                break
            if capacity.rule == "norm":
                best = fits[np.argmin(((residual - demand[fits]) ** 2 * weights).sum(1))]
            else:
                best = fits[np.argmax((residual * demand[fits] * weights).sum(1))]
            taken[best] += 1
            residual = residual - demand[best]
        members = np.flatnonzero(taken)
        times = int((left[members] // taken[members]).min())
        offset = 0
        for m in members.tolist():
            copies = int(taken[m])
            rows.append((int(lengths[m]), int(used[m]), copies, sequence, offset, times))
            offset += copies * int(lengths[m])
        used[members] += taken[members] * times
        left[members] -= taken[members] * times
        sequence += times
    return rows


def cut_documents(docs: DataFrame, vocabulary: str, tokens: int, end_id: int = END_ID) -> DataFrame:
    """Encode whole texts, close each with the end id and cut those over ``tokens``.

    One row per piece with its place in the document and the crc32 of its ids.  A
    null or empty text is one piece of one id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = library_coder(vocabulary, words=True)
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            keys: list[int | None] = []
            pieces: list[tuple[int, int, int, int]] = []
            for key, ids in zip(
                batch.column("doc_id").to_pylist(), coder.encode_all(t.as_py() for t in batch.column("text"))
            ):
                ids += end
                for number, at in enumerate(range(0, len(ids), 4 * tokens)):
                    part = ids[at : at + 4 * tokens]
                    keys.append(key)
                    pieces.append((number, at // 4, len(part) // 4, zlib.crc32(part)))
            number, start, length, crc = np.array(pieces, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": pa.array(keys, pa.int64()),
                    "piece": number.astype(np.int32),
                    "start": start,
                    "length": length,
                    "ids_crc32": crc,
                }
            )

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return source.mapInArrow(run, PIECE_COLUMNS)


def pack_pieces(pieces: DataFrame, capacity: Capacity = Capacity(), rank_group: int = RANK_GROUP) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset``; ``pieces`` must be a stored table.

    Pieces of one length are ranked within groups by hash and the groups' sizes
    added up, so that the most common length is never ranked in one task.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    groups = 1 + sum(counts.values()) // rank_group
    rows = np.array(sorted(plan_patterns(counts, capacity)), np.int64).reshape(-1, 6)
    keys = rows[:, 0] << 40 | rows[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy().astype(np.int64) for c in ("length", "rank"))
            row = rows[np.searchsorted(keys, length << 40 | rank, side="right") - 1]
            turn, copy = np.divmod(rank - row[:, 1], row[:, 2])
            columns = {c: batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")}
            columns["sequence_id"] = row[:, 3] + turn
            columns["offset"] = row[:, 4] + copy * length
            yield pa.RecordBatch.from_pydict(columns)

    identity = ["doc_id", "piece", "start", "ids_crc32"]
    grouped = pieces.withColumn("bucket", F.pmod(F.xxhash64(*identity), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        grouped.groupBy("length", "bucket")
        .count()
        .select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    )
    within = Window.partitionBy("length", "bucket").orderBy(*identity)
    ranked = (
        grouped.withColumn("within", F.row_number().over(within) - 1)
        .join(firsts, ["length", "bucket"])
        .withColumn("rank", F.col("first") + F.col("within"))
        .select(*identity, "length", "rank")
    )
    return ranked.mapInArrow(place, f"{PIECE_COLUMNS}, sequence_id long, offset long")


def pack_documents(spark: SparkSession, docs: DataFrame, vocabulary: str, capacity: Capacity = Capacity()) -> DataFrame:
    """Tokenize, cut and pack documents.

    Every input row is packed, repeated rows too; columns other than ``doc_id`` and
    ``text`` are ignored.  No documents give no rows.
    """
    run = RunFolder(spark, "packing")
    return pack_pieces(run.table(cut_documents(docs, vocabulary, capacity.tokens), "pieces"), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return pack_documents(spark, docs, vocabulary_path(VOCABULARY))
