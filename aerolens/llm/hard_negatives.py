"""Mine hard negatives: rows of another label that score just below a positive.

The vectors are indexed by an inverted multi-index.  Each half of a vector goes to the
nearest entry of a codebook of its own, and the two entries name the row's cell.  A cell's
score with an anchor is bounded by the sum of two half scores, each the score with the
codebook entry plus what its radius can add.  So an anchor visits cells in falling order of
their bounds, taken from a heap over two sorted lists, without looking at all of them.

A search asks for the best rows within windows of scores.  It visits cells in two rounds.
The first opens the best few; the scores found there certify a window once it is full and
no cell left can hold better.  The second round opens the cells that can.  Both rounds send
anchors to the cells they visit, and never one cell to several places.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolens.llm.store import RunFolder
from aerolens.llm.vector_search import quantised

SCALE = 256
ANCHOR_STEP = 100
#: The codebooks are fitted on about this many rows; all rows are indexed.
SAMPLE_ROWS = 20_000
CELL_ROWS, LARGEST_CODEBOOK = 2048, 256
#: Rows of a cell in one place.
PART_ROWS = 16_384
#: The first round opens cells until they hold this many rows.
FIRST_ROWS = 4096

LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
_ANCHOR = "vec_id long, label long, codes array<long>, windows array<struct<lo: long, hi: long>>"


def matrix(codes: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    if isinstance(codes, pa.ChunkedArray):
        codes = codes.combine_chunks()
    lengths = np.diff(codes.offsets.to_numpy())
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = codes.flatten().to_numpy()
    return out


def fit_codebook(rows: np.ndarray, size: int, rounds: int = 10) -> np.ndarray:
    """Cluster centres of the rows by k-means; always ``size`` of them, some perhaps equal."""
    dice = np.random.default_rng(7)
    centres = rows[dice.choice(len(rows), size, replace=len(rows) < size)].astype(np.float64)
    for _ in range(rounds):
        nearest = nearest_entry(rows, centres)[0]
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        counts = np.bincount(nearest, minlength=size)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def nearest_entry(rows: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of every row and the distance from it."""
    rows = rows.astype(np.float64)
    nearest = np.argmin(np.square(centres).sum(1) - 2 * rows @ centres.T, axis=1)
    return nearest, np.sqrt(np.square(rows - centres[nearest]).sum(1))


def cells_by_bound(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """Pairs of entries in falling order of the sum of their half bounds.

    Both lists are sorted; the heap holds only pairs whose better neighbours are out.
    """
    a, b = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    heap = [(-(first[a[0]] + second[b[0]]), 0, 0)]
    while heap:
        bound, i, j = heapq.heappop(heap)
        yield -bound, int(a[i]), int(b[j])
        if j + 1 < len(b):
            heapq.heappush(heap, (-(first[a[i]] + second[b[j + 1]]), i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-(first[a[i + 1]] + second[b[0]]), i + 1, 0))


@dataclass
class MultiIndex:
    """The codebooks, their radii and the cells' sizes; at most ``LARGEST_CODEBOOK`` squared cells."""

    width: int
    halves: tuple[np.ndarray, np.ndarray]
    radii: tuple[np.ndarray, np.ndarray] = field(default_factory=tuple)
    counts: np.ndarray | None = None

    @property
    def parts(self) -> np.ndarray:
        """How many parts each cell has."""
        return -(-self.counts // PART_ROWS)

    def split(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[:, : self.width // 2], vectors[:, self.width // 2 :]

    def bounds(self, anchors: np.ndarray) -> list[np.ndarray]:
        """Per half, the most that each codebook entry's rows can add to each anchor's score."""
        return [
            half @ centres.T + np.sqrt(np.square(half.astype(np.float64)).sum(1))[:, None] * radii
            for half, centres, radii in zip(self.split(anchors), self.halves, self.radii)
        ]


def build_index(run: RunFolder, vectors: DataFrame) -> tuple[MultiIndex, DataFrame]:
    """Index all rows of ``vectors``, a stored table of ``vec_id``, ``label`` and ``codes``.

    Also returns the rows with their ``part``, a piece of a cell of bounded size.
    """
    n, width = vectors.agg(F.count("*"), F.max(F.size("codes"))).first()
    width = max(2, width or 0)
    size = int(min(LARGEST_CODEBOOK, max(4, np.ceil(np.sqrt(n / CELL_ROWS)))))
    sample = vectors.select("codes").sample(min(1.0, SAMPLE_ROWS / max(1, n)), seed=7).toArrow()
    rows = matrix(sample.column("codes"), width) if sample.num_rows else np.zeros((1, width), np.int64)
    index = MultiIndex(width, (fit_codebook(rows[:, : width // 2], size), fit_codebook(rows[:, width // 2 :], size)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            found = [nearest_entry(h, c) for h, c in zip(index.split(matrix(batch.column("codes"), width)), index.halves)]
            (i, first), (j, second) = found
            added = {"cell": i * size + j, "number": np.arange(number, number + len(i)), "first": first, "second": second}
            number += len(i)
            yield pa.RecordBatch.from_pydict({**{c: batch.column(c) for c in batch.schema.names}, **added})

    schema = "vec_id long, label long, codes array<long>, cell long, number long, first double, second double"
    placed = run.table(vectors.mapInArrow(assign, schema), "cells")
    cells = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("first").alias("first"), F.max("second").alias("second")).toArrow()
    cell = cells.column("cell").to_numpy()
    index.counts = np.zeros(size * size, np.int64)
    index.counts[cell] = cells.column("n").to_numpy()
    radii = np.zeros((2, size))
    np.maximum.at(radii[0], cell // size, cells.column("first").to_numpy())
    np.maximum.at(radii[1], cell % size, cells.column("second").to_numpy())
    index.radii = tuple(radii)
    # A row per cell, so there are no more than the codebooks allow.
    places = list(zip(range(size * size), index.parts.tolist(), (np.cumsum(index.parts) - index.parts).tolist()))
    cells = run.spark.createDataFrame(places, "cell long, parts long, first_part long")
    placed = placed.join(cells, "cell").withColumn("part", F.col("first_part") + F.col("number") % F.col("parts"))
    return index, placed.select("part", "vec_id", "label", "codes")


def visits(index: MultiIndex, anchors: DataFrame) -> DataFrame:
    """Send anchors to the parts of the cells they have to open.

    With a ``floor`` these are the cells that can reach this score, without those of the
    first round; a null floor asks for the first round.
    """
    size, counts, parts = len(index.halves[0]), index.counts, index.parts
    firsts = np.cumsum(parts) - parts

    def opened(first: np.ndarray, second: np.ndarray, floor: int | None) -> Iterator[int]:
        seen = 0
        for bound, i, j in cells_by_bound(first, second):
            # A little slack keeps rounding from closing a cell on the bound.
            if floor is not None and bound + 1e-6 * (1 + abs(bound)) < floor:
                return
            if (seen < FIRST_ROWS) == (floor is None):
                cell = i * size + j
                yield from range(firsts[cell], firsts[cell] + parts[cell])
            elif floor is None:
                return
            seen += counts[i * size + j]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = index.bounds(matrix(batch.column("codes"), index.width))
            for at, floor in enumerate(batch.column("floor").to_pylist()):
                found = np.fromiter(opened(first[at], second[at], floor), np.int64)
                if len(found):
                    anchor = batch.select(["vec_id", "label", "codes", "windows"]).take(np.full(len(found), at))
                    yield pa.RecordBatch.from_arrays([pa.array(found), *anchor.columns], ["part", *anchor.schema.names])

    return anchors.select("vec_id", "label", "codes", "windows", "floor").mapInArrow(run, f"part long, {_ANCHOR}")


class PartRows:
    """The rows of one part, by ascending id, so that equal scores keep that order."""

    def __init__(self, batches: list[pa.RecordBatch], width: int):
        table = pa.Table.from_batches(batches)
        ids = table.column("vec_id").to_numpy()
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels = ids[order], table.column("label").to_numpy()[order]
        self.codes = matrix(table.column("codes"), width)[order]
        self.repeated = bool((self.ids[1:] == self.ids[:-1]).any())

    def best(self, anchors: pa.RecordBatch, width: int, same_label: bool, k: int) -> Iterator[tuple[int, int, int, int]]:
        """Anchor, window, row and score of the k best rows in every window of every anchor."""
        codes = matrix(anchors.column("codes"), width)
        # Doubles hold these sums exactly up to 2^53; larger components need integers.
        largest = float(np.abs(codes).max(initial=0)) * float(np.abs(self.codes).max(initial=0)) * width
        kind = np.float64 if largest < 2**53 else np.int64
        scores = (codes.astype(kind) @ self.codes.T.astype(kind)).astype(np.int64)
        for at, (anchor, label, windows) in enumerate(zip(*(anchors.column(c).to_pylist() for c in ("vec_id", "label", "windows")))):
            own = scores[at]
            low, high = min(w["lo"] for w in windows), max(w["hi"] for w in windows)
            fits = ((self.labels == label) == same_label) & (own >= low) & (own <= high) & (self.ids != anchor)
            rows = np.flatnonzero(fits)
            rows = rows[np.argsort(-own[rows], kind="stable")]
            if self.repeated:
                rows = rows[np.sort(np.unique(self.ids[rows], return_index=True)[1])]
            falling = -own[rows]
            for number, window in enumerate(windows):
                start = int(np.searchsorted(falling, -window["hi"])) if window["hi"] < HIGHEST else 0
                for row in rows[start : start + k].tolist():
                    if own[row] >= window["lo"]:
                        yield anchor, number, int(self.ids[row]), int(own[row])


def open_parts(index: MultiIndex, indexed: DataFrame, visitors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The k best rows that every anchor's windows find in each part it visits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, rows = None, [], None
        for batch in batches:
            keys = batch.column("part").to_numpy() * 2 + batch.column("anchor").to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(np.diff(keys, prepend=-1, append=-1))
            for start, stop in zip(edges[:-1].tolist(), edges[1:].tolist()):
                piece = batch.slice(start, stop - start)
                if int(keys[start]) // 2 != part:
                    part, held, rows = int(keys[start]) // 2, [], None
                if not keys[start] % 2:
                    held.append(piece.select(["vec_id", "label", "codes"]))
                    continue
                rows = rows or PartRows(held, index.width)
                for at in range(0, piece.num_rows, 256):
                    found = list(rows.best(piece.slice(at, 256), index.width, same_label, k))
                    columns = np.array(found, np.int64).reshape(-1, 4).T
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["anchor_id", "place", "vec_id", "score"])

    stored = indexed.select("part", F.lit(False).alias("anchor"), "vec_id", "label", "codes", F.lit(None).cast("array<struct<lo: long, hi: long>>").alias("windows"))
    arriving = visitors.select("part", F.lit(True).alias("anchor"), "vec_id", "label", "codes", "windows")
    together = stored.unionByName(arriving).repartition("part").sortWithinPartitions("part", "anchor")
    return together.mapInArrow(run, "anchor_id long, place long, vec_id long, score long")


def best_in_windows(
    run: RunFolder, index: MultiIndex, indexed: DataFrame, anchors: DataFrame, same_label: bool, k: int, name: str
) -> DataFrame:
    """The k best rows of the anchor's label, or of other labels, in each of its windows.

    ``anchors`` is a stored table of ``vec_id``, ``label``, ``codes`` and ``windows``.  Returns
    ``anchor_id``, ``place`` (of the window), ``rank``, ``vec_id`` and ``score``.
    """
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")

    def ranked(found: DataFrame) -> DataFrame:
        best = found.groupBy("anchor_id", "place", "vec_id").agg(F.max("score").alias("score"))
        return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    opening = visits(index, anchors.withColumn("floor", F.lit(None).cast("long")))
    first = run.table(ranked(open_parts(index, indexed, opening, same_label, k)), f"{name}-first")
    full = first.where(F.col("rank") == k).select(F.col("anchor_id").alias("vec_id"), "place", F.col("score").alias("reached"))
    floors = (
        anchors.select("vec_id", F.posexplode("windows").alias("place", "window"))
        .join(full.withColumn("place", F.col("place").cast("int")), ["vec_id", "place"], "left")
        .groupBy("vec_id")
        .agg(F.min(F.coalesce("reached", "window.lo")).alias("floor"))
    )
    rest = open_parts(index, indexed, visits(index, anchors.join(floors, "vec_id")), same_label, k)
    return run.table(ranked(first.drop("rank").unionByName(rest)), name)


def mine_hard_negatives(
    spark: SparkSession,
    vectors: DataFrame,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    anchor_step: int = ANCHOR_STEP,
) -> DataFrame:
    """For every anchor and each of its best positives, the best negatives that score close below.

    Anchors are the rows whose ``vec_id`` is divisible by ``anchor_step``.  Scores are inner
    products of vectors quantised to integers; equal scores go to the smaller id.  Positives
    are other rows of the anchor's label, negatives rows of other labels whose score lies
    between ``least_percent`` percent of the positive's and the positive's.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are ignored.  Rows
    with a null id, label or vector, an empty vector, or null or non-finite components take
    no part.  A repeated id counts once, with its best score; as an anchor it has the smallest
    of its labels and vectors.  Anchors without positives or negatives give no rows.
    """
    run = RunFolder(spark, "hard-negatives")
    codes = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        quantised(F.col("embedding"), SCALE).alias("codes"),
    ).where("vec_id is not null and label is not null and codes is not null")
    stored = run.table(codes, "codes")
    index, indexed = build_index(run, stored)

    everything = F.array(F.struct(F.lit(LOWEST).alias("lo"), F.lit(HIGHEST).alias("hi")))
    chosen = F.min(F.struct("label", "codes")).alias("own")
    anchors = run.table(
        stored.where(F.col("vec_id") % anchor_step == 0)
        .groupBy("vec_id")
        .agg(chosen)
        .select("vec_id", "own.label", "own.codes", everything.alias("windows")),
        "anchors",
    )
    near = best_in_windows(run, index, indexed, anchors, True, positives, "positives").select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    # The smallest whole score that reaches the percentage.
    window = F.struct(F.expr(f"-floor(-{least_percent} * positive_score / 100D)").alias("lo"), F.col("positive_score").alias("hi"))
    asked = (
        near.where(F.col("positive_score") >= 0)
        .groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(F.sort_array(F.collect_set(window)).alias("windows"))
    )
    below = run.table(anchors.drop("windows").join(asked, "vec_id"), "windows")
    found = best_in_windows(run, index, indexed, below, False, negatives, "negatives")
    score_of = below.select(F.col("vec_id").alias("anchor_id"), F.posexplode("windows").alias("place", "window")).select(
        "anchor_id", F.col("place").cast("long").alias("place"), F.col("window.hi").alias("positive_score")
    )
    return (
        near.join(score_of, ["anchor_id", "positive_score"])
        .join(found, ["anchor_id", "place"])
        .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
    )
