"""Join texts by the Jaccard similarity of their word n-grams.

1. Every text gets a MinHash signature, cut into bands.  The number of bands and of
   rows per band follow from the threshold and the recall wanted.
2. Texts with equal n-gram sets become one node; only nodes go on.
3. Nodes that share a band meet in a bucket.  Texts with the same boilerplate meet
   there as well, without being similar as a whole.  So a bucket links its members only
   where their signatures are close, each to a leader near it and not to all others.
   The connected components of these links are the candidate groups.
4. Within a group all pairs are verified on the full n-gram sets, at once by matrix
   products over blocks of nodes.  A large group spans many tasks, one per pair of
   blocks, and no pair ever becomes a row.
5. Verified links give the number of partners of every text and, again by connected
   components, its class.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.llm.components import connected_components
from aerolens.llm.store import RunFolder
from aerolens.sources.tables import table_path


@dataclass(frozen=True)
class JoinSettings:
    """``recall``: least probability that a pair just at the threshold shares a band.

    A block of texts has about ``block`` texts and ``block_grams`` n-grams at most, a
    block of signatures about ``bucket_block`` nodes.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    hashes: int = 128
    block: int = 512
    block_grams: int = 2_000_000
    bucket_block: int = 4096


def choose_bands(settings: JoinSettings) -> tuple[int, int]:
    """Bands and rows per band: the longest rows that still reach the recall."""
    for rows in range(settings.hashes, 0, -1):
        bands = settings.hashes // rows
        if 1 - (1 - settings.threshold**rows) ** bands >= settings.recall:
            return bands, rows
    return settings.hashes, 1


def unequal_hashes(settings: JoinSettings) -> int:
    """How many hashes of two signatures may differ for a pair at the threshold.

    More differ with a tenth of the probability that the recall leaves for misses.
    """
    bands, rows = choose_bands(settings)
    count, reached = bands * rows, 0.0
    for unequal in range(count + 1):
        reached += math.comb(count, unequal) * (1 - settings.threshold) ** unequal * settings.threshold ** (count - unequal)
        if 1 - reached <= (1 - settings.recall) / 10:
            return unequal
    return count


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bound."""

    def __missing__(self, word: str) -> int:
        if len(self) > 100_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_WORD_HASHES = WordHashes()


def ngrams(text: str, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word n-grams, letter case aside.

    A text with fewer words than ``width`` has one n-gram of all its words; a text
    without words has none.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(_WORD_HASHES.__getitem__, words), np.uint64, len(words))
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    count = len(hashes) - width + 1
    out = hashes[:count].copy()
    for i in range(1, width):
        out ^= out >> np.uint64(31)
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += hashes[i : i + count]
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(out)


@lru_cache(maxsize=4)
def _permutations(count: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(20_240_501)
    values = random.integers(0, 1 << 32, (2, count, 1), dtype=np.uint32)
    return values[0] | np.uint32(1), values[1]


def signature(grams: np.ndarray, count: int) -> np.ndarray:
    """The MinHash signature of a set: the smallest value under each of ``count`` hash functions."""
    factor, shift = _permutations(count)
    low = np.full(count, 0xFFFFFFFF, np.uint32)
    short = (grams >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 4096):
        part = short[at : at + 4096]
        for i in range(0, len(low), 16):  # small enough to stay in the processor's cache
            np.minimum(low[i : i + 16], (part * factor[i : i + 16] + shift[i : i + 16]).min(1), out=low[i : i + 16])
    return low


def band_hashes(hashes: np.ndarray, bands: int, rows: int) -> list[int]:
    """One hash per band of a signature, different bands never being equal."""
    raw = hashes.tobytes()
    return [xxhash.xxh64_intdigest(raw[4 * rows * b : 4 * rows * (b + 1)], b) - (1 << 63) for b in range(bands)]


def sketch(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Every input row as a struct ``doc``, with a row number, the hash and size of its n-gram set, its bands and short signature.

    The short signature keeps one byte of each hash: enough to tell how many are equal.
    """
    bands, rows = choose_bands(settings)
    source = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.struct("*").alias("doc"),
        F.col("text").cast("string").alias("text"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            high, low, size, found, short = [], [], [], [], []
            for text in batch.column("text"):
                grams = ngrams(text.as_py() or "", settings.words)
                digest = xxhash.xxh128_intdigest(grams.tobytes())
                high.append((digest >> 64) - (1 << 63))
                low.append((digest & (1 << 64) - 1) - (1 << 63))
                size.append(len(grams))
                hashes = signature(grams, bands * rows)
                found.append(band_hashes(hashes, bands, rows) if len(grams) else None)
                short.append(hashes.astype(np.uint8).tobytes() if len(grams) else None)
            numbers = [pa.array(c, pa.int64()) for c in (high, low, size)]
            columns = [batch.column("row"), batch.column("doc"), *numbers, pa.array(found, pa.list_(pa.int64())), pa.array(short, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc", "high", "low", "size", "bands", "signature"])

    doc_type = source.schema["doc"].dataType.simpleString()
    return source.mapInArrow(run, f"row long, doc {doc_type}, high long, low long, size long, bands array<long>, signature binary")


def row_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[list[tuple]]:
    """The rows of each key, without it.  The first ``keys`` columns are the key, by which rows are sorted."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for _, group in groupby(rows, itemgetter(*range(keys))):
        yield [row[keys:] for row in group]


def in_block_pairs(rows: DataFrame, blocks: Column, own: bool) -> DataFrame:
    """Deal the nodes of every group into blocks, and hand each block to all its pairs with others.

    With ``own`` a block is a pair with itself too; without, only if it is the group's only one.
    """
    dealt = rows.withColumn("blocks", blocks.cast("int")).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    if not own:
        others = F.when(F.col("blocks") > 1, F.array_remove(others, F.col("block"))).otherwise(others)
    return (
        dealt.withColumn("other", F.explode(others))
        .withColumn("lower", F.least("block", "other"))
        .withColumn("upper", F.greatest("block", "other"))
    )


def leaders(signatures: np.ndarray, unequal: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from members of a bucket to leaders that connect all with up to ``unequal`` differing hashes.

    The first member left leads.  Those very near to it need no leader any more; those
    up to ``unequal`` hashes farther are linked to it too, as they may be similar to one
    of the former.  The number of differing hashes is a distance, so no such pair is missed.
    Leaders with a member in common are merged, so each member has one link at most.
    """
    near = unequal // 3
    left = first = np.arange(len(signatures))
    while len(left) > 1:
        distance = np.count_nonzero(signatures[left] != signatures[left[0]], axis=1)
        linked = left[distance <= near + unequal]
        if len(linked) > 1:
            merged = np.zeros(len(first), bool)
            merged[first[linked]] = True
            first = np.where(merged[first], merged.argmax(), first)
        left = left[distance > near]
    members = np.flatnonzero(first != np.arange(len(first)))
    return members, first[members]


def close_links(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Links (a, b) between nodes of one bucket with close signatures.  Rows are sorted by their first three columns."""
    unequal = unequal_hashes(settings)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for rows in row_groups(batches, 3):
            nodes, signatures = zip(*rows)
            ids = np.array(nodes, np.int64)
            member, leader = leaders(np.frombuffer(b"".join(signatures), np.uint8).reshape(len(ids), -1), unequal)
            a.append(ids[member])
            b.append(ids[leader])
            if len(a) >= 4096:
                yield pa.RecordBatch.from_pydict({"a": np.concatenate(a), "b": np.concatenate(b)})
                a, b = [], []
        if a:
            yield pa.RecordBatch.from_pydict({"a": np.concatenate(a), "b": np.concatenate(b)})

    return members.mapInArrow(run, "a long, b long")


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """The number of common elements of every two sets of distinct values."""
    n = len(sets)
    values = np.concatenate(sets)
    _, column, count = np.unique(values, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    common = count > 1  # an element of one set alone is never shared
    owner, column = owner[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((n, n), np.float64)  # the threshold is compared with these counts, so they must not be rounded
    width = 4096
    for at in range(0, int(common.sum()), width):
        a, b = np.searchsorted(column, (at, at + width))
        present = np.zeros((n, width), np.float32)
        present[owner[a:b], column[a:b] - at] = 1
        shared += present @ present.T
    return shared


def verify_block(sets: list[np.ndarray], side: np.ndarray, copies: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Partners of every node and the first node it is connected to.

    ``side`` is -1 or 1 for nodes of two blocks, of which only pairs across count, and 0
    for those of a single one.
    """
    sizes = np.array([len(s) for s in sets], np.float64)
    shared = shared_counts(sets)
    linked = shared * (1 + threshold) >= threshold * (sizes[:, None] + sizes) - 1e-6
    linked &= side[:, None] + side == 0
    np.fill_diagonal(linked, False)
    partners = linked @ copies
    first = np.arange(len(sets))
    while True:
        lower = np.minimum(first, np.where(linked, first, len(sets)).min(1))
        if (lower == first).all():
            return partners, first
        first = lower


def verified_links(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Verify the pairs of every block.  Rows are sorted by their first three columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_groups(batches, 3):
            nodes, side, copies, texts = zip(*rows)
            sets = [ngrams(t, settings.words) for t in texts]
            partners, first = verify_block(sets, np.array(side), np.array(copies, np.int64), settings.threshold)
            ids = np.array(nodes, np.int64)
            yield pa.RecordBatch.from_pydict({"node": ids, "partners": partners.astype(np.int64), "first": ids[first]})

    return members.mapInArrow(run, "node long, partners long, first long")


def join_similar(spark: SparkSession, docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Similarity classes of all rows of ``docs``.

    Returns one row per input row: ``doc`` (the input row as a struct), ``row`` (its
    number), ``class_id`` (the smallest ``doc_id`` of its class), ``first_row`` (the
    class's row with that id) and ``n_links`` (how many other rows reach the
    threshold with it).  Repeated rows and equal texts link to each other.  Null and
    empty texts link to nothing and are classes of their own.
    """
    run = RunFolder(spark, "similar")
    sketched = run.table(sketch(docs, settings), "sketched")
    sets = run.table(
        sketched.where("bands is not null")
        .groupBy("high", "low")
        .agg(
            F.min("row").alias("node"),
            F.count("*").alias("copies"),
            F.first("size").alias("size"),
            F.min(F.struct(F.col("doc.doc_id").cast("long").alias("doc_id"), "row")).alias("smallest"),
        ),
        "sets",
    )
    nodes = sets.select("node", "copies", "size")
    entries = run.table(
        sketched.select("row", "bands").join(nodes, F.col("row") == F.col("node")).select("node", F.explode("bands").alias("bucket")),
        "entries",
    )
    buckets = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    signatures = sketched.select(F.col("row").alias("node"), "signature")
    met = in_block_pairs(entries.join(buckets, "bucket"), F.ceil(F.col("n") / settings.bucket_block), own=False)
    key = ["bucket", "lower", "upper"]
    met = met.select(*key, "node").join(signatures, "node").select(*key, "node", "signature")
    edges = close_links(met.repartition(*key).sortWithinPartitions(*key), settings)
    groups = run.table(connected_components(run, edges, "candidates"), "groups").join(nodes, "node")

    blocks = F.ceil(F.greatest(F.count("*") / settings.block, F.sum("size") / settings.block_grams))
    placed = in_block_pairs(groups.join(groups.groupBy("root").agg(blocks.alias("needed")), "root"), F.col("needed"), own=True)
    key = ["root", "lower", "upper"]
    members = placed.select(*key, "node", F.signum(F.col("block") - F.col("other")).cast("int").alias("side"), "copies").join(
        sketched.select(F.col("row").alias("node"), F.col("doc.text").cast("string").alias("text")), "node"
    )
    members = members.select(*key, "node", "side", "copies", "text")
    links = run.table(verified_links(members.repartition(*key).sortWithinPartitions(*key), settings), "links")

    joined = links.where("first <> node").select(F.col("node").alias("a"), F.col("first").alias("b"))
    roots = connected_components(run, joined, "classes")
    partners = links.groupBy("node").agg(F.sum("partners").alias("partners"))
    classed = run.table(
        sets.join(roots, "node", "left")
        .join(partners, "node", "left")
        .select(
            "high", "low", "smallest", F.coalesce("root", "node").alias("root"),
            (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        ),
        "classed",
    )
    first = classed.groupBy("root").agg(F.min("smallest").alias("first"))
    known = classed.join(first, "root").select("high", "low", "first", "n_links")
    return (
        sketched.select("row", "doc", "high", "low")
        .join(known, ["high", "low"], "left")
        .select(
            "row",
            "doc",
            F.when(F.col("first").isNull(), F.col("doc.doc_id").cast("long")).otherwise(F.col("first.doc_id")).alias("class_id"),
            F.coalesce("first.row", "row").alias("first_row"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
    )


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """One row per similarity class, the one with the smallest ``doc_id``, all columns unchanged."""
    return join_similar(spark, docs, settings).where("row = first_row").select("doc.*")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similarity class and number of similar documents of every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return join_similar(spark, docs).select(F.col("doc.doc_id").alias("doc_id"), "class_id", "n_links")
