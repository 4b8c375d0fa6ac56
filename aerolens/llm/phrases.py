"""Mine word phrases that occur together more often than their parts suggest.

Texts are parsed into overlapping chunks that start at trigger words, picked by a hash.
So equal passages give equal chunks wherever they stand, and copies collapse into one
dictionary entry with its frequency.  Phrases are counted inside the distinct chunks,
weighted by frequency.  Neighbouring chunks share as many words as a phrase can reach
over; one that starts in the shared words counts for the later chunk alone.

A phrase is never more frequent than the shorter ones inside it.  Before phrases are
written out, counts over 64-bit hashes therefore leave out the words, then the pairs,
then the triples that are too rare.  Each count's outcome is a bitmap of fixed size;
hashes that meet in it only let a rare phrase through to the exact count that follows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolens.llm.store import RunFolder
from aerolens.sources.tables import table_path

LONGEST = 4
LEAST_COUNT = 30
TOP = 2000
SCALE = 2_000_000
#: A shorter phrase goes if a longer one around it has at least this many percent of its occurrences.
COVERED_PERCENT = 80

#: One word in so many starts a chunk; without one, a chunk starts after this many words at the latest.
TRIGGER_STEP, LONGEST_CHUNK = 32, 256
WORDS_AT_ONCE = 1_000_000
FILTER_BITS = 26
#: The strongest phrases of a language are first picked within so many groups.
RANK_GROUPS = 64

BREAK = b"\n"
_SHARED = LONGEST - 1
_LETTERS = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\r\x0b\x0c", b"abcdefghijklmnopqrstuvwxyz " + BREAK * 9
)


def text_chunks(text: bytes) -> Iterator[bytes]:
    """The chunks of a UTF-8 text: words and breaks between pieces, joined by spaces."""
    words = list(filter(None, text.translate(_LETTERS).replace(BREAK, b" \n ").split(b" ")))
    if not words:
        return
    start, n = 0, len(words)
    words += [BREAK] * _SHARED
    for at, word in enumerate(words[:n]):
        if at > start and (at - start == LONGEST_CHUNK or xxhash.xxh32_intdigest(word) % TRIGGER_STEP == 0):
            yield b" ".join(words[start : at + _SHARED])
            start = at
    yield b" ".join(words[start:])


def parse(docs: DataFrame) -> DataFrame:
    """The dictionary of all chunks per language: ``lang``, ``chunk`` and its ``count``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: defaultdict[str, Counter] = defaultdict(Counter)
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                found[lang].update(text_chunks(text.as_py()))
            for lang, chunks in found.items():
                yield pa.RecordBatch.from_pydict(
                    {
                        "lang": pa.array([lang] * len(chunks), pa.string()),
                        "chunk": pa.array(list(chunks), pa.binary()),
                        "count": pa.array(list(chunks.values()), pa.int64()),
                    }
                )

    source = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"),
    )
    chunks = source.mapInArrow(run, "lang string, chunk binary, count long")
    return chunks.groupBy("lang", "chunk").agg(F.sum("count").alias("count"))


class ChunkWords:
    """The words of many chunks of one language in a row.

    ``weight`` is the frequency of the chunk that a position counts for, 0 in the words
    it shares with the next chunk.
    """

    def __init__(self, lang: str, chunks: list[bytes], counts: list[int]):
        self.words = b" ".join(chunks).split(b" ")
        sizes = np.fromiter((c.count(b" ") + 1 for c in chunks), np.int64, len(chunks))
        self.weight = np.repeat(np.array(counts, np.int64), sizes)
        ends = np.cumsum(sizes)
        for back in range(1, _SHARED + 1):
            self.weight[ends - back] = 0
        numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
        self.ids = np.fromiter(map(numbers.__getitem__, self.words), np.int64, len(self.words))
        seed = xxhash.xxh64_intdigest(lang)
        hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in numbers), np.uint64, len(numbers))
        self.hashes = hashes[self.ids]
        self.is_word = self.ids != numbers.get(BREAK, -1)

    def candidates(self, filters: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For 1, 2, 3 ... words: the starts of phrases that can be frequent, and their hashes.

        ``filters`` holds a bitmap of frequent phrases for each number of words known so far.
        """
        may, hashes = self.is_word, self.hashes
        for length, bits in enumerate([*filters, None], 1):
            if bits is not None:
                may = may & _holds(bits, hashes)
            yield may, hashes
            may = may[:-1] & may[1:]
            mixed = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + self.hashes[length:]
            mixed ^= mixed >> np.uint64(32)
            hashes = mixed * np.uint64(0xD6E8FEB86659FD93)


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, ChunkWords]]:
    """Chunks of a partition in groups of one language and bounded size."""
    held: defaultdict[str, tuple[list[bytes], list[int]]] = defaultdict(lambda: ([], []))
    size = 0
    for batch in batches:
        for lang, chunk, n in zip(*(batch.column(c).to_pylist() for c in ("lang", "chunk", "count"))):
            chunks, counts = held[lang]
            chunks.append(chunk)
            counts.append(n)
            size += len(chunk)
        if size >= 6 * WORDS_AT_ONCE:
            for lang, (chunks, counts) in held.items():
                yield lang, ChunkWords(lang, chunks, counts)
            held.clear()
            size = 0
    for lang, (chunks, counts) in held.items():
        yield lang, ChunkWords(lang, chunks, counts)


def _summed(values: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values, where each first stands, and their total weight."""
    distinct, first, place = np.unique(values, return_index=True, return_inverse=True)
    totals = np.zeros(len(distinct), np.int64)
    np.add.at(totals, place, weight)
    return distinct, first, totals


def hashed_counts(chunks: DataFrame, filters: Broadcast) -> DataFrame:
    """Counts per hash of the phrases one word longer than the last filter's.  Languages hash differently."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in _by_language(batches):
            *_, (may, hashes) = found.candidates(filters.value)
            counted = may & (found.weight[: len(may)] > 0)
            distinct, _, totals = _summed(hashes[counted], found.weight[: len(may)][counted])
            yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(totals)], ["hash", "count"])

    return chunks.mapInArrow(run, "hash long, count long").groupBy("hash").agg(F.sum("count").alias("count"))


def frequent_bits(counts: DataFrame, least: int) -> np.ndarray:
    """A bitmap of the hashes counted at least so often, of the same size for any number of them."""
    bucket = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    bit = F.expr("shiftleft(1L, cast(bucket & 63 as int))")
    words = (
        counts.where(F.col("count") >= least)
        .select(bucket.alias("bucket"))
        .groupBy(F.shiftright("bucket", 6).alias("place"))
        .agg(F.bit_or(bit).alias("bits"))
        .toArrow()
    )
    bits = np.zeros(1 << FILTER_BITS - 6, np.int64)
    bits[words.column("place").to_numpy()] = words.column("bits").to_numpy()
    return bits


def _holds(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bucket = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return bits[bucket >> 6] >> (bucket & 63) & 1 == 1


def frequent_phrases(spark: SparkSession, chunks: DataFrame, least: int) -> DataFrame:
    """Exact counts of all phrases of up to ``LONGEST`` words that occur at least ``least`` times.

    The phrase of no words stands for the number of all words of its language.
    """
    filters = spark.sparkContext.broadcast([])
    for _ in range(LONGEST - 1):
        filters = spark.sparkContext.broadcast([*filters.value, frequent_bits(hashed_counts(chunks, filters), least)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, found in _by_language(batches):
            words, weight, ids = found.words, found.weight, found.ids
            counts = {0: ([b""], [weight[found.is_word].sum()])}
            for size, (may, _) in enumerate(found.candidates(filters.value), 1):
                at = np.flatnonzero(may)
                if size > 1:
                    # The phrase without its last word has a number already; both numbers identify it.
                    _, place = np.unique(ids[at] * len(words) + found.ids[at + size - 1], return_inverse=True)
                    ids = np.zeros_like(ids)
                    ids[at] = place
                at = at[weight[at] > 0]
                _, first, totals = _summed(ids[at], weight[at])
                counts[size] = [b" ".join(words[i : i + size]) for i in at[first].tolist()], totals
            for size, (phrases, totals) in counts.items():
                yield pa.RecordBatch.from_pydict(
                    {
                        "lang": pa.array([lang] * len(phrases), pa.string()),
                        "size": pa.array([size] * len(phrases), pa.int32()),
                        "phrase": pa.array(phrases, pa.binary()).cast(pa.string()),
                        "count": pa.array(totals, pa.int64()),
                    }
                )

    counted = chunks.mapInArrow(run, "lang string, size int, phrase string, count long")
    totals = counted.groupBy("lang", "size", "phrase").agg(F.sum("count").alias("count"))
    return totals.where((F.col("count") >= least) | (F.col("size") == 0))


def mine_phrases(
    spark: SparkSession, docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP, covered_percent: int = COVERED_PERCENT
) -> DataFrame:
    """The ``top`` phrases of two to four words of every language.

    Letters A-Z are lower-cased; phrases don't reach across punctuation or line ends.  A
    phrase with ``a`` occurrences is scored at the cut into two parts, with ``l`` and
    ``r`` occurrences, where ``floor(2000000 * a / (l + r))`` is lowest, the earliest on
    a tie.  Phrases that mostly occur inside a longer one are left out.  ``n`` is the
    number of the language's words.

    ``docs`` has ``text`` and ``lang``; other columns are ignored.  Repeated rows count
    each time, null and empty texts hold no words, a null language is ``und``.  No
    documents, or none with frequent phrases, give no rows.
    """
    run = RunFolder(spark, "phrases")
    chunks = run.table(parse(docs), "chunks")

    phrases = run.table(frequent_phrases(spark, chunks, least), "phrases")
    totals = phrases.where("size = 0").select("lang", F.col("count").alias("n"))

    def part(first: Column, length: Column) -> Column:
        return F.array_join(F.slice("words", first, length), " ")

    candidates = phrases.where("size > 1").select("lang", "size", "phrase", F.col("count").alias("a"), F.split("phrase", " ").alias("words"))
    cuts = candidates.select(
        "lang", "phrase", "a", "size", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")
    ).select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right"))
    known = phrases.select("lang", "phrase", "count")
    parts = cuts.join(known.toDF("lang", "left", "l"), ["lang", "left"]).join(known.toDF("lang", "right", "r"), ["lang", "right"])
    # Decimals, as the product can pass 64 bits.
    score = F.expr(f"cast({SCALE} as decimal(10,0)) * cast(a as decimal(19,0)) div cast(l + r as decimal(20,0))")
    scored = (
        parts.withColumn("score", score)
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))
        .select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score")
    )
    inner = (
        candidates.where("size > 2")
        .select("lang", "a", "size", "words", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
        .select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
        .select("lang", part(F.col("start"), F.col("length")).alias("phrase"), "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    covered = F.expr(f"cast(longer as decimal(20,0)) * 100 >= cast(a as decimal(20,0)) * {covered_percent}")
    left = scored.join(inner, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The first of each group come together, so no task sorts all phrases of a language.
    grouped = left.withColumn("group", F.pmod(F.xxhash64("phrase"), F.lit(RANK_GROUPS)))
    best = grouped.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "group").orderBy(*order))).where(F.col("rank") <= top)
    return (
        best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
        .where(F.col("rank") <= top)
        .join(totals, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language over all documents."""
    return mine_phrases(spark, spark.read.parquet(table_path(data_dir, "documents")))
