"""Token ids in binary files that give any token without decoding the others.

A file holds the ids of consecutive documents as directly addressable codes.  Every
id is cut into chunks of 8 bits, lowest first.  Level 0 holds the first chunk of all
ids, level 1 the second chunk of those that need one, and so on.  A bitmap per level
marks the ids that continue; a rank directory counts its set bits up to every 512th
position, so the place of an id's next chunk is one lookup and one short count.

Layout, all integers little-endian::

    magic "DACT", u32 levels, u64 documents, u64 ids
    i64 document id per document (the smallest i64 for null), u64 first id of each
    per level: u64 chunks, the chunks (u8), the bitmap (u8), the rank directory (u64)

Files are written in ascending document order, the end id closing every document.
"""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolens.llm.store import RunFolder, open_folder
from aerolens.llm.vocabularies import library_coder, vocabulary_path
from aerolens.sources.tables import table_path

MAGIC = b"DACT"
VOCABULARY = "byte_bpe_50k.json"
END_ID = 0
RANK_STEP = 512
FILE_IDS = 16_000_000
NULL_DOC = -(1 << 63)

_FILE_COLUMNS = "part long, number long, path string, n_ids long"
_DOCUMENT_COLUMNS = "part long, number long, doc_id long, place long, n_tokens long, ids_crc32 long"


def write_codes(out: io.BufferedIOBase, doc_ids: np.ndarray, starts: np.ndarray, ids: np.ndarray) -> None:
    """Write one file; ``starts`` holds the place of every document's first id."""
    levels = []
    rest = ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 0xFF
        counts = np.add.reduceat(more, np.arange(0, len(more), RANK_STEP), dtype=np.uint64) if len(more) else more
        ranks = np.concatenate([[0], np.cumsum(counts)]).astype("<u8")
        levels.append((rest.astype(np.uint8), np.packbits(more, bitorder="little"), ranks))
        rest = rest[more] >> 8
    out.write(MAGIC + struct.pack("<IQQ", len(levels), len(doc_ids), len(ids)))
    out.write(doc_ids.astype("<i8").tobytes() + starts.astype("<u8").tobytes())
    for chunks, bitmap, ranks in levels:
        out.write(struct.pack("<Q", len(chunks)) + chunks.tobytes() + bitmap.tobytes() + ranks.tobytes())


class TokenFile:
    """A file of directly addressable codes, given as its bytes."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a token file")
        levels, n_docs, self.n_ids = struct.unpack_from("<IQQ", data, 4)
        at = 24

        def array(kind: str, count: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(data, kind, count, at)
            at += found.nbytes
            return found

        self.doc_ids, self.starts = array("<i8", n_docs), array("<u8", n_docs).astype(np.int64)
        self.levels = []
        for _ in range(levels):
            n = int(array("<u8", 1)[0])
            self.levels.append((array("u1", n), array("u1", (n + 7) // 8), array("<u8", (n + RANK_STEP - 1) // RANK_STEP + 1)))

    def token(self, place: int) -> int:
        """The id at one place, without decoding any other."""
        value = 0
        for depth, (chunks, bitmap, ranks) in enumerate(self.levels):
            value |= int(chunks[place]) << 8 * depth
            if not bitmap[place >> 3] >> (place & 7) & 1:
                break
            block = place // RANK_STEP
            before = np.unpackbits(bitmap[block * RANK_STEP // 8 : place // 8 + 1], bitorder="little")
            place = int(ranks[block]) + int(before[: place - block * RANK_STEP].sum())
        return value

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``: one contiguous range per level."""
        parts = []
        for chunks, bitmap, ranks in self.levels:
            first = start // RANK_STEP * RANK_STEP
            bits = np.unpackbits(bitmap[first // 8 : (stop + 7) // 8], bitorder="little")
            more = bits[start - first : stop - first].astype(bool)
            parts.append((chunks[start:stop], more))
            if not more.any():
                break
            start = int(ranks[first // RANK_STEP]) + int(bits[: start - first].sum())
            stop = start + int(more.sum())
        values = np.zeros(0, np.uint32)
        for chunks, more in reversed(parts):
            joined = chunks.astype(np.uint32)
            joined[more] |= values << 8
            values = joined
        return values


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID, file_ids: int = FILE_IDS
) -> DataFrame:
    """Encode whole texts and write their ids in ascending ``doc_id`` order.

    Returns one row per file: its place in the order (``part``, ``number``), path and
    number of ids.  A null or empty text has only its end id; repeated rows are
    written once each; null document ids come first.  File names are unique per task
    attempt, and only a successful attempt's names are returned, so a repeated task
    leaves at most files that nobody reads.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = library_coder(vocabulary, words=False)
        end = end_id.to_bytes(4, "little")
        context = TaskContext.get()
        part, number, held = context.partitionId(), 0, 0
        doc_ids: list[int] = []
        texts: list[bytes] = []

        def flush() -> pa.RecordBatch:
            nonlocal number, held, doc_ids, texts
            files, root = open_folder(folder)
            files.create_dir(root, recursive=True)
            path = f"{root}/{part:06d}-{number:04d}-{context.taskAttemptId()}.dact"
            lengths = np.array([len(t) // 4 for t in texts], np.int64)
            ids = np.frombuffer(b"".join(texts), "<u4")
            with files.open_output_stream(path) as out:
                write_codes(out, np.array(doc_ids, np.int64), np.cumsum(lengths) - lengths, ids)
            row = {"part": [part], "number": [number], "path": [path], "n_ids": [len(ids)]}
            number, held, doc_ids, texts = number + 1, 0, [], []
            return pa.RecordBatch.from_pydict(row)

        for batch in batches:
            keys = batch.column("doc_id").fill_null(NULL_DOC).to_pylist()
            for key, packed in zip(keys, coder.encode_all(t.as_py() for t in batch.column("text"))):
                doc_ids.append(key)
                texts.append(packed + end)
                held += len(packed) // 4 + 1
                if held >= file_ids:
                    yield flush()
        if doc_ids:
            yield flush()

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # Equal document ids, should there be any, are spread by their text.
    ordered = source.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id")
    return ordered.mapInArrow(run, _FILE_COLUMNS)


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Per document of the files: place of its first id over all files, ids and their crc32.

    ``files`` is the stored result of ``write_token_files``, one row per file.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_stream(row["path"]) as data:
                    found = TokenFile(data.read())
                stops = np.append(found.starts[1:], found.n_ids)
                sums = [
                    zlib.crc32(found.read(a, b).astype("<u4").tobytes())
                    for a, b in zip(found.starts.tolist(), stops.tolist())
                ]
                n = len(sums)
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": np.full(n, row["part"], np.int64),
                        "number": np.full(n, row["number"], np.int64),
                        "doc_id": pa.array(found.doc_ids, mask=found.doc_ids == NULL_DOC),
                        "place": found.starts,
                        "n_tokens": stops - found.starts,
                        "ids_crc32": pa.array(sums, pa.int64()),
                    }
                )

    # The file list has one row per some ten million ids, so one task can number it.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    bases = files.select("part", "number", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))
    # One task per file: the list itself is tiny, what it names is not.
    documents = files.repartition(max(1, files.count()), "part", "number").mapInArrow(run, _DOCUMENT_COLUMNS)
    return documents.join(F.broadcast(bases), ["part", "number"]).select(
        "doc_id", (F.col("base") + F.col("place")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, then report each document as read from them."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    run = RunFolder(spark, "token-files")
    folder = run.files("ids")
    written = run.table(write_token_files(docs, folder, vocabulary_path(VOCABULARY)), "files")
    return read_token_files(written, folder)
