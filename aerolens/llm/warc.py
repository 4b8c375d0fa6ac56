"""Write pages as WARC archives with an index, and read selected records back.

Every record is a gzip member of its own, so it can be read alone.  Writing returns
the index: file, offset, length, URL and payload digest per record.  Reading starts
from the index: the wanted records' byte ranges are sorted, neighbouring ranges are
joined into one read, and the records are cut out of what was read.

A payload that an earlier record already holds is not stored again; its record only
refers to the other one.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.llm.store import RunFolder, open_folder
from aerolens.sources.tables import table_path

#: Payloads of fewer bytes are stored even if they repeat.
LEAST_REVISIT_BYTES = 1000
FILE_BYTES = 1 << 30
READ_BYTES = 8 << 20
READ_GAP = 64 << 10
TASK_BYTES = 32 << 20
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
WRITTEN_DATE = "1970-01-01T00:00:00Z"

INDEX_COLUMNS = "path string, offset long, length long, url string, digest string, page_id long, record_type string"
RECORD_COLUMNS = (
    "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
)


def record_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(uri: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", uri or "")
    return int(found[1]) if found else None


def build_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str = WRITTEN_DATE) -> bytes:
    """A WARC 1.1 record, uncompressed: a revisit if it refers to another page's record."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = HTTP_HEAD + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {record_uri(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"X-Payload-Length: {len(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        # White space cannot stand in a header's URL and would end the line.
        lines.append("WARC-Target-URI: " + re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines += [
            f"WARC-Refers-To: {record_uri(refers_to)}",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of a record written by ``build_record``; a revisit has no payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    kind = fields["WARC-Type"]
    if kind == "response" and hashlib.sha1(payload).digest() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    return {
        "page_id": _page_of(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "payload_bytes": int(fields["X-Payload-Length"]),
        "payload_digest": digest.hex(),
        "record_type": kind,
        "refers_to": _page_of(fields.get("WARC-Refers-To")),
        "payload": payload if kind == "response" else None,
    }


def with_originals(run: RunFolder, pages: DataFrame) -> DataFrame:
    """Add ``refers_to``: for a page whose payload others share, the largest ``page_id`` among them.

    Null for that page itself and for pages with a payload of their own or a small one.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"))
    digest = F.when(F.octet_length("html") >= LEAST_REVISIT_BYTES, F.sha1(F.col("html").cast("binary")))
    shared = (
        pages.select(digest.alias("digest"), "page_id")
        .where("digest is not null")
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    # As a stored table its size is known, so Spark broadcasts it only while it is small.
    shared = run.table(shared, "shared")
    joined = pages.withColumn("digest", digest).join(shared, "digest", "left")
    return joined.select("page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write one record per page below ``folder`` and return the index.

    ``pages`` has ``page_id``, ``url``, ``html`` and ``refers_to``.  Names hold the
    task attempt, so a repeated task never writes into a file that another reported.
    """
    names = [c.split()[0] for c in INDEX_COLUMNS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        files.create_dir(root, recursive=True)
        context = TaskContext.get()
        number, offset, out, path = 0, 0, None, ""
        try:
            for batch in batches:
                rows = []
                columns = (batch.column(c) for c in ("page_id", "url", "html", "refers_to"))
                for page_id, url, html, refers_to in zip(*columns):
                    if out is None or offset >= file_bytes:
                        if out:
                            out.close()
                        path = f"{root}/{context.partitionId():06d}-{number:04d}-{context.taskAttemptId()}.warc.gz"
                        out, offset, number = files.open_output_stream(path, compression=None), 0, number + 1
                    payload, original = html.as_py().encode(), refers_to.as_py()
                    record = build_record(page_id.as_py(), url.as_py(), payload, original)
                    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                    member = packer.compress(record) + packer.flush()
                    out.write(member)
                    kind = "response" if original is None else "revisit"
                    digest = hashlib.sha1(payload).hexdigest()
                    rows.append((path, offset, len(member), url.as_py(), digest, page_id.as_py(), kind))
                    offset += len(member)
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=_INDEX_SCHEMA)
        finally:
            if out:
                out.close()

    return pages.mapInArrow(run, INDEX_COLUMNS)


_ARROW = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
_INDEX_SCHEMA = pa.schema([(c.split()[0], _ARROW[c.split()[1]]) for c in INDEX_COLUMNS.split(", ")])
_RECORD_SCHEMA = pa.schema([(c.split()[0], _ARROW[c.split()[1]]) for c in RECORD_COLUMNS.split(", ")])


def joined_ranges(entries: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Join sorted (path, offset, length) entries into reads: path, start, stop and the entries inside."""
    path, start, stop, inside = "", 0, 0, []
    for name, offset, length in entries:
        if inside and name == path and offset <= stop + READ_GAP and offset + length - start <= READ_BYTES:
            stop = max(stop, offset + length)
            inside.append((offset, length))
        else:
            if inside:
                yield path, start, stop, inside
            path, start, stop, inside = name, offset, offset + length, [(offset, length)]
    if inside:
        yield path, start, stop, inside


def read_records(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read the records of (a selection of) the index, one row per record.

    Payloads are checked against their digests.  ``payloads``: return them as well.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = open_folder(folder)
        for batch in batches:
            entries = list(zip(*(batch.column(c).to_pylist() for c in ("path", "offset", "length"))))
            for path, start, stop, inside in joined_ranges(entries):
                with files.open_input_file(path) as source:
                    source.seek(start)
                    data = source.read(stop - start)
                rows = []
                for offset, length in inside:
                    row = parse_record(zlib.decompress(data[offset - start : offset - start + length], 31))
                    rows.append(row if payloads else row | {"payload": None})
                yield pa.RecordBatch.from_pylist(rows, schema=_RECORD_SCHEMA)

    # Tasks are sized by what they read, not by the few bytes of their index rows.
    tasks = 1 + (index.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    ordered = (
        index.select("path", "offset", "length")
        .repartitionByRange(tasks, "path", "offset")
        .sortWithinPartitions("path", "offset")
    )
    return ordered.mapInArrow(run, RECORD_COLUMNS)


def archive_pages(spark: SparkSession, pages: DataFrame) -> tuple[DataFrame, str]:
    """Archive pages in a new folder; returns the stored index and the folder.

    A null html is an empty payload.  Repeated rows get a record each.
    """
    run = RunFolder(spark, "warc")
    folder = run.files("archives")
    return run.table(write_archives(with_originals(run, pages), folder), "index"), folder


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and report every record as read back from the archives."""
    index, folder = archive_pages(spark, spark.read.parquet(table_path(data_dir, "pages")))
    records = read_records(index, folder, payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
