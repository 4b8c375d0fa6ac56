"""JSON-lines feed files on storage.

A feed directory holds delivery files whose names carry a date and a direction,
for example ``2025-03-08-DEPARTURES-p001.json``.  Callers pick files with a glob
in the path (``feed/*DEPARTURES*``, ``feed/2025-03-0*``) or with a glob on file
names only (``name_glob``); Spark expands both while listing, before any byte is
read.  A glob that matches nothing is an error, as Spark reports it.

The declared schema is used by default: it keeps the scan to the members the
analyses read and gives a stable schema whatever files are chosen.  Schema
inference is available for exploration but costs a full extra pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolens.functions.columns import flat_record
from aerolens.schema import RAW, RAW_WITH_CORRUPT, CORRUPT


def read_feed(
    spark: SparkSession,
    path: str | list[str],
    *,
    name_glob: str | None = None,
    infer_schema: bool = False,
    keep_corrupt: bool = False,
    with_file_name: bool = True,
) -> DataFrame:
    """Nested feed records, one row per JSON line (permissive: bad lines become null records).

    With ``with_file_name`` the delivery file's name is added as ``file_name``
    (from Spark's file metadata), which is where the analyses read the direction.
    """
    reader = spark.read.option("mode", "PERMISSIVE")
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if not infer_schema:
        if keep_corrupt:
            reader = reader.schema(RAW_WITH_CORRUPT).option("columnNameOfCorruptRecord", CORRUPT)
        else:
            reader = reader.schema(RAW)
    df = reader.json(path)
    if with_file_name:
        df = df.select(F.col("_metadata.file_name").alias("file_name"), "*")
    return df


def read_text_lines(spark: SparkSession, path: str | list[str], *, name_glob: str | None = None) -> DataFrame:
    """Files as one string per line, in a column named ``value``."""
    reader = spark.read
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    return reader.text(path)


def read_feed_text(spark: SparkSession, path: str | list[str], *, name_glob: str | None = None) -> DataFrame:
    """Delivery files as feed text: ``file_name``, ``line_no`` (from 1) and ``value``.

    Files of any size are read in splits.  Lines are numbered within their split and
    the lines of the file's earlier splits added, so no task holds a whole file.
    Nothing is dropped: blank lines keep their place.  Two files of one name in
    different folders are numbered separately.
    """
    lines = read_text_lines(spark, path, name_glob=name_glob).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        "value",
    )
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("path", "split").count().select(
        "path", "split", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")
    )
    within = F.row_number().over(Window.partitionBy("path", "split").orderBy("place"))
    numbered = lines.withColumn("within", within).join(splits, ["path", "split"])
    return numbered.select("file_name", (F.col("before") + F.col("within")).alias("line_no"), "value")


def read_flat_flights(
    spark: SparkSession,
    path: str | list[str],
    *,
    name_glob: str | None = None,
    strict: bool = True,
) -> DataFrame:
    """The flat six-column flight record straight from JSON-lines files.

    Strict mode fails the job on text that is not JSON (``FAILFAST``) and on a line
    with no ``flight`` object; lenient mode drops both.  Blank lines are skipped in
    both modes.  The file source does the parsing, so no ``from_json`` is copied
    into pushed-down predicates.
    """
    reader = spark.read.schema(RAW).option("mode", "FAILFAST" if strict else "DROPMALFORMED")
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    raw = reader.json(path)
    if strict:
        check = F.when(
            F.col("flight").isNull(),
            F.raise_error(F.lit("feed line without a flight object")),
        ).otherwise(F.lit(True))
        raw = raw.where(check)
    else:
        raw = raw.where(F.col("flight").isNotNull())
    return raw.select(*flat_record())
