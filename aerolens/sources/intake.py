"""Tables that take in delivery files as they come, each file once.

A run first lists the files it is about to take in, then appends their rows in
partitions of its own, and is logged last.  Readers see only logged runs.  So a run
that stops part way leaves nothing to be seen, and the next one takes its files in
again.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.sources.versions import exists

FILES, DATA, RUNS = "_files", "data", "_runs"


def _finished_runs(spark: SparkSession, table_dir: str) -> DataFrame:
    log = os.path.join(table_dir, RUNS)
    if not exists(spark, log):
        return spark.createDataFrame([], "run string")
    return spark.read.schema("run string").parquet(log)


def _of_finished_runs(spark: SparkSession, table_dir: str, part: str, schema: str) -> DataFrame:
    """Rows that finished runs have written below ``part``."""
    schema = f"{schema}, run string"
    path = os.path.join(table_dir, part)
    if not exists(spark, path):
        return spark.createDataFrame([], schema).drop("run")
    rows = spark.read.schema(schema).parquet(path)
    return rows.join(_finished_runs(spark, table_dir), "run", "left_semi").drop("run")


def files_taken_in(spark: SparkSession, table_dir: str) -> DataFrame:
    """Names of the delivery files that the table holds."""
    return _of_finished_runs(spark, table_dir, FILES, "file_name string")


def take_in(
    spark: SparkSession,
    records: DataFrame,
    table_dir: str,
    rows_of: Callable[[DataFrame], DataFrame],
    partition_columns: Sequence[str] = (),
) -> int:
    """Append ``rows_of`` the records of files not taken in before; returns how many files these are.

    The records are read twice, once for their file names alone.
    """
    run = uuid.uuid4().hex
    listed = os.path.join(table_dir, FILES, f"run={run}")
    names = records.select("file_name").distinct()
    names.join(files_taken_in(spark, table_dir), "file_name", "left_anti").write.parquet(listed)
    # As a stored table the list has a known size, so Spark broadcasts it only while it is small.
    files = spark.read.schema("file_name string").parquet(listed)
    count = files.count()
    if count:
        rows = rows_of(records.join(files, "file_name", "left_semi"))
        if partition_columns:
            # Few files of a sensible size per folder: values too large for one task are split, small ones merged.
            rows = rows.hint("rebalance", *partition_columns)
        rows.withColumn("run", F.lit(run)).write.mode("append").partitionBy(*partition_columns, "run").parquet(
            os.path.join(table_dir, DATA)
        )
        spark.range(1, numPartitions=1).select(F.lit(run).alias("run")).write.mode("append").parquet(
            os.path.join(table_dir, RUNS)
        )
    return count


def read_taken_in(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The table's rows; ``schema`` names its columns, those that partition it included."""
    return _of_finished_runs(spark, table_dir, DATA, schema)
