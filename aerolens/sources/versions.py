"""Tables that a job writes anew on every run, each run as a version of its own.

A run writes ``<table>/version=N`` and readers take the newest finished version, so
rows that a later run no longer has are gone for them, and a run that fails half way
changes nothing.  Earlier versions stay until whoever keeps the folder removes them.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    files, hadoop_path = _file_system(spark, path)
    return files.exists(hadoop_path)


def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    files, hadoop_path = _file_system(spark, table_dir)
    if not files.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in files.listStatus(hadoop_path))
    return sorted(int(m[1]) for m in map(re.compile(r"version=(\d+)").fullmatch, names) if m)


def write_version(rows: DataFrame, table_dir: str, *partition_columns: str) -> None:
    """Write all rows as the table's next version."""
    number = max(_versions(rows.sparkSession, table_dir), default=0) + 1
    rows.write.partitionBy(*partition_columns).parquet(os.path.join(table_dir, f"version={number}"))


def read_version(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The newest finished version's rows; no rows if there is none."""
    for number in reversed(_versions(spark, table_dir)):
        path = os.path.join(table_dir, f"version={number}")
        if exists(spark, os.path.join(path, "_SUCCESS")):
            return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
