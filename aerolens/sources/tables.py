"""Landed feed tables in a data folder, one Parquet table per name.

``flight_records`` holds nested feed records with their delivery file and receipt
time, ``feed_lines`` the raw text of delivery files line by line, ``clean_lines``
such text from which broken lines were already taken out, and ``flat_flights``
records already flattened to six strings.  Readers only declare
the scan: Catalyst prunes the nested columns a query does not touch and pushes
its filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

FLIGHT_RECORDS = "flight_records"
FEED_LINES = "feed_lines"
CLEAN_LINES = "clean_lines"
FLAT_FLIGHTS = "flat_flights"
TIMED_RECORDS = "timed_records"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FLIGHT_RECORDS)


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED_LINES)


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CLEAN_LINES)


def timed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TIMED_RECORDS)


def flat_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FLAT_FLIGHTS)
