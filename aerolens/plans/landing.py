"""Jobs that write: landing the feed, exporting cancellations, quarantining bad text.

Writes are idempotent so a job can be stopped, lost with its executors or simply
run again:

* The landing table is partitioned by file date and direction.  A run lands only
  files not landed before, and its rows can be seen once it is finished, so no row
  is ever missing or doubled (see ``aerolens.sources.intake``).
* The export and the quarantine split write each run as a new version, which readers
  take once it is finished.
* The quarantine split writes good and bad lines from one parse, in one job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.functions.columns import file_date, fl, flat_record, leaf_columns, present
from aerolens.schema import ARRIVALS, CANCELLED, DEPARTURES, FLAT_COLUMNS, FLIGHT
from aerolens.sources import feed_text
from aerolens.sources.intake import read_taken_in, take_in
from aerolens.sources.versions import read_version, write_version

UNKNOWN_DATE = "unknown"


def _cluster_for_write(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Send each partition value's rows to few write tasks, sized at run time.

    The rebalance hint shuffles by the partition columns and lets adaptive
    execution split a partition value that is too large for one task (a strike
    day, one huge delivery file) and merge small ones, so every folder gets a few
    files of a sensible size instead of one file per task and value.
    """
    return rows.hint("rebalance", *keys)


def named_direction(file_name: str) -> Column:
    """The word after the date in a delivery file's name, if it is a direction."""
    word = F.regexp_extract(file_name, r"^[0-9]{4}-[0-9]{2}-[0-9]{2}-([A-Z]+)", 1)
    return F.when(word.isin(DEPARTURES, ARRIVALS), word)


def land_records(spark: SparkSession, records: DataFrame, table_dir: str) -> int:
    """Land the records of files not landed before; returns how many files were landed."""

    def rows(new: DataFrame) -> DataFrame:
        return new.select(
            "file_name",
            "received_at",
            "flight",
            file_date("file_name").alias("file_date"),
            named_direction("file_name").alias("direction"),
        )

    return take_in(spark, records, table_dir, rows, ["file_date", "direction"])


def read_landed(spark: SparkSession, table_dir: str) -> DataFrame:
    """The landing table's rows with the record spread into leaf columns."""
    schema = f"file_name string, received_at timestamp, flight {FLIGHT.simpleString()}, file_date date, direction string"
    return read_taken_in(spark, table_dir, schema).select(
        "file_name", "received_at", *leaf_columns(), "file_date", "direction"
    )


def cancelled_flat_rows(records: DataFrame) -> DataFrame:
    """Cancelled records as flat rows with their delivery file."""
    kept = records.where(fl("flightStatus") == F.lit(CANCELLED))
    return kept.select("file_name", *flat_record())


def export_cancelled(records: DataFrame, out_dir: str) -> None:
    """Write cancelled records partitioned by origin date, replacing the earlier export as a whole.

    Records without an origin date share one partition named ``unknown``; the
    original value (null or ``""``) stays in the row.
    """
    rows = cancelled_flat_rows(records).withColumn(
        "origin_day", F.when(present("originDate"), F.col("originDate")).otherwise(F.lit(UNKNOWN_DATE))
    )
    write_version(_cluster_for_write(rows, ["origin_day"]), out_dir, "origin_day")


def read_export(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = ", ".join(f"{c} string" for c in ["file_name", *FLAT_COLUMNS]) + ", origin_day string"
    return read_version(spark, out_dir, schema).select("file_name", *FLAT_COLUMNS)


def write_flatten_with_quarantine(lines: DataFrame, out_dir: str) -> None:
    """Parse feed text once and write the flat table and the quarantine side by side.

    Both replace the earlier run's, also where this run has no good or no bad line.
    """
    classified = feed_text.classify_for_quarantine(lines)
    write_version(_cluster_for_write(classified, ["outcome"]), out_dir, "outcome")


def read_flat_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return feed_text.good_rows(read_version(spark, out_dir, _QUARANTINE_SCHEMA))


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return feed_text.quarantined_rows(read_version(spark, out_dir, _QUARANTINE_SCHEMA))


_QUARANTINE_SCHEMA = (
    "file_name string, line_no bigint, "
    + ", ".join(f"{c} string" for c in FLAT_COLUMNS)
    + ", text string, reason string, outcome string"
)


# -- expected-result SQL (DuckDB), over views named after the tables -----------------------------------

LANDED_ROWS_SQL = """
SELECT file_name, received_at, flight.departureAirport AS departureAirport, flight.arrivalAirport AS arrivalAirport,
  flight.originDate AS originDate, flight.flightStatus AS flightStatus,
  flight.operatingAirline.iataCode AS iataCode, flight.operatingAirline.airlineDisplayCode AS airlineDisplayCode,
  flight.operatingAirline.name AS name, flight.aircraftType.icaoCode AS icaoCode,
  flight.aircraftType.modelName AS modelName, flight.arrival.scheduled AS arrivalScheduled,
  flight.departure.scheduled AS departureScheduled, list_transform(flight.departure.gates, lambda g: g.gate) AS gates,
  try_strptime(substr(file_name, 1, 10), '%Y-%m-%d')::DATE AS file_date,
  CASE WHEN contains(file_name, 'DEPARTURES') THEN 'DEPARTURES' WHEN contains(file_name, 'ARRIVALS') THEN 'ARRIVALS' END AS direction
FROM flight_records
"""

EXPORT_CANCELLED_SQL = """
SELECT file_name, coalesce(flight.operatingAirline.airlineDisplayCode, '') AS airlineDisplayCode,
  flight.departureAirport AS departureAirport, flight.arrivalAirport AS arrivalAirport,
  flight.originDate AS originDate, flight.flightStatus AS flightStatus,
  coalesce(CASE WHEN flight.arrival IS NOT NULL THEN flight.arrival.scheduled ELSE flight.departure.scheduled END, '') AS scheduled
FROM flight_records WHERE flight.flightStatus = 'C'
"""
