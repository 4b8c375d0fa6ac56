"""A clean table of flights, kept up to date as delivery files come.

Every run appends one row per flight that its files mention, and readers keep the
latest.  Taking the latest is the same in any order and any number of steps, so the
table does not depend on how the files were spread over runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.functions.columns import fl, iso_date
from aerolens.plans.history import stamp_instant
from aerolens.sources.intake import read_taken_in, take_in

FLIGHT_KEY = ["iataCode", "departureAirport", "arrivalAirport", "originDate", "arrivalTime", "departureTime"]
_LATEST = "latest struct<receivedAt: timestamp, known: boolean, flightStatus: string>"
_SCHEMA = (
    "iataCode string, departureAirport string, arrivalAirport string, originDate date, "
    f"arrivalTime timestamp, departureTime timestamp, {_LATEST}"
)


def canonical_code(code: Column) -> Column:
    """A code without white space and control characters around it, in capitals; null if nothing is left."""
    trimmed = F.btrim(code, F.lit("".join(map(chr, range(0x21)))))
    return F.nullif(F.translate(trimmed, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"), F.lit(""))


def latest_per_flight(records: DataFrame) -> DataFrame:
    """One row per flight with its latest receipt; the larger status wins a tie, a missing one loses it."""
    status = canonical_code(fl("flightStatus"))
    rows = records.where(F.col("flight").isNotNull()).select(
        canonical_code(fl("operatingAirline.iataCode")).alias("iataCode"),
        canonical_code(fl("departureAirport")).alias("departureAirport"),
        canonical_code(fl("arrivalAirport")).alias("arrivalAirport"),
        iso_date(fl("originDate")).alias("originDate"),
        stamp_instant(fl("arrival.scheduled")).alias("arrivalTime"),
        stamp_instant(fl("departure.scheduled")).alias("departureTime"),
        F.struct(
            F.col("received_at").alias("receivedAt"), status.isNotNull().alias("known"), status.alias("flightStatus")
        ).alias("latest"),
    )
    return rows.groupBy(*FLIGHT_KEY).agg(F.max("latest").alias("latest"))


def update_flight_table(spark: SparkSession, records: DataFrame, table_dir: str) -> int:
    """Take files not seen before into the table; returns how many there were."""
    return take_in(spark, records, table_dir, latest_per_flight)


def read_flight_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per flight, with its latest status and when that was received."""
    flights = read_taken_in(spark, table_dir, _SCHEMA).groupBy(*FLIGHT_KEY).agg(F.max("latest").alias("latest"))
    return flights.select(*FLIGHT_KEY, "latest.flightStatus", "latest.receivedAt")


# -- expected-result SQL (DuckDB), over views named after the tables -----------------------------------


def _code_sql(member: str) -> str:
    return rf"""nullif(translate(regexp_replace(flight.{member}, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g'),
    'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')"""


def _instant_sql(member: str) -> str:
    stamp = f"flight.{member}"
    return rf"""CASE WHEN regexp_full_match({stamp}, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?(Z|[+-]\d{{2}}:\d{{2}})?')
    THEN TRY_CAST({stamp} AS TIMESTAMPTZ) END"""


CLEAN_FLIGHT_TABLE_SQL = f"""
SELECT iataCode, departureAirport, arrivalAirport, originDate, arrivalTime, departureTime, flightStatus, received_at AS receivedAt
FROM (
  SELECT {_code_sql("operatingAirline.iataCode")} AS iataCode, {_code_sql("departureAirport")} AS departureAirport,
    {_code_sql("arrivalAirport")} AS arrivalAirport,
    CASE WHEN regexp_full_match(flight.originDate, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST(flight.originDate AS DATE) END AS originDate,
    {_instant_sql("arrival.scheduled")} AS arrivalTime, {_instant_sql("departure.scheduled")} AS departureTime,
    {_code_sql("flightStatus")} AS flightStatus, received_at
  FROM flight_records WHERE flight IS NOT NULL
)
QUALIFY row_number() OVER (
  PARTITION BY iataCode, departureAirport, arrivalAirport, originDate, arrivalTime, departureTime
  ORDER BY received_at DESC, flightStatus DESC NULLS LAST) = 1
"""
