"""What is going on now, kept current as delivery files come in any order.

Every micro-batch writes what it changes to a ``batch_id=N`` folder of its own and looks
only at earlier batches, so a batch that runs again after a failure replaces itself.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolens.functions.columns import fl, is_departure_file, iso_date, present
from aerolens.plans.records import FLIGHT_IDENTITY, identified_reports
from aerolens.schema import CANCELLED
from aerolens.sources.versions import exists
from aerolens.streaming.feed_streams import _batch_writer, _run

# -- flights going ahead per destination ----------------------------------------------------------

_STATE = ", ".join(f"{c} string" for c in FLIGHT_IDENTITY) + (
    ", latest struct<received_at: timestamp, known: boolean, flightStatus: string>, batch_id long, day date"
)
_CHANGES = "arrivalAirport string, flights long, cancelled long"


def latest_departures(records: DataFrame) -> DataFrame:
    """Departing flights with a destination, each with its latest status; the larger one wins a tie."""
    reports = identified_reports(records.where(is_departure_file())).where(present("arrivalAirport"))
    latest = F.max(F.struct("received_at", F.col("flightStatus").isNotNull().alias("known"), "flightStatus"))
    # Flights of one date come close together, so a batch touches few of the dates kept.
    day = F.coalesce(iso_date("originDate"), F.lit("1970-01-01").cast("date"))
    return reports.groupBy(*FLIGHT_IDENTITY).agg(latest.alias("latest")).withColumn("day", day)


def run_live_flights(stream: DataFrame, work_dir: str, trigger: dict | None = None):
    """Keep each flight's latest status, and per destination what every batch changes in the counts."""
    state_dir, arrived_dir, changes_dir = (os.path.join(work_dir, name) for name in ("state", "arrived", "changes"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = os.path.join(arrived_dir, f"batch_id={batch_id}")
        latest_departures(batch).write.mode("overwrite").parquet(arrived)
        fresh = spark.read.parquet(arrived)
        days = [r["day"] for r in fresh.select("day").distinct().collect()]
        known = spark.createDataFrame([], _STATE)
        if exists(spark, state_dir):
            known = spark.read.schema(_STATE).parquet(state_dir).where((F.col("batch_id") < batch_id) & F.col("day").isin(days))
        known = known.groupBy(*FLIGHT_IDENTITY).agg(F.max("latest").alias("before"))
        same = F.lit(True)
        for name in FLIGHT_IDENTITY:
            same = same & F.col(f"f.{name}").eqNullSafe(F.col(f"k.{name}"))
        newer = F.col("before").isNull() | (F.col("latest") > F.col("before"))
        changed = fresh.alias("f").join(known.alias("k"), same, "left").where(newer).select("f.*", "before")
        state = os.path.join(state_dir, f"batch_id={batch_id}")
        changed.write.mode("overwrite").partitionBy("day").parquet(state)

        def gone(status: str) -> Column:
            return F.col(f"{status}.flightStatus").eqNullSafe(F.lit(CANCELLED)).cast("long")

        was_known = F.col("before").isNotNull().cast("long")
        counts = spark.read.schema(f"{_STATE}, before struct<received_at: timestamp, known: boolean, flightStatus: string>").parquet(state)
        counts.groupBy("arrivalAirport").agg(
            F.sum((1 - gone("latest")) - was_known * (1 - gone("before"))).alias("flights"),
            F.sum(gone("latest") - was_known * gone("before")).alias("cancelled"),
        ).write.mode("overwrite").parquet(os.path.join(changes_dir, f"batch_id={batch_id}"))

    return _run(stream.writeStream.foreachBatch(handle), os.path.join(work_dir, "checkpoint"), trigger)


def read_live_flights(spark: SparkSession, work_dir: str) -> DataFrame:
    """Flights going ahead and cancelled flights per destination, over the files taken in so far."""
    changes_dir = os.path.join(work_dir, "changes")
    changes = spark.read.schema(_CHANGES).parquet(changes_dir) if exists(spark, changes_dir) else spark.createDataFrame([], _CHANGES)
    return changes.groupBy("arrivalAirport").agg(F.sum("flights").alias("flights"), F.sum("cancelled").alias("cancelled"))


# -- silent airlines ------------------------------------------------------------------------------

SILENCE_HOURS = 6
_PERIODS = "iataCode string, period long, first timestamp, last timestamp"


def run_feed_gaps(stream: DataFrame, work_dir: str, silence_hours: int = SILENCE_HOURS, trigger: dict | None = None):
    """Keep, per airline and period of ``silence_hours``, its first and last receipt.

    Receipts within such a period are never too far apart, so the rest can be forgotten.
    """
    period = F.floor(F.unix_micros("received_at") / F.lit(silence_hours * 3_600_000_000))
    write = _batch_writer(os.path.join(work_dir, "periods"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(fl("operatingAirline.iataCode").alias("iataCode"), period.alias("period"), "received_at")
        ends = F.min("received_at").alias("first"), F.max("received_at").alias("last")
        write(rows.where(present("iataCode")).groupBy("iataCode", "period").agg(*ends), batch_id)

    return _run(stream.writeStream.foreachBatch(handle), os.path.join(work_dir, "checkpoint"), trigger)


def read_feed_gaps(spark: SparkSession, work_dir: str, silence_hours: int = SILENCE_HOURS) -> DataFrame:
    """Periods of more than ``silence_hours`` without a record of an airline; the last one may still be open."""
    periods_dir = os.path.join(work_dir, "periods")
    found = spark.read.schema(_PERIODS).parquet(periods_dir) if exists(spark, periods_dir) else spark.createDataFrame([], _PERIODS)
    # From here on there is one row per airline and period of the feed's time span.
    periods = found.groupBy("iataCode", "period").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    following = F.lead("first").over(Window.partitionBy("iataCode").orderBy("period"))
    silence = F.expr(f"interval {silence_hours} hours")
    gaps = periods.select("*", following.alias("gapEnd"), F.max("last").over(Window.partitionBy()).alias("now"))
    return gaps.where(F.coalesce("gapEnd", "now") > F.col("last") + silence).select(
        "iataCode", F.col("last").alias("gapStart"), "gapEnd"
    )


# -- expected-result SQL (DuckDB) for the final state of the streams -----------------------------------

LIVE_FLIGHTS_SQL = """
WITH f AS (
  SELECT DISTINCT ON (a, d, arrivalAirport, o, s, t) arrivalAirport, status FROM (
    SELECT flight.operatingAirline.iataCode AS a, flight.departureAirport AS d, flight.arrivalAirport AS arrivalAirport,
           flight.originDate AS o, flight.arrival.scheduled AS s, flight.departure.scheduled AS t,
           flight.flightStatus AS status, received_at
    FROM flight_records WHERE flight IS NOT NULL AND contains(file_name, 'DEPARTURES'))
  ORDER BY received_at DESC, status DESC NULLS LAST
)
SELECT arrivalAirport, count(*) FILTER (WHERE status IS DISTINCT FROM 'C') AS flights, count(*) FILTER (WHERE status = 'C') AS cancelled
FROM f WHERE arrivalAirport <> '' GROUP BY 1
"""

FEED_GAPS_SQL = """
WITH r AS (
  SELECT flight.operatingAirline.iataCode AS iataCode, received_at AS gapStart FROM flight_records WHERE flight.operatingAirline.iataCode <> ''
), g AS (
  SELECT *, lead(gapStart) OVER (PARTITION BY iataCode ORDER BY gapStart) AS gapEnd FROM r
)
SELECT * FROM g WHERE coalesce(gapEnd, (SELECT max(gapStart) FROM r)) > gapStart + INTERVAL 6 HOUR
"""
