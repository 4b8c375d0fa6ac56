"""Approximate answers with stated error bounds.

* Distinct destinations per day use HyperLogLog++ (``approx_count_distinct``)
  with a 1% relative standard deviation; the sketch is merged across tasks, so
  memory per group stays fixed however many rows a day has.
* Heavy destinations are found from per-airport counts made with map-side
  combining: the shuffle carries one row per airport and task, not per record,
  and the shares are exact.
* Delivery-lag quantiles use ``percentile_approx`` with accuracy 1,000: a rank
  error below 0.1% of the rows, with a sketch of fixed size per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolens.functions.columns import direction, fl, flat_scheduled, present, remote_airport
from aerolens.plans.tasks import departures

_UTC_STAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"


def approx_distinct_destinations_per_day(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct destinations per origin date of departure records."""
    rows = departures(records).select(fl("originDate").alias("originDate"), fl("arrivalAirport").alias("a"))
    kept = rows.where(present("originDate") & present("a"))
    return kept.groupBy("originDate").agg(F.approx_count_distinct("a", rsd).cast("double").alias("estimate"))


def heavy_destinations(records: DataFrame, share: float = 0.02) -> DataFrame:
    """Remote airports carrying at least ``share`` of all records that have one."""
    rows = records.select(remote_airport().alias("remoteAirport")).where(present("remoteAirport"))
    counts = rows.groupBy("remoteAirport").count()
    # The total is a window over the per-airport counts: one row per airport, a set
    # bounded by the airport vocabulary, not by the number of records.
    total = F.sum("count").over(Window.partitionBy())
    shares = counts.select("remoteAirport", (F.col("count") / total).alias("share"))
    return shares.where(F.col("share") >= share)


def delivery_lag() -> Column:
    """Hours from a record's scheduled time, a full UTC stamp, to its receipt; else null."""
    stamp = flat_scheduled()
    scheduled_at = F.when(stamp.rlike(_UTC_STAMP), F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))
    return (F.unix_micros("received_at") - F.unix_micros(scheduled_at)) / F.lit(3_600_000_000.0)


def delivery_lag_quantiles(records: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per direction, quantiles 50/90/99 of hours between the scheduled time and receipt."""
    stamp = flat_scheduled()
    rows = records.select(direction().alias("direction"), stamp.alias("s"), "received_at").where(
        F.col("direction").isNotNull() & F.col("s").rlike(_UTC_STAMP)
    )
    scheduled_at = F.try_to_timestamp(F.col("s"), F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    lag_hours = (F.unix_micros("received_at") - F.unix_micros(scheduled_at)) / F.lit(3_600_000_000.0)
    lags = rows.select("direction", lag_hours.alias("lag")).where(F.col("lag").isNotNull())
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return lags.groupBy("direction").agg(q.alias("q")).select(
        "direction",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )
