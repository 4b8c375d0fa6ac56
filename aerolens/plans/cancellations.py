"""Cancellations and strikes, per airline and day.

Cancelled means a status of exactly ``C``; a lower-case ``c`` or a missing status
is not a cancellation.  Airline names are compared as exact text, so
``Ryanair`` and ``RYANAIR`` are two airlines.  Every result is first reduced to
one row per airline and day by a partial aggregate; the per-airline steps that
follow (running totals, runs of strike days) work on those few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolens.functions.columns import fl, iso_date, present
from aerolens.operators.ranking import argmax_per_group
from aerolens.schema import CANCELLED

STATUS_COLUMNS = ("S", "B", "D", "L", "A", "X", "C")


def _is_cancelled():
    return fl("flightStatus") == F.lit(CANCELLED)


def cancellation_dates_per_airline(records: DataFrame) -> DataFrame:
    """Per airline name, its sorted distinct cancellation dates joined with commas (null as ``null``)."""
    kept = records.where(_is_cancelled() & fl("operatingAirline.name").isNotNull()).select(
        fl("operatingAirline.name").alias("name"), F.coalesce(fl("originDate"), F.lit("null")).alias("d")
    )
    per_day = kept.distinct()
    return per_day.groupBy("name").agg(F.array_join(F.sort_array(F.collect_list("d")), ",").alias("dates"))


def cancelled_per_airline_day(records: DataFrame) -> DataFrame:
    kept = records.where(
        _is_cancelled() & fl("operatingAirline.name").isNotNull() & present(fl("originDate"))
    ).select(fl("operatingAirline.name").alias("name"), fl("originDate").alias("originDate"))
    return kept.groupBy("name", "originDate").count()


def peak_cancellation_day_per_airline(records: DataFrame) -> DataFrame:
    """Per airline name, the origin date with most cancelled records (earliest on a tie)."""
    return argmax_per_group(cancelled_per_airline_day(records), "name", "originDate")


def cumulative_cancellations(records: DataFrame) -> DataFrame:
    """Per airline name and origin date, cancelled records and their running total over dates."""
    daily = cancelled_per_airline_day(records).withColumnRenamed("count", "cancelled")
    w = Window.partitionBy("name").orderBy("originDate").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("name", "originDate", "cancelled", F.sum("cancelled").over(w).alias("runningTotal"))


def cancellation_share_by_airline_day(records: DataFrame) -> DataFrame:
    """Per airline code and origin date: records, cancelled records and the cancelled share."""
    rows = records.select(
        fl("operatingAirline.iataCode").alias("iataCode"),
        fl("originDate").alias("originDate"),
        _is_cancelled().alias("c"),
    )
    kept = rows.where(F.col("iataCode").isNotNull() & present("originDate"))
    counts = kept.groupBy("iataCode", "originDate").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("c")).alias("cancelled")
    )
    return counts.withColumn("share", F.col("cancelled") / F.col("records"))


def status_counts_by_day(records: DataFrame) -> DataFrame:
    """One row per origin date with a column of record counts per status letter.

    Conditional counts in one aggregate rather than a pivot: the status columns
    are fixed, so no extra job is needed to discover pivot values.
    """
    status = fl("flightStatus")
    kept = records.where(present(fl("originDate"))).select(
        fl("originDate").alias("originDate"), status.alias("status")
    )
    s = F.col("status")
    known = [F.count_if(s == F.lit(code)).alias(code) for code in STATUS_COLUMNS]
    other = F.count_if(s.isNotNull() & ~s.isin(*STATUS_COLUMNS)).alias("other")
    missing = F.count_if(s.isNull()).alias("missing")
    return kept.groupBy("originDate").agg(*known, other, missing, F.count(F.lit(1)).alias("total"))


def strike_periods(records: DataFrame, share: float = 0.3, min_cancelled: int = 5) -> DataFrame:
    """Per airline name, runs of consecutive calendar days with a large cancelled share.

    A strike day has at least ``min_cancelled`` cancelled records and a cancelled
    share of at least ``share``.  Runs are found by the gaps-and-islands rule:
    within one airline, day number minus row number is constant along a run.
    """
    rows = records.select(
        fl("operatingAirline.name").alias("name"),
        iso_date(fl("originDate")).alias("day"),
        _is_cancelled().alias("c"),
    ).where(F.col("name").isNotNull() & F.col("day").isNotNull())
    daily = rows.groupBy("name", "day").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("c")).alias("cancelled")
    )
    strike = daily.where(
        (F.col("cancelled") >= min_cancelled) & (F.col("cancelled") / F.col("records") >= F.lit(share))
    )
    w = Window.partitionBy("name").orderBy("day")
    islands = strike.withColumn("run", F.unix_date("day") - F.row_number().over(w))
    return islands.groupBy("name", "run").agg(
        F.min("day").alias("start"),
        F.max("day").alias("end"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.sum("cancelled").alias("cancelled"),
    ).drop("run")


# -- expected-result SQL (DuckDB), over views named after the tables -----------------------------------

CANCELLATION_DATES_PER_AIRLINE_SQL = """
SELECT name, string_agg(d, ',' ORDER BY d) AS dates FROM (
  SELECT DISTINCT flight.operatingAirline.name AS name, coalesce(flight.originDate, 'null') AS d FROM flight_records
  WHERE flight.flightStatus = 'C' AND flight.operatingAirline.name IS NOT NULL
) GROUP BY name
"""

_CANCELLED_PER_DAY_SQL = """
SELECT flight.operatingAirline.name AS name, flight.originDate AS originDate, count(*) AS count FROM flight_records
WHERE flight.flightStatus = 'C' AND flight.operatingAirline.name IS NOT NULL
  AND flight.originDate IS NOT NULL AND flight.originDate <> ''
GROUP BY 1, 2
"""

PEAK_CANCELLATION_DAY_PER_AIRLINE_SQL = f"""
SELECT name, originDate, count FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY count DESC, originDate) AS r FROM ({_CANCELLED_PER_DAY_SQL})
) WHERE r = 1
"""

CUMULATIVE_CANCELLATIONS_SQL = f"""
SELECT name, originDate, count AS cancelled,
       sum(count) OVER (PARTITION BY name ORDER BY originDate ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS runningTotal
FROM ({_CANCELLED_PER_DAY_SQL})
"""

CANCELLATION_SHARE_BY_AIRLINE_DAY_SQL = """
SELECT iataCode, originDate, count(*) AS records, count(*) FILTER (WHERE c) AS cancelled,
       (count(*) FILTER (WHERE c)) / count(*) AS share
FROM (
  SELECT flight.operatingAirline.iataCode AS iataCode, flight.originDate AS originDate,
         coalesce(flight.flightStatus = 'C', false) AS c
  FROM flight_records
  WHERE flight.operatingAirline.iataCode IS NOT NULL AND flight.originDate IS NOT NULL AND flight.originDate <> ''
) GROUP BY 1, 2
"""

STATUS_COUNTS_BY_DAY_SQL = """
SELECT flight.originDate AS originDate,
  count(*) FILTER (WHERE flight.flightStatus = 'S') AS S,
  count(*) FILTER (WHERE flight.flightStatus = 'B') AS B,
  count(*) FILTER (WHERE flight.flightStatus = 'D') AS D,
  count(*) FILTER (WHERE flight.flightStatus = 'L') AS L,
  count(*) FILTER (WHERE flight.flightStatus = 'A') AS A,
  count(*) FILTER (WHERE flight.flightStatus = 'X') AS X,
  count(*) FILTER (WHERE flight.flightStatus = 'C') AS C,
  count(*) FILTER (WHERE flight.flightStatus IS NOT NULL AND flight.flightStatus NOT IN ('S', 'B', 'D', 'L', 'A', 'X', 'C')) AS other,
  count(*) FILTER (WHERE flight.flightStatus IS NULL) AS missing,
  count(*) AS total
FROM flight_records WHERE flight.originDate IS NOT NULL AND flight.originDate <> ''
GROUP BY 1
"""

STRIKE_PERIODS_SQL = """
WITH d AS (
  SELECT flight.operatingAirline.name AS name, try_strptime(flight.originDate, '%Y-%m-%d')::DATE AS day,
         count(*) AS records, count(*) FILTER (WHERE flight.flightStatus = 'C') AS cancelled
  FROM flight_records
  WHERE flight.operatingAirline.name IS NOT NULL AND regexp_full_match(flight.originDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(flight.originDate, '%Y-%m-%d') IS NOT NULL
  GROUP BY 1, 2
), s AS (
  SELECT *, day - (row_number() OVER (PARTITION BY name ORDER BY day))::INTEGER AS run FROM d
  WHERE cancelled >= 5 AND cancelled / records >= 0.3
)
SELECT name, min(day) AS start, max(day) AS "end", count(*)::INTEGER AS days, sum(cancelled)::BIGINT AS cancelled
FROM s GROUP BY name, run
"""
