"""Traffic breakdowns: by direction, destination, gate, aircraft, airline, day and hour.

Every breakdown aggregates before anything else touches the rows: counts go
through a partial aggregate before the shuffle, and windows and rankings run
over the aggregated rows (a few per airport, airline or day), never over raw
records.  Hot keys such as the busiest airport are therefore combined on the
map side.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolens.functions.columns import (
    direction,
    fl,
    gate_label,
    gate_list,
    has_full_time,
    hour_of_day,
    iso_date,
    present,
    remote_airport,
    scheduled_instant,
    time_of_day,
    utc_date,
)
from aerolens.operators.filters import distinct_values, within_time_of_day
from aerolens.operators.ranking import argmax_per_group, top_k_per_group
from aerolens.plans.tasks import BERLIN, departures
from aerolens.schema import CANCELLED


def destinations_by_direction(records: DataFrame) -> DataFrame:
    """Records per direction and remote airport (the far end of each flight)."""
    rows = records.select(direction().alias("direction"), remote_airport().alias("remoteAirport"))
    return rows.where(present("remoteAirport")).groupBy("direction", "remoteAirport").count()


def gate_usage_by_destination(records: DataFrame) -> DataFrame:
    """Departure records per destination and gate label (non-empty both)."""
    rows = departures(records).select(fl("arrivalAirport").alias("arrivalAirport"), gate_label().alias("gate"))
    return rows.where(present("arrivalAirport") & present("gate")).groupBy("arrivalAirport", "gate").count()


def single_gate_uses(records: DataFrame) -> DataFrame:
    """One row per non-empty gate element of every departure record: ``(arrivalAirport, scheduled, gate)``."""
    # Leaves are picked before the explode so the scan reads only these members.
    leaves = departures(records).select(
        fl("arrivalAirport").alias("arrivalAirport"),
        fl("departure.scheduled").alias("departureScheduled"),
        gate_list().alias("gates"),
    )
    rows = leaves.select("arrivalAirport", "departureScheduled", F.explode("gates").alias("gate"))
    return rows.where(present("gate"))


def berlin_gate_uses_per_gate(records: DataFrame, airports: Iterable[str] = BERLIN) -> DataFrame:
    """Uses of each single gate by departures to the given airports; several gates count once each."""
    airports = distinct_values(airports, "airport")
    bound = departures(records).where(fl("arrivalAirport").isin(airports))
    uses = single_gate_uses(bound).groupBy("gate").agg(F.count(F.lit(1)).alias("uses"))
    return uses.orderBy(F.col("uses").desc(), F.col("gate").asc())


def gate_hourly_load(records: DataFrame) -> DataFrame:
    """Departure gate uses per single gate and scheduled hour of day."""
    uses = single_gate_uses(records.where(has_full_time(fl("departure.scheduled"))))
    return uses.groupBy("gate", hour_of_day("departureScheduled").alias("hour")).agg(
        F.count(F.lit(1)).alias("uses")
    )


def gate_turnaround(records: DataFrame) -> DataFrame:
    """Per single gate and UTC day, how closely its scheduled departures follow each other.

    A flight at a gate is its airline code, destination and scheduled instant;
    re-sent and repeated records of it count once.  Its latest record decides
    whether it is cancelled; a cancelled flight gives its slots back.  ``slots`` is the number of distinct scheduled instants at the gate that
    day, ``shared_slots`` those taken by two or more flights (double bookings),
    and the gaps are the minutes between successive slots (null with one slot).
    Stamps without a zone are skipped rather than guessed.

    Flights are first reduced to one row per (gate, day, instant) with a
    partial aggregate before the shuffle, so the window over a gate's day holds
    at most one row per distinct instant of that day whatever the data volume.
    """
    # Leaves are picked before the explode so the scan reads only these members.
    leaves = departures(records).select(
        gate_list().alias("gates"),
        F.struct("received_at", fl("flightStatus").isNotNull(), fl("flightStatus")).alias("report"),
        scheduled_instant(fl("departure.scheduled")).alias("slot"),
        F.struct(fl("operatingAirline.iataCode"), fl("arrivalAirport")).alias("flight_key"),
    )
    # A cancellation may come without gates, so a flight keeps those of all its records.
    flights = leaves.where(F.col("slot").isNotNull()).groupBy("flight_key", "slot").agg(
        F.max("report").getField("flightStatus").alias("status"), F.array_distinct(F.flatten(F.collect_set("gates"))).alias("gates")
    )
    flying = flights.where(~F.col("status").eqNullSafe(F.lit(CANCELLED)))
    uses = flying.select(F.explode("gates").alias("gate"), "slot", "flight_key")
    kept = uses.where(present("gate")).withColumn("day", utc_date("slot"))
    slots = kept.groupBy("gate", "day", "slot").agg(F.count_distinct("flight_key").alias("flights"))
    w = Window.partitionBy("gate", "day").orderBy("slot")
    gaps = slots.withColumn(
        "gap", (F.unix_micros(F.lead("slot").over(w)) - F.unix_micros("slot")) / F.lit(60_000_000.0)
    )
    return gaps.groupBy("gate", "day").agg(
        F.sum("flights").alias("departures"),
        F.count(F.lit(1)).alias("slots"),
        F.count(F.when(F.col("flights") > 1, F.lit(1))).alias("shared_slots"),
        F.min("gap").alias("min_gap_minutes"),
        F.max("gap").alias("max_gap_minutes"),
    )


def aircraft_counts_per_date(records: DataFrame) -> DataFrame:
    """Departure records per origin date and aircraft model name."""
    rows = departures(records).select(
        fl("originDate").alias("originDate"), fl("aircraftType.modelName").alias("modelName")
    )
    return rows.where(present("originDate") & present("modelName")).groupBy("originDate", "modelName").count()


def top_aircraft_per_date(records: DataFrame, k: int = 3) -> DataFrame:
    """The k most-used model names per origin date, ranked 1..k."""
    ranked = top_k_per_group(aircraft_counts_per_date(records), "originDate", "modelName", k)
    return ranked.select("originDate", F.col("rank").cast("int"), "modelName", "count")


def hourly_traffic_profile(flat: DataFrame) -> DataFrame:
    """Flat records per scheduled hour of day, by hour."""
    counts = flat.where(has_full_time("scheduled")).groupBy(hour_of_day("scheduled").alias("hour")).count()
    return counts.orderBy("hour")


def window_average_by_airline(flat: DataFrame, lower: str = "13:00:00", upper: str = "14:00:00") -> DataFrame:
    """Per display code: dates with a record in [lower, upper] and the mean records per such date."""
    kept = flat.where(present("scheduled") & present("originDate") & within_time_of_day("scheduled", lower, upper))
    daily = kept.groupBy("airlineDisplayCode", "originDate").count()
    return daily.groupBy("airlineDisplayCode").agg(
        F.count(F.lit(1)).alias("days"), F.avg("count").cast("double").alias("avgFlights")
    )


def daily_counts_by_airline(flat: DataFrame) -> DataFrame:
    """Flat records per origin date and airline display code."""
    return flat.where(present("originDate")).groupBy("originDate", "airlineDisplayCode").count()


def airline_destination_rollup(records: DataFrame) -> DataFrame:
    """Departure records per airline and destination, with per-airline subtotals and a total.

    ``level`` is 0 for detail rows, 1 for an airline's subtotal and 2 for the total.
    """
    rows = departures(records).select(
        fl("operatingAirline.iataCode").alias("iataCode"), fl("arrivalAirport").alias("arrivalAirport")
    )
    kept = rows.where(F.col("iataCode").isNotNull() & present("arrivalAirport"))
    # Count the finest groups first: the rollup then expands a few aggregated rows
    # per airline and destination instead of every record.
    detail = kept.groupBy("iataCode", "arrivalAirport").count()
    rolled = detail.rollup("iataCode", "arrivalAirport").agg(
        F.grouping_id().alias("gid"), F.sum("count").alias("count")
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select("iataCode", "arrivalAirport", level.alias("level"), "count")


def traffic_cube(records: DataFrame) -> DataFrame:
    """Record counts over all combinations of direction, airline code and status.

    ``grouping`` is the mask of rolled-up columns: 4 direction, 2 airline, 1 status.
    """
    rows = records.select(
        direction().alias("direction"),
        fl("operatingAirline.iataCode").alias("iataCode"),
        fl("flightStatus").alias("status"),
    )
    # Count the finest groups first (nulls in the data are groups like any other);
    # the cube then expands those few rows eight ways instead of every record.
    detail = rows.groupBy("direction", "iataCode", "status").count()
    cube = detail.cube("direction", "iataCode", "status").agg(
        F.grouping_id().alias("gid"), F.sum("count").alias("count")
    )
    return cube.select("direction", "iataCode", "status", F.col("gid").cast("int").alias("grouping"), "count")


def first_last_departure_per_day(records: DataFrame) -> DataFrame:
    """Per origin date, the earliest and latest scheduled departure time of day."""
    rows = departures(records).select(
        fl("originDate").alias("originDate"), fl("departure.scheduled").alias("stamp")
    )
    kept = rows.where(present("originDate") & has_full_time("stamp")).select(
        "originDate", time_of_day("stamp").alias("t")
    )
    return kept.groupBy("originDate").agg(
        F.min("t").alias("first"), F.max("t").alias("last"), F.count(F.lit(1)).alias("departures")
    )


def busiest_hour_per_day(flat: DataFrame) -> DataFrame:
    """Per origin date, the scheduled hour with most flat records (earliest hour on a tie)."""
    kept = flat.where(present("originDate") & has_full_time("scheduled"))
    counts = kept.groupBy("originDate", hour_of_day("scheduled").alias("hour")).count()
    return argmax_per_group(counts, "originDate", "hour")


def rolling_destination_counts(records: DataFrame, days: int = 7) -> DataFrame:
    """Daily departure records per destination with a trailing ``days``-day total.

    The window runs over one row per destination and day, ordered by the day
    number, with a calendar range frame so missing days add nothing.
    """
    rows = departures(records).select(
        fl("arrivalAirport").alias("arrivalAirport"), iso_date(fl("originDate")).alias("originDate")
    )
    daily = rows.where(present("arrivalAirport") & F.col("originDate").isNotNull()).groupBy(
        "arrivalAirport", "originDate"
    ).count()
    day_no = F.unix_date("originDate")
    w = Window.partitionBy("arrivalAirport").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return daily.select("arrivalAirport", "originDate", "count", F.sum("count").over(w).alias("last7"))


def day_over_day_change(records: DataFrame) -> DataFrame:
    """Per airline code and origin date: records, the previous date's records and the change."""
    rows = records.select(
        fl("operatingAirline.iataCode").alias("iataCode"), fl("originDate").alias("originDate")
    )
    daily = rows.where(F.col("iataCode").isNotNull() & present("originDate")).groupBy("iataCode", "originDate").count()
    w = Window.partitionBy("iataCode").orderBy("originDate")
    previous = F.lag("count").over(w)
    return daily.select(
        "iataCode", "originDate", "count", previous.alias("previous"), (F.col("count") - previous).alias("change")
    )


def distinct_destinations_per_airline(records: DataFrame) -> DataFrame:
    """Per airline code, the exact number of distinct destinations and its departure records."""
    rows = departures(records).select(
        fl("operatingAirline.iataCode").alias("iataCode"), fl("arrivalAirport").alias("arrivalAirport")
    )
    kept = rows.where(F.col("iataCode").isNotNull() & present("arrivalAirport"))
    per_pair = kept.groupBy("iataCode", "arrivalAirport").count()
    return per_pair.groupBy("iataCode").agg(
        F.count(F.lit(1)).alias("destinations"), F.sum("count").alias("records")
    )


def airline_share_of_traffic(records: DataFrame) -> DataFrame:
    """Per origin date, each airline code's share of all that date's records."""
    rows = records.select(fl("originDate").alias("originDate"), fl("operatingAirline.iataCode").alias("iataCode"))
    daily = rows.where(present("originDate")).groupBy("originDate", "iataCode").count()
    day_total = F.sum("count").over(Window.partitionBy("originDate"))
    shares = daily.select("originDate", "iataCode", "count", (F.col("count") / day_total).alias("share"))
    return shares.where(F.col("iataCode").isNotNull())


def origin_vs_scheduled_date(flat: DataFrame) -> DataFrame:
    """Flat records whose origin date differs from their scheduled date, per pair of dates."""
    rows = flat.select("originDate", F.substring("scheduled", 1, 10).alias("scheduledDate"), "scheduled")
    kept = rows.where(
        present("originDate") & (F.length("scheduled") >= 10) & (F.col("originDate") != F.col("scheduledDate"))
    )
    return kept.groupBy("originDate", "scheduledDate").count()


# -- expected-result SQL (DuckDB), over views named after the tables -----------------------------------

_DIRECTION_SQL = "CASE WHEN contains(file_name, 'DEPARTURES') THEN 'DEPARTURES' WHEN contains(file_name, 'ARRIVALS') THEN 'ARRIVALS' END"
_GATES_SQL = "list_transform(flight.departure.gates, lambda g: g.gate)"

DESTINATIONS_BY_DIRECTION_SQL = f"""
SELECT direction, remoteAirport, count(*) AS count FROM (
  SELECT {_DIRECTION_SQL} AS direction,
         CASE {_DIRECTION_SQL} WHEN 'DEPARTURES' THEN flight.arrivalAirport WHEN 'ARRIVALS' THEN flight.departureAirport END AS remoteAirport
  FROM flight_records
) WHERE remoteAirport IS NOT NULL AND remoteAirport <> '' GROUP BY 1, 2
"""

GATE_USAGE_BY_DESTINATION_SQL = f"""
SELECT arrivalAirport, gate, count(*) AS count FROM (
  SELECT flight.arrivalAirport AS arrivalAirport,
         coalesce(array_to_string(list_filter({_GATES_SQL}, lambda x: x IS NOT NULL), ''), '') AS gate
  FROM flight_records WHERE contains(file_name, 'DEPARTURES')
) WHERE arrivalAirport IS NOT NULL AND arrivalAirport <> '' AND gate <> '' GROUP BY 1, 2
"""

BERLIN_GATE_USES_PER_GATE_SQL = f"""
SELECT gate, count(*) AS uses FROM (
  SELECT unnest({_GATES_SQL}) AS gate FROM flight_records
  WHERE contains(file_name, 'DEPARTURES') AND flight.arrivalAirport IN ('TXL', 'SXF')
) WHERE gate IS NOT NULL AND gate <> '' GROUP BY gate ORDER BY uses DESC, gate
"""

GATE_HOURLY_LOAD_SQL = f"""
SELECT gate, hour, count(*) AS uses FROM (
  SELECT unnest({_GATES_SQL}) AS gate, substr(flight.departure.scheduled, 12, 2) AS hour FROM flight_records
  WHERE contains(file_name, 'DEPARTURES') AND length(flight.departure.scheduled) >= 19
) WHERE gate IS NOT NULL AND gate <> '' GROUP BY 1, 2
"""

GATE_TURNAROUND_SQL = f"""
WITH u AS (
  SELECT unnest({_GATES_SQL}) AS gate,
         coalesce(try_strptime(regexp_replace(flight.departure.scheduled, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S%z'),
                  try_strptime(regexp_replace(flight.departure.scheduled, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z')) AS slot,
         flight.operatingAirline.iataCode AS iataCode, flight.arrivalAirport AS arrivalAirport
  FROM flight_records WHERE contains(file_name, 'DEPARTURES')
), l AS (
  SELECT coalesce(try_strptime(regexp_replace(flight.departure.scheduled, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S%z'),
                  try_strptime(regexp_replace(flight.departure.scheduled, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z')) AS slot,
         flight.operatingAirline.iataCode AS iataCode, flight.arrivalAirport AS arrivalAirport,
         last(flight.flightStatus ORDER BY received_at, flight.flightStatus NULLS FIRST) AS status
  FROM flight_records WHERE contains(file_name, 'DEPARTURES') GROUP BY 1, 2, 3
), f AS (
  SELECT DISTINCT gate, DATE '1970-01-01' + CAST(epoch_us(slot) // 86400000000 AS INTEGER) AS day, slot, iataCode, arrivalAirport
  FROM u WHERE gate IS NOT NULL AND gate <> '' AND slot IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM l WHERE l.status = 'C' AND l.slot = u.slot AND l.iataCode IS NOT DISTINCT FROM u.iataCode
      AND l.arrivalAirport IS NOT DISTINCT FROM u.arrivalAirport)
), s AS (
  SELECT gate, day, slot, count(*) AS flights FROM f GROUP BY 1, 2, 3
), g AS (
  SELECT *, (epoch_us(lead(slot) OVER (PARTITION BY gate, day ORDER BY slot)) - epoch_us(slot)) / 60000000.0 AS gap FROM s
)
SELECT gate, day, sum(flights) AS departures, count(*) AS slots, count(*) FILTER (WHERE flights > 1) AS shared_slots,
       min(gap) AS min_gap_minutes, max(gap) AS max_gap_minutes
FROM g GROUP BY 1, 2
"""

AIRCRAFT_COUNTS_PER_DATE_SQL = """
SELECT flight.originDate AS originDate, flight.aircraftType.modelName AS modelName, count(*) AS count
FROM flight_records
WHERE contains(file_name, 'DEPARTURES') AND flight.originDate IS NOT NULL AND flight.originDate <> ''
  AND flight.aircraftType.modelName IS NOT NULL AND flight.aircraftType.modelName <> ''
GROUP BY 1, 2
"""

TOP_AIRCRAFT_PER_DATE_SQL = f"""
SELECT originDate, rank::INTEGER AS rank, modelName, count FROM (
  SELECT *, row_number() OVER (PARTITION BY originDate ORDER BY count DESC, modelName) AS rank
  FROM ({AIRCRAFT_COUNTS_PER_DATE_SQL})
) WHERE rank <= 3
"""

HOURLY_TRAFFIC_PROFILE_SQL = """
SELECT substr(scheduled, 12, 2) AS hour, count(*) AS count FROM flat_flights
WHERE length(scheduled) >= 19 GROUP BY 1 ORDER BY 1
"""

WINDOW_AVERAGE_BY_AIRLINE_SQL = """
SELECT airlineDisplayCode, count(*) AS days, avg(n)::DOUBLE AS avgFlights FROM (
  SELECT airlineDisplayCode, originDate, count(*) AS n FROM flat_flights
  WHERE scheduled <> '' AND originDate IS NOT NULL AND originDate <> ''
    AND substr(scheduled, 12, 8) BETWEEN '13:00:00' AND '14:00:00'
  GROUP BY 1, 2
) GROUP BY 1
"""

DAILY_COUNTS_BY_AIRLINE_SQL = """
SELECT originDate, airlineDisplayCode, count(*) AS count FROM flat_flights
WHERE originDate IS NOT NULL AND originDate <> '' GROUP BY 1, 2
"""

AIRLINE_DESTINATION_ROLLUP_SQL = """
SELECT iataCode, arrivalAirport,
       (CASE grouping(iataCode, arrivalAirport) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END)::INTEGER AS level,
       count(*) AS count
FROM (
  SELECT flight.operatingAirline.iataCode AS iataCode, flight.arrivalAirport AS arrivalAirport FROM flight_records
  WHERE contains(file_name, 'DEPARTURES') AND flight.operatingAirline.iataCode IS NOT NULL
    AND flight.arrivalAirport IS NOT NULL AND flight.arrivalAirport <> ''
) GROUP BY ROLLUP (iataCode, arrivalAirport)
"""

TRAFFIC_CUBE_SQL = f"""
SELECT direction, iataCode, status, grouping(direction, iataCode, status)::INTEGER AS grouping, count(*) AS count
FROM (
  SELECT {_DIRECTION_SQL} AS direction, flight.operatingAirline.iataCode AS iataCode, flight.flightStatus AS status
  FROM flight_records
) GROUP BY CUBE (direction, iataCode, status)
"""

FIRST_LAST_DEPARTURE_PER_DAY_SQL = """
SELECT flight.originDate AS originDate, min(substr(flight.departure.scheduled, 12, 8)) AS first,
       max(substr(flight.departure.scheduled, 12, 8)) AS last, count(*) AS departures
FROM flight_records
WHERE contains(file_name, 'DEPARTURES') AND flight.originDate IS NOT NULL AND flight.originDate <> ''
  AND length(flight.departure.scheduled) >= 19
GROUP BY 1
"""

BUSIEST_HOUR_PER_DAY_SQL = """
SELECT originDate, hour, count FROM (
  SELECT originDate, hour, count, row_number() OVER (PARTITION BY originDate ORDER BY count DESC, hour) AS r FROM (
    SELECT originDate, substr(scheduled, 12, 2) AS hour, count(*) AS count FROM flat_flights
    WHERE originDate IS NOT NULL AND originDate <> '' AND length(scheduled) >= 19 GROUP BY 1, 2
  )
) WHERE r = 1
"""

ROLLING_DESTINATION_COUNTS_SQL = """
WITH d AS (
  SELECT flight.arrivalAirport AS arrivalAirport, try_strptime(flight.originDate, '%Y-%m-%d')::DATE AS originDate, count(*) AS count
  FROM flight_records
  WHERE contains(file_name, 'DEPARTURES') AND flight.arrivalAirport IS NOT NULL AND flight.arrivalAirport <> ''
    AND regexp_full_match(flight.originDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(flight.originDate, '%Y-%m-%d') IS NOT NULL
  GROUP BY 1, 2
)
SELECT a.arrivalAirport, a.originDate, a.count, sum(b.count)::BIGINT AS last7
FROM d a JOIN d b ON a.arrivalAirport = b.arrivalAirport
  AND b.originDate BETWEEN a.originDate - INTERVAL 6 DAY AND a.originDate
GROUP BY 1, 2, 3
"""

DAY_OVER_DAY_CHANGE_SQL = """
SELECT iataCode, originDate, count, previous, count - previous AS change FROM (
  SELECT *, lag(count) OVER (PARTITION BY iataCode ORDER BY originDate) AS previous FROM (
    SELECT flight.operatingAirline.iataCode AS iataCode, flight.originDate AS originDate, count(*) AS count
    FROM flight_records
    WHERE flight.operatingAirline.iataCode IS NOT NULL AND flight.originDate IS NOT NULL AND flight.originDate <> ''
    GROUP BY 1, 2
  )
)
"""

DISTINCT_DESTINATIONS_PER_AIRLINE_SQL = """
SELECT flight.operatingAirline.iataCode AS iataCode, count(DISTINCT flight.arrivalAirport) AS destinations, count(*) AS records
FROM flight_records
WHERE contains(file_name, 'DEPARTURES') AND flight.operatingAirline.iataCode IS NOT NULL
  AND flight.arrivalAirport IS NOT NULL AND flight.arrivalAirport <> ''
GROUP BY 1
"""

AIRLINE_SHARE_OF_TRAFFIC_SQL = """
SELECT originDate, iataCode, count, count / dayTotal AS share FROM (
  SELECT originDate, iataCode, count, sum(count) OVER (PARTITION BY originDate) AS dayTotal FROM (
    SELECT flight.originDate AS originDate, flight.operatingAirline.iataCode AS iataCode, count(*) AS count
    FROM flight_records WHERE flight.originDate IS NOT NULL AND flight.originDate <> '' GROUP BY 1, 2
  )
) WHERE iataCode IS NOT NULL
"""

ORIGIN_VS_SCHEDULED_DATE_SQL = """
SELECT originDate, substr(scheduled, 1, 10) AS scheduledDate, count(*) AS count FROM flat_flights
WHERE originDate IS NOT NULL AND originDate <> '' AND length(scheduled) >= 10
  AND originDate <> substr(scheduled, 1, 10)
GROUP BY 1, 2
"""
