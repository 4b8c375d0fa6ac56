"""What the clean flights make possible: peaks of traffic, and connections between them.

Both work on instants, not on rows: flights are first counted per airport and moment, so
the work after that is bounded by the clock and the airports, however large the feed is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolens.functions.columns import utc_date
from aerolens.plans.flight_table import CLEAN_FLIGHT_TABLE_SQL, latest_per_flight
from aerolens.schema import CANCELLED

MINUTE = 60_000_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def flights_going_ahead(records: DataFrame) -> DataFrame:
    """Clean flights whose latest status is not cancelled."""
    return latest_per_flight(records).where(~F.col("latest.flightStatus").eqNullSafe(F.lit(CANCELLED)))


def flights_under_way_peaks(records: DataFrame) -> DataFrame:
    """Per UTC date, the most flights under way at once, the first moment of it, and all flights of the date.

    A flight is under way from its departure up to its arrival, at most 24 hours later.
    Starts and ends are summed up within each hour; a running total over the hours
    carries on how many flights are under way when an hour begins.
    """
    start, end = F.unix_micros("departureTime"), F.unix_micros("arrivalTime")
    flights = flights_going_ahead(records).select(start.alias("start"), end.alias("end")).where((F.col("end") > F.col("start")) & (F.col("end") - F.col("start") <= DAY))

    def midnight(moment: Column) -> Column:
        return moment - F.pmod(moment, F.lit(DAY))

    # A day begins with a change of nothing, so that its first moment is looked at too.
    days = F.array_distinct(F.array(midnight(F.col("start")), midnight(F.col("end") - 1)))
    changes = F.concat(
        F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), F.lit(0).alias("flights"))),
        F.array(F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("flights"))),
        F.transform(days, lambda day: F.struct(day.alias("at"), F.lit(0).alias("change"), F.lit(1).alias("flights"))),
    )
    moments = (
        flights.select(F.inline(changes))
        .groupBy("at")
        .agg(F.sum("change").alias("change"), F.sum("flights").alias("flights"))
        .withColumn("hour", F.floor(F.col("at") / F.lit(HOUR)))
    )
    # One row per hour of the feed's time span.
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy("hour").agg(F.sum("change").alias("change")).select("hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"))
    within = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    levels = moments.withColumn("within", within).join(hours, "hour")
    peak = F.max(F.struct((F.col("carried") + F.col("within")).alias("peak"), (-F.col("at")).alias("at"))).alias("top")
    return (
        levels.groupBy(utc_date(F.timestamp_micros("at")).alias("day"))
        .agg(peak, F.sum("flights").alias("flights"))
        .where("flights > 0")
        .select("day", "top.peak", F.timestamp_micros(-F.col("top.at")).alias("peakAt"), "flights")
    )


def count_connections(arrivals: pa.Table, departures: pa.Table, shortest: int, longest: int) -> pa.Table:
    """Connections of one airport and period: arrivals that meet a departure in time, and pairs.

    Both tables hold counts per ``airport`` and moment ``at``.  Departures become running
    totals over time, one column per destination, so what an arrival can still reach is
    the difference of two rows, and a matrix product sums it up per origin.
    """
    origins, origin = np.unique(arrivals.column("airport").to_numpy(zero_copy_only=False), return_inverse=True)
    targets, target = np.unique(departures.column("airport").to_numpy(zero_copy_only=False), return_inverse=True)
    times, when = np.unique(arrivals.column("at").to_numpy(), return_inverse=True)
    leaving, place = np.unique(departures.column("at").to_numpy(), return_inverse=True)
    totals = np.zeros((len(leaving) + 1, len(targets)))
    totals[place + 1, target] = departures.column("n").to_numpy()
    totals = np.cumsum(totals, axis=0)
    reached = totals[np.searchsorted(leaving, times + longest, side="right")] - totals[np.searchsorted(leaving, times + shortest)]
    coming = np.zeros((len(origins), len(times)))
    coming[origin, when] = arrivals.column("n").to_numpy()
    pairs, meeting = coming @ reached, coming @ (reached > 0)
    a, b = np.nonzero((pairs > 0) & (origins[:, None] != targets))
    columns = {"fromAirport": origins[a], "toAirport": targets[b], "arrivals": meeting[a, b], "connections": pairs[a, b]}
    return pa.table({c: pa.array(v.astype(np.int64) if v.dtype.kind == "f" else v) for c, v in columns.items()})


def transfer_connections(records: DataFrame, shortest_minutes: int = 45, longest_minutes: int = 180) -> DataFrame:
    """Per origin, transfer airport and destination: arrivals that meet an onward flight, and such pairs.

    Pairs are counted hour by hour and never listed.
    """
    if not 0 <= shortest_minutes <= longest_minutes:
        raise ValueError("the shortest transfer must not exceed the longest")
    shortest, longest = shortest_minutes * MINUTE, longest_minutes * MINUTE
    flights = flights_going_ahead(records)

    def counted(via: str, airport: str, time: str) -> DataFrame:
        rows = flights.select(F.col(via).alias("via"), F.col(airport).alias("airport"), F.unix_micros(time).alias("at"))
        return rows.dropna().groupBy("via", "airport", "at").agg(F.count("*").alias("n"))

    arrivals = counted("arrivalAirport", "departureAirport", "arrivalTime")
    departures = counted("departureAirport", "arrivalAirport", "departureTime")
    # Airports that only one other airport is linked with offer no connection.
    ends = [side.groupBy("via").agg(F.min("airport").alias(f"{name}low"), F.max("airport").alias(f"{name}high")) for side, name in ((arrivals, "a"), (departures, "d"))]
    served = ends[0].join(ends[1], "via").where("least(alow, dlow) <> greatest(ahigh, dhigh)").select("via")

    def hour(moment: Column) -> Column:
        return F.floor(moment / F.lit(HOUR))

    coming = arrivals.join(served, "via", "left_semi").withColumn("hour", hour(F.col("at")))
    # A departure belongs to every hour from which it can be reached.
    hours = F.sequence(hour(F.col("at") - longest), hour(F.col("at") - shortest))
    leaving = departures.join(served, "via", "left_semi").withColumn("hour", F.explode(hours))

    def run(key: tuple[pa.Scalar, ...], left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"fromAirport": [], "viaAirport": [], "toAirport": [], "arrivals": [], "connections": []}, schema=_CONNECTIONS)
        found = count_connections(left, right, shortest, longest)
        return found.add_column(1, "viaAirport", pa.array([key[0].as_py()] * found.num_rows, pa.string())).cast(_CONNECTIONS)

    parts = coming.groupBy("via", "hour").cogroup(leaving.groupBy("via", "hour")).applyInArrow(
        run, "fromAirport string, viaAirport string, toAirport string, arrivals long, connections long"
    )
    return parts.groupBy("fromAirport", "viaAirport", "toAirport").agg(F.sum("arrivals").alias("arrivals"), F.sum("connections").alias("connections"))


_CONNECTIONS = pa.schema(
    [("fromAirport", pa.string()), ("viaAirport", pa.string()), ("toAirport", pa.string()), ("arrivals", pa.int64()), ("connections", pa.int64())]
)


# -- expected-result SQL (DuckDB), over views named after the tables -----------------------------------

FLIGHTS_UNDER_WAY_PEAKS_SQL = f"""
WITH flights AS ({CLEAN_FLIGHT_TABLE_SQL}), f AS (
  SELECT epoch_us(departureTime) AS s, epoch_us(arrivalTime) AS e FROM flights
  WHERE flightStatus IS DISTINCT FROM 'C' AND arrivalTime > departureTime AND epoch_us(arrivalTime) - epoch_us(departureTime) <= 86400000000
), d AS (
  SELECT day, count(*) AS flights FROM (SELECT DISTINCT s, e, n, unnest([s // 86400000000, (e - 1) // 86400000000]) AS day
    FROM (SELECT *, row_number() OVER () AS n FROM f)) GROUP BY day
), m AS (
  SELECT DISTINCT day, greatest(s, day * 86400000000) AS moment FROM d JOIN f ON s < (day + 1) * 86400000000 AND e > day * 86400000000
), l AS (
  SELECT day, moment, count(*) AS level FROM m JOIN f ON s <= moment AND e > moment GROUP BY day, moment
)
SELECT DATE '1970-01-01' + day::INTEGER AS day, max(level) AS peak, make_timestamptz(arg_min(moment, (-level, moment))) AS peakAt, any_value(flights) AS flights
FROM l JOIN d USING (day) GROUP BY day
"""

TRANSFER_CONNECTIONS_SQL = f"""
WITH flights AS ({CLEAN_FLIGHT_TABLE_SQL}), f AS (SELECT *, row_number() OVER () AS n FROM flights WHERE flightStatus IS DISTINCT FROM 'C')
SELECT a.departureAirport AS fromAirport, a.arrivalAirport AS viaAirport, b.arrivalAirport AS toAirport,
       count(DISTINCT a.n) AS arrivals, count(*) AS connections
FROM f a JOIN f b ON b.departureAirport = a.arrivalAirport AND b.arrivalAirport <> a.departureAirport
  AND b.departureTime BETWEEN a.arrivalTime + INTERVAL 45 MINUTE AND a.arrivalTime + INTERVAL 180 MINUTE
GROUP BY 1, 2, 3
"""
