"""What was known about flights when, how punctual they were, and the timetable behind them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from aerolens.functions.columns import flat_scheduled, fl, iso_date, present, utc_date
from aerolens.plans.records import FLIGHT_IDENTITY, crowded_flights, identified_reports, receipt_run
from aerolens.schema import CANCELLED

_STAMP = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"


def _beside(rows: DataFrame, value: str, name: str, later: bool) -> DataFrame:
    """Add ``value`` of the flight's next earlier or later row as a struct, null if there is none.

    One flight may hold a large share of all rows, so each window holds one ``run`` of
    its receipt times.  Only the rows at the runs' edges look across to the next run.
    """
    toward = F.desc if later else F.asc
    within = Window.partitionBy(*FLIGHT_IDENTITY, "run").orderBy(toward("received_at"))
    whole = within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = rows.select(
        "*", F.lag(F.struct(value)).over(within).alias(name), F.last(F.struct(value)).over(whole).alias("edge")
    )
    across = Window.partitionBy(*FLIGHT_IDENTITY).orderBy(toward("run"))
    edges = marked.where(F.col(name).isNull()).withColumn(name, F.lag("edge").over(across))
    return marked.where(F.col(name).isNotNull()).unionByName(edges).drop("edge")


def with_status_begins(reports: DataFrame) -> tuple[DataFrame, WindowSpec]:
    """Mark the reports with which a status begins, and return the order of each flight's rows that they are marked in.

    Rows that are ``timed`` only stand in that order, after the reports of their moment.
    The flight's hash leads the order, as whole numbers are far quicker to sort than texts.
    """
    order = Window.partitionBy("hash", *FLIGHT_IDENTITY).orderBy("received_at", "timed", "flightStatus")
    here = F.struct("received_at", "timed")
    # Of several reports at one moment the last one counts, which has the largest status.
    counts = ~F.col("timed") & ~F.lead(here).over(order).eqNullSafe(here)
    before = F.last(F.when(F.col("counts"), F.struct("flightStatus")), ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    unchanged = F.col("before").isNotNull() & F.col("before.flightStatus").eqNullSafe(F.col("flightStatus"))
    rows = reports.withColumn("hash", F.xxhash64(*FLIGHT_IDENTITY)).withColumn("counts", counts).withColumn("before", before)
    return rows.withColumn("begins", F.col("counts") & ~unchanged).drop("counts", "before"), order


def flight_status_history(records: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Per flight, the periods in which one status was known: ``validFrom`` to ``validTo``.

    Receipts at one moment count as one, so repeated records change nothing.  The
    last period of a flight has no end.  Flights with a large share of all rows are cut
    into runs of ``bucket_seconds`` of receipt time, which changes no result.
    """
    reports = identified_reports(records)
    crowded = crowded_flights(reports)
    marked, order = with_status_begins((reports if crowded is None else reports.where(~crowded)).withColumn("timed", F.lit(False)))
    periods = marked.where("begins").select(
        *FLIGHT_IDENTITY, "flightStatus", F.col("received_at").alias("validFrom"), F.lead("received_at").over(order).alias("validTo")
    )
    return periods if crowded is None else periods.unionByName(status_history_in_runs(reports.where(crowded), bucket_seconds))


def status_history_in_runs(reports: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """The same periods for flights with very many reports, each cut into runs of receipt time."""
    moments = reports.groupBy(*FLIGHT_IDENTITY, "received_at").agg(F.max("flightStatus").alias("flightStatus"))
    moments = moments.withColumn("run", receipt_run(bucket_seconds))
    unchanged = F.col("before").isNotNull() & F.col("before.flightStatus").eqNullSafe(F.col("flightStatus"))
    starts = _beside(moments, "flightStatus", "before", later=False).where(~unchanged).drop("before")
    return _beside(starts, "received_at", "after", later=True).select(
        *FLIGHT_IDENTITY,
        "flightStatus",
        F.col("received_at").alias("validFrom"),
        F.col("after.received_at").alias("validTo"),
    )


def cancellations_as_known(records: DataFrame) -> DataFrame:
    """Per delivery day and origin date, the flights known and cancelled by the end of that day.

    Each flight's last status per day becomes changes of two running totals, so only
    daily changes are summed up.  The delivery days are a short calendar.
    """
    reports = identified_reports(records).where(present("originDate")).withColumn("asOf", utc_date("received_at"))
    latest = F.max(F.struct("received_at", F.col("flightStatus").isNotNull().alias("known"), "flightStatus"))
    daily = reports.groupBy(*FLIGHT_IDENTITY, "asOf").agg(latest.getField("flightStatus").eqNullSafe(F.lit(CANCELLED)).cast("int").alias("c"))
    before = F.lag("c").over(Window.partitionBy(*FLIGHT_IDENTITY).orderBy("asOf"))
    changes = (
        daily.select("originDate", "asOf", before.isNull().cast("int").alias("f"), (F.col("c") - F.coalesce(before, F.lit(0))).alias("c"))
        .groupBy("originDate", "asOf")
        .agg(F.sum("f").alias("f"), F.sum("c").alias("c"))
    )
    days = sorted(r["asOf"] for r in reports.select("asOf").distinct().collect())
    calendar = F.array(*map(F.lit, days)).cast("array<date>")
    grid = changes.groupBy("originDate").agg(F.min("asOf").alias("first")).select(
        "originDate", F.explode(F.filter(calendar, lambda day: day >= F.col("first"))).alias("asOf")
    )
    so_far = Window.partitionBy("originDate").orderBy("asOf")
    return grid.join(changes, ["originDate", "asOf"], "left").select(
        "asOf",
        "originDate",
        F.sum(F.coalesce("f", F.lit(0))).over(so_far).alias("flights"),
        F.sum(F.coalesce("c", F.lit(0))).over(so_far).alias("cancelled"),
    )


def route_timetable(records: DataFrame) -> DataFrame:
    """Per airline, route and time of day: weekdays served, first and last date, and dates missed."""
    stamp = flat_scheduled()
    key = ["iataCode", "departureAirport", "arrivalAirport", "time"]
    flown = records.where(F.length(stamp) >= 19).select(
        fl("operatingAirline.iataCode").alias("iataCode"),
        fl("departureAirport").alias("departureAirport"),
        fl("arrivalAirport").alias("arrivalAirport"),
        F.substring(stamp, 12, 8).alias("time"),
        iso_date(fl("originDate")).alias("day"),
    )
    flown = flown.where(present("iataCode") & present("departureAirport") & present("arrivalAirport") & F.col("day").isNotNull())
    routes = flown.distinct().groupBy(*key).agg(
        F.min("day").alias("firstDate"),
        F.max("day").alias("lastDate"),
        F.count("*").alias("dates"),
        F.sort_array(F.collect_set(F.weekday("day") + 1)).alias("served"),
    )
    span = F.datediff("lastDate", "firstDate")

    def occurrences(weekday: Column) -> Column:
        return F.floor((span - F.pmod(weekday - 1 - F.weekday("firstDate"), F.lit(7))) / 7) + 1

    due = F.aggregate("served", F.lit(0).cast("long"), lambda total, weekday: total + occurrences(weekday))
    return routes.select(
        *key, "firstDate", "lastDate", "dates", F.array_join("served", "").alias("weekdays"), (due - F.col("dates")).alias("missed")
    )


def stamp_instant(stamp: Column) -> Column:
    """A stamp as an instant; one without a zone is UTC, any other shape is null."""
    has_zone = stamp.endswith("Z") | F.substring(stamp, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, stamp).otherwise(F.concat(stamp, F.lit("Z")))
    return F.when(stamp.rlike(_STAMP), zoned.try_cast("timestamp"))


def airline_on_time_delays(timed: DataFrame) -> DataFrame:
    """Per airline and origin date, the mean delay in seconds of departures and of arrivals."""

    def delay(side: str) -> Column:
        actual, scheduled = (F.unix_micros(stamp_instant(fl(f"{side}.{which}"))) for which in ("actual", "scheduled"))
        return (actual - scheduled) / F.lit(1_000_000.0)

    rows = timed.select(
        fl("operatingAirline.iataCode").alias("iataCode"),
        fl("originDate").alias("originDate"),
        delay("departure").alias("departure"),
        delay("arrival").alias("arrival"),
    ).where(F.col("iataCode").isNotNull() & present("originDate") & F.coalesce("departure", "arrival").isNotNull())
    return rows.groupBy("iataCode", "originDate").agg(
        F.count("departure").alias("departures"),
        F.avg("departure").alias("departureDelay"),
        F.count("arrival").alias("arrivals"),
        F.avg("arrival").alias("arrivalDelay"),
    )


# -- expected-result SQL (DuckDB), over views named after the tables -----------------------------------

_REPORTS_SQL = """
  SELECT flight.operatingAirline.iataCode AS iataCode, flight.departureAirport AS departureAirport,
         flight.arrivalAirport AS arrivalAirport, flight.originDate AS originDate,
         flight.arrival.scheduled AS arrivalScheduled, flight.departure.scheduled AS departureScheduled,
         flight.flightStatus AS flightStatus, received_at
  FROM flight_records WHERE flight IS NOT NULL
"""

FLIGHT_STATUS_HISTORY_SQL = f"""
WITH m AS (
  SELECT * EXCLUDE (flightStatus), max(flightStatus) AS flightStatus FROM ({_REPORTS_SQL}) GROUP BY ALL
), s AS (
  SELECT *, lag(flightStatus) OVER w AS before, row_number() OVER w AS n FROM m
  WINDOW w AS (PARTITION BY iataCode, departureAirport, arrivalAirport, originDate, arrivalScheduled, departureScheduled
               ORDER BY received_at)
)
SELECT iataCode, departureAirport, arrivalAirport, originDate, arrivalScheduled, departureScheduled, flightStatus,
       received_at AS validFrom, lead(received_at) OVER (
         PARTITION BY iataCode, departureAirport, arrivalAirport, originDate, arrivalScheduled, departureScheduled
         ORDER BY received_at) AS validTo
FROM s WHERE n = 1 OR before IS DISTINCT FROM flightStatus
"""

CANCELLATIONS_AS_KNOWN_SQL = f"""
WITH r AS (
  SELECT *, DATE '1970-01-01' + CAST(epoch_us(received_at) // 86400000000 AS INTEGER) AS day
  FROM ({_REPORTS_SQL}) WHERE originDate <> ''
), k AS (
  SELECT "asOf", r.originDate, last(flightStatus ORDER BY received_at, flightStatus NULLS FIRST) AS status
  FROM (SELECT DISTINCT day AS "asOf" FROM r) JOIN r ON day <= "asOf"
  GROUP BY "asOf", iataCode, departureAirport, arrivalAirport, originDate, arrivalScheduled, departureScheduled
)
SELECT "asOf", originDate, count(*) AS flights, count(*) FILTER (WHERE status = 'C') AS cancelled FROM k GROUP BY 1, 2
"""

ROUTE_TIMETABLE_SQL = """
WITH f AS (
  SELECT DISTINCT flight.operatingAirline.iataCode AS iataCode, flight.departureAirport AS departureAirport,
    flight.arrivalAirport AS arrivalAirport, try_cast(flight.originDate AS DATE) AS day,
    substr(CASE WHEN flight.arrival IS NOT NULL THEN flight.arrival.scheduled ELSE flight.departure.scheduled END, 12, 8) AS time
  FROM flight_records
  WHERE flight.operatingAirline.iataCode <> '' AND flight.departureAirport <> '' AND flight.arrivalAirport <> ''
    AND regexp_full_match(flight.originDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND length(CASE WHEN flight.arrival IS NOT NULL THEN flight.arrival.scheduled ELSE flight.departure.scheduled END) >= 19
), g AS (
  SELECT iataCode, departureAirport, arrivalAirport, time, min(day) AS firstDate, max(day) AS lastDate, count(*) AS dates,
         string_agg(DISTINCT isodow(day)::VARCHAR, '' ORDER BY isodow(day)::VARCHAR) AS weekdays
  FROM f WHERE day IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT *, len(list_filter(generate_series(firstDate::TIMESTAMP, lastDate::TIMESTAMP, INTERVAL 1 DAY),
                          lambda d: contains(weekdays, isodow(d)::VARCHAR))) - dates AS missed FROM g
"""


def _instant_sql(stamp: str) -> str:
    pattern = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?"
    zoned = f"CASE WHEN regexp_matches({stamp}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {stamp} ELSE {stamp} || 'Z' END"
    return f"epoch_us(CASE WHEN regexp_full_match({stamp}, '{pattern}') THEN try_cast({zoned} AS TIMESTAMPTZ) END)"


def _delay_sql(side: str) -> str:
    return f"({_instant_sql(f'flight.{side}.actual')} - {_instant_sql(f'flight.{side}.scheduled')}) / 1e6"


AIRLINE_ON_TIME_DELAYS_SQL = f"""
SELECT iataCode, originDate, count(d) AS departures, avg(d) AS departureDelay, count(a) AS arrivals, avg(a) AS arrivalDelay
FROM (SELECT flight.operatingAirline.iataCode AS iataCode, flight.originDate AS originDate,
             {_delay_sql("departure")} AS d, {_delay_sql("arrival")} AS a FROM timed_records)
WHERE iataCode IS NOT NULL AND originDate <> '' AND coalesce(d, a) IS NOT NULL GROUP BY 1, 2
"""
