"""The airport's core questions.

Each function takes the feed as a DataFrame and returns a lazy DataFrame; none
prints or runs a job.  Record counts always mean rows: the feed has no flight
identifier, so a record delivered twice counts twice.  Text is compared exactly,
with no trimming or case folding.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.functions.columns import (
    fl,
    gate_label,
    is_departure_file,
    present,
    render_line,
    time_of_day,
)
from aerolens.operators.filters import distinct_values, within_time_of_day
from aerolens.operators.ranking import count_present, largest_first, top_n
from aerolens.schema import CANCELLED, FLAT_COLUMNS
from aerolens.sources import feed_text
from aerolens.sources.versions import write_version

BERLIN = ("TXL", "SXF")
HOME_CARRIER = "LH"
STRIKE_AIRLINE = "Ryanair"


def departures(records: DataFrame) -> DataFrame:
    """Records delivered in departure files; the direction lives in the file name only."""
    return records.where(is_departure_file("file_name"))


def departure_destinations(records: DataFrame) -> DataFrame:
    """Departure records per non-empty destination, largest first: ``(arrivalAirport, count)``."""
    counts = count_present(departures(records), "arrivalAirport", fl("arrivalAirport"))
    return largest_first(counts, "arrivalAirport")


def berlin_departure_gates(records: DataFrame, airports: Iterable[str] = BERLIN) -> DataFrame:
    """Departure records bound for the given airports per gate label, largest first.

    A record's gates form one label (``A1B2``), so a record counts once; records
    whose label is empty are left out.
    """
    airports = distinct_values(airports, "airport")
    bound = departures(records).where(fl("arrivalAirport").isin(airports))
    counts = count_present(bound, "gate", gate_label())
    return largest_first(counts, "gate")


def aircraft_on_date(records: DataFrame, origin_date: str) -> DataFrame:
    counts = count_present(
        departures(records).where(fl("originDate") == F.lit(origin_date)),
        "modelName",
        fl("aircraftType.modelName"),
    )
    return counts


def departure_aircraft_on_date(records: DataFrame, origin_date: str = "2025-03-08") -> DataFrame:
    """Departure records of one origin date per aircraft model name, largest first."""
    return largest_first(aircraft_on_date(records, origin_date), "modelName")


def top_k_aircraft(records: DataFrame, origin_date: str = "2025-03-08", n: int = 10) -> DataFrame:
    """The ``n`` most-used model names on one origin date, in rank order."""
    return top_n(aircraft_on_date(records, origin_date), n, "modelName")


def _cancelled_by(records: DataFrame, airline_name: str) -> DataFrame:
    return records.where(
        (fl("flightStatus") == F.lit(CANCELLED)) & (fl("operatingAirline.name") == F.lit(airline_name))
    )


def cancellation_dates(records: DataFrame, airline_name: str = STRIKE_AIRLINE) -> DataFrame:
    """Distinct origin dates with at least one cancelled record of the airline; null is a value."""
    return _cancelled_by(records, airline_name).select(fl("originDate").alias("originDate")).distinct()


def strike_dates(records: DataFrame, airline_name: str = STRIKE_AIRLINE) -> DataFrame:
    """All origin dates with a cancellation of the airline, sorted and joined with commas.

    One row always; ``""`` when there is none.  A null date is written ``null``.
    The distinct step runs distributed; only the bounded set of dates is gathered.
    """
    dates = (
        _cancelled_by(records, airline_name)
        .select(F.coalesce(fl("originDate"), F.lit("null")).alias("d"))
        .distinct()
    )
    return dates.agg(F.array_join(F.sort_array(F.collect_list("d")), ",").alias("dates"))


def peak_cancellation_day(records: DataFrame, airline_name: str = STRIKE_AIRLINE) -> DataFrame:
    """The single origin date with the most cancelled records of the airline.

    The earliest date wins a tie; no cancellation gives no row.
    """
    counts = count_present(_cancelled_by(records, airline_name), "originDate", fl("originDate"))
    return top_n(counts, 1, "originDate")


def airline_status_flights(flat: DataFrame, airline_code: str = HOME_CARRIER, statuses: Iterable[str] = ("B",)) -> DataFrame:
    """Flat records of one airline display code whose status is one of ``statuses``.

    A missing status reads as ``""`` for the comparison only; output keeps nulls.
    """
    statuses = distinct_values(statuses, "status")
    keep = (F.col("airlineDisplayCode") == F.lit(airline_code)) & F.coalesce(
        F.col("flightStatus"), F.lit("")
    ).isin(statuses)
    return flat.where(keep).select(*FLAT_COLUMNS)


def window_average(flat: DataFrame, lower: str = "13:00:00", upper: str = "14:00:00") -> DataFrame:
    """Average, over origin dates with at least one match, of records scheduled in [lower, upper].

    Days without a match do not count toward the mean; nothing kept gives one null row.
    """
    in_window = within_time_of_day("scheduled", lower, upper)
    daily = (
        flat.where(present("scheduled") & present("originDate") & in_window)
        .groupBy("originDate")
        .count()
    )
    return daily.agg(F.avg("count").cast("double").alias("avgFlights"))


def airline_status_flights_from_text(lines: DataFrame, airline_code: str = HOME_CARRIER, statuses: Iterable[str] = ("B",)) -> DataFrame:
    """Task 5 over feed text: parse lines into flat records, then filter by airline and status."""
    statuses = distinct_values(statuses, "status")
    return airline_status_flights(feed_text.flatten_lines(lines), airline_code, statuses)


def window_average_from_text(lines: DataFrame, lower: str = "13:00:00", upper: str = "14:00:00") -> DataFrame:
    """Task 6 over feed text."""
    within_time_of_day("scheduled", lower, upper)
    return window_average(feed_text.flatten_lines(lines), lower, upper)


def parse_render(lines: DataFrame) -> DataFrame:
    """Every parsable feed line rendered as ``code|from|to|date|status|scheduled``."""
    flat = feed_text.flatten_lines(lines)
    return flat.select("file_name", "line_no", render_line(FLAT_COLUMNS).alias("line"))


def daily_flight_counts(flat: DataFrame) -> DataFrame:
    """Flat records per non-empty origin date."""
    return count_present(flat, "originDate")


def scheduled_times(flat: DataFrame) -> DataFrame:
    """Each flat record with its scheduled time of day (characters 12-19 of ``scheduled``)."""
    return flat.select(*FLAT_COLUMNS, time_of_day("scheduled").alias("scheduledTime"))


def gate_labels(records: DataFrame) -> DataFrame:
    """Every departure-file record with its destination and gate label."""
    return departures(records).select(
        "file_name", fl("arrivalAirport").alias("arrivalAirport"), gate_label().alias("gate")
    )


@dataclass(frozen=True)
class FleetReport:
    """The launcher's demo over the feed, one lazy DataFrame per step.

    ``schema`` is the input's schema as a tree; ``pairs`` the airline and aircraft
    code pairs with neither null; ``per_airline`` their count per airline code;
    ``carrier_codes`` the carrier's aircraft code per kept pair (column ``value``,
    repeats kept); ``per_type`` the carrier's records per aircraft code.
    """

    schema: str
    pairs: DataFrame
    per_airline: DataFrame
    carrier_codes: DataFrame
    per_type: DataFrame


def flights_per_airline(records: DataFrame) -> DataFrame:
    """Records per airline code among those with both an airline and an aircraft code (empty codes kept)."""
    return fleet_report(records).per_airline


def print_fleet_report(report: FleetReport, rows: int = 20) -> None:
    """Print the demo: the input schema, then the first rows of each listing.

    Each ``show`` runs a small job.  The printed rows are a glance; the whole
    listings are tables, see ``write_fleet_report``.
    """
    print(report.schema)
    report.pairs.show(rows, truncate=False)
    report.per_airline.orderBy(F.col("count").desc(), "iataCode").show(rows, truncate=False)
    report.carrier_codes.show(rows, truncate=False)


def write_fleet_report(report: FleetReport, out_dir: str) -> None:
    """Write the whole listings, one table each, as the newest version below ``out_dir``."""
    for name in ("pairs", "per_airline", "carrier_codes"):
        write_version(getattr(report, name), os.path.join(out_dir, name))


def carrier_aircraft_codes(records: DataFrame, carrier: str = HOME_CARRIER) -> DataFrame:
    """The carrier's aircraft codes, one per record that has one; repeats and empty codes stay."""
    return fleet_report(records, carrier).carrier_codes


def fleet_report(records: DataFrame, carrier: str = HOME_CARRIER) -> FleetReport:
    pairs = records.select(
        fl("operatingAirline.iataCode").alias("iataCode"),
        fl("aircraftType.icaoCode").alias("icaoCode"),
    ).dropna(how="any")
    carrier_pairs = pairs.where(F.col("iataCode") == F.lit(carrier))
    return FleetReport(
        schema=records.schema.treeString(),
        pairs=pairs,
        per_airline=pairs.groupBy("iataCode").count(),
        carrier_codes=carrier_pairs.select(F.col("icaoCode").alias("value")),
        per_type=carrier_pairs.groupBy("icaoCode").count(),
    )


# -- expected-result SQL (DuckDB), over views named after the tables -----------------------------------

_GATE_LABEL_SQL = "coalesce(array_to_string(list_filter(list_transform(flight.departure.gates, lambda g: g.gate), lambda x: x IS NOT NULL), ''), '')"

DEPARTURE_DESTINATIONS_SQL = """
SELECT flight.arrivalAirport AS arrivalAirport, count(*) AS count
FROM flight_records
WHERE contains(file_name, 'DEPARTURES') AND flight.arrivalAirport IS NOT NULL AND flight.arrivalAirport <> ''
GROUP BY 1 ORDER BY count DESC, arrivalAirport
"""

BERLIN_DEPARTURE_GATES_SQL = f"""
SELECT gate, count(*) AS count FROM (
  SELECT {_GATE_LABEL_SQL} AS gate FROM flight_records
  WHERE contains(file_name, 'DEPARTURES') AND flight.arrivalAirport IN ('TXL', 'SXF')
) WHERE gate <> '' GROUP BY gate ORDER BY count DESC, gate
"""

DEPARTURE_AIRCRAFT_ON_DATE_SQL = """
SELECT flight.aircraftType.modelName AS modelName, count(*) AS count
FROM flight_records
WHERE contains(file_name, 'DEPARTURES') AND flight.originDate = '2025-03-08'
  AND flight.aircraftType.modelName IS NOT NULL AND flight.aircraftType.modelName <> ''
GROUP BY 1 ORDER BY count DESC, modelName
"""

TOP_K_AIRCRAFT_SQL = DEPARTURE_AIRCRAFT_ON_DATE_SQL.strip() + " LIMIT 10"

STRIKE_DATES_SQL = """
SELECT coalesce(string_agg(d, ',' ORDER BY d), '') AS dates FROM (
  SELECT DISTINCT coalesce(flight.originDate, 'null') AS d FROM flight_records
  WHERE flight.flightStatus = 'C' AND flight.operatingAirline.name = 'Ryanair'
)
"""

CANCELLATION_DATES_SQL = """
SELECT DISTINCT flight.originDate AS originDate FROM flight_records
WHERE flight.flightStatus = 'C' AND flight.operatingAirline.name = 'Ryanair'
"""

PEAK_CANCELLATION_DAY_SQL = """
SELECT flight.originDate AS originDate, count(*) AS count FROM flight_records
WHERE flight.flightStatus = 'C' AND flight.operatingAirline.name = 'Ryanair'
  AND flight.originDate IS NOT NULL AND flight.originDate <> ''
GROUP BY 1 ORDER BY count DESC, originDate LIMIT 1
"""

# The flat record of each good feed line, as the feed-text reader defines it.
FEED_FLAT_SQL = """
WITH t AS (
  SELECT file_name, line_no, value,
         regexp_matches(value, '^\\s*$') AS blank,
         coalesce(json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT', false) AS is_object
  FROM feed_lines
), k AS (
  SELECT * REPLACE (CASE WHEN is_object THEN value END AS value), value AS text,
    CASE WHEN blank THEN 'blank'
         WHEN NOT is_object THEN 'unparsable'
         WHEN coalesce(json_type(value, '$.flight'), 'NULL') = 'NULL' THEN 'no_flight'
         WHEN json_type(value, '$.flight') <> 'OBJECT' THEN 'wrong_shape'
         WHEN coalesce(json_type(value, '$.flight.arrival'), 'NULL') NOT IN ('NULL', 'OBJECT') THEN 'wrong_shape'
         WHEN coalesce(json_type(value, '$.flight.departure'), 'NULL') NOT IN ('NULL', 'OBJECT') THEN 'wrong_shape'
         ELSE 'good' END AS kind
  FROM t
)
SELECT file_name, line_no, kind, text AS value,
  CASE WHEN kind = 'good' THEN coalesce(json_extract_string(value, '$.flight.operatingAirline.airlineDisplayCode'), '') END AS airlineDisplayCode,
  CASE WHEN kind = 'good' THEN json_extract_string(value, '$.flight.departureAirport') END AS departureAirport,
  CASE WHEN kind = 'good' THEN json_extract_string(value, '$.flight.arrivalAirport') END AS arrivalAirport,
  CASE WHEN kind = 'good' THEN json_extract_string(value, '$.flight.originDate') END AS originDate,
  CASE WHEN kind = 'good' THEN json_extract_string(value, '$.flight.flightStatus') END AS flightStatus,
  CASE WHEN kind = 'good' THEN
    CASE WHEN json_type(value, '$.flight.arrival') = 'OBJECT'
         THEN coalesce(json_extract_string(value, '$.flight.arrival.scheduled'), '')
         ELSE coalesce(json_extract_string(value, '$.flight.departure.scheduled'), '') END END AS scheduled
FROM k
"""

AIRLINE_STATUS_FLIGHTS_SQL = f"""
SELECT airlineDisplayCode, departureAirport, arrivalAirport, originDate, flightStatus, scheduled
FROM ({FEED_FLAT_SQL}) WHERE kind = 'good' AND airlineDisplayCode = 'LH' AND coalesce(flightStatus, '') IN ('B')
"""

WINDOW_AVERAGE_FROM_TEXT_SQL = f"""
SELECT avg(n)::DOUBLE AS avgFlights FROM (
  SELECT originDate, count(*) AS n FROM ({FEED_FLAT_SQL})
  WHERE kind = 'good' AND scheduled <> '' AND originDate IS NOT NULL AND originDate <> ''
    AND substr(scheduled, 12, 8) BETWEEN '13:00:00' AND '14:00:00'
  GROUP BY originDate
)
"""

PARSE_RENDER_SQL = f"""
SELECT file_name, line_no,
  concat_ws('|', coalesce(airlineDisplayCode, 'null'), coalesce(departureAirport, 'null'),
            coalesce(arrivalAirport, 'null'), coalesce(originDate, 'null'),
            coalesce(flightStatus, 'null'), coalesce(scheduled, 'null')) AS line
FROM ({FEED_FLAT_SQL}) WHERE kind = 'good'
"""

DAILY_FLIGHT_COUNTS_SQL = """
SELECT originDate, count(*) AS count FROM flat_flights
WHERE originDate IS NOT NULL AND originDate <> '' GROUP BY 1
"""

SCHEDULED_TIMES_SQL = """
SELECT *, substr(scheduled, 12, 8) AS scheduledTime FROM flat_flights
"""

GATE_LABELS_SQL = f"""
SELECT file_name, flight.arrivalAirport AS arrivalAirport, {_GATE_LABEL_SQL} AS gate
FROM flight_records WHERE contains(file_name, 'DEPARTURES')
"""

FLEET_DEMO_REPORT_SQL = """
SELECT flight.aircraftType.icaoCode AS icaoCode, count(*) AS count FROM flight_records
WHERE flight.operatingAirline.iataCode IS NOT NULL AND flight.aircraftType.icaoCode IS NOT NULL
  AND flight.operatingAirline.iataCode = 'LH'
GROUP BY 1
"""

FLIGHTS_PER_AIRLINE_SQL = """
SELECT flight.operatingAirline.iataCode AS iataCode, count(*) AS count FROM flight_records
WHERE flight.operatingAirline.iataCode IS NOT NULL AND flight.aircraftType.icaoCode IS NOT NULL
GROUP BY 1
"""
