"""Column expressions shared by the analyses.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and reach Parquet scans as pushed filters where Spark can push
them.  Dates and times are handled as text; where a real date is needed it is
parsed with ``try_`` functions so dirty values become null instead of failing
the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolens.schema import ARRIVALS, DEPARTURES, FLAT_COLUMNS

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_MICROS_PER_DAY = 86_400_000_000


def _member(flight: str, path: str) -> Column:
    return F.col(f"{flight}.{path}")


def col(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def fl(path: str) -> Column:
    """A member of the nested ``flight`` record, e.g. ``fl("aircraftType.modelName")``."""
    return F.col(f"flight.{path}")


def present(c: str | Column) -> Column:
    """True when a text value is neither null nor empty (no trimming)."""
    c = col(c)
    return c.isNotNull() & (c != F.lit(""))


def or_empty(c: str | Column) -> Column:
    """A missing text value read as ``""``."""
    return F.coalesce(col(c), F.lit(""))


def gate_list(flight: str = "flight") -> Column:
    """The ``gate`` of every element of ``departure.gates``, in array order."""
    return F.col(f"{flight}.departure.gates.gate")


def gate_label(flight: str = "flight") -> Column:
    """A record's gates joined in array order with no separator.

    Null gate values are skipped; a missing record, departure or array gives ``""``.
    A record with gates A1 and B2 gets the single label ``A1B2``.
    """
    return F.concat_ws("", gate_list(flight))


def flat_scheduled(flight: str = "flight") -> Column:
    """The scheduled stamp of the flat record.

    The arrival side wins whenever the ``arrival`` object exists, even if it has no
    ``scheduled`` (then the result is ``""``); otherwise the departure side is used.
    Coalescing the two stamps would be wrong for an empty arrival object.
    """
    arrival = F.col(f"{flight}.arrival")
    departure_time = F.col(f"{flight}.departure.scheduled")
    picked = F.when(arrival.isNotNull(), arrival.getField("scheduled")).otherwise(departure_time)
    return F.coalesce(picked, F.lit(""))


def flat_record(flight: str = "flight") -> list[Column]:
    """The six flat columns, in order, derived from a nested record."""
    return [
        or_empty(_member(flight, "operatingAirline.airlineDisplayCode")).alias("airlineDisplayCode"),
        _member(flight, "departureAirport").alias("departureAirport"),
        _member(flight, "arrivalAirport").alias("arrivalAirport"),
        _member(flight, "originDate").alias("originDate"),
        _member(flight, "flightStatus").alias("flightStatus"),
        flat_scheduled(flight).alias("scheduled"),
    ]


def leaf_columns(flight: str = "flight") -> list[Column]:
    """The nested record spread into its twelve leaf columns.

    A missing object or member gives null leaves; an empty gates array gives ``[]``.
    """
    return [
        _member(flight, "departureAirport").alias("departureAirport"),
        _member(flight, "arrivalAirport").alias("arrivalAirport"),
        _member(flight, "originDate").alias("originDate"),
        _member(flight, "flightStatus").alias("flightStatus"),
        _member(flight, "operatingAirline.iataCode").alias("iataCode"),
        _member(flight, "operatingAirline.airlineDisplayCode").alias("airlineDisplayCode"),
        _member(flight, "operatingAirline.name").alias("name"),
        _member(flight, "aircraftType.icaoCode").alias("icaoCode"),
        _member(flight, "aircraftType.modelName").alias("modelName"),
        _member(flight, "arrival.scheduled").alias("arrivalScheduled"),
        _member(flight, "departure.scheduled").alias("departureScheduled"),
        gate_list(flight).alias("gates"),
    ]


def time_of_day(stamp: str | Column) -> Column:
    """Characters 12 to 19 of a ``YYYY-MM-DDTHH:MM:SS...`` stamp, as text, no zone shift."""
    return F.substring(col(stamp), 12, 8)


def hour_of_day(stamp: str | Column) -> Column:
    """Characters 12 and 13 of a stamp: the scheduled hour as text."""
    return F.substring(col(stamp), 12, 2)


def has_full_time(stamp: str | Column) -> Column:
    """True when a stamp is long enough to hold a full time of day."""
    return F.length(col(stamp)) >= 19


def direction(file_name: str | Column = "file_name") -> Column:
    """``DEPARTURES`` or ``ARRIVALS``, read from the delivery file's name."""
    name = col(file_name)
    return (
        F.when(name.contains(DEPARTURES), F.lit(DEPARTURES))
        .when(name.contains(ARRIVALS), F.lit(ARRIVALS))
    )


def is_departure_file(file_name: str | Column = "file_name") -> Column:
    return col(file_name).contains(DEPARTURES)


def remote_airport(file_name: str | Column = "file_name", flight: str = "flight") -> Column:
    """The airport at the far end: the destination of a departure, the origin of an arrival."""
    d = direction(file_name)
    return (
        F.when(d == DEPARTURES, F.col(f"{flight}.arrivalAirport"))
        .when(d == ARRIVALS, F.col(f"{flight}.departureAirport"))
    )


def iso_date(text: str | Column) -> Column:
    """A ``YYYY-MM-DD`` text parsed as a date; null for any other shape or an invalid day."""
    t = col(text)
    return F.when(t.rlike(_ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def file_date(file_name: str | Column = "file_name") -> Column:
    """The date a delivery file is named for: its first ten characters."""
    return iso_date(F.substring(col(file_name), 1, 10))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    days = F.floor(F.unix_micros(col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def scheduled_instant(stamp: str | Column) -> Column:
    """A scheduled stamp as a timestamp, honouring its zone: ``Z``, ``+01:00`` and fractions.

    Stamps without a zone are left null rather than guessed.
    """
    s = col(stamp)
    return F.coalesce(
        F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
        F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
    )


def render_line(columns: list[str] | None = None) -> Column:
    """Flat columns joined with ``|``; a null field is written ``null``, an empty one as nothing."""
    columns = columns or FLAT_COLUMNS
    return F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("null")) for c in columns])
