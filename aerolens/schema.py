"""Declared schemas of the flight feed.

The feed delivers one JSON object per line, ``{"flight": {...}}``.  Only the
members below are read; everything else in a record is ignored.  All leaves are
strings and every field is nullable: dates and times stay text so that no
session time zone or ANSI cast can alter them.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()

AIRLINE = T.StructType(
    [
        T.StructField("iataCode", _S),
        T.StructField("airlineDisplayCode", _S),
        T.StructField("name", _S),
    ]
)
AIRCRAFT = T.StructType([T.StructField("icaoCode", _S), T.StructField("modelName", _S)])
ARRIVAL = T.StructType([T.StructField("scheduled", _S)])
GATE = T.StructType([T.StructField("gate", _S)])
DEPARTURE = T.StructType(
    [T.StructField("scheduled", _S), T.StructField("gates", T.ArrayType(GATE))]
)

FLIGHT = T.StructType(
    [
        T.StructField("departureAirport", _S),
        T.StructField("arrivalAirport", _S),
        T.StructField("originDate", _S),
        T.StructField("flightStatus", _S),
        T.StructField("operatingAirline", AIRLINE),
        T.StructField("aircraftType", AIRCRAFT),
        T.StructField("arrival", ARRIVAL),
        T.StructField("departure", DEPARTURE),
    ]
)

# One feed line: the envelope around a flight record.
RAW = T.StructType([T.StructField("flight", FLIGHT)])

# Name of the column Spark's permissive JSON reader fills with unparsable text.
CORRUPT = "_corrupt_record"
RAW_WITH_CORRUPT = T.StructType(RAW.fields + [T.StructField(CORRUPT, _S)])

# Members the declared schema knows directly under ``flight``.
DECLARED_MEMBERS = [f.name for f in FLIGHT.fields]

# The flat flight record, in its fixed column order.
FLAT_COLUMNS = [
    "airlineDisplayCode",
    "departureAirport",
    "arrivalAirport",
    "originDate",
    "flightStatus",
    "scheduled",
]
FLAT = T.StructType([T.StructField(c, _S) for c in FLAT_COLUMNS])

# The nested record spread into leaf columns, in their fixed order.
LEAF_COLUMNS = [
    "departureAirport",
    "arrivalAirport",
    "originDate",
    "flightStatus",
    "iataCode",
    "airlineDisplayCode",
    "name",
    "icaoCode",
    "modelName",
    "arrivalScheduled",
    "departureScheduled",
    "gates",
]

# Landed feed records: the delivery file, the receipt time and the record.
RECORDS = T.StructType(
    [
        T.StructField("file_name", _S),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("flight", FLIGHT),
    ]
)

# Feed text: one row per line of a delivery file.
LINES = T.StructType(
    [
        T.StructField("file_name", _S),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", _S),
    ]
)

DEPARTURES = "DEPARTURES"
ARRIVALS = "ARRIVALS"
CANCELLED = "C"
