"""Small made-up feeds whose answers were worked out by hand."""

import datetime as dt

import pytest

from aerolens.plans import history, traffic
from aerolens.schema import RECORDS


def received(day, hour=12):
    return dt.datetime(2025, 3, day, hour, tzinfo=dt.timezone.utc)


def departure(day, status="B", to="LHR", received_day=None, airline="LH", time="10:00:00"):
    flight = ("FRA", to, f"2025-03-{day:02d}", status, (airline, airline, "x"), None, None, {"scheduled": f"2025-03-{day:02d}T{time}Z", "gates": None})
    return ("2025-03-01-DEPARTURES-p000.json", received(received_day or day), flight)


def test_cancellations_become_known_day_by_day(spark):
    rows = [
        departure(10, "B", received_day=8), departure(10, "C", received_day=9), departure(10, "B", received_day=11),
        departure(10, "C", to="JFK", received_day=9), departure(12, "B", received_day=11),
    ]
    got = history.cancellations_as_known(spark.createDataFrame(rows, RECORDS)).collect()
    assert sorted((r.asOf.day, r.originDate[-2:], r.flights, r.cancelled) for r in got) == [
        (8, "10", 1, 0), (9, "10", 2, 2), (11, "10", 2, 1), (11, "12", 1, 0),
    ]


def test_timetable_of_two_weekdays_with_a_date_missed(spark):
    # 2025-03-03 is a Monday; the Thursday flight of the 13th is missing.
    rows = [departure(day) for day in (3, 6, 10, 17, 20)] + [departure(3)]
    (row,) = history.route_timetable(spark.createDataFrame(rows, RECORDS)).collect()
    assert (row.firstDate.day, row.lastDate.day, row.dates, row.weekdays, row.missed) == (3, 20, 5, "14", 1)


def test_mean_delays_across_offsets(spark):
    schema = (
        "flight struct<operatingAirline: struct<iataCode: string>, originDate: string, "
        "departure: struct<scheduled: string, actual: string>, arrival: struct<scheduled: string, actual: string>>"
    )
    rows = [
        ((("LH",), "2025-03-08", ("2025-03-08T10:00:00Z", "2025-03-08T11:10:00+01:00"), None),),
        ((("LH",), "2025-03-08", ("2025-03-08T10:00:00Z", "2025-03-08T09:58:00"), ("2025-03-08T12:00:00Z", "")),),
        ((("LH",), "2025-03-08", None, ("2025-03-08T23:50:00.000Z", "2025-03-09T00:20:00Z")),),
    ]
    (row,) = history.airline_on_time_delays(spark.createDataFrame(rows, schema)).collect()
    assert (row.departures, row.arrivals) == (2, 1)
    assert (row.departureDelay, row.arrivalDelay) == pytest.approx((240.0, 1800.0))


def test_rollup_totals(spark):
    rows = [departure(3), departure(4), departure(5, to="JFK"), departure(5, airline="FR")]
    got = traffic.airline_destination_rollup(spark.createDataFrame(rows, RECORDS)).collect()
    counts = sorted(r[-1] for r in got)
    assert counts == [1, 1, 1, 2, 3, 4]  # three pairs, two airlines, everything
