"""Matched records against plain simulations that look at one flight after the other."""

import datetime as dt
import random
from collections import defaultdict, deque

import pytest

import helpers as H
from aerolens.plans import flight_table, matching
from aerolens.schema import RECORDS
from aerolens.sources import tables

UTC = dt.timezone.utc
HOUR = dt.timedelta(hours=1)


def at(minutes):
    return dt.datetime(2025, 3, 8, tzinfo=UTC) + dt.timedelta(minutes=minutes)


def record(way, airport, minutes, received, status="B", airline="LH", craft="A320"):
    """A made-up feed record between FRA and another airport."""
    ends = ("FRA", airport) if way == "DEPARTURES" else (airport, "FRA")
    stamp = at(minutes).strftime("%Y-%m-%dT%H:%M:%SZ")
    sides = [None, {"scheduled": stamp, "gates": None}] if way == "DEPARTURES" else [{"scheduled": stamp}, None]
    flight = (*ends, "2025-03-08", status, (airline, airline, "x"), (craft, "x"), *sides)
    return (f"2025-03-08-{way}-p000.json", at(received), flight)


def cleaned(spark, records):
    """Clean columns of every record, one dict per row."""
    code = flight_table.canonical_code
    fl = matching.fl
    rows = records.where("flight is not null").select(
        "file_name", "received_at",
        code(fl("operatingAirline.iataCode")).alias("airline"), code(fl("aircraftType.icaoCode")).alias("craft"),
        code(fl("departureAirport")).alias("start"), code(fl("arrivalAirport")).alias("end"),
        matching.iso_date(fl("originDate")).alias("day"), code(fl("flightStatus")).alias("status"),
        matching.stamp_instant(fl("arrival.scheduled")).alias("arrives"), matching.stamp_instant(fl("departure.scheduled")).alias("leaves"),
    )
    return [r.asDict() for r in rows.collect()]


def closest_links(rows):
    routes = defaultdict(lambda: defaultdict(list))
    for r in rows:
        time = r["arrives"] or r["leaves"]
        key = (r["airline"], r["start"], r["end"], r["day"])
        if time and None not in key:
            routes[key][time].append(r["received_at"])
    for key, times in routes.items():
        pairs = sorted(
            (abs(b - a), a, b) for a in times for b in times
            if a != b and abs(b - a) <= 3 * HOUR and max(times[a]) < min(times[b])
        )
        olds, news = set(), set()
        for _, a, b in pairs:
            if a not in olds and b not in news:
                olds.add(a)
                news.add(b)
                yield (*key, a, b, min(times[b]))


def queued_turnarounds(rows):
    flights = defaultdict(lambda: (dt.datetime.min.replace(tzinfo=None), ""))
    for r in rows:
        leaves = "DEPARTURES" in r["file_name"]
        key = (r["airline"], r["craft"], leaves, r["leaves"] if leaves else r["arrives"], r["end"] if leaves else r["start"])
        if None not in key:
            flights[key] = max(flights[key], (r["received_at"], r["status"] or ""))
    fleets = defaultdict(list)
    for (airline, craft, *event), (_, status) in flights.items():
        if status != "C":
            fleets[airline, craft].append(event)
    for fleet, events in fleets.items():
        waiting = deque()
        # At one moment departures go first, as an aircraft has to arrive earlier than it leaves.
        for leaves, time, airport in sorted(events, key=lambda e: (e[1], not e[0], e[2])):
            if not leaves:
                waiting.append((airport, time))
                continue
            while waiting and time - waiting[0][1] > 24 * HOUR:
                yield (*fleet, *waiting.popleft(), None, None, None)
            if waiting:
                origin, arrived = waiting.popleft()
                yield (*fleet, origin, arrived, airport, time, (time - arrived) // dt.timedelta(minutes=1))
            else:
                yield (*fleet, None, None, airport, time, None)
        for origin, arrived in waiting:
            yield (*fleet, origin, arrived, None, None, None)


def same(frame, expected):
    got, want = H.rows_of_spark(frame), [tuple(map(H._norm, row)) for row in expected]
    assert H.same_bag(got, want), H.diff(got, want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_real_feeds(spark, data_root, folder):
    records = tables.flight_records(spark, f"{data_root}/{folder}")
    rows = cleaned(spark, records)
    same(matching.retimed_flights(records), closest_links(rows))
    same(matching.aircraft_turnarounds(records), queued_turnarounds(rows))


def test_crowded_made_up_feed(spark):
    dice = random.Random(11)
    rows = [
        record(dice.choice(["ARRIVALS", "DEPARTURES"]), dice.choice("ABC"), 5 * dice.randint(0, 900), dice.randint(0, 5000), dice.choice("BBBC"))
        for _ in range(900)
    ]
    records = spark.createDataFrame(rows, RECORDS)
    plain = cleaned(spark, records)
    same(matching.retimed_flights(records), closest_links(plain))
    same(matching.aircraft_turnarounds(records), queued_turnarounds(plain))


def test_a_flight_retimed_twice(spark):
    rows = [record("DEPARTURES", "LHR", 600, 0), record("DEPARTURES", "LHR", 660, 10), record("DEPARTURES", "LHR", 630, 20), record("DEPARTURES", "LHR", 1000, 30)]
    links = matching.retimed_flights(spark.createDataFrame(rows + rows[:1], RECORDS)).collect()
    # 10:30 is as close to 10:00 as to 11:00; the earlier one wins, and 11:00 is left without a successor.
    assert [(H._norm(r.oldTime), H._norm(r.newTime)) for r in links] == [(H._norm(at(600)), H._norm(at(630)))]


def test_an_aircraft_waits_a_day_at_most(spark):
    rows = [record("ARRIVALS", "CDG", 0, 0), record("ARRIVALS", "LHR", 10, 0), record("DEPARTURES", "JFK", 1445, 0), record("DEPARTURES", "OSL", 0, 0)]
    got = {(r.fromAirport, r.toAirport, r.groundMinutes) for r in matching.aircraft_turnarounds(spark.createDataFrame(rows, RECORDS)).collect()}
    assert got == {("CDG", None, None), ("LHR", "JFK", 1435), (None, "OSL", None)}


@pytest.mark.parametrize("seconds", [60, 3600, 86_400])
def test_known_statuses_in_runs_of_any_length(spark, data_root, seconds):
    folder = f"{data_root}/sf0.001"
    timed, records = tables.timed_records(spark, folder), tables.flight_records(spark, folder)
    # All records of both feeds as one flight, which then holds every row.
    one = "named_struct('flightStatus', flight.flightStatus, 'departureAirport', 'FRA', 'arrivalAirport', string(null), 'originDate', string(null), 'operatingAirline', named_struct('iataCode', 'LH'), 'arrival', named_struct('scheduled', string(null)), 'departure', named_struct('scheduled', string(null))) as flight"
    timed, records = (t.where("flight is not null").selectExpr("file_name", "received_at", one) for t in (timed, records))
    statuses = {}
    for r in records.selectExpr("received_at", "flight.flightStatus as status").collect():
        statuses[r.received_at] = max(statuses.get(r.received_at, ""), r.status or "")
    periods = []
    for moment in sorted(statuses):
        if not periods or periods[-1][1] != statuses[moment]:
            periods.append((moment, statuses[moment]))
    got = matching.status_when_timed(timed, records, seconds).select("received_at", "knownStatus", "knownSince").collect()
    assert len(got) == timed.count()
    for r in got:
        since = max((p for p in periods if p[0] <= r.received_at), default=(None, None))
        assert (r.knownSince, r.knownStatus or "") == (since[0], since[1] or "")


def test_a_fleet_s_flights_are_found_without_sorting_its_records(spark):
    """A latest status that is a text makes Spark sort all records by flight first."""
    records = spark.createDataFrame([record("ARRIVALS", "CDG", 0, 0), record("DEPARTURES", "JFK", 60, 0)], RECORDS)
    turnarounds = matching.aircraft_turnarounds(records)
    assert "SortAggregate" not in turnarounds._jdf.queryExecution().executedPlan().toString()
    assert [r.groundMinutes for r in turnarounds.collect()] == [60]


def test_known_statuses_of_many_small_flights_take_one_shuffle(spark):
    rows = [record("DEPARTURES", f"X{n}", n, minute, status) for n in range(400) for minute, status in ((0, "B"), (5, "B"), (5, "S"), (9, "S"))]
    records = spark.createDataFrame(rows, RECORDS)
    known = matching.status_when_timed(records, records)
    assert known._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    got = {(r.received_at, r.knownStatus, r.knownSince) for r in known.collect()}
    assert {tuple(map(H._norm, row)) for row in got} == {
        tuple(map(H._norm, row)) for row in ((at(0), "B", at(0)), (at(5), "S", at(5)), (at(9), "S", at(5)))
    }
