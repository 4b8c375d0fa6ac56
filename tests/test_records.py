"""Record-level operations on hand-made feeds, checked against brute force."""

import datetime as dt
import json
import random
from collections import Counter

from pyspark.sql import functions as F

from aerolens.plans import history, records
from aerolens.schema import RAW


def made_up_receipts(spark, n=3000, seed=5):
    """Made-up receipts: one hot flight with most rows (identity all null), plus a few small ones."""
    rnd = random.Random(seed)
    statuses = ["S", "B", "C", None, "D"]
    rows = []
    for i in range(n):
        hot = i < int(n * 0.8)
        flight = "{}" if hot else f'{{"departureAirport":"FRA","arrivalAirport":"X{i % 7}","originDate":"2025-03-0{i % 3 + 1}"}}'
        status = rnd.choice(statuses)
        text = flight if status is None else flight[:-1] + ("," if flight != "{}" else "") + f'"flightStatus":"{status}"}}'
        at = dt.datetime(2025, 3, 1) + dt.timedelta(minutes=rnd.randrange(0, 400))
        rows.append((f"f{rnd.randrange(0, 4)}.json", at, f'{{"flight":{text}}}'))
    df = spark.createDataFrame(rows, "file_name string, received_at timestamp, value string")
    return df.select("file_name", "received_at", F.from_json("value", RAW).getField("flight").alias("flight"))


def brute_force_transitions(df):
    rows = df.select(
        "file_name", "received_at", "flight.operatingAirline.iataCode", "flight.departureAirport", "flight.arrivalAirport",
        "flight.originDate", "flight.arrival.scheduled", "flight.departure.scheduled", "flight.flightStatus",
    ).distinct().collect()
    flights = {}
    for r in rows:
        flights.setdefault(tuple(r[2:8]), []).append((r.received_at, r.flightStatus is not None, r.flightStatus or "", r.file_name, r.flightStatus))
    counts = Counter()
    for seq in flights.values():
        seq.sort()
        for a, b in zip(seq, seq[1:]):
            if a[4] != b[4]:
                counts[(a[4], b[4])] += 1
    return counts


def test_transitions_survive_a_hot_flight_split_into_runs(spark):
    df = made_up_receipts(spark)
    want = brute_force_transitions(df)
    for seconds in (60, 600, 86_400):
        got = records.status_transitions(df, bucket_seconds=seconds).collect()
        assert Counter({(r.fromStatus, r.toStatus): r["count"] for r in got}) == want


def made_up_small_flights(spark, flights=400):
    """Made-up receipts of many flights: some delivered twice, some without a status or an origin date."""
    rnd = random.Random(7)
    rows = []
    for i in range(flights):
        for _ in range(3):
            members = {"departureAirport": f"X{i}", "originDate": rnd.choice(["2025-03-01", None]), "flightStatus": rnd.choice(["S", "B", "", None])}
            at = dt.datetime(2025, 3, 1) + dt.timedelta(minutes=rnd.randrange(0, 3))
            rows += [(f"f{rnd.randrange(0, 2)}.json", at, json.dumps({"flight": members}))] * rnd.choice([1, 2])
    df = spark.createDataFrame([*rows, ("f0.json", at, "{}")], "file_name string, received_at timestamp, value string")
    return df.select("file_name", "received_at", F.from_json("value", RAW).getField("flight").alias("flight"))


def test_transitions_of_small_flights_need_one_shuffle_of_the_reports(spark):
    df = made_up_small_flights(spark)
    found = records.status_transitions(df)
    assert Counter({(r.fromStatus, r.toStatus): r["count"] for r in found.collect()}) == brute_force_transitions(df)
    plan = records.status_transitions(df)._jdf.queryExecution().executedPlan().toString()
    # A second one may bring together the counts per pair of statuses.
    assert 1 <= plan.count("Exchange") <= 2


def test_latest_status_prefers_a_status_over_none_on_a_tie(spark):
    at = dt.datetime(2025, 3, 1, 12)
    rows = [("a.json", at, '{"flight":{"originDate":"2025-03-01"}}'),
            ("b.json", at, '{"flight":{"originDate":"2025-03-01","flightStatus":"S"}}'),
            ("c.json", at - dt.timedelta(hours=1), '{"flight":{"originDate":"2025-03-01","flightStatus":"X"}}')]
    df = spark.createDataFrame(rows, "file_name string, received_at timestamp, value string").select(
        "file_name", "received_at", F.from_json("value", RAW).getField("flight").alias("flight"))
    out = records.latest_status_per_flight(df).collect()
    assert [(r.flightStatus, r.versions) for r in out] == [("S", 3)]


def brute_force_latest(df):
    flights = {}
    for *flight, at, status in (tuple(r) for r in records.identified_reports(df).collect()):
        flights.setdefault(tuple(flight), set()).add((at, status is not None, status or "", status))
    latest = ((flight, max(seen, key=lambda s: s[:3]), {s[3] for s in seen}) for flight, seen in flights.items())
    return Counter((*flight, last[3], last[0], len(statuses)) for flight, last, statuses in latest)


def test_latest_status_of_small_flights_is_not_looked_for_before_the_shuffle(spark):
    """Combining reports before would hold a whole input split in a task's memory."""
    df = made_up_small_flights(spark)
    found = records.latest_status_per_flight(df)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.index("Exchange"):]
    assert Counter(tuple(r) for r in found.collect()) == brute_force_latest(df)


def test_latest_status_of_a_flight_with_most_reports(spark):
    df = made_up_receipts(spark).union(made_up_small_flights(spark))
    assert Counter(tuple(r) for r in records.latest_status_per_flight(df).collect()) == brute_force_latest(df)


def test_status_periods_survive_a_hot_flight_split_into_runs(spark):
    df = made_up_receipts(spark)
    flights = {}
    for *flight, at, status in (tuple(r) for r in records.identified_reports(df).collect()):
        moments = flights.setdefault(tuple(flight), {})
        moments[at] = max(moments.get(at) or "", status or "") or None
    want = Counter()
    for flight, moments in flights.items():
        times = sorted(moments)
        starts = [b for a, b in zip([None, *times], times) if a is None or moments[a] != moments[b]]
        want.update((*flight, moments[a], a, b) for a, b in zip(starts, [*starts[1:], None]))
    for seconds in (60, 600, 86_400):
        assert Counter(tuple(r) for r in history.flight_status_history(df, bucket_seconds=seconds).collect()) == want


def test_records_are_dealt_out_before_copies_are_looked_for(spark):
    """Comparing them first would hold a whole input split in a task's memory."""
    rows = made_up_receipts(spark, 50)
    for compared in (records.dedup_feed_records(rows), records.repeated_records_report(rows)):
        plan = compared._jdf.queryExecution().executedPlan().toString()
        assert "Aggregate" in plan and "Aggregate" not in plan[plan.index("Exchange"):]
