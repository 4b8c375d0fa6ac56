"""Sketched date ranges within their bounds, and delay shifts against a plain search."""

import datetime as dt
from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from aerolens.plans import delays, summaries
from aerolens.plans.estimates import delivery_lag
from aerolens.plans.records import FLIGHT_IDENTITY, identified_reports
from aerolens.sources import tables


@pytest.mark.parametrize("first,last", [("2025-03-08", "2025-03-14"), ("2025-03-01", "2025-03-28"), ("2025-03-05", "2025-03-05")])
def test_ranges_stay_within_the_bounds(spark, data_root, scratch, first, last):
    records = tables.flight_records(spark, f"{data_root}/sf0.01")
    summaries.write_daily_summaries(records, scratch)
    got = {r.iataCode: r for r in summaries.date_range_summary(spark, scratch, dt.date.fromisoformat(first), dt.date.fromisoformat(last)).collect()}
    rows = identified_reports(records.withColumn("lag", delivery_lag()), "lag").where(F.col("originDate").between(first, last) & F.expr("iataCode <> ''"))
    found = defaultdict(list)
    for r in rows.collect():
        found[r.iataCode].append(r)
    assert got.keys() == found.keys()
    for airline, rows in found.items():
        flights = len({tuple(r[c] for c in FLIGHT_IDENTITY) for r in rows})
        assert got[airline].records == len(rows)
        assert abs(got[airline].flights - flights) <= 0.05 * flights
        lags = sorted(r.lag for r in rows if r.lag is not None)
        for q, value in ((0.5, got[airline].p50), (0.9, got[airline].p90)):
            if lags:
                allowed = 0.02 * len(lags) + 1
                assert bisect_left(lags, value) - allowed <= q * len(lags) <= bisect_right(lags, value) + allowed
            else:
                assert value is None


TIMED = "flight struct<departureAirport: string, arrivalAirport: string, originDate: string, departure: struct<scheduled: string, actual: string>>"


def timed(spark, rows):
    """Made-up records from (destination, day of March, delay in seconds)."""
    start = dt.datetime(2025, 3, 1, 12)
    return spark.createDataFrame(
        [(("FRA", to, f"2025-03-{day:02d}", (start.isoformat(), (start + dt.timedelta(seconds=late)).isoformat())),) for to, day, late in rows], TIMED
    )


def best_split(rows):
    found = []
    for day in sorted({d for d, _ in rows}):
        a, b = [x for d, x in rows if d < day], [x for d, x in rows if d >= day]
        if len(a) >= 10 and len(b) >= 10:
            gain = len(a) * len(b) / len(rows) * (fmean(b) - fmean(a)) ** 2
            rest = sum((x - fmean(side)) ** 2 for side in (a, b) for x in side) / (len(rows) - 2)
            found.append((gain, -day, fmean(a), fmean(b), gain / rest if rest else None))
    return max(found, key=lambda f: f[:2], default=(0,))


def test_planted_shifts_and_constant_routes(spark):
    rows = [("AAA", d, 60 + 7 * (i % 3)) for d in range(1, 15) for i in range(4)] + [("AAA", d, 900 + 7 * (i % 3)) for d in range(15, 28) for i in range(4)]
    rows += [("BBB", d, 300) for d in range(1, 28)] + [("CCC", d, 0 if d < 12 else 60) for d in range(1, 28)] + [("DDD", d, 90 * d) for d in range(1, 20)]
    got = {r.arrivalAirport: r for r in delays.delay_shifts(timed(spark, rows)).collect()}
    assert got.keys() == {"AAA", "CCC"}  # BBB never changes, DDD has too few delays
    assert got["AAA"].shiftDate == dt.date(2025, 3, 15) and got["AAA"].after - got["AAA"].before == pytest.approx(840)
    assert got["CCC"].shiftDate == dt.date(2025, 3, 12) and got["CCC"].strength is None


def test_equals_a_plain_search(spark, data_root):
    records = tables.timed_records(spark, f"{data_root}/sf0.01")
    got = {(r.departureAirport, r.arrivalAirport): r for r in delays.delay_shifts(records).collect()}
    rows = defaultdict(list)
    late = (F.unix_micros(delays.stamp_instant(delays.fl("departure.actual"))) - F.unix_micros(delays.stamp_instant(delays.fl("departure.scheduled")))) / 1e6
    plain = records.select("flight.departureAirport", "flight.arrivalAirport", delays.iso_date("flight.originDate").alias("day"), late.alias("late"))
    for r in plain.where("departureAirport <> '' and arrivalAirport <> ''").dropna().collect():
        rows[r.departureAirport, r.arrivalAirport].append((r.day.toordinal(), r.late))
    want = {route: best for route, found in rows.items() if (best := best_split(found))[0] > 0}
    assert got.keys() == want.keys()
    for route, (_, day, before, after, strength) in want.items():
        r = got[route]
        assert r.shiftDate.toordinal() == -day and r.delays == len(rows[route])
        assert (r.before, r.after, r.strength) == pytest.approx((before, after, strength))
