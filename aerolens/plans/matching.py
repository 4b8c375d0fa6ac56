"""Match records that belong together: retimed flights, aircraft that fly on, statuses as known."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolens.functions.columns import direction, fl, iso_date
from aerolens.plans.flight_table import canonical_code
from aerolens.plans.history import (
    FLIGHT_STATUS_HISTORY_SQL,
    stamp_instant,
    status_history_in_runs,
    with_status_begins,
)
from aerolens.plans.records import FLIGHT_IDENTITY, crowded_flights, identified_reports, receipt_run
from aerolens.schema import ARRIVALS, CANCELLED, DEPARTURES

HOUR = 3_600_000_000


# -- retimed flights ------------------------------------------------------------------------------


def link_replacements(times: list[int], first: list[int], last: list[int], longest: int) -> Iterator[tuple[int, int]]:
    """Link each time to the one that replaced it, the closest pair first.

    ``times`` are distinct and ascending, each received from ``first`` to ``last``.  One
    can replace another that was last received before it came up.  Every time offers its
    next closest partner only when the one before is gone, so pairs are not listed.
    """

    def partners(a: int) -> Iterator[tuple[int, int]]:
        left, right = a - 1, a + 1
        while left >= 0 or right < len(times):
            before = times[a] - times[left] if left >= 0 else longest + 1
            after = times[right] - times[a] if right < len(times) else longest + 1
            if min(before, after) > longest:
                return
            if before <= after:
                b, left = left, left - 1
            else:
                b, right = right, right + 1
            if last[a] < first[b]:
                yield abs(times[b] - times[a]), b

    offers = [partners(a) for a in range(len(times))]
    heap = [(*offer, a) for a, offers_of in enumerate(offers) if (offer := next(offers_of, None))]
    heap = [(gap, a, b) for gap, b, a in heap]
    heapq.heapify(heap)
    replaced: set[int] = set()
    while heap:
        _, a, b = heapq.heappop(heap)
        if b not in replaced:
            replaced.add(b)
            yield a, b
        elif offer := next(offers[a], None):
            heapq.heappush(heap, (offer[0], a, offer[1]))


def retimed_flights(records: DataFrame, longest_hours: int = 3) -> DataFrame:
    """Flights whose scheduled time was changed: old time, new time and when the new one came up.

    Only times less than ``longest_hours`` from their neighbour can be linked, so a route's
    day is first cut into such runs; most hold a single flight and end there.
    """
    longest = longest_hours * HOUR
    route = ["iataCode", "departureAirport", "arrivalAirport", "originDate"]
    time = F.coalesce(stamp_instant(fl("arrival.scheduled")), stamp_instant(fl("departure.scheduled")))
    times = (
        records.select(
            canonical_code(fl("operatingAirline.iataCode")).alias("iataCode"),
            canonical_code(fl("departureAirport")).alias("departureAirport"),
            canonical_code(fl("arrivalAirport")).alias("arrivalAirport"),
            iso_date(fl("originDate")).alias("originDate"),
            F.unix_micros(time).alias("time"),
            F.unix_micros("received_at").alias("received"),
        )
        .dropna()
        .groupBy(*route, "time")
        .agg(F.min("received").alias("first"), F.max("received").alias("last"))
    )
    order = Window.partitionBy(*route).orderBy("time")
    begins = F.coalesce(F.col("time") - F.lag("time").over(order) > longest, F.lit(True)).cast("int")
    runs = (
        times.withColumn("begins", begins)
        .withColumn("run", F.sum("begins").over(order))
        .groupBy(*route, "run")
        .agg(F.sort_array(F.collect_list(F.struct("time", "first", "last"))).alias("times"))
        .where(F.size("times") > 1)
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, links = [], []
            for row, times in enumerate(batch.column("times").to_pylist()):
                at, first, last = ([t[name] for t in times] for name in ("time", "first", "last"))
                for a, b in link_replacements(at, first, last, longest):
                    rows.append(row)
                    links.append({"old": at[a], "new": at[b], "changed": first[b]})
            kept = batch.select(route).take(pa.array(rows, pa.int64()))
            added = pa.array(links, pa.struct([("old", pa.int64()), ("new", pa.int64()), ("changed", pa.int64())]))
            yield pa.RecordBatch.from_arrays([*kept.columns, *added.flatten()], [*route, "old", "new", "changed"])

    names = "iataCode string, departureAirport string, arrivalAirport string, originDate date"
    return runs.select(*route, "times").mapInArrow(link, f"{names}, old long, new long, changed long").select(
        *route,
        F.timestamp_micros("old").alias("oldTime"),
        F.timestamp_micros("new").alias("newTime"),
        F.timestamp_micros("changed").alias("changedAt"),
    )


# -- aircraft turnarounds -------------------------------------------------------------------------


def _fleet_flights(records: DataFrame) -> DataFrame:
    """Flights at the home airport per airline and aircraft type that were not cancelled in the end.

    The latest status wins, at one moment the largest.  Receipt time and the status's place
    before, at or after "cancelled" make one number, whose maximum needs no sorting.
    """
    status = F.col("status")
    place = F.when(status > CANCELLED, 3).when(status == CANCELLED, 2).when(status.isNotNull(), 1).otherwise(0)

    def side(way: str, time: str, remote: str) -> DataFrame:
        return records.where(direction() == way).select(
            canonical_code(fl("operatingAirline.iataCode")).alias("iataCode"),
            canonical_code(fl("aircraftType.icaoCode")).alias("icaoCode"),
            F.lit(way == DEPARTURES).alias("leaves"),
            F.unix_micros(stamp_instant(fl(time))).alias("at"),
            canonical_code(fl(remote)).alias("airport"),
            "received_at",
            canonical_code(fl("flightStatus")).alias("status"),
        )

    flights = side(DEPARTURES, "departure.scheduled", "arrivalAirport").unionByName(side(ARRIVALS, "arrival.scheduled", "departureAirport"))
    # Incomplete flights have no latest status and so drop out; a filter on them here would clean all codes twice.
    complete = F.col("iataCode").isNotNull() & F.col("icaoCode").isNotNull() & F.col("at").isNotNull() & F.col("airport").isNotNull()
    latest = F.max(F.when(complete, F.unix_micros("received_at") * 4 + place)).alias("latest")
    flights = flights.groupBy("iataCode", "icaoCode", "leaves", "at", "airport").agg(latest)
    return flights.where(F.pmod("latest", F.lit(4)) != 2).drop("latest")


def take_in_turn(free: int, gone: list[int], come: list[int]) -> tuple[list[int | None], int]:
    """The number of the arrival that each departure takes, if any, and that of the next free one.

    Arrivals are numbered in time order.  Those before number ``gone`` have waited too long
    for a departure, those from number ``come`` on arrive too late for it.
    """
    taken: list[int | None] = []
    for first, end in zip(gone, come):
        free = max(free, first)
        taken.append(free if free < end else None)
        free = min(free + 1, end)
    return taken, free


def aircraft_turnarounds(records: DataFrame, longest_hours: int = 24) -> DataFrame:
    """Pair each arrival with the departure that takes its aircraft on, first in, first out.

    A fleet's time is cut into spans as long as an aircraft may wait, so a span's departures
    take arrivals of that span and the one before only.  All that a span needs to know of
    earlier ones is how many arrivals of the span before are taken.  With ``taken`` of them, it
    leaves ``min(max(taken + add, low), high)`` of its own taken.  These three numbers per span
    are found first, then run through in order, and then every span is paired on its own.
    """
    span, longest = ["iataCode", "icaoCode", "span"], longest_hours * HOUR
    own = F.floor(F.col("at") / F.lit(longest))
    flights = _fleet_flights(records).select(
        "iataCode", "icaoCode", "leaves", "at", "airport", F.explode(F.when(F.col("leaves"), F.array(own)).otherwise(F.array(own, own + 1))).alias("span")
    )

    def queue(key: tuple, rows: pa.Table) -> tuple[pa.Table, pa.Table, int, list[int], list[int]]:
        """A span's arrivals and departures, the number of arrivals of the span before, and which each departure can take."""
        rows = rows.select(["leaves", "at", "airport"]).sort_by([("at", "ascending"), ("airport", "ascending")])
        arrivals, departures = rows.filter(pc.invert(rows["leaves"])), rows.filter(rows["leaves"])
        arrived, left = arrivals["at"].to_numpy(), departures["at"].to_numpy()
        before = int(np.searchsorted(arrived, key[2].as_py() * longest))
        return arrivals, departures, before, np.searchsorted(arrived, left - longest).tolist(), np.searchsorted(arrived, left).tolist()

    def sum_up(key: tuple, rows: pa.Table) -> pa.Table:
        _, departures, before, gone, come = queue(key, rows)
        low, high = (max(take_in_turn(taken, gone, come)[1] - before, 0) for taken in (0, before))
        sums = {"add": departures.num_rows - before, "low": low, "high": high}
        return pa.table({name: [value.as_py()] for name, value in zip(span, key)} | {name: pa.array([n], pa.int64()) for name, n in sums.items()})

    def run_through(key: tuple, spans: pa.Table) -> pa.Table:
        spans, taken, starts = spans.sort_by("span"), 0, []
        for add, low, high in zip(*(spans[name].to_pylist() for name in ("add", "low", "high"))):
            starts.append(taken)
            taken = min(max(taken + add, low), high)
        return spans.select(span).append_column("taken", pa.array(starts, pa.int64()))

    def pair(key: tuple, rows: pa.Table, start: pa.Table) -> pa.Table:
        arrivals, departures, before, gone, come = queue(key, rows)
        taken = start["taken"][0].as_py()
        numbers, _ = take_in_turn(taken, gone, come)
        # What is left of the span before has waited too long for any later departure.
        left = sorted(set(range(taken, before)).difference(numbers))
        arrival = arrivals.take(pa.array(numbers + left, pa.int64()))
        departure = departures.take(pa.array([*range(len(numbers)), *[None] * len(left)], pa.int64()))
        fleet = {name: pa.repeat(value, len(arrival)) for name, value in zip(span[:2], key)}
        return pa.table(fleet | {"fromAirport": arrival["airport"], "arrival": arrival["at"], "toAirport": departure["airport"], "departure": departure["at"]})

    names = "iataCode string, icaoCode string"
    sums = flights.groupBy(*span).applyInArrow(sum_up, f"{names}, span long, add long, low long, high long")
    starts = sums.groupBy("iataCode", "icaoCode").applyInArrow(run_through, f"{names}, span long, taken long")
    pairs = flights.groupBy(*span).cogroup(starts.groupBy(*span)).applyInArrow(
        pair, f"{names}, fromAirport string, arrival long, toAirport string, departure long"
    )
    return pairs.select(
        "iataCode",
        "icaoCode",
        "fromAirport",
        F.timestamp_micros("arrival").alias("arrivalTime"),
        "toAirport",
        F.timestamp_micros("departure").alias("departureTime"),
        F.floor((F.col("departure") - F.col("arrival")) / F.lit(60_000_000)).alias("groundMinutes"),
    )


# -- statuses as known ----------------------------------------------------------------------------


def status_when_timed(timed: DataFrame, records: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Every timed record with the status known for its flight when it was received, and since when.

    Records and reports of a flight are put in one row of time, where each record takes the
    status begun last.  Only flights with a large share of all rows are cut into runs of
    ``bucket_seconds``, which changes no result.
    """
    own = timed.where(F.col("flight").isNotNull()).select("*", F.struct("file_name", fl("flightStatus").alias("flightStatus")).alias("own"))
    asked, reports = identified_reports(own, "own").drop("flightStatus"), identified_reports(records)
    crowded = crowded_flights(asked, reports)
    few_asked, few_reports = (asked, reports) if crowded is None else (asked.where(~crowded), reports.where(~crowded))
    together = few_reports.withColumn("timed", F.lit(False)).unionByName(few_asked.withColumn("timed", F.lit(True)), allowMissingColumns=True)
    marked, order = with_status_begins(together)
    begun = F.when(F.col("begins"), F.struct(F.col("flightStatus").alias("knownStatus"), F.col("received_at").alias("knownSince")))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = marked.withColumn("found", F.last(begun, ignorenulls=True).over(so_far)).where("timed").select(
        *FLIGHT_IDENTITY, "own.file_name", "received_at", "own.flightStatus", "found.knownStatus", "found.knownSince"
    )
    return found if crowded is None else found.unionByName(_status_in_runs(asked.where(crowded), reports.where(crowded), bucket_seconds))


def _status_in_runs(asked: DataFrame, reports: DataFrame, bucket_seconds: int) -> DataFrame:
    """The same for flights with very many rows: what a run's records don't find in it comes from the runs before."""
    known = F.struct(F.col("flightStatus").alias("knownStatus"), F.col("validFrom").alias("knownSince")).alias("known")
    periods = status_history_in_runs(reports).select(*FLIGHT_IDENTITY, F.col("validFrom").alias("received_at"), known)
    together = asked.unionByName(periods, allowMissingColumns=True).withColumn("run", receipt_run(bucket_seconds))

    # A period begun at the very moment of a record counts.
    so_far = Window.partitionBy(*FLIGHT_IDENTITY, "run").orderBy("received_at", F.col("own").isNotNull())
    found = together.withColumn("found", F.last("known", ignorenulls=True).over(so_far)).where("own is not null")
    earlier = Window.partitionBy(*FLIGHT_IDENTITY).orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = together.groupBy(*FLIGHT_IDENTITY, "run").agg(F.max(F.struct("known.knownSince", "known.knownStatus")).alias("newest"))
    newest = F.when(F.col("newest.knownSince").isNotNull(), F.struct("newest.knownStatus", "newest.knownSince"))
    carried = runs.withColumn("carried", F.last(newest, ignorenulls=True).over(earlier)).where("carried is not null")

    left, right = found.alias("l"), carried.alias("r")
    same = F.lit(True)
    for name in [*FLIGHT_IDENTITY, "run"]:
        same = same & F.col(f"l.{name}").eqNullSafe(F.col(f"r.{name}"))
    status = F.coalesce("l.found", "r.carried")
    return left.join(right, same, "left").select(
        *[F.col(f"l.{name}") for name in FLIGHT_IDENTITY],
        "l.own.file_name",
        "l.received_at",
        "l.own.flightStatus",
        status.getField("knownStatus").alias("knownStatus"),
        status.getField("knownSince").alias("knownSince"),
    )


# -- expected-result SQL (DuckDB), over views named after the tables -----------------------------------

_KNOWN_SQL = """
  SELECT flight.operatingAirline.iataCode AS iataCode, flight.departureAirport AS departureAirport,
         flight.arrivalAirport AS arrivalAirport, flight.originDate AS originDate,
         flight.arrival.scheduled AS arrivalScheduled, flight.departure.scheduled AS departureScheduled,
         file_name, received_at, flight.flightStatus AS flightStatus"""


_SAME_FLIGHT_SQL = " AND ".join(f"t.{c} IS NOT DISTINCT FROM h.{c}" for c in FLIGHT_IDENTITY)

STATUS_WHEN_TIMED_SQL = f"""
WITH h AS ({FLIGHT_STATUS_HISTORY_SQL}), t AS ({_KNOWN_SQL} FROM timed_records WHERE flight IS NOT NULL)
SELECT t.*, h.flightStatus AS knownStatus, h.validFrom AS knownSince
FROM t LEFT JOIN h ON {_SAME_FLIGHT_SQL} AND h.validFrom <= t.received_at AND (h.validTo IS NULL OR h.validTo > t.received_at)
"""
