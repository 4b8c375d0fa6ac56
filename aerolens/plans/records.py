"""Record-level operations: flattening, repeats, deduplication, status history, sampling.

A record is compared by its leaf columns: nulls equal nulls, gates element by
element in order, text exact.  Deduplication and repeat counting deal the records
out by those columns first and compare them then: most records are no copies, and
looking for copies before would only hold a whole input split in memory.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolens.functions.columns import fl, flat_record, leaf_columns
from aerolens.schema import LEAF_COLUMNS

FLIGHT_IDENTITY = [
    "iataCode",
    "departureAirport",
    "arrivalAirport",
    "originDate",
    "arrivalScheduled",
    "departureScheduled",
]


#: Spark writes rows for up to so many tasks straight to their files, without sorting them in memory.
COMPARING_TASKS = 200


def copies_together(rows: DataFrame, *columns: str) -> DataFrame:
    """The rows dealt out so that those equal in ``columns`` meet in one of many small tasks."""
    return rows.repartition(COMPARING_TASKS, *columns)


def as_leaves(records: DataFrame, keep: tuple[str, ...] = ("file_name", "received_at")) -> DataFrame:
    """Feed records with ``flight`` spread into its twelve leaf columns."""
    return records.select(*keep, *leaf_columns())


def flatten_records(records: DataFrame) -> DataFrame:
    """Flat six-column records of every row with a flight, with the delivery file."""
    return records.where(F.col("flight").isNotNull()).select("file_name", *flat_record())


def repeated_records_report(records: DataFrame) -> DataFrame:
    """Records present on two or more rows, with their number of copies and of files."""
    leaves = as_leaves(records.where(F.col("flight").isNotNull()), ("file_name",))
    per_file = copies_together(leaves, *LEAF_COLUMNS).groupBy(*LEAF_COLUMNS, "file_name").agg(F.count(F.lit(1)).alias("n"))
    per_record = per_file.groupBy(*LEAF_COLUMNS).agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("files")
    )
    return per_record.where(F.col("copies") >= 2)


def dedup_feed_records(records: DataFrame) -> DataFrame:
    """One row per distinct (file, receipt time, record)."""
    leaves = as_leaves(records)
    return copies_together(leaves, *leaves.columns).distinct()


def _identity_columns() -> list:
    return [
        fl("operatingAirline.iataCode").alias("iataCode"),
        fl("departureAirport").alias("departureAirport"),
        fl("arrivalAirport").alias("arrivalAirport"),
        fl("originDate").alias("originDate"),
        fl("arrival.scheduled").alias("arrivalScheduled"),
        fl("departure.scheduled").alias("departureScheduled"),
    ]


def identified_reports(records: DataFrame, *others: str) -> DataFrame:
    """Every record with a flight as its identity columns, receipt time and status, and ``others`` of its columns."""
    return records.where(F.col("flight").isNotNull()).select(
        *_identity_columns(), "received_at", fl("flightStatus").alias("flightStatus"), *others
    )


def _rows_by_slot(*reports: DataFrame) -> Counter[int]:
    """The number of rows per hash slot of their flight."""
    counts: Counter[int] = Counter()
    for rows in reports:
        counts.update({r["slot"]: r["count"] for r in rows.groupBy(_flight_slot().alias("slot")).count().collect()})
    return counts


def _flight_slot() -> Column:
    return F.pmod(F.xxhash64(*FLIGHT_IDENTITY), F.lit(4096))


def _in_crowded_slots(counts: Counter[int]) -> Column | None:
    crowded = [number for number, rows in counts.items() if 100 * rows > counts.total()]
    return _flight_slot().isin(crowded) if crowded else None


def crowded_flights(*reports: DataFrame) -> Column | None:
    """A condition that holds for every flight with more than a hundredth of all rows; None if no flight has so many.

    Rows are counted by a hash of their flight, so some small flights may be among them.
    """
    return _in_crowded_slots(_rows_by_slot(*reports))


def flights_together(reports: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The reports dealt out so that each flight's meet in one small task, without those of crowded flights, which come second.

    The second is None if no flight is crowded.  Tasks take 50,000 rows each; from
    ``COMPARING_TASKS`` tasks on they grow, and their number rises again at a million rows each.
    """
    counts = _rows_by_slot(reports)
    tasks = max(min(COMPARING_TASKS, 1 + counts.total() // 50_000), counts.total() // 1_000_000)
    crowded = _in_crowded_slots(counts)
    few = reports if crowded is None else reports.where(~crowded)
    return few.repartition(tasks, *FLIGHT_IDENTITY), None if crowded is None else reports.where(crowded)


def latest_status_per_flight(records: DataFrame) -> DataFrame:
    """Per flight, the status of its most recent receipt and how many statuses it had.

    On equal receipt times the largest status wins and a missing status loses,
    spelled out in the sort key ``(received_at, has status, status)``.  Most flights
    have few reports, so combining these before the shuffle would only hold a whole
    input split in memory; it is done for crowded flights alone.
    """
    few, crowded = flights_together(identified_reports(records))
    latest = _latest_statuses(few)
    return latest if crowded is None else latest.unionByName(_latest_statuses(crowded))


def _latest_statuses(reports: DataFrame) -> DataFrame:
    # The flight's hash leads the keys, as whole numbers are far quicker to sort than texts.
    flight = ["hash", *FLIGHT_IDENTITY]
    per_status = reports.withColumn("hash", F.xxhash64(*FLIGHT_IDENTITY)).groupBy(*flight, "flightStatus").agg(F.max("received_at").alias("received_at"))
    last = F.max(F.struct("received_at", F.col("flightStatus").isNotNull().alias("has_status"), "flightStatus"))
    per_flight = per_status.groupBy(*flight).agg(last.alias("last"), F.count(F.lit(1)).alias("versions"))
    return per_flight.select(
        *FLIGHT_IDENTITY,
        F.col("last.flightStatus").alias("flightStatus"),
        F.col("last.received_at").alias("receivedAt"),
        "versions",
    )


def receipt_run(bucket_seconds: int) -> Column:
    """The number of the receipt time's run of ``bucket_seconds``."""
    if bucket_seconds < 1:
        raise ValueError("bucket_seconds must be at least 1")
    return F.floor(F.unix_micros("received_at") / F.lit(bucket_seconds * 1_000_000))


def status_transitions(records: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Counts of status changes between successive receipts of the same flight.

    Each flight's rows are ordered by receipt time, then status (missing first).
    Rows that tie on both sit next to each other with the same status and add no
    transition, so neither exact repeats nor the order of their files change a count.

    Flights with a large share of all rows (for instance every record whose identity
    fields are all missing) are cut into runs of ``bucket_seconds`` of receipt time.
    """
    run = receipt_run(bucket_seconds)
    few, crowded = flights_together(identified_reports(records))
    # The flight's hash leads the order, as whole numbers are far quicker to sort than texts.
    order = Window.partitionBy("hash", *FLIGHT_IDENTITY).orderBy("received_at", "flightStatus")
    before = F.lag(F.struct("flightStatus")).over(order).alias("before")
    steps = (
        few.withColumn("hash", F.xxhash64(*FLIGHT_IDENTITY))
        .select(before, F.col("flightStatus").alias("toStatus"))
        .where(F.col("before").isNotNull())
        .select(F.col("before.flightStatus").alias("fromStatus"), "toStatus")
    )
    if crowded is not None:
        steps = steps.unionByName(_steps_in_runs(crowded.distinct().withColumn("run", run)))
    changes = steps.where(~F.col("fromStatus").eqNullSafe(F.col("toStatus")))
    return changes.groupBy("fromStatus", "toStatus").count()


def _steps_in_runs(reports: DataFrame) -> DataFrame:
    """The steps from status to status of flights with very many reports.

    Receipt time leads the order, so ``lag`` runs within each (flight, run), the same
    window marks each run's first row and last status, and the step between consecutive
    runs of a flight is added from those edges.  A window partition then holds one
    flight's receipts of one run, and the edge window one row per run.
    """
    group = [*FLIGHT_IDENTITY, "run"]
    w = Window.partitionBy(*group).orderBy("received_at", "flightStatus")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    runs = reports.select(
        *group,
        F.col("flightStatus").alias("toStatus"),
        F.lag("flightStatus").over(w).alias("fromStatus"),
        F.row_number().over(w).alias("pos"),
        F.last("flightStatus").over(whole).alias("last_status"),
    )
    across = Window.partitionBy(*FLIGHT_IDENTITY).orderBy("run")
    seams = runs.where(F.col("pos") == 1).select(
        F.lag("last_status").over(across).alias("fromStatus"), "toStatus", F.lag("run").over(across).alias("prev_run")
    ).where(F.col("prev_run").isNotNull())
    return runs.where(F.col("pos") > 1).select("fromStatus", "toStatus").unionByName(seams.drop("prev_run"))


def sample_records_by_airline(records: DataFrame, fraction: float = 0.01, seed: int | None = 7) -> DataFrame:
    """About ``fraction`` of each airline's records, drawn independently row by row.

    Bernoulli sampling keeps every airline's share without knowing the airlines
    in advance and needs no shuffle; rows with no airline are never drawn.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    with_airline = records.where(fl("operatingAirline.iataCode").isNotNull())
    return as_leaves(with_airline.sample(withReplacement=False, fraction=fraction, seed=seed))


# -- expected-result SQL (DuckDB), over views named after the tables -----------------------------------

_LEAVES_SQL = """flight.departureAirport AS departureAirport, flight.arrivalAirport AS arrivalAirport,
  flight.originDate AS originDate, flight.flightStatus AS flightStatus,
  flight.operatingAirline.iataCode AS iataCode, flight.operatingAirline.airlineDisplayCode AS airlineDisplayCode,
  flight.operatingAirline.name AS name, flight.aircraftType.icaoCode AS icaoCode,
  flight.aircraftType.modelName AS modelName, flight.arrival.scheduled AS arrivalScheduled,
  flight.departure.scheduled AS departureScheduled, list_transform(flight.departure.gates, lambda g: g.gate) AS gates"""

FLATTEN_RECORDS_SQL = """
SELECT file_name, coalesce(flight.operatingAirline.airlineDisplayCode, '') AS airlineDisplayCode,
  flight.departureAirport AS departureAirport, flight.arrivalAirport AS arrivalAirport,
  flight.originDate AS originDate, flight.flightStatus AS flightStatus,
  coalesce(CASE WHEN flight.arrival IS NOT NULL THEN flight.arrival.scheduled ELSE flight.departure.scheduled END, '') AS scheduled
FROM flight_records WHERE flight IS NOT NULL
"""

REPEATED_RECORDS_REPORT_SQL = f"""
SELECT departureAirport, arrivalAirport, originDate, flightStatus, iataCode, airlineDisplayCode, name, icaoCode,
       modelName, arrivalScheduled, departureScheduled, gates, count(*) AS copies, count(DISTINCT file_name) AS files
FROM (SELECT file_name, {_LEAVES_SQL} FROM flight_records WHERE flight IS NOT NULL)
GROUP BY ALL HAVING count(*) >= 2
"""

DEDUP_FEED_RECORDS_SQL = f"""
SELECT DISTINCT file_name, received_at, {_LEAVES_SQL} FROM flight_records
"""

LATEST_STATUS_PER_FLIGHT_SQL = """
SELECT iataCode, departureAirport, arrivalAirport, originDate, arrivalScheduled, departureScheduled,
       max(k).v AS flightStatus, max(received_at) AS receivedAt,
       count(DISTINCT coalesce(flightStatus, chr(0) || 'none')) AS versions
FROM (
  SELECT flight.operatingAirline.iataCode AS iataCode, flight.departureAirport AS departureAirport,
         flight.arrivalAirport AS arrivalAirport, flight.originDate AS originDate,
         flight.arrival.scheduled AS arrivalScheduled, flight.departure.scheduled AS departureScheduled,
         flight.flightStatus AS flightStatus, received_at,
         {'t': epoch_us(received_at), 'h': flight.flightStatus IS NOT NULL, 's': coalesce(flight.flightStatus, ''), 'v': flight.flightStatus} AS k
  FROM flight_records WHERE flight IS NOT NULL
) GROUP BY 1, 2, 3, 4, 5, 6
"""

STATUS_TRANSITIONS_SQL = """
WITH r AS (
  SELECT DISTINCT file_name, received_at, flight FROM flight_records WHERE flight IS NOT NULL
), o AS (
  SELECT flight.flightStatus AS status,
         lag(flight.flightStatus) OVER w AS fromStatus, row_number() OVER w AS rn
  FROM r
  WINDOW w AS (PARTITION BY flight.operatingAirline.iataCode, flight.departureAirport, flight.arrivalAirport,
               flight.originDate, flight.arrival.scheduled, flight.departure.scheduled
               ORDER BY received_at, flight.flightStatus NULLS FIRST, file_name)
)
SELECT fromStatus, status AS toStatus, count(*) AS count FROM o
WHERE rn > 1 AND fromStatus IS DISTINCT FROM status GROUP BY 1, 2
"""
