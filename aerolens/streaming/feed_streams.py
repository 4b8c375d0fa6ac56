"""Feed jobs that run as the feed arrives.

Each job reads new files of a folder as a stream, keeps its progress in a
checkpoint folder and writes to a sink folder; stopping and restarting with the
same folders resumes where it stopped, with no row lost or counted twice.

* Stateless jobs (flattening) use Spark's file sink, whose commit log makes
  each micro-batch's output visible exactly once.
* Stateful aggregations run in update mode.  Each micro-batch's updated rows go
  to their own ``batch_id=N`` folder, written with overwrite, so a batch that is
  replayed after a failure replaces its earlier attempt.  Reading the sink keeps
  the newest version of every key.
* Windowed counts use an event-time watermark, so a window's state is dropped
  once the watermark passes it and records later than that are discarded.

The default trigger processes everything available and stops
(``availableNow``); a long-running service passes a processing-time trigger.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolens.functions.columns import fl, is_departure_file, leaf_columns, present, scheduled_instant
from aerolens.plans.records import copies_together
from aerolens.schema import CANCELLED, FLAT_COLUMNS, LEAF_COLUMNS, RAW, RECORDS
from aerolens.sources import feed_text
from aerolens.sources.versions import exists


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    *,
    name_glob: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """New Parquet files of ``folder`` as a stream."""
    reader = spark.readStream.schema(schema)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


#: A first run over a large folder is worked off in batches of this many files.
FILES_PER_TRIGGER = 1000


def read_table_stream(
    spark: SparkSession, table: str, schema: T.StructType, *, files_per_trigger: int | None = FILES_PER_TRIGGER
) -> DataFrame:
    """A Parquet table as a stream, whether it is one file or a folder of part files."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isDirectory():
        return read_stream(spark, table, schema, files_per_trigger=files_per_trigger)
    return read_stream(
        spark, os.path.dirname(table), schema, name_glob=os.path.basename(table), files_per_trigger=files_per_trigger
    )


def read_json_feed_stream(
    spark: SparkSession, folder: str, *, name_glob: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """New JSON-lines delivery files of ``folder`` as a stream of feed records.

    Each record gets its delivery file's name and, as its receipt time, the
    file's modification time; unreadable lines become records with a null flight.
    """
    reader = spark.readStream.schema(RAW).option("mode", "PERMISSIVE")
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    raw = reader.json(folder)
    return raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        "flight",
    )


def _batch_writer(sink: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(sink, f"batch_id={batch_id}"))

    return write


def _run(writer, checkpoint: str, trigger: dict | None):
    query = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    if trigger is None:
        query.awaitTermination()
    return query


def _latest(spark: SparkSession, sink: str, keys: list[str], values: list[str], schema: str) -> DataFrame:
    """The newest version of each key across update-mode batches."""
    full = f"{schema}, batch_id bigint"
    if not exists(spark, sink):
        return spark.createDataFrame([], schema)
    batches = spark.read.schema(full).parquet(sink)
    newest = F.max(F.struct("batch_id", *values)).alias("v")
    return batches.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


# -- destination counts -------------------------------------------------------------------------


def destination_counts(stream: DataFrame) -> DataFrame:
    rows = stream.where(is_departure_file("file_name")).select(fl("arrivalAirport").alias("arrivalAirport"))
    return rows.where(present("arrivalAirport")).groupBy("arrivalAirport").count()


def run_destination_counts(stream: DataFrame, work_dir: str, trigger: dict | None = None):
    writer = destination_counts(stream).writeStream.outputMode("update").foreachBatch(
        _batch_writer(os.path.join(work_dir, "sink"))
    )
    return _run(writer, os.path.join(work_dir, "checkpoint"), trigger)


def read_destination_counts(spark: SparkSession, work_dir: str) -> DataFrame:
    return _latest(
        spark, os.path.join(work_dir, "sink"), ["arrivalAirport"], ["count"], "arrivalAirport string, count bigint"
    )


# -- cancellation alerts ------------------------------------------------------------------------


def airline_day_counts(stream: DataFrame) -> DataFrame:
    rows = stream.select(
        fl("operatingAirline.name").alias("name"),
        fl("originDate").alias("originDate"),
        (fl("flightStatus") == F.lit(CANCELLED)).alias("c"),
    ).where(F.col("name").isNotNull() & present("originDate"))
    return rows.groupBy("name", "originDate").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("c")).alias("cancelled")
    )


def meets_alert_rule(min_cancelled: int, share: float):
    return (F.col("cancelled") >= min_cancelled) & (F.col("cancelled") / F.col("records") >= F.lit(share))


def run_cancellation_alerts(
    stream: DataFrame, work_dir: str, min_cancelled: int = 5, share: float = 0.3, trigger: dict | None = None
):
    """Keep per-(airline, day) counts and append an alert the first time a pair meets the rule.

    An alert already written in an earlier batch is never written again; a
    replayed batch overwrites its own alerts, so each alert exists once.
    """
    counts_dir = os.path.join(work_dir, "counts")
    alerts_dir = os.path.join(work_dir, "alerts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(os.path.join(counts_dir, f"batch_id={batch_id}"))
        fresh = spark.read.parquet(os.path.join(counts_dir, f"batch_id={batch_id}")).where(
            meets_alert_rule(min_cancelled, share)
        )
        if exists(spark, alerts_dir):
            earlier = (
                spark.read.schema("name string, originDate string, records bigint, cancelled bigint, batch_id bigint")
                .parquet(alerts_dir)
                .where(F.col("batch_id") < batch_id)
                .select("name", "originDate")
            )
            fresh = fresh.join(earlier, ["name", "originDate"], "left_anti")
        fresh.write.mode("overwrite").parquet(os.path.join(alerts_dir, f"batch_id={batch_id}"))

    writer = airline_day_counts(stream).writeStream.outputMode("update").foreachBatch(handle)
    return _run(writer, os.path.join(work_dir, "checkpoint"), trigger)


def read_alert_state(spark: SparkSession, work_dir: str, min_cancelled: int = 5, share: float = 0.3) -> DataFrame:
    """Pairs that meet the rule on the counts seen so far, with those counts."""
    counts = _latest(
        spark,
        os.path.join(work_dir, "counts"),
        ["name", "originDate"],
        ["records", "cancelled"],
        "name string, originDate string, records bigint, cancelled bigint",
    )
    return counts.where(meets_alert_rule(min_cancelled, share))


def read_alerts(spark: SparkSession, work_dir: str) -> DataFrame:
    """Every alert emitted, with the counts at the moment it was raised and its batch."""
    return spark.read.schema(
        "name string, originDate string, records bigint, cancelled bigint, batch_id bigint"
    ).parquet(os.path.join(work_dir, "alerts"))


# -- flattening feed text -----------------------------------------------------------------------


def run_feed_flatten(stream_lines: DataFrame, work_dir: str, trigger: dict | None = None):
    """Classify streamed feed lines and append good rows and quarantined lines to one sink."""
    classified = feed_text.classify_for_quarantine(stream_lines)
    writer = (
        classified.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("outcome")
        .option("path", os.path.join(work_dir, "sink"))
    )
    return _run(writer, os.path.join(work_dir, "checkpoint"), trigger)


def read_flattened(spark: SparkSession, work_dir: str) -> DataFrame:
    sink = os.path.join(work_dir, "sink")
    return feed_text.good_rows(spark.read.parquet(sink)).select("file_name", "line_no", *FLAT_COLUMNS)


def read_flatten_quarantine(spark: SparkSession, work_dir: str) -> DataFrame:
    return feed_text.quarantined_rows(spark.read.parquet(os.path.join(work_dir, "sink")))


# -- deduplication ------------------------------------------------------------------------------


def first_copies(stream: DataFrame) -> DataFrame:
    rows = stream.where(F.col("flight").isNotNull()).select("file_name", "received_at", *leaf_columns())
    return copies_together(rows, *LEAF_COLUMNS).groupBy(*LEAF_COLUMNS).agg(F.min(F.struct("received_at", "file_name")).alias("first"))


def run_dedup(stream: DataFrame, work_dir: str, trigger: dict | None = None):
    """Keep, per distinct record, its earliest receipt (and smallest file name at that time).

    Each batch is reduced to its first copies and written; the reader reduces the
    batches again if there are several.  So the stream holds no state, however many
    records it has seen.
    """
    write = _batch_writer(os.path.join(work_dir, "sink"))
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: write(first_copies(batch), batch_id))
    return _run(writer, os.path.join(work_dir, "checkpoint"), trigger)


def read_dedup(spark: SparkSession, work_dir: str) -> DataFrame:
    sink = os.path.join(work_dir, "sink")
    if not exists(spark, sink):
        return spark.createDataFrame([], RECORDS).select("file_name", "received_at", *leaf_columns())
    firsts = spark.read.parquet(sink)
    # A batch holds each record once, so only records of different batches need comparing.
    if len({os.path.dirname(file) for file in firsts.inputFiles()}) > 1:
        firsts = copies_together(firsts, *LEAF_COLUMNS).groupBy(*LEAF_COLUMNS).agg(F.min("first").alias("first"))
    return firsts.select("first.file_name", "first.received_at", *LEAF_COLUMNS)


# -- hourly windows with a watermark ------------------------------------------------------------


DEFAULT_LATENESS = "6 days"


def hourly_departures(stream: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Departure records per scheduled hour, each hour closed ``lateness`` after the newest stamp seen.

    Delivery files carry schedules of the following day and arrive up to five
    days late, so the newest stamp runs well ahead of most records: replaying a
    feed file by file, an allowance of 2 hours would drop about 73% of the
    departures, 1 day about 4% and 6 days almost none.  The state is one row per
    open hour, so a long allowance costs little.
    """
    at = scheduled_instant(fl("departure.scheduled"))
    rows = stream.where(is_departure_file("file_name")).select(at.alias("scheduled_at")).where(
        F.col("scheduled_at").isNotNull()
    )
    windows = rows.withWatermark("scheduled_at", lateness).groupBy(F.window("scheduled_at", "1 hour")).count()
    return windows.select(
        F.col("window.start").alias("hour_start"),
        F.col("window.end").alias("hour_end"),
        F.col("count").alias("departures"),
    )


def run_hourly_departures(stream: DataFrame, work_dir: str, lateness: str = DEFAULT_LATENESS, trigger: dict | None = None):
    writer = (
        hourly_departures(stream, lateness)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", os.path.join(work_dir, "sink"))
    )
    return _run(writer, os.path.join(work_dir, "checkpoint"), trigger)


def read_hourly_departures(spark: SparkSession, work_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(work_dir, "sink"))


# -- expected-result SQL (DuckDB) for the final state of the streams -----------------------------------

ALERT_STATE_SQL = """
SELECT name, originDate, records, cancelled FROM (
  SELECT flight.operatingAirline.name AS name, flight.originDate AS originDate, count(*) AS records,
         count(*) FILTER (WHERE flight.flightStatus = 'C') AS cancelled
  FROM flight_records
  WHERE flight.operatingAirline.name IS NOT NULL AND flight.originDate IS NOT NULL AND flight.originDate <> ''
  GROUP BY 1, 2
) WHERE cancelled >= 5 AND cancelled / records >= 0.3
"""

FIRST_COPIES_SQL = """
SELECT arg_min(file_name, (epoch_us(received_at), file_name)) AS file_name, min(received_at) AS received_at,
       departureAirport, arrivalAirport, originDate, flightStatus, iataCode, airlineDisplayCode, name, icaoCode,
       modelName, arrivalScheduled, departureScheduled, gates
FROM (
  SELECT file_name, received_at, flight.departureAirport AS departureAirport, flight.arrivalAirport AS arrivalAirport,
    flight.originDate AS originDate, flight.flightStatus AS flightStatus,
    flight.operatingAirline.iataCode AS iataCode, flight.operatingAirline.airlineDisplayCode AS airlineDisplayCode,
    flight.operatingAirline.name AS name, flight.aircraftType.icaoCode AS icaoCode,
    flight.aircraftType.modelName AS modelName, flight.arrival.scheduled AS arrivalScheduled,
    flight.departure.scheduled AS departureScheduled, list_transform(flight.departure.gates, lambda g: g.gate) AS gates
  FROM flight_records WHERE flight IS NOT NULL
) GROUP BY departureAirport, arrivalAirport, originDate, flightStatus, iataCode, airlineDisplayCode, name, icaoCode,
           modelName, arrivalScheduled, departureScheduled, gates
"""
