"""Streams resume from their checkpoint and end with the batch answer."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import helpers as H
from aerolens.plans import tasks
from aerolens.schema import LINES, RAW, RECORDS
from aerolens.sources import feed_text
from aerolens.streaming import feed_streams


def split_into_files(df, folder, parts):
    """Write a table as ``parts`` Parquet files, one delivery-file group each, and return their folders."""
    names = sorted(r.file_name for r in df.select("file_name").distinct().collect())
    groups = [names[i::parts] for i in range(parts)]
    out = []
    for i, group in enumerate(groups):
        path = os.path.join(folder, f"part-{i}")
        df.where(F.col("file_name").isin(group)).coalesce(1).write.parquet(path)
        out.append(path)
    return out


def move_in(src, dst):
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.link(os.path.join(src, name), os.path.join(dst, os.path.basename(src) + "-" + name))


@pytest.fixture(scope="module")
def records(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/flight_records.parquet")


@pytest.fixture
def staged(records, scratch):
    parts = split_into_files(records, os.path.join(scratch, "staging"), 3)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    return parts, inbox, os.path.join(scratch, "work")


def run_in_two_steps(spark, staged, run, schema=RECORDS):
    parts, inbox, work = staged
    move_in(parts[0], inbox)
    run(feed_streams.read_stream(spark, inbox, schema, files_per_trigger=1), work)
    for p in parts[1:]:
        move_in(p, inbox)
    run(feed_streams.read_stream(spark, inbox, schema, files_per_trigger=1), work)
    # A third run finds nothing new and must change nothing.
    run(feed_streams.read_stream(spark, inbox, schema, files_per_trigger=1), work)
    return work


def test_destination_counts_survive_restart(spark, records, staged):
    work = run_in_two_steps(spark, staged, feed_streams.run_destination_counts)
    got = H.rows_of_spark(feed_streams.read_destination_counts(spark, work))
    want = H.rows_of_spark(tasks.departure_destinations(records))
    assert H.same_bag(got, want), H.diff(got, want)


def test_alerts_are_emitted_once(spark, records, staged):
    work = run_in_two_steps(spark, staged, feed_streams.run_cancellation_alerts)
    alerts = feed_streams.read_alerts(spark, work)
    assert alerts.count() == alerts.select("name", "originDate").distinct().count()
    state = feed_streams.read_alert_state(spark, work)
    counts = feed_streams.airline_day_counts(records).where(feed_streams.meets_alert_rule(5, 0.3))
    assert H.same_bag(H.rows_of_spark(state), H.rows_of_spark(counts))


def test_dedup_keeps_the_earliest_copy(spark, records, staged):
    work = run_in_two_steps(spark, staged, feed_streams.run_dedup)
    got = feed_streams.read_dedup(spark, work)
    batch = feed_streams.first_copies(records).select("first.file_name", "first.received_at", *got.columns[2:])
    assert H.same_bag(H.rows_of_spark(got), H.rows_of_spark(batch))


def test_dedup_compares_records_again_only_across_batches(spark, scratch):
    """What one batch has written is returned without a shuffle; a second batch may bring copies of it."""
    noon = dt.datetime(2025, 3, 1, 12)
    one = '{"flight":{"originDate":"2025-03-01","departure":{"gates":[{"gate":"A1"},{"gate":null}]}}}'
    inbox, work = os.path.join(scratch, "inbox"), os.path.join(scratch, "work")

    def deliver(*rows):
        df = spark.createDataFrame(rows, "file_name string, received_at timestamp, value string")
        df.select("file_name", "received_at", F.from_json("value", RAW).getField("flight").alias("flight")).coalesce(1).write.mode("append").parquet(inbox)
        feed_streams.run_dedup(feed_streams.read_stream(spark, inbox, RECORDS), work)
        found = feed_streams.read_dedup(spark, work)
        plan = found._jdf.queryExecution().executedPlan().toString()
        return sorted((r.file_name, r.received_at, r.originDate, r.gates) for r in found.collect()), "Exchange" in plan

    # Made-up records: copies in one batch, records without any member, and a line without a flight.
    got = deliver(("b.json", noon, one), ("a.json", noon, one), ("c.json", noon, '{"flight":{}}'), ("d.json", noon, '{"flight":{}}'), ("e.json", noon, "{}"))
    assert got == ([("a.json", noon, "2025-03-01", ["A1", None]), ("c.json", noon, None, None)], False)
    earlier = noon - dt.timedelta(hours=1)
    got = deliver(("f.json", earlier, one), ("g.json", noon, '{"flight":{}}'))
    assert got == ([("c.json", noon, None, None), ("f.json", earlier, "2025-03-01", ["A1", None])], True)


def test_feed_flatten_stream_processes_each_file_once(spark, data_root, scratch):
    lines = spark.read.parquet(f"{data_root}/sf0.001/feed_lines.parquet")
    parts = split_into_files(lines, os.path.join(scratch, "staging"), 3)
    inbox, work = os.path.join(scratch, "inbox"), os.path.join(scratch, "work")
    os.makedirs(inbox)
    run_in_two_steps(spark, (parts, inbox, work), feed_streams.run_feed_flatten, LINES)
    got = H.rows_of_spark(feed_streams.read_flattened(spark, work))
    want = H.rows_of_spark(feed_text.flatten_lines(lines))
    assert H.same_bag(got, want), H.diff(got, want)
    bad = feed_streams.read_flatten_quarantine(spark, work)
    assert bad.count() == feed_text.parse_lines(lines).where(F.col("kind").isin(*feed_text.BAD_KINDS)).count()


def test_hourly_windows_drop_late_records(spark, scratch):
    # Made-up departures: two in the 10:00 hour, then a stamp far ahead that closes it,
    # then a record for 10:00 arriving after its hour was closed.
    first = [("2025-03-01-DEPARTURES-p1.json", "2025-03-01T10:05:00Z"), ("2025-03-01-DEPARTURES-p1.json", "2025-03-01T10:55:00Z"),
             ("2025-03-01-DEPARTURES-p1.json", "2025-03-01T18:00:00Z")]
    late = [("2025-03-01-DEPARTURES-p2.json", "2025-03-01T10:30:00Z"), ("2025-03-01-DEPARTURES-p2.json", "2025-03-01T19:00:00Z")]
    inbox, work = os.path.join(scratch, "inbox"), os.path.join(scratch, "work")

    def write(rows, name):
        text = F.concat(F.lit('{"flight":{"departure":{"scheduled":"'), F.col("s"), F.lit('"}}}'))
        df = spark.createDataFrame(rows, "file_name string, s string").select(
            "file_name",
            F.current_timestamp().alias("received_at"),
            F.from_json(text, RAW).getField("flight").alias("flight"),
        )
        df.coalesce(1).write.mode("append").parquet(os.path.join(scratch, name))
        move_in(os.path.join(scratch, name), inbox)

    os.makedirs(inbox)
    write(first, "a")
    feed_streams.run_hourly_departures(feed_streams.read_stream(spark, inbox, RECORDS), work, lateness="1 hour")
    write(late, "b")
    feed_streams.run_hourly_departures(feed_streams.read_stream(spark, inbox, RECORDS), work, lateness="1 hour")
    got = {r.hour_start.strftime("%H"): r.departures for r in feed_streams.read_hourly_departures(spark, work).collect()}
    assert got.get("10") == 2


def test_json_delivery_files_stream_into_destination_counts(spark, scratch):
    from fixtures import EDGE_LINES

    inbox, work = os.path.join(scratch, "json-inbox"), os.path.join(scratch, "json-work")
    os.makedirs(inbox)
    # Made-up delivery files arriving one after the other.
    with open(os.path.join(inbox, "2018-08-08-DEPARTURES-p001.json"), "w") as f:
        f.write("\n".join(EDGE_LINES[:5]) + "\n")
    feed_streams.run_destination_counts(feed_streams.read_json_feed_stream(spark, inbox), work)
    with open(os.path.join(inbox, "2018-08-08-DEPARTURES-p002.json"), "w") as f:
        f.write("\n".join(EDGE_LINES[5:]) + "\n")
    feed_streams.run_destination_counts(feed_streams.read_json_feed_stream(spark, inbox), work)
    got = sorted(tuple(r) for r in feed_streams.read_destination_counts(spark, work).collect())
    assert got == [("BER", 1), ("FRA", 2), ("SXF", 1), ("TXL", 3)]


def test_hourly_windows_equal_batch_counts_for_closed_hours(spark, records, scratch):
    inbox, work = os.path.join(scratch, "inbox"), os.path.join(scratch, "work")
    os.makedirs(inbox)
    records.coalesce(1).write.parquet(os.path.join(scratch, "all"))
    move_in(os.path.join(scratch, "all"), inbox)
    feed_streams.run_hourly_departures(feed_streams.read_stream(spark, inbox, RECORDS), work, lateness="0 seconds")
    got = {r.hour_start: r.departures for r in feed_streams.read_hourly_departures(spark, work).collect()}

    # Independent parse with Python's ISO reader: zone-less stamps are skipped.
    texts = [r.s for r in records.where(F.col("file_name").contains("DEPARTURES")).select(
        F.col("flight.departure.scheduled").alias("s")).collect()]
    instants = []
    for text in texts:
        try:
            t = dt.datetime.fromisoformat(text)
        except (TypeError, ValueError):
            continue
        if t.tzinfo is not None and len(text) >= 20 and text[10] == "T":
            instants.append(t.astimezone(dt.timezone.utc).replace(tzinfo=None))
    newest = max(instants)
    counts = Counter(t.replace(minute=0, second=0, microsecond=0) for t in instants)
    want = {h: n for h, n in counts.items() if h + dt.timedelta(hours=1) <= newest}
    assert got == want


def test_table_streams_read_single_files_and_folders(spark, records, scratch):
    single = os.path.join(scratch, "one", "flight_records.parquet")
    records.coalesce(1).write.parquet(os.path.join(scratch, "tmp-one"))
    os.makedirs(os.path.dirname(single))
    part = [n for n in os.listdir(os.path.join(scratch, "tmp-one")) if n.endswith(".parquet")][0]
    os.link(os.path.join(scratch, "tmp-one", part), single)
    folder = os.path.join(scratch, "many", "flight_records.parquet")
    records.repartition(3).write.parquet(folder)
    want = H.rows_of_spark(tasks.departure_destinations(records))
    for i, table in enumerate((single, folder)):
        work = os.path.join(scratch, f"work-{i}")
        feed_streams.run_destination_counts(feed_streams.read_table_stream(spark, table, RECORDS), work)
        got = H.rows_of_spark(feed_streams.read_destination_counts(spark, work))
        assert H.same_bag(got, want), H.diff(got, want)


def test_dedup_without_input_has_all_columns(spark, scratch):
    from aerolens.schema import LEAF_COLUMNS

    assert feed_streams.read_dedup(spark, scratch).columns == ["file_name", "received_at", *LEAF_COLUMNS]


def test_first_copies_are_looked_for_in_small_tasks(spark, data_root):
    """Records are dealt out before they are compared, so that no task holds a whole input split."""
    first = feed_streams.first_copies(spark.read.parquet(f"{data_root}/sf0.001/flight_records.parquet"))
    plan = first._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.index("Exchange"):]
