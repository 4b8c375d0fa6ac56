"""Reading JSON-lines delivery files from storage, with globs."""

import os

import pytest
from pyspark.sql import functions as F
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from aerolens.plans import tasks
from aerolens.sources import feed_json
from fixtures import EDGE_LINES


@pytest.fixture
def feed_dir(scratch):
    # Made-up delivery files: the edge feed as departures, one arrival, one bad file.
    with open(os.path.join(scratch, "2018-08-08-DEPARTURES-p001.json"), "w") as f:
        f.write("\n".join(EDGE_LINES) + "\n\n")
    with open(os.path.join(scratch, "2018-08-09-ARRIVALS-p001.json"), "w") as f:
        f.write('{"flight":{"departureAirport":"JFK","arrivalAirport":"FRA","flightStatus":"L"}}\n')
    os.makedirs(os.path.join(scratch, "bad"))
    with open(os.path.join(scratch, "bad", "2018-08-10-DEPARTURES-p001.json"), "w") as f:
        f.write('{"flight":{"flightStatus":"B"}}\n{"flight":\n')
    return scratch


def test_globs_pick_files_and_names_carry_direction(spark, feed_dir):
    deps = feed_json.read_feed(spark, os.path.join(feed_dir, "*DEPARTURES*"))
    assert [tuple(r) for r in tasks.departure_destinations(deps).collect()] == [("TXL", 3), ("FRA", 2), ("BER", 1), ("SXF", 1)]
    everything = feed_json.read_feed(spark, feed_dir, name_glob="*.json")
    assert everything.count() == 11


def test_flat_files_reader_strict_and_lenient(spark, feed_dir):
    assert feed_json.read_flat_flights(spark, os.path.join(feed_dir, "2018-08-0*")).count() == 11
    with pytest.raises((PySparkException, Py4JJavaError)):
        feed_json.read_flat_flights(spark, os.path.join(feed_dir, "bad")).collect()
    lenient = feed_json.read_flat_flights(spark, os.path.join(feed_dir, "bad"), strict=False)
    assert [r.flightStatus for r in lenient.collect()] == ["B"]


def test_a_glob_matching_nothing_is_an_error(spark, feed_dir):
    with pytest.raises((PySparkException, Py4JJavaError)):
        feed_json.read_feed(spark, os.path.join(feed_dir, "1999-*")).collect()


def test_feed_text_round_trip(spark, data_root, scratch):
    lines = spark.read.parquet(f"{data_root}/sf0.001/feed_lines.parquet")
    names = sorted(r.file_name for r in lines.select("file_name").distinct().limit(3).collect())
    rows = lines.where(F.col("file_name").isin(names)).orderBy("file_name", "line_no").collect()
    for name in names:
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as f:
            f.write("\n".join(r.value for r in rows if r.file_name == name) + "\n")
    back = feed_json.read_feed_text(spark, scratch, name_glob="*.json")
    assert sorted(tuple(r) for r in back.collect()) == sorted((r.file_name, r.line_no, r.value) for r in rows)


def test_lines_are_numbered_across_splits(spark, scratch):
    lines = [f"line {i} é" if i % 7 else "" for i in range(3000)]
    for name, end in (("a.json", "\n"), ("b.json", "\r\n")):
        with open(f"{scratch}/{name}", "w", encoding="utf-8", newline="") as out:
            out.write(end.join(lines) + end)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
        rows = feed_json.read_feed_text(spark, scratch).orderBy("file_name", "line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [tuple(r) for r in rows] == [(n, i, v) for n in ("a.json", "b.json") for i, v in enumerate(lines, 1)]
