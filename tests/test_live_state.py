"""Streams that keep counts and gaps current, fed file by file in changing order."""

import os
import random

import pytest

import helpers as H
from aerolens.schema import RECORDS
from aerolens.sources import tables
from aerolens.streaming import live_state
from aerolens.streaming.feed_streams import read_stream

JOBS = {
    "flights": (live_state.run_live_flights, live_state.read_live_flights, live_state.LIVE_FLIGHTS_SQL),
    "gaps": (live_state.run_feed_gaps, live_state.read_feed_gaps, live_state.FEED_GAPS_SQL),
}


@pytest.mark.parametrize("name", JOBS)
def test_any_split_into_runs_gives_the_same(spark, data_root, scratch, name):
    run, read, sql = JOBS[name]
    folder = f"{data_root}/sf0.001"
    records = tables.flight_records(spark, folder)
    parts = records.randomSplit([1.0] * 5, seed=3)
    random.Random(2).shuffle(parts)
    feed, work = os.path.join(scratch, "feed"), os.path.join(scratch, "work")
    for i, part in enumerate([*parts, parts[0]]):  # the last file repeats rows taken in before
        part.coalesce(1).write.mode("append").parquet(feed)
        if i % 2:  # each run is a restart that finds two new files
            run(read_stream(spark, feed, RECORDS, files_per_trigger=1), work)
    got, want = H.rows_of_spark(read(spark, work)), H.rows_of_duck(H.duck(folder), sql)
    assert H.same_bag(got, want), H.diff(got, want)


@pytest.mark.parametrize("name", JOBS)
def test_nothing_taken_in(spark, scratch, name):
    assert JOBS[name][1](spark, scratch).count() == 0
