"""Writing jobs are idempotent: reruns and restarts never double a row."""

import os

import pytest
from pyspark.sql import functions as F

import helpers as H
from aerolens.plans import landing


@pytest.fixture(scope="module")
def records(spark, data_root):
    return spark.read.parquet(f"{data_root}/odd/flight_records.parquet")


def test_landing_adds_only_new_files(spark, records, scratch):
    table = os.path.join(scratch, "landing")
    names = sorted(r.file_name for r in records.select("file_name").distinct().collect())
    first = records.where(F.col("file_name").isin(names[: len(names) // 2]))
    assert landing.land_records(spark, first, table) == len(names) // 2
    assert landing.land_records(spark, records, table) == len(names) - len(names) // 2
    assert landing.land_records(spark, records, table) == 0
    landed = landing.read_landed(spark, table)
    assert landed.count() == records.count()
    assert landed.where(F.col("direction").isNull()).count() == records.where(
        ~F.col("file_name").contains("DEPARTURES") & ~F.col("file_name").contains("ARRIVALS")
    ).count()


def test_relanding_a_file_replaces_it(spark, records, scratch):
    table = os.path.join(scratch, "landing")
    landing.land_records(spark, records, table)
    # Lose the log of runs, as a crash between the data commit and the log write would.
    log = os.path.join(table, "_runs")
    for name in os.listdir(log):
        os.remove(os.path.join(log, name))
    assert landing.read_landed(spark, table).count() == 0
    landing.land_records(spark, records, table)
    assert landing.read_landed(spark, table).count() == records.count()


def test_export_reruns_do_not_double(spark, records, scratch):
    out = os.path.join(scratch, "export")
    landing.export_cancelled(records, out)
    landing.export_cancelled(records, out)
    got = H.rows_of_spark(landing.read_export(spark, out))
    want = H.rows_of_spark(landing.cancelled_flat_rows(records))
    assert H.same_bag(got, want), H.diff(got, want)
    assert os.path.isdir(os.path.join(out, "version=2", "origin_day=unknown"))
