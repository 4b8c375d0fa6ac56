"""The clean flight table does not depend on how files are spread over runs."""

import pytest
from pyspark.sql import functions as F

import helpers as H
from aerolens.plans import flight_table


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_files_in_several_runs_give_the_same_table(spark, data_root, scratch, folder):
    records = spark.read.parquet(f"{data_root}/{folder}/flight_records.parquet")
    early = records.where(F.crc32(F.col("file_name").cast("binary")) % 2 == 0)
    assert flight_table.update_flight_table(spark, early, scratch) > 0
    assert flight_table.update_flight_table(spark, records, scratch) > 0
    got = H.rows_of_spark(flight_table.read_flight_table(spark, scratch))
    assert flight_table.update_flight_table(spark, records, scratch) == 0
    assert H.same_bag(got, H.rows_of_spark(flight_table.read_flight_table(spark, scratch)))
    want = H.rows_of_duck(H.duck(f"{data_root}/{folder}"), flight_table.CLEAN_FLIGHT_TABLE_SQL)
    assert H.same_bag(got, want), H.diff(got, want)


def test_canonical_codes(spark):
    codes = ["fra", " FRA\t", "FRA\n", "", " ", None, "straße", "a b", "\u00a0x"]
    rows = spark.createDataFrame([(c,) for c in codes], "c string").select(flight_table.canonical_code(F.col("c"))).collect()
    assert [r[0] for r in rows] == ["FRA", "FRA", "FRA", None, None, None, "STRAßE", "A B", "\u00a0X"]


def test_an_empty_feed_gives_an_empty_table(spark, data_root, scratch):
    records = spark.read.parquet(f"{data_root}/odd/flight_records.parquet").limit(0)
    assert flight_table.update_flight_table(spark, records, scratch) == 0
    assert flight_table.read_flight_table(spark, scratch).count() == 0
