"""Laws that tie the analyses together, checked on a real feed folder."""

import pytest
from pyspark.sql import functions as F

import helpers as H
from aerolens.functions.columns import fl, is_departure_file, present
from aerolens.plans import cancellations, tasks, traffic


@pytest.fixture(scope="module")
def feed(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/flight_records.parquet")


@pytest.fixture(scope="module")
def flat(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/flat_flights.parquet")


def test_destination_counts_sum_to_departures_with_a_destination(feed):
    total = tasks.departure_destinations(feed).agg(F.sum("count")).first()[0]
    assert total == feed.where(is_departure_file() & present(fl("arrivalAirport"))).count()


def test_berlin_gates_equal_the_gate_breakdown_restricted_to_berlin(feed):
    by_destination = (
        traffic.gate_usage_by_destination(feed)
        .where(F.col("arrivalAirport").isin("TXL", "SXF"))
        .groupBy("gate")
        .agg(F.sum("count").alias("count"))
    )
    assert H.same_bag(H.rows_of_spark(by_destination), H.rows_of_spark(tasks.berlin_departure_gates(feed)))


def test_rows_of_one_date_equal_the_single_date_query(feed):
    per_date = traffic.aircraft_counts_per_date(feed).where(F.col("originDate") == "2025-03-08").drop("originDate")
    assert H.same_bag(H.rows_of_spark(per_date), H.rows_of_spark(tasks.departure_aircraft_on_date(feed)))


def test_ryanair_row_equals_the_strike_list(feed):
    row = cancellations.cancellation_dates_per_airline(feed).where(F.col("name") == "Ryanair").select("dates")
    assert H.rows_of_spark(row) == H.rows_of_spark(tasks.strike_dates(feed))


def test_daily_counts_by_airline_sum_to_daily_counts(flat):
    summed = traffic.daily_counts_by_airline(flat).groupBy("originDate").agg(F.sum("count").alias("count"))
    assert H.same_bag(H.rows_of_spark(summed), H.rows_of_spark(tasks.daily_flight_counts(flat)))


def test_status_columns_sum_to_total(feed):
    df = cancellations.status_counts_by_day(feed)
    parts = sum(F.col(c) for c in ["S", "B", "D", "L", "A", "X", "C", "other", "missing"])
    assert df.where(parts != F.col("total")).count() == 0


def test_airline_shares_sum_to_at_most_one(feed):
    sums = traffic.airline_share_of_traffic(feed).groupBy("originDate").agg(F.sum("share").alias("s"))
    assert sums.where(F.col("s") > 1 + 1e-9).count() == 0


def test_repeating_a_status_changes_nothing(flat):
    once = tasks.airline_status_flights(flat, "LH", ["B"])
    twice = tasks.airline_status_flights(flat, "LH", ["B", "B"])
    assert H.same_bag(H.rows_of_spark(once), H.rows_of_spark(twice))


@pytest.mark.parametrize(
    "analysis",
    [tasks.departure_destinations, tasks.strike_dates, traffic.top_aircraft_per_date, traffic.rolling_destination_counts,
     cancellations.strike_periods, traffic.busiest_hour_per_day],
    ids=lambda f: f.__name__,
)
def test_results_do_not_depend_on_partitioning(feed, flat, analysis):
    source = flat if analysis is traffic.busiest_hour_per_day else feed
    a = H.rows_of_spark(analysis(source))
    b = H.rows_of_spark(analysis(source.repartition(7)))
    assert H.same_bag(a, b)


def test_filled_model_names_match_the_fill_report(feed):
    from aerolens.plans import quality

    report = {r.icaoCode: (r.usualModel, r.filled) for r in quality.fill_missing_model_names(feed).collect()}
    before = feed.select(fl("aircraftType.icaoCode").alias("t"), fl("aircraftType.modelName").alias("m"))
    gaps = {r.t: r["count"] for r in before.where(present("t") & ~present("m")).groupBy("t").count().collect()}
    filled = quality.with_model_names_filled(feed)
    after = {r.icaoCode: r["count"] for r in filled.where(present("icaoCode")).groupBy("icaoCode", "modelName").count()
             .where(F.col("modelName").isNotNull()).collect() if r.icaoCode in report and r.modelName == report[r.icaoCode][0]}
    for icao, (usual, n) in report.items():
        assert n == gaps[icao]
        assert after[icao] >= n
    assert filled.count() == feed.count()
