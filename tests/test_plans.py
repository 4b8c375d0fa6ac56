"""Physical plans: no Python in the hot path, filters and columns pushed into the scan."""

import pytest

from aerolens import jobs


def executed(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(spark, data_root):
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield f"{data_root}/sf0.001"
    spark.conf.set("spark.sql.maxMetadataStringLength", before)


@pytest.mark.parametrize(
    "job",
    [jobs.departure_destinations, jobs.berlin_departure_gates, jobs.airline_status_flights, jobs.traffic_cube,
     jobs.latest_status_per_flight, jobs.rolling_destination_counts, jobs.cancellation_risk_model],
)
def test_no_python_evaluation(spark, folder, job):
    plan = executed(job(spark, folder))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_departure_filter_and_columns_reach_the_scan(spark, folder):
    plan = executed(jobs.departure_destinations(spark, folder))
    assert "PushedFilters: [IsNotNull(file_name), StringContains(file_name,DEPARTURES)" in plan
    assert "ReadSchema: struct<file_name:string,flight:struct<arrivalAirport:string>>" in plan


def test_date_filter_reaches_the_scan(spark, folder):
    plan = executed(jobs.departure_aircraft_on_date(spark, folder))
    assert "EqualTo(flight.originDate,2025-03-08)" in plan


def test_counts_are_combined_before_the_shuffle(spark, folder):
    plan = executed(jobs.departure_destinations(spark, folder))
    assert plan.count("HashAggregate") >= 2 and "partial_count" in plan


def test_top_k_is_a_single_operator(spark, folder):
    assert "TakeOrderedAndProject" in executed(jobs.top_k_aircraft(spark, folder))


def test_reading_a_table_adds_no_exchange(spark, folder):
    assert "Exchange" not in executed(jobs.gate_labels(spark, folder))


@pytest.mark.parametrize(
    "job,schema",
    [
        (jobs.gate_hourly_load,
         "struct<file_name:string,flight:struct<departure:struct<scheduled:string,gates:array<struct<gate:string>>>>>"),
        (jobs.gate_turnaround,
         "struct<file_name:string,received_at:timestamp,flight:struct<arrivalAirport:string,flightStatus:string,"
         "operatingAirline:struct<iataCode:string>,departure:struct<scheduled:string,gates:array<struct<gate:string>>>>>"),
    ],
)
def test_gate_explodes_read_only_the_members_they_use(spark, folder, job, schema):
    assert f"ReadSchema: {schema}" in executed(job(spark, folder))
