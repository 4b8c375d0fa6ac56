"""The core analyses on a ten-record feed whose answers are worked out by hand."""

import pytest
from pyspark.sql import functions as F

from aerolens.plans import tasks
from aerolens.sources import feed_text
from fixtures import EDGE_GOLDEN, edge_lines_df, edge_records_df


@pytest.fixture(scope="module")
def records(spark):
    return edge_records_df(spark)


@pytest.fixture(scope="module")
def flat(spark):
    return feed_text.flatten_lines(edge_lines_df(spark)).orderBy("line_no")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_destinations_ranked_with_ties_by_key(records):
    assert rows(tasks.departure_destinations(records)) == [("TXL", 3), ("FRA", 2), ("BER", 1), ("SXF", 1)]


def test_berlin_gates_form_one_label_per_record(records):
    assert rows(tasks.berlin_departure_gates(records)) == [("A1", 2), ("A1B2", 1)]


def test_aircraft_on_date_skips_empty_models(records):
    assert rows(tasks.departure_aircraft_on_date(records, "2018-08-08")) == [("A32A", 2), ("B738", 1)]
    assert rows(tasks.departure_aircraft_on_date(records, "1999-01-01")) == []


def test_top_k_is_a_prefix_of_the_ranking(records):
    assert rows(tasks.top_k_aircraft(records, "2018-08-08", 1)) == [("A32A", 2)]
    assert rows(tasks.top_k_aircraft(records, "2018-08-08", 10)) == [("A32A", 2), ("B738", 1)]


def test_strike_dates_sorted_with_null_written_out(records):
    assert rows(tasks.strike_dates(records)) == [("2018-08-08,2018-08-10,null",)]
    assert rows(tasks.strike_dates(records, "No Such Air")) == [("",)]


def test_cancellation_dates_keep_a_real_null(records):
    assert sorted(rows(tasks.cancellation_dates(records)), key=str) == sorted(
        [("2018-08-08",), ("2018-08-10",), (None,)], key=str
    )


def test_peak_day_takes_the_earliest_on_a_tie(records):
    assert rows(tasks.peak_cancellation_day(records)) == [("2018-08-08", 1)]
    assert rows(tasks.peak_cancellation_day(records, "No Such Air")) == []


def test_parse_render_matches_golden_lines(spark):
    rendered = tasks.parse_render(edge_lines_df(spark)).orderBy("line_no")
    assert [r.line for r in rendered.collect()] == EDGE_GOLDEN


def test_airline_status_filter(flat):
    def picked(code, statuses):
        kept = flat.where(
            (F.col("airlineDisplayCode") == code) & F.coalesce("flightStatus", F.lit("")).isin(list(statuses))
        )
        via_library = tasks.airline_status_flights(flat, code, statuses)
        assert via_library.count() == kept.count()
        return sorted(r.line_no for r in kept.collect())

    assert picked("LH", ["B", "B"]) == [1, 2]
    assert picked("LH", ["B", "C"]) == [1, 2, 6]
    assert picked("", [""]) == [7, 10]
    assert picked("XX", ["B"]) == []
    with pytest.raises(ValueError):
        tasks.airline_status_flights(flat, "LH", [])


def test_window_average_counts_only_days_with_matches(flat):
    assert rows(tasks.window_average(flat, "13:00:00", "14:00:00")) == [(2.0,)]
    assert rows(tasks.window_average(flat, "01:00:00", "02:00:00")) == [(None,)]


@pytest.mark.parametrize("lower,upper", [("1:00:00", "02:00:00"), ("14:00:00", "13:00:00"), ("13:00", "14:00:00"), ("24:00:00", "24:00:00")])
def test_window_limits_are_validated(flat, lower, upper):
    with pytest.raises(ValueError):
        tasks.window_average(flat, lower, upper)


def test_fleet_report_steps(records):
    report = tasks.fleet_report(records)
    assert "operatingAirline" in report.schema
    assert sorted(rows(report.per_airline)) == [("FR", 1), ("LH", 4)]
    assert sorted(rows(report.per_type)) == [("", 1), ("A320", 2), ("B748", 1)]
    assert report.carrier_codes.columns == ["value"] and report.carrier_codes.count() == 4


def test_time_of_day_comparison_on_unusual_stamps(spark):
    from aerolens.operators.filters import within_time_of_day

    stamps = [
        ("2018-08-08T14:00:00Z", True),
        ("2018-08-08T14:00:01Z", False),
        ("2018-08-08T13:30:00+02:00", True),
        ("2018-08-08T14:00:00.500Z", True),
        ("2018-08-08T14:00:05", False),
    ]
    df = spark.createDataFrame(stamps, "s string, expected boolean")
    got = df.select(within_time_of_day("s", "13:00:00", "14:00:00").alias("got"), "expected").collect()
    assert all(r.got == r.expected for r in got)
