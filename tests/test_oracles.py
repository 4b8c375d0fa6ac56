"""Each analysis against the expected-result SQL that states its result, on real feed tables."""

import pytest

import helpers as H
from aerolens import jobs
from aerolens.plans import cancellations, history, journeys, landing, matching, quality, records, tasks, traffic
from aerolens.sources import feed_text, text_profile
from aerolens.streaming import feed_streams, live_state

CASES = [
    (jobs.fleet_demo_report, tasks.FLEET_DEMO_REPORT_SQL),
    (jobs.flights_per_airline, tasks.FLIGHTS_PER_AIRLINE_SQL),
    (jobs.departure_destinations, tasks.DEPARTURE_DESTINATIONS_SQL),
    (jobs.berlin_departure_gates, tasks.BERLIN_DEPARTURE_GATES_SQL),
    (jobs.departure_aircraft_on_date, tasks.DEPARTURE_AIRCRAFT_ON_DATE_SQL),
    (jobs.ryanair_strike_dates, tasks.STRIKE_DATES_SQL),
    (jobs.airline_status_flights, tasks.AIRLINE_STATUS_FLIGHTS_SQL),
    (jobs.daily_window_average, tasks.WINDOW_AVERAGE_FROM_TEXT_SQL),
    (jobs.feed_parse_render, tasks.PARSE_RENDER_SQL),
    (jobs.feed_flatten_strict, feed_text.FLATTEN_CLEAN_LINES_SQL),
    (jobs.feed_flatten_with_quarantine, feed_text.FLATTEN_LINES_SQL),
    (jobs.feed_landing_ingest, landing.LANDED_ROWS_SQL),
    (jobs.feed_raw_parse, feed_text.RAW_RECORDS_SQL),
    (jobs.files_by_pattern, quality.FILES_BY_PATTERN_SQL),
    (jobs.peak_cancellation_day, tasks.PEAK_CANCELLATION_DAY_SQL),
    (jobs.cancellation_dates, tasks.CANCELLATION_DATES_SQL),
    (jobs.daily_flight_counts, tasks.DAILY_FLIGHT_COUNTS_SQL),
    (jobs.top_k_aircraft, tasks.TOP_K_AIRCRAFT_SQL),
    (jobs.scheduled_times, tasks.SCHEDULED_TIMES_SQL),
    (jobs.gate_labels, tasks.GATE_LABELS_SQL),
    (jobs.feed_file_validation, feed_text.VALIDATION_COUNTS_SQL),
    (jobs.destinations_by_direction, traffic.DESTINATIONS_BY_DIRECTION_SQL),
    (jobs.gate_usage_by_destination, traffic.GATE_USAGE_BY_DESTINATION_SQL),
    (jobs.berlin_gate_uses_per_gate, traffic.BERLIN_GATE_USES_PER_GATE_SQL),
    (jobs.aircraft_counts_per_date, traffic.AIRCRAFT_COUNTS_PER_DATE_SQL),
    (jobs.top_aircraft_per_date, traffic.TOP_AIRCRAFT_PER_DATE_SQL),
    (jobs.cancellation_dates_per_airline, cancellations.CANCELLATION_DATES_PER_AIRLINE_SQL),
    (jobs.peak_cancellation_day_per_airline, cancellations.PEAK_CANCELLATION_DAY_PER_AIRLINE_SQL),
    (jobs.cancellation_share_by_airline_day, cancellations.CANCELLATION_SHARE_BY_AIRLINE_DAY_SQL),
    (jobs.status_counts_by_day, cancellations.STATUS_COUNTS_BY_DAY_SQL),
    (jobs.hourly_traffic_profile, traffic.HOURLY_TRAFFIC_PROFILE_SQL),
    (jobs.window_average_by_airline, traffic.WINDOW_AVERAGE_BY_AIRLINE_SQL),
    (jobs.daily_counts_by_airline, traffic.DAILY_COUNTS_BY_AIRLINE_SQL),
    (jobs.airline_destination_rollup, traffic.AIRLINE_DESTINATION_ROLLUP_SQL),
    (jobs.traffic_cube, traffic.TRAFFIC_CUBE_SQL),
    (jobs.repeated_records_report, records.REPEATED_RECORDS_REPORT_SQL),
    (jobs.dedup_feed_records, records.DEDUP_FEED_RECORDS_SQL),
    (jobs.latest_status_per_flight, records.LATEST_STATUS_PER_FLIGHT_SQL),
    (jobs.origin_vs_scheduled_date, traffic.ORIGIN_VS_SCHEDULED_DATE_SQL),
    (jobs.late_deliveries, quality.LATE_DELIVERIES_SQL),
    (jobs.feed_quality_report, quality.FEED_QUALITY_REPORT_SQL),
    (jobs.unknown_members_report, quality.UNKNOWN_MEMBERS_REPORT_SQL),
    (jobs.code_hygiene_report, quality.CODE_HYGIENE_REPORT_SQL),
    (jobs.display_code_mismatches, quality.DISPLAY_CODE_MISMATCHES_SQL),
    (jobs.model_names_per_type, quality.MODEL_NAMES_PER_TYPE_SQL),
    (jobs.fill_missing_model_names, quality.FILL_MISSING_MODEL_NAMES_SQL),
    (jobs.first_last_departure_per_day, traffic.FIRST_LAST_DEPARTURE_PER_DAY_SQL),
    (jobs.busiest_hour_per_day, traffic.BUSIEST_HOUR_PER_DAY_SQL),
    (jobs.rolling_destination_counts, traffic.ROLLING_DESTINATION_COUNTS_SQL),
    (jobs.day_over_day_change, traffic.DAY_OVER_DAY_CHANGE_SQL),
    (jobs.cumulative_cancellations, cancellations.CUMULATIVE_CANCELLATIONS_SQL),
    (jobs.distinct_destinations_per_airline, traffic.DISTINCT_DESTINATIONS_PER_AIRLINE_SQL),
    (jobs.strike_periods, cancellations.STRIKE_PERIODS_SQL),
    (jobs.airline_share_of_traffic, traffic.AIRLINE_SHARE_OF_TRAFFIC_SQL),
    (jobs.streaming_destination_counts, tasks.DEPARTURE_DESTINATIONS_SQL),
    (jobs.streaming_cancellation_alerts, feed_streams.ALERT_STATE_SQL),
    (jobs.streaming_feed_flatten, feed_text.FLATTEN_LINES_SQL),
    (jobs.streaming_dedup_records, feed_streams.FIRST_COPIES_SQL),
    (jobs.flatten_nested_records, records.FLATTEN_RECORDS_SQL),
    (jobs.file_date_consistency, quality.FILE_DATE_CONSISTENCY_SQL),
    (jobs.status_transitions, records.STATUS_TRANSITIONS_SQL),
    (jobs.gate_hourly_load, traffic.GATE_HOURLY_LOAD_SQL),
    (jobs.gate_turnaround, traffic.GATE_TURNAROUND_SQL),
    (jobs.flight_status_history, history.FLIGHT_STATUS_HISTORY_SQL),
    (jobs.cancellations_as_known, history.CANCELLATIONS_AS_KNOWN_SQL),
    (jobs.route_timetable, history.ROUTE_TIMETABLE_SQL),
    (jobs.airline_on_time_delays, history.AIRLINE_ON_TIME_DELAYS_SQL),
    (jobs.status_when_timed, matching.STATUS_WHEN_TIMED_SQL),
    (jobs.flights_under_way_peaks, journeys.FLIGHTS_UNDER_WAY_PEAKS_SQL),
    (jobs.transfer_connections, journeys.TRANSFER_CONNECTIONS_SQL),
    (jobs.live_destination_flights, live_state.LIVE_FLIGHTS_SQL),
    (jobs.feed_gaps, live_state.FEED_GAPS_SQL),
    (jobs.feed_schema_profile, text_profile.SCHEMA_PROFILE_SQL),
    (jobs.airline_name_variants, quality.AIRLINE_NAME_VARIANTS_SQL),
    (jobs.export_cancelled_records, landing.EXPORT_CANCELLED_SQL),
]

ORDERED = {jobs.departure_destinations, jobs.berlin_departure_gates, jobs.departure_aircraft_on_date,
           jobs.top_k_aircraft, jobs.berlin_gate_uses_per_gate, jobs.hourly_traffic_profile}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_expected_sql(spark, folder, job, sql):
    got = H.rows_of_spark(job(spark, folder))
    want = H.rows_of_duck(H.duck(folder), sql)
    if job in ORDERED:
        assert got == want, H.diff(got, want)
    else:
        assert H.same_bag(got, want), H.diff(got, want)
