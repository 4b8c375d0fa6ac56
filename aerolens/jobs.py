"""One entry point per analysis: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the feed tables as ``flight_records.parquet``,
``feed_lines.parquet`` and ``flat_flights.parquet``.  Jobs that write keep their
output under the session's checkpoint folder (see ``aerolens.workspace``), in
a subfolder tied to the job and the data folder, so re-running a job resumes
or replaces its own output and never another job's.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from aerolens.plans import (
    cancellations,
    delays,
    estimates,
    flight_table,
    history,
    journeys,
    landing,
    matching,
    models,
    quality,
    records,
    summaries,
    tasks,
    traffic,
)
from aerolens.schema import LINES, RECORDS
from aerolens.sources import feed_text, text_profile
from aerolens.sources.tables import (
    FEED_LINES,
    FLIGHT_RECORDS,
    clean_lines,
    feed_lines,
    flat_flights,
    flight_records,
    table_path,
    timed_records,
)
from aerolens.streaming import feed_streams, live_state
from aerolens.workspace import job_dir


# -- the core tasks and the demo run ---------------------------------------------------------


def fleet_demo_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demo run: write the whole listings, print their first rows, return the home carrier's records per aircraft code."""
    report = tasks.fleet_report(flight_records(spark, data_dir))
    tasks.write_fleet_report(report, job_dir(spark, "fleet_demo_report", data_dir))
    tasks.print_fleet_report(report)
    return report.per_type


def carrier_aircraft_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The home carrier's aircraft codes in full, one per record that has one."""
    return tasks.carrier_aircraft_codes(flight_records(spark, data_dir))


def flights_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per airline code among those with both an airline and an aircraft code (empty codes kept)."""
    return tasks.flights_per_airline(flight_records(spark, data_dir))


def departure_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure records per non-empty destination, largest first: ``(arrivalAirport, count)``."""
    return tasks.departure_destinations(flight_records(spark, data_dir))


def berlin_departure_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure records bound for the given airports per gate label, largest first."""
    return tasks.berlin_departure_gates(flight_records(spark, data_dir))


def departure_aircraft_on_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure records of one origin date per aircraft model name, largest first."""
    return tasks.departure_aircraft_on_date(flight_records(spark, data_dir))


def ryanair_strike_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All origin dates with a cancellation of the airline, sorted and joined with commas."""
    return tasks.strike_dates(flight_records(spark, data_dir))


def airline_status_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task 5 over feed text: parse lines into flat records, then filter by airline and status."""
    return tasks.airline_status_flights_from_text(feed_lines(spark, data_dir))


def daily_window_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task 6 over feed text."""
    return tasks.window_average_from_text(feed_lines(spark, data_dir))


def feed_parse_render(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsable feed line rendered as ``code|from|to|date|status|scheduled``."""
    return tasks.parse_render(feed_lines(spark, data_dir))


def peak_cancellation_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single origin date with the most cancelled records of the airline."""
    return tasks.peak_cancellation_day(flight_records(spark, data_dir))


def cancellation_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct origin dates with at least one cancelled record of the airline; null is a value."""
    return tasks.cancellation_dates(flight_records(spark, data_dir))


def daily_flight_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat records per non-empty origin date."""
    return tasks.daily_flight_counts(flat_flights(spark, data_dir))


def top_k_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``n`` most-used model names on one origin date, in rank order."""
    return tasks.top_k_aircraft(flight_records(spark, data_dir))


def scheduled_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flat record with its scheduled time of day (characters 12-19 of ``scheduled``)."""
    return tasks.scheduled_times(flat_flights(spark, data_dir))


def gate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every departure-file record with its destination and gate label."""
    return tasks.gate_labels(flight_records(spark, data_dir))


# -- readers ------------------------------------------------------------------------------------


def feed_flatten_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat records of every non-blank line of the cleaned feed text; any bad line fails the job."""
    return feed_text.flatten_lines_strict(clean_lines(spark, data_dir))


def feed_flatten_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flat table and the quarantine, then return the flat table as written."""
    out = job_dir(spark, "feed_flatten_with_quarantine", data_dir)
    landing.write_flatten_with_quarantine(feed_lines(spark, data_dir), out)
    return landing.read_flat_table(spark, out)


def feed_raw_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested records as leaf columns, keeping unreadable lines as rows that hold their text."""
    return feed_text.raw_records(feed_lines(spark, data_dir))


def feed_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed text file, how many lines are blank, unparsable, flight-less, wrongly shaped or good."""
    return quality.feed_file_validation(feed_lines(spark, data_dir))


def files_by_pattern(spark: SparkSession, data_dir: str, pattern: str = "*DEPARTURES*") -> DataFrame:
    """Rows per delivery file whose whole name matches ``pattern`` (``*`` = any run)."""
    return quality.files_by_pattern(flight_records(spark, data_dir), pattern)


def flatten_nested_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat six-column records of every row with a flight, with the delivery file."""
    return records.flatten_records(flight_records(spark, data_dir))


def feed_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land files not landed yet, then return the landing table's contents."""
    table = job_dir(spark, "feed_landing_ingest", data_dir, "runs")
    landing.land_records(spark, flight_records(spark, data_dir), table)
    return landing.read_landed(spark, table)


def clean_flight_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take new delivery files into the clean flight table, then return it: one row per flight."""
    table = job_dir(spark, "clean_flight_table", data_dir)
    flight_table.update_flight_table(spark, flight_records(spark, data_dir), table)
    return flight_table.read_flight_table(spark, table)


def export_cancelled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cancelled records by origin date (replacing those dates), then return the folder's rows."""
    out = job_dir(spark, "export_cancelled_records", data_dir)
    landing.export_cancelled(flight_records(spark, data_dir), out)
    return landing.read_export(spark, out)


# -- breakdowns ---------------------------------------------------------------------------------


def destinations_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per direction and remote airport (the far end of each flight)."""
    return traffic.destinations_by_direction(flight_records(spark, data_dir))


def gate_usage_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure records per destination and gate label (non-empty both)."""
    return traffic.gate_usage_by_destination(flight_records(spark, data_dir))


def berlin_gate_uses_per_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uses of each single gate by departures to the given airports; several gates count once each."""
    return traffic.berlin_gate_uses_per_gate(flight_records(spark, data_dir))


def aircraft_counts_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure records per origin date and aircraft model name."""
    return traffic.aircraft_counts_per_date(flight_records(spark, data_dir))


def top_aircraft_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k most-used model names per origin date, ranked 1..k."""
    return traffic.top_aircraft_per_date(flight_records(spark, data_dir))


def hourly_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat records per scheduled hour of day, by hour."""
    return traffic.hourly_traffic_profile(flat_flights(spark, data_dir))


def window_average_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per display code: dates with a record in [lower, upper] and the mean records per such date."""
    return traffic.window_average_by_airline(flat_flights(spark, data_dir))


def daily_counts_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat records per origin date and airline display code."""
    return traffic.daily_counts_by_airline(flat_flights(spark, data_dir))


def airline_destination_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure records per airline and destination, with per-airline subtotals and a total."""
    return traffic.airline_destination_rollup(flight_records(spark, data_dir))


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record counts over all combinations of direction, airline code and status."""
    return traffic.traffic_cube(flight_records(spark, data_dir))


def first_last_departure_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin date, the earliest and latest scheduled departure time of day."""
    return traffic.first_last_departure_per_day(flight_records(spark, data_dir))


def busiest_hour_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin date, the scheduled hour with most flat records (earliest hour on a tie)."""
    return traffic.busiest_hour_per_day(flat_flights(spark, data_dir))


def rolling_destination_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily departure records per destination with a trailing ``days``-day total."""
    return traffic.rolling_destination_counts(flight_records(spark, data_dir))


def day_over_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airline code and origin date: records, the previous date's records and the change."""
    return traffic.day_over_day_change(flight_records(spark, data_dir))


def distinct_destinations_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airline code, the exact number of distinct destinations and its departure records."""
    return traffic.distinct_destinations_per_airline(flight_records(spark, data_dir))


def airline_share_of_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin date, each airline code's share of all that date's records."""
    return traffic.airline_share_of_traffic(flight_records(spark, data_dir))


def origin_vs_scheduled_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat records whose origin date differs from their scheduled date, per pair of dates."""
    return traffic.origin_vs_scheduled_date(flat_flights(spark, data_dir))


def gate_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure gate uses per single gate and scheduled hour of day."""
    return traffic.gate_hourly_load(flight_records(spark, data_dir))


def gate_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per single gate and day: departures, shared slots and the gaps between successive slots."""
    return traffic.gate_turnaround(flight_records(spark, data_dir))


# -- cancellations ------------------------------------------------------------------------------


def cancellation_dates_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airline name, its sorted distinct cancellation dates joined with commas (null as ``null``)."""
    return cancellations.cancellation_dates_per_airline(flight_records(spark, data_dir))


def peak_cancellation_day_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airline name, the origin date with most cancelled records (earliest on a tie)."""
    return cancellations.peak_cancellation_day_per_airline(flight_records(spark, data_dir))


def cancellation_share_by_airline_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airline code and origin date: records, cancelled records and the cancelled share."""
    return cancellations.cancellation_share_by_airline_day(flight_records(spark, data_dir))


def status_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per origin date with a column of record counts per status letter."""
    return cancellations.status_counts_by_day(flight_records(spark, data_dir))


def cumulative_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airline name and origin date, cancelled records and their running total over dates."""
    return cancellations.cumulative_cancellations(flight_records(spark, data_dir))


def strike_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airline name, runs of consecutive calendar days with a large cancelled share."""
    return cancellations.strike_periods(flight_records(spark, data_dir))


# -- quality ------------------------------------------------------------------------------------


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery file with a late record: all records, late records and the worst lateness in days."""
    return quality.late_deliveries(flight_records(spark, data_dir))


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery file, records missing each field the analyses use (null or ``""``)."""
    return quality.feed_quality_report(flight_records(spark, data_dir))


def unknown_members_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members directly under ``flight`` that the declared schema does not know, with line and file counts."""
    return quality.unknown_members_report(feed_lines(spark, data_dir))


def code_hygiene_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport and airline codes not in canonical form, with counts and a canonical suggestion."""
    return quality.code_hygiene_report(flight_records(spark, data_dir))


def display_code_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose display code differs from the operating airline's code, per pair of codes."""
    return quality.display_code_mismatches(flight_records(spark, data_dir))


def model_names_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per aircraft type code, its sorted distinct model names, their number and its records."""
    return quality.model_names_per_type(flight_records(spark, data_dir))


def fill_missing_model_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per aircraft type, its most common model name and how many records lack a model name."""
    return quality.fill_missing_model_names(flight_records(spark, data_dir))


def file_date_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery file: name well formed, records, records received off the named date, first and last receipt."""
    return quality.file_date_consistency(flight_records(spark, data_dir))


def airline_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airline code, every distinct spelling of its name with counts and length in characters."""
    return quality.airline_name_variants(flight_records(spark, data_dir))


# -- records ------------------------------------------------------------------------------------


def repeated_records_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records present on two or more rows, with their number of copies and of files."""
    return records.repeated_records_report(flight_records(spark, data_dir))


def dedup_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct (file, receipt time, record)."""
    return records.dedup_feed_records(flight_records(spark, data_dir))


def latest_status_per_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flight, the status of its most recent receipt and how many statuses it had."""
    return records.latest_status_per_flight(flight_records(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of status changes between successive receipts of the same flight."""
    return records.status_transitions(flight_records(spark, data_dir))


def sample_records_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """About ``fraction`` of each airline's records, drawn independently row by row."""
    return records.sample_records_by_airline(flight_records(spark, data_dir))


# -- estimates and models -----------------------------------------------------------------------


def approx_distinct_destinations_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct destinations per origin date of departure records."""
    return estimates.approx_distinct_destinations_per_day(flight_records(spark, data_dir))


def approx_heavy_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remote airports carrying at least ``share`` of all records that have one."""
    return estimates.heavy_destinations(flight_records(spark, data_dir))


def approx_delivery_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per direction, quantiles 50/90/99 of hours between the scheduled time and receipt."""
    return estimates.delivery_lag_quantiles(flight_records(spark, data_dir))


def cancellation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (airline, hour) of the test days: records, cancelled and the mean predicted probability."""
    return models.cancellation_risk(flight_records(spark, data_dir))


def daily_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast records per origin date and direction for the ``horizon`` days after the feed's span."""
    return models.daily_traffic_forecast(flight_records(spark, data_dir))


# -- streams ------------------------------------------------------------------------------------


def _records_stream(spark: SparkSession, data_dir: str):
    return feed_streams.read_table_stream(spark, table_path(data_dir, FLIGHT_RECORDS), RECORDS)


def streaming_destination_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the records and keep departure destination counts; returns the counts so far."""
    work = job_dir(spark, "streaming_destination_counts", data_dir)
    feed_streams.run_destination_counts(_records_stream(spark, data_dir), work)
    return feed_streams.read_destination_counts(spark, work)


def streaming_cancellation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs that meet the rule on the counts seen so far, with those counts."""
    work = job_dir(spark, "streaming_cancellation_alerts", data_dir, 5, 0.3)
    feed_streams.run_cancellation_alerts(_records_stream(spark, data_dir), work)
    return feed_streams.read_alert_state(spark, work)


def streaming_feed_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream feed text into the flat table and the quarantine; returns the flat rows so far."""
    work = job_dir(spark, "streaming_feed_flatten", data_dir)
    lines = feed_streams.read_table_stream(spark, table_path(data_dir, FEED_LINES), LINES)
    feed_streams.run_feed_flatten(lines, work)
    return feed_streams.read_flattened(spark, work)


def streaming_dedup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the records and keep each distinct record once, with its earliest receipt."""
    work = job_dir(spark, "streaming_dedup_records", data_dir, "stateless")
    feed_streams.run_dedup(_records_stream(spark, data_dir), work)
    return feed_streams.read_dedup(spark, work)


def streaming_hourly_windows_with_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream departures into hourly counts closed after a lateness allowance; returns closed hours."""
    work = job_dir(spark, "streaming_hourly_windows_with_watermark", data_dir, feed_streams.DEFAULT_LATENESS)
    feed_streams.run_hourly_departures(_records_stream(spark, data_dir), work)
    return feed_streams.read_hourly_departures(spark, work)


# -- history and punctuality ----------------------------------------------------------------------


def flight_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flight, which status was known from when until when."""
    return history.flight_status_history(flight_records(spark, data_dir))


def cancellations_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights known and cancelled per origin date as of the end of each delivery day."""
    return history.cancellations_as_known(flight_records(spark, data_dir))


def route_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """The timetable behind the feed, with the dates missed."""
    return history.route_timetable(flight_records(spark, data_dir))


def airline_on_time_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delay of departures and arrivals per airline and origin date."""
    return history.airline_on_time_delays(timed_records(spark, data_dir))


# -- matched records and journeys -----------------------------------------------------------------


def retimed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights whose scheduled time was changed, linked to the ones that replaced them."""
    return matching.retimed_flights(flight_records(spark, data_dir))


def status_when_timed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every timed record with the status known for its flight when it was received."""
    return matching.status_when_timed(timed_records(spark, data_dir), flight_records(spark, data_dir))


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals paired with the departures that take their aircraft on."""
    return matching.aircraft_turnarounds(flight_records(spark, data_dir))


def flights_under_way_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, the most flights under way at once and when that was."""
    return journeys.flights_under_way_peaks(flight_records(spark, data_dir))


def transfer_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin, transfer airport and destination, the arrivals that meet an onward flight."""
    return journeys.transfer_connections(flight_records(spark, data_dir))


def delay_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, the date from which its flights left clearly later or earlier."""
    return delays.delay_shifts(timed_records(spark, data_dir))


def date_range_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily summaries of the feed and answer one week from them, per airline."""
    work = job_dir(spark, "date_range_summary", data_dir)
    summaries.write_daily_summaries(flight_records(spark, data_dir), work)
    return summaries.date_range_summary(spark, work, dt.date(2025, 3, 8), dt.date(2025, 3, 14))


def live_destination_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the records and keep the flights going ahead per destination current."""
    work = job_dir(spark, "live_destination_flights", data_dir)
    live_state.run_live_flights(_records_stream(spark, data_dir), work)
    return live_state.read_live_flights(spark, work)


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the records and report the periods in which an airline sent nothing."""
    work = job_dir(spark, "feed_gaps", data_dir, live_state.SILENCE_HOURS)
    live_state.run_feed_gaps(_records_stream(spark, data_dir), work)
    return live_state.read_feed_gaps(spark, work)


def feed_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member of the feed text at any depth, with its types and how often each occurs."""
    return text_profile.schema_profile(feed_lines(spark, data_dir))
