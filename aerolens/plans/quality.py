"""Feed quality: what is missing, malformed, inconsistent or unknown in the feed.

These reports are grouped per delivery file or per offending value so a feed
team can trace problems to their source.  All are single-pass aggregates with
map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolens.functions.columns import fl, file_date, flat_scheduled, iso_date, present, utc_date
from aerolens.operators.ranking import argmax_per_group
from aerolens.schema import ARRIVALS, DECLARED_MEMBERS, DEPARTURES
from aerolens.sources import feed_text
from aerolens.sources.files import NoMatchingFiles, name_matches

_AIRPORT = r"^[A-Z]{3}\z"
_AIRLINE = r"^[A-Z0-9]{2}\z"
_WELL_FORMED_FILE = rf"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}-({DEPARTURES}|{ARRIVALS})-.*\.json$"


def files_by_pattern(records: DataFrame, pattern: str) -> DataFrame:
    """Rows per delivery file whose whole name matches ``pattern`` (``*`` = any run).

    A pattern that matches no file raises ``NoMatchingFiles``; checking this runs
    one small job over the file-name column only.
    """
    matching = records.where(name_matches(pattern))
    if matching.select("file_name").isEmpty():  # stops at the first match
        raise NoMatchingFiles(f"no feed file matches {pattern!r}")
    return matching.groupBy("file_name").agg(F.count(F.lit(1)).alias("records"))


def feed_quality_report(records: DataFrame) -> DataFrame:
    """Per delivery file, records missing each field the analyses use (null or ``""``)."""
    fields = {
        "destination": fl("arrivalAirport"),
        "origin": fl("departureAirport"),
        "originDate": fl("originDate"),
        "status": fl("flightStatus"),
        "airline": fl("operatingAirline.iataCode"),
        "model": fl("aircraftType.modelName"),
    }
    missing = [F.count_if(~present(c)).alias(f"missing_{name}") for name, c in fields.items()]
    scheduled = F.when(F.col("flight").isNotNull(), flat_scheduled())
    missing.append(F.count_if(~present(scheduled)).alias("missing_scheduled"))
    return records.groupBy("file_name").agg(F.count(F.lit(1)).alias("records"), *missing)


def late_deliveries(records: DataFrame, max_days: int = 1) -> DataFrame:
    """Per delivery file with a late record: all records, late records and the worst lateness in days."""
    lateness = F.datediff(file_date("file_name"), iso_date(fl("originDate")))
    per_file = records.select("file_name", lateness.alias("lag")).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("lag") > max_days).alias("late"),
        F.max(F.when(F.col("lag") > max_days, F.col("lag"))).cast("int").alias("maxDaysLate"),
    )
    return per_file.where(F.col("late") > 0)


def file_date_consistency(records: DataFrame) -> DataFrame:
    """Per delivery file: name well formed, records, records received off the named date, first and last receipt."""
    named = file_date("file_name")
    well_formed = F.col("file_name").rlike(_WELL_FORMED_FILE) & named.isNotNull()
    rows = records.select(
        "file_name",
        "received_at",
        well_formed.alias("wf"),
        (~well_formed | (utc_date("received_at") != named) | F.col("received_at").isNull()).alias("off"),
    )
    return rows.groupBy("file_name").agg(
        F.first("wf").alias("wellFormed"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("off")).alias("offDate"),
        F.min("received_at").alias("first"),
        F.max("received_at").alias("last"),
    )


def code_hygiene_report(records: DataFrame) -> DataFrame:
    """Airport and airline codes not in canonical form, with counts and a canonical suggestion."""
    checks = [
        ("departureAirport", fl("departureAirport"), _AIRPORT),
        ("arrivalAirport", fl("arrivalAirport"), _AIRPORT),
        ("iataCode", fl("operatingAirline.iataCode"), _AIRLINE),
        ("airlineDisplayCode", fl("operatingAirline.airlineDisplayCode"), _AIRLINE),
    ]
    # One row per record and checked field, built in a single pass with an inline array.
    entries = F.array(
        *[F.struct(F.lit(name).alias("field"), value.alias("value"), F.lit(rx).alias("rx")) for name, value, rx in checks]
    )
    rows = records.select(F.inline(entries))
    bad = rows.where(present("value") & ~F.regexp_like(F.col("value"), F.col("rx")))
    counts = bad.groupBy("field", "value", "rx").count()
    fixed = F.upper(F.regexp_replace("value", r"^\s+|\s+\z", ""))
    return counts.select(
        "field", "value", "count", F.when(F.regexp_like(fixed, F.col("rx")), fixed).alias("canonical")
    )


def display_code_mismatches(records: DataFrame) -> DataFrame:
    """Records whose display code differs from the operating airline's code, per pair of codes."""
    rows = records.select(
        fl("operatingAirline.iataCode").alias("iataCode"),
        fl("operatingAirline.airlineDisplayCode").alias("airlineDisplayCode"),
    )
    kept = rows.where(
        F.col("iataCode").isNotNull()
        & F.col("airlineDisplayCode").isNotNull()
        & (F.col("iataCode") != F.col("airlineDisplayCode"))
    )
    return kept.groupBy("iataCode", "airlineDisplayCode").count()


def _type_model_counts(records: DataFrame) -> DataFrame:
    rows = records.select(
        fl("aircraftType.icaoCode").alias("icaoCode"), fl("aircraftType.modelName").alias("modelName")
    )
    return rows.where(present("icaoCode") & present("modelName")).groupBy("icaoCode", "modelName").count()


def model_names_per_type(records: DataFrame) -> DataFrame:
    """Per aircraft type code, its sorted distinct model names, their number and its records.

    The model list is gathered after the (type, model) aggregate, so it holds one
    entry per distinct model, not one per record.
    """
    pairs = _type_model_counts(records)
    return pairs.groupBy("icaoCode").agg(
        F.sort_array(F.collect_list("modelName")).alias("models"),
        F.count(F.lit(1)).alias("modelCount"),
        F.sum("count").alias("records"),
    )


def fill_missing_model_names(records: DataFrame) -> DataFrame:
    """Per aircraft type, its most common model name and how many records lack a model name.

    One (type, model) aggregate, then one per-type aggregate holding both halves:
    the usual model is ``min(struct(-count, model))`` over present models and the
    filled count sums the missing ones, so the feed is scanned once, with no join.
    """
    rows = records.select(
        fl("aircraftType.icaoCode").alias("icaoCode"), fl("aircraftType.modelName").alias("modelName")
    )
    per_pair = rows.where(present("icaoCode")).groupBy("icaoCode", "modelName").count()
    known = present("modelName")
    per_type = per_pair.groupBy("icaoCode").agg(
        F.min(F.when(known, F.struct((-F.col("count")).alias("neg"), F.col("modelName").alias("m")))).alias("best"),
        F.sum(F.when(~known, F.col("count"))).alias("filled"),
    )
    return per_type.where(F.col("best").isNotNull() & F.col("filled").isNotNull()).select(
        "icaoCode", F.col("best.m").alias("usualModel"), "filled"
    )


def with_model_names_filled(records: DataFrame) -> DataFrame:
    """Leaf rows with a missing model name replaced by the type's most common one."""
    usual = argmax_per_group(_type_model_counts(records), "icaoCode", "modelName").select(
        "icaoCode", F.col("modelName").alias("usualModel")
    )
    rows = records.select(
        "file_name",
        fl("aircraftType.icaoCode").alias("icaoCode"),
        fl("aircraftType.modelName").alias("modelName"),
    )
    joined = rows.join(usual, "icaoCode", "left")
    return joined.select(
        "file_name",
        "icaoCode",
        F.when(present("modelName"), F.col("modelName")).otherwise(F.col("usualModel")).alias("modelName"),
    )


def airline_name_variants(records: DataFrame) -> DataFrame:
    """Per airline code, every distinct spelling of its name with counts and length in characters."""
    rows = records.select(fl("operatingAirline.iataCode").alias("iataCode"), fl("operatingAirline.name").alias("name"))
    counts = rows.where(F.col("iataCode").isNotNull() & F.col("name").isNotNull()).groupBy("iataCode", "name").count()
    variants = F.count(F.lit(1)).over(Window.partitionBy("iataCode"))
    return counts.select(
        "iataCode", "name", "count", variants.alias("variants"), F.length("name").cast("int").alias("nameLength")
    )


def feed_file_validation(lines: DataFrame) -> DataFrame:
    """Per feed text file, how many lines are blank, unparsable, flight-less, wrongly shaped or good."""
    return feed_text.validation_counts(lines)


def unknown_members_report(lines: DataFrame) -> DataFrame:
    """Members directly under ``flight`` that the declared schema does not know, with line and file counts."""
    members = feed_text.flight_member_names(lines).where(~F.col("member").isin(*DECLARED_MEMBERS))
    return members.groupBy("member").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("file_name").alias("files")
    )


# -- expected-result SQL (DuckDB), over views named after the tables -----------------------------------

FILES_BY_PATTERN_SQL = """
SELECT file_name, count(*) AS records FROM flight_records WHERE file_name LIKE '%DEPARTURES%' GROUP BY 1
"""

FEED_QUALITY_REPORT_SQL = """
SELECT file_name, count(*) AS records,
  count(*) FILTER (WHERE coalesce(flight.arrivalAirport, '') = '') AS missing_destination,
  count(*) FILTER (WHERE coalesce(flight.departureAirport, '') = '') AS missing_origin,
  count(*) FILTER (WHERE coalesce(flight.originDate, '') = '') AS missing_originDate,
  count(*) FILTER (WHERE coalesce(flight.flightStatus, '') = '') AS missing_status,
  count(*) FILTER (WHERE coalesce(flight.operatingAirline.iataCode, '') = '') AS missing_airline,
  count(*) FILTER (WHERE coalesce(flight.aircraftType.modelName, '') = '') AS missing_model,
  count(*) FILTER (WHERE coalesce(CASE WHEN flight.arrival IS NOT NULL THEN flight.arrival.scheduled
                                       ELSE flight.departure.scheduled END, '') = '') AS missing_scheduled
FROM flight_records GROUP BY 1
"""

LATE_DELIVERIES_SQL = """
SELECT file_name, count(*) AS records, count(*) FILTER (WHERE lag > 1) AS late,
       (max(lag) FILTER (WHERE lag > 1))::INTEGER AS maxDaysLate
FROM (
  SELECT file_name,
         date_diff('day', try_strptime(flight.originDate, '%Y-%m-%d')::DATE, try_strptime(substr(file_name, 1, 10), '%Y-%m-%d')::DATE) AS lag
  FROM flight_records
) GROUP BY 1 HAVING count(*) FILTER (WHERE lag > 1) > 0
"""

FILE_DATE_CONSISTENCY_SQL = """
SELECT file_name, bool_and(wf) AS wellFormed, count(*) AS records,
       count(*) FILTER (WHERE NOT wf OR (received_at AT TIME ZONE 'UTC')::DATE <> named) AS offDate,
       min(received_at) AS first, max(received_at) AS last
FROM (
  SELECT *, try_strptime(substr(file_name, 1, 10), '%Y-%m-%d')::DATE AS named,
         regexp_full_match(file_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}-(DEPARTURES|ARRIVALS)-.*\\.json')
           AND try_strptime(substr(file_name, 1, 10), '%Y-%m-%d') IS NOT NULL AS wf
  FROM flight_records
) GROUP BY 1
"""

CODE_HYGIENE_REPORT_SQL = """
WITH v AS (
  SELECT 'departureAirport' AS field, flight.departureAirport AS value, '[A-Z]{3}' AS rx FROM flight_records
  UNION ALL SELECT 'arrivalAirport', flight.arrivalAirport, '[A-Z]{3}' FROM flight_records
  UNION ALL SELECT 'iataCode', flight.operatingAirline.iataCode, '[A-Z0-9]{2}' FROM flight_records
  UNION ALL SELECT 'airlineDisplayCode', flight.operatingAirline.airlineDisplayCode, '[A-Z0-9]{2}' FROM flight_records
)
SELECT field, value, count(*) AS count,
       CASE WHEN regexp_full_match(upper(regexp_replace(value, '^\\s+|\\s+$', '', 'g')), any_value(rx)) THEN upper(regexp_replace(value, '^\\s+|\\s+$', '', 'g')) END AS canonical
FROM v WHERE value IS NOT NULL AND value <> '' AND NOT regexp_full_match(value, rx)
GROUP BY field, value
"""

DISPLAY_CODE_MISMATCHES_SQL = """
SELECT flight.operatingAirline.iataCode AS iataCode, flight.operatingAirline.airlineDisplayCode AS airlineDisplayCode, count(*) AS count
FROM flight_records
WHERE flight.operatingAirline.iataCode IS NOT NULL AND flight.operatingAirline.airlineDisplayCode IS NOT NULL
  AND flight.operatingAirline.iataCode <> flight.operatingAirline.airlineDisplayCode
GROUP BY 1, 2
"""

MODEL_NAMES_PER_TYPE_SQL = """
SELECT flight.aircraftType.icaoCode AS icaoCode, list_sort(list_distinct(list(flight.aircraftType.modelName))) AS models,
       count(DISTINCT flight.aircraftType.modelName) AS modelCount, count(*) AS records
FROM flight_records
WHERE coalesce(flight.aircraftType.icaoCode, '') <> '' AND coalesce(flight.aircraftType.modelName, '') <> ''
GROUP BY 1
"""

FILL_MISSING_MODEL_NAMES_SQL = """
WITH m AS (
  SELECT flight.aircraftType.icaoCode AS icaoCode, flight.aircraftType.modelName AS modelName, count(*) AS n
  FROM flight_records
  WHERE coalesce(flight.aircraftType.icaoCode, '') <> '' AND coalesce(flight.aircraftType.modelName, '') <> ''
  GROUP BY 1, 2
), u AS (
  SELECT icaoCode, modelName AS usualModel FROM (
    SELECT *, row_number() OVER (PARTITION BY icaoCode ORDER BY n DESC, modelName) AS r FROM m
  ) WHERE r = 1
), f AS (
  SELECT flight.aircraftType.icaoCode AS icaoCode, count(*) AS filled FROM flight_records
  WHERE coalesce(flight.aircraftType.icaoCode, '') <> '' AND coalesce(flight.aircraftType.modelName, '') = ''
  GROUP BY 1
)
SELECT u.icaoCode, u.usualModel, f.filled FROM u JOIN f USING (icaoCode)
"""

AIRLINE_NAME_VARIANTS_SQL = """
SELECT iataCode, name, count, count(*) OVER (PARTITION BY iataCode) AS variants, length(name)::INTEGER AS nameLength FROM (
  SELECT flight.operatingAirline.iataCode AS iataCode, flight.operatingAirline.name AS name, count(*) AS count
  FROM flight_records
  WHERE flight.operatingAirline.iataCode IS NOT NULL AND flight.operatingAirline.name IS NOT NULL
  GROUP BY 1, 2
)
"""

UNKNOWN_MEMBERS_REPORT_SQL = """
SELECT member, count(*) AS lines, count(DISTINCT file_name) AS files FROM (
  SELECT file_name, line_no, unnest(list_distinct(json_keys(value, '$.flight'))) AS member FROM feed_lines
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.flight') = 'OBJECT'
) WHERE member NOT IN ('departureAirport', 'arrivalAirport', 'originDate', 'flightStatus',
                       'operatingAirline', 'aircraftType', 'arrival', 'departure')
GROUP BY member
"""
