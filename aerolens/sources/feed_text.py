"""Feed text: parse JSON lines held as a string column into feed records.

Delivery files often arrive as text (``file_name``, ``line_no``, ``value``).  Each
line is parsed once with Spark's permissive JSON parser under the declared
schema and then classified:

``blank``        empty or only white space; never an error
``good``         a JSON object whose ``flight`` member is an object, with
                 ``arrival`` and ``departure`` absent, null or objects
``unparsable``   not valid JSON, or valid JSON that is not an object
``no_flight``    an object without ``flight``, or with ``flight`` null
``wrong_shape``  ``flight`` is not an object, or ``arrival`` / ``departure`` is
                 present, non-null and not an object

Spark's parser stops at the end of the first value and would take text after it for
good.  So a line is parsed inside ``{"line":[...],"again":...,"end":N}``, where N is the
line's hash: it is only reached, and the list only holds one element, if the line is one
whole JSON value.  Text that closes the list and goes on breaks the second copy, which is
read over; text that closes the wrapper as well does not know its own hash.

Only lines without a readable ``flight`` (rare) get a second parse, which tells the
bad kinds apart by the types of their members; every other line is parsed once.

The parse is placed behind a one-row ``inline`` generator.  Without it Catalyst
pushes each later filter below the projection and copies the ``from_json`` call
into every conjunct, parsing the same line several times outside code
generation.  Filters on parsed fields now run in a code-generated stage above a
single parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolens.functions.columns import flat_record, leaf_columns
from aerolens.schema import CORRUPT, FLAT_COLUMNS, RAW_WITH_CORRUPT

BLANK = "blank"
GOOD = "good"
UNPARSABLE = "unparsable"
NO_FLIGHT = "no_flight"
WRONG_SHAPE = "wrong_shape"
BAD_KINDS = (UNPARSABLE, NO_FLIGHT, WRONG_SHAPE)

_PARSED = "_parsed"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WRAPPED = T.StructType(
    [
        T.StructField("line", T.ArrayType(T.StructType([f for f in RAW_WITH_CORRUPT if f.name != CORRUPT]))),
        T.StructField("end", T.LongType()),
        T.StructField(CORRUPT, T.StringType()),
    ]
)


def is_blank(value: str | Column = "value") -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return v.isNull() | v.rlike(r"^\s*$")


def _wrapped(value: Column) -> Column:
    hashed = F.xxhash64(value).cast("string")
    return F.concat(F.lit('{"line":['), value, F.lit('],"again":'), value, F.lit(',"end":'), hashed, F.lit("}"))


def _parse_once(value: Column) -> Column:
    """One row: the line read inside its wrapper, and the wrapper's text if the declared schema does not fit."""
    parsed = F.from_json(_wrapped(value), _WRAPPED, {**_STRICT, "columnNameOfCorruptRecord": CORRUPT})
    return F.inline(F.array(F.struct(parsed.alias(_PARSED))))


def _whole(value: str | Column = "value") -> Column:
    """One JSON value and nothing else."""
    p = F.col(_PARSED)
    return p.getField("end").eqNullSafe(F.xxhash64(value)) & (F.coalesce(F.size(p.getField("line")), F.lit(1)) == 1)


def _flight() -> Column:
    return F.get(F.col(_PARSED).getField("line"), F.lit(0)).getField("flight")


def _type_at(document: Column, path: str) -> Column:
    """``OBJECT``, another type's name, or ``VOID`` for a null or missing member."""
    kind = F.schema_of_variant(F.variant_get(document, path, "variant"))
    return F.coalesce(F.regexp_extract(kind, "^[A-Z]+", 0), F.lit("VOID"))


def _bad_kind(value: Column) -> Column:
    """Which kind of line it is that gave no clean flight.

    The list around the line makes text after its first value an error or a second element.
    """
    document = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    second = F.variant_get(document, "$[1]", "variant")
    sides = [_type_at(document, f"$[0].flight.{side}").isin("VOID", "OBJECT") for side in ("arrival", "departure")]
    return (
        F.when((_type_at(document, "$[0]") != "OBJECT") | second.isNotNull(), F.lit(UNPARSABLE))
        .when(_type_at(document, "$[0].flight") == "VOID", F.lit(NO_FLIGHT))
        .when((_type_at(document, "$[0].flight") == "OBJECT") & sides[0] & sides[1], F.lit(GOOD))
        .otherwise(F.lit(WRONG_SHAPE))
    )


def parse_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Every input column plus ``kind``, ``flight`` (the parsed record, set on good lines)
    and ``corrupt`` (the line's text when the declared schema could not read it)."""
    v = F.col(value)
    clean = F.col(_PARSED).getField(CORRUPT).isNull()
    kind = (
        F.when(is_blank(v), F.lit(BLANK))
        .when(~_whole(v), F.lit(UNPARSABLE))
        .when(clean & _flight().isNotNull(), F.lit(GOOD))
        .otherwise(_bad_kind(v))
    )
    return (
        lines.select(*lines.columns, _parse_once(v))
        .select(
            *lines.columns,
            kind.alias("kind"),
            _flight().alias("flight"),
            F.when(~(clean & _whole(v)), v).alias("corrupt"),
        )
        .select(*lines.columns, "kind", F.when(F.col("kind") == GOOD, F.col("flight")).alias("flight"), "corrupt")
    )


def flatten_lines(lines: DataFrame) -> DataFrame:
    """Flat records of the good lines, with ``file_name`` and ``line_no``; other lines are dropped."""
    parsed = parse_lines(lines)
    return parsed.where(F.col("kind") == GOOD).select("file_name", "line_no", *flat_record())


def flatten_lines_strict(lines: DataFrame) -> DataFrame:
    """Flat records of every non-blank line; any bad line fails the job.

    The failure names the file and line number.  It is raised inside the filter,
    so it fires for every line the query reads and cannot be pruned away; written
    output is then never committed.
    """
    parsed = parse_lines(lines)
    kind = F.col("kind")
    message = F.concat(
        F.lit("bad feed line: "),
        F.col("file_name"),
        F.lit(" line "),
        F.col("line_no").cast("string"),
        F.lit(" ("),
        kind,
        F.lit(")"),
    )
    guard = F.when(kind != GOOD, F.raise_error(message)).otherwise(F.lit(True))
    return parsed.where((kind != BLANK) & guard).select("file_name", "line_no", *flat_record())


def classify_for_quarantine(lines: DataFrame) -> DataFrame:
    """One row per non-blank line: the flat record when good, else the text and a reason.

    ``outcome`` is ``good`` or ``quarantine`` so that a single write, partitioned by
    outcome, produces both the flat table and the quarantine from one parse.
    """
    parsed = parse_lines(lines).where(F.col("kind") != BLANK)
    good = F.col("kind") == GOOD
    return parsed.select(
        "file_name",
        "line_no",
        *flat_record(),
        F.when(~good, F.col("value")).alias("text"),
        F.when(~good, F.col("kind")).alias("reason"),
        F.when(good, F.lit("good")).otherwise(F.lit("quarantine")).alias("outcome"),
    )


def good_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("outcome") == "good").select("file_name", "line_no", *FLAT_COLUMNS)


def quarantined_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("outcome") == "quarantine").select("file_name", "line_no", "text", "reason")


def raw_records(lines: DataFrame) -> DataFrame:
    """Nested records as leaf columns, keeping unreadable lines as rows that hold their text.

    Blank lines give no row.  A line that is not JSON, or whose declared members
    have the wrong shape, gets null leaves and ``corrupt`` set to its text; ``{}``
    and ``{"flight":null}`` get null leaves and a null ``corrupt``.
    """
    v = F.col("value")
    readable = _whole() & F.col(_PARSED).getField(CORRUPT).isNull()
    return (
        lines.where(~is_blank(v))
        .select("file_name", "line_no", "value", _parse_once(v))
        .select(
            "file_name",
            "line_no",
            F.when(readable, _flight()).alias("flight"),
            F.when(~readable, v).alias("corrupt"),
        )
        .select("file_name", "line_no", *leaf_columns(), "corrupt")
    )


def validation_counts(lines: DataFrame) -> DataFrame:
    """Per file: lines, blank, unparsable, no_flight, wrong_shape, good and ok."""
    kind = F.col("kind")
    counts = parse_lines(lines).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(kind == BLANK).alias("blank"),
        F.count_if(kind == UNPARSABLE).alias("unparsable"),
        F.count_if(kind == NO_FLIGHT).alias("no_flight"),
        F.count_if(kind == WRONG_SHAPE).alias("wrong_shape"),
    )
    good = F.col("lines") - F.col("blank") - F.col("unparsable") - F.col("no_flight") - F.col("wrong_shape")
    return counts.select(
        "file_name",
        "lines",
        "blank",
        "unparsable",
        "no_flight",
        "wrong_shape",
        good.alias("good"),
        (F.col("blank") + good == F.col("lines")).alias("ok"),
    )


def flight_member_names(lines: DataFrame) -> DataFrame:
    """One row per line that is an object with a ``flight`` object, and per distinct member name under it."""
    # A map is only read from an object, not from a text that holds one.
    names = "line ARRAY<STRUCT<flight: MAP<STRING, STRING>>>, end LONG"
    whole = lines.select("file_name", "line_no", "value", F.inline(F.array(F.struct(F.from_json(_wrapped(F.col("value")), names, _STRICT).alias(_PARSED)))))
    members = F.when(_whole(), F.map_keys(_flight()))
    return whole.select("file_name", "line_no", F.explode(F.array_distinct(members)).alias("member"))


__all__ = [
    "BLANK",
    "GOOD",
    "UNPARSABLE",
    "NO_FLIGHT",
    "WRONG_SHAPE",
    "BAD_KINDS",
    "parse_lines",
    "flatten_lines",
    "flatten_lines_strict",
    "classify_for_quarantine",
    "good_rows",
    "quarantined_rows",
    "raw_records",
    "validation_counts",
    "flight_member_names",
]


# -- expected-result SQL (DuckDB) over the ``feed_lines`` view ------------------------------------------

_KIND_SQL = """
WITH t AS (
  SELECT file_name, line_no, value, regexp_matches(value, '^\\s*$') AS blank,
         coalesce(json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT', false) AS is_object
  FROM feed_lines
)
SELECT * REPLACE (CASE WHEN is_object THEN value END AS value),
  CASE WHEN blank THEN 'blank'
       WHEN NOT is_object THEN 'unparsable'
       WHEN coalesce(json_type(value, '$.flight'), 'NULL') = 'NULL' THEN 'no_flight'
       WHEN json_type(value, '$.flight') <> 'OBJECT' THEN 'wrong_shape'
       WHEN coalesce(json_type(value, '$.flight.arrival'), 'NULL') NOT IN ('NULL', 'OBJECT') THEN 'wrong_shape'
       WHEN coalesce(json_type(value, '$.flight.departure'), 'NULL') NOT IN ('NULL', 'OBJECT') THEN 'wrong_shape'
       ELSE 'good' END AS kind
FROM t
"""

VALIDATION_COUNTS_SQL = f"""
SELECT file_name, count(*) AS lines,
  count(*) FILTER (WHERE kind = 'blank') AS blank,
  count(*) FILTER (WHERE kind = 'unparsable') AS unparsable,
  count(*) FILTER (WHERE kind = 'no_flight') AS no_flight,
  count(*) FILTER (WHERE kind = 'wrong_shape') AS wrong_shape,
  count(*) FILTER (WHERE kind = 'good') AS good,
  count(*) FILTER (WHERE kind IN ('blank', 'good')) = count(*) AS ok
FROM ({_KIND_SQL}) GROUP BY file_name
"""

FLATTEN_LINES_SQL = f"""
SELECT file_name, line_no,
  coalesce(json_extract_string(value, '$.flight.operatingAirline.airlineDisplayCode'), '') AS airlineDisplayCode,
  json_extract_string(value, '$.flight.departureAirport') AS departureAirport,
  json_extract_string(value, '$.flight.arrivalAirport') AS arrivalAirport,
  json_extract_string(value, '$.flight.originDate') AS originDate,
  json_extract_string(value, '$.flight.flightStatus') AS flightStatus,
  CASE WHEN json_type(value, '$.flight.arrival') = 'OBJECT'
       THEN coalesce(json_extract_string(value, '$.flight.arrival.scheduled'), '')
       ELSE coalesce(json_extract_string(value, '$.flight.departure.scheduled'), '') END AS scheduled
FROM ({_KIND_SQL}) WHERE kind = 'good'
"""

# The strict reader gives the same records, from text that was cleaned before.
FLATTEN_CLEAN_LINES_SQL = FLATTEN_LINES_SQL.replace("feed_lines", "clean_lines")

# A line the declared schema cannot read: not a JSON object, or a declared object or
# array member holding another kind of value.
_SHAPE_OK_SQL = """(
  coalesce(json_type(value, '$.flight'), 'NULL') IN ('NULL', 'OBJECT')
  AND coalesce(json_type(value, '$.flight.operatingAirline'), 'NULL') IN ('NULL', 'OBJECT')
  AND coalesce(json_type(value, '$.flight.aircraftType'), 'NULL') IN ('NULL', 'OBJECT')
  AND coalesce(json_type(value, '$.flight.arrival'), 'NULL') IN ('NULL', 'OBJECT')
  AND coalesce(json_type(value, '$.flight.departure'), 'NULL') IN ('NULL', 'OBJECT')
  AND coalesce(json_type(value, '$.flight.departure.gates'), 'NULL') IN ('NULL', 'ARRAY')
)"""

RAW_RECORDS_SQL = f"""
WITH v AS (
  SELECT file_name, line_no, value AS text,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS value
  FROM feed_lines WHERE NOT regexp_matches(value, '^\\s*$')
), t AS (
  SELECT *, value IS NOT NULL AND {_SHAPE_OK_SQL} AS readable FROM v
)
SELECT file_name, line_no,
  CASE WHEN readable THEN json_extract_string(value, '$.flight.departureAirport') END AS departureAirport,
  CASE WHEN readable THEN json_extract_string(value, '$.flight.arrivalAirport') END AS arrivalAirport,
  CASE WHEN readable THEN json_extract_string(value, '$.flight.originDate') END AS originDate,
  CASE WHEN readable THEN json_extract_string(value, '$.flight.flightStatus') END AS flightStatus,
  CASE WHEN readable THEN json_extract_string(value, '$.flight.operatingAirline.iataCode') END AS iataCode,
  CASE WHEN readable THEN json_extract_string(value, '$.flight.operatingAirline.airlineDisplayCode') END AS airlineDisplayCode,
  CASE WHEN readable THEN json_extract_string(value, '$.flight.operatingAirline.name') END AS name,
  CASE WHEN readable THEN json_extract_string(value, '$.flight.aircraftType.icaoCode') END AS icaoCode,
  CASE WHEN readable THEN json_extract_string(value, '$.flight.aircraftType.modelName') END AS modelName,
  CASE WHEN readable THEN json_extract_string(value, '$.flight.arrival.scheduled') END AS arrivalScheduled,
  CASE WHEN readable THEN json_extract_string(value, '$.flight.departure.scheduled') END AS departureScheduled,
  CASE WHEN readable AND json_type(value, '$.flight.departure.gates') = 'ARRAY'
       THEN list_transform(json_extract(value, '$.flight.departure.gates[*]'), lambda g: json_extract_string(g, '$.gate')) END AS gates,
  CASE WHEN NOT readable THEN text END AS corrupt
FROM t
"""
