"""What feed text holds, without a declared schema: every member at any depth and its types."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TYPES = {str: "string", bool: "boolean", float: "number", type(None): "null", list: "array"}


class Members(tuple):
    """An object's members in order; a name given twice keeps both values."""


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


#: Numbers only need their type, so none is too long to be read.
_DECODER = json.JSONDecoder(object_pairs_hook=Members, parse_int=lambda _: 0.0, parse_float=lambda _: 0.0, parse_constant=_no_number)


def member_types(line: str) -> set[tuple[str, str]]:
    """The path and type of everything in a line that is a JSON object as a whole; else nothing.

    Lines nested too deep for the JSON parser, by thousands of levels, count as broken.
    """
    try:
        document = _DECODER.decode(line)
    except (ValueError, RecursionError):
        return set()
    if not isinstance(document, Members):
        return set()
    found: set[tuple[str, str]] = set()
    held = list(document)
    while held:
        path, value = held.pop()
        if isinstance(value, Members):
            found.add((path, "object"))
            held += [(f"{path}.{name}", inner) for name, inner in value]
        else:
            found.add((path, _TYPES[type(value)]))
            if isinstance(value, list):
                held += [(f"{path}[]", inner) for inner in value]
    return found


def schema_profile(lines: DataFrame) -> DataFrame:
    """Per path and type, the lines that hold it and the files they are in.

    Members of an object are joined to its path with ``.``, array elements add ``[]``.
    Repeated lines count each time; lines that are not an object are ignored.  Each
    task sends one row per path, type and file of a batch.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for file_name, value in zip(batch.column("file_name").to_pylist(), batch.column("value")):
                counts.update((file_name, *found) for found in member_types(value.as_py() or ""))
            rows = [(*key, n) for key, n in counts.items()]
            columns = zip(*rows) if rows else [[]] * 4
            types = pa.string(), pa.string(), pa.string(), pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["file_name", "path", "type", "lines"])

    found = lines.select("file_name", "value").mapInArrow(run, "file_name string, path string, type string, lines long")
    per_file = found.groupBy("path", "type", "file_name").agg(F.sum("lines").alias("lines"))
    return per_file.groupBy("path", "type").agg(F.sum("lines").alias("lines"), F.count("*").alias("files"))


# -- expected-result SQL (DuckDB) over the ``feed_lines`` view ------------------------------------------

SCHEMA_PROFILE_SQL = """
WITH l AS (
  SELECT row_number() OVER () AS n, file_name, CASE WHEN json_valid(value) THEN value END AS value FROM feed_lines
), t AS (
  SELECT n, file_name, regexp_replace(regexp_replace(m.fullkey, '\\[\\d+\\]', '[]', 'g'), '^\\$\\.', '') AS path, m.type AS type
  FROM (FROM l WHERE json_type(value) = 'OBJECT') l, json_tree(l.value) m WHERE m.fullkey <> '$'
)
SELECT path, CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
  WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS type, count(DISTINCT n) AS lines, count(DISTINCT file_name) AS files
FROM t GROUP BY 1, 2
"""
