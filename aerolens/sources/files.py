"""Select delivery files by a name pattern.

Patterns use ``*`` for any run of characters; every other character matches
itself, case-sensitively, and the pattern must match the whole name.  Patterns
become SQL ``LIKE`` expressions, which Catalyst simplifies to prefix, suffix and
substring tests that Parquet scans can use to skip row groups.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LIKE_SPECIAL = ("\\", "%", "_")


def glob_to_like(pattern: str) -> str:
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("%")
        elif ch in _LIKE_SPECIAL:
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def name_matches(pattern: str, file_name: str | Column = "file_name") -> Column:
    """True when the whole file name matches the pattern."""
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    return name.like(glob_to_like(pattern))


class NoMatchingFiles(ValueError):
    """Raised when a file pattern selects no file at all."""
