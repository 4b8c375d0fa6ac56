"""Selecting delivery files by name pattern."""

import datetime as dt

import pytest

from aerolens.plans import quality
from aerolens.sources.files import NoMatchingFiles, glob_to_like


@pytest.fixture(scope="module")
def records(spark):
    # Made-up file names, including characters that LIKE would treat as wildcards.
    names = ["2025-03-01-DEPARTURES-p000.json", "2025-03-01-DEPARTURES-p000.json", "2025-03-01-ARRIVALS-p000.json",
             "2025-03-11-DEPARTURES-p000.json", "odd_name%.json", "oddXnameY.json"]
    at = dt.datetime(2025, 3, 1)
    return spark.createDataFrame([(n, at) for n in names], "file_name string, received_at timestamp")


def picked(records, pattern):
    return sorted(tuple(r) for r in quality.files_by_pattern(records, pattern).collect())


def test_whole_name_must_match(records):
    assert picked(records, "*DEPARTURES*") == [("2025-03-01-DEPARTURES-p000.json", 2), ("2025-03-11-DEPARTURES-p000.json", 1)]
    assert picked(records, "2025-03-0*") == [("2025-03-01-ARRIVALS-p000.json", 1), ("2025-03-01-DEPARTURES-p000.json", 2)]
    assert picked(records, "2025-03-0*-ARRIVALS-*.json") == [("2025-03-01-ARRIVALS-p000.json", 1)]


def test_like_wildcards_are_literal(records):
    assert picked(records, "odd_name%.json") == [("odd_name%.json", 1)]
    assert glob_to_like("a_b%c*") == "a\\_b\\%c%"


def test_no_match_is_an_error(records):
    with pytest.raises(NoMatchingFiles):
        quality.files_by_pattern(records, "1999-*")
