"""Reading feed text: blank, unparsable, flight-less and wrongly shaped lines."""

import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from aerolens.plans import landing
from aerolens.sources import feed_text

# Made-up feed lines covering each way a line can be malformed.
CASES = [
    ('{"flight":', "unparsable"),
    ("", "blank"),
    ("   \t", "blank"),
    ("{}", "no_flight"),
    ('{"flight":null}', "no_flight"),
    ('{"other":{"a":1}}', "no_flight"),
    ('{"flight":{"arrival":"x"}}', "wrong_shape"),
    ('{"flight":{"departure":[1,2]}}', "wrong_shape"),
    ('{"flight":"text"}', "wrong_shape"),
    ("[1,2]", "unparsable"),
    ("null", "unparsable"),
    ('{"flight":{"arrival":null,"departure":{"scheduled":"2018-08-08T13:00:00Z"}}}', "good"),
    ('{"flight":{"arrival":{"scheduled":null}}}', "good"),
    ('{"flight":{"operatingAirline":null}}', "good"),
    ('{"flight":{"flightStatus":7}}', "good"),
    ('  {"flight":{"flightStatus":"B","remarks":"x"}}  ', "good"),
    ('{"flight":{"m":1}}],"x":[1', "unparsable"),
    ('{"flight":{"m":1}}],"again":0,"end":true}', "unparsable"),
    ('{"flight":{"m":1}} xyz', "unparsable"),
    ('{"flight":{"m":1}}}', "unparsable"),
    ('{"flight":{"m":1}}{"flight":{}}', "unparsable"),
    ('{"flight":{"m":1}},{"flight":{}}', "unparsable"),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("f.json", i + 1, text) for i, (text, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string")


def test_every_line_gets_its_kind(lines):
    got = {r.line_no: r.kind for r in feed_text.parse_lines(lines).collect()}
    assert got == {i + 1: kind for i, (_, kind) in enumerate(CASES)}


def test_raw_records_keep_the_text_of_broken_lines(lines):
    corrupt = {r.line_no: r.corrupt for r in feed_text.raw_records(lines).collect()}
    assert all(corrupt[i + 1] == text for i, (text, kind) in enumerate(CASES) if kind == "unparsable" and text != "null")


def test_members_of_whole_lines_only(lines):
    found = {(r.line_no, r.member) for r in feed_text.flight_member_names(lines).collect()}
    assert found == {
        (7, "arrival"), (8, "departure"), (12, "arrival"), (12, "departure"), (13, "arrival"),
        (14, "operatingAirline"), (15, "flightStatus"), (16, "flightStatus"), (16, "remarks"),
    }


def test_flat_values_of_odd_but_good_lines(lines):
    flat = {r.line_no: r for r in feed_text.flatten_lines(lines).collect()}
    assert flat[12].scheduled == "2018-08-08T13:00:00Z"
    assert flat[13].scheduled == ""
    assert flat[14].airlineDisplayCode == ""
    assert flat[15].flightStatus == "7"
    assert flat[16].flightStatus == "B"


def test_strict_reader_names_the_bad_line(lines):
    with pytest.raises(PySparkException) as err:
        feed_text.flatten_lines_strict(lines).collect()
    named = re.search(r"bad feed line: f\.json line (\d+) \((\w+)\)", str(err.value))
    assert named, str(err.value)
    line_no, kind = int(named.group(1)), named.group(2)
    assert CASES[line_no - 1][1] == kind and kind in feed_text.BAD_KINDS


def test_strict_reader_passes_clean_text(spark):
    clean = spark.createDataFrame(
        [("g.json", 1, '{"flight":{"flightStatus":"B"}}'), ("g.json", 2, "  ")],
        "file_name string, line_no bigint, value string",
    )
    assert [r.flightStatus for r in feed_text.flatten_lines_strict(clean).collect()] == ["B"]


def test_quarantine_covers_every_non_blank_line_once(spark, lines, scratch):
    landing.write_flatten_with_quarantine(lines, scratch)
    good = landing.read_flat_table(spark, scratch)
    bad = landing.read_quarantine(spark, scratch)
    nonblank = {i + 1 for i, (_, k) in enumerate(CASES) if k != "blank"}
    got_good = [r.line_no for r in good.collect()]
    got_bad = {r.line_no: (r.text, r.reason) for r in bad.collect()}
    assert sorted(got_good + list(got_bad)) == sorted(nonblank)
    for n, (text, reason) in got_bad.items():
        assert text == CASES[n - 1][0] and reason == CASES[n - 1][1]


def test_raw_parse_keeps_unreadable_text(lines):
    raw = {r.line_no: r for r in feed_text.raw_records(lines).collect()}
    assert 2 not in raw and 3 not in raw
    assert raw[1].corrupt == '{"flight":' and raw[1].departureAirport is None
    assert raw[7].corrupt == '{"flight":{"arrival":"x"}}' and raw[7].arrivalScheduled is None
    assert raw[4].corrupt is None and raw[5].corrupt is None
    assert raw[15].flightStatus == "7" and raw[15].corrupt is None


def test_validation_counts_add_up(lines):
    row = feed_text.validation_counts(lines).collect()[0]
    assert (row.lines, row.blank, row.unparsable, row.no_flight, row.wrong_shape, row.good) == (22, 2, 9, 3, 3, 5)
    assert row.ok is False


def test_feed_text_is_parsed_once(lines):
    plan = feed_text.flatten_lines(lines).where(F.col("airlineDisplayCode") == "LH")
    text = plan._jdf.queryExecution().executedPlan().toString()
    # One main parse; the types of members are only looked at for lines without a clean flight.
    assert text.count("from_json(StructField(line,") == 1
