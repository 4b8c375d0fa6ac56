"""Hand-worked cases for bad feed text, reruns on changed input and full listings."""

import pytest
from pyspark.sql import Row

from aerolens.plans import landing, quality, tasks, traffic
from aerolens.schema import FLIGHT
from aerolens.sources import feed_text

GOOD = '{"flight":{"originDate":"2025-03-08"}}'


@pytest.mark.parametrize(
    "line,kind",
    [
        (GOOD, "good"),
        (f"  {GOOD} ", "good"),
        (f"{GOOD} xyz", "unparsable"),
        (GOOD + GOOD, "unparsable"),
        (f"{GOOD},{GOOD}", "unparsable"),
        (GOOD + "}", "unparsable"),
        (GOOD + ',"x":{}', "unparsable"),
        ("{'flight':{'originDate':'2025-03-08'}}", "unparsable"),
        ('{"flight":{"flightStatus":NaN}}', "unparsable"),
        ("[1]", "unparsable"),
        ("{}", "no_flight"),
        ('{"flight":null}', "no_flight"),
        ('{"flight":""}', "wrong_shape"),
        ('{"flight":"{\\"originDate\\":\\"2025-03-08\\"}"}', "wrong_shape"),
        ('{"flight":{"arrival":"soon"}}', "wrong_shape"),
        ('{"flight":{"arrival":null,"departure":{}}}', "good"),
        ("", "blank"),
    ],
)
def test_kind_of_line(spark, line, kind):
    lines = spark.createDataFrame([("f.json", 1, line)], "file_name string, line_no long, value string")
    assert feed_text.parse_lines(lines).first()["kind"] == kind


def test_members_of_a_text_are_not_reported(spark):
    rows = [("f", 1, '{"flight":{"remarks":"x"}}'), ("f", 2, '{"flight":"{\\"secret\\":1}"}')]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, value string")
    assert [r["member"] for r in feed_text.flight_member_names(lines).collect()] == ["remarks"]


def _records(spark, rows):
    """Rows of (file_name, received_at, flight as a dict of some members)."""

    def full(kind, value):
        return None if value is None else Row(**{f.name: value.get(f.name) for f in kind.fields})

    nested = {"operatingAirline", "aircraftType", "arrival", "departure"}
    kinds = {f.name: f.dataType for f in FLIGHT.fields}
    data = [
        (name, at, full(FLIGHT, {k: full(kinds[k], v) if k in nested else v for k, v in flight.items()}))
        for name, at, flight in rows
    ]
    schema = f"file_name string, received_at string, flight {FLIGHT.simpleString()}"
    return spark.createDataFrame(data, schema).withColumn("received_at", traffic.F.to_timestamp("received_at"))


def test_reruns_leave_no_old_rows(spark, scratch):
    schema = "file_name string, line_no long, value string"
    for value, bad in (("{broken", 1), (GOOD, 0)):
        landing.write_flatten_with_quarantine(spark.createDataFrame([("f", 1, value)], schema), f"{scratch}/q")
        assert landing.read_quarantine(spark, f"{scratch}/q").count() == bad
        assert landing.read_flat_table(spark, f"{scratch}/q").count() == 1 - bad
    for status, day in (("C", "2025-03-08"), ("C", "2025-03-09"), ("S", "2025-03-09")):
        records = _records(spark, [("f", "2025-03-08 10:00:00", {"flightStatus": status, "originDate": day})])
        landing.export_cancelled(records, f"{scratch}/e")
        days = [r["originDate"] for r in landing.read_export(spark, f"{scratch}/e").collect()]
        assert days == ([day] if status == "C" else [])


def test_direction_is_the_word_after_the_date(spark):
    names = ["2025-03-08-ARRIVALS-DEPARTURES-p0.json", "2025-03-08-DEPARTURES-p0.json", "x-DEPARTURES.json"]
    rows = spark.createDataFrame([(n,) for n in names], "file_name string")
    assert [r[0] for r in rows.select(landing.named_direction("file_name")).collect()] == ["ARRIVALS", "DEPARTURES", None]


def test_codes_with_any_white_space_are_reported_and_repaired(spark):
    flights = [{"departureAirport": code} for code in ("FRA", "\tFRA", "FRA\n", "fra ", "F-A")]
    report = quality.code_hygiene_report(_records(spark, [("f", "2025-03-08 10:00:00", f) for f in flights]))
    found = {r["value"]: r["canonical"] for r in report.collect()}
    assert found == {"\tFRA": "FRA", "FRA\n": "FRA", "fra ": "FRA", "F-A": None}


def test_a_flight_cancelled_later_gives_its_slot_back(spark):
    def report(at, status, airport, gates):
        gate_rows = [Row(gate=g) for g in gates] if gates else None
        departure = {"scheduled": "2025-03-08T12:00:00Z", "gates": gate_rows}
        return (
            "2025-03-08-DEPARTURES-p0.json",
            at,
            {"flightStatus": status, "arrivalAirport": airport, "departure": departure},
        )

    rows = [
        report("2025-03-08 08:00:00", "S", "LHR", ["A1"]),
        report("2025-03-08 09:00:00", "C", "LHR", None),
        report("2025-03-08 08:30:00", "S", "CDG", ["A1"]),
    ]
    row = traffic.gate_turnaround(_records(spark, rows)).first()
    assert (row["departures"], row["shared_slots"]) == (1, 0)


def test_fleet_listings_are_whole(spark, scratch):
    flight = {"operatingAirline": {"iataCode": "LH"}}
    rows = [("f", "2025-03-08 10:00:00", flight | {"aircraftType": {"icaoCode": f"A{i}"}}) for i in range(50)]
    report = tasks.fleet_report(_records(spark, rows))
    tasks.write_fleet_report(report, scratch)
    for name in ("pairs", "carrier_codes"):
        assert spark.read.parquet(f"{scratch}/{name}/version=1").count() == 50
