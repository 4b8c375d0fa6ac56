"""Small hand-made feeds for the tests.

Every record below is invented for the tests; none comes from a real feed.
"""

import datetime as dt

from pyspark.sql import functions as F

from aerolens.schema import RAW

# Ten edge-case records: repeats, several gates, a gate without a name, a non-Berlin
# destination, no gates or aircraft, an arrival winning over a departure, an empty
# arrival object, an empty destination, members at the wrong level and an empty record.
EDGE_LINES = [
    '{"flight":{"departureAirport":"FRA","arrivalAirport":"TXL","originDate":"2018-08-08","flightStatus":"B","operatingAirline":{"iataCode":"LH","airlineDisplayCode":"LH","name":"Lufthansa"},"aircraftType":{"icaoCode":"A320","modelName":"A32A"},"departure":{"scheduled":"2018-08-08T13:00:00Z","gates":[{"gate":"A1"}]}}}',
    '{"flight":{"departureAirport":"FRA","arrivalAirport":"TXL","originDate":"2018-08-08","flightStatus":"B","operatingAirline":{"iataCode":"LH","airlineDisplayCode":"LH","name":"Lufthansa"},"aircraftType":{"icaoCode":"A320","modelName":"A32A"},"departure":{"scheduled":"2018-08-08T13:00:00Z","gates":[{"gate":"A1"}]}}}',
    '{"flight":{"departureAirport":"FRA","arrivalAirport":"SXF","originDate":"2018-08-08","flightStatus":"C","operatingAirline":{"iataCode":"FR","airlineDisplayCode":"FR","name":"Ryanair"},"aircraftType":{"icaoCode":"B738","modelName":"B738"},"departure":{"scheduled":"2018-08-08T14:00:00Z","gates":[{"gate":"A1"},{},{"gate":"B2"}]}}}',
    '{"flight":{"departureAirport":"FRA","arrivalAirport":"BER","originDate":"2018-08-08","flightStatus":"S","operatingAirline":{"iataCode":"LH","airlineDisplayCode":"LH","name":"Lufthansa"},"aircraftType":{"icaoCode":"","modelName":""},"departure":{"scheduled":"2018-08-08T14:00:01Z","gates":[{"gate":"Z9"}]}}}',
    '{"flight":{"departureAirport":"FRA","arrivalAirport":"TXL","originDate":"2018-08-10","flightStatus":"C","operatingAirline":{"iataCode":"FR","airlineDisplayCode":"FR","name":"Ryanair"},"departure":{"scheduled":"2018-08-10T06:00:00Z","gates":[]}}}',
    '{"flight":{"departureAirport":"JFK","arrivalAirport":"FRA","originDate":"2018-08-07","flightStatus":"C","operatingAirline":{"iataCode":"LH","airlineDisplayCode":"LH","name":"Lufthansa"},"aircraftType":{"icaoCode":"B748","modelName":"B748"},"arrival":{"scheduled":"2018-08-08T13:30:00Z"},"departure":{"scheduled":"2018-08-07T23:00:00Z"}}}',
    '{"flight":{"departureAirport":"LHR","arrivalAirport":"FRA","originDate":"2018-08-09","arrival":{},"departure":{"scheduled":"2018-08-09T13:15:00Z"}}}',
    '{"flight":{"departureAirport":"FRA","arrivalAirport":"","flightStatus":"C","operatingAirline":{"iataCode":"FR","name":"Ryanair"},"departure":{"scheduled":"2018-08-09T13:45:00Z"}}}',
    '{"flight":{"airlineDisplayCode":"LH","flightStatus":"B","originDate":"2018-08-09","scheduled":"2018-08-09T13:20:00Z"}}',
    '{"flight":{}}',
]

# The same records rendered as flat lines, in input order.
EDGE_GOLDEN = [
    "LH|FRA|TXL|2018-08-08|B|2018-08-08T13:00:00Z",
    "LH|FRA|TXL|2018-08-08|B|2018-08-08T13:00:00Z",
    "FR|FRA|SXF|2018-08-08|C|2018-08-08T14:00:00Z",
    "LH|FRA|BER|2018-08-08|S|2018-08-08T14:00:01Z",
    "FR|FRA|TXL|2018-08-10|C|2018-08-10T06:00:00Z",
    "LH|JFK|FRA|2018-08-07|C|2018-08-08T13:30:00Z",
    "|LHR|FRA|2018-08-09|null|",
    "|FRA||null|C|2018-08-09T13:45:00Z",
    "|null|null|2018-08-09|B|",
    "|null|null|null|null|",
]


def edge_lines_df(spark, file_name="2018-08-08-DEPARTURES-p001.json"):
    rows = [(file_name, i + 1, line) for i, line in enumerate(EDGE_LINES)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string")


def edge_records_df(spark, file_name="2018-08-08-DEPARTURES-p001.json"):
    """The edge feed as landed records: every line in one departure file."""
    lines = edge_lines_df(spark, file_name)
    received = dt.datetime(2018, 8, 8, 12, 0, 0)
    return lines.select(
        "file_name",
        F.lit(received).cast("timestamp").alias("received_at"),
        F.from_json("value", RAW).getField("flight").alias("flight"),
    )
