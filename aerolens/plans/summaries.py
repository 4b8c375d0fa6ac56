"""Small daily summaries that answer questions about any range of dates.

A summary holds, per origin date and airline, the number of records, a sketch of its
distinct flights and one of its delivery lags.  Sketches have a bounded size and can be
merged, so a range is answered from the days' summaries without reading the feed again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.functions.columns import fl, iso_date, present
from aerolens.plans.estimates import delivery_lag
from aerolens.plans.records import FLIGHT_IDENTITY, identified_reports
from aerolens.sources.versions import read_version, write_version

#: Relative error of distinct flights about 0.8%; rank error of quantiles about 0.4%.
FLIGHTS_PRECISION, LAGS_PRECISION = 14, 800

_SCHEMA = "iataCode string, records long, flights binary, lags binary, day date"


def daily_summaries(records: DataFrame) -> DataFrame:
    # Missing members differ from empty ones.
    identity = F.concat_ws("\x1f", *(F.coalesce(c, F.lit("\x00")) for c in FLIGHT_IDENTITY))
    reports = identified_reports(records.withColumn("lag", delivery_lag()), "lag")
    rows = reports.select("iataCode", iso_date("originDate").alias("day"), identity.alias("flight"), "lag")
    return (
        rows.where(present("iataCode") & F.col("day").isNotNull())
        .groupBy("iataCode", "day")
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_agg("flight", FLIGHTS_PRECISION).alias("flights"),
            F.kll_sketch_agg_double("lag", LAGS_PRECISION).alias("lags"),
        )
    )


def write_daily_summaries(records: DataFrame, table_dir: str) -> None:
    write_version(daily_summaries(records), table_dir, "day")


def date_range_summary(spark: SparkSession, table_dir: str, first: dt.date, last: dt.date) -> DataFrame:
    """Per airline with a record in the range: records, distinct flights, median and 90% quantile of lags in hours."""
    days = read_version(spark, table_dir, _SCHEMA).where(F.col("day").between(first, last))
    merged = days.groupBy("iataCode").agg(
        F.sum("records").alias("records"), F.hll_union_agg("flights").alias("flights"), F.kll_merge_agg_double("lags").alias("lags")
    )
    some = F.kll_sketch_get_n_double("lags") > 0
    return merged.select(
        "iataCode",
        "records",
        F.hll_sketch_estimate("flights").cast("double").alias("flights"),
        *(F.when(some, F.kll_sketch_get_quantile_double("lags", F.lit(q))).alias(name) for q, name in ((0.5, "p50"), (0.9, "p90"))),
    )
