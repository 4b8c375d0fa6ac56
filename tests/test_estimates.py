"""Approximate answers stay within their stated bounds; models produce sane outputs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolens.functions.columns import direction, fl, flat_scheduled, iso_date, present, remote_airport
from aerolens.plans import estimates, models, records, tasks


@pytest.fixture(scope="module")
def feed(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/flight_records.parquet")


def test_distinct_destination_estimates_within_five_percent(feed):
    est = {r.originDate: r.estimate for r in estimates.approx_distinct_destinations_per_day(feed).collect()}
    exact = (
        tasks.departures(feed)
        .where(present(fl("originDate")) & present(fl("arrivalAirport")))
        .groupBy(fl("originDate").alias("d"))
        .agg(F.count_distinct(fl("arrivalAirport")).alias("n"))
    )
    truth = {r.d: r.n for r in exact.collect()}
    assert set(est) == set(truth)
    assert all(abs(est[d] - n) <= 0.05 * n for d, n in truth.items())


def test_heavy_destinations_are_complete_and_clean(feed):
    got = {r.remoteAirport: r.share for r in estimates.heavy_destinations(feed, 0.02).collect()}
    counts = feed.select(remote_airport().alias("a")).where(present("a")).groupBy("a").count().collect()
    total = sum(r["count"] for r in counts)
    for r in counts:
        share = r["count"] / total
        if share >= 0.02:
            assert r.a in got and abs(got[r.a] - share) <= 0.1 * share
        if share < 0.01:
            assert r.a not in got


def test_lag_quantiles_rank_within_one_percent(feed):
    rows = estimates.delivery_lag_quantiles(feed).collect()
    assert {r.direction for r in rows} == {"DEPARTURES", "ARRIVALS"}
    stamp = flat_scheduled()
    exact = feed.select(direction().alias("d"), stamp.alias("s"), "received_at").where(
        F.col("d").isNotNull() & F.col("s").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$")
    ).select("d", ((F.unix_micros("received_at") - F.unix_micros(F.to_timestamp("s", "yyyy-MM-dd'T'HH:mm:ssX"))) / 3.6e9).alias("lag"))
    lags = {}
    for r in exact.collect():
        lags.setdefault(r.d, []).append(r.lag)
    for r in rows:
        values = np.sort(np.array(lags[r.direction]))
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_sample_sizes_per_airline(feed):
    sample = records.sample_records_by_airline(feed, 0.01, seed=11)
    got = {r.iataCode: r["count"] for r in sample.groupBy("iataCode").count().collect()}
    assert None not in got
    for r in feed.groupBy(fl("operatingAirline.iataCode").alias("c")).count().where(F.col("c").isNotNull()).collect():
        n = r["count"]
        assert abs(got.get(r.c, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


def record_weighted_auc(pdf):
    pos = pdf["cancelled"].to_numpy(float)
    neg = (pdf["records"] - pdf["cancelled"]).to_numpy(float)
    order = np.argsort(pdf["predicted"].to_numpy())
    s, pos, neg = pdf["predicted"].to_numpy()[order], pos[order], neg[order]
    total, below, i = 0.0, 0.0, 0
    while i < len(s):
        j = i
        while j < len(s) and s[j] == s[i]:
            j += 1
        p, n = pos[i:j].sum(), neg[i:j].sum()
        total += p * below + 0.5 * p * n
        below += n
        i = j
    return total / (pos.sum() * neg.sum())


def test_risk_model_is_calibrated_and_ranks(feed):
    pdf = models.cancellation_risk(feed).toPandas()
    assert pdf["predicted"].between(0, 1).all()
    expected = (pdf["predicted"] * pdf["records"]).sum()
    assert abs(expected - pdf["cancelled"].sum()) <= 0.35 * pdf["cancelled"].sum()
    if pdf["cancelled"].sum() >= 100:
        assert record_weighted_auc(pdf) >= 0.60


def test_forecast_on_held_out_days(feed):
    train = feed.where(fl("originDate") < "2025-03-22")
    forecast = models.daily_traffic_forecast(train, horizon=7)
    actual = feed.select(direction().alias("direction"), iso_date(fl("originDate")).alias("originDate")).where(
        F.col("direction").isNotNull() & F.col("originDate").isNotNull()
    ).groupBy("direction", "originDate").count()
    rows = forecast.join(actual, ["direction", "originDate"]).collect()
    assert len(rows) == 14
    mape = sum(abs(r.forecast - r["count"]) / r["count"] for r in rows) / len(rows)
    assert mape < 0.10


def test_forecast_covers_the_days_after_the_feed(feed):
    rows = models.daily_traffic_forecast(feed, horizon=7).collect()
    assert len(rows) == 14 and all(r.forecast >= 0 for r in rows)
    last = feed.select(F.max(F.try_to_date(fl("originDate"), "yyyy-MM-dd"))).first()[0]
    assert min(r.originDate for r in rows) > last
