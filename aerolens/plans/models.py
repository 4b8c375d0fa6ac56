"""Learned estimates: cancellation risk and a daily traffic forecast.

Both models are fitted with aggregates, so training is a few shuffles of
pre-aggregated rows however large the feed is:

* Cancellation risk is an empirical-Bayes rate: the cancelled share of each
  (airline, scheduled hour) in the training days, shrunk toward the airline's
  share, which is shrunk toward the overall share.  Groups with few records
  lean on their parents; unseen airlines get the overall share.  The rate is
  then scaled by the lift of the record's delivery lag (days from its origin
  date to its receipt): status changes are re-sent after the fact, so records
  received a day or two late are far more often cancellations.
* The traffic forecast fits a linear trend per direction with ``regr_slope`` and
  ``regr_intercept`` over the full days of the span and scales it by a
  day-of-week factor learnt from the ratio of actual to trend counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.functions.columns import direction, fl, flat_scheduled, iso_date, utc_date
from aerolens.schema import CANCELLED
from aerolens.workspace import checkpoint_root

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
#: Deliveries later than this many days share one lag class, as they are too few to learn from singly.
MAX_LAG_DAYS = 7


def risk_rows(records: DataFrame, split_date: str) -> DataFrame:
    """Labelled rows: airline, scheduled hour, cancelled flag and whether the row is for training."""
    stamp = flat_scheduled()
    hour = F.when(F.length(stamp) >= 13, F.substring(stamp, 12, 2)).otherwise(F.lit(""))
    kept = records.where(
        F.col("flight").isNotNull()
        & fl("flightStatus").isNotNull()
        & fl("operatingAirline.iataCode").isNotNull()
        & fl("originDate").rlike(_ISO_DATE)
    )
    lag = F.datediff(utc_date("received_at"), iso_date(fl("originDate")))
    lag_bucket = F.least(F.greatest(F.coalesce(lag, F.lit(0)), F.lit(-1)), F.lit(MAX_LAG_DAYS))
    return kept.select(
        fl("operatingAirline.iataCode").alias("iataCode"),
        hour.alias("hour"),
        lag_bucket.alias("lag"),
        (fl("flightStatus") == F.lit(CANCELLED)).alias("label"),
        (fl("originDate") < F.lit(split_date)).alias("train"),
    )


def fit_risk(base: DataFrame, prior_weight: float = 200.0) -> tuple[float, DataFrame, DataFrame, DataFrame]:
    """Overall rate, per-airline rates, per-(airline, hour) counts and per-lag lifts.

    ``base`` holds record and cancellation counts per (train, airline, hour, lag);
    every level of the model is summed from it, so the feed is scanned for the
    model only once and the fit works on a table whose size does not grow with
    the data.
    """
    train = base.where(F.col("train"))
    totals = train.agg(F.sum("c").alias("c"), F.sum("n").alias("n")).first()
    overall = (totals["c"] / totals["n"]) if totals and totals["n"] else 0.0
    m = F.lit(prior_weight)
    p0 = F.lit(overall)
    airline = train.groupBy("iataCode").agg(F.sum("c").alias("c"), F.sum("n").alias("n")).select(
        "iataCode", ((F.col("c") + m * p0) / (F.col("n") + m)).alias("p_airline")
    )
    slot = train.groupBy("iataCode", "hour").agg(F.sum("c").alias("c_slot"), F.sum("n").alias("n_slot"))
    lift = train.groupBy("lag").agg(F.sum("c").alias("c"), F.sum("n").alias("n")).select(
        "lag", ((F.col("c") + m * p0) / (F.col("n") + m) / F.lit(max(overall, 1e-9))).alias("lift")
    )
    return overall, airline, slot, lift


def cancellation_risk(records: DataFrame, split_date: str = "2025-03-22", prior_weight: float = 200.0) -> DataFrame:
    """Per (airline, hour) of the test days: records, cancelled and the mean predicted probability."""
    base = risk_rows(records, split_date).groupBy("train", "iataCode", "hour", "lag").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("label").alias("c")
    )
    # The base table is bounded by the airline, hour and lag vocabularies.  It is
    # written once to the shared checkpoint folder, so fitting and scoring read it
    # instead of scanning the feed again.
    checkpoint_root(records.sparkSession)
    base = base.checkpoint(eager=True)
    overall, airline, slot, lift = fit_risk(base, prior_weight)
    test = base.where(~F.col("train")).select(
        "iataCode", "hour", "lag", F.col("n").alias("records"), F.col("c").alias("cancelled")
    )
    m = F.lit(prior_weight)
    p_airline = F.coalesce(F.col("p_airline"), F.lit(overall))
    c_slot = F.coalesce(F.col("c_slot"), F.lit(0))
    n_slot = F.coalesce(F.col("n_slot"), F.lit(0))
    base_rate = (c_slot + m * p_airline) / (n_slot + m)
    predicted = F.least(base_rate * F.coalesce(F.col("lift"), F.lit(1.0)), F.lit(1.0))
    scored = (
        test.join(airline, "iataCode", "left")
        .join(slot, ["iataCode", "hour"], "left")
        .join(lift, "lag", "left")
        .select("iataCode", "hour", "records", "cancelled", (predicted * F.col("records")).alias("expected"))
    )
    per_group = scored.groupBy("iataCode", "hour").agg(
        F.sum("records").alias("records"), F.sum("cancelled").alias("cancelled"), F.sum("expected").alias("expected")
    )
    return per_group.select(
        "iataCode", "hour", "records", "cancelled", (F.col("expected") / F.col("records")).cast("double").alias("predicted")
    )


def daily_traffic_forecast(records: DataFrame, horizon: int = 7) -> DataFrame:
    """Forecast records per origin date and direction for the ``horizon`` days after the feed's span."""
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    rows = records.select(direction().alias("direction"), iso_date(fl("originDate")).alias("day")).where(
        F.col("direction").isNotNull() & F.col("day").isNotNull()
    )
    counts = rows.groupBy("direction", "day").count().withColumn("x", F.unix_date("day").cast("double"))
    last_day = counts.groupBy("direction").agg(F.max("day").alias("last"))
    fit = counts.groupBy("direction").agg(
        F.regr_slope(F.col("count").cast("double"), F.col("x")).alias("slope"),
        F.regr_intercept(F.col("count").cast("double"), F.col("x")).alias("intercept"),
        F.avg("count").alias("mean"),
    ).join(last_day, "direction")
    trend = F.coalesce(F.col("intercept") + F.col("slope") * F.col("x"), F.col("mean"))
    dow = counts.join(fit, "direction").select(
        "direction",
        F.dayofweek("day").alias("dow"),
        F.when(trend > 0, F.col("count") / trend).alias("ratio"),
    ).groupBy("direction", "dow").agg(F.avg("ratio").alias("factor"))
    future = fit.select(
        "direction",
        "slope",
        "intercept",
        "mean",
        F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon))).alias("day"),
    ).withColumn("x", F.unix_date("day").cast("double"))
    future = future.withColumn("dow", F.dayofweek("day")).join(dow, ["direction", "dow"], "left")
    value = trend * F.coalesce(F.col("factor"), F.lit(1.0))
    return future.select(
        F.col("day").alias("originDate"),
        "direction",
        F.greatest(value, F.lit(0.0)).cast("double").alias("forecast"),
    )
