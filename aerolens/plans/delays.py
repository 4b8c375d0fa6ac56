"""When the delays of a route changed for good."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolens.functions.columns import fl, iso_date, present
from aerolens.plans.history import stamp_instant


def delay_shifts(timed: DataFrame, least: int = 10) -> DataFrame:
    """Per route, the date that splits its departure delays into the two most different parts.

    Each date is weighed by how much the two means explain: ``n1*n2/(n1+n2) * (m2-m1)^2``,
    with at least ``least`` delays on both sides.  ``strength`` sets the best date's gain
    against the variance that is left; it is null if the delays don't vary otherwise.

    Only sums per route and date are ordered.  They are whole microseconds, so equal
    delays leave a variance of exactly zero.
    """
    route = ["departureAirport", "arrivalAirport"]
    actual, scheduled = (F.unix_micros(stamp_instant(fl(f"departure.{which}"))) for which in ("actual", "scheduled"))
    delays = timed.select(
        fl("departureAirport").alias("departureAirport"),
        fl("arrivalAirport").alias("arrivalAirport"),
        iso_date(fl("originDate")).alias("day"),
        (actual - scheduled).cast("decimal(19,0)").alias("delay"),
    ).where(present("departureAirport") & present("arrivalAirport") & F.col("day").isNotNull() & F.col("delay").isNotNull())

    def whole(value: Column) -> Column:
        return value.cast("decimal(38,0)")

    days = delays.groupBy(*route, "day").agg(
        F.count("*").alias("n"), whole(F.sum("delay")).alias("s"), whole(F.sum(F.col("delay") * F.col("delay"))).alias("q")
    )
    before = Window.partitionBy(*route).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*route).orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    sums = [whole(F.sum(c).over(window)).alias(f"{c}{side}") for side, window in ((1, before), (2, after)) for c in ("n", "s", "q")]
    splits = days.select(*route, "day", *sums).where((F.col("n1") >= least) & (F.col("n2") >= least))

    def number(column: str | Column) -> Column:
        return (F.col(column) if isinstance(column, str) else column).cast("double")

    def squares(side: int) -> Column:
        """Squared distances from the side's mean, in seconds."""
        n, s, q = (F.col(f"{c}{side}") for c in "nsq")
        return number(whole(n * q) - whole(s * s)) / number(n) / F.lit(1e12)

    total = number("n1") + number("n2")
    apart = number(whole(F.col("n1") * F.col("s2")) - whole(F.col("n2") * F.col("s1"))) / F.lit(1e6)
    weighed = splits.select(
        *route,
        "day",
        (apart * apart / (number("n1") * number("n2") * total)).alias("gain"),
        (number("s1") / number("n1") / F.lit(1e6)).alias("before"),
        (number("s2") / number("n2") / F.lit(1e6)).alias("after"),
        total.cast("long").alias("delays"),
        ((squares(1) + squares(2)) / (total - 2)).alias("left"),
    ).where("gain > 0")
    # The earliest date wins a tie.
    best = F.max(F.struct("gain", (-F.unix_date("day")).alias("earliest"), "day", "before", "after", "delays", "left")).alias("best")
    return weighed.groupBy(*route).agg(best).select(
        *route,
        F.col("best.day").alias("shiftDate"),
        "best.before",
        "best.after",
        "best.delays",
        (F.col("best.gain") / F.nullif(F.col("best.left"), F.lit(0.0))).alias("strength"),
    )
