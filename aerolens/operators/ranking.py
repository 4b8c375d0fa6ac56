"""Counting and ranking.

Counts are ``groupBy().count()``: a partial hash aggregate before the shuffle and
a final one after it, so a hot key (one airport on a tenth of all records, one
airline on a quarter) is combined on the map side and never lands in one task
as raw rows.  Ties are always broken by the key, ascending in binary order, so
every ranking is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolens.functions.columns import present


def count_present(df: DataFrame, key: str, value: Column | None = None) -> DataFrame:
    """Rows per distinct non-empty value of ``key`` as ``(key, count)``."""
    value = F.col(key) if value is None else value
    return df.select(value.alias(key)).where(present(key)).groupBy(key).count()


def largest_first(counts: DataFrame, key: str | Sequence[str], count: str = "count") -> DataFrame:
    """Sort by count descending, then key ascending."""
    keys = [key] if isinstance(key, str) else list(key)
    return counts.orderBy(F.col(count).desc(), *[F.col(k).asc() for k in keys])


def top_n(counts: DataFrame, n: int, key: str, count: str = "count") -> DataFrame:
    """The first ``n`` rows by count descending then key; planned as a single top-k."""
    if n < 0:
        raise ValueError("n must not be negative")
    return largest_first(counts, key, count).limit(n)


def top_k_per_group(
    counts: DataFrame, group: str | Sequence[str], key: str, k: int, count: str = "count", rank: str = "rank"
) -> DataFrame:
    """Within each group, ranks 1..k by count descending then key ascending.

    Spark plans ``row_number() <= k`` over this window as a group limit, so each
    task keeps only k rows per group before the exchange.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(F.col(count).desc(), F.col(key).asc())
    return counts.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def argmax_per_group(
    counts: DataFrame, group: str | Sequence[str], key: str, count: str = "count"
) -> DataFrame:
    """For each group, the key with the largest count; the smallest key wins a tie.

    Written as ``min(struct(-count, key))``: an ordinary aggregate with a partial
    step, so no group is ever sorted or buffered whole.
    """
    groups = [group] if isinstance(group, str) else list(group)
    best = F.min(F.struct((-F.col(count)).alias("neg"), F.col(key).alias("key"))).alias("best")
    return counts.groupBy(*groups).agg(best).select(
        *groups,
        F.col("best.key").alias(key),
        (-F.col("best.neg")).alias(count),
    )
