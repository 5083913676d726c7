"""Exact order statistics (medians, percentiles) per group without sorting whole groups.

A sort per group puts every value of a group into one task, which fails when
one well or file holds a large share of all cells. Instead:

1. ``percentile_approx`` (a mergeable sketch with partial aggregation) gives
   bounds ``lo`` and ``hi`` around the wanted quantile; its rank error is at
   most ``n / accuracy``, so the band between them contains the wanted ranks.
2. One pass counts the values below ``lo`` and inside the band, which checks
   that claim per group. A group where it fails falls back to the whole value
   range, so the answer is exact in every case.
3. Values inside the band are counted per distinct value (again partially
   aggregated), and a running sum over the few distinct band values finds the
   value at each wanted rank.

The bounds reach the values by broadcast, or by a salted join if there are very
many groups, so no step brings a large group's values into one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platelens.functions.joins import join_groups

RankFn = Callable[[Column], Column]


def order_statistics(df: DataFrame, keys: Sequence[str], value: str, quantile: float,
                     ranks: dict[str, RankFn], accuracy: int = 10000) -> DataFrame:
    """Values at given 1-based ascending ranks of the non-null ``value`` per group.

    ``ranks`` maps an output column to a function of the group's count ``n``
    returning the rank, which must lie near ``quantile * n``. Returns the keys,
    ``n`` and one column per rank.
    """
    keys = list(keys)
    v = F.col(value)
    values = df.select(*keys, v.alias("_v")).where(F.col("_v").isNotNull())
    delta = 4.0 / accuracy
    probs = [max(0.0, quantile - delta), min(1.0, quantile + delta)]
    sketch = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                       F.percentile_approx("_v", probs, accuracy).alias("_b"))
    sketch = sketch.select(*keys, "n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"))
    wanted = [fn(F.col("n")) for fn in ranks.values()]
    lowest = F.least(*wanted) if len(wanted) > 1 else wanted[0]
    highest = F.greatest(*wanted) if len(wanted) > 1 else wanted[0]
    check = (join_groups(values, sketch, keys)
             .groupBy(*keys, "n", "_lo", "_hi")
             .agg(F.count_if(F.col("_v") < F.col("_lo")).alias("_below"),
                  F.count_if(F.col("_v").between(F.col("_lo"), F.col("_hi"))).alias("_inside")))
    covered = (F.col("_below") < lowest) & (F.col("_below") + F.col("_inside") >= highest)
    bounds = check.select(
        *keys, "n",
        F.when(covered, F.col("_lo")).alias("_lo"),
        F.when(covered, F.col("_hi")).alias("_hi"),
        F.when(covered, F.col("_below")).otherwise(F.lit(0)).alias("_below"))
    in_band = (join_groups(values, bounds, keys)
               .where((F.col("_lo").isNull() | (F.col("_v") >= F.col("_lo")))
                      & (F.col("_hi").isNull() | (F.col("_v") <= F.col("_hi"))))
               .groupBy(*keys, "n", "_below", "_v").agg(F.count(F.lit(1)).alias("_c")))
    running = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = in_band.withColumn("_cum", F.col("_below") + F.sum("_c").over(running))
    return ranked.groupBy(*keys, "n").agg(*[
        F.min(F.when(F.col("_cum") >= fn(F.col("n")), F.col("_v"))).alias(name) for name, fn in ranks.items()
    ])


def exact_median(df: DataFrame, keys: Sequence[str], value: str, accuracy: int = 10000) -> DataFrame:
    """Exact median per group: the middle value, or the mean of the two middle values. Columns: keys, n, median."""
    stats = order_statistics(df, keys, value, 0.5, {
        "_m_lo": lambda n: F.floor((n + 1) / 2).cast("long"),
        "_m_hi": lambda n: F.floor(n / 2).cast("long") + 1,
    }, accuracy)
    return stats.select(*keys, "n", ((F.col("_m_lo") + F.col("_m_hi")) / 2.0).alias("median"))


def nearest_rank_percentile(df: DataFrame, keys: Sequence[str], value: str, percent: int,
                            accuracy: int = 10000) -> DataFrame:
    """Nearest-rank percentile: the smallest value with at least ``percent``% of values at or below it.

    The rank ``ceil(percent * n / 100)`` is computed in integers. Columns: keys, n, value.
    """
    stats = order_statistics(df, keys, value, percent / 100.0, {
        "value": lambda n: F.floor((F.lit(percent) * n + F.lit(99)) / F.lit(100)).cast("long"),
    }, accuracy)
    return stats.select(*keys, "n", "value")
