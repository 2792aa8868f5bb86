"""Exact and approximate quantiles per group.

Exact quantiles are found by bracketed selection. A first pass takes a sketch of
each group, which gives two values close around every wanted quantile. A second
pass counts the rows outside these brackets and the values inside them, with
map-side combination. What is sorted are only the values inside, less than a
hundredth of a large group, so no group is ever gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranks in the sketch are right to within a group's size divided by this.
SKETCH_ACCURACY = 10_000


def exact_quantiles(
    df: DataFrame,
    group: str,
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Per group: Records, Min, Max and the linearly interpolated quantiles.

    The p-quantile of n sorted values is the value at 0-based position
    p * (n - 1), interpolated between its two neighbours. ``probs`` ascend. Null
    values are left out; a group with no value gets null statistics.
    """
    rows = df.select(F.col(group).alias("_g"), F.col(value).alias("_v"))
    # Three times the sketch's error covers both neighbours of a position.
    margin = 3 / accuracy
    wanted = [min(max(p + side, 0.0), 1.0) for p in probs for side in (-margin, margin)]
    stats = rows.groupBy("_g").agg(
        F.count("*").alias("Records"), F.count("_v").alias("_n"), F.min("_v").alias("Min"), F.max("_v").alias("Max"),
        F.percentile_approx("_v", wanted, accuracy).alias("_near"),
    )
    # Only groups larger than the sketch need brackets, so these are few and go to
    # every task. Joined by shuffle, all rows of a large group would meet in one.
    brackets = stats.where(F.col("_n") > accuracy).select(
        F.col("_g").alias("_bg"), F.lit(True).alias("_large"),
        *(F.col("_near")[2 * i].alias(f"_from{i}") for i in range(len(probs))), *(F.col("_near")[2 * i + 1].alias(f"_to{i}") for i in range(len(probs)))
    )

    # A row's place is the last bracket that begins at or below it. Inside the
    # bracket its value is kept, beyond it only counted.
    placed = rows.where(F.col("_v").isNotNull()).join(F.broadcast(brackets), F.col("_g").eqNullSafe(F.col("_bg")), "left")
    place = sum(F.coalesce(F.col("_v") >= F.col(f"_from{i}"), F.lit(False)).cast("int") for i in range(len(probs)))
    inside = F.col("_large").isNull()
    for i in range(len(probs)):
        inside = inside | F.col("_v").between(F.col(f"_from{i}"), F.col(f"_to{i}"))
    counts = placed.groupBy("_g", place.alias("_place"), F.when(inside, F.col("_v")).alias("_v")).agg(F.count("*").alias("_c"))
    ascending = Window.partitionBy("_g").orderBy("_place", F.asc_nulls_last("_v"))
    ranked = counts.withColumn("_end", F.sum("_c").over(ascending.rowsBetween(Window.unboundedPreceding, 0)))
    sized = ranked.withColumn("_n", F.sum("_c").over(Window.partitionBy("_g")))

    def at(position: Column) -> Column:
        return F.max(F.when((position >= F.col("_end") - F.col("_c")) & (position < F.col("_end")), F.col("_v")))

    found = []
    for p, name in zip(probs, names):
        position = F.lit(p) * (F.col("_n") - 1)
        found += [at(F.floor(position)).alias(f"_low_{name}"), at(F.ceil(position)).alias(f"_high_{name}")]
    ends = sized.groupBy(F.col("_g").alias("_eg")).agg(*found)

    def quantile(p: float, name: str) -> Column:
        position = F.lit(p) * (F.col("_n") - 1)
        low, high = F.col(f"_low_{name}"), F.col(f"_high_{name}")
        # The same arithmetic as Spark's percentile, so values agree to the last bit.
        between = (F.ceil(position) - position) * low + (position - F.floor(position)) * high
        return F.when(F.ceil(position) == F.floor(position), low).otherwise(between).alias(name)

    out = stats.join(ends, F.col("_g").eqNullSafe(F.col("_eg")), "left")
    return out.select(F.col("_g").alias(group), "Records", "Min", *(quantile(p, n) for p, n in zip(probs, names)), "Max")


def approx_quantiles(
    df: DataFrame,
    group: str,
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10000,
) -> DataFrame:
    """Per group: exact Records, Min and Max, approximate quantiles.

    ``percentile_approx`` keeps a mergeable sketch per group (partial
    aggregation, bounded memory); each answer is a value of the group whose
    rank is within n / accuracy of the exact rank.
    """
    q = F.percentile_approx(value, list(probs), accuracy)
    agg = df.groupBy(group).agg(
        F.count("*").alias("Records"),
        F.min(value).alias("Min"),
        q.alias("_q"),
        F.max(value).alias("Max"),
    )
    return agg.select(
        group, "Records", "Min", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)], "Max"
    )
