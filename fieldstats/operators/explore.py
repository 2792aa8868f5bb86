"""Dashboard statistics over the exploration rows.

Input rows use the exploration names (``Crop_Type``, ``Temperature_C``,
``Yield_Tons_ha``, ``Date``) as ``dashboard_rows`` gives them. Every
statistic is an aggregate on Spark; only its small result is ever read, and
nothing is computed on a sample unless the statistic is a sample.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldstats import schema as S
from fieldstats.functions.means import comparable_mean, join_parts, rounded_mean, unit_parts, units_rest
from fieldstats.functions.timeparts import (
    as_date,
    month_start,
    period_end,
    utc_date,
    utc_midnight,
)
from fieldstats.operators.quantiles import approx_quantiles, exact_quantiles

QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ("Q1", "Median", "Q3")

# Variables of the correlation matrix, in display order.
CORRELATION_VARIABLES = (S.RAIN, S.D_TEMP, S.HUMIDITY, S.PH, S.NPK, S.D_YIELD)


def filter_members(
    df: DataFrame,
    crops: Sequence[str] | None = None,
    regions: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows whose crop and region are chosen; an empty choice keeps all.

    Matching is exact. ``isin`` on a bare column is pushed to the Parquet
    scan as an ``In`` filter.
    """
    out = df
    if crops:
        out = out.filter(F.col(S.D_CROP).isin(list(crops)))
    if regions:
        out = out.filter(F.col(S.REGION).isin(list(regions)))
    return out


def filter_date_range(
    df: DataFrame,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    whole_end_day: bool = True,
    column: str = S.D_DATE,
) -> DataFrame:
    """Keep rows from ``start`` 00:00 UTC through the whole ``end`` day.

    Skipped unless both dates are given. With ``whole_end_day`` false the
    upper bound is ``end`` 00:00 inclusive (the older, end-exclusive behaviour).
    Bounds are instants, so the filter is pushed to the scan.
    """
    start, end = as_date(start), as_date(end)
    if start is None or end is None:
        return df
    lower = F.col(column) >= F.lit(utc_midnight(start))
    if whole_end_day:
        upper = F.col(column) < F.lit(utc_midnight(end + dt.timedelta(days=1)))
    else:
        upper = F.col(column) <= F.lit(utc_midnight(end))
    return df.filter(lower & upper)


def apply_filters(
    df: DataFrame,
    crops: Sequence[str] | None = None,
    regions: Sequence[str] | None = None,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    whole_end_day: bool = True,
) -> DataFrame:
    return filter_date_range(filter_members(df, crops, regions), start, end, whole_end_day)


def kpi_summary(df: DataFrame) -> DataFrame:
    """Row count and rounded means; one row of zeros when nothing is left."""
    return df.agg(
        F.count("*").alias("Records"),
        F.coalesce(rounded_mean(S.D_YIELD, 2), F.lit(0.0)).alias("Avg_Yield"),
        F.coalesce(rounded_mean(S.D_TEMP, 1), F.lit(0.0)).alias("Avg_Temperature"),
        F.coalesce(rounded_mean(F.col(S.NPK).cast("double"), 0), F.lit(0.0)).alias("Avg_NPK"),
    )


def kpi_leaders(df: DataFrame) -> DataFrame:
    """Row count, mean yield, and the crop and region with the best mean.

    One pass with GROUPING SETS ((crop), (region), ()), then a global
    aggregate over that small result picks each leader. Means are compared by
    their exact sums, so equal ones go to the smallest value in any row order.
    Empty input gives Records 0 and nulls.
    """
    low, middle, high = unit_parts(F.col(S.D_YIELD))
    exact = comparable_mean(join_parts(F.sum(low), F.sum(middle), F.sum(high)), F.sum(units_rest(F.col(S.D_YIELD))), F.count(S.D_YIELD))
    rows = df.select(S.D_CROP, S.REGION, S.D_YIELD)
    sets = rows.groupingSets(
        [[S.D_CROP], [S.REGION], []], S.D_CROP, S.REGION
    ).agg(
        F.count("*").alias("_n"),
        F.avg(S.D_YIELD).alias("_mean"),
        exact.alias("_exact"),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id bits: crop is the high bit, region the low bit.
    by_crop = F.col("_gid") == 1
    by_region = F.col("_gid") == 2
    overall = F.col("_gid") == 3

    def leader(key: str, chosen: Column) -> Column:
        rank = F.struct(-F.col("_exact"), F.col(key))
        return F.min_by(F.when(chosen, F.col(key)), F.when(chosen & F.col("_exact").isNotNull(), rank))

    return sets.agg(
        F.coalesce(F.max(F.when(overall, F.col("_n"))), F.lit(0)).cast("long").alias("Records"),
        F.max(F.when(overall, F.col("_mean"))).alias("Avg_Yield"),
        leader(S.D_CROP, by_crop).alias("Best_Crop"),
        leader(S.REGION, by_region).alias("Best_Region"),
    )


def distinct_values(df: DataFrame, columns: Sequence[str] = (S.D_CROP, S.REGION)) -> DataFrame:
    """Distinct values of each column, as (column_name, value) rows."""
    long = df.select(*columns).unpivot([], list(columns), "column_name", "value")
    return long.distinct().orderBy("column_name", "value")


def date_bounds(df: DataFrame, column: str = S.D_DATE) -> DataFrame:
    """UTC calendar dates of the earliest and latest timestamp."""
    out = df.agg(F.min(column).alias("_lo"), F.max(column).alias("_hi"))
    return out.select(utc_date(F.col("_lo")).alias("first_date"), utc_date(F.col("_hi")).alias("last_date"))


def yield_timeline(df: DataFrame, period: str = "W") -> DataFrame:
    """Rows and mean yield per (period end, crop)."""
    labelled = df.select(period_end(F.col(S.D_DATE), period).alias("period_end"), S.D_CROP, S.D_YIELD)
    out = labelled.groupBy("period_end", S.D_CROP).agg(
        F.count("*").alias("Records"), F.avg(S.D_YIELD).alias("Avg_Yield")
    )
    return out.orderBy("period_end", F.asc_nulls_first(S.D_CROP))


def yield_box_stats(df: DataFrame) -> DataFrame:
    """Exact min, quartiles and max of yield per crop over every row."""
    out = exact_quantiles(df, S.D_CROP, S.D_YIELD, QUARTILES, QUARTILE_NAMES)
    return out.orderBy(F.asc_nulls_first(S.D_CROP))


def yield_box_stats_approx(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per crop (rank error at most n / accuracy)."""
    out = approx_quantiles(df, S.D_CROP, S.D_YIELD, QUARTILES, QUARTILE_NAMES, accuracy)
    return out.orderBy(F.asc_nulls_first(S.D_CROP))


def correlation_matrix(df: DataFrame, variables: Sequence[str] = CORRELATION_VARIABLES) -> DataFrame:
    """Pearson r for every ordered pair, in one aggregate pass.

    r = covar_samp / (stddev_samp * stddev_samp), null (no error) when a
    variance is zero or there are fewer than two rows. The diagonal is 1
    exactly and rounding noise is clamped to [-1, 1].
    """
    names = list(variables)
    cols = {v: F.col(v).cast("double") for v in names}
    aggs = []
    for i, x in enumerate(names):
        aggs.append(F.var_samp(cols[x]).alias(f"_var_{i}"))
        for j in range(i + 1, len(names)):
            y = names[j]
            r = F.try_divide(
                F.covar_samp(cols[x], cols[y]),
                F.stddev_samp(cols[x]) * F.stddev_samp(cols[y]),
            )
            aggs.append(r.alias(f"_r_{i}_{j}"))
    wide = df.agg(*aggs)
    cells = []
    for i, x in enumerate(names):
        for j, y in enumerate(names):
            if i == j:
                r = F.when(F.col(f"_var_{i}") > 0, F.lit(1.0))
            else:
                a, b = min(i, j), max(i, j)
                raw = F.col(f"_r_{a}_{b}")
                r = F.when(raw.isNotNull() & ~F.isnan(raw), F.least(F.greatest(raw, F.lit(-1.0)), F.lit(1.0)))
            cells.append(F.struct(F.lit(x).alias("var_x"), F.lit(y).alias("var_y"), r.cast("double").alias("r")))
    return wide.select(F.inline(F.array(*cells)))


def yield_histogram(df: DataFrame, bins: int = 25, column: str = S.D_YIELD) -> DataFrame:
    """Row counts in ``bins`` equal-width bins between the min and max value.

    The bounds are a scalar subquery (one small aggregate), not a join; the
    maximum falls in the last bin and equal bounds put everything in bin 1.
    """
    values = df.select(F.col(column).alias("_v")).filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
    bounds = values.agg(F.struct(F.min("_v").alias("lo"), F.max("_v").alias("hi"))).scalar()
    lo, hi = bounds["lo"], bounds["hi"]
    width = (hi - lo) / F.lit(float(bins))
    raw_bin = F.floor((F.col("_v") - lo) / width) + 1
    binned = values.select(
        F.when(hi > lo, F.least(raw_bin, F.lit(bins))).otherwise(F.lit(1)).cast("int").alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count("*").alias("Records"))
    return counts.select(
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("bin_start"),
        (lo + F.col("bin") * width).alias("bin_end"),
        "Records",
    ).orderBy("bin")


def kpi_period_change(df: DataFrame) -> DataFrame:
    """Monthly means with the change from the calendar month just before.

    The lag runs over the monthly aggregate (one row per month), never over
    raw rows. A month whose predecessor has no rows gets null changes.
    """
    monthly = df.groupBy(month_start(F.col(S.D_DATE)).alias("month")).agg(
        F.avg(S.D_YIELD).alias("Avg_Yield"),
        F.avg(S.D_TEMP).alias("Avg_Temperature"),
        F.avg(F.col(S.NPK).cast("double")).alias("Avg_NPK"),
    )
    w = Window.orderBy("month")
    prev_month = F.lag("month").over(w)
    adjacent = prev_month == F.add_months(F.col("month"), -1)

    def prev(c: str) -> Column:
        return F.when(adjacent, F.lag(c).over(w))

    with_prev = monthly.select(
        "month",
        "Avg_Yield",
        "Avg_Temperature",
        "Avg_NPK",
        prev("Avg_Yield").alias("_py"),
        prev("Avg_Temperature").alias("_pt"),
        prev("Avg_NPK").alias("_pn"),
    )
    return with_prev.select(
        "month",
        "Avg_Yield",
        F.try_divide(F.lit(100.0) * (F.col("Avg_Yield") - F.col("_py")), F.col("_py")).alias(
            "Yield_Change_Pct"
        ),
        "Avg_Temperature",
        (F.col("Avg_Temperature") - F.col("_pt")).alias("Temperature_Change"),
        "Avg_NPK",
        (F.col("Avg_NPK") - F.col("_pn")).alias("NPK_Change"),
    ).orderBy("month")


def latest_records(df: DataFrame, n: int = 6) -> DataFrame:
    """The ``n`` most recent rows (a top-k), listed oldest first."""
    newest = df.orderBy(
        F.desc_nulls_last(S.D_DATE), F.desc_nulls_last(S.RECORD_ID), F.desc_nulls_last(S.D_YIELD)
    ).limit(n)
    out = newest.select(S.D_DATE, S.D_CROP, S.REGION, S.D_YIELD, S.RECORD_ID)
    return out.orderBy(S.D_DATE, S.RECORD_ID, S.D_YIELD).drop(S.RECORD_ID)


def scatter_points(sampled: DataFrame) -> DataFrame:
    """Rainfall, yield and crop of already-capped rows."""
    return sampled.select(S.RAIN, S.D_YIELD, S.D_CROP)
