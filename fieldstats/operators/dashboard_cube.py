"""A daily pre-aggregate of the dashboard rows for interactive use.

Every dashboard statistic that needs only counts and sums (KPIs, leaders,
trends, month-on-month change, filter choices, date bounds, the region map)
can be answered from one row per (UTC day, crop, region). That table is
small whatever the data volume (days x crops x regions), so filter changes
read kilobytes instead of scanning the observations. Sums are kept as
exact 21-bit part-sums of micro-units (see ``functions.means``), so rounded
means are exact; unrounded means are one division of the exact total.

Only whole-day date filters can be answered from the cube; a filter that
stops at 00:00 of the end day needs the rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldstats import schema as S
from fieldstats.functions.means import comparable_mean, join_parts, round_units_mean, unit_parts, units_rest
from fieldstats.functions.timeparts import as_date, utc_date, week_ending_sunday

DAY = "day"
MEASURES = {"y": S.D_YIELD, "t": S.D_TEMP, "k": S.NPK}


def daily_cube(rows: DataFrame) -> DataFrame:
    """One row per (UTC day, crop, region) with counts and exact sums."""
    aggs = [
        F.count("*").alias("records"),
        F.min(S.D_DATE).alias("first_at"),
        F.max(S.D_DATE).alias("last_at"),
    ]
    for short, column in MEASURES.items():
        value = F.col(column).cast("double")
        low, middle, high = unit_parts(value)
        aggs += [
            F.sum(low).alias(f"{short}_p0"),
            F.sum(middle).alias(f"{short}_p1"),
            F.sum(high).alias(f"{short}_p2"),
            F.sum(units_rest(value)).alias(f"{short}_rest"),
            F.count(value).alias(f"{short}_n"),
        ]
    keyed = rows.withColumn(DAY, utc_date(F.col(S.D_DATE)))
    return keyed.groupBy(DAY, S.D_CROP, S.REGION).agg(*aggs)


def _total(short: str) -> Column:
    return join_parts(F.sum(f"{short}_p0"), F.sum(f"{short}_p1"), F.sum(f"{short}_p2"))


def _mean(short: str) -> Column:
    """Unrounded mean: the exact total divided once, as a double."""
    n = F.sum(f"{short}_n")
    return F.when(n > 0, (_total(short).cast("double") / F.lit(1_000_000.0) + F.sum(f"{short}_rest")) / n)


def _rounded(short: str, decimals: int) -> Column:
    return round_units_mean(_total(short), F.sum(f"{short}_rest"), F.sum(f"{short}_n"), decimals)


def filter_cube(
    cube: DataFrame,
    crops: Sequence[str] | None = None,
    regions: Sequence[str] | None = None,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
) -> DataFrame:
    """Member filters and a whole-day date range (skipped unless both dates)."""
    out = cube
    if crops:
        out = out.filter(F.col(S.D_CROP).isin(list(crops)))
    if regions:
        out = out.filter(F.col(S.REGION).isin(list(regions)))
    start, end = as_date(start), as_date(end)
    if start is not None and end is not None:
        out = out.filter(F.col(DAY).between(F.lit(start), F.lit(end)))
    return out


def kpi_summary(cube: DataFrame) -> DataFrame:
    """Rows and rounded means (yield 2, temperature 1, NPK 0 decimals)."""
    return cube.agg(
        F.coalesce(F.sum("records"), F.lit(0)).cast("long").alias("Records"),
        F.coalesce(_rounded("y", 2), F.lit(0.0)).alias("Avg_Yield"),
        F.coalesce(_rounded("t", 1), F.lit(0.0)).alias("Avg_Temperature"),
        F.coalesce(_rounded("k", 0), F.lit(0.0)).alias("Avg_NPK"),
    )


def kpi_leaders(cube: DataFrame) -> DataFrame:
    """Rows, mean yield, and the crop and region with the best mean yield."""

    def leader(key: str) -> DataFrame:
        means = cube.groupBy(key).agg(comparable_mean(_total("y"), F.sum("y_rest"), F.sum("y_n")).alias("_m"))
        rank = F.struct(-F.col("_m"), F.col(key))
        return means.agg(F.min_by(F.col(key), F.when(F.col("_m").isNotNull(), rank)).alias(key))

    overall = cube.agg(
        F.coalesce(F.sum("records"), F.lit(0)).cast("long").alias("Records"),
        _mean("y").alias("Avg_Yield"),
    )
    crop = leader(S.D_CROP).select(F.col(S.D_CROP).alias("Best_Crop")).scalar()
    region = leader(S.REGION).select(F.col(S.REGION).alias("Best_Region")).scalar()
    return overall.select("Records", "Avg_Yield", crop.alias("Best_Crop"), region.alias("Best_Region"))


def _period_end(day: Column, period: str) -> Column:
    if period == "D":
        return day
    if period == "W":
        return week_ending_sunday(day)
    if period == "M":
        return F.last_day(day)
    raise ValueError(f"period must be D, W or M, not {period!r}")


def yield_timeline(cube: DataFrame, period: str = "W") -> DataFrame:
    """Rows and mean yield per (period end, crop)."""
    out = cube.groupBy(_period_end(F.col(DAY), period).alias("period_end"), S.D_CROP).agg(
        F.sum("records").cast("long").alias("Records"), _mean("y").alias("Avg_Yield")
    )
    return out.orderBy("period_end", F.asc_nulls_first(S.D_CROP))


def kpi_period_change(cube: DataFrame) -> DataFrame:
    """Monthly means with the change from the calendar month just before."""
    monthly = cube.groupBy(F.trunc(F.col(DAY), "month").alias("month")).agg(
        _mean("y").alias("Avg_Yield"), _mean("t").alias("Avg_Temperature"), _mean("k").alias("Avg_NPK")
    )
    w = Window.orderBy("month")
    adjacent = F.lag("month").over(w) == F.add_months(F.col("month"), -1)

    def prev(c: str) -> Column:
        return F.when(adjacent, F.lag(c).over(w))

    return monthly.select(
        "month",
        "Avg_Yield",
        F.try_divide(F.lit(100.0) * (F.col("Avg_Yield") - prev("Avg_Yield")), prev("Avg_Yield")).alias(
            "Yield_Change_Pct"
        ),
        "Avg_Temperature",
        (F.col("Avg_Temperature") - prev("Avg_Temperature")).alias("Temperature_Change"),
        "Avg_NPK",
        (F.col("Avg_NPK") - prev("Avg_NPK")).alias("NPK_Change"),
    ).orderBy("month")


def distinct_values(cube: DataFrame) -> DataFrame:
    long = cube.select(S.D_CROP, S.REGION).unpivot([], [S.D_CROP, S.REGION], "column_name", "value")
    return long.distinct().orderBy("column_name", "value")


def date_bounds(cube: DataFrame) -> DataFrame:
    out = cube.agg(F.min("first_at").alias("_lo"), F.max("last_at").alias("_hi"))
    return out.select(utc_date(F.col("_lo")).alias("first_date"), utc_date(F.col("_hi")).alias("last_date"))


def region_yields(cube: DataFrame) -> DataFrame:
    """Rows and mean yield per region (the map's numbers, before coordinates)."""
    return cube.groupBy(S.REGION).agg(
        F.sum("records").cast("long").alias("Records"), _mean("y").alias("Avg_Yield")
    )


def overview(cube: DataFrame) -> DataFrame:
    """Rows and mean yield, temperature and NPK in all, per crop, region and
    month, and per week and crop. Without rows only the total is returned."""
    figures = [F.coalesce(F.sum("records"), F.lit(0)).cast("long").alias("Records")]
    figures += [_mean(short).alias(name) for short, name in (("y", "Avg_Yield"), ("t", "Avg_Temperature"), ("k", "Avg_NPK"))]
    no_period, no_text = F.lit(None).cast("date"), F.lit(None).cast("string")
    keys = {
        "total": (no_period, no_text, no_text),
        "crop": (no_period, F.col(S.D_CROP), no_text),
        "region": (no_period, no_text, F.col(S.REGION)),
        "month": (F.trunc(F.col(DAY), "month").cast("date"), no_text, no_text),
        "trend": (_period_end(F.col(DAY), "W").cast("date"), F.col(S.D_CROP), no_text),
    }
    views = []
    for view, (period, crop, region) in keys.items():
        named = cube.withColumns({"_period": period, "_crop": crop, "_region": region})
        grouped = named.agg(*figures) if view == "total" else named.groupBy("_period", "_crop", "_region").agg(*figures)
        own = (no_period, no_text, no_text) if view == "total" else ("_period", "_crop", "_region")
        period, crop, region = (F.col(c) if isinstance(c, str) else c for c in own)
        means = [F.coalesce(n, F.lit(0.0)).alias(n) for n in ("Avg_Yield", "Avg_Temperature", "Avg_NPK")]
        views.append(grouped.select(
            F.lit(view).alias("view"), period.alias("period"), crop.alias(S.D_CROP), region.alias(S.REGION), "Records", *means
        ))
    return reduce(DataFrame.unionByName, views)
