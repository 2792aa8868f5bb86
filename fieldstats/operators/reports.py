"""The ten fixed yield reports, plus report 7 as its title describes it.

Reports run on landed rows as they are: repeated rows count each time, group
keys compare exactly as stored (variants and null are their own groups).
``Avg_Yield`` is the mean yield rounded to 2 decimals, half away from zero,
and the sort uses the rounded value with NaN above numbers and null last;
ties go to the keys ascending, null first, so limits are deterministic.

Every report is a hash aggregate with map-side partial aggregation; the
shuffled data is one row per group per task, and sorting touches only the
small aggregated result (or a top-k for the limited reports).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldstats import schema as S
from fieldstats.functions.flags import flag_expression
from fieldstats.functions.means import PART_BITS, rounded_mean, unit_parts, units_rest
from fieldstats.session import fresh_folder

AVG = "Avg_Yield"
TOTAL = "Total_Records"


def _mean_yield(decimals: int = 2) -> Column:
    return rounded_mean(S.YIELD, decimals).alias(AVG)


def _by_mean(keys: list[str]) -> list[Column]:
    return [F.desc_nulls_last(AVG)] + [F.asc_nulls_first(k) for k in keys]


def mean_yield_report(df: DataFrame, keys: list[str], with_count: bool = False) -> DataFrame:
    """Rounded mean yield per group of ``keys``, highest first."""
    aggs = ([F.count("*").alias(TOTAL)] if with_count else []) + [_mean_yield()]
    return df.groupBy(*keys).agg(*aggs).orderBy(*_by_mean(keys))


def _with_flag(df: DataFrame, flag: str) -> DataFrame:
    return df.withColumn(flag, flag_expression(df, flag))


def avg_yield_by_crop(df: DataFrame) -> DataFrame:
    """Report 1: mean yield per crop."""
    return mean_yield_report(df.select(S.CROP, S.YIELD), [S.CROP])


def avg_yield_by_region(df: DataFrame) -> DataFrame:
    """Report 2: mean yield per region."""
    return mean_yield_report(df.select(S.REGION, S.YIELD), [S.REGION])


def avg_yield_by_weather(df: DataFrame) -> DataFrame:
    """Report 3: mean yield per weather condition."""
    return mean_yield_report(df.select(S.WEATHER, S.YIELD), [S.WEATHER])


def fertilizer_effect(df: DataFrame) -> DataFrame:
    """Report 4: rows and mean yield with and without fertilizer."""
    rows = _with_flag(df.select(S.FERT, S.YIELD), S.FERT)
    return mean_yield_report(rows, [S.FERT], with_count=True)


def irrigation_effect(df: DataFrame) -> DataFrame:
    """Report 5: rows and mean yield with and without irrigation."""
    rows = _with_flag(df.select(S.IRR, S.YIELD), S.IRR)
    return mean_yield_report(rows, [S.IRR], with_count=True)


def top_yield_records(df: DataFrame, n: int = 10) -> DataFrame:
    """Report 6: the ``n`` highest-yield rows, unrounded (a top-k, not a sort)."""
    cols = [S.CROP, S.REGION, S.WEATHER, S.YIELD]
    order = [F.desc_nulls_last(S.YIELD)] + [F.asc_nulls_first(c) for c in cols[:3]]
    return df.select(*cols).orderBy(*order).limit(n)


def top_crop_region_pairs(df: DataFrame, n: int = 10) -> DataFrame:
    """Report 7 as written: the ``n`` best (crop, region) pairs overall."""
    keys = [S.CROP, S.REGION]
    return mean_yield_report(df.select(*keys, S.YIELD), keys).limit(n)


def best_crop_per_region(df: DataFrame) -> DataFrame:
    """Report 7 as titled: the best crop in each region.

    The window runs over the aggregated (region, crop) table, partitioned by
    region, never over raw rows.
    """
    pairs = df.groupBy(S.REGION, S.CROP).agg(_mean_yield())
    rank = Window.partitionBy(S.REGION).orderBy(F.desc_nulls_last(AVG), F.asc_nulls_first(S.CROP))
    best = pairs.withColumn("_rank", F.row_number().over(rank)).filter(F.col("_rank") == 1)
    return best.select(S.REGION, S.CROP, AVG).orderBy(F.asc_nulls_first(S.REGION))


def climate_by_crop(df: DataFrame) -> DataFrame:
    """Report 8: mean temperature and rainfall per crop, warmest first."""
    out = df.groupBy(S.CROP).agg(
        rounded_mean(S.TEMP, 2).alias("Avg_Temperature"),
        rounded_mean(S.RAIN, 2).alias("Avg_Rainfall"),
    )
    return out.orderBy(F.desc_nulls_last("Avg_Temperature"), F.asc_nulls_first(S.CROP))


def records_by_weather(df: DataFrame) -> DataFrame:
    """Report 9: rows per weather condition, most first."""
    out = df.groupBy(S.WEATHER).agg(F.count("*").alias(TOTAL))
    return out.orderBy(F.desc(TOTAL), F.asc_nulls_first(S.WEATHER))


def weather_fertilizer_effect(df: DataFrame) -> DataFrame:
    """Report 10: mean yield per weather condition and fertilizer use."""
    rows = _with_flag(df.select(S.WEATHER, S.FERT, S.YIELD), S.FERT)
    return mean_yield_report(rows, [S.WEATHER, S.FERT])


# --- the same reports as Spark SQL over registered views ---------------------

REPORT_VIEW = "crop_data"
CUBE_VIEW = "crop_data_cube"


def report_cube(df: DataFrame) -> DataFrame:
    """One row per (crop, region, weather, fertilizer, irrigation) cell.

    Each cell holds its row count and, for yield, temperature and rainfall,
    the exact sum in parts, its rest and the count of values (see ``means``). Every grouped report is a re-aggregation of these cells, so the ten
    reports need one scan for the cells plus one top-k scan for report 6.
    """
    measures = {"y": S.YIELD, "t": S.TEMP, "r": S.RAIN}
    aggs = [F.count("*").alias("rows")]
    for short, column in measures.items():
        low, middle, high = unit_parts(F.col(column))
        aggs += [
            F.sum(low).alias(f"{short}_p0"),
            F.sum(middle).alias(f"{short}_p1"),
            F.sum(high).alias(f"{short}_p2"),
            F.sum(units_rest(F.col(column))).alias(f"{short}_rest"),
            F.count(column).alias(f"{short}_n"),
        ]
    keys = [
        F.col(S.CROP),
        F.col(S.REGION),
        F.col(S.WEATHER),
        flag_expression(df, S.FERT).alias(S.FERT),
        flag_expression(df, S.IRR).alias(S.IRR),
    ]
    return df.groupBy(*keys).agg(*aggs)


def _cube_mean(short: str, decimals: int = 2) -> str:
    """Rounded mean of a measure re-aggregated from cube cells (see ``means``)."""
    wide = "DECIMAL(38,0)"
    total = (
        f"(CAST(SUM({short}_p0) AS {wide}) + CAST(SUM({short}_p1) AS {wide}) * {1 << PART_BITS} "
        f"+ CAST(SUM({short}_p2) AS {wide}) * {1 << (2 * PART_BITS)})"
    )
    step = f"(CAST(SUM({short}_n) AS {wide}) * {10 ** (6 - decimals)})"
    return (
        f"CASE WHEN SUM({short}_n) = 0 THEN NULL "
        f"WHEN SUM({short}_rest) <> 0 THEN "
        f"ROUND((CAST({total} AS DOUBLE) / 1e6 + SUM({short}_rest)) / SUM({short}_n), {decimals}) "
        f"ELSE CAST(sign({total}) * ((abs({total}) * 2 + {step}) div ({step} * 2)) "
        f"/ {10 ** decimals}.0 AS DOUBLE) END"
    )


_Y = _cube_mean("y")

# (number, title, query, order, limit) in Spark SQL. Report 6 lists rows, so
# it reads the row view; the others re-aggregate the cube view.
SPARK_SQL_REPORTS = (
    (1, "Average yield by crop",
     f"SELECT Crop, {_Y} AS Avg_Yield FROM {CUBE_VIEW} GROUP BY Crop",
     "Avg_Yield DESC NULLS LAST, Crop ASC NULLS FIRST", None),
    (2, "Average yield by region",
     f"SELECT Region, {_Y} AS Avg_Yield FROM {CUBE_VIEW} GROUP BY Region",
     "Avg_Yield DESC NULLS LAST, Region ASC NULLS FIRST", None),
    (3, "Average yield by weather",
     f"SELECT Weather_Condition, {_Y} AS Avg_Yield FROM {CUBE_VIEW} GROUP BY Weather_Condition",
     "Avg_Yield DESC NULLS LAST, Weather_Condition ASC NULLS FIRST", None),
    (4, "Effect of fertilizer on yield",
     f"SELECT Fertilizer_Used, SUM(rows) AS Total_Records, {_Y} AS Avg_Yield "
     f"FROM {CUBE_VIEW} GROUP BY Fertilizer_Used",
     "Avg_Yield DESC NULLS LAST, Fertilizer_Used ASC", None),
    (5, "Effect of irrigation on yield",
     f"SELECT Irrigation_Used, SUM(rows) AS Total_Records, {_Y} AS Avg_Yield "
     f"FROM {CUBE_VIEW} GROUP BY Irrigation_Used",
     "Avg_Yield DESC NULLS LAST, Irrigation_Used ASC", None),
    (6, "Top 10 highest yield records",
     f"SELECT Crop, Region, Weather_Condition, Yield_tons_per_hectare FROM {REPORT_VIEW}",
     "Yield_tons_per_hectare DESC NULLS LAST, Crop ASC NULLS FIRST, "
     "Region ASC NULLS FIRST, Weather_Condition ASC NULLS FIRST", 10),
    (7, "Best crop and region pairs",
     f"SELECT Crop, Region, {_Y} AS Avg_Yield FROM {CUBE_VIEW} GROUP BY Crop, Region",
     "Avg_Yield DESC NULLS LAST, Crop ASC NULLS FIRST, Region ASC NULLS FIRST", 10),
    (8, "Climate by crop",
     f"SELECT Crop, {_cube_mean('t')} AS Avg_Temperature, {_cube_mean('r')} AS Avg_Rainfall "
     f"FROM {CUBE_VIEW} GROUP BY Crop",
     "Avg_Temperature DESC NULLS LAST, Crop ASC NULLS FIRST", None),
    (9, "Records by weather",
     f"SELECT Weather_Condition, SUM(rows) AS Total_Records FROM {CUBE_VIEW} GROUP BY Weather_Condition",
     "Total_Records DESC, Weather_Condition ASC NULLS FIRST", None),
    (10, "Weather and fertilizer effect",
     f"SELECT Weather_Condition, Fertilizer_Used, {_Y} AS Avg_Yield "
     f"FROM {CUBE_VIEW} GROUP BY Weather_Condition, Fertilizer_Used",
     "Avg_Yield DESC NULLS LAST, Weather_Condition ASC NULLS FIRST, Fertilizer_Used ASC", None),
)


def report_sql(number: int, view: str = REPORT_VIEW, cube_view: str = CUBE_VIEW) -> str:
    """The Spark SQL text of report ``number`` over the row and cube views."""
    for n, _, query, order, limit in SPARK_SQL_REPORTS:
        if n == number:
            text = query.replace(CUBE_VIEW, cube_view).replace(REPORT_VIEW, view)
            text = f"{text} ORDER BY {order}"
            return text + (f" LIMIT {limit}" if limit else "")
    raise KeyError(number)


def sql_reports(df: DataFrame, view: str = REPORT_VIEW) -> DataFrame:
    """Register the rows and their cube as SQL views and run the ten reports.

    Returns one long table: report number, title, 1-based position within the
    report and the report row as JSON. The cube (one row per cell, small
    whatever the table size) is computed once and written to the shared
    folder, so the landed table is scanned twice in all: once for the cube,
    once for report 6's top ten.
    """
    spark = df.sparkSession
    cube_view = f"{view}_cube"
    df.createOrReplaceTempView(view)
    # The cube is written once as a table in the shared folder (one job) and
    # read back, which cuts its lineage without computing it twice.
    cube_path = fresh_folder(spark, "report_cube")
    report_cube(df).write.parquet(cube_path)
    spark.read.parquet(cube_path).createOrReplaceTempView(cube_view)
    parts = []
    for number, title, _, order, _ in SPARK_SQL_REPORTS:
        text = report_sql(number, view, cube_view)
        cols = ", ".join(f"`{c}`" for c in spark.sql(text).columns)
        ranked = spark.sql(
            f"SELECT {number} AS report, '{title}' AS title, "
            f"ROW_NUMBER() OVER (ORDER BY {order}) AS position, "
            f"to_json(struct({cols}), map('ignoreNullFields', 'false')) AS row "
            f"FROM ({text})"
        )
        parts.append(ranked)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
