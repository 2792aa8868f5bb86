"""The fixed yield reports over the landed observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldstats.functions.means import rounded_mean_sql
from fieldstats.operators import reports as R
from fieldstats.sources.tables import observations


def avg_yield_by_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.avg_yield_by_crop(observations(spark, data_dir))


def avg_yield_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.avg_yield_by_region(observations(spark, data_dir))


def avg_yield_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.avg_yield_by_weather(observations(spark, data_dir))


def fertilizer_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.fertilizer_effect(observations(spark, data_dir))


def irrigation_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.irrigation_effect(observations(spark, data_dir))


def top_yield_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_yield_records(observations(spark, data_dir))


def top_crop_region_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_crop_region_pairs(observations(spark, data_dir))


def best_crop_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.best_crop_per_region(observations(spark, data_dir))


def climate_by_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.climate_by_crop(observations(spark, data_dir))


def records_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.records_by_weather(observations(spark, data_dir))


def weather_fertilizer_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.weather_fertilizer_effect(observations(spark, data_dir))


def sql_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ten reports through Spark SQL over the ``crop_data`` view."""
    return R.sql_reports(observations(spark, data_dir))


# Expected-result SQL (DuckDB dialect, tables as views under their own names) used
# by the tests to check each report on whole tables.
_FLAG_SQL = "coalesce(upper(trim({c})) = 'TRUE', false)"


def _mean_sql(c: str) -> str:
    """Mean rounded half away from zero on exact values; NaN if any is NaN."""
    return rounded_mean_sql(c, 2)


_Y = _mean_sql("Yield_tons_per_hectare")

AVG_YIELD_BY_CROP_SQL = f"""
SELECT Crop, {_Y} AS Avg_Yield
FROM observations GROUP BY Crop
ORDER BY Avg_Yield DESC NULLS LAST, Crop ASC NULLS FIRST
"""

AVG_YIELD_BY_REGION_SQL = f"""
SELECT Region, {_Y} AS Avg_Yield
FROM observations GROUP BY Region
ORDER BY Avg_Yield DESC NULLS LAST, Region ASC NULLS FIRST
"""

AVG_YIELD_BY_WEATHER_SQL = f"""
SELECT Weather_Condition, {_Y} AS Avg_Yield
FROM observations GROUP BY Weather_Condition
ORDER BY Avg_Yield DESC NULLS LAST, Weather_Condition ASC NULLS FIRST
"""

FERTILIZER_EFFECT_SQL = f"""
SELECT {_FLAG_SQL.format(c='Fertilizer_Used')} AS Fertilizer_Used,
       count(*) AS Total_Records,
       {_Y} AS Avg_Yield
FROM observations GROUP BY 1
ORDER BY Avg_Yield DESC NULLS LAST, Fertilizer_Used ASC
"""

IRRIGATION_EFFECT_SQL = f"""
SELECT {_FLAG_SQL.format(c='Irrigation_Used')} AS Irrigation_Used,
       count(*) AS Total_Records,
       {_Y} AS Avg_Yield
FROM observations GROUP BY 1
ORDER BY Avg_Yield DESC NULLS LAST, Irrigation_Used ASC
"""

TOP_YIELD_RECORDS_SQL = f"""
SELECT Crop, Region, Weather_Condition, Yield_tons_per_hectare
FROM observations
ORDER BY Yield_tons_per_hectare DESC NULLS LAST, Crop ASC NULLS FIRST,
         Region ASC NULLS FIRST, Weather_Condition ASC NULLS FIRST
LIMIT 10
"""

TOP_CROP_REGION_PAIRS_SQL = f"""
SELECT Crop, Region, {_Y} AS Avg_Yield
FROM observations GROUP BY Crop, Region
ORDER BY Avg_Yield DESC NULLS LAST, Crop ASC NULLS FIRST, Region ASC NULLS FIRST
LIMIT 10
"""

BEST_CROP_PER_REGION_SQL = f"""
WITH pairs AS (
  SELECT Region, Crop, {_Y} AS Avg_Yield
  FROM observations GROUP BY Region, Crop),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Region
             ORDER BY Avg_Yield DESC NULLS LAST, Crop ASC NULLS FIRST) AS rk
  FROM pairs)
SELECT Region, Crop, Avg_Yield FROM ranked WHERE rk = 1
ORDER BY Region ASC NULLS FIRST
"""

CLIMATE_BY_CROP_SQL = f"""
SELECT Crop, {_mean_sql('Temperature_Celsius')} AS Avg_Temperature,
       {_mean_sql('Rainfall_mm')} AS Avg_Rainfall
FROM observations GROUP BY Crop
ORDER BY Avg_Temperature DESC NULLS LAST, Crop ASC NULLS FIRST
"""

RECORDS_BY_WEATHER_SQL = f"""
SELECT Weather_Condition, count(*) AS Total_Records
FROM observations GROUP BY Weather_Condition
ORDER BY Total_Records DESC, Weather_Condition ASC NULLS FIRST
"""

WEATHER_FERTILIZER_EFFECT_SQL = f"""
SELECT Weather_Condition, {_FLAG_SQL.format(c='Fertilizer_Used')} AS Fertilizer_Used,
       {_Y} AS Avg_Yield
FROM observations GROUP BY 1, 2
ORDER BY Avg_Yield DESC NULLS LAST, Weather_Condition ASC NULLS FIRST, Fertilizer_Used ASC
"""
