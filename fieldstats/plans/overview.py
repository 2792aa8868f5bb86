"""The dashboard's opening view, answered from a stored daily summary."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fieldstats.operators import cleaning as C
from fieldstats.operators import dashboard_cube as DC
from fieldstats.plans.preparation import clean_observations
from fieldstats.session import dataset_folder


def summary_location(spark: SparkSession, data_dir: str) -> str:
    return dataset_folder(spark, data_dir, "daily_summary")


def daily_summary(spark: SparkSession, data_dir: str, folder: str | None = None) -> str:
    """Write the processed table and its daily summary, and return the summary's folder.

    Without ``folder`` it is the data folder's own place (``summary_location``),
    where later calls find it.
    """
    target = folder or summary_location(spark, data_dir)
    DC.daily_cube(C.dashboard_rows(clean_observations(spark, data_dir))).write.mode("overwrite").parquet(target)
    return target


def dashboard_overview(
    spark: SparkSession,
    data_dir: str,
    crops: Sequence[str] = (),
    regions: Sequence[str] = ("North", "South"),
    start: str | dt.date | None = "2025-01-01",
    end: str | dt.date | None = "2025-06-30",
    summary: str | None = None,
) -> DataFrame:
    """Headline figures, comparisons and trends of the filtered rows.

    ``summary`` names a folder that ``daily_summary`` has written, such as
    ``summary_location``; the observations aren't read again then. Without it
    the summary is written anew.
    """
    cube = spark.read.parquet(summary or daily_summary(spark, data_dir))
    return DC.overview(DC.filter_cube(cube, crops, regions, start, end))


# Expected-result SQL (DuckDB dialect) for the default filters.
DASHBOARD_OVERVIEW_SQL = """
WITH cleaned AS (
  SELECT DISTINCT * FROM observations
  WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(Rainfall_mm) AND NOT isnan(Temperature_Celsius)
    AND NOT isnan(Yield_tons_per_hectare) AND NOT isnan(Humidity_pct) AND NOT isnan(Soil_pH)),
chosen AS (
  SELECT *, CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS day FROM cleaned WHERE Region IN ('North', 'South')),
views AS (
  SELECT v.view, CASE v.view WHEN 'month' THEN CAST(date_trunc('month', day) AS DATE)
                             WHEN 'trend' THEN CAST(date_trunc('week', day) + INTERVAL 6 DAY AS DATE) END AS period,
         CASE WHEN v.view IN ('crop', 'trend') THEN Crop END AS Crop_Type,
         CASE WHEN v.view = 'region' THEN c.Region END AS Region,
         Yield_tons_per_hectare AS y, Temperature_Celsius AS t, NPK_Score AS k
  FROM chosen c, (VALUES ('total'), ('crop'), ('region'), ('month'), ('trend')) v(view)
  WHERE day BETWEEN DATE '2025-01-01' AND DATE '2025-06-30')
SELECT view, period, Crop_Type, Region, count(*) AS Records, avg(y) AS Avg_Yield, avg(t) AS Avg_Temperature, avg(k) AS Avg_NPK
FROM views GROUP BY ALL
"""
