"""Dashboard jobs: the exploration table, its filters and its statistics.

Dashboard rows are the landed observations with no null and no NaN in any
column, renamed to exploration names, with boolean flags; repeated rows
count each time. ``dashboard_dataset`` prefers the processed table when one
exists; the statistics read the landed table unless they are given another.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fieldstats.functions.means import rounded_mean_sql
from fieldstats.operators import cleaning as C
from fieldstats.operators import dashboard_cube as DC
from fieldstats.operators import explore as E
from fieldstats.operators import export as X
from fieldstats.operators import sampling as SM
from fieldstats.session import dataset_folder, fresh_folder
from fieldstats.sources.landing import preferred_source_scan
from fieldstats.sources.tables import observations, table_path


def processed_location(spark: SparkSession, data_dir: str) -> str:
    """Where ``clean_observations`` writes the processed table for ``data_dir``."""
    return dataset_folder(spark, data_dir, "processed_observations")


def rows(
    spark: SparkSession,
    data_dir: str,
    crops: Sequence[str] | None = None,
    regions: Sequence[str] | None = None,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    source: str | None = None,
) -> DataFrame:
    """Dashboard rows that pass the user's filters.

    They come from the landed observations, or from the table at ``source``, such
    as the processed one (``processed_location``). The jobs below take the same
    options.
    """
    table = spark.read.parquet(source) if source else observations(spark, data_dir)
    return E.apply_filters(C.dashboard_rows(table), crops, regions, start, end)


def dashboard_dataset(
    spark: SparkSession, data_dir: str, processed_path: str | None = None
) -> DataFrame:
    """The exploration table: processed table if present, else landed rows.

    The processed table is already clean; landed rows are cleaned the
    dashboard's way (complete rows, repeats kept). Either way the columns
    carry exploration names and boolean flags.
    """
    processed = processed_path or processed_location(spark, data_dir)
    source = preferred_source_scan(spark, [processed, table_path(data_dir, "observations")])
    return C.dashboard_rows(source)


def kpi_summary(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    return E.kpi_summary(rows(spark, data_dir, **filters))


def kpi_leaders(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    return E.kpi_leaders(rows(spark, data_dir, **filters))


def distinct_values(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    return E.distinct_values(rows(spark, data_dir, **filters))


def date_bounds(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    return E.date_bounds(rows(spark, data_dir, **filters))


def yield_timeline(spark: SparkSession, data_dir: str, period: str = "W", **filters) -> DataFrame:
    return E.yield_timeline(rows(spark, data_dir, **filters), period)


def yield_box_stats(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    return E.yield_box_stats(rows(spark, data_dir, **filters))


def yield_box_stats_approx(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    return E.yield_box_stats_approx(rows(spark, data_dir, **filters))


def correlation_matrix(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    return E.correlation_matrix(rows(spark, data_dir, **filters))


def yield_histogram(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    return E.yield_histogram(rows(spark, data_dir, **filters))


def kpi_period_change(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    return E.kpi_period_change(rows(spark, data_dir, **filters))


def latest_records(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    return E.latest_records(rows(spark, data_dir, **filters))


def filter_members(
    spark: SparkSession,
    data_dir: str,
    crops: Sequence[str] = ("Wheat", "Rice"),
    regions: Sequence[str] = ("North",),
) -> DataFrame:
    return E.filter_members(rows(spark, data_dir), crops, regions)


def filter_date_range(
    spark: SparkSession,
    data_dir: str,
    start: str | dt.date | None = "2024-10-01",
    end: str | dt.date | None = "2024-10-31",
    whole_end_day: bool = True,
) -> DataFrame:
    return E.filter_date_range(rows(spark, data_dir), start, end, whole_end_day)


def sample_capped(spark: SparkSession, data_dir: str, max_points: int = 2000, **filters) -> DataFrame:
    return SM.sample_capped(rows(spark, data_dir, **filters), max_points)


def scatter_points(spark: SparkSession, data_dir: str, max_points: int = 1500, **filters) -> DataFrame:
    return E.scatter_points(SM.sample_capped(rows(spark, data_dir, **filters), max_points))


def csv_export(
    spark: SparkSession,
    data_dir: str,
    crops: Sequence[str] = ("Wheat", "Maize"),
    regions: Sequence[str] = ("North",),
    start: str | dt.date | None = "2024-09-01",
    end: str | dt.date | None = "2024-12-31",
    export_date: dt.date | None = None,
    folder: str | None = None,
    single_file: bool = True,
) -> DataFrame:
    """Write the filtered dashboard rows as one headed CSV and read it back."""
    day = export_date or dt.datetime.now(dt.timezone.utc).date()
    chosen = E.apply_filters(rows(spark, data_dir), crops, regions, start, end)
    path = X.write_csv_export(chosen, folder or fresh_folder(spark, "exports"), day, single_file)
    return X.read_csv_export(spark, path, chosen.schema)


def cube_location(spark: SparkSession, data_dir: str) -> str:
    return dataset_folder(spark, data_dir, "dashboard_cube")


def dashboard_cube(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the daily dashboard cube (one row per day, crop and region).

    The dashboard's KPIs, leaders, trends, period change, filter choices,
    date bounds and map can then be served from this small table (see
    ``operators.dashboard_cube``) instead of scanning the observations on
    every filter change. Rows are sorted by day within files, so day-range
    filters skip row groups.
    """
    target = path or cube_location(spark, data_dir)
    DC.daily_cube(rows(spark, data_dir)).sortWithinPartitions(DC.DAY).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# Expected-result SQL (DuckDB dialect) for the dashboard statistics. DASHBOARD_ROWS_SQL
# is the common table expression the others start from.
DASHBOARD_ROWS_SQL = """
dashboard AS (
  SELECT record_id, field_id, observed_at AS Date, Region, Soil_Type, Crop AS Crop_Type,
         Rainfall_mm, Temperature_Celsius AS Temperature_C,
         coalesce(upper(trim(Fertilizer_Used)) = 'TRUE', false) AS Fertilizer_Used,
         coalesce(upper(trim(Irrigation_Used)) = 'TRUE', false) AS Irrigation_Used,
         Weather_Condition, Days_to_Harvest, Yield_tons_per_hectare AS Yield_Tons_ha,
         Humidity_pct, Soil_pH, NPK_Score
  FROM observations
  WHERE record_id IS NOT NULL AND field_id IS NOT NULL AND observed_at IS NOT NULL
    AND Region IS NOT NULL AND Soil_Type IS NOT NULL AND Crop IS NOT NULL
    AND Rainfall_mm IS NOT NULL AND NOT isnan(Rainfall_mm)
    AND Temperature_Celsius IS NOT NULL AND NOT isnan(Temperature_Celsius)
    AND Fertilizer_Used IS NOT NULL AND Irrigation_Used IS NOT NULL
    AND Weather_Condition IS NOT NULL AND Days_to_Harvest IS NOT NULL
    AND Yield_tons_per_hectare IS NOT NULL AND NOT isnan(Yield_tons_per_hectare)
    AND Humidity_pct IS NOT NULL AND NOT isnan(Humidity_pct)
    AND Soil_pH IS NOT NULL AND NOT isnan(Soil_pH)
    AND NPK_Score IS NOT NULL)
"""

DASHBOARD_DATASET_SQL = f"WITH {DASHBOARD_ROWS_SQL} SELECT * FROM dashboard"

KPI_SUMMARY_SQL = f"""
WITH {DASHBOARD_ROWS_SQL}
SELECT count(*) AS Records,
       coalesce({rounded_mean_sql("Yield_Tons_ha", 2)}, 0.0) AS Avg_Yield,
       coalesce({rounded_mean_sql("Temperature_C", 1)}, 0.0) AS Avg_Temperature,
       coalesce({rounded_mean_sql("CAST(NPK_Score AS DOUBLE)", 0)}, 0.0) AS Avg_NPK
FROM dashboard
"""

KPI_LEADERS_SQL = f"""
WITH {DASHBOARD_ROWS_SQL},
crops AS (SELECT Crop_Type AS k, avg(Yield_Tons_ha) AS m FROM dashboard GROUP BY 1),
regions AS (SELECT Region AS k, avg(Yield_Tons_ha) AS m FROM dashboard GROUP BY 1)
SELECT (SELECT count(*) FROM dashboard) AS Records,
       (SELECT avg(Yield_Tons_ha) FROM dashboard) AS Avg_Yield,
       (SELECT k FROM crops ORDER BY m DESC, k ASC LIMIT 1) AS Best_Crop,
       (SELECT k FROM regions ORDER BY m DESC, k ASC LIMIT 1) AS Best_Region
"""

DISTINCT_VALUES_SQL = f"""
WITH {DASHBOARD_ROWS_SQL}
SELECT DISTINCT 'Crop_Type' AS column_name, Crop_Type AS value FROM dashboard
UNION
SELECT DISTINCT 'Region' AS column_name, Region AS value FROM dashboard
ORDER BY column_name, value
"""

DATE_BOUNDS_SQL = f"""
WITH {DASHBOARD_ROWS_SQL}
SELECT CAST(timezone('UTC', min(Date)) AS DATE) AS first_date,
       CAST(timezone('UTC', max(Date)) AS DATE) AS last_date
FROM dashboard
"""

YIELD_TIMELINE_SQL = f"""
WITH {DASHBOARD_ROWS_SQL},
dated AS (SELECT CAST(timezone('UTC', Date) AS DATE) AS d, Crop_Type, Yield_Tons_ha FROM dashboard)
SELECT CAST(d + (7 - isodow(d)) * INTERVAL 1 DAY AS DATE) AS period_end, Crop_Type,
       count(*) AS Records, avg(Yield_Tons_ha) AS Avg_Yield
FROM dated GROUP BY 1, 2 ORDER BY 1, 2
"""

YIELD_BOX_STATS_SQL = f"""
WITH {DASHBOARD_ROWS_SQL}
SELECT Crop_Type, count(*) AS Records, min(Yield_Tons_ha) AS Min,
       quantile_cont(Yield_Tons_ha, 0.25) AS Q1, quantile_cont(Yield_Tons_ha, 0.5) AS Median,
       quantile_cont(Yield_Tons_ha, 0.75) AS Q3, max(Yield_Tons_ha) AS Max
FROM dashboard GROUP BY Crop_Type ORDER BY Crop_Type
"""

YIELD_HISTOGRAM_SQL = f"""
WITH {DASHBOARD_ROWS_SQL},
b AS (SELECT min(Yield_Tons_ha) AS lo, max(Yield_Tons_ha) AS hi FROM dashboard),
binned AS (
  SELECT CASE WHEN b.hi > b.lo
              THEN least(25, CAST(floor((Yield_Tons_ha - b.lo) / ((b.hi - b.lo) / 25.0)) AS INTEGER) + 1)
              ELSE 1 END AS bin, b.lo, b.hi
  FROM dashboard, b)
SELECT bin, any_value(lo) + (bin - 1) * ((any_value(hi) - any_value(lo)) / 25.0) AS bin_start,
       any_value(lo) + bin * ((any_value(hi) - any_value(lo)) / 25.0) AS bin_end,
       count(*) AS Records
FROM binned GROUP BY bin ORDER BY bin
"""

KPI_PERIOD_CHANGE_SQL = f"""
WITH {DASHBOARD_ROWS_SQL},
m AS (SELECT date_trunc('month', CAST(timezone('UTC', Date) AS DATE)) AS month,
             avg(Yield_Tons_ha) AS Avg_Yield, avg(Temperature_C) AS Avg_Temperature,
             avg(NPK_Score) AS Avg_NPK
      FROM dashboard GROUP BY 1)
SELECT CAST(a.month AS DATE) AS month, a.Avg_Yield,
       CASE WHEN p.Avg_Yield <> 0 THEN 100.0 * (a.Avg_Yield - p.Avg_Yield) / p.Avg_Yield END
         AS Yield_Change_Pct,
       a.Avg_Temperature, a.Avg_Temperature - p.Avg_Temperature AS Temperature_Change,
       a.Avg_NPK, a.Avg_NPK - p.Avg_NPK AS NPK_Change
FROM m a LEFT JOIN m p ON p.month = a.month - INTERVAL 1 MONTH
ORDER BY 1
"""

LATEST_RECORDS_SQL = f"""
WITH {DASHBOARD_ROWS_SQL},
top AS (SELECT Date, Crop_Type, Region, Yield_Tons_ha, record_id FROM dashboard
        ORDER BY Date DESC, record_id DESC, Yield_Tons_ha DESC LIMIT 6)
SELECT Date, Crop_Type, Region, Yield_Tons_ha FROM top
ORDER BY Date, record_id, Yield_Tons_ha
"""

FILTER_MEMBERS_SQL = f"""
WITH {DASHBOARD_ROWS_SQL}
SELECT * FROM dashboard WHERE Crop_Type IN ('Wheat', 'Rice') AND Region IN ('North')
"""

FILTER_DATE_RANGE_SQL = f"""
WITH {DASHBOARD_ROWS_SQL}
SELECT * FROM dashboard
WHERE Date >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND Date < TIMESTAMPTZ '2024-11-01 00:00:00+00'
"""

CSV_EXPORT_SQL = f"""
WITH {DASHBOARD_ROWS_SQL}
SELECT * FROM dashboard
WHERE Crop_Type IN ('Wheat', 'Maize') AND Region IN ('North')
  AND Date >= TIMESTAMPTZ '2024-09-01 00:00:00+00' AND Date < TIMESTAMPTZ '2025-01-01 00:00:00+00'
"""
