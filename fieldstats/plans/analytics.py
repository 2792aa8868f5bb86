"""The charts of the dashboard's analytics page, under the user's filters."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstats import schema as S
from fieldstats.operators import cleaning as C
from fieldstats.operators import explore as E
from fieldstats.operators import sampling as SM
from fieldstats.plans.dashboard import processed_location
from fieldstats.plans.preparation import clean_observations
from fieldstats.sources.landing import SourceNotFound, preferred_source_scan


def filtered_rows(
    spark: SparkSession,
    data_dir: str,
    crops: Sequence[str] = (),
    regions: Sequence[str] = ("North", "South"),
    start: str | dt.date | None = "2025-01-01",
    end: str | dt.date | None = "2025-06-30",
    processed: str | None = None,
) -> DataFrame:
    """Dashboard rows of the processed table that pass the filters.

    The processed table is written first where there is none yet.
    """
    path = processed or processed_location(spark, data_dir)
    try:
        source = preferred_source_scan(spark, [path])
    except SourceNotFound:
        source = clean_observations(spark, data_dir, path)
    return E.apply_filters(C.dashboard_rows(source), crops, regions, start, end)


def _measures(chart: str, table: DataFrame, item: Column, names: Sequence[str]) -> DataFrame:
    """One row per item and measure."""
    each = F.explode(F.array(*(F.struct(F.lit(n).alias("measure"), F.col(n).cast("double").alias("value")) for n in names)))
    return table.select(F.lit(chart).alias("chart"), item.cast("string").alias("item"), each.alias("_m")).select("chart", "item", "_m.*")


def dashboard_analytics(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Box plots, correlations and the distribution of yield, as (chart, item,
    measure, value) rows over all filtered rows.

    ``filters`` are those of ``filtered_rows``. Without any row only the
    correlations appear, and are null.
    """
    rows = filtered_rows(spark, data_dir, **filters)
    box = _measures("box", E.yield_box_stats(rows), F.col(S.D_CROP), ["Records", "Min", "Q1", "Median", "Q3", "Max"])
    heatmap = E.correlation_matrix(rows).select(
        F.lit("heatmap").alias("chart"), F.col("var_x").alias("item"), F.col("var_y").alias("measure"), F.col("r").alias("value")
    )
    distribution = _measures("distribution", E.yield_histogram(rows), F.col("bin"), ["Records", "bin_start", "bin_end"])
    return box.unionByName(heatmap).unionByName(distribution)


def analytics_points(spark: SparkSession, data_dir: str, max_points: int = 1500, **filters) -> DataFrame:
    """The points of the page's scatter chart, under the same filters."""
    return E.scatter_points(SM.sample_capped(filtered_rows(spark, data_dir, **filters), max_points))


# Expected result (DuckDB dialect) for the default filters.
_VARIABLES = ("Rainfall_mm", "Temperature_C", "Humidity_pct", "Soil_pH", "NPK_Score", "Yield_Tons_ha")
DASHBOARD_ANALYTICS_SQL = f"""
WITH rows AS (
  SELECT DISTINCT *, Temperature_Celsius AS Temperature_C, Yield_tons_per_hectare AS Yield_Tons_ha FROM observations
  WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(Rainfall_mm) AND NOT isnan(Temperature_Celsius)
    AND NOT isnan(Yield_tons_per_hectare) AND NOT isnan(Humidity_pct) AND NOT isnan(Soil_pH)
    AND Region IN ('North', 'South') AND observed_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
    AND observed_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'),
y AS (SELECT Crop, Yield_Tons_ha AS y FROM rows),
box AS (
  SELECT Crop AS item, unnest(['Records', 'Min', 'Q1', 'Median', 'Q3', 'Max']) AS measure,
         unnest([count(*)::DOUBLE, min(y), quantile_cont(y, 0.25), quantile_cont(y, 0.5), quantile_cont(y, 0.75), max(y)]) AS value
  FROM y GROUP BY Crop),
edges AS (SELECT min(y) AS lo, (max(y) - min(y)) / 25.0 AS w FROM y),
bins AS (
  SELECT CASE WHEN w > 0 THEN least(25, CAST(floor((y - lo) / w) AS INTEGER) + 1) ELSE 1 END AS bin, lo, w, count(*) AS n
  FROM y, edges GROUP BY ALL),
distribution AS (
  SELECT CAST(bin AS VARCHAR) AS item, unnest(['Records', 'bin_start', 'bin_end']) AS measure,
         unnest([n::DOUBLE, lo + (bin - 1) * w, lo + bin * w]) AS value
  FROM bins)
SELECT 'box' AS chart, item, measure, value FROM box
UNION ALL SELECT 'distribution', item, measure, value FROM distribution
""" + "".join(
    f"UNION ALL SELECT 'heatmap', '{x}', '{y}', corr(CAST({x} AS DOUBLE), CAST({y} AS DOUBLE)) FROM rows\n" for x in _VARIABLES for y in _VARIABLES
)
