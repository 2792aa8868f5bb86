"""Place and weather enrichment jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fieldstats.operators import enrich as EN
from fieldstats.operators.explore import apply_filters
from fieldstats.plans.dashboard import rows as dashboard_rows
from fieldstats.sources.tables import observations, places, weather_readings

# The place unknown stations fall back to (the capital city of these tables).
DEFAULT_PLACE = "Port Meridian"


def location_lookup(
    spark: SparkSession, data_dir: str, default_place: str = DEFAULT_PLACE
) -> DataFrame:
    return EN.location_lookup(weather_readings(spark, data_dir), places(spark, data_dir), default_place)


def region_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return EN.region_locations(observations(spark, data_dir), places(spark, data_dir))


def weather_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    return EN.weather_enrich(weather_readings(spark, data_dir), places(spark, data_dir))


def region_yield_map(
    spark: SparkSession,
    data_dir: str,
    crops: Sequence[str] | None = None,
    regions: Sequence[str] | None = None,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
) -> DataFrame:
    """Mean yield per region over the filtered dashboard rows, for the map."""
    chosen = apply_filters(dashboard_rows(spark, data_dir), crops, regions, start, end)
    return EN.region_yield_map(chosen, places(spark, data_dir))


def observation_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations beside the weather measured in their region at the time."""
    return EN.observation_weather(observations(spark, data_dir), weather_readings(spark, data_dir), places(spark, data_dir))


# Expected-result SQL (DuckDB dialect).
OBSERVATION_WEATHER_SQL = """
WITH r AS (
  SELECT c.region, w.* FROM weather_readings w
  JOIN (SELECT DISTINCT place_name, region FROM places WHERE place_kind = 'city') c ON w.place = c.place_name
  WHERE read_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY c.region, read_at ORDER BY reading_id DESC) = 1)
SELECT o.record_id, o.observed_at, o.Region, o.Yield_tons_per_hectare, r.reading_id, r.read_at,
       r.Temperature_C, r.Humidity_pct, r.rainfall_mm, r.wind_kmh, r.condition
FROM observations o ASOF LEFT JOIN r ON o.Region = r.region AND o.observed_at >= r.read_at
"""

LOCATION_LOOKUP_SQL = f"""
WITH c AS (SELECT place_name, lat, lon FROM places WHERE place_kind = 'city'),
d AS (SELECT lat, lon FROM c WHERE place_name = '{DEFAULT_PLACE}')
SELECT r.reading_id, r.place, coalesce(c.lat, (SELECT lat FROM d)) AS lat,
       coalesce(c.lon, (SELECT lon FROM d)) AS lon, c.place_name IS NOT NULL AS known
FROM weather_readings r LEFT JOIN c ON r.place = c.place_name
"""

REGION_LOCATIONS_SQL = """
WITH g AS (SELECT Region, count(*) AS rows, avg(Yield_tons_per_hectare) AS Avg_Yield
           FROM observations GROUP BY Region)
SELECT g.Region, p.lat, p.lon, g.rows, g.Avg_Yield
FROM g LEFT JOIN (SELECT * FROM places WHERE place_kind = 'region') p ON g.Region = p.place_name
ORDER BY g.Region NULLS FIRST
"""

WEATHER_ENRICH_SQL = """
WITH c AS (SELECT place_name FROM places WHERE place_kind = 'city'),
r AS (SELECT *, row_number() OVER (PARTITION BY place ORDER BY read_at DESC, reading_id DESC) AS rk
      FROM weather_readings)
SELECT c.place_name, r.read_at,
       coalesce(round(r.Temperature_C, 1), 26.0) AS Temperature_C,
       coalesce(round(r.Humidity_pct, 1), 60.0) AS Humidity_pct
FROM c LEFT JOIN r ON r.place = c.place_name AND r.rk = 1
ORDER BY c.place_name
"""

REGION_YIELD_MAP_SQL = """
WITH d AS (
  SELECT Region, Yield_tons_per_hectare AS y FROM observations
  WHERE record_id IS NOT NULL AND field_id IS NOT NULL AND observed_at IS NOT NULL
    AND Region IS NOT NULL AND Soil_Type IS NOT NULL AND Crop IS NOT NULL
    AND Rainfall_mm IS NOT NULL AND NOT isnan(Rainfall_mm)
    AND Temperature_Celsius IS NOT NULL AND NOT isnan(Temperature_Celsius)
    AND Fertilizer_Used IS NOT NULL AND Irrigation_Used IS NOT NULL
    AND Weather_Condition IS NOT NULL AND Days_to_Harvest IS NOT NULL
    AND Yield_tons_per_hectare IS NOT NULL AND NOT isnan(Yield_tons_per_hectare)
    AND Humidity_pct IS NOT NULL AND NOT isnan(Humidity_pct)
    AND Soil_pH IS NOT NULL AND NOT isnan(Soil_pH) AND NPK_Score IS NOT NULL),
g AS (SELECT Region, count(*) AS Records, avg(y) AS Avg_Yield FROM d GROUP BY Region)
SELECT g.Region, p.lat, p.lon, g.Records, g.Avg_Yield
FROM g LEFT JOIN (SELECT * FROM places WHERE place_kind = 'region') p ON g.Region = p.place_name
ORDER BY g.Region NULLS FIRST
"""
