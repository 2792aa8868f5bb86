"""Place lookups: coordinates for readings and regions, latest city weather.

``places`` is a small dimension (one row per city or region). It is
broadcast only after its size is checked against a bound; a larger place
list falls back to an ordinary shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldstats import schema as S

# Largest place list broadcast to every task; beyond it joins shuffle.
MAX_BROADCAST_PLACES = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_PLACES) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``."""
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def cities(places: DataFrame) -> DataFrame:
    return places.filter(F.col("place_kind") == "city")


def regions(places: DataFrame) -> DataFrame:
    return places.filter(F.col("place_kind") == "region")


def location_lookup(readings: DataFrame, places: DataFrame, default_place: str) -> DataFrame:
    """City coordinates per reading; unknown places get the default city's.

    Matching is exact. The default coordinates are a scalar subquery, so no
    join against a one-row table is needed.
    """
    city = cities(places).select(
        F.col("place_name").alias("_name"), F.col("lat").alias("_lat"), F.col("lon").alias("_lon")
    )
    default = cities(places).filter(F.col("place_name") == default_place)
    d_lat = default.agg(F.first("lat")).scalar()
    d_lon = default.agg(F.first("lon")).scalar()
    joined = readings.select("reading_id", "place").join(
        bounded_broadcast(city), F.col("place") == F.col("_name"), "left"
    )
    known = F.col("_name").isNotNull()
    return joined.select(
        "reading_id",
        "place",
        F.when(known, F.col("_lat")).otherwise(d_lat).alias("lat"),
        F.when(known, F.col("_lon")).otherwise(d_lon).alias("lon"),
        known.alias("known"),
    )


def region_locations(observations: DataFrame, places: DataFrame) -> DataFrame:
    """Rows and mean yield per stored Region value, with its coordinates."""
    per_region = observations.groupBy(S.REGION).agg(
        F.count("*").alias("rows"), F.avg(S.YIELD).alias("Avg_Yield")
    )
    region = regions(places).select(
        F.col("place_name").alias("_name"), F.col("lat"), F.col("lon")
    )
    joined = per_region.join(bounded_broadcast(region), F.col(S.REGION) == F.col("_name"), "left")
    return joined.select(S.REGION, "lat", "lon", "rows", "Avg_Yield").orderBy(
        F.asc_nulls_first(S.REGION)
    )


def weather_enrich(
    readings: DataFrame,
    places: DataFrame,
    default_temperature: float = S.DEFAULT_TEMPERATURE_C,
    default_humidity: float = S.DEFAULT_HUMIDITY_PCT,
) -> DataFrame:
    """Latest reading per city (greatest read_at, then reading_id).

    Readings are first cut to known city names with a broadcast semi-join,
    then reduced per place with ``max_by`` (partial aggregation, so a busy
    station is combined map-side). Missing readings or values get defaults.
    """
    city = cities(places).select("place_name")
    known = readings.join(bounded_broadcast(city), F.col("place") == F.col("place_name"), "left_semi")
    latest = known.groupBy("place").agg(
        F.max_by(
            F.struct("read_at", "Temperature_C", "Humidity_pct"),
            F.struct("read_at", "reading_id"),
        ).alias("r")
    )
    joined = city.join(latest, F.col("place_name") == F.col("place"), "left")
    return joined.select(
        "place_name",
        F.col("r.read_at").alias("read_at"),
        F.coalesce(F.round(F.col("r.Temperature_C"), 1), F.lit(default_temperature)).alias("Temperature_C"),
        F.coalesce(F.round(F.col("r.Humidity_pct"), 1), F.lit(default_humidity)).alias("Humidity_pct"),
    ).orderBy("place_name")


def region_yield_map(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Rows and mean yield per region of (filtered) dashboard rows, with coordinates.

    The dashboard's map: one point per region value present in ``rows``
    (exploration names), placed at the region's coordinates when a region
    row of ``places`` matches exactly, else without coordinates.
    """
    per_region = rows.groupBy(S.REGION).agg(
        F.count("*").alias("Records"), F.avg(S.D_YIELD).alias("Avg_Yield")
    )
    region = regions(places).select(F.col("place_name").alias("_name"), "lat", "lon")
    joined = per_region.join(bounded_broadcast(region), F.col(S.REGION) == F.col("_name"), "left")
    return joined.select(S.REGION, "lat", "lon", "Records", "Avg_Yield").orderBy(
        F.asc_nulls_first(S.REGION)
    )


READING_COLUMNS = ("reading_id", "read_at", "Temperature_C", "Humidity_pct", "rainfall_mm", "wind_kmh", "condition")


def observation_weather(observations: DataFrame, readings: DataFrame, places: DataFrame, hours: int = 1) -> DataFrame:
    """Each observation with the latest reading of its region at that moment.

    Both tables are cut by region and stretches of ``hours``, so that no task
    sorts a whole region. The last reading of each stretch is handed on to the
    next ones through a table of one row per region and stretch.
    """
    def stretch(at: str) -> Column:
        return F.floor(F.unix_micros(at) / F.lit(hours * 3_600_000_000))

    city = cities(places).select("place_name", F.col("region").alias("_region")).distinct()
    read = readings.filter(F.col("read_at").isNotNull()).join(city, F.col("place") == F.col("place_name")).select(
        "_region", stretch("read_at").alias("_stretch"), F.struct("read_at", "reading_id", *READING_COLUMNS[2:]).alias("_reading")
    )
    seen = observations.select(S.RECORD_ID, S.OBSERVED_AT, S.REGION, S.YIELD)
    timed = F.col(S.REGION).isNotNull() & F.col(S.OBSERVED_AT).isNotNull()
    wanted = seen.filter(timed).withColumns({"_region": F.col(S.REGION), "_stretch": stretch(S.OBSERVED_AT)})

    last = read.groupBy("_region", "_stretch").agg(F.max("_reading").alias("_reading"))
    stretches = wanted.select("_region", "_stretch").distinct().join(last, ["_region", "_stretch"], "full")
    before = Window.partitionBy("_region").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = stretches.select("_region", "_stretch", F.last("_reading", ignorenulls=True).over(before).alias("_reading"))

    known = read.unionByName(handed_on.filter(F.col("_reading").isNotNull()))
    both = wanted.withColumn("_seen", F.lit(True)).unionByName(known, allowMissingColumns=True)
    # At equal times readings come before observations, the greatest id last.
    order = [F.coalesce(S.OBSERVED_AT, "_reading.read_at"), F.col("_seen").asc_nulls_first(), F.col("_reading.reading_id")]
    so_far = Window.partitionBy("_region", "_stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = both.withColumn("_reading", F.last("_reading", ignorenulls=True).over(so_far)).filter("_seen")
    rest = seen.filter(~timed)
    joined = matched.select(*seen.columns, "_reading").unionByName(rest, allowMissingColumns=True)
    return joined.select(*seen.columns, *(F.col(f"_reading.{c}").alias(c) for c in READING_COLUMNS))
