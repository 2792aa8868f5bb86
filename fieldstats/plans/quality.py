"""Implausible measurements, found and set aside before they distort results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstats import schema as S
from fieldstats.operators.quantiles import exact_quantiles
from fieldstats.session import dataset_folder
from fieldstats.sources.tables import observations

MEASURES = (S.RAIN, S.TEMP, S.DAYS, S.YIELD, S.HUMIDITY, S.PH, S.NPK)


def _long(rows: DataFrame) -> DataFrame:
    """(record_id, measure, value) for every value that is a number."""
    each = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in MEASURES)))
    return rows.select(S.RECORD_ID, each.alias("_m")).select(S.RECORD_ID, "_m.*").where("value IS NOT NULL AND NOT isnan(value)")


def usual_values(rows: DataFrame) -> dict[str, tuple[float, float]]:
    """Each measure's median, and its spread: the median distance from it.

    Both are exact, and neither is moved by a few wild values, unlike a mean
    and standard deviation. The result has one entry per measure.
    """
    values = _long(rows).drop(S.RECORD_ID)
    median = {r.measure: r.middle for r in exact_quantiles(values, "measure", "value", (0.5,), ("middle",)).collect()}
    if not median:
        return {}
    middle = F.create_map(*(F.lit(x) for pair in median.items() for x in pair))
    distances = values.select("measure", F.abs(F.col("value") - middle[F.col("measure")]).alias("value"))
    spread = {r.measure: r.middle for r in exact_quantiles(distances, "measure", "value", (0.5,), ("middle",)).collect()}
    return {m: (median[m], spread[m]) for m in median}


def suspect_readings(spark: SparkSession, data_dir: str, limit: float = 8.0, folder: str | None = None) -> DataFrame:
    """Values further from their measure's median than ``limit`` times its spread.

    Also writes the observations in two tables under ``folder``: ``suspect``,
    the rows with any such value, and ``plausible``, all others.
    """
    rows = observations(spark, data_dir)
    usual = {m: (F.lit(median), F.lit(spread)) for m, (median, spread) in usual_values(rows).items() if spread > 0}

    def far(measure: str, value: Column) -> Column:
        median, spread = usual[measure]
        return F.coalesce(~F.isnan(value) & (F.abs(value - median) > F.lit(limit) * spread), F.lit(False))

    target = folder or dataset_folder(spark, data_dir, "checked_observations")
    is_suspect = reduce(Column.__or__, (far(m, F.col(m).cast("double")) for m in usual), F.lit(False))
    rows.where(is_suspect).write.mode("overwrite").parquet(f"{target}/suspect")
    rows.where(~is_suspect).write.mode("overwrite").parquet(f"{target}/plausible")

    found = F.array(*(
        F.when(far(m, F.col(m).cast("double")), F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"), median.alias("median"), spread.alias("spread")))
        for m, (median, spread) in usual.items()
    )) if usual else F.lit(None).cast("array<struct<measure: string, value: double, median: double, spread: double>>")
    set_aside = spark.read.schema(rows.schema).parquet(f"{target}/suspect")
    return set_aside.select(S.RECORD_ID, F.explode(found).alias("_f")).where("_f IS NOT NULL").select(S.RECORD_ID, "_f.*").distinct()


# Expected result (DuckDB dialect).
SUSPECT_READINGS_SQL = f"""
WITH long AS ({" UNION ALL ".join(f"SELECT record_id, '{m}' AS measure, CAST({m} AS DOUBLE) AS value FROM observations" for m in MEASURES)}),
numbers AS (SELECT * FROM long WHERE value IS NOT NULL AND NOT isnan(value)),
centred AS (SELECT *, median(value) OVER (PARTITION BY measure) AS median FROM numbers),
spreads AS (SELECT measure, median(abs(value - median)) AS spread FROM centred GROUP BY measure)
SELECT DISTINCT record_id, measure, value, median, spread
FROM centred JOIN spreads USING (measure) WHERE spread > 0 AND abs(value - median) > 8 * spread
"""
