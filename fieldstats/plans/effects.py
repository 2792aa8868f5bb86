"""How much farming practices raise yield, among comparable readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstats import schema as S
from fieldstats.operators.cleaning import clean_observations
from fieldstats.sources.tables import observations

PRACTICES = {"fertilizer": S.FERT, "irrigation": S.IRR}


def practice_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The effect of fertilizer and irrigation on each crop's yield, with its
    standard error.

    Readings are compared only within groups that agree in crop, region, soil,
    weather and the other practice, and that have two readings at least on
    either side. A group counts by its share of the readings in such groups. The
    observations are read once: both practices are computed from one table with a
    row for each combination of values.
    """
    same = [S.CROP, S.REGION, S.SOIL, S.WEATHER]
    cells = clean_observations(observations(spark, data_dir)).groupBy(*same, *PRACTICES.values()).agg(
        F.count("*").alias("n"), F.avg(S.YIELD).alias("m"), F.var_samp(S.YIELD).alias("v")
    )
    each = F.explode(F.array(*(
        F.struct(F.lit(name).alias("practice"), F.col(flag).alias("used"), F.col(other).alias("other"))
        for name, flag, other in (("fertilizer", S.FERT, S.IRR), ("irrigation", S.IRR, S.FERT))
    )))
    sides = cells.select(*same, "n", "m", "v", each.alias("_p")).select(*same, "n", "m", "v", "_p.*")
    figures = [F.max(F.when(F.col("used") == used, F.col(c))).alias(f"{c}{side}") for side, used in ((1, True), (0, False)) for c in "nmv"]
    groups = sides.groupBy("practice", *same, "other").agg(*figures).where("n1 >= 2 AND n0 >= 2")
    size = F.col("n1") + F.col("n0")
    total = F.sum(size)
    return groups.groupBy("practice", S.CROP).agg(
        total.alias("Records"),
        (F.sum(size * (F.col("m1") - F.col("m0"))) / total).alias("Effect"),
        (F.sqrt(F.sum(size * size.cast("double") * (F.col("v1") / F.col("n1") + F.col("v0") / F.col("n0")))) / total).alias("Std_Error"),
    )


# Expected result (DuckDB dialect), each practice by itself.
def _practice_sql(name: str, flag: str, other: str) -> str:
    return f"""
  SELECT '{name}' AS practice, Crop, n1 + n0 AS n, m1 - m0 AS d, v1 / n1 + v0 / n0 AS e FROM (
    SELECT Crop, count(*) FILTER ({flag}) AS n1, count(*) FILTER (NOT {flag}) AS n0,
           avg(y) FILTER ({flag}) AS m1, avg(y) FILTER (NOT {flag}) AS m0,
           var_samp(y) FILTER ({flag}) AS v1, var_samp(y) FILTER (NOT {flag}) AS v0
    FROM cleaned GROUP BY Crop, Region, Soil_Type, Weather_Condition, {other})
  WHERE n1 >= 2 AND n0 >= 2"""


PRACTICE_EFFECTS_SQL = f"""
WITH complete AS (
  SELECT DISTINCT * FROM observations
  WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(Rainfall_mm) AND NOT isnan(Temperature_Celsius)
    AND NOT isnan(Yield_tons_per_hectare) AND NOT isnan(Humidity_pct) AND NOT isnan(Soil_pH)),
cleaned AS (
  SELECT *, upper(trim(Fertilizer_Used)) = 'TRUE' AS f, upper(trim(Irrigation_Used)) = 'TRUE' AS i, Yield_tons_per_hectare AS y FROM complete),
compared AS ({_practice_sql("fertilizer", "f", "i")}
  UNION ALL {_practice_sql("irrigation", "i", "f")}),
weighed AS (SELECT *, n / sum(n) OVER (PARTITION BY practice, Crop) AS w FROM compared)
SELECT practice, Crop, CAST(sum(n) AS BIGINT) AS Records, sum(w * d) AS Effect, sqrt(sum(w * w * e)) AS Std_Error
FROM weighed GROUP BY practice, Crop
"""
