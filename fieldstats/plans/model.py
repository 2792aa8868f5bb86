"""Model jobs: train, evaluate, score tables and requests, inspect.

The model is trained on cleaned observations with 0/1 flags. Rows are split
80/20 by a hash of record_id (every copy of a record on one side), and the
forest is fitted on a 10% sample of the training side drawn with its own
salt, so held-out rows never reach training. The fitted pipeline (encoders
and forest) is saved under the shared folder for the data folder, where the
scoring jobs load it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstats import schema as S
from fieldstats.functions import estimates as EST
from fieldstats.functions.flags import flag_number
from fieldstats.operators import model as M
from fieldstats.operators import requests as RQ
from fieldstats.operators.cleaning import model_rows
from fieldstats.operators.sampling import sample_fraction, train_side
from fieldstats.session import dataset_folder, fresh_folder
from fieldstats.sources.tables import observations, requests

SPLIT = (0.8, 0.2)
TRAIN_FRACTION = 0.1
SEED = 42


def model_location(spark: SparkSession, data_dir: str) -> str:
    return dataset_folder(spark, data_dir, "yield_model")


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_rows(observations(spark, data_dir))


def held_out(rows: DataFrame, seed: int = SEED) -> DataFrame:
    return rows.filter(~train_side(SPLIT, seed))


def training_rows(rows: DataFrame, seed: int = SEED, fraction: float = TRAIN_FRACTION) -> DataFrame:
    return sample_fraction(rows.filter(train_side(SPLIT, seed)), fraction, seed)


def fit_and_check(rows: DataFrame, path: str, seed: int = SEED) -> DataFrame:
    """Fit on the training sample of cleaned rows, save, and score the held-out side."""
    fit_rows = training_rows(rows, seed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        M.save_model(M.fit_yield_model(fit_rows), path)
        train_count = fit_rows.agg(F.count("*")).scalar()
        test = M.score(M.load_model(path), held_out(rows, seed))
        summary = test.agg(*M.regression_summary(test, S.YIELD, "prediction", None, "test_rows"))
        out = summary.select(train_count.alias("train_rows"), "test_rows", "r2", "rmse", "mae")
        return rows.sparkSession.createDataFrame(out.collect(), out.schema)
    finally:
        fit_rows.unpersist()


def train_yield_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None, seed: int = SEED
) -> DataFrame:
    """Fit and save the model; report rows used and held-out quality."""
    return fit_and_check(cleaned(spark, data_dir), model_path or model_location(spark, data_dir), seed)


def select_yield_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None, seed: int = SEED
) -> DataFrame:
    """Fit several kinds of model on the whole training side, compare them and
    the rule of thumb on held-out rows, and save the one with the least error."""
    rows = cleaned(spark, data_dir)
    models = M.fit_candidates(rows.filter(train_side(SPLIT, seed)))
    test = held_out(rows, seed)
    scored = test.withColumn("heuristic", _heuristic(test))
    for name, model in models.items():
        scored = M.score(model, scored, name)
    each = F.explode(F.array(*(F.struct(F.lit(n).alias("model"), F.col(n).alias("estimate")) for n in ("heuristic", *models))))
    long = scored.select(S.YIELD, each.alias("of")).select(S.YIELD, "of.*")
    compared = long.groupBy("model").agg(*M.regression_summary(long, S.YIELD, "estimate", None, "test_rows")).collect()
    best = min((r.rmse, r.model) for r in compared if r.model in models)[1]
    M.save_model(models[best], model_path or dataset_folder(spark, data_dir, "selected_yield_model"))
    table = [(r.model, r.test_rows, r.rmse, r.r2, r.mae, r.model == best) for r in compared]
    return spark.createDataFrame(table, "model string, test_rows long, rmse double, r2 double, mae double, selected boolean")


def evaluate_yield_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None, seed: int = SEED
) -> DataFrame:
    """RMSE, R-squared and MAE of the saved model on the held-out side."""
    model = M.load_model(model_path or model_location(spark, data_dir))
    test = M.score(model, held_out(cleaned(spark, data_dir), seed))
    return test.agg(*M.regression_summary(test, S.YIELD, "prediction", 4, "rows"))


BATCH_SCORE_COLUMNS = [S.RECORD_ID, *S.MODEL_FEATURES, S.YIELD]


def batch_score(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The saved model's prediction for every cleaned observation."""
    model = M.load_model(model_path or model_location(spark, data_dir))
    rows = cleaned(spark, data_dir).select(*BATCH_SCORE_COLUMNS)
    return M.score(model, rows).select(*BATCH_SCORE_COLUMNS, "prediction")


def model_roundtrip(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Save the model to a new place, load it, and score with both copies."""
    before = M.load_model(model_path or model_location(spark, data_dir))
    copy_path = M.save_model(before, fresh_folder(spark, "model_copy"))
    after = M.load_model(copy_path)
    rows = cleaned(spark, data_dir).select(*BATCH_SCORE_COLUMNS)
    first = M.score(before, rows, "prediction_before")
    both = M.score(after, first, "prediction_after")
    return both.select(S.RECORD_ID, "prediction_before", "prediction_after")


def feature_importance(
    spark: SparkSession, data_dir: str, model_path: str | None = None, top: int = 8
) -> DataFrame:
    """Importance per source column, one-hot slots summed, top ``top``."""
    model = M.load_model(model_path or model_location(spark, data_dir))
    imp = M.source_importances(spark, model)
    return imp.orderBy(F.desc("Importance"), F.asc("Feature")).limit(top)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-based slot of each category value, fitted on all cleaned rows."""
    return M.onehot_slots(cleaned(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.feature_vectors(cleaned(spark, data_dir))


def complete_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return RQ.complete_requests(requests(spark, data_dir))


def _try_load(path: str):
    try:
        return M.load_model(path)
    except Exception:  # missing or unreadable: the caller decides
        return None


def score_requests(
    spark: SparkSession, data_dir: str, model_path: str | None = None, fallback: bool = False
) -> DataFrame:
    """Score what-if requests; the fixed fallback only when asked for."""
    path = model_path or model_location(spark, data_dir)
    model = _try_load(path) if fallback else M.load_model(path)
    return RQ.score_requests(RQ.complete_requests(requests(spark, data_dir)), model, fallback)


# --- the rule-of-thumb baseline -------------------------------------------


def _heuristic(df: DataFrame) -> F.Column:
    return EST.heuristic_yield(
        F.col(S.RAIN), F.col(S.TEMP), F.col(S.DAYS), flag_number(df, S.FERT), flag_number(df, S.IRR)
    )


def heuristic_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    df = observations(spark, data_dir)
    return df.select(S.RECORD_ID, _heuristic(df).alias("heuristic"))


def yield_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heuristic estimate at 2 decimals (exact rounding) and its advice tier."""
    df = observations(spark, data_dir)
    prediction = EST.heuristic_rounded(
        F.col(S.RAIN), F.col(S.TEMP), F.col(S.DAYS), flag_number(df, S.FERT), flag_number(df, S.IRR)
    )
    # The tier reads the prediction column, so the estimate is computed once
    # per row rather than once per branch of the tier's conditions.
    estimated = df.select(S.RECORD_ID, prediction.alias("prediction"))
    return estimated.select(S.RECORD_ID, "prediction", EST.advice_tier(F.col("prediction")).alias("tier"))


def yield_band(spark: SparkSession, data_dir: str) -> DataFrame:
    df = observations(spark, data_dir)
    return df.select(S.RECORD_ID, S.YIELD, EST.yield_band(F.col(S.YIELD)).alias("band"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the heuristic against observed yield over landed rows."""
    df = observations(spark, data_dir)
    pairs = df.select(_heuristic(df).alias("heuristic"), S.YIELD).filter(
        F.col("heuristic").isNotNull() & F.col(S.YIELD).isNotNull() & ~F.isnan(S.YIELD)
    )
    return pairs.agg(*M.regression_summary(pairs, S.YIELD, "heuristic", 4, "rows"))


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heuristic error per crop and overall (Crop null) on cleaned rows."""
    rows = cleaned(spark, data_dir)
    scored = rows.select(S.CROP, S.YIELD, _heuristic(rows).alias("heuristic"))
    out = scored.rollup(S.CROP).agg(*M.regression_summary(scored, S.YIELD, "heuristic", 4, "rows"))
    return out.orderBy(F.asc_nulls_last(S.CROP))


# Expected-result SQL (DuckDB dialect) for the jobs whose answer is fixed by the data.
_CLEAN_MODEL_ROWS = """
cleaned AS (
  SELECT DISTINCT * FROM observations
  WHERE record_id IS NOT NULL AND field_id IS NOT NULL AND observed_at IS NOT NULL
    AND Region IS NOT NULL AND Soil_Type IS NOT NULL AND Crop IS NOT NULL
    AND Rainfall_mm IS NOT NULL AND NOT isnan(Rainfall_mm)
    AND Temperature_Celsius IS NOT NULL AND NOT isnan(Temperature_Celsius)
    AND Fertilizer_Used IS NOT NULL AND Irrigation_Used IS NOT NULL
    AND Weather_Condition IS NOT NULL AND Days_to_Harvest IS NOT NULL
    AND Yield_tons_per_hectare IS NOT NULL AND NOT isnan(Yield_tons_per_hectare)
    AND Humidity_pct IS NOT NULL AND NOT isnan(Humidity_pct)
    AND Soil_pH IS NOT NULL AND NOT isnan(Soil_pH) AND NPK_Score IS NOT NULL)
"""

_HEURISTIC_SQL = """
CASE WHEN Rainfall_mm IS NULL OR isnan(Rainfall_mm) OR Temperature_Celsius IS NULL
          OR isnan(Temperature_Celsius) OR Days_to_Harvest IS NULL THEN NULL
     ELSE least(greatest(
        2.5 + 0.8 * (CASE WHEN upper(trim(Fertilizer_Used)) = 'TRUE' THEN 1.0 ELSE 0.0 END)
            + 0.6 * (CASE WHEN upper(trim(Irrigation_Used)) = 'TRUE' THEN 1.0 ELSE 0.0 END)
            + 0.5 * Rainfall_mm / 1000.0 + 0.3 * Temperature_Celsius / 40.0
            + 0.4 * Days_to_Harvest / 150.0, 1.0), 8.5) END
"""

HEURISTIC_YIELD_SQL = f"SELECT record_id, {_HEURISTIC_SQL} AS heuristic FROM observations"

# The rounded heuristic in exact integer units of 1e-7 (times 3000), rounded
# half away from zero with integer division.
_HEURISTIC_ROUNDED_SQL = """
CASE WHEN Rainfall_mm IS NULL OR isnan(Rainfall_mm) OR Temperature_Celsius IS NULL
          OR isnan(Temperature_Celsius) OR Days_to_Harvest IS NULL THEN NULL
     ELSE ((2 * least(greatest(
        CAST(75000000000 AS HUGEINT)
        + 24000000000 * (CASE WHEN upper(trim(Fertilizer_Used)) = 'TRUE' THEN 1 ELSE 0 END)
        + 18000000000 * (CASE WHEN upper(trim(Irrigation_Used)) = 'TRUE' THEN 1 ELSE 0 END)
        + 15 * TRY_CAST(round(Rainfall_mm * 1000000) AS HUGEINT)
        + 225 * TRY_CAST(round(Temperature_Celsius * 1000000) AS HUGEINT)
        + 80000000 * CAST(Days_to_Harvest AS HUGEINT),
        CAST(30000000000 AS HUGEINT)), CAST(255000000000 AS HUGEINT)) + 300000000)
        // 600000000) / 100.0 END
"""

YIELD_RECOMMENDATION_SQL = f"""
WITH h AS (SELECT record_id, {_HEURISTIC_ROUNDED_SQL} AS prediction FROM observations)
SELECT record_id, prediction,
       CASE WHEN prediction >= 5 THEN 'strong' WHEN prediction >= 3 THEN 'moderate'
            WHEN prediction IS NOT NULL THEN 'low' END AS tier
FROM h
"""

YIELD_BAND_SQL = """
SELECT record_id, Yield_tons_per_hectare,
       CASE WHEN isnan(Yield_tons_per_hectare) THEN NULL
            WHEN Yield_tons_per_hectare >= 0 AND Yield_tons_per_hectare < 3 THEN '0-3'
            WHEN Yield_tons_per_hectare >= 3 AND Yield_tons_per_hectare < 6 THEN '3-6'
            WHEN Yield_tons_per_hectare >= 6 AND Yield_tons_per_hectare <= 10 THEN '6-10' END AS band
FROM observations
"""

REGRESSION_METRICS_SQL = f"""
WITH p AS (SELECT {_HEURISTIC_SQL} AS h, Yield_tons_per_hectare AS y FROM observations),
q AS (SELECT h, y FROM p WHERE h IS NOT NULL AND y IS NOT NULL AND NOT isnan(y))
SELECT count(*) AS rows, round(sqrt(avg((h - y) * (h - y))), 4) AS rmse,
       round(1 - avg((h - y) * (h - y)) / nullif(var_pop(y), 0), 4) AS r2,
       round(avg(abs(h - y)), 4) AS mae
FROM q
"""

BASELINE_METRICS_SQL = f"""
WITH {_CLEAN_MODEL_ROWS},
p AS (SELECT Crop, {_HEURISTIC_SQL} AS h, Yield_tons_per_hectare AS y FROM cleaned)
SELECT Crop, count(*) AS rows, round(sqrt(avg((h - y) * (h - y))), 4) AS rmse,
       round(1 - avg((h - y) * (h - y)) / nullif(var_pop(y), 0), 4) AS r2,
       round(avg(abs(h - y)), 4) AS mae
FROM p GROUP BY ROLLUP (Crop)
"""

ONE_HOT_ENCODE_SQL = f"""
WITH {_CLEAN_MODEL_ROWS}
SELECT record_id,
       CAST(dense_rank() OVER (ORDER BY Region) - 1 AS INTEGER) AS Region_slot,
       CAST(dense_rank() OVER (ORDER BY Soil_Type) - 1 AS INTEGER) AS Soil_Type_slot,
       CAST(dense_rank() OVER (ORDER BY Crop) - 1 AS INTEGER) AS Crop_slot,
       CAST(dense_rank() OVER (ORDER BY Weather_Condition) - 1 AS INTEGER) AS Weather_Condition_slot
FROM cleaned
"""

COMPLETE_REQUESTS_SQL = """
SELECT request_id, Crop_Type AS Crop, Region, CAST(Rainfall_mm AS DOUBLE) AS Rainfall_mm,
       Temperature_C AS Temperature_Celsius, Humidity_pct, Soil_pH, NPK_Score,
       coalesce(Weather_Condition, 'Sunny') AS Weather_Condition,
       coalesce(Soil_Type, 'Loamy') AS Soil_Type,
       coalesce(Days_to_Harvest, 90) AS Days_to_Harvest,
       coalesce(Fertilizer_Used, 1.0) AS Fertilizer_Used,
       coalesce(Irrigation_Used, 1.0) AS Irrigation_Used
FROM requests
"""
