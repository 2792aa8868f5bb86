"""What the yield model says about other crops and about the coming quarters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldstats import schema as S
from fieldstats.functions.estimates import heuristic_yield
from fieldstats.functions.timeparts import utc_date
from fieldstats.operators import model as M
from fieldstats.operators.requests import complete_requests
from fieldstats.plans.model import cleaned, model_location
from fieldstats.sources.tables import requests

CANDIDATES = ("Wheat", "Rice", "Maize", "Barley", "Soybean", "Cotton")


def recommend_crops(spark: SparkSession, data_dir: str, model_path: str | None = None, crops: Sequence[str] = CANDIDATES) -> DataFrame:
    """Every candidate crop's predicted yield under each request's conditions.

    ``place`` ranks the candidates by the rounded prediction, equal ones by name.
    A request without rainfall or temperature gets neither. The model must have
    been saved.
    """
    model = M.load_model(model_path or model_location(spark, data_dir))
    asked = complete_requests(requests(spark, data_dir)).withColumnRenamed(S.CROP, "_asked")
    planted = asked.withColumn(S.CROP, F.explode(F.array(*map(F.lit, sorted(set(crops))))))
    scored = M.score(model, planted).withColumn("prediction", F.round("prediction", 2))
    order = Window.partitionBy("request_id").orderBy(F.desc("prediction"), S.CROP)
    place = F.when(F.col("prediction").isNotNull(), F.row_number().over(order))
    return scored.select("request_id", S.CROP, "prediction", place.alias("place"), F.coalesce(F.col(S.CROP) == F.col("_asked"), F.lit(False)).alias("requested"))


def backtest_yield_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a model of all earlier readings predicts each quarter, next to
    the rule of thumb.

    One model is fitted for every quarter that has readings before it, as the
    regular retraining would have done at its start.
    """
    quarter = F.trunc(utc_date(F.col(S.OBSERVED_AT)), "quarter")
    rows = cleaned(spark, data_dir).withColumn("quarter", quarter).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        quarters = sorted(r.quarter for r in rows.select("quarter").distinct().collect())
        table = []
        for begin in quarters[1:]:
            earlier = rows.where(F.col("quarter") < F.lit(begin))
            tested = M.score(M.fit_yield_model(earlier), rows.where(F.col("quarter") == F.lit(begin)))
            tested = tested.withColumn("_rule", heuristic_yield(*(F.col(c) for c in S.MODEL_NUMERICS)))
            rule = F.sqrt(F.avg((F.col("_rule") - F.col(S.YIELD)) ** 2)).alias("heuristic_rmse")
            found = tested.agg(*M.regression_summary(tested, S.YIELD, "prediction", None, "test_rows"), rule).first()
            table.append((begin, earlier.count(), found.test_rows, found.rmse, found.r2, found.mae, found.heuristic_rmse))
    finally:
        rows.unpersist()
    return spark.createDataFrame(table, "quarter date, train_rows long, test_rows long, rmse double, r2 double, mae double, heuristic_rmse double")
