"""What-if prediction requests: completing them and scoring them."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldstats import schema as S
from fieldstats.functions.estimates import advice_tier
from fieldstats.operators.model import score

# Request form names -> storage names used by the model.
REQUEST_NAMES = {"Crop_Type": S.CROP, "Temperature_C": S.TEMP}

COMPLETED_COLUMNS = (
    "request_id", S.CROP, S.REGION, S.RAIN, S.TEMP, S.HUMIDITY, S.PH, S.NPK,
    S.WEATHER, S.SOIL, S.DAYS, S.FERT, S.IRR,
)


def complete_requests(requests: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Storage names, double rainfall, and defaults for absent optional inputs.

    Defaults fill nulls only (and columns the request table lacks); text is
    kept as given, so an unseen soil or crop stays and encodes as all zeros.
    """
    defaults = {**S.REQUEST_DEFAULTS, **(defaults or {})}
    present = {k: v for k, v in REQUEST_NAMES.items() if k in requests.columns}
    df = requests.withColumnsRenamed(present)
    fills = {}
    for name, value in defaults.items():
        base = F.col(name) if name in df.columns else F.lit(None)
        kind = {S.DAYS: "int", S.FERT: "double", S.IRR: "double"}.get(name, "string")
        fills[name] = F.coalesce(base.cast(kind), F.lit(value).cast(kind))
    df = df.withColumns(fills).withColumn(S.RAIN, F.col(S.RAIN).cast("double"))
    for name in COMPLETED_COLUMNS:
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None))
    return df.select(*COMPLETED_COLUMNS)


def score_requests(
    completed: DataFrame, model: PipelineModel | None, fallback: bool = False
) -> DataFrame:
    """Prediction at 2 decimals, advice tier and whether the fallback was used.

    Without a model the job fails unless ``fallback`` is set; then every
    prediction is the fixed fallback value and is marked as such.
    """
    if model is None:
        if not fallback:
            raise FileNotFoundError("no saved yield model; pass fallback=True to use the fixed value")
        return completed.select(
            "request_id",
            F.lit(S.FALLBACK_PREDICTION).alias("prediction"),
            advice_tier(F.lit(S.FALLBACK_PREDICTION)).alias("tier"),
            F.lit(True).alias("fallback_used"),
        )
    scored = score(model, completed)
    rounded = F.round(F.col("prediction"), 2)
    return scored.select(
        "request_id",
        rounded.alias("prediction"),
        advice_tier(rounded).alias("tier"),
        F.lit(False).alias("fallback_used"),
    )
