"""The random-forest yield model on MLlib.

Features are four one-hot blocks (region, soil, crop, weather; one slot per
value seen at fit time, in ascending text order, unseen values all zeros)
followed by rainfall, temperature, days to harvest and the two 0/1 flags,
unscaled. The label is the observed yield. Fitting, scoring and evaluation
all run on Spark: nothing is collected except model metadata.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstats import schema as S

FEATURES = "features"
PREDICTION = "prediction"

# Forest settings: 20 trees of depth at most 8, every feature tried at each
# split, fixed seed so a refit on the same rows gives the same forest.
NUM_TREES = 20
MAX_DEPTH = 8
FEATURE_SUBSET = "all"
SEED = 42
#: Rows that one task takes at least when a forest is fitted, once all cores are busy.
ROWS_PER_PARTITION = 250_000


def _value_col(c: str) -> str:
    return f"{c}_category_value"


def _slot_col(c: str) -> str:
    return f"{c}_slot_index"


def _onehot_col(c: str) -> str:
    return f"{c}_onehot"


# Prefix for category values before indexing: one-hot slot names come from
# the values, and an empty value (a real category here) would give an empty
# name. A common prefix keeps the text order and leaves null as null.
VALUE_PREFIX = "="


def category_values(categories: Sequence[str] = S.MODEL_CATEGORIES) -> SQLTransformer:
    """Copy each category column with the prefix; saved with the pipeline."""
    added = ", ".join(f"concat('{VALUE_PREFIX}', `{c}`) AS `{_value_col(c)}`" for c in categories)
    return SQLTransformer(statement=f"SELECT *, {added} FROM __THIS__")


def category_indexer(categories: Sequence[str] = S.MODEL_CATEGORIES) -> StringIndexer:
    """Slots in ascending text order; unseen and null values go past the end."""
    return StringIndexer(
        inputCols=[_value_col(c) for c in categories],
        outputCols=[_slot_col(c) for c in categories],
        handleInvalid="keep",
        stringOrderType="alphabetAsc",
    )


def category_encoder(categories: Sequence[str] = S.MODEL_CATEGORIES) -> OneHotEncoder:
    """One-hot blocks; the dropped last slot is the 'unseen' one, so unseen is all zeros."""
    return OneHotEncoder(
        inputCols=[_slot_col(c) for c in categories],
        outputCols=[_onehot_col(c) for c in categories],
        dropLast=True,
    )


def feature_assembler(
    categories: Sequence[str] = S.MODEL_CATEGORIES, numerics: Sequence[str] = S.MODEL_NUMERICS
) -> VectorAssembler:
    # "keep" lets a request with a missing measure through as NaN; scoring
    # then reports a null prediction for it instead of failing the job.
    return VectorAssembler(
        inputCols=[_onehot_col(c) for c in categories] + list(numerics),
        outputCol=FEATURES,
        handleInvalid="keep",
    )


def forest(label: str = S.YIELD) -> RandomForestRegressor:
    return RandomForestRegressor(
        featuresCol=FEATURES,
        labelCol=label,
        predictionCol=PREDICTION,
        numTrees=NUM_TREES,
        maxDepth=MAX_DEPTH,
        featureSubsetStrategy=FEATURE_SUBSET,
        seed=SEED,
    )


def yield_pipeline() -> Pipeline:
    return Pipeline(
        stages=[category_values(), category_indexer(), category_encoder(), feature_assembler(), forest()]
    )


def intermediate_columns(categories: Sequence[str] = S.MODEL_CATEGORIES) -> list[str]:
    return (
        [_value_col(c) for c in categories]
        + [_slot_col(c) for c in categories]
        + [_onehot_col(c) for c in categories]
        + [FEATURES]
    )


def in_few_partitions(rows: DataFrame) -> DataFrame:
    """The same rows in no more partitions than their number and the cores call for.

    Growing trees, every partition sends its statistics of all nodes at each
    level, however few rows it has.
    """
    return rows.coalesce(max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_PARTITION)))


def fit_yield_model(rows: DataFrame) -> PipelineModel:
    """Fit encoders and forest on cleaned rows with 0/1 flags, best persisted before."""
    return yield_pipeline().fit(in_few_partitions(rows))


def fit_candidates(rows: DataFrame) -> dict[str, PipelineModel]:
    """A linear model, the forest and boosted trees on the same encoded rows."""
    names = {"featuresCol": FEATURES, "labelCol": S.YIELD, "predictionCol": PREDICTION}
    kinds = {"linear": LinearRegression(**names), "forest": forest(), "boosted": GBTRegressor(**names, seed=SEED)}
    encoders = Pipeline(stages=[category_values(), category_indexer(), category_encoder(), feature_assembler()]).fit(rows)
    encoded = encoders.transform(rows).select(FEATURES, S.YIELD).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return {name: PipelineModel([*encoders.stages, kind.fit(encoded)]) for name, kind in kinds.items()}
    finally:
        encoded.unpersist()


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Load a saved model; a missing or unreadable location raises."""
    return PipelineModel.load(path)


def score(model: PipelineModel, rows: DataFrame, prediction: str = PREDICTION) -> DataFrame:
    """Add the model's prediction; null when a numeric input is missing."""
    scored = model.transform(rows).drop(*intermediate_columns())
    usable = F.lit(True)
    for c in S.MODEL_NUMERICS:
        usable = usable & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    out = scored.withColumn(PREDICTION, F.when(usable, F.col(PREDICTION)))
    return out if prediction == PREDICTION else out.withColumnRenamed(PREDICTION, prediction)


def regression_summary(
    df: DataFrame, label: str, prediction: str, decimals: int | None = 4, count_name: str = "rows"
) -> list[Column]:
    """Aggregates for rows, RMSE, R-squared and MAE over (label, prediction) pairs.

    R-squared is 1 - mean squared error / population variance of the label,
    null when that variance is 0. One pass computes all of them.
    """
    err = F.col(prediction) - F.col(label)
    mse = F.avg(err * err)
    metrics = {
        "rmse": F.sqrt(mse),
        "r2": F.lit(1.0) - F.try_divide(mse, F.when(F.var_pop(label) != 0, F.var_pop(label))),
        "mae": F.avg(F.abs(err)),
    }
    if decimals is not None:
        metrics = {k: F.round(v, decimals) for k, v in metrics.items()}
    return [F.count("*").alias(count_name)] + [v.alias(k) for k, v in metrics.items()]


def onehot_slots(rows: DataFrame, categories: Sequence[str] = S.MODEL_CATEGORIES) -> DataFrame:
    """Fit the indexer on ``rows`` and give each row its 0-based slots.

    A value unseen at fit time has a null slot (an all-zero block).
    """
    valued = category_values(categories).transform(rows)
    indexer: StringIndexerModel = category_indexer(categories).fit(valued)
    sizes = [len(labels) for labels in indexer.labelsArray]
    indexed = indexer.transform(valued)
    slots = [
        F.when(F.col(_slot_col(c)) < size, F.col(_slot_col(c))).cast("int").alias(f"{c}_slot")
        for c, size in zip(categories, sizes)
    ]
    return indexed.select(S.RECORD_ID, *slots)


def feature_vectors(rows: DataFrame, label: str = S.YIELD) -> DataFrame:
    """record_id, label and the feature vector as an array of doubles."""
    stages = [category_values(), category_indexer(), category_encoder(), feature_assembler()]
    fitted = Pipeline(stages=stages).fit(rows)
    out = fitted.transform(rows)
    return out.select(
        S.RECORD_ID,
        F.col(label).alias("label"),
        vector_to_array(F.col(FEATURES)).alias("features"),
    )


def source_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Forest importances summed per source column (one-hot slots together).

    Block sizes come from the fitted indexer, so slot i of the vector maps
    back to its column without parsing attribute names.
    """
    indexer = next(st for st in model.stages if isinstance(st, StringIndexerModel))
    rf = model.stages[-1]
    weights = rf.featureImportances.toArray().tolist()
    sources: list[str] = []
    for c, labels in zip(S.MODEL_CATEGORIES, indexer.labelsArray):
        sources.extend([c] * len(labels))
    sources.extend(S.MODEL_NUMERICS)
    if len(sources) != len(weights):
        raise ValueError(f"{len(weights)} importances for {len(sources)} features")
    totals: dict[str, float] = {c: 0.0 for c in S.MODEL_FEATURES}
    for name, w in zip(sources, weights):
        totals[name] += float(w)
    return spark.createDataFrame(list(totals.items()), "Feature string, Importance double")
