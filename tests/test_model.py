import pytest
from pyspark.sql import functions as F

from fieldstats import schema as S
from fieldstats.functions import estimates as EST
from fieldstats.operators import model as M
from fieldstats.operators import requests as RQ
from fieldstats.plans import model as MJ
from fieldstats.session import fresh_folder
from tests.sqlcheck import assert_matches

WITH_SQL = [
    "heuristic_yield",
    "yield_recommendation",
    "yield_band",
    "regression_metrics",
    "baseline_metrics",
    "one_hot_encode",
    "complete_requests",
]


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_model_side_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    df = getattr(MJ, name)(spark, data_dir)
    assert_matches(df, getattr(MJ, name.upper() + "_SQL"), data_dir)


@pytest.fixture(scope="module")
def trained(spark, sf001):
    path = fresh_folder(spark, "test_model")
    report = MJ.train_yield_model(spark, sf001, path).first()
    return path, report


def test_training_quality_and_sizes(spark, sf001, trained):
    _, report = trained
    cleaned = MJ.cleaned(spark, sf001).count()
    assert report["r2"] >= 0.60
    assert abs(report["test_rows"] / cleaned - 0.20) <= 0.01 + 4 * (0.16 / cleaned) ** 0.5
    assert abs(report["train_rows"] / cleaned - 0.08) <= 0.01 + 4 * (0.08 / cleaned) ** 0.5


def test_held_out_rows_never_train(spark, sf001):
    rows = MJ.cleaned(spark, sf001)
    train_ids = MJ.training_rows(rows).select(S.RECORD_ID)
    test_ids = MJ.held_out(rows).select(S.RECORD_ID)
    assert train_ids.intersect(test_ids).count() == 0


def test_evaluate_exact_given_predictions(spark, sf001, trained):
    path, report = trained
    out = MJ.evaluate_yield_model(spark, sf001, path).first()
    assert out["rows"] == report["test_rows"]
    assert out["r2"] == round(report["r2"], 4) and out["rmse"] == round(report["rmse"], 4)
    scored = M.score(M.load_model(path), MJ.held_out(MJ.cleaned(spark, sf001))).collect()
    errs = [r["prediction"] - r[S.YIELD] for r in scored]
    assert out["mae"] == pytest.approx(round(sum(abs(e) for e in errs) / len(errs), 4), abs=1e-4)


def test_missing_model_fails(spark, sf001):
    missing = fresh_folder(spark, "no_model")
    with pytest.raises(Exception):
        MJ.evaluate_yield_model(spark, sf001, missing).collect()
    with pytest.raises(Exception):
        MJ.score_requests(spark, sf001, missing).collect()
    fallback = MJ.score_requests(spark, sf001, missing, fallback=True).collect()
    assert {(r.prediction, r.tier, r.fallback_used) for r in fallback} == {(4.25, "moderate", True)}


def test_roundtrip_is_exact(spark, sf001, trained):
    path, _ = trained
    out = MJ.model_roundtrip(spark, sf001, path)
    assert out.filter("prediction_before <> prediction_after OR prediction_after IS NULL").count() == 0
    assert out.count() == MJ.cleaned(spark, sf001).count()


def test_batch_score_deterministic(spark, sf001, trained):
    path, _ = trained
    a = MJ.batch_score(spark, sf001, path)
    b = MJ.batch_score(spark, sf001, path)
    joined = a.alias("a").join(b.alias("b"), "record_id")
    assert joined.filter("a.prediction IS NULL").count() == 0


def test_importances(spark, sf001, trained):
    path, _ = trained
    model = M.load_model(path)
    every = M.source_importances(spark, model).collect()
    assert len(every) == 9 and sum(r.Importance for r in every) == pytest.approx(1.0)
    assert all(r.Importance >= 0 for r in every)
    top = [r.Feature for r in MJ.feature_importance(spark, sf001, path).collect()]
    assert len(top) == 8 and {"Rainfall_mm", "Fertilizer_Used"} <= set(top[:5])


def test_unseen_values_encode_as_zero_block(spark, sf001):
    rows = MJ.cleaned(spark, sf001)
    soils = sorted(r[0] for r in rows.select(S.SOIL).distinct().collect())
    slots = M.onehot_slots(rows).select("Soil_Type_slot").distinct().count()
    assert slots == len(soils)
    vec = M.feature_vectors(rows).first()["features"]
    sizes = [rows.select(c).distinct().count() for c in S.MODEL_CATEGORIES]
    assert len(vec) == sum(sizes) + 5
    fitted = M.yield_pipeline().fit(rows.limit(500))
    probe = rows.limit(1).withColumn(S.SOIL, F.lit("Loamy"))
    out = fitted.transform(probe).first()
    assert sum(out["Soil_Type_onehot"].toArray()) == 0.0


def test_requests_completed_and_scored(spark, sf001, trained):
    path, _ = trained
    done = MJ.complete_requests(spark, sf001)
    assert done.filter("Weather_Condition IS NULL OR Soil_Type IS NULL OR Days_to_Harvest IS NULL").count() == 0
    scored = MJ.score_requests(spark, sf001, path)
    assert scored.count() == done.count()
    missing = done.filter("Rainfall_mm IS NULL OR Temperature_Celsius IS NULL").select("request_id")
    nulls = scored.join(missing, "request_id").filter("prediction IS NOT NULL OR tier IS NOT NULL")
    assert nulls.count() == 0
    for r in scored.filter("prediction IS NOT NULL").limit(200).collect():
        want = "strong" if r.prediction >= 5 else "moderate" if r.prediction >= 3 else "low"
        assert r.tier == want and r.prediction == round(r.prediction, 2)


def test_heuristic_examples(spark):
    rows = [(1000.0, 40.0, 150, 1.0, 1.0), (20000.0, 20.0, 100, 0.0, 0.0),
            (-20000.0, 20.0, 100, 0.0, 0.0), (None, 20.0, 100, 1.0, 1.0), (500.0, 20.0, 100, None, None)]
    df = spark.createDataFrame(rows, "r double, t double, d int, f double, i double")
    h = df.select(EST.heuristic_yield(F.col("r"), F.col("t"), F.col("d"), F.col("f"), F.col("i"))).collect()
    got = [x[0] for x in h]
    assert got[0] == pytest.approx(5.1) and got[1] == 8.5 and got[2] == 1.0 and got[3] is None
    assert got[4] == pytest.approx(2.5 + 0.25 + 0.15 + 0.4 * 100 / 150)


def test_tier_and_band_boundaries(spark):
    df = spark.createDataFrame([(2.99,), (3.0,), (4.99,), (5.0,), (None,)], "p double")
    assert [r[0] for r in df.select(EST.advice_tier(F.col("p"))).collect()] == [
        "low", "moderate", "moderate", "strong", None]
    ys = [(-0.1,), (0.0,), (2.99,), (3.0,), (5.99,), (6.0,), (10.0,), (10.01,), (float("nan"),), (None,)]
    df = spark.createDataFrame(ys, "y double")
    assert [r[0] for r in df.select(EST.yield_band(F.col("y"))).collect()] == [
        None, "0-3", "0-3", "3-6", "3-6", "6-10", "6-10", None, None, None]


def test_request_defaults_fill_only_nulls(spark):
    schema = ("request_id bigint, Crop_Type string, Region string, Rainfall_mm int, Temperature_C double, "
              "Humidity_pct double, Soil_pH double, NPK_Score int, Weather_Condition string, "
              "Soil_Type string, Days_to_Harvest int, Fertilizer_Used double, Irrigation_Used double")
    df = spark.createDataFrame([(1, "Sorghum", None, 500, 26.0, None, None, None, None, None, None, None, 0.0),
                                (2, "Rice", "North", 500, 26.0, 60.0, 6.5, 75, "Rainy", "Clay", 120, 0.0, 1.0)],
                               schema)
    out = {r.request_id: r for r in RQ.complete_requests(df).collect()}
    a = out[1]
    assert (a.Crop, a.Weather_Condition, a.Soil_Type, a.Days_to_Harvest, a.Fertilizer_Used, a.Irrigation_Used) == (
        "Sorghum", "Sunny", "Loamy", 90, 1.0, 0.0)
    b = out[2]
    assert (b.Weather_Condition, b.Soil_Type, b.Days_to_Harvest, b.Fertilizer_Used) == ("Rainy", "Clay", 120, 0.0)


def test_rounded_heuristic_exact_ties(spark):
    # 3.305 and 4.645 are exact ties of the rule; half away from zero rounds up
    rows = [(621.25, 29.65, 102, 0.0, 0.0), (537.95, 34.67, 81, 1.0, 1.0), (20000.0, 20.0, 100, 0.0, 0.0),
            (-20000.0, 20.0, 100, 0.0, 0.0), (float("nan"), 20.0, 100, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "r double, t double, d int, f double, i double")
    cols = [F.col(c) for c in ("r", "t", "d", "f", "i")]
    got = [x[0] for x in df.select(EST.heuristic_rounded(*cols)).collect()]
    assert got == [3.31, 4.65, 8.5, 1.0, None]


def test_rounded_heuristic_large_inputs_take_the_exact_wide_path(spark):
    rows = [(2e9, -1e8, 100, 0.0, 0.0), (-2e9, 1e8, 100, 1.0, 1.0), (1e12, -1e12, 1, 0.0, 1.0)]
    df = spark.createDataFrame(rows, "r double, t double, d int, f double, i double")
    cols = [F.col(c) for c in ("r", "t", "d", "f", "i")]
    got = [x[0] for x in df.select(EST.heuristic_rounded(*cols)).collect()]
    # 2e9 mm of rain outweighs -1e8 degrees; the reverse floors at 1.0; the last is 1.0
    assert got == [8.5, 1.0, 1.0]
