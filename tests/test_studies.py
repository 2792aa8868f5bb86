"""Analytics, effects, suspect readings, silences, the refreshed summary and the model's advice."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fieldstats import schema as S
from fieldstats.operators import cleaning as C
from fieldstats.operators import model as M
from fieldstats.plans import advice, analytics, effects, quality, summary
from fieldstats.plans import model as MJ
from fieldstats.session import fresh_folder
from fieldstats.sources.tables import observations
from tests.sqlcheck import assert_matches


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_analytics(spark, folder):
    processed = fresh_folder(spark, "processed")
    found = analytics.dashboard_analytics(spark, folder, processed=processed)
    assert_matches(found, analytics.DASHBOARD_ANALYTICS_SQL, folder)
    rows = analytics.filtered_rows(spark, folder, processed=processed)
    points = analytics.analytics_points(spark, folder, processed=processed)
    assert points.count() == min(1500, rows.count())
    assert points.exceptAll(rows.select(*points.columns)).isEmpty()


def test_analytics_read_the_processed_table(spark, sf0001):
    processed = fresh_folder(spark, "processed")
    C.clean_observations(observations(spark, sf0001)).where("Crop = 'Rice'").write.parquet(processed)
    found = analytics.dashboard_analytics(spark, sf0001, regions=(), start=None, end=None, processed=processed)
    assert [r.item for r in found.where("chart = 'box' AND measure = 'Records'").collect()] == ["Rice"]
    nothing = analytics.dashboard_analytics(spark, sf0001, crops=["no such crop"], processed=processed).collect()
    assert len(nothing) == 36 and all(r.chart == "heatmap" and r.value is None for r in nothing)


def test_practice_effects(spark, folder):
    assert_matches(effects.practice_effects(spark, folder), effects.PRACTICE_EFFECTS_SQL, folder)


def test_suspect_readings(spark, folder):
    target = fresh_folder(spark, "checked")
    assert_matches(quality.suspect_readings(spark, folder, folder=target), quality.SUSPECT_READINGS_SQL, folder)
    parts = [spark.read.parquet(f"{target}/{name}") for name in ("suspect", "plausible")]
    assert parts[0].unionByName(parts[1]).exceptAll(observations(spark, folder)).isEmpty()
    assert sum(p.count() for p in parts) == observations(spark, folder).count()


def test_recommended_crops(spark, sf0001):
    path = fresh_folder(spark, "advice_model")
    MJ.train_yield_model(spark, sf0001, path)
    found = advice.recommend_crops(spark, sf0001, path)
    scores = {r.request_id: r.prediction for r in MJ.score_requests(spark, sf0001, path).collect()}
    by_request = {}
    for row in found.collect():
        by_request.setdefault(row.request_id, []).append(row)
    assert set(by_request) == set(scores)
    for request, rows in by_request.items():
        assert sorted(r.Crop for r in rows) == sorted(advice.CANDIDATES)
        assert all(r.prediction == scores[request] for r in rows if r.requested)
        if rows[0].prediction is None:
            assert all(r.place is None for r in rows)
        else:
            ranked = sorted(rows, key=lambda r: (-r.prediction, r.Crop))
            assert [r.place for r in ranked] == list(range(1, len(rows) + 1))
    with pytest.raises(Exception):
        advice.recommend_crops(spark, sf0001, fresh_folder(spark, "no_model"))


def test_forests_are_fitted_on_few_partitions(spark, monkeypatch):
    rows = spark.range(1_000).repartition(90)
    cores = spark.sparkContext.defaultParallelism
    few = M.in_few_partitions(rows)
    assert few.rdd.getNumPartitions() == min(90, cores) and few.distinct().count() == 1_000
    monkeypatch.setattr(M, "ROWS_PER_PARTITION", 15)
    assert M.in_few_partitions(rows).rdd.getNumPartitions() == min(90, max(67, cores))
    fitted = []
    monkeypatch.setattr(M, "yield_pipeline", lambda: type("Fit", (), {"fit": lambda self, given: fitted.append(given.rdd.getNumPartitions())})())
    M.fit_yield_model(rows)
    assert fitted == [min(90, max(67, cores))]


def test_backtest(spark, sf001):
    found = advice.backtest_yield_model(spark, sf001).orderBy("quarter").collect()
    rows = MJ.cleaned(spark, sf001)
    for r in found:
        begin = dt.datetime(r.quarter.year, r.quarter.month, 1, tzinfo=dt.timezone.utc)
        assert r.train_rows == rows.where(F.col(S.OBSERVED_AT) < F.lit(begin)).count()
        if r.train_rows >= 10_000 and r.test_rows >= 1_000:
            assert r.r2 >= 0.6 and r.rmse < r.heuristic_rmse
    assert found[0].train_rows + sum(r.test_rows for r in found) == rows.count()
