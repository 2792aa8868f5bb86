"""Jobs that hand results to each other, and the tables they leave."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fieldstats import schema as S
from fieldstats.operators import cleaning as C
from fieldstats.operators import enrich as EN
from fieldstats.plans import enrich as EJ
from fieldstats.plans import model as MJ
from fieldstats.plans import overview as OV
from fieldstats.plans import refresh as RF
from fieldstats.plans import uploads as U
from fieldstats.session import fresh_folder
from fieldstats.sources.tables import observations
from tests.sqlcheck import assert_matches, canonical


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_observation_weather(spark, request, table):
    folder = request.getfixturevalue(table)
    found = EJ.observation_weather(spark, folder)
    assert found.count() == observations(spark, folder).count()
    assert_matches(found, EJ.OBSERVATION_WEATHER_SQL, folder)


def test_weather_at_ties_and_gaps(spark):
    at = lambda hour, minute=0: dt.datetime(2025, 1, 1 + hour // 24, hour % 24, minute)
    seen = spark.createDataFrame(
        [(1, at(0), "N", 1.0), (2, at(5), "N", 1.0), (3, at(40), "N", 1.0), (4, None, "N", 1.0), (5, at(5), None, 1.0), (6, at(5), "S", 1.0)],
        f"{S.RECORD_ID} long, {S.OBSERVED_AT} timestamp, {S.REGION} string, {S.YIELD} double",
    )
    readings = spark.createDataFrame(
        [(7, "Town", at(5), None), (8, "Town", at(5), 2.0), (9, "Town", at(5, 1), 3.0), (10, "Town", None, 4.0), (11, "Elsewhere", at(5), 5.0)],
        "reading_id long, place string, read_at timestamp, Temperature_C double",
    ).withColumns({c: F.lit(1.0) for c in ("Humidity_pct", "rainfall_mm", "wind_kmh")} | {"condition": F.lit("Rain")})
    places = spark.createDataFrame([("Town", "city", "N"), ("S", "region", "S")], "place_name string, place_kind string, region string")
    found = {r[0]: r.reading_id for r in EN.observation_weather(seen, readings, places).collect()}
    assert found == {1: None, 2: 8, 3: 9, 4: None, 5: None, 6: None}


def test_overview_from_the_stored_summary(spark, sf001):
    summary = OV.daily_summary(spark, sf001)
    assert_matches(OV.dashboard_overview(spark, sf001, summary=summary), OV.DASHBOARD_OVERVIEW_SQL, sf001)
    none = OV.dashboard_overview(spark, sf001, crops=["no such crop"], summary=summary).collect()
    assert [tuple(r) for r in none] == [("total", None, None, None, 0, 0.0, 0.0, 0.0)]


def test_uploads_merge_once(spark, odd):
    folder = fresh_folder(spark, "merge_test")
    added = U.merge_uploads(spark, odd, folder)
    assert added.count() == added.distinct().count() > 0
    merged = spark.read.parquet(f"{folder}/observations")
    before = observations(spark, odd)
    assert merged.count() == before.count() + added.count() and merged.columns == before.columns
    assert added.subtract(merged.select(*added.columns)).isEmpty()
    assert spark.read.parquet(f"{folder}/quarantine").columns == ["file_name", "line_no", "line"]


def test_text_dates(spark):
    texts = ["2025-02-03", "2025-02-03 04:05:06", "2025-02-03T04:05:06.000007Z", "2025-02-03 06:05:06+02:00", None]
    rows = spark.createDataFrame([(t,) for t in texts], f"{S.D_DATE} string")
    found = C.coerce_types(rows)
    micros = [r[0] for r in found.select(F.unix_micros(S.D_DATE)).collect()]
    day = int(dt.datetime(2025, 2, 3, tzinfo=dt.timezone.utc).timestamp()) * 10**6
    time = (4 * 3600 + 5 * 60 + 6) * 10**6
    assert micros == [day, day + time, day + time + 7, day + time, None]
    assert C.coerce_types(found) is found
    for wrong in ("2025-02-30", "soon", "12:30:00", ""):
        with pytest.raises(Exception, match="not a date"):
            C.coerce_types(spark.createDataFrame([(wrong,)], f"{S.D_DATE} string")).collect()


def test_best_model_is_saved(spark, sf001):
    path = fresh_folder(spark, "best_model")
    found = {r.model: r for r in MJ.select_yield_model(spark, sf001, path).collect()}
    assert set(found) == {"heuristic", "linear", "forest", "boosted"}
    best = [r for r in found.values() if r.selected]
    assert len(best) == 1 and best[0].rmse == min(r.rmse for n, r in found.items() if n != "heuristic")
    assert best[0].r2 >= 0.6 and best[0].rmse < found["heuristic"].rmse
    again = MJ.evaluate_yield_model(spark, sf001, path).first()
    assert again.rmse == pytest.approx(best[0].rmse, abs=1e-3)


def test_daily_runs_take_in_only_new_messages(spark, sf001):
    folder = fresh_folder(spark, "daily_test")
    first, second = RF.successive_daily_runs(spark, sf001, folder=folder).collect()
    rows = observations(spark, sf001)
    assert first.published + second.published == rows.count()
    clean = C.drop_nulls(rows.select(*S.MESSAGE_FIELDS)).distinct()
    assert second.table_rows == first.added + second.added == clean.count()
    assert second.r2 >= 0.6
    assert canonical(spark.read.parquet(f"{folder}/reports").groupBy("run_no").agg(F.count_distinct("report"))) == [(1, 10), (2, 10)]
    RF.daily_run(spark, rows.limit(100), folder, 3)
    assert spark.read.parquet(f"{folder}/records").count() == second.table_rows


def test_a_repeated_step_stores_its_rows_once(spark, sf0001, monkeypatch):
    """The reports fail after they were written once; the second try replaces them."""
    folder, tries = fresh_folder(spark, "repeated_step"), []
    report = RF.sql_reports

    def failing_once(records):
        tries.append(1)
        result = report(records)
        if len(tries) == 1:
            result.withColumns({"run_no": F.lit(1), "saved_at": F.current_timestamp()}).write.partitionBy("run_no").parquet(f"{folder}/reports")
            raise RuntimeError("made up for the test")
        return result

    monkeypatch.setattr(RF, "sql_reports", failing_once)
    log = RF.daily_run(spark, observations(spark, sf0001), folder, 1)
    assert [(r.step, r.status) for r in log.collect() if r.step == "reports"] == [("reports", "failed"), ("reports", "ok")]
    assert spark.read.parquet(f"{folder}/reports").count() == report(spark.read.parquet(f"{folder}/records")).count()
    again = RF.daily_run(spark, observations(spark, sf0001), folder, 1)
    assert {r.status for r in again.collect()} == {"ok"}
    assert spark.read.parquet(f"{folder}/messages").count() == observations(spark, sf0001).count()


def test_only_new_observations_are_published(spark, sf0001):
    folder = fresh_folder(spark, "only_new")
    rows = observations(spark, sf0001)
    first, second = rows.where(F.col("record_id") % 3 > 0), rows
    RF.message_batches(first).withColumn("run_no", F.lit(1)).write.parquet(f"{folder}/messages")
    assert RF.unpublished(rows, fresh_folder(spark, "nothing_sent")).count() == rows.count()
    left = RF.unpublished(second, folder)
    assert canonical(left) == canonical(rows.where(F.col("record_id") % 3 == 0))
