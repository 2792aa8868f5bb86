"""Plan shape: built-in operators only, pruned scans, no global windows on raw rows."""

import pytest

from fieldstats.plans import dashboard as D
from fieldstats.plans import enrich as EJ
from fieldstats.plans import model as MJ
from fieldstats.plans import preparation as P
from fieldstats.plans import reports as R


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    (R, "avg_yield_by_crop"), (R, "fertilizer_effect"), (R, "top_yield_records"),
    (R, "best_crop_per_region"), (D, "kpi_summary"), (D, "kpi_leaders"),
    (D, "yield_timeline"), (D, "yield_box_stats"), (D, "correlation_matrix"),
    (D, "yield_histogram"), (D, "kpi_period_change"), (D, "latest_records"),
    (P, "drop_duplicates"), (P, "backfill_timestamps"), (P, "batched_ingest"),
    (P, "csv_scan"), (P, "json_decode"), (MJ, "heuristic_yield"), (MJ, "baseline_metrics"),
    (EJ, "weather_enrich"), (EJ, "location_lookup"),
]


@pytest.mark.parametrize("mod,name", JOBS)
def test_no_python_evaluation(spark, sf001, mod, name):
    plan = _plan(getattr(mod, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_report_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(R.avg_yield_by_crop(spark, sf001))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert schema == "struct<Crop:string,Yield_tons_per_hectare:double>"


def test_member_filter_pushed_down(spark, sf001):
    plan = _plan(D.filter_members(spark, sf001))
    pushed = plan.split("PushedFilters: ")[1].split("]")[0]
    assert "In(Crop" in pushed and "Region" in pushed


def test_report_aggregates_partially_before_shuffle(spark, sf001):
    df = R.avg_yield_by_crop(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_avg" in text or "partial_sum" in text


def _single_partition_inputs(plan: str) -> list[str]:
    """The operator feeding each single-partition exchange in a plan."""
    lines = plan.splitlines()
    fed = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = [l for l in lines[i + 1:] if l.strip().lstrip(":+- ")]
            fed.append(below[0].strip().lstrip(":+- ") if below else "")
    return fed


@pytest.mark.parametrize("mod,name", [(P, "backfill_timestamps"), (P, "batched_ingest"),
                                      (D, "yield_box_stats"), (D, "kpi_period_change"),
                                      (D, "kpi_leaders"), (D, "yield_histogram")])
def test_single_partition_steps_only_see_aggregates(spark, sf001, mod, name):
    df = getattr(mod, name)(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in _single_partition_inputs(plan):
        assert "Aggregate(" in op, op


def test_refresh_retries_a_failed_step_once(spark):
    from fieldstats.plans.refresh import run_steps

    calls = {"flaky": 0, "broken": 0}

    def flaky():
        calls["flaky"] += 1
        if calls["flaky"] == 1:
            raise RuntimeError("first attempt fails")
        return spark.range(3)

    log = run_steps(spark, [("ok", lambda: spark.range(2)), ("flaky", flaky)]).collect()
    assert [(r.step, r.attempt, r.status, r.rows) for r in log] == [
        ("ok", 1, "ok", 2), ("flaky", 1, "failed", None), ("flaky", 2, "ok", 3)]

    def broken():
        calls["broken"] += 1
        raise RuntimeError("always fails")

    with pytest.raises(RuntimeError):
        run_steps(spark, [("broken", broken), ("never", lambda: spark.range(1))])
    assert calls["broken"] == 2


def test_command_line_params(spark, sf0001, capsys):
    from fieldstats.__main__ import main, parse_params

    assert parse_params(['crops=["Wheat"]', "fallback=true", "kafka_servers=broker:9092"]) == {
        "crops": ["Wheat"], "fallback": True, "kafka_servers": "broker:9092"}
    assert main(["kpi_summary", sf0001, "--param", 'crops=["Wheat"]']) == 0
    assert "Avg_Yield" in capsys.readouterr().out


def test_scoring_predicts_once_per_row(spark, sf001):
    import re

    from fieldstats.session import fresh_folder

    path = fresh_folder(spark, "plan_model")
    MJ.train_yield_model(spark, sf001, path)
    for df in (MJ.score_requests(spark, sf001, path), MJ.batch_score(spark, sf001, path)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        # the forest's prediction is the one UDF applied to the feature vector
        assert len(re.findall(r"UDF\(features#", plan)) == 1
