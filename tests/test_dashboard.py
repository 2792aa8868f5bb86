import datetime as dt

import pytest
from pyspark.sql import functions as F

from fieldstats.operators import cleaning as C
from fieldstats.operators import dashboard_cube as DC
from fieldstats.operators import explore as E
from fieldstats.operators.sampling import sample_capped
from fieldstats.plans import dashboard as D
from fieldstats.session import fresh_folder
from fieldstats.sources.tables import observations
from tests.sqlcheck import assert_matches, canonical

WITH_SQL = [
    "kpi_summary",
    "kpi_leaders",
    "distinct_values",
    "date_bounds",
    "yield_timeline",
    "yield_box_stats",
    "yield_histogram",
    "kpi_period_change",
    "latest_records",
    "filter_members",
    "filter_date_range",
]
ORDERED = {"latest_records"}

UTC = dt.timezone.utc


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_dashboard_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    df = getattr(D, name)(spark, data_dir)
    assert_matches(df, getattr(D, name.upper() + "_SQL"), data_dir, ordered=name in ORDERED)


def test_dashboard_dataset_from_landed_rows(spark, sf001):
    df = D.dashboard_dataset(spark, sf001, fresh_folder(spark, "absent"))
    assert_matches(df, D.DASHBOARD_DATASET_SQL, sf001)


def _rows(spark, data):
    schema = (
        "record_id bigint, Date timestamp, Region string, Crop_Type string, "
        "Temperature_C double, Yield_Tons_ha double, NPK_Score int"
    )
    return spark.createDataFrame(data, schema)


def test_kpi_summary_empty_gives_zeros(spark, sf001):
    out = D.kpi_summary(spark, sf001, crops=["no such crop"]).collect()
    assert [tuple(r) for r in out] == [(0, 0.0, 0.0, 0.0)]


def test_kpi_summary_wheat_only(spark, sf001):
    everything = D.kpi_summary(spark, sf001).first()
    wheat = D.kpi_summary(spark, sf001, crops=["Wheat"]).first()
    assert 0 < wheat["Records"] < everything["Records"]


def test_kpi_leaders_empty(spark):
    empty = _rows(spark, [])
    assert tuple(E.kpi_leaders(empty).first()) == (0, None, None, None)


def test_kpi_leaders_tie_goes_to_smallest(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    data = [(1, t, "b", "Rice", 20.0, 3.0, 50), (2, t, "a", "Maize", 20.0, 3.0, 50)]
    out = E.kpi_leaders(_rows(spark, data)).first()
    assert (out["Best_Crop"], out["Best_Region"]) == ("Maize", "a")


@pytest.mark.parametrize("crops", ["AB", "BA"])
def test_kpi_leaders_tie_in_any_row_order(spark, crops):
    """0.1 + 0.2 + 0.3 depends on the order of additions, and so must not decide."""
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    yields = {crops[0]: [0.1, 0.2, 0.3], crops[1]: [0.3, 0.2, 0.1, 0.1, 0.2, 0.3]}
    data = [(i, t, "North", crop, 20.0, y, 50) for crop in crops for i, y in enumerate(yields[crop])]
    rows = _rows(spark, data).coalesce(1)
    assert E.kpi_leaders(rows).first()["Best_Crop"] == "A"
    assert DC.kpi_leaders(DC.daily_cube(rows)).first()["Best_Crop"] == "A"


def test_week_labels_sunday(spark):
    data = [
        (1, dt.datetime(2024, 1, 7, 23, 59, tzinfo=UTC), "N", "Rice", 20.0, 1.0, 50),
        (2, dt.datetime(2024, 1, 8, 0, 0, tzinfo=UTC), "N", "Rice", 20.0, 3.0, 50),
    ]
    out = E.yield_timeline(_rows(spark, data), "W").collect()
    assert [r["period_end"] for r in out] == [dt.date(2024, 1, 7), dt.date(2024, 1, 14)]
    months = E.yield_timeline(_rows(spark, data), "M").collect()
    assert [(r["period_end"], r["Records"]) for r in months] == [(dt.date(2024, 1, 31), 2)]


def test_quartiles_interpolate(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    data = [(i, t, "N", "Rice", 20.0, float(v), 50) for i, v in enumerate([1, 2, 3, 4])]
    data += [(9, t, "N", "Maize", 20.0, 7.0, 50)]
    out = {r["Crop_Type"]: r for r in E.yield_box_stats(_rows(spark, data)).collect()}
    r = out["Rice"]
    assert (r["Min"], r["Q1"], r["Median"], r["Q3"], r["Max"]) == (1.0, 1.75, 2.5, 3.25, 4.0)
    m = out["Maize"]
    assert (m["Records"], m["Q1"], m["Median"], m["Q3"]) == (1, 7.0, 7.0, 7.0)


def test_quartiles_same_under_few_or_many_partitions(spark, sf001):
    rows = D.rows(spark, sf001)
    a = sorted(map(tuple, E.yield_box_stats(rows.repartition(1)).collect()))
    b = sorted(map(tuple, E.yield_box_stats(rows.repartition(13)).collect()))
    assert a == b


def test_approx_quartiles_within_rank_error(spark, sf001):
    rows = D.rows(spark, sf001)
    values = {}
    for r in rows.select("Crop_Type", "Yield_Tons_ha").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in D.yield_box_stats_approx(spark, sf001).collect():
        vs = sorted(values[r["Crop_Type"]])
        n = len(vs)
        assert r["Records"] == n and r["Min"] == vs[0] and r["Max"] == vs[-1]
        assert r["Min"] <= r["Q1"] <= r["Median"] <= r["Q3"] <= r["Max"]
        for p, q in ((0.25, r["Q1"]), (0.5, r["Median"]), (0.75, r["Q3"])):
            ranks = [i + 1 for i, v in enumerate(vs) if v == q]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_correlation_laws(spark, sf001):
    cells = {(r.var_x, r.var_y): r.r for r in D.correlation_matrix(spark, sf001).collect()}
    assert len(cells) == 36
    for (x, y), r in cells.items():
        assert r is not None and -1.0 <= r <= 1.0
        assert r == pytest.approx(cells[(y, x)])
        if x == y:
            assert r == 1.0


def test_correlation_matches_duckdb_corr(spark, sf001):
    from tests.sqlcheck import duck_rows

    sql = (
        f"WITH {D.DASHBOARD_ROWS_SQL} SELECT corr(Rainfall_mm, Yield_Tons_ha), "
        "corr(Temperature_C, NPK_Score) FROM dashboard"
    )
    _, [(a, b)] = duck_rows(sql, sf001)
    cells = {(r.var_x, r.var_y): r.r for r in D.correlation_matrix(spark, sf001).collect()}
    assert cells[("Rainfall_mm", "Yield_Tons_ha")] == pytest.approx(a, abs=1e-9)
    assert cells[("Temperature_C", "NPK_Score")] == pytest.approx(b, abs=1e-9)


def test_correlation_constant_column_is_null(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)], "a double, b double")
    cells = {(r.var_x, r.var_y): r.r for r in E.correlation_matrix(df, ["a", "b"]).collect()}
    assert cells[("a", "b")] is None and cells[("a", "a")] is None and cells[("b", "b")] == 1.0
    del t


def test_histogram_edges(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    data = [(i, t, "N", "Rice", 20.0, float(v), 50) for i, v in enumerate([0.0, 1.0, 2.5, 10.0])]
    out = E.yield_histogram(_rows(spark, data)).collect()
    assert out[-1]["bin"] == 25 and out[-1]["Records"] == 1
    assert sum(r["Records"] for r in out) == 4
    same = [(i, t, "N", "Rice", 20.0, 3.0, 50) for i in range(3)]
    out = E.yield_histogram(_rows(spark, same)).collect()
    assert [(r["bin"], r["Records"]) for r in out] == [(1, 3)]


def test_histogram_counts_sum_to_rows(spark, sf001):
    total = D.rows(spark, sf001).count()
    assert sum(r["Records"] for r in D.yield_histogram(spark, sf001).collect()) == total


def test_period_change_gap_is_not_bridged(spark):
    data = [
        (1, dt.datetime(2024, 1, 5, tzinfo=UTC), "N", "Rice", 20.0, 2.0, 50),
        (2, dt.datetime(2024, 2, 5, tzinfo=UTC), "N", "Rice", 22.0, 3.0, 60),
        (3, dt.datetime(2024, 4, 5, tzinfo=UTC), "N", "Rice", 25.0, 4.0, 70),
    ]
    out = E.kpi_period_change(_rows(spark, data)).collect()
    assert out[0]["Yield_Change_Pct"] is None
    assert out[1]["Yield_Change_Pct"] == pytest.approx(50.0)
    assert out[1]["Temperature_Change"] == pytest.approx(2.0)
    assert out[2]["NPK_Change"] is None


def test_member_filter_empty_list_keeps_all(spark, sf001):
    all_rows = D.rows(spark, sf001).count()
    assert D.filter_members(spark, sf001, crops=[], regions=[]).count() == all_rows
    north = D.filter_members(spark, sf001, crops=[], regions=["North"])
    assert north.filter("Region <> 'North'").count() == 0


def test_date_filter_end_day(spark):
    data = [(1, dt.datetime(2024, 10, 31, 9, 0, tzinfo=UTC), "N", "Rice", 20.0, 2.0, 50)]
    df = _rows(spark, data)
    assert E.filter_date_range(df, "2024-10-01", "2024-10-31").count() == 1
    assert E.filter_date_range(df, "2024-10-01", "2024-10-31", whole_end_day=False).count() == 0
    assert E.filter_date_range(df, None, "2024-10-01").count() == 1


def test_date_filter_is_pushed_to_scan(spark, sf001):
    plan = D.filter_date_range(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "observed_at" in plan.split("PushedFilters")[1][:400]


def test_sample_capped_exact_and_stable(spark, sf001):
    rows = D.rows(spark, sf001)
    a = sample_capped(rows.repartition(3), 2000).collect()
    b = sample_capped(rows.repartition(11), 2000).collect()
    assert len(a) == 2000 and sorted(map(tuple, a)) == sorted(map(tuple, b))
    small = rows.limit(50)
    assert sample_capped(small, 2000).count() == 50


def test_sample_capped_is_sub_multiset(spark, sf001):
    from collections import Counter

    rows = D.rows(spark, sf001)
    every = Counter(map(tuple, rows.collect()))
    picked = Counter(map(tuple, D.sample_capped(spark, sf001).collect()))
    assert all(every[k] >= v for k, v in picked.items())
    points = D.scatter_points(spark, sf001)
    assert points.columns == ["Rainfall_mm", "Yield_Tons_ha", "Crop_Type"] and points.count() == 1500


def test_csv_export_round_trip(spark, odd):
    folder = fresh_folder(spark, "export_test")
    day = dt.date(2026, 1, 2)
    df = D.csv_export(spark, odd, export_date=day, folder=folder)
    assert_matches(df, D.CSV_EXPORT_SQL, odd)
    import os

    local = folder.replace("file:", "")
    names = [n for n in os.listdir(local) if not n.startswith(".")]
    assert names == ["crop_yield_export_2026-01-02.csv"]
    with open(os.path.join(local, names[0]), encoding="utf-8") as fh:
        header = fh.readline().strip()
    assert header.split(",") == df.columns


def test_csv_export_keeps_padded_text(spark):
    from fieldstats.operators import export as X

    folder = fresh_folder(spark, "export_pad")
    # made-up rows with padded, empty and quoted text
    src = spark.createDataFrame([(" North ", "", 'say "hi"'), ("x,y", None, "é")], "a string, b string, c string")
    path = X.write_csv_export(src, folder, dt.date(2026, 1, 1))
    back = X.read_csv_export(spark, path, src.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, src.collect()), key=str)


def _linear_quantile(sorted_values, p):
    pos = p * (len(sorted_values) - 1)
    lo = int(pos // 1)
    hi = min(lo + 1, len(sorted_values) - 1)
    return sorted_values[lo] + (pos - lo) * (sorted_values[hi] - sorted_values[lo])


@pytest.mark.parametrize("accuracy", [20, 300, 10_000])
def test_exact_quantiles_of_a_hot_group(spark, accuracy):
    from fieldstats.operators.quantiles import exact_quantiles

    # made-up values: one group holds almost every row, with repeats
    data = [("hot", float((i * 37) % 1001) / 10.0) for i in range(6000)]
    data += [("cold", 1.0), ("cold", 5.0), ("single", 2.5), ("empty", None)]
    df = spark.createDataFrame(data, "g string, v double")
    out = {r["g"]: r for r in exact_quantiles(
        df, "g", "v", (0.25, 0.5, 0.75), ("Q1", "Median", "Q3"), accuracy).collect()}
    for g in ("hot", "cold", "single"):
        vs = sorted(v for k, v in data if k == g and v is not None)
        r = out[g]
        assert r["Records"] == len(vs) and r["Min"] == vs[0] and r["Max"] == vs[-1]
        for p, col in ((0.25, "Q1"), (0.5, "Median"), (0.75, "Q3")):
            assert r[col] == pytest.approx(_linear_quantile(vs, p))
    assert out["empty"]["Records"] == 1 and out["empty"]["Q1"] is None


def test_exact_quantiles_never_gather_a_large_group(spark):
    from fieldstats.operators.quantiles import exact_quantiles

    # As on a table too large for Spark to send a side of a join along unasked.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = spark.range(3003).select(F.when(F.col("id") < 3000, "large").alias("g"), F.col("id").cast("double").alias("v"))
        found = exact_quantiles(df, "g", "v", (0.5,), ("middle",), accuracy=100)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert {r.g: r.middle for r in found.collect()} == {"large": 1499.5, None: 3001.0}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # Only the join of one row per group is by shuffle.
    assert plan.count("SortMergeJoin") == 1 and plan.count("BroadcastHashJoin") == 1


def test_exact_quantiles_equal_spark_percentile(spark, sf001):
    from fieldstats.operators.quantiles import exact_quantiles

    rows = D.rows(spark, sf001)
    args = (rows, "Crop_Type", "Yield_Tons_ha", (0.25, 0.5, 0.75), ("Q1", "Median", "Q3"), 50)
    found = {r.Crop_Type: [r.Q1, r.Median, r.Q3] for r in exact_quantiles(*args).collect()}
    want = rows.groupBy("Crop_Type").agg(F.percentile("Yield_Tons_ha", [0.25, 0.5, 0.75]).alias("q"))
    assert found == {r.Crop_Type: r.q for r in want.collect()}


FILTERS = {"crops": ["Wheat", "Rice"], "regions": ["North", "South"], "start": "2024-06-01", "end": "2025-03-31"}


@pytest.mark.parametrize("name", ["kpi_leaders", "yield_timeline", "yield_box_stats", "correlation_matrix", "yield_histogram", "kpi_period_change"])
def test_statistics_take_the_filters_and_another_source(spark, sf0001, tmp_path, name):
    chosen = E.apply_filters(D.rows(spark, sf0001), **FILTERS)
    assert canonical(getattr(D, name)(spark, sf0001, **FILTERS)) == canonical(getattr(E, name)(chosen))
    source = str(tmp_path / "processed")
    C.clean_observations(observations(spark, sf0001)).write.parquet(source)
    distinct = E.apply_filters(C.dashboard_rows(spark.read.parquet(source)), **FILTERS)
    assert canonical(getattr(D, name)(spark, sf0001, source=source, **FILTERS)) == canonical(getattr(E, name)(distinct))
