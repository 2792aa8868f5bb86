import pytest

from fieldstats.operators import reports as OR
from fieldstats.plans import reports as R
from tests.sqlcheck import assert_matches

REPORTS = [
    "avg_yield_by_crop",
    "avg_yield_by_region",
    "avg_yield_by_weather",
    "fertilizer_effect",
    "irrigation_effect",
    "top_yield_records",
    "top_crop_region_pairs",
    "best_crop_per_region",
    "climate_by_crop",
    "records_by_weather",
    "weather_fertilizer_effect",
]


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    df = getattr(R, name)(spark, data_dir)
    assert_matches(df, getattr(R, name.upper() + "_SQL"), data_dir, ordered=True)


def test_sql_view_reports_equal_dataframe_reports(spark, sf001):
    long = R.sql_reports(spark, sf001)
    by_number = {
        1: R.avg_yield_by_crop, 4: R.fertilizer_effect, 6: R.top_yield_records,
        7: R.top_crop_region_pairs, 8: R.climate_by_crop, 9: R.records_by_weather,
    }
    for number, job in by_number.items():
        expected = [r.asDict() for r in job(spark, sf001).collect()]
        got = long.filter(f"report = {number}").orderBy("position").collect()
        import json

        decoded = [json.loads(r["row"]) for r in got]
        assert len(decoded) == len(expected)
        for a, b in zip(decoded, expected):
            assert list(a.keys()) == list(b.keys())
            for k in a:
                if isinstance(b[k], float) and b[k] != b[k]:
                    assert str(a[k]) == "NaN"
                elif isinstance(b[k], float):
                    assert a[k] == pytest.approx(b[k])
                else:
                    assert a[k] == b[k]


def test_null_key_and_null_yield(spark):
    rows = [("Rice", 2.0), ("Rice", None), (None, 4.0), ("rice", 1.0)]
    df = spark.createDataFrame(rows, "Crop string, Yield_tons_per_hectare double")
    out = {r["Crop"]: r["Avg_Yield"] for r in OR.avg_yield_by_crop(df).collect()}
    assert out == {"Rice": 2.0, None: 4.0, "rice": 1.0}


def test_fertilizer_counts_null_yields(spark):
    rows = [("TRUE", 2.0), (" true ", None), ("yes", 3.0), (None, 5.0)]
    df = spark.createDataFrame(rows, "Fertilizer_Used string, Yield_tons_per_hectare double")
    out = {r[0]: (r[1], r[2]) for r in OR.fertilizer_effect(df).collect()}
    assert out == {True: (2, 2.0), False: (2, 4.0)}


def test_rounding_at_exact_tie(spark):
    # two values whose exact mean is 501.535: half away from zero gives .54
    df = spark.createDataFrame([("c", 1.0, 501.53), ("c", 1.0, 501.54)],
                               "Crop string, Temperature_Celsius double, Rainfall_mm double")
    assert OR.climate_by_crop(df).first()["Avg_Rainfall"] == 501.54


def test_nan_yield_makes_nan_mean_sorted_first(spark):
    df = spark.createDataFrame([("a", 9.0), ("b", float("nan")), ("c", None)],
                               "Crop string, Yield_tons_per_hectare double")
    out = OR.avg_yield_by_crop(df).collect()
    assert out[0]["Crop"] == "b" and out[0]["Avg_Yield"] != out[0]["Avg_Yield"]
    assert out[-1]["Crop"] == "c" and out[-1]["Avg_Yield"] is None


def test_pairs_versus_best_per_region(spark):
    rows = [("Rice", "North", 9.0), ("Maize", "North", 8.0), ("Rice", "South", 1.0)]
    df = spark.createDataFrame(rows, "Crop string, Region string, Yield_tons_per_hectare double")
    pairs = OR.top_crop_region_pairs(df).collect()
    assert [(r.Crop, r.Region) for r in pairs[:2]] == [("Rice", "North"), ("Maize", "North")]
    best = {r.Region: r.Crop for r in OR.best_crop_per_region(df).collect()}
    assert best == {"North": "Rice", "South": "Rice"}


def test_sql_reports_scan_the_table_once_after_the_cube(spark, sf001):
    df = R.sql_reports(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    initial = plan.split("== Initial Plan ==")[-1]
    # the cube was written when the reports were defined; only report 6 scans the table
    scans = [line for line in initial.splitlines() if "FileScan parquet" in line]
    assert sum("observations.parquet" in line for line in scans) == 1


def test_cube_reports_on_odd_rows_match_direct_reports(spark, odd):
    import json

    long = R.sql_reports(spark, odd)
    direct = {2: R.avg_yield_by_region, 5: R.irrigation_effect, 10: R.weather_fertilizer_effect,
              8: R.climate_by_crop}
    for number, job in direct.items():
        want = [tuple(r) for r in job(spark, odd).collect()]
        got = [tuple(json.loads(r["row"]).values()) for r in long.filter(f"report = {number}").orderBy("position").collect()]
        assert [_nan_safe(r) for r in got] == [_nan_safe(r) for r in want]


def _nan_safe(row):
    return tuple("NaN" if isinstance(x, float) and x != x else x for x in row)
