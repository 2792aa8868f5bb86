"""Values and texts that ordinary tables lack."""

import math

import pytest
from pyspark.sql import functions as F

from fieldstats.functions.estimates import heuristic_rounded
from fieldstats.functions.flags import flag_is_set
from fieldstats.functions.means import rounded_mean
from fieldstats.session import dataset_folder
from fieldstats.sources.landing import csv_scan


@pytest.mark.parametrize(
    ("values", "mean"),
    [([1.0, 2e12], 1000000000000.5), ([5e12], 5e12), ([1.0049999999], 1.0), ([501.53, 501.54], 501.54), ([math.inf, 1.0], math.inf), ([None], None), ([-2.005, None], -2.01)],
)
def test_no_value_is_left_out_of_a_mean(spark, values, mean):
    table = spark.createDataFrame([(v,) for v in values], "v double")
    assert table.agg(rounded_mean("v", 2)).first()[0] == mean


def test_estimate_of_extreme_rain(spark):
    table = spark.createDataFrame([(1e33,), (math.inf,), (-1e33,)], "rain double")
    found = table.select(heuristic_rounded(F.col("rain"), F.lit(20.0), F.lit(100), F.lit(1.0), F.lit(0.0)).alias("y")).collect()
    assert [r.y for r in found] == [8.5, 8.5, 1.0]


def test_flags_with_any_white_space(spark):
    table = spark.createDataFrame([("TRUE\t",), ("\n true ",), ("TRUE x",)], "flag string")
    assert [r[0] for r in table.select(flag_is_set(F.col("flag"))).collect()] == [True, True, False]


def test_csv_lines_the_parser_rejects(spark):
    good = '1,2024-05-01 00:00:00,"a ""b"" c",Clay,Wheat,12.5,20,TRUE,no,Rainy,100,3.5'
    lines = [good, good.replace('"a ""b"" c"', '"North'), good.replace("12.5", "12.5f"), good + ",x", good.rsplit(",", 1)[0]]
    table = spark.createDataFrame([("f", i + 2, t) for i, t in enumerate(lines)], "file_name string, line_no int, line string")
    found = csv_scan(table).orderBy("line_no").collect()
    assert [r.malformed for r in found] == [False, True, True, True, True]
    assert found[0].Region == 'a "b" c'


def test_one_folder_for_one_uri(spark, tmp_path, monkeypatch):
    before = dataset_folder(spark, "s3a://bucket/data", "model"), dataset_folder(spark, "here", "model")
    monkeypatch.chdir(tmp_path)
    after = dataset_folder(spark, "s3a://bucket/data/", "model"), dataset_folder(spark, "here", "model")
    assert before[0] == after[0] and before[1] != after[1]
