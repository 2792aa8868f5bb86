import csv
import datetime as dt
import io
import json
from collections import Counter

import pytest

from fieldstats import schema as S
from fieldstats.operators import cleaning as C
from fieldstats.plans import preparation as P
from fieldstats.session import fresh_folder
from fieldstats.sources import landing as L
from fieldstats.sources.tables import observations
from tests.sqlcheck import assert_matches, canonical, norm

WITH_SQL = [
    "drop_duplicates",
    "drop_nulls",
    "flags_to_boolean",
    "flags_to_numeric",
    "rename_columns",
    "downcast_types",
    "backfill_timestamps",
    "sample_fraction",
    "train_test_split",
    "batched_ingest",
]


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_preparation_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    df = getattr(P, name)(spark, data_dir)
    assert_matches(df, getattr(P, name.upper() + "_SQL"), data_dir)


def test_clean_writes_processed_table(spark, sf001):
    target = fresh_folder(spark, "processed")
    df = P.clean_observations(spark, sf001, target)
    assert_matches(df, P.CLEAN_OBSERVATIONS_SQL, sf001)
    again = C.clean_observations(spark.read.parquet(target))
    assert canonical(again) == canonical(df)
    # the dashboard now prefers the processed table
    from fieldstats.plans.dashboard import dashboard_dataset

    assert dashboard_dataset(spark, sf001, target).count() == df.count()


def test_preferred_source_order(spark, sf001):
    missing = fresh_folder(spark, "missing")
    landed = P.preferred_source_scan(spark, sf001, missing)
    assert_matches(landed, P.PREFERRED_SOURCE_SCAN_SQL, sf001)
    present = fresh_folder(spark, "present")
    spark.range(3).write.parquet(present)
    assert P.preferred_source_scan(spark, sf001, present).count() == 3
    with pytest.raises(L.SourceNotFound):
        L.preferred_source_scan(spark, [missing, fresh_folder(spark, "also_missing")])


def test_preferred_source_raises_other_errors(spark):
    not_parquet = fresh_folder(spark, "text")
    spark.createDataFrame([("x",)], "v string").write.text(not_parquet)
    with pytest.raises(Exception) as err:
        L.preferred_source_scan(spark, [not_parquet]).collect()
    assert not isinstance(err.value, L.SourceNotFound)


def test_cleaning_laws(spark, sf001):
    obs = observations(spark, sf001)
    once = C.drop_duplicates(obs)
    assert once.count() == C.drop_duplicates(once).count()
    nn = C.drop_nulls(obs)
    assert nn.count() == C.drop_nulls(nn).count()
    back = C.rename_columns(C.rename_columns(obs), reverse=True)
    assert back.columns == obs.columns
    assert obs.exceptAll(back).count() == 0 and back.exceptAll(obs).count() == 0


def test_flag_edge_cases(spark):
    values = ["TRUE", "True", "true", "FALSE", "yes", None, " true "]
    df = spark.createDataFrame([(v, v) for v in values], "Fertilizer_Used string, Irrigation_Used string")
    default = [r[0] for r in C.flags_to_boolean(df).collect()]
    strict = [r[0] for r in C.flags_to_boolean(df, strict=True).collect()]
    assert default == [True, True, True, False, False, False, True]
    assert strict == [True, False, False, False, False, False, False]
    numeric = [r[0] for r in C.flags_to_numeric(df).collect()]
    assert numeric == [1.0, 1.0, 1.0, 0.0, 0.0, 0.0, 1.0]
    already = spark.createDataFrame([(1.0, True), (0.0, None)], "Fertilizer_Used double, Irrigation_Used boolean")
    assert [tuple(r) for r in C.flags_to_numeric(already).collect()] == [(1.0, 1.0), (0.0, 0.0)]
    assert [tuple(r) for r in C.flags_to_boolean(already).collect()] == [(True, True), (False, False)]


def test_downcast_overflow_fails(spark):
    df = spark.createDataFrame([(2**40,)], "record_id bigint")
    with pytest.raises(Exception) as err:
        C.downcast_types(df).collect()
    assert "overflows" in str(err.value)


def test_backfill_timestamps_three_rows(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "record_id bigint")
    end = dt.datetime(2024, 1, 1, 12, 0, tzinfo=dt.timezone.utc)
    out = {r["record_id"]: r["Date"] for r in C.backfill_timestamps(df, end).collect()}
    stamps = {k: v.replace(tzinfo=None) if v.tzinfo else v for k, v in out.items()}
    assert stamps == {
        1: dt.datetime(2024, 1, 1, 11, 58),
        2: dt.datetime(2024, 1, 1, 11, 59),
        3: dt.datetime(2024, 1, 1, 12, 0),
    }
    has = df.withColumn("Date", df.record_id.cast("timestamp"))
    assert C.backfill_timestamps(has, end).collect() == has.collect()


def test_backfill_columns(spark, sf001):
    without = observations(spark, sf001).drop(S.HUMIDITY, S.PH, S.NPK)
    out = C.backfill_columns(without, seed=7)
    assert out.columns == [f.name for f in S.OBSERVATION_SCHEMA.fields]
    rows = out.select(S.HUMIDITY, S.PH, S.NPK).collect()
    n = len(rows)
    for i, (lo, hi) in enumerate(((30.0, 85.0), (5.5, 8.2), (50, 99))):
        vals = [r[i] for r in rows]
        assert all(v is not None and lo <= v <= hi for v in vals)
        width = (hi - lo + (1 if i == 2 else 0)) / 10
        tenths = Counter(min(9, int((v - lo) / width)) for v in vals)
        assert all(abs(tenths[k] / n - 0.1) <= 0.03 for k in range(10))
    again = C.backfill_columns(without.repartition(5), seed=7)
    assert canonical(again) == canonical(out)
    kept = P.backfill_columns(spark, sf001)
    assert kept.exceptAll(observations(spark, sf001)).count() == 0


def test_split_disjoint_complete_and_stable(spark, sf001):
    a = P.train_test_split(spark, sf001)
    n = a.count()
    test = a.filter("split = 'test'").count()
    assert abs(test - 0.2 * n) <= 4 * (0.16 * n) ** 0.5 + 0.01 * n
    assert a.groupBy("record_id").agg({"split": "approx_count_distinct"}).filter(
        "`approx_count_distinct(split)` > 1").count() == 0
    from fieldstats.operators.sampling import train_test_split

    b = train_test_split(observations(spark, sf001).repartition(7))
    assert canonical(a) == canonical(b)


def test_batches_of_2500(spark):
    df = spark.range(2500).withColumnRenamed("id", "record_id").withColumn("observed_at", C.F.current_timestamp())
    out = P.batched(df, 1000).groupBy("batch_no").count().orderBy("batch_no").collect()
    assert [tuple(r) for r in out] == [(1, 1000), (2, 1000), (3, 500)]


# Made-up upload lines for the parser tests, including broken ones.
UPLOAD = [
    "record_id,observed_at,Region,Soil_Type,Crop,Rainfall_mm,Temperature_Celsius,Fertilizer_Used,Irrigation_Used,Weather_Condition,Days_to_Harvest,Yield_tons_per_hectare",
    '1,2024-01-01 04:11:46,North,Sandy,Cotton,348.45,32.43,False,TRUE,Rainy,140,2.738466',
    '2,2024-01-01 05:00:00,"South",Loam,Maize,NA,20.5,yes,0,Sunny,90,4.1\r',
    '3,2024-01-01 06:00:00,East,,Rice,null,N/A,true,false,Cloudy,,3.3',
    "#### export interrupted ####",
    '4,2024-01-01 07:00:00,West,Clay,Wheat,500.0,25.0,True,True,Sunny,97.0,4.0',
    '5,2024-13-01 07:00:00,West,Clay,Wheat,500.0,25.0,True,True,Sunny,97,4.0',
    '6,2024-01-01 07:00:00,West,Clay,Wheat,500.0,25.0,True,True,Sunny,97,4.0,extra',
    '7,2024-01-01 07:00:00,West,Clay,Wh',
    '8,2024-01-01 07:00:00, West ,Clay,Wheat,abc,25.0,True,True,Sunny,97,4.0',
]


def _brute_force_scan(lines):
    """Parse with Python's csv module, one line at a time."""
    out = []
    types = [f.dataType.simpleString() for f in S.UPLOAD_SCHEMA.fields]
    for no, line in enumerate(lines, start=1):
        if no == 1:
            continue
        fields = next(csv.reader(io.StringIO(line.rstrip("\r"))), [])
        values, ok = [], len(fields) == 12
        for text, kind in zip(fields, types):
            if text in ("", "NA", "null", "N/A"):
                values.append(None)
                continue
            try:
                if kind in ("bigint", "int"):
                    if not text.lstrip("+-").isdigit():
                        raise ValueError(text)
                    values.append(int(text))
                elif kind == "double":
                    values.append(float(text))
                elif kind == "timestamp":
                    values.append(dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S"))
                else:
                    values.append(text)
            except ValueError:
                ok = False
        out.append((no, tuple(values) if ok else (None,) * 12, not ok))
    return out


def test_csv_scan_against_python_csv(spark):
    df = spark.createDataFrame([("f.csv", i + 1, l) for i, l in enumerate(UPLOAD)],
                               "file_name string, line_no int, line string")
    got = [(r["line_no"], tuple(r[2:14]), r["malformed"]) for r in L.csv_scan(df).orderBy("line_no").collect()]
    norm = [(no, tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in vals), bad)
            for no, vals, bad in got]
    assert norm == _brute_force_scan(UPLOAD)
    assert [r["malformed"] for r in L.csv_scan(df).orderBy("line_no").collect()] == [
        False, False, False, True, True, True, True, True, True]


def test_csv_scan_uploads(spark, sf001):
    df = P.csv_scan(spark, sf001)
    lines = spark.read.parquet(f"{sf001}/upload_lines.parquet")
    assert df.count() == lines.filter("line_no <> 1").count()
    rows = lines.orderBy("file_name", "line_no").collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_name, []).append(r.line)
    want = sum(sum(1 for _, _, bad in _brute_force_scan(v) if bad) for v in by_file.values())
    assert L.malformed_per_file(df).agg({"malformed_lines": "sum"}).first()[0] == want


# Made-up message bodies for the decoder tests.
PAYLOADS = [
    '{"record_id": 1, "Rainfall_mm": "365.62", "Days_to_Harvest": 97.0, "Fertilizer_Used": true, "Yield_tons_per_hectare": NaN}',
    "ping",
    "",
    '{"record_id": 2, "observed_at": "2024-01-01T01:02:03.5Z", "Region": " NORTH ", "x": 1}',
    '{"record_id": 3, "observed_at": "not a time", "Temperature_Celsius": 21}',
    '{"record_id": 4',
]


def _strictly_decoded(payload):
    """The record fields of a message body, judged value by value in plain Python."""
    try:
        sent = json.loads(payload)
    except ValueError:
        sent = None
    out = []
    for field in S.MESSAGE_SCHEMA:
        value, kind = (sent if isinstance(sent, dict) else {}).get(field.name), field.dataType.simpleString()
        if kind == "string":
            value = str(value).lower() if isinstance(value, bool) else value if isinstance(value, str) else None
        elif kind == "double":
            value = None if isinstance(value, (bool, str, list, dict, type(None))) else float(value)
        elif kind == "timestamp":
            value = dt.datetime.fromisoformat(value).astimezone(dt.timezone.utc) if isinstance(value, str) and value[:4].isdigit() else None
        elif not isinstance(value, int) or isinstance(value, bool):
            value = None
        out.append(norm(value, 12))
    return tuple(out)


def test_json_decode_matches_python_json(spark, sf001):
    sent = {r.msg_offset: _strictly_decoded(r.payload) for r in spark.read.parquet(f"{sf001}/messages.parquet").collect()}
    found = {r[0]: tuple(norm(v, 12) for v in r[1:]) for r in P.json_decode(spark, sf001).collect()}
    assert found == sent


# Made-up bodies with values that are not of their field's type.
MISTYPED = [
    '{"Rainfall_mm": "NaN", "Temperature_Celsius": "Infinity", "Yield_tons_per_hectare": NaN, "Crop": 5, "Region": {"a": 1}}',
    '{"Rainfall_mm": true, "Temperature_Celsius": [1], "Yield_tons_per_hectare": 12, "Crop": "5", "Region": ["North"], "Soil_Type": false}',
    '{"record_id": "1", "field_id": 1.0, "Days_to_Harvest": 3000000000, "Weather_Condition": 1.5, "observed_at": 1700000000, "Crop": null}',
    '{"record_id": true, "field_id": 12, "Days_to_Harvest": 90, "Rainfall_mm": 1.5e2, "Crop": "q\\"\\u00e9", "observed_at": "2024-02-30T00:00:00Z"}',
    '[{"record_id": 1}]',
]


def test_each_message_is_parsed_once(spark, sf001):
    plan = P.json_decode(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_upload_headers_are_declared(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/upload_lines.parquet")
    assert L.unexpected_headers(lines).count() == 0
    odd_file = spark.createDataFrame([("x.csv", 1, "Crop,Region")], "file_name string, line_no int, line string")
    assert L.unexpected_headers(odd_file).count() == 1


def test_batched_ingest_report(spark, sf0001):
    report = P.batched_ingest(spark, sf0001, interval="0.1 seconds").collect()
    n = P.observations(spark, sf0001).count()
    assert [r.rows for r in report] == [1000] * (n // 1000) + ([n % 1000] if n % 1000 else [])
    assert [r.batch_no for r in report] == list(range(1, len(report) + 1))


def test_upload_quality_sums(spark, sf001):
    q = P.upload_quality(spark, sf001).collect()
    scanned = P.csv_scan(spark, sf001)
    assert sum(r.lines for r in q) == scanned.count()
    assert sum(r.malformed_lines for r in q) == scanned.filter("malformed").count()
    assert all(0 <= r.malformed_share <= 1 for r in q)


def test_read_csv_files_matches_line_scan(spark, sf001):
    import os

    # write the uploaded lines back out as real CSV files, one per upload
    folder = fresh_folder(spark, "csv_files")
    local = folder.replace("file:", "")
    os.makedirs(local, exist_ok=True)
    rows = spark.read.parquet(f"{sf001}/upload_lines.parquet").orderBy("file_name", "line_no").collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_name, []).append(r.line)
    for name, lines in by_file.items():
        with open(os.path.join(local, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    files = L.read_csv_files(spark, folder)
    scanned = P.csv_scan(spark, sf001)
    cols = [f.name for f in S.UPLOAD_SCHEMA.fields]
    good_files = files.filter("NOT malformed").select(*cols)
    good_lines = scanned.filter("NOT malformed").select(*cols)
    assert good_files.exceptAll(good_lines).count() == 0 and good_lines.exceptAll(good_files).count() == 0
    assert files.count() == scanned.count()


def test_read_csv_files_flags_the_same_lines(spark):
    import os

    folder = fresh_folder(spark, "csv_edge")
    local = folder.replace("file:", "")
    os.makedirs(local, exist_ok=True)
    with open(os.path.join(local, "f.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(UPLOAD) + "\n")
    files = [r.malformed for r in L.read_csv_files(spark, folder).collect()]
    lines = spark.createDataFrame([("f.csv", i + 1, l) for i, l in enumerate(UPLOAD)],
                                  "file_name string, line_no int, line string")
    scanned = [r.malformed for r in L.csv_scan(lines).orderBy("line_no").collect()]
    assert files == scanned
