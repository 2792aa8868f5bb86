"""Randomised checks against brute-force Python versions of the same rules."""

import csv
import datetime as dt
import io

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fieldstats.functions.flags import WHITE_SPACE
from fieldstats import schema as S
from fieldstats.operators import cleaning as C
from fieldstats.operators.quantiles import exact_quantiles
from fieldstats.sources import landing as L

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _linear(vs, p):
    pos = p * (len(vs) - 1)
    lo = int(pos)
    hi = min(lo + 1, len(vs) - 1)
    return vs[lo] + (pos - lo) * (vs[hi] - vs[lo])


groups = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", ""]), st.one_of(st.none(), st.integers(-50, 50).map(lambda x: x / 4))),
    min_size=1,
    max_size=60,
)


@SETTINGS
@given(rows=groups, accuracy=st.sampled_from([5, 12, 10_000]))
def test_exact_quantiles_match_brute_force(spark, rows, accuracy):
    df = spark.createDataFrame(rows, "g string, v double")
    out = exact_quantiles(df, "g", "v", (0.25, 0.5, 0.75), ("Q1", "Median", "Q3"), accuracy).collect()
    got = {r["g"]: r for r in out}
    assert set(got) == {g for g, _ in rows}
    for g, r in got.items():
        vs = sorted(v for k, v in rows if k == g and v is not None)
        assert r["Records"] == sum(1 for k, _ in rows if k == g)
        if not vs:
            assert r["Q1"] is None and r["Min"] is None
            continue
        assert (r["Min"], r["Max"]) == (vs[0], vs[-1])
        for p, name in ((0.25, "Q1"), (0.5, "Median"), (0.75, "Q3")):
            assert r[name] == pytest.approx(_linear(vs, p))


# Made-up CSV field texts, including null tokens, quotes and embedded commas.
field_text = st.one_of(
    st.sampled_from(["", "NA", "null", "N/A", "North", " North ", "1", "97.0", "4.5", "-3", "abc", "NaN"]),
    st.sampled_from(['"South"', '"a,b"', '"NA"', '""', "2024-01-01 00:00:00", "2024-13-01 00:00:00"]),
)
line_fields = st.lists(field_text, min_size=1, max_size=14)


def _python_scan(line):
    fields = next(csv.reader(io.StringIO(line)), [])
    if len(fields) != 12:
        return (None,) * 12, True
    values = []
    for text, field in zip(fields, S.UPLOAD_SCHEMA.fields):
        kind = field.dataType.simpleString()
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
            return (None,) * 12, True
    return tuple(values), False


@SETTINGS
@given(lines=st.lists(line_fields.map(",".join), min_size=1, max_size=12))
def test_csv_scan_matches_python_csv(spark, lines):
    rows = [("f.csv", 1, L.UPLOAD_HEADER)] + [("f.csv", i + 2, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    got = L.csv_scan(df).orderBy("line_no").collect()
    for r, line in zip(got, lines):
        values = tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in list(r)[2:14])
        want_values, want_bad = _python_scan(line)
        assert r["malformed"] == want_bad, line
        assert _nan_safe(values) == _nan_safe(want_values), line


def _nan_safe(t):
    return tuple("NaN" if isinstance(x, float) and x != x else x for x in t)


flag_text = st.one_of(st.none(), st.sampled_from(["TRUE", "true", " True ", "FALSE", "1", "0", "yes", "", "tRuE"]),
                      st.text(max_size=6))


@SETTINGS
@given(values=st.lists(flag_text, min_size=1, max_size=20))
def test_flags_follow_the_rule(spark, values):
    df = spark.createDataFrame([(v, v) for v in values], "Fertilizer_Used string, Irrigation_Used string")
    got = [r[0] for r in C.flags_to_boolean(df).collect()]
    want = [v is not None and v.strip(WHITE_SPACE).upper() == "TRUE" for v in values]
    assert got == want


def _exact_rounded_mean(values, decimals):
    from decimal import ROUND_HALF_UP, Decimal
    from fractions import Fraction

    usable = [v for v in values if v is not None]
    if any(v != v for v in usable):
        return "NaN"
    if not usable:
        return None
    mean = sum(Fraction(repr(v)) for v in usable) / len(usable)
    scaled = Decimal(mean.numerator) / Decimal(mean.denominator)
    return float(scaled.quantize(Decimal(1).scaleb(-decimals), rounding=ROUND_HALF_UP))


# Made-up measures with six decimals at most, both signs, large and tied values.
measure = st.one_of(
    st.none(),
    st.integers(-10**13, 10**13).map(lambda x: x / 1_000_000),
    st.sampled_from([501.53, 501.54, 0.005, -0.005, 9999.0, float("nan")]),
)


@SETTINGS
@given(values=st.lists(measure, min_size=1, max_size=40), decimals=st.sampled_from([0, 1, 2]))
def test_rounded_mean_is_exact(spark, values, decimals):
    from fieldstats.functions.means import rounded_mean

    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = df.agg(rounded_mean("v", decimals)).first()[0]
    want = _exact_rounded_mean(values, decimals)
    assert ("NaN" if got is not None and got != got else got) == want
