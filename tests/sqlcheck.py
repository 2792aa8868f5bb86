"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("observations", "messages", "upload_lines", "requests", "weather_readings", "places")


def duck_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    cur = con.execute(sql)
    return [c[0] for c in cur.description], cur.fetchall()


def norm(v, digits: int = 9):
    if v is None or isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_matches(df, sql: str, data_dir: str, ordered: bool = False, digits: int = 9):
    cols, expected = duck_rows(sql, data_dir)
    got = [tuple(norm(x, digits) for x in r) for r in df.collect()]
    want = [tuple(norm(x, digits) for x in r) for r in expected]
    assert list(df.columns) == cols
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), (len(got), len(want))
    # Both sides are rounded, so a value on a tie may come out one unit apart.
    unit = 1.5 * 10.0**-digits
    same = lambda a, b: a == b or (isinstance(a, float) and isinstance(b, float) and abs(a - b) <= unit * max(1.0, abs(b)))
    bad = [(a, b) for a, b in zip(got, want) if not all(map(same, a, b))]
    assert not bad, bad[:3]


def canonical(df, digits: int = 9):
    """Rows as sorted tuples with NaN, floats and times made comparable."""
    return sorted((tuple(norm(x, digits) for x in r) for r in df.collect()), key=_key)
