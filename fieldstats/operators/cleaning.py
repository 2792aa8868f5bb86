"""Cleaning and shaping of observation rows.

Each step is a plain DataFrame -> DataFrame function so batch jobs and
streams share them. Cleaning is always an explicit step: the SQL reports run
on landed rows as they are, while training and the dashboard clean first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldstats import schema as S
from fieldstats.functions.flags import flag_expression, flag_number
from fieldstats.functions.keyhash import row_uniform
from fieldstats.operators.positions import with_position


def drop_duplicates(df: DataFrame) -> DataFrame:
    """One row per set of rows equal in every column (null = null, NaN = NaN).

    Planned as a hash aggregate on all columns with map-side partial
    aggregation, so repeated rows collapse before the shuffle.
    """
    return df.dropDuplicates()


def drop_nulls(df: DataFrame) -> DataFrame:
    """Rows with no null in any column and no NaN in any float column."""
    return df.dropna(how="any")


def flags_to_boolean(
    df: DataFrame, strict: bool = False, flags: tuple[str, ...] = S.FLAG_COLUMNS
) -> DataFrame:
    """Replace the flag columns with never-null booleans (see ``flag_is_set``)."""
    present = [c for c in flags if c in df.columns]
    return df.withColumns({c: flag_expression(df, c, strict) for c in present})


def flags_to_numeric(
    df: DataFrame, strict: bool = False, flags: tuple[str, ...] = S.FLAG_COLUMNS
) -> DataFrame:
    """Replace the flag columns with 1.0 / 0.0; numeric flags pass through."""
    present = [c for c in flags if c in df.columns]
    return df.withColumns({c: flag_number(df, c, strict) for c in present})


def rename_columns(
    df: DataFrame, mapping: dict[str, str] | None = None, reverse: bool = False
) -> DataFrame:
    """Storage names -> exploration names (or back); absent columns are skipped."""
    mapping = dict(mapping or S.EXPLORATION_NAMES)
    if reverse:
        mapping = {v: k for k, v in mapping.items()}
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def coerce_types(df: DataFrame, date_col: str = S.D_DATE) -> DataFrame:
    """Text dates -> timestamps; a table without text dates is returned as it is.

    Text without a zone is UTC, without a time of day midnight. Null stays
    null; text that names no date fails the job.
    """
    if not isinstance({f.name: f.dataType for f in df.schema}.get(date_col), T.StringType):
        return df
    text = F.col(date_col)
    timed = F.when(F.length(text) == 10, F.concat(text, F.lit(" 00:00:00"))).otherwise(text)
    zoned = F.when(F.regexp_like(timed, F.lit(r"(Z|[+-]\d{2}:\d{2})$")), timed).otherwise(F.concat(timed, F.lit("Z")))
    shaped = F.regexp_like(text, F.lit(r"^\d{4}-\d{2}-\d{2}([ T]\d|$)"))
    instant = F.coalesce(F.when(shaped, zoned.try_cast("timestamp")), F.raise_error(F.concat(F.lit("not a date: "), text)).cast("timestamp"))
    return df.withColumn(date_col, F.when(text.isNotNull(), instant))


def downcast_types(df: DataFrame) -> DataFrame:
    """Doubles -> float, bigints -> int (overflow fails the job), rest unchanged."""

    def narrow(field: T.StructField):
        c = F.col(field.name)
        if isinstance(field.dataType, T.DoubleType):
            return c.cast("float").alias(field.name)
        if isinstance(field.dataType, T.LongType):
            fits = c.isNull() | c.between(-(2**31), 2**31 - 1)
            checked = F.when(fits, c).otherwise(
                F.raise_error(F.concat(F.lit(f"{field.name} overflows int: "), c.cast("string")))
            )
            return checked.cast("int").alias(field.name)
        return c

    return df.select(*[narrow(f) for f in df.schema.fields])


def backfill_timestamps(
    df: DataFrame,
    end: dt.datetime,
    column: str = S.D_DATE,
    order: list[str] | None = None,
) -> DataFrame:
    """Give rows timestamps one minute apart, the last one at ``end``.

    Only when ``column`` is absent; an existing column is never replaced.
    Rows are numbered in ``order`` (default: record_id, observed_at, then the
    other columns, ascending, nulls first) by a range-partitioned position,
    so no single task sees the whole table.
    """
    if column in df.columns:
        return df
    if end.tzinfo is None:
        end = end.replace(tzinfo=dt.timezone.utc)
    order = order or _default_order(df)
    positioned, total = with_position(df, order, name="_pos")
    end_micros = int(end.timestamp()) * 1_000_000 + end.microsecond
    minutes_back = total - F.lit(1) - F.col("_pos")
    stamp = F.timestamp_micros(F.lit(end_micros) - minutes_back * F.lit(60_000_000))
    return positioned.withColumn(column, stamp).drop("_pos")


def _default_order(df: DataFrame) -> list[str]:
    first = [c for c in (S.RECORD_ID, S.OBSERVED_AT) if c in df.columns]
    return first + [c for c in df.columns if c not in first]


# Stand-in ranges for sensors that older field kits lack:
# (column, low, high, decimals); NPK is an integer from 50 to 99.
BACKFILL_RANGES = (
    (S.HUMIDITY, 30.0, 85.0, 1),
    (S.PH, 5.5, 8.2, 2),
)
NPK_RANGE = (50, 99)


def backfill_columns(df: DataFrame, seed: int = 42) -> DataFrame:
    """Add stand-in humidity, soil pH and NPK columns that are absent.

    Values come from a salted hash of the row, so they are near uniform,
    independent of the row's measured values and of each other, and the same
    for the same input and seed however it is partitioned. Existing columns
    are never replaced.
    """
    base_cols = list(df.columns)
    added = {}
    for name, lo, hi, decimals in BACKFILL_RANGES:
        if name not in base_cols:
            u = row_uniform(f"{name}:{seed}", *base_cols)
            scale = float(10**decimals)
            added[name] = F.rint((F.lit(lo) + F.lit(hi - lo) * u) * F.lit(scale)) / F.lit(scale)
    if S.NPK not in base_cols:
        lo, hi = NPK_RANGE
        u = row_uniform(f"{S.NPK}:{seed}", *base_cols)
        added[S.NPK] = (F.lit(lo) + F.floor(u * F.lit(hi - lo + 1))).cast("int")
    return df.withColumns(added) if added else df


def clean_observations(df: DataFrame, strict: bool = False) -> DataFrame:
    """Distinct complete rows with boolean flags: the processed table.

    Distinctness is judged on the stored values (before flag conversion), so
    rows that differ only in flag spelling both remain. Nulls are dropped
    before the de-duplicating shuffle to shrink it.
    """
    return flags_to_boolean(drop_duplicates(drop_nulls(df)), strict=strict)


def model_rows(df: DataFrame) -> DataFrame:
    """Cleaned rows with 0/1 flags, as the model trains and scores on."""
    return flags_to_numeric(drop_duplicates(drop_nulls(df)))


def dashboard_rows(df: DataFrame) -> DataFrame:
    """Complete rows (repeats kept), exploration names, boolean flags."""
    complete = drop_nulls(df)
    return rename_columns(flags_to_boolean(complete), S.DASHBOARD_NAMES)
