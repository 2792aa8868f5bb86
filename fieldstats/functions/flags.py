"""Flag text to boolean or 0/1.

Field offices write flags as ``True``, ``TRUE``, ``true``, ``1``, ``yes`` and
more. A flag counts as set exactly when its text, trimmed and upper-cased, is
``TRUE``; in strict mode only the exact text ``TRUE`` counts. Null is never
set, so a converted flag is never null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


WHITE_SPACE = " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0"


def flag_is_set(column: Column, strict: bool = False) -> Column:
    """True exactly when the flag text reads TRUE; never null."""
    text = column if strict else F.upper(F.btrim(column, F.lit(WHITE_SPACE)))
    return F.coalesce(text == F.lit("TRUE"), F.lit(False))


def flag_expression(df: DataFrame, name: str, strict: bool = False) -> Column:
    """Boolean flag for column ``name`` whatever its stored type.

    Booleans pass through (null becomes false); numeric flags are set when 1.
    """
    dtype = df.schema[name].dataType
    column = F.col(name)
    if isinstance(dtype, T.BooleanType):
        return F.coalesce(column, F.lit(False))
    if isinstance(dtype, T.NumericType):
        return F.coalesce(column == F.lit(1), F.lit(False))
    return flag_is_set(column, strict)


def flag_number(df: DataFrame, name: str, strict: bool = False) -> Column:
    """The flag as 1.0 or 0.0; numeric flags pass through unchanged."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.NumericType) and not isinstance(dtype, T.BooleanType):
        return F.col(name).cast("double")
    return flag_expression(df, name, strict).cast("double")
