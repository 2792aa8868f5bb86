"""Means rounded half away from zero on their exact value.

A double sum drifts (501.535 can come out as 501.53499999999997), which
flips rounding at exact ties. Stored measures carry at most six decimals,
so each value is taken as a whole number of micro-units and summed exactly.

A DECIMAL sum wider than 18 digits leaves Spark's fast path, and one
``long`` sum could overflow on a very large group. So each micro-unit value
is split into three 21-bit parts, each part is summed as a ``long`` (exact
for up to 2^42 values per group), and the parts are recombined once per
group. The final rounding is integer division, half away from zero.

What a value has beyond its whole micro-units (more decimals, or a size that
no ``long`` of micro-units holds) is summed beside it as a double. That rest is
exactly 0 for ordinary measures; otherwise it is added to the total before
rounding, so no value is left out. NaN anywhere in the group gives NaN; no
value at all gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PART_BITS = 21
_MASK = (1 << PART_BITS) - 1
_WIDE = "decimal(38,0)"


# Values of this size or more go into the rest as a whole.
EXACT_BELOW = 1e9


def micro_units(c: Column) -> Column:
    """The value in whole millionths as a long; null for null, and 0 for values
    that only the rest holds (NaN, infinity and very large ones).

    ``rint`` (nearest integer, a native double operation) is used rather than
    ``round``, which goes through BigDecimal for every row; for a value with
    at most six decimals, value x 1e6 lies within 1e-9 of an integer, so both
    give the same integer.
    """
    d = c.cast("double")
    exact = F.when(F.abs(d) < F.lit(EXACT_BELOW), F.rint(d * F.lit(1_000_000.0)).cast("long")).otherwise(F.lit(0))
    return F.when(d.isNotNull(), exact)


def units_rest(c: Column) -> Column:
    """What the value has beyond its micro-units, as a double."""
    return c.cast("double") - micro_units(c) / F.lit(1_000_000.0)


def unit_parts(c: Column) -> tuple[Column, Column, Column]:
    """Three 21-bit parts of a value's micro-units (low, middle, signed high)."""
    u = micro_units(c)
    return (
        u.bitwiseAND(F.lit(_MASK)),
        F.shiftright(u, PART_BITS).bitwiseAND(F.lit(_MASK)),
        F.shiftright(u, 2 * PART_BITS),
    )


def join_parts(low: Column, middle: Column, high: Column) -> Column:
    """Recombine summed parts into the exact total of micro-units."""
    return (
        low.cast(_WIDE)
        + middle.cast(_WIDE) * F.lit(1 << PART_BITS).cast(_WIDE)
        + high.cast(_WIDE) * F.lit(1 << (2 * PART_BITS)).cast(_WIDE)
    )


def round_units_mean(total: Column, rest: Column, count: Column, decimals: int) -> Column:
    """(total micro-units + rest) / count, rounded half away from zero to ``decimals``."""
    step = count.cast(_WIDE) * F.lit(10 ** (6 - decimals)).cast(_WIDE)
    q = F.call_function("div", F.abs(total) * F.lit(2) + step, step * F.lit(2))
    value = F.signum(total) * q / F.lit(float(10**decimals))
    with_rest = F.round((total.cast("double") / F.lit(1_000_000.0) + rest) / count, decimals)
    return F.when(count > 0, F.when(rest == 0, value.cast("double")).otherwise(with_rest))


def comparable_mean(total: Column, rest: Column, count: Column) -> Column:
    """The mean as a double that is the same for equal means, however many values
    they come from. The exact total is divided once, as a decimal: totals and
    counts of any size then give one quotient for one ratio."""
    exact = (total / count.cast("decimal(20,0)")).cast("double") / F.lit(1_000_000.0)
    with_rest = (total.cast("double") / F.lit(1_000_000.0) + rest) / count
    return F.when(count > 0, F.when(rest == 0, exact).otherwise(with_rest))


def rounded_mean(column: str | Column, decimals: int) -> Column:
    c = F.col(column) if isinstance(column, str) else column
    low, middle, high = unit_parts(c)
    total = join_parts(F.sum(low), F.sum(middle), F.sum(high))
    return round_units_mean(total, F.sum(units_rest(c)), F.count(c), decimals)


def rounded_mean_sql(column: str, decimals: int) -> str:
    """The same rounded mean as DuckDB SQL text, for expected-result checks.

    Values are summed as whole micro-units (exact integers) and divided with
    integer arithmetic that rounds half away from zero, so ties are exact.
    """
    scale = 10 ** (6 - decimals)
    total = f"sum(TRY_CAST(round({column} * 1000000) AS HUGEINT))"
    denom = f"(count({column}) * {scale})"
    return (
        f"CASE WHEN bool_or(isnan({column})) THEN 'NaN'::DOUBLE "
        f"WHEN count({column}) = 0 THEN NULL "
        f"ELSE sign({total}) * ((abs({total}) * 2 + {denom}) // (2 * {denom})) / {10 ** decimals}.0 END"
    )
