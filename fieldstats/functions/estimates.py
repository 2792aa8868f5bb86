"""Rule-of-thumb yield, advice tiers and gauge bands.

The heuristic is a baseline that needs no model:
``2.5 + 0.8 fert + 0.6 irr + 0.5 rain/1000 + 0.3 temp/40 + 0.4 days/150``,
limited to [1.0, 8.5]. It is null when rainfall, temperature or days is null
or NaN; a null flag counts as 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Heuristic weights and limits of the rule of thumb.
BASE = 2.5
FERTILIZER_WEIGHT = 0.8
IRRIGATION_WEIGHT = 0.6
RAIN_WEIGHT, RAIN_SCALE = 0.5, 1000.0
TEMP_WEIGHT, TEMP_SCALE = 0.3, 40.0
DAYS_WEIGHT, DAYS_SCALE = 0.4, 150.0
LOWEST, HIGHEST = 1.0, 8.5

# Advice tiers on a 2-decimal prediction: (lower bound, tier, advice).
STRONG_FROM = 5.0
MODERATE_FROM = 3.0
ADVICE = {
    "strong": "Keep the current regime",
    "moderate": "Raise nutrients by about 10%",
    "low": "Check soil pH and irrigate more",
}

# Gauge bands of an observed yield, in t/ha.
BANDS = (("0-3", 0.0, 3.0), ("3-6", 3.0, 6.0), ("6-10", 6.0, 10.0))


def _usable(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def heuristic_yield(
    rain: Column, temp: Column, days: Column, fert: Column, irr: Column
) -> Column:
    """Baseline yield; ``fert`` and ``irr`` are 0/1 numbers or null."""
    raw = (
        F.lit(BASE)
        + F.lit(FERTILIZER_WEIGHT) * F.coalesce(fert, F.lit(0.0))
        + F.lit(IRRIGATION_WEIGHT) * F.coalesce(irr, F.lit(0.0))
        + F.lit(RAIN_WEIGHT) * rain / F.lit(RAIN_SCALE)
        + F.lit(TEMP_WEIGHT) * temp / F.lit(TEMP_SCALE)
        + F.lit(DAYS_WEIGHT) * days.cast("double") / F.lit(DAYS_SCALE)
    )
    limited = F.least(F.greatest(raw, F.lit(LOWEST)), F.lit(HIGHEST))
    ok = _usable(rain) & _usable(temp) & days.isNotNull()
    return F.when(ok, limited)


def heuristic_rounded(
    rain: Column, temp: Column, days: Column, fert: Column, irr: Column, decimals: int = 2
) -> Column:
    """The heuristic rounded half away from zero on its exact value.

    Times 3000 every term of the rule is a finite decimal:
    7500 + 2400 fert + 1800 irr + 1.5 rain + 22.5 temp + 8 days, with rain and
    temperature taken at their stored (six-decimal) value. In units of 1e-7
    that is an integer, so for ordinary inputs the whole computation, the
    limit to [1.0, 8.5] and the rounding are exact ``long`` arithmetic.
    Inputs beyond 1e9 in size, where a hundredth can't matter, use doubles.
    """
    ok = _usable(rain) & _usable(temp) & days.isNotNull()
    fert01 = F.coalesce(fert, F.lit(0.0))
    irr01 = F.coalesce(irr, F.lit(0.0))

    # long path: N = 3000 * heuristic in units of 1e-7
    def units(c: Column) -> Column:
        # rint, not round: a native double operation; exact for six decimals
        return F.rint(c * F.lit(1_000_000.0)).cast("long")

    n = (
        F.lit(75_000_000_000)
        + F.lit(24_000_000_000) * fert01.cast("long")
        + F.lit(18_000_000_000) * irr01.cast("long")
        + F.lit(15) * units(rain)
        + F.lit(225) * units(temp)
        + F.lit(80_000_000) * days.cast("long")
    )
    limited = F.least(F.greatest(n, F.lit(int(LOWEST * 3000 * 10**7))), F.lit(int(HIGHEST * 3000 * 10**7)))
    scale = 3000 * 10**7 // 10**decimals
    fast = F.call_function("div", limited * F.lit(2) + F.lit(scale), F.lit(2 * scale)) / F.lit(float(10**decimals))

    wide = F.round(heuristic_yield(rain, temp, days, fert, irr), decimals)
    ordinary = (F.abs(rain) < F.lit(1e9)) & (F.abs(temp) < F.lit(1e9))
    value = F.when(ordinary, fast.cast("double")).otherwise(wide)
    return F.when(ok, value)


def advice_tier(prediction: Column) -> Column:
    """strong at 5 or more, moderate at 3 or more, else low; null stays null."""
    return (
        F.when(prediction >= F.lit(STRONG_FROM), F.lit("strong"))
        .when(prediction >= F.lit(MODERATE_FROM), F.lit("moderate"))
        .when(prediction.isNotNull(), F.lit("low"))
    )


def advice_text(tier: Column) -> Column:
    expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for name, text in ADVICE.items():
        expr = expr.when(tier == F.lit(name), F.lit(text))
    return expr


def yield_band(y: Column) -> Column:
    """0-3, 3-6 or 6-10 t/ha; null outside [0, 10], for null and for NaN."""
    (a, _, a_hi), (b, _, b_hi), (c, _, c_hi) = BANDS
    ok = _usable(y)
    return (
        F.when(ok & (y >= 0) & (y < a_hi), F.lit(a))
        .when(ok & (y >= a_hi) & (y < b_hi), F.lit(b))
        .when(ok & (y >= b_hi) & (y <= c_hi), F.lit(c))
    )
