"""Relative humidity and heat index as pure column expressions.

The heat index follows the US National Weather Service algorithm (Steadman
1979; Rothfusz 1990, NWS SR 90-23; Anderson, Bell & Peng 2013): the air
temperature itself at or below 40 F, a simple linear estimate while that
stays at or below 79 F, otherwise the Rothfusz regression with the low- and
high-humidity adjustments. The result is rounded half to even to a whole
degree. Relative humidity comes from the temperature and dew point converted
to Celsius and rounded to two decimals.

Everything here is a Catalyst expression, so it runs inside whole-stage
codegen on the executors; no Python UDF is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rothfusz regression coefficients (NWS SR 90-23), in the order of the terms
# 1, T, RH, T*RH, T^2, RH^2, T^2*RH, T*RH^2, T^2*RH^2.
ROTHFUSZ = (
    -42.379,
    2.04901523,
    10.14333127,
    -0.22475541,
    -0.00683783,
    -0.05481717,
    0.00122874,
    0.00085282,
    -0.00000199,
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: str | Column, digits: int) -> Column:
    """Round half away from zero to ``digits`` decimals, on the scaled value.

    Multiplies by 10^digits in floating point, rounds half away from zero,
    divides back: the convention of most SQL engines. ``F.round`` instead
    rounds the exact binary value, which differs when a value such as
    21.974999999999998 (the double nearest 21.975) scales to exactly 2197.5:
    here it becomes 21.98, as a reader of the decimal value expects.
    """
    x = _col(c)
    scale = F.lit(float(10**digits))
    return F.signum(x) * F.floor(F.abs(x) * scale + F.lit(0.5)) / scale


def fahrenheit_to_celsius(t: str | Column, digits: int = 2) -> Column:
    """(t - 32) * 5 / 9 rounded half away from zero to ``digits`` decimals."""
    return round_half_away((_col(t) - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0), digits)


def relative_humidity(temp_f: str | Column, dew_f: str | Column) -> Column:
    """Relative humidity in % from temperature and dew point in Fahrenheit.

    NULL when either input is NULL or the dew point is above the temperature.
    The eighth power is taken by repeated squaring so that every engine
    evaluating the same formula gets the same bits. The condition stands inside, on
    the temperature: Spark takes repeated parts out of a formula only where they
    are always evaluated, and a method that keeps them is too long to be compiled.
    """
    d = _col(dew_f)
    t = F.when(d <= _col(temp_f), _col(temp_f))
    tc = fahrenheit_to_celsius(t)
    dc = fahrenheit_to_celsius(d)
    base = (F.lit(112.0) - F.lit(0.1) * tc + dc) / (F.lit(112.0) + F.lit(0.9) * tc)
    b2 = base * base
    b4 = b2 * b2
    b8 = b4 * b4
    return F.lit(100.0) * b8


def heat_index_raw(temp_f: str | Column, rh: str | Column) -> Column:
    """Unrounded NWS heat index in Fahrenheit; NULL when ``rh`` is NULL."""
    t, h = _col(temp_f), _col(rh)
    c = [F.lit(v) for v in ROTHFUSZ]
    simple = F.lit(0.5) * (t + F.lit(61.0) + (t - F.lit(68.0)) * F.lit(1.2) + h * F.lit(0.094))
    regression = (
        c[0]
        + c[1] * t
        + c[2] * h
        + c[3] * t * h
        + c[4] * t * t
        + c[5] * h * h
        + c[6] * t * t * h
        + c[7] * t * h * h
        + c[8] * t * t * h * h
    )
    dry = (h <= 13) & (t >= 80) & (t <= 112)
    humid = (h > 85) & (t >= 80) & (t <= 87)
    too_high = (
        F.when(dry, (F.lit(13.0) - h) / F.lit(4.0) * F.sqrt((F.lit(17.0) - F.abs(t - F.lit(95.0))) / F.lit(17.0)))
        .when(humid, -((h - F.lit(85.0)) / F.lit(10.0) * (F.lit(87.0) - t) / F.lit(5.0)))
        .otherwise(F.lit(0.0))
    )
    return (
        F.when(h.isNull() | t.isNull(), F.lit(None).cast("double"))
        .when(t <= 40, t)
        .when(simple <= 79, simple)
        .otherwise(regression - too_high)
    )


def heat_index(temp_f: str | Column, rh: str | Column) -> Column:
    """NWS heat index rounded half to even to a whole degree Fahrenheit."""
    return F.rint(heat_index_raw(temp_f, rh)) + F.lit(0.0)  # never -0.0
