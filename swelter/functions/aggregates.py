"""Null-propagating aggregates.

Spark's ``avg``/``min``/``max`` skip NULL inputs. Several questions here need
the opposite: a statistic over a group is undefined as soon as one member is
undefined (a day with an hour lacking humidity has no daily mean humidity).
These helpers return NULL unless every input row of the group is non-null.
They are ordinary declarative aggregates, so partial (map-side) aggregation
still applies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def all_present(c: str | Column) -> Column:
    """True when no row of the group has ``c`` NULL."""
    return F.count(_col(c)) == F.count(F.lit(1))


def strict_avg(c: str | Column) -> Column:
    return F.when(all_present(c), F.avg(_col(c)))


# Fixed-point unit of ``exact_avg``: sums are taken in units of 1e-9.
EXACT_UNITS = 1_000_000_000
# Largest magnitude summed in fixed point: its units still fit a long.
EXACT_LIMIT = 1e9


def exact_units(c: str | Column) -> Column:
    """A value as a whole number of 1e-9 units; NULL from magnitude ``EXACT_LIMIT`` on."""
    x = _col(c)
    return F.when(F.abs(x) < F.lit(EXACT_LIMIT), F.floor(x * EXACT_UNITS + 0.5)).cast("decimal(19,0)")


def exact_avg(c: str | Column) -> Column:
    """Mean whose bits do not depend on partitioning or row order.

    A floating-point ``avg`` adds values in whatever order partitions arrive,
    so two runs (or two engines) can differ in the last bit; a later rounding
    step, such as the Celsius rounding of the humidity formula, can turn that
    bit into a visible difference. Here each value is rounded to a whole
    number of 1e-9 units, the units are summed exactly (as a decimal, which
    cannot overflow for any realistic group) and the sum is divided once by
    the count. A group whose values are all equal has that value as its mean,
    bit for bit, so a one-row group keeps its value exactly. A group holding
    a value of magnitude ``EXACT_LIMIT`` or more (or NaN, or an infinity) has
    no meaningful fixed-point sum and takes the floating ``avg``.
    """
    x = _col(c)
    n = F.count(x)
    fits = F.abs(x) < F.lit(EXACT_LIMIT)
    exact = F.sum(exact_units(x)).cast("double") / n / EXACT_UNITS
    return (
        F.when(F.min(x) == F.max(x), F.min(x))
        .when(F.count_if(~fits) > 0, F.avg(x))
        .when(n > 0, exact)
    )


# What exact means are made of, and how the parts of several groups are put together.
EXACT_PARTS = {"units": F.sum, "sum": F.sum, "low": F.min, "high": F.max}


def exact_parts(name: str, c: str | Column) -> list[Column]:
    """Aggregates ``<name>_units, _sum, _low, _high`` of a group, from which ``exact_mean`` gives its ``exact_avg``."""
    x = _col(c)
    values = {"units": exact_units(x), "sum": x, "low": x, "high": x}
    made = {part: put_together(values[part]) for part, put_together in EXACT_PARTS.items()}
    return [(c.cast("decimal(38,0)") if part == "units" else c).alias(f"{name}_{part}") for part, c in made.items()]


def joined_parts(name: str) -> list[Column]:
    """Aggregates that put the stored parts of several groups together."""
    return [put_together(f"{name}_{part}").alias(f"{name}_{part}") for part, put_together in EXACT_PARTS.items()]


def exact_mean(name: str, n: str = "n") -> Column:
    """The mean that ``exact_avg`` gives, from the parts of a group without nulls and its row count ``n``."""
    low, high = F.col(f"{name}_low"), F.col(f"{name}_high")
    return (
        F.when(low == high, low)
        .when(~(F.greatest(F.abs(low), F.abs(high)) < EXACT_LIMIT), F.col(f"{name}_sum") / F.col(n))
        .otherwise(F.col(f"{name}_units").cast("double") / F.col(n) / EXACT_UNITS)
    )


def strict_min(c: str | Column) -> Column:
    return F.when(all_present(c), F.min(_col(c)))


def strict_max(c: str | Column) -> Column:
    return F.when(all_present(c), F.max(_col(c)))
