"""Exact numeric helpers built from Spark column expressions.

Averages of clinical measurements are published rounded half up. Rounding a
double average can land on the wrong side of a half (1.005 is stored just below
it), so means are computed from exact integer sums of fixed-point units and
rounded with integer arithmetic. Sums and counts aggregate partially on the map
side, so a patient with millions of readings never sits in one task's memory.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_units(col: Column | str, scale: int = 2) -> Column:
    """A value with at most `scale` decimals as an exact integer count of units.

    Rounds half away from zero by comparing the fraction, since `round` on a double goes through its printed digits.
    """
    units = _c(col) * (10**scale)
    whole = units.cast("bigint")
    rest = units - whole
    return whole + F.when(rest.between(0.5, 1), 1).when(rest.between(-1, -0.5), -1).otherwise(0)


def floor_div(num: Column, den: Column) -> Column:
    """Exact integer floor division for integer columns and a positive denominator."""
    num, den = num.cast(_INT), den.cast(_INT)
    exact_multiple = (num - F.pmod(num, den)).cast(_INT)
    return (exact_multiple / den.cast(_INT)).cast(_INT)


def round_half_up_ratio(num: Column, den: Column, decimals: int) -> Column:
    """num / den rounded half up to `decimals`, exactly, for integer num and den.

    Null when den is 0 or null.
    """
    p = 10**decimals
    q = floor_div(num * (2 * p) + den, den * 2)
    return F.when(den > 0, (q / F.lit(p).cast(_INT)).cast("double"))


def mean_half_up_parts(units_sum: Column, n: Column, decimals: int, scale: int = 2) -> Column:
    """Mean of values given as the sum of their units (see `to_units`) and their count."""
    return round_half_up_ratio(units_sum, n * (10**scale), decimals)


def exact_mean(col: Column | str, decimals: int, scale: int = 6) -> Column:
    """Aggregate: the exact mean of non-null values rounded half up.

    Values may carry up to `scale` decimals.
    """
    u = to_units(col, scale)
    return mean_half_up_parts(_exact_sum(u), F.count(u), decimals, scale)


def _exact_sum(units: Column) -> Column:
    """Aggregate: the sum of up to 2**31 64-bit integers, which may itself need more than 64 bits.

    Upper and lower halves are added up apart as 64-bit numbers, much faster than decimals, and meet once per group.
    """
    upper, lower = F.sum(F.shiftright(units, 32)), F.sum(units.bitwiseAND(F.lit(2**32 - 1)))
    return (upper.cast("decimal(20,0)") * F.lit(2**32).cast("decimal(10,0)") + lower).cast(_INT)


def round_half_up(col: Column | str, decimals: int) -> Column:
    """Round a double half up, reading it as the shortest decimal that prints it.

    Going through the printed digits avoids the binary representation error of
    doubles such as 1.005, which `round` on the double would send down.
    """
    c = _c(col)
    as_dec = c.cast("string").try_cast("decimal(38,18)")
    rounded = F.round(as_dec, decimals).cast("double")
    return F.when(F.isnan(c) | F.isnull(as_dec), c).otherwise(rounded)
