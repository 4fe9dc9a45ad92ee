"""Exact numeric helpers.

Report figures must not depend on how rows are split into partitions, so means are
formed from exact integer (or decimal) sums and divided once at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The widest exact integers.
WIDE = "decimal(38,0)"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_ratio_half_away_1dp(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded to one decimal, halves away from zero, exactly.

    Both arguments are integers; the rounding is done in integer arithmetic so that a
    mean of 12.25 gives 12.3 whatever its binary representation.
    """
    n = numerator.cast("long")
    d = denominator.cast("long")
    tenths = F.when(
        n >= 0, F.floor((n * 20 + d) / (d * 2))
    ).otherwise(-F.floor((-n * 20 + d) / (d * 2)))
    return F.when(d > 0, tenths.cast("long") / F.lit(10.0))


def round_half_even_2dp(x: Column) -> Column:
    """Round to two decimals as NumPy does: scale by 100, round half to even, unscale."""
    return F.rint(x * 100) / 100


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def adoption_ratio(enrolled: Column | str, headcount: Column | str) -> Column:
    """enrolled / headcount as a 0-1 ratio with two decimals (half to even), NULL on 0."""
    return round_half_even_2dp(safe_ratio(_c(enrolled), _c(headcount)))


def enrollment_pct(enrolled: Column | str, headcount: Column | str) -> Column:
    """enrolled / headcount x 100, or 0 when headcount is 0."""
    return F.coalesce(safe_ratio(_c(enrolled), _c(headcount)) * 100, F.lit(0.0))


def zero_fill(c: Column | str) -> Column:
    """A missing count becomes integer 0."""
    return F.coalesce(_c(c), F.lit(0)).cast("long")


def tenths(c: Column | str) -> Column:
    """A one-decimal double (such as ledger progress) as an exact count of tenths."""
    return F.round(_c(c) * 10).cast("long")


def wide_tenths(c: Column | str) -> Column:
    """As ``tenths``, for learning time: its repetitions add up to more than 64 bits hold."""
    return F.round(_c(c) * 10).cast(WIDE)


def exact_mean_of_tenths(sum_tenths: Column, count: Column) -> Column:
    """Mean of one-decimal values from their exact sum in tenths and their count."""
    return F.try_divide(sum_tenths.cast("double"), (count * 10).cast("double"))
