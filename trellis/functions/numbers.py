"""Numeric expressions: safe ratios and half-away-from-zero rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_pct(num: Column | str, den: Column | str) -> Column:
    """``num / den * 100`` as a double; NULL when either is NULL or ``den`` is 0."""
    num, den = _col(num).cast("double"), _col(den).cast("double")
    return F.when(den != 0, num / den * 100.0)


def count_pct_2dp(num: Column | str, den: Column | str) -> Column:
    """``100 * num / den`` for non-negative counts, rounded half away from zero to 2 decimals.

    Computed with exact integer arithmetic, then returned as a double; NULL when ``den``
    is 0 or NULL.
    """
    num, den = _col(num).cast("bigint"), _col(den).cast("bigint")
    hundredths = F.call_function("div", num * 20000 + den, F.nullif(den * 2, F.lit(0)))
    return F.when(den > 0, hundredths.cast("double") / 100.0)


def round_2dp(c: Column | str) -> Column:
    """Round a double half away from zero to 2 decimals."""
    return F.round(_col(c), 2)


def safe_div(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double; NULL when ``den`` is 0 or NULL."""
    num, den = _col(num).cast("double"), _col(den).cast("double")
    return F.when(den != 0, num / den)
