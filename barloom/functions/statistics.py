"""Aggregate functions for returns and ranks. Undefined and infinite results are null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.conventions import SESSIONS_PER_YEAR
from barloom.functions.numbers import (
    ColumnOrName,
    as_column,
    finite,
    finite_or,
    if_else,
    ratio,
)


def compound_growth(returns: ColumnOrName) -> Column:
    """Compute the product of ``1 + returns``, treating missing returns as 0.

    Over a cumulative window, this gives the NAV.
    """
    return F.product(finite_or(returns) + 1)


def total_return(returns: ColumnOrName) -> Column:
    """Compute the compounded return of the group."""
    return finite(compound_growth(returns) - 1)


def annualized_return(
    returns: ColumnOrName, periods_per_year: int = SESSIONS_PER_YEAR
) -> Column:
    """Compute the compound annual return. Rows with a missing return still count as sessions."""
    return finite(
        F.pow(compound_growth(returns), ratio(F.lit(periods_per_year), F.count("*")))
        - 1
    )


def sharpe_ratio(
    returns: ColumnOrName, periods_per_year: int = SESSIONS_PER_YEAR
) -> Column:
    """Compute the annualized Sharpe ratio of the finite returns, with a zero risk-free rate.

    Uses the sample standard deviation. The result is null with fewer than two returns, and 0 if
    all returns are equal.
    """
    returns = finite(returns)
    annualized = finite(
        ratio(F.avg(returns), F.stddev_samp(returns)) * math.sqrt(periods_per_year)
    )
    return F.when(
        F.count(returns) >= 2, if_else(_is_non_constant(returns), annualized, 0.0)
    )


def information_ratio(
    returns: ColumnOrName,
    benchmark: ColumnOrName,
    periods_per_year: int = SESSIONS_PER_YEAR,
) -> Column:
    """Compute the Sharpe ratio of returns in excess of the benchmark, on rows that have both."""
    return sharpe_ratio(as_column(returns) - as_column(benchmark), periods_per_year)


def max_drawdown(drawdown: ColumnOrName) -> Column:
    """Return the maximum (most negative) drawdown, ignoring nulls."""
    return finite(F.min(drawdown))


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant."""
    std_product = F.sqrt(F.var_pop(x) * F.var_pop(y))
    corr = ratio(F.covar_pop(x, y), std_product)
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr))
    return F.when(_is_non_constant(x) & _is_non_constant(y), clamped)


def _is_non_constant(value: ColumnOrName) -> Column:
    """Check whether the column has more than one distinct value.

    Compares min and max because floating-point error can give a constant column a slightly
    nonzero variance when partial aggregates are merged across tasks.
    """
    return F.min(value) < F.max(value)
