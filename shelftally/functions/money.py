"""Exact money arithmetic on prices that arrive as doubles.

Floating-point sums depend on the order of their terms, and therefore on how Spark partitions the
rows. This module converts each price to six decimal places, sums exactly and rounds once.

A *total* is a struct with two fields, or null if there are no finite prices. `exact` is the decimal sum.
Prices of magnitude 1e22 or more are whole numbers that overflow `AMOUNT_TYPE`. They are summed as doubles
in the overflow field, `vast`, so smaller prices lose no precision. Revenues and means include both fields.
"""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, nullifzero, struct, when

AMOUNT_TYPE = "decimal(28,6)"
EXACT_TYPE = "decimal(38,6)"
TOTAL_TYPE = f"struct<exact: {EXACT_TYPE}, vast: double>"

_OVERFLOW_THRESHOLD = 1e22
# The `vast` field is scaled down by this power of two so intermediate sums of finite prices stay finite.
_OVERFLOW_SCALE = 2.0**64


def is_finite(price_col: str = "price") -> Column:
    """Check whether the price is neither NaN nor infinite. Spark sorts NaN above infinity."""
    return (col(price_col) > -math.inf) & (col(price_col) < math.inf)


def is_selling_price(price_col: str = "price") -> Column:
    """Check whether the price is positive and finite, which excludes refunds, free items and invalid values."""
    return (col(price_col) > 0) & (col(price_col) < math.inf)


def amount(price_col: str = "price") -> Column:
    """Convert a single finite price to a total struct."""
    exact_sql = f"coalesce(try_cast({price_col} AS {AMOUNT_TYPE}), 0)"
    return expr(
        f"named_struct('exact', {exact_sql}, 'vast', {_overflow_term_sql(price_col)})"
    )


def exact_sum(price_col: str = "price") -> Column:
    """Aggregate the finite prices into a total struct.

    Casting and summing decimals costs five times as much as summing longs. Each amount is therefore
    summed as integer millions, cents and millionths. Whole-cent prices below one million in magnitude
    take a fast path that skips the per-row decimal cast.
    """
    cents_sql = f"rint({price_col} * 100)"
    decimal_sql = f"try_cast({price_col} AS {AMOUNT_TYPE})"
    fast_path_condition = (
        f"{cents_sql} / 100 = {price_col} AND abs({price_col}) < 1000000"
    )

    def sum_component(fast_path_sql: str, fallback_sql: str) -> str:
        term_sql = f"if({fast_path_condition}, bigint({fast_path_sql}), bigint({fallback_sql}))"
        return f"cast(coalesce(sum({term_sql}), 0) AS decimal(20,0))"

    millions = sum_component("0", f"{decimal_sql} div 1000000")
    cents = sum_component(cents_sql, f"{decimal_sql} % 1000000 * 100")
    millionths = sum_component("0", f"{decimal_sql} % 0.01 * 1000000")
    exact_sql = f"cast({millions} * 1000000 + {cents} * 0.01 + {millionths} * 0.000001 AS {EXACT_TYPE})"
    return as_total(expr(exact_sql), expr(f"sum({_overflow_term_sql(price_col)})"))


def as_total(exact: Column, overflow: Column) -> Column:
    """Build a total struct from its components, or return null if `overflow` is null."""
    return when(
        overflow.isNotNull(), struct(exact.alias("exact"), overflow.alias("vast"))
    )


def zero() -> Column:
    """Return a total of zero."""
    return struct(lit(0), lit(0)).cast(TOTAL_TYPE)


def sum_totals(totals: Column | str) -> Column:
    """Aggregate a column of totals into their sum."""
    return as_total(*map(F.sum, _unpack_total(totals)))


def negate(total: Column | str) -> Column:
    """Negate a total."""
    exact, overflow = _unpack_total(total)
    return as_total(-exact, -overflow)


def subtract(total: Column | str, other: Column | str) -> Column:
    """Subtract `other` from `total`."""
    return as_total(
        *[
            left - right
            for left, right in zip(_unpack_total(total), _unpack_total(other))
        ]
    )


def to_cents(total: Column | str) -> Column:
    """Round a total to two decimals, half away from zero, keeping the struct so it can still be summed exactly."""
    exact, overflow = _unpack_total(total)
    return as_total(F.round(exact, 2), overflow)


def prorate(total: Column | str, numerator: Column, denominator: Column) -> Column:
    """Scale a total by a ratio of counts, rounding like `to_cents`. Return null if the denominator is 0."""
    (exact, overflow), divisor = _unpack_total(total), nullifzero(denominator)
    return as_total(
        _quotient_in_cents(exact * numerator, divisor), overflow / divisor * numerator
    )


def as_double(total: Column | str, per: Column | int = 1) -> Column:
    """Convert a total to an unrounded double, optionally dividing by the positive count `per`."""
    exact, overflow = _unpack_total(total)
    return exact.cast("double") / per + overflow / per * _OVERFLOW_SCALE


def rounded(total: Column | str) -> Column:
    """Round a total to two decimals, half away from zero, and return it as a double."""
    exact, overflow = _unpack_total(total)
    return F.round(exact, 2).cast("double") + overflow * _OVERFLOW_SCALE


def revenue(price_col: str = "price") -> Column:
    """Aggregate the finite prices into their exact sum, rounded to cents."""
    return rounded(exact_sum(price_col))


def rounded_mean(total: Column | str, count: Column) -> Column:
    """Return the exact `total / count` rounded to two decimals as a double, or null if the count is 0."""
    (exact, overflow), divisor = _unpack_total(total), nullifzero(count)
    return (
        _quotient_in_cents(exact, divisor).cast("double")
        + overflow / divisor * _OVERFLOW_SCALE
    )


def mean_price(price_col: str = "price") -> Column:
    """Aggregate the finite prices into their exact mean, rounded to cents."""
    return rounded_mean(exact_sum(price_col), count_if(is_finite(price_col)))


def is_greater_scaled(
    total: Column | str, factor: Column, other: Column | str, other_factor: Column
) -> Column:
    """Check whether `total * factor > other * other_factor`, which compares means without dividing."""
    (exact, overflow), (other_exact, other_overflow) = _unpack_total(
        total
    ), _unpack_total(other)
    exact_diff = exact * factor - other_exact * other_factor
    overflow_diff = overflow * factor - other_overflow * other_factor
    # Ignore differences within floating-point summation error so equal overflow prices compare as equal.
    is_close = F.abs(overflow_diff) <= F.abs(overflow * factor) * 1e-12
    return when(is_close, exact_diff > 0).otherwise(
        overflow_diff + exact_diff.cast("double") / _OVERFLOW_SCALE > 0
    )


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts as a percentage from 0 to 100, rounded half up to two decimals."""
    return _quotient_in_cents(
        numerator.cast("decimal(20,0)") * 100, nullifzero(denominator)
    ).cast("double")


def _unpack_total(total: Column | str) -> tuple[Column, Column]:
    total = col(total) if isinstance(total, str) else total
    return total["exact"], total["vast"]


def _overflow_term_sql(price_col: str) -> str:
    abs_sql = f"abs({price_col})"
    return f"CASE WHEN {abs_sql} < {_OVERFLOW_THRESHOLD} THEN 0 WHEN {abs_sql} < double('inf') THEN {price_col} / {_OVERFLOW_SCALE} END"


def _quotient_in_cents(dividend: Column, divisor: Column) -> Column:
    """Divide and round to two decimals without double rounding.

    Decimal division rounds its result, and rounding again can be off by a cent. Truncating the quotient
    to three decimals first is exact and never crosses a half-cent boundary.
    """
    return F.round((dividend - dividend % (divisor * Decimal("0.001"))) / divisor, 2)
