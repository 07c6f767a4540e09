"""Arithmetic expressions that preserve precision and are safe under ANSI mode."""


def is_finite(number: str) -> str:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return f"(abs(double({number})) < double('Infinity'))"


def percentage(part: str, total: str) -> str:
    """Return `part` as an unrounded percentage of `total`, or 0 when `total` is 0."""
    return f"coalesce(try_divide({part}, {total}) * 100, 0D)"


def ceil_div(dividend: str, divisor: int) -> str:
    """Divide a non-negative integer and round up, using only integer arithmetic."""
    return f"(({dividend} + {divisor - 1}) div {divisor})"


def exact_product(left: str, right: str) -> str:
    """Multiply two row counts as decimals to avoid bigint overflow."""
    return f"(CAST({left} AS DECIMAL(19, 0)) * CAST({right} AS DECIMAL(18, 0)))"


def cents(amount: str, limit: float) -> str:
    """Convert an amount to integer cents, or null unless its absolute value is below `limit`.

    Rounds half away from zero: twice the fractional part truncates to 1 exactly when that part
    is at least 0.5. This matches `round` without allocating a BigDecimal for every double.
    """
    scaled = f"(double({amount}) * 100)"
    rounded = f"bigint({scaled}) + bigint(2 * ({scaled} - bigint({scaled})))"
    return f"if(abs(double({amount})) < {float(limit)!r}D, {rounded}, NULL)"


def power_of_two_floor(count: str) -> str:
    """Round `count` down to the nearest power of two, returning 0 for 0."""
    return f"if({count} = 0, 0L, shiftleft(1L, length(bin({count})) - 1))"
