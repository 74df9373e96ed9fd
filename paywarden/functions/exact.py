"""Fixed-point arithmetic for amounts and scores, which are stored as doubles with two decimal places.

Sums are computed in 64-bit integer cents, so they are independent of row order and partitioning and support totals
up to 9e16. Rounding is half away from zero on the exact decimal value.
"""


def to_cents(value: str) -> str:
    """Convert a value to integer cents.

    Adding the largest double below 0.5 still rounds halves away from zero, but leaves large integers unchanged.
    """
    return f"CAST({value} * 100D + signum({value}) * 0.49999999999999994D AS BIGINT)"


def from_cents(cents: str) -> str:
    """Convert integer cents to a double."""
    return f"(({cents}) / 100D)"


def exact_sum(value: str) -> str:
    """Return an aggregate expression for the exact sum, or null if there are no values."""
    return from_cents(f"sum({to_cents(value)})")


def exact_sum_or_zero(value: str) -> str:
    """Return an aggregate expression for the exact sum, or 0 if there are no values."""
    return f"coalesce({exact_sum(value)}, 0D)"


def divide_cents(cents: str, count: str) -> str:
    """Divide a total in cents by a count, giving an amount with two decimals, or null if the count is 0."""
    return from_cents(
        f"CAST(round(try_divide(CAST({cents} AS DECIMAL(19, 0)), {count})) AS BIGINT)"
    )


def mean(value: str) -> str:
    """Return an aggregate expression for the exact mean to two decimals, or null if there are no values."""
    return divide_cents(f"sum({to_cents(value)})", f"count({value})")


def to_decimal(value: str) -> str:
    """Convert a value to a decimal with scale 2, for use in weighted scores or string formatting."""
    return f"(CAST({to_cents(value)} AS DECIMAL(19, 0)) * 0.01)"


def capped_score(points: str) -> str:
    """Cap the points at 100 and round to two decimals."""
    return f"CAST(round(least({points}, 100), 2) AS DOUBLE)"
