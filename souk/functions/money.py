"""Money arithmetic on ``decimal(10,2)`` prices.

Means are exact and rounded to cents, halves away from zero. ``avg`` on a
decimal rounds to six places first, which can round twice, so the mean is
taken on whole cents with an integral division instead. Sums use wide
decimals so that totals over very large tables cannot overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(38,0)"
TOTAL = "decimal(20,2)"
AVERAGE = "decimal(10,2)"


def cents(price: Column) -> Column:
    """Price in whole cents as a wide decimal (exact for two-place prices)."""
    return (price * F.lit(100)).cast(CENTS)


def sum_cents(price: Column) -> Column:
    """Aggregate: sum of a price column in cents; NULL prices add nothing."""
    return F.sum(cents(price))


def mean_from_cents(total_cents: str, count: str) -> Column:
    """Mean price from a cent total and a count, rounded half up; 0.00 for no rows.

    ``(2|s| + n) div (2n)`` is ``round(|s| / n)`` with halves rounded up,
    computed on integers.
    """
    q = F.expr(f"(2 * abs(`{total_cents}`) + `{count}`) div (2 * `{count}`)")
    signed = F.when(F.col(total_cents) < 0, -q).otherwise(q)
    value = F.when(F.coalesce(F.col(count), F.lit(0)) == 0, F.lit(0)).otherwise(signed)
    return (value.cast("decimal(18,0)") * F.lit(0.01).cast("decimal(2,2)")).cast(AVERAGE)


def total_from_cents(total_cents: str) -> Column:
    """A cent total back to money; NULL (no rows) becomes 0.00."""
    value = F.coalesce(F.col(total_cents), F.lit(0).cast(CENTS))
    return (value * F.lit(0.01).cast("decimal(2,2)")).cast(TOTAL)
