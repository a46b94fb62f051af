"""Exact money arithmetic.

Sales and prices are decimals, so sums do not depend on partition order and
results are reproducible. Values become doubles only at the output edge.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salescope.schemas import PRICE_TYPE, SALES_TYPE

QUANTITY_EXACT = "decimal(18,6)"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def per_unit(total: Column, count: Column) -> Column:
    """Exact decimal total divided by an integer count; null for a zero count."""
    return F.try_divide(total, count.cast("decimal(20,0)"))


def growth_pct(current: Column, previous: Column, digits: int = 2) -> Column:
    """(current - previous) x 100 / previous, exact, rounded; null for a null or zero base."""
    return F.round(F.try_divide((current - previous) * F.lit(100), previous), digits)


def amount_mismatch(price: Column | str, quantity: Column | str, sales: Column | str,
                    tolerance: str = "0.01") -> Column:
    """True when |sales - price x quantity| exceeds the tolerance, in exact decimals."""
    diff = (col_of(sales).cast(SALES_TYPE)
            - col_of(price).cast(PRICE_TYPE) * col_of(quantity).cast(QUANTITY_EXACT))
    return F.abs(diff) > F.lit(tolerance).cast("decimal(10,4)")
