"""Pricing, date and division expressions used by the marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def net_price(price: Column | str, discount: Column | str) -> Column:
    """Price after discount: ``price * (1 - discount)``."""
    return _col(price) * (F.lit(1) - _col(discount))


def taxed_price(price: Column | str, discount: Column | str, tax: Column | str) -> Column:
    """Discounted price with tax: ``price * (1 - discount) * (1 + tax)``."""
    return net_price(price, discount) * (F.lit(1) + _col(tax))


def margin(retail: Column | str, cost: Column | str) -> Column:
    """Retail price minus supply cost."""
    return _col(retail) - _col(cost)


def day_diff(start: Column | str, end: Column | str) -> Column:
    """Signed whole days from ``start`` to ``end`` (NULL if either is NULL)."""
    return F.datediff(_col(end), _col(start))


def safe_divide(num: Column | str, den: Column | str) -> Column:
    """``num / den``, NULL when the divisor is zero or NULL."""
    return _col(num) / F.nullif(_col(den), F.lit(0))


def zero_if_null(value: Column | str) -> Column:
    """Turn an empty aggregate into 0."""
    return F.coalesce(_col(value), F.lit(0))


def count_when(predicate: Column) -> Column:
    """Number of rows where ``predicate`` is true; NULL counts as false."""
    return F.count_if(F.coalesce(predicate, F.lit(False)))


def rate(predicate: Column) -> Column:
    """Share of rows where ``predicate`` is true, as a double."""
    return safe_divide(count_when(predicate).cast("double"), F.count(F.lit(1)))
