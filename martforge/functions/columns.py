"""Surrogate keys, exact money arithmetic and the reporting dollar formatter."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

ColumnOrName = Column | str

# Text that stands in for a NULL field before hashing; it is the marker of the
# widely used generate-surrogate-key macro, so keys agree with warehouses that
# build them the same way.
SURROGATE_KEY_NULL_MARKER = "_dbt_utils_surrogate_key_null_"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: ColumnOrName) -> Column:
    """Lower-case hex MD5 of the fields cast to text and joined with ``-``.

    A NULL field is replaced by a fixed marker first (``concat_ws`` would skip
    it otherwise), so the key is never NULL.  The key is deterministic but not
    collision-free by design: equal fields give equal keys, and so do
    ``("a-b", "c")`` and ``("a", "b-c")``; never join on it.
    """
    if not cols:
        raise ValueError("surrogate_key needs at least one column")
    parts = [F.coalesce(_col(c).cast("string"), F.lit(SURROGATE_KEY_NULL_MARKER)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def cents_to_dollars(cents: ColumnOrName) -> Column:
    """Integer cents to exact dollars, ``decimal(38,6)``; NULL stays NULL.

    Dividing a ``bigint`` would give a double, so the cents are widened to an
    exact decimal first.
    """
    return _col(cents).cast(DecimalType(38, 0)) / F.lit(100).cast(DecimalType(3, 0))


def discount_rate(
    method: ColumnOrName,
    rates: dict[str, str] | None = None,
    default: str = "0.00",
) -> Column:
    """Discount fraction for a payment method as ``decimal(10,2)``.

    The match is exact (case and spaces matter); any other method, NULL
    included, gets ``default``.  The default table gives coupons 0.05.
    """
    rates = {"coupon": "0.05"} if rates is None else rates
    m = _col(method)
    expr = None
    for name, rate in rates.items():
        value = F.lit(Decimal(rate)).cast(DecimalType(10, 2))
        expr = F.when(m == F.lit(name), value) if expr is None else expr.when(m == F.lit(name), value)
    fallback = F.lit(Decimal(default)).cast(DecimalType(10, 2))
    return fallback if expr is None else expr.otherwise(fallback)


def format_dollars(amount: ColumnOrName, scale: int = 2, multiplier: int = 3) -> Column:
    """The reporting formatter: multiply, then cast to ``decimal(16, scale)``.

    The default multiplier of 3 is deliberate: the published reporting table
    carries tripled amounts, and callers who want plain dollars pass 1.  The
    cast rounds half away from zero; NULL stays NULL.
    """
    return (_col(amount) * F.lit(multiplier)).cast(DecimalType(16, scale))


def money_text(amount: ColumnOrName, scale: int = 2) -> Column:
    """A decimal printed plainly with exactly ``scale`` places (``-12.50``)."""
    return _col(amount).cast(DecimalType(38, scale)).cast("string")
