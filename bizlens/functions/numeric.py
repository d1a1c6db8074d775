"""Numeric guards shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Money is summed as a fixed-point decimal so totals do not depend on the
# order in which partitions are combined; four places hold every input value.
MONEY_TYPE = "decimal(20,4)"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes null, so it neither counts nor compares as a value."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def money(c: ColumnOrName) -> Column:
    """A money column as fixed-point decimal (NaN and null become null)."""
    return nan_to_null(c).cast(MONEY_TYPE)


def money_sum(c: ColumnOrName, empty_as_zero: bool = True) -> Column:
    """Exact, order-independent sum of a money column, returned as double."""
    total = F.sum(money(c)).cast("double")
    return F.coalesce(total, F.lit(0.0)) if empty_as_zero else total


def safe_div(num: ColumnOrName, den: ColumnOrName) -> Column:
    """Division that yields null on a zero or null denominator."""
    return F.try_divide(_col(num), _col(den))
