"""The compensation formulas. A missing input gives a null amount, never zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, when

SHARE_PER_MEMBER = 0.01
_INT_RANGE = (-(2**31), 2**31 - 1)


def area_money(kind: Column, area: Column, floors: Column, price: Column) -> Column:
    """Return area times price, multiplied by the number of floors for houses."""
    return when(kind == "house", area * floors).otherwise(area) * price


def members_price(members: Column, base_amount: Column) -> Column:
    """Return the household supplement rounded half to even, or null if it overflows a 32-bit integer."""
    amount = rint(members * base_amount * SHARE_PER_MEMBER)
    return when(amount.between(*_INT_RANGE), amount).cast("int")


def sum_or_zero(amount: Column | str) -> Column:
    """Sum a column, returning 0 rather than null when there are no non-null values."""
    return coalesce(F.sum(amount), lit(0.0))
