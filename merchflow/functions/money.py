"""Money arithmetic.

Amounts are doubles, but they are multiplied as whole cents, which is exact up to about 90 trillion euros per
line item. They are summed as decimals so that totals of any size are independent of partitioning.
Prices with fractional cents are rare and use a slower decimal path that rounds half away from zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exclusive upper bound on the amounts being summed. Leaves ten digits of headroom for the total.
MAX_AMOUNT = 1e26


def _round_to_cents(amount: Column) -> Column:
    return F.rint(amount * 100)


def _as_decimal(whole_number: Column) -> Column:
    """Cast to decimal via bigint when the value fits, because a direct cast formats each double as a string."""
    return F.coalesce(
        whole_number.try_cast("bigint"), whole_number.cast("decimal(28,0)")
    )


def _fractional_cent_value(price: Column, units: Column) -> Column:
    """Return `price * units` as a decimal, or null if the price has no fractional cents."""
    has_fractional_cents = _round_to_cents(price) / 100 != price
    return F.when(
        has_fractional_cents,
        price.try_cast("decimal(26,12)") * units.cast("decimal(11,0)"),
    )


def to_cents(amount: Column) -> Column:
    """Convert an amount to the nearest whole number of cents, as a decimal so that sums are exact."""
    return _as_decimal(_round_to_cents(amount))


def cents_to_euros(cents: Column) -> Column:
    """Convert cents, as returned by `to_cents`, to a euro amount."""
    return (cents / 100).cast("double")


def line_value(price: Column, units: Column) -> Column:
    """Return `price * units` rounded to cents, half away from zero. Null if either input is null; never -0."""
    fractional_value = F.round(_fractional_cent_value(price, units), 2).cast("double")
    return F.coalesce(fractional_value, _round_to_cents(price) * units / 100 + 0.0)


def sum_amounts(amount: Column) -> Column:
    """Sum amounts that are already rounded to cents. Returns null if there are no non-null values."""
    return cents_to_euros(F.sum(to_cents(amount)))


def sum_line_values(price: Column, units: Column) -> Column:
    """Sum `price * units`, rounding only the total to cents. Returns null if there are no non-null values."""
    fractional_value = _fractional_cent_value(price, units)
    whole_cents_total = F.sum(
        F.when(fractional_value.isNull(), _as_decimal(_round_to_cents(price) * units))
    )
    combined_total = F.sum(fractional_value) + F.zeroifnull(
        whole_cents_total / 100
    ).cast("decimal(28,2)")
    return F.coalesce(
        F.round(combined_total, 2).cast("double"), cents_to_euros(whole_cents_total)
    )
