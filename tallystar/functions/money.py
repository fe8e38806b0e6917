"""Exact decimal arithmetic for money. Amounts have four decimal places; ties round away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY_TYPE = DecimalType(19, 4)
MONEY_TOTAL_TYPE = DecimalType(29, 4)

# Freight at or above the threshold is taxed on its full amount.
FREIGHT_TAX_THRESHOLD = Decimal("500")
FREIGHT_TAX_RATE = Decimal("0.10")

# Discounts are rounded to six decimal places, so this is the smallest that rounds to nonzero.
MIN_DISCOUNT = 0.0000005

_MILLIONTH = Decimal("0.000001")


def is_finite(value: Column) -> Column:
    """Return true if the value is not null, NaN or infinite."""
    return value.isNotNull() & (F.abs(value) < float("inf"))


def net_amount(quantity: Column, price: Column, discount: Column) -> Column:
    """Compute `quantity * price * (1 - discount)`, with the discount rounded to six decimal places.

    The result is null if an input is missing or the amount overflows `MONEY_TOTAL_TYPE`. Casting a
    double to a decimal is the most expensive step of a sales scan, so typical discounts take a fast
    path that converts through integer millionths instead. Both paths give the same value.
    """
    millionths = discount * 1e6
    rounded = F.rint(millionths)
    use_fast_path = (F.abs(discount) < 2) & (F.abs(millionths - rounded) < 0.499)
    net_quantity = (quantity * (1_000_000 - rounded.cast("long"))).cast(
        "decimal(11,0)"
    ) * _MILLIONTH
    return F.when(use_fast_path, (price * net_quantity).cast(MONEY_TOTAL_TYPE)).when(
        is_finite(discount), _apply_discount(quantity * price, discount)
    )


def _apply_discount(gross: Column, discount: Column) -> Column:
    """Apply a discount of any magnitude.

    The factor is split into integer and fractional parts so that each product fits in 38 digits
    without precision loss.
    """
    factor = 1 - discount.try_cast("decimal(37,6)")
    fraction = (factor % 1).cast("decimal(6,6)")
    integer_product = F.try_multiply(gross, (factor - fraction).cast("decimal(32,0)"))
    amount = F.try_add(integer_product, (gross * fraction).cast(MONEY_TOTAL_TYPE))
    return F.when(gross == 0, gross).otherwise(amount).try_cast(MONEY_TOTAL_TYPE)


def freight_tax(
    freight: Column,
    threshold: Decimal = FREIGHT_TAX_THRESHOLD,
    rate: Decimal = FREIGHT_TAX_RATE,
) -> Column:
    """Return the tax on an order's freight, or 0 if the freight is null or below the threshold."""
    return F.when(freight >= threshold, freight * rate).otherwise(0).cast(MONEY_TYPE)


def money_or_zero(amount: Column | str) -> Column:
    """Cast the amount to `MONEY_TOTAL_TYPE`, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL_TYPE)


def money_sum(amount: Column | str) -> Column:
    """Aggregate to an exact sum of type `MONEY_TOTAL_TYPE`, or 0 if there are no non-null values."""
    return money_or_zero(F.sum(amount))


def divide_money(amount: Column, count: Column) -> Column:
    """Return `amount / count` truncated to six decimal places, or null if the count is 0.

    Plain decimal division rounds its last digit, so rounding the result again can be off by one
    (double rounding). A truncated quotient can be safely rounded to five places or fewer.
    """
    dividend = amount.cast("decimal(37,6)")
    divisor = count.cast("decimal(19,0)")
    return F.when(count != 0, (dividend - dividend % (divisor * _MILLIONTH)) / divisor)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def log_scale(value: Column) -> Column:
    """Apply an asinh transform: roughly linear from -1 to 1, logarithmic beyond. `sinh` inverts it."""
    return F.signum(value) * F.asinh(F.abs(value))
