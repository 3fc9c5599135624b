"""Exact money arithmetic on ``decimal(18,2)`` columns.

Allocations multiply first and then truncate toward zero to whole cents, per
row; remainders are not redistributed. The work is done on integer cents
(``long``), which stays inside whole-stage codegen and is exact, and the result
is turned back into a decimal without any rounding step.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopmarts.sources.schemas import MONEY

CENT = Decimal("0.01")
ZERO = Decimal("0.00")


def to_cents(amount: Column) -> Column:
    """Money as a whole number of cents (exact for scale-2 decimals)."""
    return (amount * 100).cast("long")


def from_cents(cents: Column, dtype=MONEY) -> Column:
    """Whole cents back to a decimal amount."""
    return (cents.cast("decimal(20,0)") * F.lit(CENT)).cast(dtype)


def int_div(num: Column, den: Column) -> Column:
    """Integer division truncating toward zero (SQL ``div``); NULL for a zero divisor."""
    return F.when(den != 0, F.call_function("div", num, den))


def allocate(amount: Column, numerator: Column, denominator: Column, dtype=MONEY) -> Column:
    """``amount * numerator / denominator``, truncated toward zero to whole cents."""
    num = to_cents(amount) * numerator.cast("long")
    return from_cents(int_div(num, denominator.cast("long")), dtype)


def percent_of(amount: Column, percent: Column, dtype=MONEY) -> Column:
    """``amount * percent / 100``, truncated toward zero to whole cents."""
    return allocate(amount, percent, F.lit(100), dtype)


def money(value) -> Column:
    """A money literal."""
    return F.lit(Decimal(str(value))).cast(MONEY)


def net_order_value(subtotal: str = "subtotal", shipping: str = "shipping_amount",
                    discount: str = "discount_amount", giftcard: str = "giftcard_amount",
                    floor: bool = False) -> Column:
    """Subtotal plus shipping, less discount and gift card.

    Unfloored it can be negative (a gift card larger than the order), which is
    what partner fees are computed on; floored at 0 it is the reported value.
    """
    net = (F.col(subtotal) + F.col(shipping) - F.col(discount) - F.col(giftcard)).cast(MONEY)
    return F.greatest(net, money(ZERO)) if floor else net
