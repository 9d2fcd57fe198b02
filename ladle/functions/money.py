"""Exact money rules of the two marts.

Every amount stays a DECIMAL; constants are ``Decimal`` literals so that no
expression silently turns into a double.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, functions as F

from ladle.schemas import AMOUNT, PAYOUT_TIERS, PROCESSING_FEE_RATE, SHARE, TIP_SHARE


def dec(value: Decimal | str | int) -> Column:
    """A decimal literal with exactly the digits given."""
    return F.lit(Decimal(str(value)))


def amount(c: Column) -> Column:
    return c.cast(AMOUNT)


def processing_fee(total: Column, rate: Decimal = PROCESSING_FEE_RATE) -> Column:
    """The platform's fee on an order total."""
    return amount(total * dec(rate))


def restaurant_reward(total: Column, bonus_paid: Column,
                      rate: Decimal = PROCESSING_FEE_RATE) -> Column:
    """What the restaurant keeps: total - fee - bonus paid, not clamped at zero."""
    return amount(total - total * dec(rate) - bonus_paid)


def courier_reward(payouts: Column, tips: Column, tip_share: Decimal = TIP_SHARE) -> Column:
    """Payout sum plus the courier's share of tips; null when either is null."""
    return amount(payouts + tips * dec(tip_share))


def tier_index(rating_sum: Column, rating_count: Column, tiers=PAYOUT_TIERS) -> Column:
    """Index of the payout tier for a mean rating given as sum and count.

    The mean is never rounded: with the bound written as a fraction p/q,
    ``mean < p/q`` is tested in integers as ``sum * q < p * count``.  (A
    DECIMAL comparison would not do: comparing DECIMAL(38,0) with
    DECIMAL(38,1) rounds the wider side.)  A group without ratings has no
    tier (null).
    """
    expr = None
    for i, (bound, _share, _floor) in enumerate(tiers):
        if bound is None:
            expr = expr.otherwise(F.lit(i)) if expr is not None else F.lit(i)
            break
        num, den = Decimal(bound).as_integer_ratio()
        test = rating_sum.cast("long") * F.lit(den) < F.lit(num) * rating_count.cast("long")
        expr = F.when(test, F.lit(i)) if expr is None else expr.when(test, F.lit(i))
    return F.when(rating_count > 0, expr)


def pick_tier(index: Column, values: list[Column]) -> Column:
    """The value of a tier index; NULL when there is no tier.

    The NULL case is spelled out: ``element_at`` with a NULL position is not
    reliably NULL once the optimizer has rewritten the expression.
    """
    return F.when(index.isNotNull(), F.element_at(F.array(*values), index + 1))


def tier_share(index: Column, tiers=PAYOUT_TIERS) -> Column:
    """The payout share of a tier index, as DECIMAL(4,2)."""
    return pick_tier(index, [dec(s).cast(SHARE) for _, s, _ in tiers])


def tier_payout(order_sum: Column, tier: int, tiers=PAYOUT_TIERS,
                legacy_gap: bool = False) -> Column:
    """Payout of one order if its courier-month falls in ``tier``.

    The greater of sum x share and the tier's floor; null for a null sum.
    With ``legacy_gap`` the 8% tier reproduces the source's rule: the floor
    applies only when sum x 0.08 is below 150, the share only from 175 on, and
    sums in between are paid nothing (null).
    """
    _bound, share, floor = tiers[tier]
    raw = order_sum * dec(share)
    if legacy_gap and share == Decimal("0.08"):
        paid = F.when(raw < dec(150), dec(floor)).when(raw >= dec(floor), raw)
    else:
        paid = F.greatest(raw, dec(floor))
    return amount(F.when(order_sum.isNotNull(), paid))
