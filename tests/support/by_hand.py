"""Pure-Python reference implementation of proportional allocation, using exact fractions and ranked shares."""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction


def compute_share(
    amount: Decimal | int,
    weight: Decimal | int,
    total_weight: Decimal | int,
    step: Decimal | int,
) -> Decimal | int:
    steps = (
        Fraction(amount) * Fraction(weight) / Fraction(total_weight) / Fraction(step)
    )
    return (1 if steps > 0 else -1) * math.floor(abs(steps) + Fraction(1, 2)) * step


def distribute_remainder(
    target: Decimal, shares: Sequence[Decimal], step: Decimal
) -> list[Decimal]:
    """Return the shares adjusted to sum to ``target``. ``shares`` must be ordered by rank."""
    remainder = target - sum(shares)
    steps, partial_step = divmod(abs(remainder), step)
    steps_per_share, extra_steps = divmod(steps, len(shares))
    adjustments = [
        (steps_per_share + (rank < extra_steps)) * step
        + (partial_step if rank == 0 else 0)
        for rank in range(len(shares))
    ]
    return [
        share + adjustment.copy_sign(remainder)
        for share, adjustment in zip(shares, adjustments)
    ]
