"""Allocate a budget across sources, as real-valued shares or as integer seats using the Sainte-Laguë method."""

import heapq
import math
from collections.abc import Sequence
from fractions import Fraction


def allocate_capped_shares(
    budget: float, weights: Sequence[float], caps: Sequence[float]
) -> list[float]:
    """Allocate ``budget`` in proportion to ``weights``, capping each share and redistributing the excess."""
    shares = [0.0] * len(weights)
    eligible = [i for i, weight in enumerate(weights) if weight > 0]
    remaining_budget = Fraction(budget)
    remaining_weight = sum(Fraction(weights[i]) for i in eligible)
    for i in sorted(eligible, key=lambda i: Fraction(caps[i]) / Fraction(weights[i])):
        share = min(
            Fraction(caps[i]),
            remaining_budget * Fraction(weights[i]) / remaining_weight,
        )
        shares[i] = float(share)
        remaining_budget -= share
        remaining_weight -= Fraction(weights[i])
    return shares


def sainte_lague(votes: Sequence[float], seats: int, caps: Sequence[int]) -> list[int]:
    """Assign each seat to the party with the highest quotient ``votes / (2 * allocated + 1)`` that is below its cap.

    Ties go to the lowest index. Guaranteed seats are assigned up front, so the runtime does not
    grow with the seat count. Increasing ``seats`` never reduces a party's allocation.
    """
    min_seats_per_vote = max(seats - len(votes), 0) / (sum(votes) or 1)
    allocated = [
        min(math.floor(vote * min_seats_per_vote), cap)
        for vote, cap in zip(votes, caps, strict=True)
    ]
    quotient_heap: list[tuple[float, int]] = []

    def push_next_quotient(party: int) -> None:
        if votes[party] > 0 and allocated[party] < caps[party]:
            heapq.heappush(
                quotient_heap, (-votes[party] / (2 * allocated[party] + 1), party)
            )

    for party in range(len(votes)):
        push_next_quotient(party)
    remaining_seats = seats - sum(allocated)
    while remaining_seats and quotient_heap:
        _, party = heapq.heappop(quotient_heap)
        allocated[party] += 1
        remaining_seats -= 1
        push_next_quotient(party)
    return allocated
