"""Choose items of a multiset of lengths whose sum comes closest to a budget."""

from __future__ import annotations

from collections.abc import Iterable


def best_fill(counts: Iterable[tuple[int, int]], budget: int) -> dict[int, int]:
    """How many items of each length give the largest sum of at most `budget`.

    `counts` holds (length, available items) with positive lengths.  Bit s of a
    Python integer says that sum s can be reached; one length at a time is added
    to it, until the budget itself is reached or the lengths end.  The sums that
    were reachable before each length are kept to trace the counts back.
    """
    within = (1 << (budget + 1)) - 1
    reachable, steps = 1, []
    for length, available in counts:
        if length > budget or available <= 0:
            continue
        before, left, block = reachable, min(available, budget // length), 1
        while left:
            taken = min(block, left)
            reachable |= (reachable << (taken * length)) & within
            left -= taken
            block *= 2
        if reachable != before:
            steps.append((length, before))
        if reachable >> budget:
            break
    total, chosen = reachable.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            chosen[length] = chosen.get(length, 0) + 1
    return chosen
