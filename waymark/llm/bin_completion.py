"""Bin completion (Korf, 2002 and 2003) over a histogram of item lengths.

Items of equal length are interchangeable, so the search works on counts, and one branch can apply
the same pattern to many bins. Its cost depends on the capacity, not on the number of items.
"""

import itertools
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

# The contents of one bin as (length, count) pairs, sorted by descending length.
BinPattern = tuple[tuple[int, int], ...]

MAX_STEPS = 5_000


class BinPlan(NamedTuple):
    """The number of bins per pattern, and an upper bound on the optimality gap in bins."""

    bins: Counter[BinPattern]
    gap: int


def plan_bins(
    counts: Mapping[int, int], capacity: int, max_steps: int | None = MAX_STEPS
) -> BinPlan:
    """Pack `counts[length]` items of each length into as few bins as possible.

    Best fit decreasing provides the initial incumbent. The search then branches on each undominated
    completion of the bin with the largest remaining item, and prunes branches whose waste rules out
    beating the incumbent. The result is never worse than best fit. If the search finishes within
    `max_steps`, the plan is optimal and `gap` is 0; otherwise `gap` is the distance to the lower
    bound. With `max_steps=None` the search runs to completion, which can take exponential time.
    """
    if not all(0 < length <= capacity for length in counts):
        raise ValueError(f"every length must be between 1 and {capacity}")
    remaining = dict(sorted(counts.items()))
    best = best_fit_decreasing(remaining, capacity)
    min_bins = lower_bound(remaining, capacity)
    steps = itertools.islice(itertools.count(), max_steps)
    n_best, n_used = best.total(), 0
    path: list[tuple[BinPattern, int]] = []
    stack = [_iter_branches(remaining, capacity, steps)]
    while stack and n_best > min_bins:
        if len(path) == len(stack):
            pattern, repeats = path.pop()
            _consume_items(remaining, pattern, -repeats)
            n_used -= repeats
        branch = next(stack[-1], None)
        if branch is None:
            stack.pop()
            continue
        path.append(branch)
        _consume_items(remaining, *branch)
        n_used += branch[1]
        min_extra_bins = lower_bound(remaining, capacity)
        if n_used + min_extra_bins >= n_best:
            continue
        if min_extra_bins:
            stack.append(_iter_branches(remaining, capacity, steps))
        else:
            best, n_best = _sum_by_key(path), n_used
    hit_step_limit = next(steps, None) is None
    return BinPlan(best, n_best - min_bins if hit_step_limit else 0)


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> Counter[BinPattern]:
    """Assign each item, longest first, to the fullest bin that has space for it."""
    bins: list[tuple[int, BinPattern, int]] = []
    for length, pending in sorted(counts.items(), reverse=True):
        while pending:
            idx = bisect_left(bins, (length,))
            space, pattern, n_bins = (
                bins.pop(idx) if idx < len(bins) else (capacity, (), pending)
            )
            per_bin = min(space // length, pending)
            n_filled = min(n_bins, pending // per_bin)
            insort(
                bins,
                (space - per_bin * length, (*pattern, (length, per_bin)), n_filled),
            )
            if pattern and n_filled < n_bins:
                insort(bins, (space, pattern, n_bins - n_filled))
            pending -= n_filled * per_bin
    return _sum_by_key([(pattern, repeats) for _, pattern, repeats in bins])


def lower_bound(counts: Mapping[int, int], capacity: int) -> int:
    """Return a lower bound on the bin count from total length and waste next to long items."""
    items = sorted(item for item in counts.items() if item[1])
    waste = filler_length = n_fitting = 0
    for length, count in reversed(items):
        gap = capacity - length
        if gap >= length:
            break
        while items[n_fitting][0] <= gap:
            filler_length += items[n_fitting][0] * items[n_fitting][1]
            n_fitting += 1
        waste += max(0, gap * count - filler_length)
        filler_length = max(0, filler_length - gap * count)
    return -(-(sum(length * count for length, count in items) + waste) // capacity)


def _iter_branches(
    remaining: Mapping[int, int], capacity: int, steps: Iterator[int]
) -> Iterator[tuple[BinPattern, int]]:
    """Yield undominated patterns containing the largest item, fullest first, with repeat counts.

    The repeat count starts at the maximum the remaining items allow and is halved down to 1.
    """
    largest = max(length for length, count in remaining.items() if count)
    space = capacity - largest
    candidates = {
        length: available
        for length, count in remaining.items()
        if length <= space and (available := count - (length == largest))
    }
    for _, completion in zip(steps, _iter_completions(candidates, space)):
        if _is_dominated(completion, candidates, space):
            continue
        pattern = tuple(_sum_by_key([(largest, 1), *completion]).items())
        max_repeats = min(remaining[length] // count for length, count in pattern)
        yield pattern, max_repeats
        for shift, _ in zip(range(1, max_repeats.bit_length()), steps):
            yield pattern, max_repeats >> shift


def _iter_completions(
    candidates: Mapping[int, int], space: int
) -> Iterator[BinPattern]:
    """Yield the item subsets that fit in `space`, in descending order of total length.

    Stops at the longest single item, which dominates all remaining subsets.
    """
    lengths = list(candidates)
    # Subset-sum bitsets: bit s of sums[n] is set if items of the n shortest lengths can sum to s.
    sums = [1]
    for length, count in candidates.items():
        reachable = sums[-1]
        for _ in range(min(count, space // length)):
            reachable |= reachable << length
        sums.append(reachable & ((2 << space) - 1))

    def iter_subsets(total: int, n_lengths: int) -> Iterator[BinPattern]:
        if not total:
            yield ()
        for idx in reversed(range(bisect_right(lengths, total, hi=n_lengths))):
            length = lengths[idx]
            for count in range(min(candidates[length], total // length), 0, -1):
                remainder = total - count * length
                if sums[idx] >> remainder & 1:
                    yield from (
                        ((length, count), *tail)
                        for tail in iter_subsets(remainder, idx)
                    )

    for total in range(space, max(lengths, default=0), -1):
        if sums[-1] >> total & 1:
            yield from iter_subsets(total, len(lengths))
    yield ((lengths[-1], 1),) if lengths else ()


def _is_dominated(
    completion: BinPattern, candidates: Mapping[int, int], space: int
) -> bool:
    """Check if an unused item could be added, or replace items of no greater total length."""
    used = dict(completion)
    slack = space - sum(length * count for length, count in completion)
    unused = sum(
        1 << length
        for length, count in candidates.items()
        if count > used.get(length, 0)
    )
    subset_sums, multi_item_sums = 1, 0
    for length, count in completion:
        for _ in range(count):
            multi_item_sums |= (subset_sums & ~1) << length
            subset_sums |= subset_sums << length
    return bool(unused & multi_item_sums) or any(
        unused & subset_sums << gain for gain in range(1, slack + 1)
    )


def _consume_items(
    remaining: dict[int, int], pattern: BinPattern, repeats: int
) -> None:
    for length, count in pattern:
        remaining[length] -= count * repeats


def _sum_by_key[Key](pairs: list[tuple[Key, int]]) -> Counter[Key]:
    totals = Counter()
    for key, count in pairs:
        totals[key] += count
    return totals
