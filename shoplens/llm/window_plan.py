"""Choose which document lengths share a training window.

A window is filled exactly by two or three lengths. Enumerating those
combinations and finding how often each should occur is a non-negative least
squares problem against the histogram of lengths; its size depends on the
window length alone, never on the number of documents.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


def combinations_filling(length: int) -> np.ndarray:
    """Rows of three lengths in falling order that add up to ``length``; the last may be 0."""
    first, second = np.meshgrid(np.arange(1, length), np.arange(1, length), indexing="ij")
    third = length - first - second
    keep = (first >= second) & (second >= third) & (third >= 0)
    return np.stack([first[keep], second[keep], third[keep]], axis=1)


def repeat_counts(combinations: np.ndarray, histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """How often each combination should occur so that together they use up ``histogram``.

    Accelerated projected gradient descent on the squared difference; a count never falls below 0.
    """
    size = len(histogram)
    target = histogram.astype(float)
    target[0] = 0
    flat = combinations.ravel()

    def used(counts: np.ndarray) -> np.ndarray:
        out = np.bincount(flat, np.repeat(counts, 3), size)
        out[0] = 0
        return out

    bound = used(np.ones(len(combinations)))[combinations].sum(axis=1).max(initial=1)
    counts = ahead = np.zeros(len(combinations))
    momentum = 1.0
    for _ in range(steps):
        error = used(ahead) - target
        following = np.maximum(0, ahead - error[combinations].sum(axis=1) / bound)
        next_momentum = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = following + (momentum - 1) / next_momentum * (following - counts)
        counts, momentum = following, next_momentum
    return counts


@dataclass
class WindowPlan:
    """Where the n-th document tail of each length goes.

    Of length ``s``, tails up to ``ends[s][j]`` (from the end before) fill windows from
    ``windows[s][j]`` on, at ``offsets[s][j]``. Tails after the last end are laid out in one long
    row from ``row_start[s]`` on, which is cut into windows after the planned ones.
    """

    length: int
    windows_planned: int = 0
    ends: dict[int, list[int]] = field(default_factory=dict)
    windows: dict[int, list[int]] = field(default_factory=dict)
    offsets: dict[int, list[int]] = field(default_factory=dict)
    row_start: dict[int, int] = field(default_factory=dict)


def plan_windows(histogram: np.ndarray, length: int) -> WindowPlan:
    """Round the solved repeat counts down to what the histogram still holds; the rest goes in a row."""
    plan = WindowPlan(length)
    present = histogram > 0
    present[0] = True
    combinations = combinations_filling(length)
    combinations = combinations[present[combinations].all(axis=1)]
    counts = np.rint(repeat_counts(combinations, histogram)).astype(np.int64)
    left = histogram.astype(np.int64)
    for i in np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].tolist():
        sizes = [s for s in combinations[i].tolist() if s]
        times = min([int(counts[i]), *(int(left[s]) // sizes.count(s) for s in sizes)])
        if not times:
            continue
        offset = 0
        for s in sizes:
            ends = plan.ends.setdefault(s, [])
            ends.append((ends[-1] if ends else 0) + times)
            plan.windows.setdefault(s, []).append(plan.windows_planned)
            plan.offsets.setdefault(s, []).append(offset)
            left[s] -= times
            offset += s
        plan.windows_planned += times
    at = 0
    for s in (np.flatnonzero(left[1:]) + 1)[::-1].tolist():
        plan.row_start[s] = at
        at += s * int(left[s])
    return plan
