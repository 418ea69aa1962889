"""Multidimensional bin packing using best-fit decreasing."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

RESIDUAL_NORM = "residual_norm"
DOT_PRODUCT = "dot_product"
FIT_RULES = (RESIDUAL_NORM, DOT_PRODUCT)

# Biases the default weights toward the bottleneck dimension: one with half its demand gets a weight of 1/65536.
_SCARCITY_POWER = 16


def assign_bins(
    demands: np.ndarray,
    capacity: Sequence[int],
    rule: str = RESIDUAL_NORM,
    weights: Sequence[float] | None = None,
) -> np.ndarray:
    """Assign each row of ``demands`` a zero-based bin index so that no bin exceeds ``capacity`` in any dimension.

    Items are placed in decreasing order of size, with all amounts normalized by capacity. Among the bins
    where an item fits, ``rule`` determines which is chosen:

    - ``residual_norm``: minimize the weighted squared norm of the remaining capacity.
    - ``dot_product``: maximize the weighted dot product of the item's demand and the reciprocal of the
      remaining capacity.

    Ties are broken by lowest item index and lowest bin index. By default, a dimension's weight increases
    with the number of bins that dimension alone would require.
    """
    capacity = np.asarray(capacity, np.int64)
    if (demands > capacity).any() or (demands < 1).any():
        raise ValueError("every demand must lie between 1 and the capacity")
    normalized_demands = demands / capacity
    min_bins = normalized_demands.sum(axis=0)
    weights = (
        (min_bins / min_bins.max(initial=1e-9)) ** _SCARCITY_POWER
        if weights is None
        else np.asarray(weights, float)
    )
    norm_weights = weights / capacity.astype(float) ** 2
    remaining = np.empty(demands.T.shape)
    assignments = np.empty(len(demands), np.int64)
    num_bins = 0
    for item in np.argsort(-(normalized_demands @ weights), kind="stable"):
        demand = demands[item][:, None]
        candidates = np.flatnonzero((remaining[:, :num_bins] >= demand).all(axis=0))
        if not len(candidates):
            best_bin, remaining[:, num_bins], num_bins = (
                num_bins,
                capacity,
                num_bins + 1,
            )
        elif rule == RESIDUAL_NORM:
            best_bin = candidates[
                np.argmin(norm_weights @ (remaining[:, candidates] - demand) ** 2)
            ]
        else:
            best_bin = candidates[
                np.argmax(weights @ (demand / remaining[:, candidates]))
            ]
        remaining[:, best_bin] -= demands[item]
        assignments[item] = best_bin
    return assignments
