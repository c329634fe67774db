"""Sums over the binned rows of open tree nodes, the step that boosting spends its time in."""

from __future__ import annotations

import numpy as np

#: Rows summed at a time, few enough to stay in a processor's cache.
ROWS_AT_ONCE = 1 << 16


def cell_sums(bins: np.ndarray, node: np.ndarray, kinds: tuple[np.ndarray | None, ...], width: int,
              n_bins: int) -> np.ndarray:
    """Sums of each array of ``kinds`` by feature, node and bin; None counts rows.

    Rows whose ``node`` is ``width`` belong to no open node and are left out.
    """
    cells = (width + 1) * n_bins
    total = np.zeros((len(kinds), len(bins), cells))
    for start in range(0, len(node), ROWS_AT_ONCE):
        part = slice(start, start + ROWS_AT_ONCE)
        first = node[part] * n_bins
        values = [None if kind is None else kind[part] for kind in kinds]
        for j, column in enumerate(bins[:, part]):
            cell = first + column
            for sums, value in zip(total, values, strict=True):
                sums[j] += np.bincount(cell, value, cells)
    return total.reshape(len(kinds), len(bins), width + 1, n_bins)[:, :, :width]
