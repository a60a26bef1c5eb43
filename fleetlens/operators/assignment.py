"""Pairing rows with columns at the least total cost."""

from __future__ import annotations

import numpy as np


def least_total_pairs(cost: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers that pair up the smaller side of ``cost`` whole, at the least sum.

    Rows are added one at a time. Each takes the shortest path through reduced costs to a free
    column, and the prices of rows and columns on the way are adapted. The work is about
    rows^2 * columns steps, in numpy over all columns at once.
    """
    if cost.shape[0] > cost.shape[1]:
        columns, rows = least_total_pairs(cost.T)
        return rows, columns
    n, m = cost.shape
    row_price, column_price = np.zeros(n), np.zeros(m)
    taken_by = np.full(m, -1)
    for added in range(n):
        reach, came_from, done = np.full(m, np.inf), np.full(m, -1), np.zeros(m, bool)
        row, column, length = added, -1, 0.0
        while True:
            through = length + cost[row] - row_price[row] - column_price
            better = ~done & (through < reach)
            reach[better], came_from[better] = through[better], column
            column = int(np.where(done, np.inf, reach).argmin())
            length = reach[column]
            if taken_by[column] < 0:
                break
            done[column] = True
            row = taken_by[column]
        row_price[added] += length
        row_price[taken_by[done]] += length - reach[done]
        column_price[done] -= length - reach[done]
        while column >= 0:
            before = came_from[column]
            taken_by[column] = taken_by[before] if before >= 0 else added
            column = before
    columns = np.flatnonzero(taken_by >= 0)
    return taken_by[columns], columns
