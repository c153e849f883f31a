"""Align a retrained model's cluster ids with the existing ones to keep segment numbers stable."""

import numpy as np
from pyspark.sql import DataFrame


def align_cluster_ids(
    labels_df: DataFrame, new_column: str, old_column: str, ids: np.ndarray
) -> np.ndarray:
    """Return the ids for clusters 1, 2, ... of `new_column` that maximize agreement with `old_column`.

    `ids` must be sorted ascending, and each is assigned exactly once. Only one count per cluster
    pair is collected to the driver.
    """
    contingency = np.zeros((len(ids), len(ids)), np.int64)
    for new_id, old_id, count in (
        labels_df.groupBy(new_column, old_column).count().collect()
    ):
        contingency[new_id - 1, np.searchsorted(ids, old_id)] = count
    return ids[solve_linear_assignment(contingency)]


def solve_linear_assignment(weights: np.ndarray) -> np.ndarray:
    """Assign a distinct column to each row of a square integer matrix, maximizing the total weight.

    Rows are added one at a time, each along the highest-gain augmenting path to an unmatched column.
    """
    row_by_column = np.full(len(weights), -1)
    for row, row_weights in enumerate(weights):
        matched = np.flatnonzero(row_by_column >= 0)
        unmatched = np.flatnonzero(row_by_column < 0)
        reassignment_gains = (
            weights[row_by_column[matched]]
            - weights[row_by_column[matched], matched][:, None]
        )
        gains = row_weights.copy()
        predecessors = np.full(len(weights), -1)
        for _ in matched:
            candidate_gains = gains[matched, None] + reassignment_gains
            if not (is_better := candidate_gains.max(axis=0) > gains).any():
                break
            predecessors[is_better] = matched[candidate_gains.argmax(axis=0)][is_better]
            gains[is_better] = candidate_gains.max(axis=0)[is_better]
        column = unmatched[gains[unmatched].argmax()]
        while predecessors[column] >= 0:
            row_by_column[column] = row_by_column[predecessors[column]]
            column = predecessors[column]
        row_by_column[column] = row
    return np.argsort(row_by_column)
