"""A slow reference decision tree with exhaustive split search, used as a baseline."""

from collections.abc import Collection

import numpy as np


def greedy_predictions(
    features: np.ndarray,
    labels: np.ndarray,
    train_mask: np.ndarray,
    categorical: Collection[int] = (),
    depth: int = 5,
    regression: bool = False,
    as_leaves: bool = False,
) -> np.ndarray:
    """Fit a tree, trying every threshold and one-vs-rest category split, and predict every row.

    Gini impurity is the squared error of one-hot labels, so classification and regression share
    one split search. With ``as_leaves``, return each row's leaf id instead.
    """
    if regression:
        targets = labels[:, None].astype(float)
    else:
        classes, codes = np.unique(labels, return_inverse=True)
        targets = np.eye(len(classes))[codes]
    means = np.zeros_like(targets)

    def grow(rows: np.ndarray, remaining_depth: int) -> None:
        train_rows = rows[train_mask[rows]]
        means[rows] = targets[train_rows].mean(axis=0)
        split = (
            _best_split(features[train_rows], targets[train_rows], categorical)
            if remaining_depth
            else None
        )
        if split:
            col, value = split
            left = (
                features[rows, col] == value
                if col in categorical
                else features[rows, col] <= value
            )
            grow(rows[left], remaining_depth - 1)
            grow(rows[~left], remaining_depth - 1)

    grow(np.arange(len(labels)), depth)
    if as_leaves:
        return np.unique(means, axis=0, return_inverse=True)[1]
    return means[:, 0] if regression else classes[means.argmax(axis=1)]


def _best_split(
    features: np.ndarray, targets: np.ndarray, categorical: Collection[int]
) -> tuple[int, float] | None:
    n_rows, total = len(targets), targets.sum(axis=0)
    best_split = None
    best_score = (total**2).sum() / n_rows + 1e-9
    for col in range(features.shape[1]):
        values, groups, sizes = np.unique(
            features[:, col], return_inverse=True, return_counts=True
        )
        if len(values) < 2:
            continue
        sums = np.zeros((len(values), targets.shape[1]))
        np.add.at(sums, groups, targets)
        if col not in categorical:
            sums = sums.cumsum(axis=0)[:-1]
            sizes = sizes.cumsum()[:-1]
        scores = (sums**2).sum(axis=1) / sizes + ((total - sums) ** 2).sum(axis=1) / (
            n_rows - sizes
        )
        if scores.max() > best_score:
            best_split = (col, values[scores.argmax()])
            best_score = scores.max()
    return best_split
