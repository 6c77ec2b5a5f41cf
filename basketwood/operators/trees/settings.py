"""Settings shared by all tree learners."""

from dataclasses import dataclass

# Node IDs use binary heap indexing and must fit in a 32-bit integer.
MAX_DEPTH = 30


@dataclass(frozen=True)
class TreeSettings:
    """Training parameters for a decision tree.

    Attributes:
        max_depth: Maximum number of splits between the root and a leaf.
        max_bins: Number of bins per continuous feature. Each category gets its own bin.
        impurity: ``gini`` or ``entropy``. Regression always minimizes squared error.
        max_listed: Maximum number of categories listed in one split. Like the depth, this limits
            model size; all categories are still counted and eligible for a split.
        seed: Random seed for the sample used to compute bin edges.
        name: The model's name in node tables.
    """

    max_depth: int = 5
    max_bins: int = 32
    impurity: str = "gini"
    max_listed: int = 100_000
    seed: int = 42
    name: str = "tree"

    def __post_init__(self) -> None:
        if not 0 <= self.max_depth <= MAX_DEPTH or self.max_bins < 2:
            raise ValueError(
                f"the depth must be from 0 to {MAX_DEPTH}, and the bins at least 2"
            )
        if self.impurity not in ("gini", "entropy"):
            raise ValueError("the impurity must be gini or entropy")
