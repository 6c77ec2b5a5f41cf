"""Splitting rows into training and test sets."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN, TEST = "train", "test"

_HASH_BUCKETS = 10_000


@dataclass(frozen=True)
class TrainTestSplit:
    """The relative weights and the seed of a train/test split."""

    train_weight: float = 0.7
    test_weight: float = 0.3
    seed: int = 42

    def __post_init__(self) -> None:
        if self.train_weight <= 0 or self.test_weight < 0:
            raise ValueError(
                "the training weight must be positive, the test weight not negative"
            )

    @property
    def train_share(self) -> float:
        """The probability that a row is assigned to the training set."""
        return self.train_weight / (self.train_weight + self.test_weight)

    def by_key(self, key: Column) -> Column:
        """Return each row's ``side`` from an MD5 hash of its key.

        The assignment is deterministic, so it is stable across reruns, repartitioning and added
        rows, and can be reproduced in any SQL engine.
        """
        digest = F.md5(F.concat(F.lit(f"{self.seed}:"), key.cast("string")))
        bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % _HASH_BUCKETS
        return _train_test_column(bucket < round(self.train_share * _HASH_BUCKETS))

    def at_random(self) -> Column:
        """Return a ``side`` sampled independently for each row, for rows without a key.

        Store the result in one write, partitioned by ``side``. Each row then ends up in exactly
        one set even if tasks are retried, which two separate filters can't guarantee.
        """
        return _train_test_column(F.rand(self.seed) < self.train_share)


def _train_test_column(is_train: Column) -> Column:
    return F.when(is_train, TRAIN).otherwise(TEST).alias("side")
