"""Size thresholds at which operators switch strategy. Each is a session config with a default."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Limit(NamedTuple):
    """A size limit that can be overridden by setting ``key`` in the session config."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured limit, or the default if it is unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum size of a lookup table or itemset list to broadcast. Larger ones are shuffled.
BROADCAST_BYTES = Limit("spark.basketwood.broadcastBytes", 32 << 20)

# Maximum rows per join key or window partition in a single task. Larger groups are split.
GROUP_ROWS = Limit("spark.basketwood.groupRows", 1_000_000)

# Number of item occurrences, summed over baskets, that one mining task holds in memory.
SHARD_ITEMS = Limit("spark.basketwood.shardItems", 2_000_000)

# Maximum number of items whose frequency rank is broadcast. Rarer items are ordered by hash.
RANKED_ITEMS = Limit("spark.basketwood.rankedItems", 200_000)

# Maximum categories per column for an inline lookup. Higher-cardinality columns use a join.
INLINE_CATEGORIES = Limit("spark.basketwood.inlineCategories", 128)

# Maximum frequent items for pruning baskets with an inline expression. Larger sets use a join.
INLINE_ITEMS = Limit("spark.basketwood.inlineItems", 2_000)

# Maximum tree nodes for scoring with an inline expression. Larger models and stores use a join.
INLINE_NODES = Limit("spark.basketwood.inlineNodes", 100_000)
