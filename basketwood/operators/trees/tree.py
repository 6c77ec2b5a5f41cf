"""Decision tree data structure and its serialization as a node table."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwood.sources.tables import SCHEMAS, create_local_df

ROOT = 0
NONE = -1

# The saved_trees schema, with codes widened to bigint to support dictionaries of any size.
NODE_SCHEMA = SCHEMAS["saved_trees"].replace("array<int>", "array<bigint>")


class InvalidModel(ValueError):
    """Raised when a stored model is missing, incomplete or not a valid tree."""


class Node(NamedTuple):
    """A tree node with the per-class counts of the training rows that reached it.

    A row goes left if its feature value is in ``left_codes`` or, when that is empty, is at most
    ``threshold``. Regression nodes have a single class and store the ``mean`` label of their rows.
    """

    node: int
    left_node: int
    right_node: int
    feature: int
    threshold: float
    left_codes: Sequence[int]
    class_counts: Sequence[int]
    mean: float | None = None

    @classmethod
    def leaf(
        cls, node_id: int, class_counts: Sequence[int], mean: float | None = None
    ) -> "Node":
        """Create a leaf node."""
        return cls(node_id, NONE, NONE, NONE, 0.0, [], class_counts, mean)

    @property
    def is_leaf(self) -> bool:
        """Whether the node has no children."""
        return self.left_node == NONE and self.right_node == NONE

    @property
    def predicted(self) -> int:
        """The majority class. Ties go to the lowest code."""
        return self.class_counts.index(max(self.class_counts))

    @property
    def probability(self) -> float | None:
        """The fraction of training rows in the predicted class."""
        return self.share_of(self.predicted)

    def share_of(self, code: int) -> float | None:
        """Return the fraction of training rows in a class, or None if the node has no rows."""
        row_count = sum(self.class_counts)
        return (
            sum(self.class_counts[code : code + 1]) / row_count if row_count else None
        )


class Tree:
    """The nodes of one model, validated to form a single binary tree rooted at node 0.

    Attributes:
        name: The model's name in node tables.
        nodes: The nodes keyed by ID, with parents ordered before their children.
        parents: The parent ID of each non-root node.
        levels: The depth of each node, in edges from the root.
    """

    def __init__(self, name: str, nodes: Iterable[Node]):
        input_nodes = list(nodes)
        unvisited = {node.node: node for node in input_nodes}
        self.name = name
        self.nodes: dict[int, Node] = {}
        self.parents: dict[int, int] = {}
        self.levels = {ROOT: 0}
        stack = [ROOT]
        while stack:
            node_id = stack.pop()
            if node_id not in unvisited:
                raise InvalidModel(
                    f"node {node_id} of {name} is missing or has several parents"
                )
            node = self.nodes[node_id] = unvisited.pop(node_id)
            for child in () if node.is_leaf else (node.right_node, node.left_node):
                self.parents[child], self.levels[child] = (
                    node_id,
                    self.levels[node_id] + 1,
                )
                stack.append(child)
        if len(self.nodes) != len(input_nodes):
            raise InvalidModel(
                f"{name} has repeated nodes, or nodes that the root doesn't reach"
            )

    @property
    def depth(self) -> int:
        """The number of edges on the longest root-to-leaf path."""
        return max(self.levels.values())

    @property
    def is_regression(self) -> bool:
        """Whether the tree predicts means instead of classes."""
        return self.nodes[ROOT].mean is not None

    @property
    def leaves(self) -> list[Node]:
        """The leaf nodes."""
        return [node for node in self.nodes.values() if node.is_leaf]

    @property
    def splits(self) -> list[Node]:
        """The internal (split) nodes."""
        return [node for node in self.nodes.values() if not node.is_leaf]

    @property
    def used_features(self) -> set[int]:
        """The indices of the features used by at least one split."""
        return {node.feature for node in self.splits}

    def path_to(self, node_id: int) -> list[int]:
        """Return the node IDs on the path from the root (exclusive) to a node (inclusive)."""
        path = []
        while node_id != ROOT:
            path.append(node_id)
            node_id = self.parents[node_id]
        return path[::-1]

    def cut_at(self, node_ids: Collection[int], name: str | None = None) -> "Tree":
        """Return a pruned copy of the tree in which the given nodes become leaves."""
        retained: dict[int, Node] = {}
        for node_id, node in self.nodes.items():
            parent = self.parents.get(node_id)
            if node_id == ROOT or (parent in retained and parent not in node_ids):
                leaf = Node.leaf(node_id, node.class_counts, node.mean)
                retained[node_id] = leaf if node_id in node_ids else node
        return Tree(name or self.name, retained.values())

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the tree as a node table. Regression trees have an extra ``mean`` column."""
        rows = [(self.name, *node) for node in self.nodes.values()]
        if self.is_regression:
            return create_local_df(spark, rows, f"{NODE_SCHEMA}, mean double")
        return create_local_df(spark, (row[:-1] for row in rows), NODE_SCHEMA)


def load_trees(nodes: DataFrame, model_names: Collection[str]) -> dict[str, Tree]:
    """Load the named models from a node table."""
    fields = [name for name in Node._fields if name in nodes.columns]
    df = nodes.filter(F.col("model_name").isin(list(model_names))).select(
        "model_name", *fields
    )
    nodes_by_model = defaultdict(list)
    for name, *values in df.collect():
        nodes_by_model[name].append(Node(*values))
    missing = sorted(set(model_names) - nodes_by_model.keys())
    if missing:
        raise InvalidModel(f"there is no saved model named {', '.join(missing)}")
    return {name: Tree(name, nodes_by_model[name]) for name in model_names}
