"""Compact, portable representations of fitted models for evaluation on executors.

Trained models and models loaded from the tree tables share a representation, so they use the same scorer
and explainer. Methods take each batch as a (features, rows) matrix with NaN for missing values.
"""

import sys
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

BELOW_ALL = -sys.float_info.max
ABOVE_ALL = sys.float_info.max


class Leaf(NamedTuple):
    """A leaf node; `cover` is the number of training rows that reached it."""

    value: float
    cover: int = 0


class SplitNode(NamedTuple):
    """A split on the feature at index `feature`: values <= `cut` go left, as do missing values if `missing_left`."""

    feature: int
    cut: float
    missing_left: bool
    left: "Node"
    right: "Node"
    cover: int = 0


Node = Leaf | SplitNode


def goes_left(split: SplitNode, columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return a mask of the rows routed to the left child."""
    values = columns[split.feature]
    return ~(values > split.cut) if split.missing_left else values <= split.cut


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margin))


def iter_nodes(tree: Node) -> Iterator[Node]:
    """Yield all nodes in pre-order, left to right."""
    stack = [tree]
    while stack:
        node = stack.pop()
        yield node
        if isinstance(node, SplitNode):
            stack += (node.right, node.left)


def get_leaves(tree: Node) -> list[Leaf]:
    """Return the leaves from left to right."""
    return [node for node in iter_nodes(tree) if isinstance(node, Leaf)]


def get_leaf_indices(tree: Node, columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return each row's leaf index, in `get_leaves` order. Columns follow NumPy broadcasting rules."""
    n_leaves = len(get_leaves(tree))
    leaf_indices = iter(np.arange(n_leaves, dtype=np.min_scalar_type(n_leaves)))

    def traverse(node: Node) -> np.ndarray:
        if isinstance(node, Leaf):
            return next(leaf_indices)
        left = traverse(node.left)
        right = traverse(node.right)
        # Branchless arithmetic avoids mispredictions and is several times faster than np.where.
        return right - goes_left(node, columns).view(np.uint8) * (right - left)

    return traverse(tree) if n_leaves > 1 else np.zeros(np.shape(columns)[-1], int)


@dataclass(frozen=True, eq=False)
class TreeModel:
    """A tree ensemble: boosted trees sum leaf values to log-odds, and forests average them to a probability."""

    features: tuple[str, ...]
    trees: tuple[Node, ...]
    base_margin: float = 0.0
    is_forest: bool = False

    @property
    def tree_weight(self) -> float:
        return 1 / len(self.trees) if self.is_forest else 1.0

    @property
    def even_margin(self) -> float:
        """The margin corresponding to a probability of 0.5."""
        return 0.5 if self.is_forest else 0.0

    def margin(self, columns: np.ndarray) -> np.ndarray:
        """Return the raw output that contributions sum to: log-odds, or a probability for forests."""
        outputs = (self.output_of(tree, columns) for tree in self.trees)
        return sum(outputs, np.full(columns.shape[1], self.base_margin))

    def output_of(self, tree: Node, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Return a single tree's contribution to the margin."""
        return np.take(
            [self.tree_weight * leaf.value for leaf in get_leaves(tree)],
            get_leaf_indices(tree, columns),
        )

    def probability(self, margin: np.ndarray) -> np.ndarray:
        """Convert margins to probabilities of default."""
        return np.clip(margin, 0.0, 1.0) if self.is_forest else sigmoid(margin)

    def split_counts(self) -> dict[str, int]:
        """Count the splits on each feature across all trees."""
        counts = Counter(
            node.feature
            for tree in self.trees
            for node in iter_nodes(tree)
            if isinstance(node, SplitNode)
        )
        return {name: counts[index] for index, name in enumerate(self.features)}

    def without_unused_features(self) -> "TreeModel":
        """Return an equivalent model that requires only the features used in splits."""
        used_features = tuple(
            name for name, n_splits in self.split_counts().items() if n_splits
        )

        def reindex(node: Node) -> Node:
            if isinstance(node, Leaf):
                return node
            feature_index = used_features.index(self.features[node.feature])
            return node._replace(
                feature=feature_index,
                left=reindex(node.left),
                right=reindex(node.right),
            )

        return replace(
            self, features=used_features, trees=tuple(map(reindex, self.trees))
        )


class FlatTrees:
    """An array-based representation of a `TreeModel` with identical outputs.

    Thousands of deep trees serialize quickly in this form, and scoring a row takes one step per level, not per node.
    """

    def __init__(self, model: TreeModel):
        self._outline = replace(model, trees=())
        self._trees = [self._flattened(tree, model.tree_weight) for tree in model.trees]

    def margin(self, columns: np.ndarray) -> np.ndarray:
        """See `TreeModel.margin`."""
        row_indices = np.arange(columns.shape[1])
        is_missing = np.isnan(columns)
        # Store each feature twice: with missing values as NaN (always routed right), then as -inf (always left).
        flat_inputs = np.stack(
            [columns, np.where(is_missing, -np.inf, columns)], axis=1
        ).ravel()
        margin = np.full(len(row_indices), self._outline.base_margin, float)
        for (
            depth,
            input_indices,
            thresholds,
            right_children,
            leaf_values,
        ) in self._trees:
            offsets = input_indices * len(row_indices)
            node_ids = 0
            for _ in range(depth):
                node_ids = right_children.take(node_ids) - (
                    flat_inputs.take(offsets.take(node_ids) + row_indices)
                    <= thresholds.take(node_ids)
                )
            margin += leaf_values.take(node_ids)
        return margin

    def probability(self, margin: np.ndarray) -> np.ndarray:
        """See `TreeModel.probability`."""
        return self._outline.probability(margin)

    @staticmethod
    def _flattened(tree: Node, weight: float) -> tuple:
        """Flatten a tree breadth-first, with each left child just before its sibling. A leaf is its own right child."""
        queue, records = [(tree, 0)], []
        for node_id, (node, depth) in enumerate(queue):
            if isinstance(node, Leaf):
                records.append((0, np.nan, node_id, weight * node.value))
            else:
                queue += (node.left, depth + 1), (node.right, depth + 1)
                records.append(
                    (
                        2 * node.feature + bool(node.missing_left),
                        node.cut,
                        len(queue) - 1,
                        0.0,
                    )
                )
        return queue[-1][1], *map(np.array, zip(*records, strict=True))


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A logistic regression on centred features; missing values are imputed with the training mean."""

    features: tuple[str, ...]
    weights: tuple[float, ...]
    means: tuple[float, ...]
    base_margin: float

    def contributions(self, columns: np.ndarray) -> np.ndarray:
        """Return each feature's contribution to the log-odds, which is also its exact Shapley value."""
        return (
            np.nan_to_num(columns - np.array(self.means)[:, None])
            * np.array(self.weights)[:, None]
        )

    def margin(self, columns: np.ndarray) -> np.ndarray:
        """Return the log-odds, summed in a fixed order so that results do not depend on batching."""
        return sum(
            self.contributions(columns), np.full(columns.shape[1], self.base_margin)
        )

    def probability(self, margin: np.ndarray) -> np.ndarray:
        """Convert margins to probabilities of default."""
        return sigmoid(margin)


Model = TreeModel | LinearModel
