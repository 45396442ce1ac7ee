"""Shallow Gini decision trees over sparse features such as term counts and flags.

MLlib's learner densifies every row and fits one label at a time. With 1,000 hashed terms and 20
non-zero values per text, that is 50 times the data, processed once per label. Here one aggregation
per tree level counts the non-zero values for all labels together.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from linemill.functions.literals import nested_literal
from linemill.models.features import FeatureSet
from linemill.workspace import checkpoint

# Sentinel feature added to every example, so the same aggregation also yields each node's totals.
_NODE_TOTAL_POSITION = -1
_KEY_BITS = 63


@dataclass(frozen=True)
class Tree:
    """A tree node with its training counts: a leaf, or a split with ``<= threshold`` going left."""

    n_examples: int = 0
    n_positive: int = 0
    feature: int | None = None
    threshold: float | None = None
    left: Tree | None = None
    right: Tree | None = None

    @property
    def is_leaf(self) -> bool:
        return self.feature is None

    @property
    def majority(self) -> int:
        """The majority class of the training examples, or 0 on a tie."""
        return int(2 * self.n_positive > self.n_examples)

    @property
    def num_nodes(self) -> int:
        return 2 * len(self.leaves()) - 1

    @property
    def depth(self) -> int:
        return max(map(len, self.leaves()))

    @property
    def n_correct(self) -> int:
        """The number of training examples that the tree classifies correctly."""
        leaves = self.leaves().values()
        return sum(
            max(leaf.n_positive, leaf.n_examples - leaf.n_positive) for leaf in leaves
        )

    def leaves(self, path: str = "") -> dict[str, Tree]:
        """Return the leaves keyed by their path from the root, one ``L`` or ``R`` per split."""
        if self.is_leaf:
            return {path: self}
        return self.left.leaves(path + "L") | self.right.leaves(path + "R")

    def route(
        self,
        features: FeatureSet,
        encode: Callable[[str], str | int] = str,
        path: str = "",
    ) -> Column:
        """Return the path of the leaf that each row reaches, mapped through ``encode``."""
        if self.is_leaf:
            return F.lit(encode(path))
        goes_left = features.value_at(self.feature) <= self.threshold
        left = self.left.route(features, encode, path + "L")
        return F.when(goes_left, left).otherwise(
            self.right.route(features, encode, path + "R")
        )

    def predict(self, path: Column) -> Column:
        """Return the majority class of the leaf at ``path``."""
        return path.isin(
            [key for key, leaf in self.leaves().items() if leaf.majority]
        ).cast("int")

    def pruned(self) -> Tree:
        """Return the tree without the splits whose leaves all predict the same class."""
        if self.is_leaf:
            return self
        left = self.left.pruned()
        right = self.right.pruned()
        if left.is_leaf and right.is_leaf and left.majority == right.majority:
            return Tree(self.n_examples, self.n_positive)
        return replace(self, left=left, right=right)

    def grafted(self, subtrees: Mapping[str, Tree], path: str = "") -> Tree:
        """Return the tree with the leaves at the given paths replaced by ``subtrees``."""
        if self.is_leaf:
            return subtrees.get(path, self)
        left = self.left.grafted(subtrees, path + "L")
        return replace(self, left=left, right=self.right.grafted(subtrees, path + "R"))


def fit_trees(
    examples: DataFrame, features: Mapping[str, FeatureSet], max_depth: int = 2
) -> dict[str, Tree]:
    """Fit one tree per 0/1 label column, using feature sets that share the same vector.

    Every threshold between two values of a feature is evaluated, so each split is exact and does
    not depend on sampling. Shuffle size grows with the number of distinct values rather than the
    number of rows, so bin continuous features first.
    """
    trees = dict.fromkeys(features, Tree())
    for depth in range(max_depth):
        counts = _value_counts(examples, features, trees, depth)
        nodes = _find_best_splits(
            checkpoint(counts.filter(F.col("node") >= 1 << depth))
        ).collect()
        trees = {
            label: tree.grafted(
                {
                    _node_id_to_path(n.node): _build_split_node(n)
                    for n in nodes
                    if n.label == label
                }
            )
            for label, tree in trees.items()
        }
    return {label: tree.pruned() for label, tree in trees.items()}


def _path_to_node_id(path: str) -> int:
    """Encode a path as an integer: a leading 1 bit, followed by one bit per split."""
    return int("1" + path.replace("L", "0").replace("R", "1"), 2)


def _node_id_to_path(node_id: int) -> str:
    return f"{node_id:b}"[1:].replace("0", "L").replace("1", "R")


def _value_counts(
    examples: DataFrame,
    features: Mapping[str, FeatureSet],
    trees: Mapping[str, Tree],
    depth: int,
) -> DataFrame:
    """Count all examples (``n``) and ``positive`` examples per node and non-zero feature value.

    Each example's node ID and class for all trees are bit-packed into as few integer keys as
    possible, and features are counted once per key combination. Only those counts are then
    replicated per label, and remapped to the feature positions that the label's tree uses.
    """
    slot_bits = depth + 2
    slots = {
        label: divmod(index, _KEY_BITS // slot_bits)
        for index, label in enumerate(features)
    }
    keys: dict[str, Column] = {}
    for label, (key, slot) in slots.items():
        state = 2 * trees[label].route(features[label], _path_to_node_id) + F.col(
            label
        ).cast("long")
        keys[f"key_{key}"] = F.shiftleft(state, slot * slot_bits) + keys.get(
            f"key_{key}", 0
        )

    shared = FeatureSet.union(features.values())
    sentinel = F.struct(
        F.lit(_NODE_TOTAL_POSITION).alias("position"), F.lit(1.0).alias("value")
    )
    position = F.col("position")
    counts = (
        examples.withColumns(keys)
        .select(*keys, F.inline(F.array_append(shared.entries(), sentinel)))
        .filter(F.col("value") != 0)
        .groupBy(*keys, position, "value")
        .count()
    )

    def unpack_label(label: str) -> Column:
        key, slot = slots[label]
        state = F.shiftright(f"key_{key}", slot * slot_bits).bitwiseAND(
            (1 << slot_bits) - 1
        )
        label_positions = [features[label].position_of(name) for name in shared.columns]
        remapped = F.get(
            nested_literal(label_positions, "array<int>"), position - shared.width
        )
        return F.struct(
            F.lit(label).alias("label"),
            F.shiftright(state, 1).alias("node"),
            F.when(position < shared.width, position)
            .otherwise(remapped)
            .alias("position"),
            state.bitwiseAND(1).alias("target"),
        )

    return (
        counts.select("value", "count", F.inline(F.array(*map(unpack_label, features))))
        .filter(position.isNotNull())
        .groupBy("label", "node", position, "value")
        .agg(
            F.sum("count").alias("n"),
            F.sum(F.col("target") * F.col("count")).alias("positive"),
        )
    )


def _find_best_splits(counts: DataFrame) -> DataFrame:
    """Return one row per node with its totals and ``best`` split, null if no split has any gain.

    Zeros are not counted, so positive and negative values are accumulated separately, in order of
    descending magnitude. Each threshold separates the tail beyond it from all other examples.
    """
    value = F.col("value")
    totals = counts.filter(F.col("position") == _NODE_TOTAL_POSITION).select(
        "label",
        "node",
        F.col("n").alias("n_node"),
        F.col("positive").alias("positive_node"),
    )
    window = Window.partitionBy("label", "node", "position", value > 0).orderBy(
        -F.abs(value)
    )
    candidates = counts.join(F.broadcast(totals), ["label", "node"]).withColumns(
        {
            "n_beyond": F.sum("n").over(window),
            "positive_beyond": F.sum("positive").over(window),
            "threshold": (value + F.lead(value, default=0.0).over(window)) / 2,
        }
    )

    # Within a node, the decrease in Gini impurity is proportional to this gain.
    n = F.col("n_node").cast("double")
    n_tail = F.col("n_beyond").cast("double")
    excess = n * F.col("positive_beyond") - n_tail * F.col("positive_node")
    gain = F.try_divide(excess * excess, n_tail * (n - n_tail))
    split = F.struct(
        (-gain).alias("loss"), "position", "threshold", "n_beyond", "positive_beyond"
    )
    return candidates.groupBy("label", "node", "n_node", "positive_node").agg(
        F.min(F.when(gain > 0, split)).alias("best")
    )


def _build_split_node(node: Row) -> Tree:
    best = node.best
    if best is None:
        return Tree(node.n_node, node.positive_node)
    tail = Tree(best.n_beyond, best.positive_beyond)
    remainder = Tree(
        node.n_node - best.n_beyond, node.positive_node - best.positive_beyond
    )
    left, right = (remainder, tail) if best.threshold > 0 else (tail, remainder)
    return Tree(
        node.n_node, node.positive_node, best.position, best.threshold, left, right
    )
