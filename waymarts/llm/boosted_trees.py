"""Gradient-boosted trees trained with MLlib and evaluated as a plain SQL expression.

As SQL, a model can score the elements of an array in place. MLlib's own ``transform`` needs one row
per element, which requires a shuffle to regroup the rows by document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from waymarts.sources.scratch import materialize


@dataclass(frozen=True)
class Split:
    """An internal tree node. Leaves are represented by their float value."""

    feature: int
    threshold: float
    at_most: Split | float
    above: Split | float


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble scored by summing leaf values. Higher scores favour the positive class."""

    trees: tuple[Split | float, ...]

    @classmethod
    def fit(cls, examples: DataFrame, trees: int, depth: int) -> BoostedTrees:
        """Fit on a bounded DataFrame of ``features`` (array of doubles) and a boolean ``label``.

        Duplicate examples are collapsed into one weighted row. Empty input gives an empty ensemble.
        """
        counts = examples.groupBy("features", "label").count()
        weighted = materialize(
            counts.repartition(1).sortWithinPartitions("features", "label")
        )
        if weighted.isEmpty():
            return cls(())
        classifier = GBTClassifier(
            maxIter=trees,
            maxDepth=depth,
            stepSize=0.3,
            weightCol="count",
            checkpointInterval=-1,
        )
        train_df = weighted.withColumns(
            {
                "features": array_to_vector("features"),
                "label": weighted["label"].cast("double"),
            }
        )
        model = classifier.setSeed(0).fit(train_df)
        debug_lines = [
            iter(tree.toDebugString.splitlines()[1:]) for tree in model.trees
        ]
        return cls(tuple(map(_parse_tree, debug_lines, model.treeWeights)))

    @classmethod
    def from_dict(cls, data: dict) -> BoostedTrees:
        """Deserialize a model from the output of ``dataclasses.asdict``."""

        def parse_node(fields: dict | float) -> Split | float:
            if not isinstance(fields, dict):
                return float(fields)
            condition = int(fields["feature"]), float(fields["threshold"])
            return Split(
                *condition, parse_node(fields["at_most"]), parse_node(fields["above"])
            )

        return cls(tuple(map(parse_node, data["trees"])))

    def sql(self, features_col: str) -> str:
        """Return a SQL expression that scores the feature array named by ``features_col``."""

        def node_to_sql(node: Split | float) -> str:
            if not isinstance(node, Split):
                return f"{node!r}D"
            condition = f"{features_col}[{node.feature}] <= {node.threshold!r}D"
            return f"IF({condition}, {node_to_sql(node.at_most)}, {node_to_sql(node.above)})"

        return " + ".join(map(node_to_sql, self.trees)) or "0D"


def _parse_tree(outline: Iterator[str], weight: float) -> Split | float:
    """Parse a subtree from ``toDebugString`` lines, the only view of a tree PySpark exposes."""
    line = next(outline).strip()
    if line.startswith("Predict: "):
        return weight * float(line.removeprefix("Predict: "))
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left = _parse_tree(outline, weight)
    next(outline)
    return Split(int(feature), float(threshold), left, _parse_tree(outline, weight))
