"""Scoring with a stored random forest."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get, lit, pandas_udf, struct, when
from pyspark.sql.types import ArrayType

from fraudlens.errors import NoModelError
from fraudlens.functions.numbers import bin_number_for_column
from fraudlens.functions.payments import all_not_null
from fraudlens.schema import DOUBLE, FEATURES, INT, LONG, build_schema
from fraudlens.session import records_to_dataframe

NODE_SCHEMA = build_schema(
    tree_no=INT,
    node_no=INT,
    feature_no=INT,
    threshold=DOUBLE,
    left_no=INT,
    right_no=INT,
    n_legit=LONG,
    n_fraud=LONG,
)

# Size limits on the data sent to every task. Fifty full trees of depth 10 have 102,350 nodes, and
# four features with 32 bins each produce 2^20 eight-byte cells.
MAX_NODES = 2_000_000
MAX_CELLS = 2**22


@dataclass(frozen=True, eq=False)
class Forest:
    """A random forest stored as parallel arrays indexed by node.

    ``tested`` holds the split feature index, or -1 for a leaf. A row goes left if its feature value
    is at most the node's threshold, so NaN goes right. Its score is the training fraud rate of the
    leaf it reaches, averaged over all trees.
    """

    features: tuple[str, ...]
    roots: np.ndarray
    tested: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    fraud_share: np.ndarray
    # Cached so that cell scores are sent to the JVM once and reused across micro-batches.
    _score_tables: dict[str, Column] = field(
        default_factory=dict, init=False, repr=False
    )

    @classmethod
    def from_nodes(
        cls, nodes_df: DataFrame, features: Sequence[str] = FEATURES
    ) -> "Forest":
        """Build a single forest from ``NODE_SCHEMA`` rows in any order."""
        table = nodes_df.select(*NODE_SCHEMA.names).limit(MAX_NODES + 1).toArrow()
        if not 0 < table.num_rows <= MAX_NODES:
            raise NoModelError(
                f"a stored forest must have between 1 and {MAX_NODES:,} nodes"
            )
        table = table.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        columns = {name: table[name].to_numpy() for name in table.column_names}
        tree_offsets = columns["tree_no"].astype(np.int64) << 32
        node_keys = tree_offsets + columns["node_no"]
        return cls(
            features=tuple(features),
            roots=np.flatnonzero(columns["node_no"] == 0),
            tested=columns["feature_no"],
            threshold=columns["threshold"],
            left=np.searchsorted(node_keys, tree_offsets + columns["left_no"]),
            right=np.searchsorted(node_keys, tree_offsets + columns["right_no"]),
            fraud_share=columns["n_fraud"]
            / np.maximum(columns["n_legit"] + columns["n_fraud"], 1),
        )

    @cached_property
    def edges(self) -> dict[str, np.ndarray]:
        """The distinct split thresholds of each feature across all trees, in ascending order."""
        return {
            name: np.unique(self.threshold[self.tested == idx])
            for idx, name in enumerate(self.features)
        }

    @property
    def cells(self) -> int:
        """The number of grid cells into which the thresholds divide the feature space."""
        return math.prod(len(edges) + 1 for edges in self.edges.values())

    @property
    def base_score(self) -> float:
        """The baseline score before any split: the mean fraud rate of the root nodes."""
        return float(self.fraud_share[self.roots].mean())

    def credit_of(self, feature: str) -> "Forest":
        """Return a forest that scores the contribution of ``feature`` relative to ``base_score``.

        Each change in fraud rate from parent to child is attributed to the parent's split feature.
        """
        contributions = np.zeros_like(self.fraud_share)
        nodes = self.roots
        while len(parents := np.tile(nodes[self.tested[nodes] >= 0], 2)):
            mid = len(parents) // 2
            nodes = np.concatenate(
                [self.left[parents[:mid]], self.right[parents[mid:]]]
            )
            delta = self.fraud_share[nodes] - self.fraud_share[parents]
            splits_on_feature = self.tested[parents] == self.features.index(feature)
            contributions[nodes] = contributions[parents] + np.where(
                splits_on_feature, delta, 0
            )
        return replace(self, fraud_share=contributions)

    def apply(
        self, df: DataFrame, output_col: str = "score", max_cells: int = MAX_CELLS
    ) -> DataFrame:
        """Add a score column to a batch or streaming DataFrame; null if any feature is null.

        The thresholds divide the feature space into cells, each with a constant score. Trees
        trained on binned features have few distinct thresholds, so all cell scores are
        precomputed. Scoring a row then takes one lookup or search per feature in generated code
        instead of a traversal of each tree. Forests with more than ``max_cells`` cells fall back
        to tree traversal in Arrow batches, which gives the same result.
        """
        score = self._looked_up(df) if self.cells <= max_cells else self._walked()
        return df.withColumn(output_col, when(all_not_null(self.features), score))

    def cell_number(self, df: DataFrame) -> Column:
        """Return the flattened cell index for a row with no null features."""
        cell_idx = lit(0).cast("int" if self.cells < 2**31 else "bigint")
        for name, edges in self.edges.items():
            cell_idx = cell_idx * (len(edges) + 1) + bin_number_for_column(
                df, name, edges
            )
        return cell_idx

    def _looked_up(self, df: DataFrame) -> Column:
        spark = df.sparkSession
        if (app_id := spark.sparkContext.applicationId) not in self._score_tables:
            schema = build_schema(scores=ArrayType(DOUBLE))
            scores_df = records_to_dataframe(
                spark, [{"scores": self._cell_scores()}], schema
            )
            self._score_tables[app_id] = scores_df.scalar()
        return get(self._score_tables[app_id], self.cell_number(df))

    def _cell_scores(self) -> np.ndarray:
        """Compute each cell's score as the mean fraud rate of the leaves that cover it."""
        edges = list(self.edges.values())
        score_sums = np.zeros([len(splits) + 1 for splits in edges])
        full_grid = tuple(slice(0, size) for size in score_sums.shape)
        stack = [(root, full_grid) for root in reversed(self.roots)]
        while stack:
            node, region = stack.pop()
            axis = self.tested[node]
            if axis < 0:
                score_sums[region] += self.fraud_share[node]
                continue
            low, high = region[axis].start, region[axis].stop
            split = min(
                max(edges[axis].searchsorted(self.threshold[node]) + 1, low), high
            )
            for child, bounds in (self.left, slice(low, split)), (
                self.right,
                slice(split, high),
            ):
                stack.append(
                    (child[node], (*region[:axis], bounds, *region[axis + 1 :]))
                )
        return score_sums.ravel() / len(self.roots)

    def _walked(self) -> Column:
        # Capture only plain arrays in the closure so executors don't need this package installed.
        roots = self.roots
        split_feature = self.tested
        threshold = self.threshold
        left = self.left
        right = self.right
        fraud_share = self.fraud_share

        @pandas_udf(DOUBLE)
        def traverse_trees(batch: pd.DataFrame) -> pd.Series:
            values = batch.to_numpy(np.float64)
            score_sums = np.zeros(len(values))
            for root in roots:
                nodes = np.full(len(values), root)
                while (active_rows := np.flatnonzero(split_feature[nodes] >= 0)).size:
                    active_nodes = nodes[active_rows]
                    goes_left = (
                        values[active_rows, split_feature[active_nodes]]
                        <= threshold[active_nodes]
                    )
                    nodes[active_rows] = np.where(
                        goes_left, left[active_nodes], right[active_nodes]
                    )
                score_sums += fraud_share[nodes]
            return pd.Series(score_sums / len(roots))

        return traverse_trees(struct(*self.features))
