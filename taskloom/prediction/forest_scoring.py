"""Vectorized scoring for a saved Spark ML random forest. Spark ML itself traverses the trees row by row."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from taskloom.parallel import register_pickle_by_value

register_pickle_by_value(__name__)

# Number of rows per tree traversal, sized so that the working set fits in the CPU cache.
_TILE_SIZE = 128


class FlatForest(NamedTuple):
    """A forest stored as flat node arrays. Node n's ``children`` are at 2n and 2n + 1; leaves point to themselves."""

    roots: np.ndarray
    slot: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    delayed_share: np.ndarray

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "FlatForest":
        """Load the binary classification forest saved at ``path``. Only continuous splits are supported."""
        on_time = F.col("impurityStats")[0]
        delayed = F.col("impurityStats")[1]
        node_data = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
        nodes = node_data.select(
            *("treeID", "id", "leftChild", "rightChild", "split.featureIndex"),
            F.coalesce(F.get("split.leftCategoriesOrThreshold", 0), F.lit(0.0)).alias(
                "threshold"
            ),
            F.try_divide(delayed, on_time + delayed).alias("share"),
        )
        sorted_nodes = nodes.toArrow().sort_by(
            [("treeID", "ascending"), ("id", "ascending")]
        )
        _, node_id, left, right, feature_index, threshold, delayed_share = (
            column.to_numpy() for column in sorted_nodes.columns
        )
        tree_offset = np.arange(len(node_id)) - node_id
        children = np.column_stack(
            [
                tree_offset + np.where(child < 0, node_id, child)
                for child in (left, right)
            ]
        )
        # Exclude trees whose bootstrap sample was empty.
        roots = np.flatnonzero((node_id == 0) & ~np.isnan(delayed_share))
        return cls(
            roots,
            feature_index.clip(min=0).astype(np.int64),
            threshold,
            children.ravel(),
            delayed_share,
        )

    def _walk(self, feature_matrix: np.ndarray) -> np.ndarray:
        nodes = np.repeat(self.roots[:, None], len(feature_matrix), axis=1)
        row_offsets = np.arange(len(feature_matrix)) * feature_matrix.shape[1]
        while True:
            goes_right = feature_matrix.take(
                row_offsets + self.slot.take(nodes)
            ) > self.threshold.take(nodes)
            nodes, previous_nodes = self.children.take(2 * nodes + goes_right), nodes
            if np.array_equal(nodes, previous_nodes):
                # cumsum fixes the summation order, so identical rows get identical scores at any batch size.
                return self.delayed_share.take(nodes).cumsum(axis=0)[-1] / len(
                    self.roots
                )

    def probability(self, features_col: str, num_features: int) -> Column:
        """Return the delay probability for a feature vector column, averaged over the trees."""

        def score_batch(indices: pa.Array, values: pa.Array) -> pa.Array:
            probabilities = np.empty(len(indices))
            for start in range(0, len(indices), _TILE_SIZE):
                tile = slice(start, start + _TILE_SIZE)
                lengths = pc.list_value_length(indices[tile]).to_numpy()
                feature_matrix = np.zeros((len(lengths), num_features))
                row_indices = np.repeat(np.arange(len(lengths)), lengths)
                feature_matrix[row_indices, indices[tile].flatten().to_numpy()] = (
                    values[tile].flatten().to_numpy()
                )
                probabilities[tile] = self._walk(feature_matrix)
            return pa.array(probabilities)

        vector = F.unwrap_udt(features_col)
        # Dense vectors have null indices, so generate the full range.
        indices = F.coalesce(
            vector["indices"], F.sequence(F.lit(0), F.size(vector["values"]) - 1)
        )
        return F.arrow_udf(score_batch, "double")(indices, vector["values"])
