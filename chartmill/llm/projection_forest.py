"""A forest of random-projection spill trees (Dasgupta and Sinha, "Randomized Partition Trees", COLT 2013).

Each cell is split by a random hyperplane through the origin, and vectors near it spill into both children. The
hyperplane is derived from the cell id, so no tree is stored or broadcast and each vector is routed independently.
"""

from dataclasses import dataclass
from functools import lru_cache, partial
from math import ceil, log, log2, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.llm.steps import Materializer
from chartmill.llm.workers import Batches, map_batches
from chartmill.operators.frames import union_by_name
from chartmill.operators.skew import LookupTable

# The margin within which a vector spills into both children, and the probability that such a split separates
# two unit vectors at the similarity threshold. Both are multiplied by the distance between those vectors.
_SPILL_MARGIN = 0.27
_SEPARATION_RATE = 0.15

_CELLS_SCHEMA = "node long, cell long, parent_count long, depth long"
_NUM_DIRECTIONS = 1021
_COMPONENTS_PER_SLICE = 2**19
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ProjectionForest:
    """Parameters for a forest that groups vectors with cosine similarity of at least `threshold` into leaves.

    Uses at least `min_trees` trees, and more if tree depth would put the probability that a pair at the threshold
    shares a leaf below `recall`. Cells are split while they contain more than `leaf_size` vectors.
    """

    threshold: float = 0.93
    min_trees: int = 8
    recall: float = 0.99
    leaf_size: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or not 0 < self.recall < 1 or self.leaf_size < 2:
            raise ValueError(
                "threshold and recall must lie between 0 and 1, and a leaf must hold two vectors"
            )

    @property
    def reach(self) -> float:
        """The Euclidean distance between two unit vectors at the similarity threshold."""
        return sqrt(2 - 2 * self.threshold)

    def missed_at(self, depth: float | Column) -> float | Column:
        """Return the probability that one tree separates a pair at the threshold within `depth` levels."""
        return 1 - (1 - _SEPARATION_RATE * self.reach) ** depth

    def trees_for(self, num_vectors: int) -> int:
        """Estimate the initial number of trees for `num_vectors` vectors, assuming balanced splits."""
        miss_probability = self.missed_at(
            2 + log2(max(1.0, num_vectors / self.leaf_size))
        )
        return max(
            self.min_trees,
            (
                ceil(log(1 - self.recall) / log(miss_probability))
                if miss_probability
                else 1
            ),
        )


def build_forest(
    points: DataFrame, forest: ProjectionForest, materialize_step: Materializer
) -> tuple[DataFrame, float]:
    """Return leaf assignments for `points` (`node`, `label`, `vector`) and the mean number of trees per point.

    Trees are built per label and vector dimension. Vectors with a common direction produce unbalanced, deeper
    trees, so actual depth is measured and trees are added to a label until even the vector with the greatest mean
    leaf depth meets the recall target. Small forests overestimate that depth, so each iteration at most doubles them.
    """
    num_vectors = points.count()
    mean_trees = forest.trees_for(num_vectors)
    points = points.select("node", "label", "vector", F.size("vector").alias("length"))
    pending_points = points.withColumns(
        {"grown": F.lit(0), "wanted": F.lit(mean_trees)}
    )
    required_trees = F.ceil(
        log(1 - forest.recall) / F.log(forest.missed_at(F.max("depth")))
    ).alias("needed")
    target_trees = F.least("needed", 2 * F.col("grown")).cast("int")
    leaves = []
    while True:
        leaves.append(_assign_leaves(pending_points, forest, materialize_step))
        mean_depths = (
            union_by_name(leaves).groupBy("node").agg(F.avg("depth").alias("depth"))
        )
        groups = pending_points.join(mean_depths, "node").groupBy(
            "label", "length", F.col("wanted").alias("grown")
        )
        groups = groups.agg(required_trees, F.count("*").alias("vectors")).filter(
            F.col("needed") > F.col("grown")
        )
        low_recall_groups = LookupTable(
            groups.withColumn("wanted", target_trees), ["label", "length"]
        )
        num_new_assignments = low_recall_groups.rows.agg(
            F.sum(F.col("vectors") * (F.col("wanted") - F.col("grown")))
        ).first()[0]
        if not num_new_assignments:
            return union_by_name(leaves), mean_trees
        pending_points = low_recall_groups.join(points)
        mean_trees = mean_trees + num_new_assignments / num_vectors


def _assign_leaves(
    points: DataFrame, forest: ProjectionForest, materialize_step: Materializer
) -> DataFrame:
    """Return every `leaf` and its `depth` for each `node`, in the trees with indices in [`grown`, `wanted`).

    Each iteration computes cell sizes and splits oversized cells by as many levels as their size requires.
    A cell that fails to halve contains near-duplicates that no hyperplane separates. It becomes a leaf and keeps
    its `count`, which is null for leaves within the size limit.
    """
    root_ids = F.transform(
        F.sequence("grown", F.col("wanted") - 1),
        lambda tree: F.xxhash64("label", "length", tree),
    )
    cells = points.select(
        "node",
        F.explode(root_ids).alias("cell"),
        F.lit(None).cast("long").alias("parent_count"),
    )
    cells = cells.withColumn("depth", F.lit(0).cast("long"))
    must_split = F.col("count").isNotNull() & F.coalesce(
        2 * F.col("count") <= F.col("parent_count"), F.lit(True)
    )
    leaves = []
    while True:
        counts = cells.groupBy("cell", "parent_count").count()
        oversized_cells = LookupTable(
            counts.filter(F.col("count") > forest.leaf_size), ["cell", "parent_count"]
        )
        cells = oversized_cells.join(cells, "left")
        leaves.append(
            cells.filter(~must_split).select(
                "node", F.col("cell").alias("leaf"), "count", "depth"
            )
        )
        if oversized_cells.rows.filter(must_split).isEmpty():
            return union_by_name(leaves)
        cells_to_split = (
            cells.filter(must_split)
            .join(points, "node")
            .select("node", "cell", "count", "depth", "vector")
        )
        cells = materialize_step(
            map_batches(
                cells_to_split, partial(_split_cell_batches, forest), _CELLS_SCHEMA
            )
        )


def to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as float64 rows, scaling each by a power of two to avoid overflow when squaring."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _split_cell_batches(forest: ProjectionForest, batches: Batches) -> Batches:
    for batch in batches:
        lengths = batch["vector"].value_lengths().to_numpy()
        for length in np.unique(lengths).tolist():
            rows = batch.filter(lengths == length)
            slice_size = _COMPONENTS_PER_SLICE // length + 1
            for start in range(0, len(rows), slice_size):
                yield _split_cells(forest, rows.slice(start, slice_size))


def _split_cells(forest: ProjectionForest, batch: pa.RecordBatch) -> pa.RecordBatch:
    vectors = to_scaled_matrix(batch["vector"])
    counts = batch["count"].to_numpy()
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    directions = _random_directions(vectors.shape[1], forest.seed)
    margin = _SPILL_MARGIN * forest.reach
    # Add two levels to the balanced-tree depth to allow for uneven splits and spill.
    levels = np.floor(np.log2(counts / forest.leaf_size)) + 2
    row_indices = np.arange(len(batch))
    cell_ids = batch["cell"].to_numpy().view(np.uint64)
    for level in range(int(levels.max())):
        projections = np.einsum(
            "ij,ij->i", vectors[row_indices], directions[cell_ids % _NUM_DIRECTIONS]
        )
        is_done = levels[row_indices] <= level
        go_left = ~is_done & (projections <= margin)
        go_right = ~is_done & (projections > -margin)
        row_indices = np.concatenate(
            [row_indices[is_done], row_indices[go_left], row_indices[go_right]]
        )
        cell_ids = np.concatenate(
            [
                cell_ids[is_done],
                _child_cell_ids(cell_ids[go_left], 1),
                _child_cell_ids(cell_ids[go_right], 2),
            ]
        )
    columns = {
        "node": batch["node"].take(row_indices),
        "cell": cell_ids.view(np.int64),
        "parent_count": counts[row_indices],
    }
    depths = batch["depth"].to_numpy() + levels.astype(np.int64)
    return pa.record_batch(columns | {"depth": depths[row_indices]})


def _child_cell_ids(parent_ids: np.ndarray, side: int) -> np.ndarray:
    hashed = (parent_ids + side) * _HASH_MULTIPLIER
    return hashed ^ hashed >> 29


@lru_cache(maxsize=4)
def _random_directions(length: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((_NUM_DIRECTIONS, length))
