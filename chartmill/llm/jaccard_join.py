"""An exact Jaccard self-join on word shingles, in size-banded tiles with bitmap signatures.

Within a tile, signature popcounts give an upper bound on each pair's overlap (Sandes et al., "Bitmap
filter", 2020), so sorted arrays are intersected only for pairs that could meet the threshold.

Tiling whole size bands would be quadratic in the corpus size, so identical sets are deduplicated and each band
is first split into `candidate_groups`, with no loss of recall.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from chartmill.llm.candidate_groups import (
    GROUP_KEYS,
    group_by_band_keys,
    group_by_rare_shingles,
)
from chartmill.llm.classes import find_connected_components
from chartmill.llm.columns import (
    list_input_columns,
    given,
    restore_input_columns,
    prefix_input_columns,
    encode_utf8,
    expand_struct,
)
from chartmill.llm.shingles import (
    JaccardSimilarity,
    bitmap_signatures,
    intersection_size,
    overlap_upper_bounds,
)
from chartmill.llm.steps import Materializer, stored_steps
from chartmill.llm.tiles import (
    TILE_KEYS,
    choose_block_size,
    hash_to_block,
    replicate_to_tiles,
    tile_pair_mask,
)
from chartmill.llm.workers import map_groups, row_udf
from chartmill.operators.skew import LookupTable
from chartmill.sources.scratch import materialize

# Long documents get smaller blocks, which keeps each tile within tens of megabytes.
_SHINGLES_PER_BLOCK = 2**21


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_size: int = 1024,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the minimum id in its near-duplicate cluster) for each row.

    Words are split on ASCII whitespace, only A-Z is lowercased, and texts are never truncated. A text that is
    null or has no words has no shingles and no edges. A row with a null id is not compared and has a null
    component. Rows that share an id count as one document with the union of their edges. Empty input returns no
    rows. A tile holds two blocks of up to roughly `block_size` documents; this setting does not affect results.
    """
    with stored_steps(docs) as store:
        join = _JaccardJoin(docs, similarity, block_size, store)
        sizes = join.sketches.select(
            "doc_id", "n_shingles", F.col("doc_id").alias("node")
        )
        component = F.coalesce("root", "doc_id").alias("component_id")
        return materialize(
            join.classes().join(sizes, "left").select("doc_id", "n_shingles", component)
        )


def find_similar_pairs(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_size: int = 1024,
) -> DataFrame:
    """Return the edges underlying `cluster_near_duplicates`, as ids `one` < `other` with their `jaccard` similarity.

    Documents with identical shingle sets link only to the minimum id among them, which holds all their other edges.
    """
    with stored_steps(docs) as store:
        return materialize(
            _JaccardJoin(docs, similarity, block_size, store).all_links()
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_size: int = 1024,
) -> DataFrame:
    """Keep the minimum-id document of each cluster from `cluster_near_duplicates`, preserving the input columns.

    Rows with the same id and text are deduplicated. Otherwise, all rows with a null id are kept.
    """
    with stored_steps(docs) as store:
        components = _JaccardJoin(docs, similarity, block_size, store).classes()
    rows = prefix_input_columns(docs, node=F.col("doc_id").cast("long"))
    duplicate_ids = LookupTable(
        rows.groupBy("node").count().filter(F.col("count") > 1), ["node"]
    )
    representatives = components.join(rows, "left").filter(F.col("root").isNull())
    if duplicate_ids.rows.isEmpty():
        return restore_input_columns(representatives)
    representatives = duplicate_ids.join(representatives, "left")
    row = F.struct(*list_input_columns(representatives))
    duplicate_groups = representatives.filter(F.col("count") > 1).groupBy(
        "node", given("text")
    )
    deduplicated = duplicate_groups.agg(
        F.min_by(row, F.to_json(row)).alias("row")
    ).select("row.*")
    return restore_input_columns(representatives.filter(F.col("count").isNull())).union(
        restore_input_columns(deduplicated)
    )


class _JaccardJoin:
    """Materialized intermediate results of one join. A `node` is the minimum id of documents with the same shingle set."""

    def __init__(
        self,
        docs: DataFrame,
        similarity: JaccardSimilarity,
        block_size: int,
        store: Materializer,
    ):
        self._similarity, self._store = similarity, store
        self._largest_block = F.expr(
            f"greatest(1, least({block_size}, shiftright({_SHINGLES_PER_BLOCK}, band)))"
        )
        texts = docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            encode_utf8("text").alias("text"),
        )
        sketch_udf = row_udf(
            partial(_compute_sketch, similarity),
            "n_shingles long, digest binary, keys array<long>",
        )
        self.sketches = store(expand_struct(texts, sketch_udf("text")).drop("text"))

        valid_sketches = self.sketches.filter(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        id_ranges = valid_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("node"), F.max("doc_id").alias("last")
        )
        valid_sketches = LookupTable(
            id_ranges.filter(F.col("node") < F.col("last")).drop("last"), ["digest"]
        ).join(valid_sketches, "left")
        is_duplicate = F.coalesce(F.col("node") < F.col("doc_id"), F.lit(False))
        self._copy_links = valid_sketches.filter(is_duplicate).selectExpr(
            "node AS one", "doc_id AS other", "1d AS jaccard"
        )

        keys = valid_sketches.filter(~is_duplicate).select(
            F.col("doc_id").alias("node"), F.explode("keys").alias("key")
        )
        members = group_by_band_keys(
            keys, self.sketches.select(F.explode("keys").alias("key")), similarity
        )
        is_first = (
            F.row_number().over(Window.partitionBy("node").orderBy(*GROUP_KEYS)) == 1
        )
        self._members = store(members.withColumn("is_first", is_first))

        candidate_ids = self._members.filter("is_first").selectExpr("node AS doc_id")
        candidate_texts = LookupTable(candidate_ids, ["doc_id"], is_stored=True).join(
            texts
        )
        shingles = row_udf(partial(_signed_shingles, similarity), "array<long>")(
            "text"
        ).alias("shingles")
        self._shingles = store(
            candidate_texts.distinct().select(F.col("doc_id").alias("node"), shingles)
        )

    def all_links(self) -> DataFrame:
        """Return all edges by comparing every tile of every candidate group."""
        tiles = replicate_to_tiles(
            self._sized(F.lit(True)),
            _assign_block("blocks"),
            F.col("blocks"),
            F.col("blocks"),
        )
        edges = self._compare(tiles.withColumn("known", F.col("node")), merge=False)
        return (
            edges.union(self._copy_links)
            .groupBy("one", "other")
            .agg(F.max("jaccard").alias("jaccard"))
        )

    def classes(self) -> LookupTable:
        """Find connected components, skipping pairs already known to be in the same component.

        Each document is first compared with the block of its first group that holds the most central member. This
        connects a large near-duplicate cluster in linear time. Then, in each group, members outside the largest
        component are compared with all members. If they span several blocks, the group is first split by rare shingles.
        """
        is_first = F.col("is_first")
        is_centre = F.col("node").eqNullSafe(F.col("centre"))
        block = F.when(is_centre, 0).otherwise(_assign_block("blocks"))
        tiles = replicate_to_tiles(
            self._sized(is_first).filter(is_first | is_centre),
            block,
            F.col("blocks"),
            F.lit(1),
        )
        edges = self._compare(tiles.withColumn("known", F.col("node")), merge=True)
        components = find_connected_components(
            self._store(edges.union(self._copy_links))
        )

        inside_blocks = F.col("inside")
        outside_blocks = F.col("outside")
        groups, members = self._unsettled(self._members, components)
        if not groups.filter(outside_blocks > 1).isEmpty():
            subgroups = group_by_rare_shingles(
                members.filter(outside_blocks > 1),
                self._shingles,
                self._similarity,
                self._store,
            )
            regrouped = (
                members.filter(outside_blocks <= 1)
                .select(*subgroups.columns)
                .union(subgroups)
                .distinct()
            )
            groups, members = self._unsettled(self._store(regrouped), components)
        if groups.isEmpty():
            return components
        in_largest_component = F.col("known") == F.col("largest")
        block = F.when(
            in_largest_component, outside_blocks + _assign_block("inside")
        ).otherwise(_assign_block("outside"))
        new_edges = self._compare(
            replicate_to_tiles(
                members, block, outside_blocks + inside_blocks, outside_blocks
            ),
            merge=True,
        )
        return find_connected_components(
            self._store(new_edges.select("one", "other").union(components.rows))
        )

    def _unsettled(
        self, members: DataFrame, components: LookupTable
    ) -> tuple[DataFrame, DataFrame]:
        """Return groups with several `known` components and their members, with block counts `inside` and `outside` the `largest`."""
        members = (
            components.join(members, "left")
            .withColumn("known", F.coalesce("root", "node"))
            .drop("root")
        )
        largest = F.max(F.struct("count", "known"))
        group_size = F.sum("count")
        group_stats = members.groupBy(*GROUP_KEYS, "known").count().groupBy(*GROUP_KEYS)
        group_stats = group_stats.agg(
            largest["known"].alias("largest"),
            self._blocks(largest["count"], group_size).alias("inside"),
            self._blocks(group_size - largest["count"], group_size).alias("outside"),
        )
        unresolved_groups = LookupTable(
            group_stats.filter(F.col("outside") > 0), GROUP_KEYS
        )
        return unresolved_groups.rows, unresolved_groups.join(members)

    def _blocks(self, n_members: Column, group_size: Column) -> Column:
        return F.ceil(n_members / choose_block_size(group_size, self._largest_block))

    def _sized(self, is_included: Column) -> DataFrame:
        """Return members with the number of `blocks` their group's included rows need and, if several, its `centre`."""
        size = F.count_if(is_included)
        centre = F.max_by("node", F.struct("centrality", "node"))
        sizes = self._members.groupBy(*GROUP_KEYS).agg(
            self._blocks(size, size).alias("blocks"), centre.alias("centre")
        )
        return (
            LookupTable(sizes.filter(F.col("blocks") > 1), GROUP_KEYS)
            .join(self._members, "left")
            .fillna({"blocks": 1})
        )

    def _compare(self, tiles: DataFrame, merge: bool) -> DataFrame:
        return map_groups(
            tiles.select(*GROUP_KEYS, *TILE_KEYS, "block", "node", "known").join(
                self._shingles, "node"
            ),
            [*GROUP_KEYS, *TILE_KEYS],
            partial(_find_tile_edges, self._similarity, merge),
            "one long, other long, jaccard double",
        )


def _assign_block(blocks: str) -> Column:
    return hash_to_block(F.col(blocks), "leader", "node")


def _compute_sketch(
    similarity: JaccardSimilarity, text: bytes
) -> tuple[int, bytes, np.ndarray]:
    shingles = similarity.shingles(text)
    return len(shingles), xxh3_128_digest(shingles), similarity.keys(shingles)


def _signed_shingles(similarity: JaccardSimilarity, text: bytes) -> np.ndarray:
    return similarity.shingles(text).view(np.int64)


def _find_tile_edges(
    similarity: JaccardSimilarity, merge: bool, tile: pa.Table
) -> pa.Table:
    """Find edges between members of different `known` components. With `merge`, each edge merges its two components."""
    shingle_sets = [
        shingles.values.to_numpy().view(np.uint64) for shingles in tile["shingles"]
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    signatures = bitmap_signatures(shingle_sets)
    nodes = tile["node"].to_pylist()
    component_ids = tile["known"].to_numpy().copy()
    edges = []
    for i, pair_mask in enumerate(tile_pair_mask(tile)):
        if not len(
            candidates := np.flatnonzero(
                pair_mask & (component_ids != component_ids[i])
            )
        ):
            continue
        passes_filter = similarity.is_reached(
            overlap_upper_bounds(signatures, sizes, i, candidates),
            sizes[i] + sizes[candidates],
        )
        for j in candidates[passes_filter].tolist():
            if component_ids[j] == component_ids[i]:
                continue
            overlap = intersection_size(shingle_sets[i], shingle_sets[j])
            total_size = sizes[i] + sizes[j]
            if similarity.is_reached(overlap, total_size):
                min_id, max_id = sorted([nodes[i], nodes[j]])
                edges.append(
                    {
                        "one": min_id,
                        "other": max_id,
                        "jaccard": overlap / (total_size - overlap),
                    }
                )
                if merge:
                    component_ids[component_ids == component_ids[j]] = component_ids[i]
    return pa.Table.from_pylist(
        edges,
        pa.schema({"one": pa.int64(), "other": pa.int64(), "jaccard": pa.float64()}),
    )
