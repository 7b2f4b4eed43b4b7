"""The chosen-path set similarity join (Christiani, Pagh and Sivertsen, 2018).

Each tree routes a set to child nodes keyed by a few of its MinHash values, so similar sets tend to
collide while dissimilar ones are separated. Small nodes are compared pairwise on their full sets, and
independent trees recover the pairs that any single tree misses.

Branching cannot shrink a cluster of near-duplicates, so the sets in an oversized node are first compared
with its most central set, the pivot. Sets linked to the pivot are already connected and need no pairwise
comparison, which makes the cost of such a cluster linear rather than quadratic. The unlinked sets
(``outsiders``) are compared with the cluster in small blocks when that is cheaper than branching again.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duecast.llm.rows import with_pushdown_barrier, flat_map_rows
from duecast.llm.scratch import Scratch, skew_aware_join
from duecast.llm.shingles import are_similar, compute_child_nodes, find_local_components

FAN_OUT = 4
MAX_TOKENS_PER_BRANCHING = 18
PLANNED_BRANCHINGS = 4
# Leaves from different trees are merged if their union holds at most this multiple of the leaf capacity.
MERGED_LEAF_FACTOR = 2.5


@dataclass(frozen=True)
class ChosenPathJoin:
    """Finds links between sets whose Jaccard similarity is at least ``similarity``.

    The number of trees is chosen to find a pair exactly at the threshold with probability ``recall``,
    even if it passes through four consecutive oversized nodes. Sets that go deeper get additional
    trees according to the depth reached. Nearly all pairs are more similar or pass through fewer
    oversized nodes, and are missed far less often. There are no false positives.
    A node is a leaf if it has at most ``leaf_sets`` sets and about ``leaf_shingles`` shingles.
    """

    similarity: float = 0.8
    recall: float = 0.999
    leaf_sets: int = 100
    leaf_shingles: int = 1_000_000
    seed: int = 42

    def __post_init__(self):
        if not (
            0 < self.similarity <= 1 and 0 < self.recall < 1 and self.leaf_sets >= 2
        ):
            raise ValueError(
                "similarity must be in (0, 1], recall in (0, 1), and a leaf must hold two sets"
            )

    @property
    def tokens(self) -> int:
        """MinHash values per branching: the most for which a similar pair still shares one child on average."""
        if self.similarity**MAX_TOKENS_PER_BRANCHING * FAN_OUT >= 1:
            return MAX_TOKENS_PER_BRANCHING
        return max(1, int(math.log(1 / FAN_OUT, self.similarity)))

    @property
    def root_tokens(self) -> int:
        return max(1, self.tokens // 3)

    @property
    def trees(self) -> int:
        return self._trees_needed(PLANNED_BRANCHINGS)

    def root_finder(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps a set to its root node in every tree."""
        seed = self.seed
        num_trees = self.trees
        num_hashes = self.root_tokens
        return lambda shingles: compute_child_nodes(
            shingles, seed, num_trees, num_hashes
        )

    def links(
        self,
        sets: DataFrame,
        load_shingles: Callable[[DataFrame], DataFrame],
        scratch: Scratch,
    ) -> DataFrame:
        """Return edges that form the same connected components as all similar pairs would.

        ``sets`` has the columns ``vertex``, ``size`` and ``roots``. ``load_shingles`` adds a binary ``shingles``
        column to a DataFrame of vertices, and is only called for vertices that share a node with another.
        """
        edges, deep_sets, max_depth = self._search(sets, load_shingles, scratch)
        if deep_sets is None:
            return edges

        # A pair only exceeds the planned depth if both its sets do, so extra trees need only the deep sets.
        def load_deep(vertices: DataFrame) -> DataFrame:
            return deep_sets.join(vertices, "vertex", "semi")

        miss_prob = self._parted(max_depth) ** self.trees
        seed = self.seed
        while miss_prob > 1 - self.recall:
            num_trees = self._trees_needed(max_depth, miss_prob)
            seed = seed + 1
            new_edges, _, max_depth = self._search(
                scratch.store(self._plant(deep_sets, seed, num_trees)),
                load_deep,
                scratch,
            )
            edges = edges.union(new_edges)
            miss_prob *= self._parted(max_depth) ** num_trees
        return edges

    def _parted(self, depth: int) -> float:
        """Return the probability that one tree separates a pair at the threshold within ``depth`` branchings."""
        collision_prob = 1.0
        for _ in range(depth):
            collision_prob = (
                1 - (1 - collision_prob * self.similarity**self.tokens) ** FAN_OUT
            )
        return 1 - collision_prob * self.similarity**self.root_tokens

    def _trees_needed(self, depth: int, miss_prob: float = 1.0) -> int:
        """Return how many trees of ``depth`` are needed to reach ``recall``, given earlier trees' ``miss_prob``."""
        tree_miss_prob = self._parted(depth)
        return (
            max(1, math.ceil(math.log((1 - self.recall) / miss_prob, tree_miss_prob)))
            if tree_miss_prob
            else 1
        )

    def _plant(self, sets: DataFrame, seed: int, num_trees: int) -> DataFrame:
        """Compute each set's ``size`` and its ``roots`` in ``num_trees`` new trees."""
        num_hashes = self.root_tokens

        def compute_roots(vertex: int, shingle_bytes: bytes) -> Iterator[tuple]:
            shingles = np.frombuffer(shingle_bytes, np.uint64)
            yield vertex, len(shingles), compute_child_nodes(
                shingles, seed, num_trees, num_hashes
            )

        return flat_map_rows(
            sets.select("vertex", "shingles"),
            compute_roots,
            "vertex bigint, size bigint, roots array<bigint>",
        )

    def _search(
        self,
        sets: DataFrame,
        load_shingles: Callable[[DataFrame], DataFrame],
        scratch: Scratch,
    ) -> tuple[DataFrame, DataFrame | None, int]:
        """Traverse the trees and return the edges, any sets deeper than planned, and the depth for estimating recall."""
        roots = sets.selectExpr(
            "explode(roots) AS node", "0L AS lane", "vertex", "size", "false AS linked"
        )
        members = self._in_open_nodes(roots, scratch)
        candidate_sets = active_sets = scratch.store(
            load_shingles(members.select("vertex").distinct())
        )
        leaves, pivot_edges = [], []
        deep_sets, max_depth = None, PLANNED_BRANCHINGS
        for depth in count():
            leaves.append(
                members.filter("count <= capacity").select(
                    "node", "lane", "vertex", "capacity"
                )
            )
            oversized = members.filter("count > capacity")
            if oversized.isEmpty():
                break
            active_sets = scratch.store(active_sets.join(oversized, "vertex", "semi"))
            pivot_pairs = scratch.store(
                self._against_pivots(oversized, active_sets, scratch)
            )
            pivot_edges.append(pivot_pairs.filter("linked").select("vertex", "pivot"))

            pending = skew_aware_join(
                pivot_pairs,
                scratch.store(_plan_pivot_blocks(pivot_pairs)),
                ["pivot"],
                ["vertex"],
            )
            leaves.append(_build_block_leaves(pending.filter("in_blocks"), depth))
            children = scratch.store(
                self._branch(pending.filter("NOT in_blocks"), active_sets)
            )
            if depth >= PLANNED_BRANCHINGS and not children.isEmpty():
                max_depth = depth + 1
                if deep_sets is None:
                    deep_sets = scratch.store(
                        active_sets.join(children, "vertex", "semi")
                    )
            members = self._in_open_nodes(children, scratch)
        edges = reduce(
            DataFrame.union,
            pivot_edges,
            self._compare(reduce(DataFrame.union, leaves), candidate_sets),
        )
        return edges, deep_sets, max_depth

    @property
    def _threshold(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator(10**6)

    def _in_open_nodes(self, members: DataFrame, scratch: Scratch) -> DataFrame:
        """Filter to members of nodes that may yield a new edge, adding the node ``count`` and leaf ``capacity``."""
        max_sets_by_size = F.greatest(
            (self.leaf_shingles / F.max("size")).cast("int"), F.lit(2)
        )
        capacity = F.least(max_sets_by_size, F.lit(self.leaf_sets)).alias("capacity")
        stats = members.groupBy("node").agg(
            F.count("*").alias("count"), capacity, F.every("linked").alias("settled")
        )
        nodes = scratch.store(stats.filter("count > 1 AND NOT settled").drop("settled"))
        return scratch.store(
            skew_aware_join(members.drop("size", "linked"), nodes, ["node"], ["vertex"])
        )

    def _against_pivots(
        self, members: DataFrame, sets: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Return one row per set and ``pivot``, with their shared ``nodes`` and whether they are ``linked``.

        A node's pivot is the set with the most collisions across all trees, so most trees pick the same
        pivot and each set is compared with it only once.
        """
        most_central = F.max(F.struct("centrality", "vertex")).vertex.alias("pivot")
        with_centrality = members.withColumn(
            "centrality", F.sum("count").over(Window.partitionBy("vertex"))
        )
        pivots = scratch.store(
            with_centrality.groupBy("node").agg(
                most_central, F.count("*").alias("count")
            )
        )
        pivot_sets = scratch.store(
            pivots.groupBy("pivot")
            .agg(F.max("count").alias("count"))
            .join(
                sets.selectExpr("vertex AS pivot", "shingles AS pivot_shingles"),
                "pivot",
            )
        )
        pairs = (
            skew_aware_join(members.drop("count"), pivots, ["node"], ["vertex"])
            .filter("vertex <> pivot")
            .repartition("vertex")
            .groupBy("vertex", "pivot")
            .agg(F.collect_list(F.struct("node", "lane", "capacity")).alias("nodes"))
            .join(sets, "vertex")
        )
        threshold = self._threshold

        def check_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
            set_pairs = (
                [np.frombuffer(value.as_buffer(), np.uint64) for value in pair]
                for pair in zip(left, right)
            )
            return pa.array(
                [are_similar(*pair, threshold) for pair in set_pairs], pa.bool_()
            )

        is_linked = F.arrow_udf(check_similarity, "boolean")(
            "shingles", "pivot_shingles"
        )
        compared_pairs = skew_aware_join(
            pairs, pivot_sets, ["pivot"], ["vertex"]
        ).withColumn("linked", is_linked)
        return compared_pairs.select("vertex", "pivot", "linked", "nodes")

    def _branch(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        """Assign members to their child nodes. A ``lane`` is a hash of the branch indices leading to a node."""
        num_hashes = self.tokens

        def expand(
            vertex: int,
            linked: bool,
            shingle_bytes: bytes,
            nodes: np.ndarray,
            lanes: np.ndarray,
        ) -> Iterator[tuple]:
            shingles = np.frombuffer(shingle_bytes, np.uint64)
            for node, lane in zip(nodes.tolist(), lanes.tolist()):
                yield vertex, linked, len(shingles), lane, compute_child_nodes(
                    shingles, node, FAN_OUT, num_hashes
                )

        parents = members.join(sets, "vertex").select(
            "vertex", "linked", "shingles", "nodes.node", "nodes.lane"
        )
        schema = "vertex bigint, linked boolean, size bigint, lane bigint, children array<bigint>"
        children = flat_map_rows(parents, expand, schema).select(
            "*", F.posexplode("children").alias("turn", "node")
        )
        return children.select(
            "node", F.xxhash64("lane", "turn").alias("lane"), "vertex", "size", "linked"
        )

    def _compare(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        """Compare the sets in each leaf pairwise, and link each to the first set in its connected component.

        Leaves with the same minimum vertex and lane, at most one per tree, mostly hold the same sets. They
        are merged when capacity allows, so that a set is shuffled to a few tasks instead of one per tree.
        """
        leaves = (
            members.groupBy("node", "lane")
            .agg(
                F.sort_array(F.collect_list("vertex")).alias("leaf"),
                F.min("capacity").alias("capacity"),
            )
            .groupBy(F.col("leaf")[0], "lane")
            .agg(
                F.collect_set("leaf").alias("leaves"),
                F.min("capacity").alias("capacity"),
            )
            .withColumn(
                "merged",
                with_pushdown_barrier(
                    F.sort_array(F.array_distinct(F.flatten("leaves")))
                ),
            )
        )
        can_merge = F.size("merged") <= MERGED_LEAF_FACTOR * F.col("capacity")
        buckets = leaves.select(
            F.explode(
                F.when(can_merge, F.array("merged")).otherwise(F.col("leaves"))
            ).alias("vertices")
        )
        bucket_sets = (
            buckets.distinct()
            .select(
                F.xxhash64("vertices").alias("cell"),
                F.explode("vertices").alias("vertex"),
            )
            .join(sets, "vertex")
            .groupBy("cell")
            .agg(F.collect_list(F.struct("vertex", "shingles")).alias("sets"))
        )
        threshold = self._threshold

        def find_edges(vertices: np.ndarray, buffers: list[bytes]) -> Iterator[tuple]:
            roots = vertices[
                find_local_components(
                    [np.frombuffer(value, np.uint64) for value in buffers], threshold
                )
            ]
            return zip(
                vertices[roots != vertices].tolist(), roots[roots != vertices].tolist()
            )

        return flat_map_rows(
            bucket_sets.select("sets.vertex", "sets.shingles"),
            find_edges,
            "vertex bigint, first bigint",
        )


def _plan_pivot_blocks(pivot_pairs: DataFrame) -> DataFrame:
    """For each pivot with unlinked sets, plan how to partition its sets from all trees into blocks.

    ``in_blocks`` is true if block comparison replicates the sets no more than another branching would.
    """
    return (
        pivot_pairs.groupBy("pivot")
        .agg(
            F.expr("count(*) AS count"),
            F.expr("count_if(NOT linked) AS outsiders"),
            F.expr("min(array_min(nodes.capacity)) AS capacity"),
            F.expr(f"{FAN_OUT} * sum(size(nodes)) AS branched"),
        )
        .filter("outsiders > 0 AND count > 1")
        .withColumn("outer_blocks", F.expr("ceil(outsiders / capacity)"))
        .withColumn("inner_blocks", F.expr("ceil((count - outsiders) / capacity)"))
        .withColumn(
            "in_blocks",
            F.expr("count * outer_blocks + outsiders * inner_blocks <= branched"),
        )
    )


def _build_block_leaves(members: DataFrame, depth: int) -> DataFrame:
    """Build leaves that pair each block of a pivot's unlinked sets with each of that pivot's other blocks."""
    block_id = "if(linked, outer_blocks + pmod(xxhash64(vertex), inner_blocks), pmod(xxhash64(vertex), outer_blocks))"
    leaf_id = F.xxhash64(
        F.lit(depth), "pivot", F.least("own", "other"), F.greatest("own", "other")
    )
    return (
        members.withColumn("own", F.expr(block_id))
        .withColumn(
            "other",
            F.expr(
                "explode(sequence(0, outer_blocks + if(linked, 0, inner_blocks) - 1))"
            ),
        )
        .filter("other <> own OR outer_blocks + inner_blocks = 1")
        .select(leaf_id.alias("node"), leaf_id.alias("lane"), "vertex", "capacity")
    )
