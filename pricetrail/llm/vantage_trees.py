"""Exact Hamming distance search over 64-bit fingerprints using vantage-point trees.

Each node splits its fingerprints into a near and a far branch by distance to a vantage point. By
the triangle inequality, two fingerprints `r` bits apart differ by at most `r` in that distance. If
the branches overlap by `r`, every close pair therefore shares a branch, and no cross-branch
comparison is needed.

Distances over all 64 bits concentrate within four of 32, so an overlap of four would put most
fingerprints in both branches and prune nothing. However, a pair within four bits differs by at most
one bit on some third of the bits. One tree is therefore built per bit mask (`Branch.part`), using
the masked distance and an overlap of one. Candidate pairs are verified on all bits in the leaves.

The upper tree levels are built from a bounded sample, and their leaves define the shards. Each task
builds the subtrees for its own shards. The sample affects load balance but never the result.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.ragged import build_list_array, concat_ranges, fibonacci_hash

SHARD_SIZE = 20_000

# Limits on the sample collected to build the upper tree levels, and on the broadcast tree.
MAX_SAMPLE = 200_000
MAX_NODES = 1_000_000
_SAMPLE_PER_SHARD = 100

_LEAF_SIZE = 256
_COMPARISON_BATCH_SIZE = 1 << 18
_VANTAGE_CANDIDATES = 8

# Maximum fraction of a node's pairs left to compare after a split. Restarting with one tree per new
# bit mask multiplies the work, so it requires better pruning and a larger node.
_MAX_SPLIT_PAIR_RATIO = 0.9
_MAX_RESTART_PAIR_RATIO = 0.8
_MIN_RESTART_SIZE = 16 * _LEAF_SIZE


class Branch(NamedTuple):
    """An inclusive distance range [`nearest`, `farthest`] from `vantage`, under bit mask `part`."""

    vantage: np.uint64
    part: np.uint64
    nearest: int
    farthest: int

    def holds(self, points: np.ndarray) -> np.ndarray:
        distance = np.bitwise_count((points ^ self.vantage) & self.part)
        return (self.nearest <= distance) & (distance <= self.farthest)


_ROOT = Branch(np.uint64(0), np.uint64(0), 0, 0)


def _find_best_split(points: np.ndarray, mask: np.uint64) -> tuple[list[Branch], float]:
    """Return two branches that overlap by one, and the fraction of pairs left to compare."""
    candidates = points[:: max(1, len(points) // _VANTAGE_CANDIDATES)]
    distances = np.bitwise_count((candidates[:, None] ^ points) & mask)
    radii = np.sort(distances, kind="stable")[:, [len(points) // 2]]
    pair_ratios = (distances <= radii).mean(axis=1) ** 2 + (distances >= radii).mean(
        axis=1
    ) ** 2
    best = pair_ratios.argmin()
    vantage = candidates[best]
    radius = int(radii[best, 0])
    return [
        Branch(vantage, mask, 0, radius),
        Branch(vantage, mask, radius, 64),
    ], pair_ratios[best]


def _build_partition_masks(points: np.ndarray, max_distance: int) -> list[np.uint64]:
    """Build masks of similar variance such that one covers at most one of any `max_distance` bits."""
    bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
    bit_skew = np.abs((points[:, None] & bits != 0).mean(axis=0) - 0.5)
    bits, n_masks = bits[np.argsort(bit_skew, kind="stable")], max_distance // 2 + 1
    return [np.bitwise_or.reduce(bits[i::n_masks]) for i in range(n_masks)]


def _split_node(
    points: np.ndarray, mask: np.uint64, max_distance: int, allow_restart: bool
) -> list[Branch]:
    """Return branches that keep every close pair together, or none if the points are too similar.

    If `mask` can't separate the points, as at the root, `allow_restart` starts trees on new masks.
    """
    sample = points[:: max(1, len(points) // _LEAF_SIZE)]
    branches, pair_ratio = _find_best_split(sample, mask)
    if pair_ratio <= _MAX_SPLIT_PAIR_RATIO:
        return branches
    splits = (
        [
            _find_best_split(sample, m)
            for m in _build_partition_masks(sample, max_distance)
        ]
        if allow_restart
        else []
    )
    if all(pair_ratio <= _MAX_RESTART_PAIR_RATIO for _, pair_ratio in splits):
        return [branch for branches, _ in splits for branch in branches]
    return []


def find_close_pairs(
    points: np.ndarray, max_distance: int, mask: np.uint64 = _ROOT.part
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of close pairs among distinct fingerprints, in bounded batches.

    Pairs may repeat. Those that differ by more than one bit under `mask` are left to other trees.
    """
    stack = [(np.arange(len(points)), mask)]
    while stack:
        indices, mask = stack.pop()
        node_points = points[indices]
        allow_restart = len(node_points) >= _MIN_RESTART_SIZE
        if len(node_points) > _LEAF_SIZE and (
            branches := _split_node(node_points, mask, max_distance, allow_restart)
        ):
            stack += [
                (indices[branch.holds(node_points)], branch.part) for branch in branches
            ]
            continue
        step = 1 + _COMPARISON_BATCH_SIZE // (1 + len(node_points))
        for start in range(0, len(node_points), step):
            distances = np.bitwise_count(
                node_points[start : start + step, None] ^ node_points[start:]
            )
            left, right = np.divmod(
                np.flatnonzero(distances <= max_distance), len(node_points) - start
            )
            if (is_ordered := left < right).any():
                yield indices[start + left[is_ordered]], indices[
                    start + right[is_ordered]
                ]


def _find_component_roots(
    size: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Map each index to the smallest index in its connected component, using union-find."""
    parent = np.arange(size)

    def find(nodes: np.ndarray) -> np.ndarray:
        roots = parent[nodes]
        while ((ancestors := parent[roots]) != roots).any():
            parent[roots] = parent[ancestors]
            roots = parent[roots]
        return roots

    for left, right in pairs:
        while len(left):
            left, right = find(left), find(right)
            left, right = left[left != right], right[left != right]
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
    return find(np.arange(size))


@dataclass(frozen=True)
class ShardTree:
    """The upper tree levels, stored as arrays with one entry per node.

    Each leaf is a shard. An oversized leaf whose fingerprints are too similar to split is
    hash-partitioned into several `groups`, and each pair of groups forms a shard.
    """

    branches: np.ndarray
    first_child: np.ndarray
    children: np.ndarray
    groups: np.ndarray

    @classmethod
    def grow(
        cls, sample: np.ndarray, samples_per_shard: int, max_distance: int
    ) -> "ShardTree":
        """Repeatedly split the largest node until none exceeds `samples_per_shard` points."""
        nodes, node_metadata = [_ROOT], [(0, 0, 1)]
        max_heap = [(-len(sample), 0, sample)]
        while max_heap and -max_heap[0][0] > samples_per_shard:
            _, node, node_points = heapq.heappop(max_heap)
            has_capacity = len(nodes) < MAX_NODES
            branches = (
                _split_node(node_points, nodes[node].part, max_distance, True)
                if has_capacity
                else []
            )
            node_metadata[node] = (
                len(nodes),
                len(branches),
                -(-len(node_points) // samples_per_shard),
            )
            for branch in branches:
                child_points = node_points[branch.holds(node_points)]
                heapq.heappush(max_heap, (-len(child_points), len(nodes), child_points))
                nodes.append(branch)
                node_metadata.append((0, 0, 1))
        return cls(np.array(nodes, np.uint64), *np.array(node_metadata).T)

    def part(self, node: int) -> np.uint64:
        return Branch(*self.branches[node]).part

    def route(self, points: np.ndarray) -> pa.RecordBatch:
        """Assign fingerprints to shards and return each non-empty shard with its members."""
        leaf_assignments = []
        nodes = np.zeros(len(points), np.int64)
        while len(points):
            n_children = self.children[nodes]
            leaf_assignments.append((nodes[n_children == 0], points[n_children == 0]))
            nodes = concat_ranges(self.first_child[nodes], n_children)
            points = np.repeat(points, n_children)
            in_branch = Branch(*self.branches[nodes].T).holds(points)
            nodes = nodes[in_branch]
            points = points[in_branch]
        nodes, points = map(np.concatenate, zip(*leaf_assignments))

        n_groups = self.groups[nodes]
        group_ids = np.repeat(fibonacci_hash(points, 32) % n_groups, n_groups)
        paired_group_ids = concat_ranges(0, n_groups)
        tiles = np.minimum(group_ids, paired_group_ids) << 32 | np.maximum(
            group_ids, paired_group_ids
        )
        nodes = np.repeat(nodes, n_groups)
        points = np.repeat(points, n_groups)

        order = np.lexsort((tiles, nodes))
        nodes, tiles = nodes[order], tiles[order]
        shard_starts = np.flatnonzero(
            np.diff(nodes, prepend=-1) | np.diff(tiles, prepend=-1)
        )
        members = build_list_array(
            points[order].view(np.int64), np.append(shard_starts, len(order))
        )
        return pa.record_batch(
            {
                "node": nodes[shard_starts],
                "tile": tiles[shard_starts],
                "members": members,
            }
        )


def _build_shard_tree(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> ShardTree:
    stride = max(
        1, shard_size // _SAMPLE_PER_SHARD, -(-fingerprints.count() // MAX_SAMPLE)
    )
    sampled_df = fingerprints.filter(
        F.pmod(F.xxhash64("fingerprint"), F.lit(stride)) == 0
    )
    sample = np.sort(sampled_df.limit(MAX_SAMPLE).toArrow()["fingerprint"].to_numpy())
    return ShardTree.grow(sample.view(np.uint64), _SAMPLE_PER_SHARD, max_distance)


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return `(fingerprint, linked)` edges with the same components as pairs within `max_distance`.

    `fingerprints` must have distinct values in the bigint column `fingerprint` and is scanned three
    times. Each shard finds all its pairs but emits at most one edge per fingerprint, so the output
    is linear in the size of a near-duplicate cluster. Shards hold about `shard_size` fingerprints,
    or 1/2000 of the total if that is larger.
    """
    sc = fingerprints.sparkSession.sparkContext
    fingerprints = fingerprints.select("fingerprint")
    broadcast_tree = sc.broadcast(
        _build_shard_tree(fingerprints, max_distance, shard_size)
    )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield broadcast_tree.value.route(
                batch["fingerprint"].to_numpy().view(np.uint64)
            )

    def search_shard(shard: pa.Table) -> pa.Table:
        points = np.sort(shard["members"].combine_chunks().flatten().to_numpy())
        mask = broadcast_tree.value.part(shard["node"][0].as_py())
        roots = points[
            _find_component_roots(
                len(points),
                find_close_pairs(points.view(np.uint64), max_distance, mask),
            )
        ]
        return pa.table(
            {"fingerprint": points[roots != points], "linked": roots[roots != points]}
        )

    # Shards are small but compute-heavy, so AQE must not coalesce their partitions.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        fingerprints.mapInArrow(
            assign_shards, "node long, tile long, members array<long>"
        )
        .repartition(n_partitions, "node", "tile")
        .groupBy("node", "tile")
        .applyInArrow(search_shard, "fingerprint long, linked long")
    )
