"""Test SimHash, vantage-point tree search and near-duplicate grouping against brute force."""

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from pricetrail.llm import queries
from pricetrail.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from pricetrail.llm.vantage_trees import ShardTree, find_close_pairs, find_hamming_edges
from tests.llm.texts import (
    assert_same_rows,
    write_data_dir,
    documents,
    build_edge_case_rows,
    generate_prose,
    table,
)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(1, len(words) - 3)) if words else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in starts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_close_pairs(
    points: np.ndarray, max_distance: int
) -> set[tuple[int, int]]:
    is_close = np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
    return set(zip(*map(np.ndarray.tolist, np.nonzero(is_close))))


def label_components(num_nodes: int, edges) -> list[int]:
    src, dst = np.array(list(edges), int).reshape(-1, 2).T
    labels = np.arange(num_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        np.minimum.at(labels, dst, labels[src])
    return labels.tolist()


def make_mixed_points() -> np.ndarray:
    """Generate random points, neighbours at Hamming distance 1 to 6, and a dense cluster."""
    rng = np.random.default_rng(1)
    base_points = rng.integers(0, 2**64, 2_500, np.uint64)
    flip_masks = [
        sum(1 << int(b) for b in rng.permutation(64)[: 1 + n % 6]) for n in range(1_800)
    ]
    cluster = base_points[0] ^ rng.integers(0, 2**9, 600, np.uint64)
    return np.unique(
        np.concatenate(
            [base_points, base_points[:1_800] ^ np.uint64(flip_masks), cluster]
        )
    )


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 6])
def test_close_pairs_match_brute_force(distance):
    points = make_mixed_points()
    actual = {
        p
        for a, b in find_close_pairs(points, distance)
        for p in zip(a.tolist(), b.tolist())
    }
    assert actual == brute_force_close_pairs(points, distance)


@pytest.mark.parametrize(
    "points", [make_mixed_points(), np.arange(1_024, dtype=np.uint64)]
)
def test_shards_are_bounded_and_colocate_all_close_pairs(points):
    shards = ShardTree.grow(points[::3], 100, 4).route(points)["members"]
    colocated = np.zeros((len(points),) * 2, bool)
    for members in shards:
        indices = np.searchsorted(points, members.values.to_numpy().view(np.uint64))
        colocated[np.ix_(indices, indices)] = True
    assert max(map(len, shards)) < 700
    assert all(colocated[pair] for pair in brute_force_close_pairs(points, 4))


def test_sharded_edges_preserve_connected_components(spark):
    points = make_mixed_points()
    df = spark.createDataFrame(pa.table({"fingerprint": points.view(np.int64)}))
    edges = find_hamming_edges(df, 4, shard_size=400).distinct().toArrow()
    endpoints = [
        np.searchsorted(points, column.to_numpy().view(np.uint64))
        for column in edges.columns
    ]
    pairs = brute_force_close_pairs(points, 4)
    assert label_components(len(points), zip(*endpoints)) == label_components(
        len(points), pairs
    )
    assert len(edges) < len(pairs) / 4


def test_grouping_and_deduplication_match_brute_force(spark, tmp_path):
    long_text = generate_prose(5, 1_500)
    rows = build_edge_case_rows(
        long_text,
        long_text.upper(),
        long_text + " more",
        "first " + long_text,
        generate_prose(2),
        generate_prose(6),
    )
    fingerprints = np.array([reference_simhash(text) for _, text in rows], np.uint64)
    groups = label_components(len(rows), brute_force_close_pairs(fingerprints, 4))
    min_doc_ids = {
        group: min(
            row[0]
            for row, row_group in zip(rows, groups)
            if row_group == group and row[0] is not None
        )
        for group in groups
    }
    assert len(min_doc_ids) < len(set(fingerprints))

    result = queries.simhash_components(
        spark, write_data_dir(tmp_path, documents=table(rows))
    )
    expected = [
        (row[0], f"{h:016x}", min_doc_ids[group])
        for row, h, group in zip(rows, fingerprints, groups)
    ]
    assert_same_rows(result, expected)

    null_id_rows = [(None, generate_prose(9))] * 2
    deduped_df = drop_near_duplicates(
        documents(spark, rows + null_id_rows, "fingerprint", "_member", "root")
    )
    assert deduped_df.columns == ["doc_id", "text", "fingerprint", "_member", "root"]
    expected_deduped = [(doc_id, "mine") for doc_id in [*min_doc_ids.values(), None]]
    assert_same_rows(deduped_df.select("doc_id", "_member"), expected_deduped)


def test_empty_input_returns_no_groups(spark):
    assert (
        find_near_duplicate_groups(documents(spark, [], "component_id")).collect() == []
    )
