"""Tests comparing the skew-resistant operators with naive single-machine implementations."""

import random
import statistics
from fractions import Fraction
from itertools import (
    accumulate,
    combinations_with_replacement,
    groupby,
    pairwise,
    product,
)

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pricetrail.operators import ordered
from pricetrail.operators.components import find_connected_components
from pricetrail.operators.joins import tiled_join
from pricetrail.operators.medians import compute_median_bounds
from pricetrail.operators.similarity import (
    find_best_matches,
    find_connecting_edges,
    set_id,
    find_similar_families,
    find_similar_sets,
)
from pricetrail.session import with_defaults
from pricetrail.sources.sorted_files import write_sorted
from tests.comparing import assert_rows, collect_rows


@pytest.fixture(scope="module")
def groups():
    """Return sorted rows for a hot, a null and a single-row key, each ending in a null `place`."""
    rng = random.Random(5)
    sizes = {"hot": 300, None: 40, "single": 0}
    return {
        key: [
            (key, position, rng.choice([None, "a", "a", "a", "b"]), rng.randrange(4))
            for position in [*sorted(rng.sample(range(600), size)), None]
        ]
        for key, size in sizes.items()
    }


def build_chunked_inputs(spark, groups, chunk_width):
    df = spark.createDataFrame(
        sum(groups.values(), []), "k string, place int, v string, w int"
    )
    return (
        df.repartition(5),
        ["k"],
        [F.expr(f"place div {chunk_width}")],
        ordered.asc_nulls_last("place"),
    )


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_running_totals(spark, groups, width):
    expected = [
        (*row, running_total, sum(group_row[3] for group_row in rows))
        for rows in groups.values()
        for row, running_total in zip(
            rows, accumulate(row[3] for row in rows), strict=True
        )
    ]
    assert_rows(
        ordered.add_running_total(
            *build_chunked_inputs(spark, groups, width), F.col("w")
        ),
        expected,
    )


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_run_number_increments_when_value_changes(spark, groups, width):
    expected = [
        (*row, run_number)
        for rows in groups.values()
        for run_number, (_, run) in enumerate(
            groupby(rows, key=lambda row: row[2]), start=1
        )
        for row in run
    ]
    assert_rows(
        ordered.add_run_number(*build_chunked_inputs(spark, groups, width), "v", "run"),
        expected,
    )


def test_median_bounds(spark):
    rng = random.Random(1)
    amounts = {
        size: [rng.randrange(-8, 40) / 4 for _ in range(size)] for size in range(1, 40)
    }
    rows = [
        (key, amount) for key, values in amounts.items() for amount in [*values, None]
    ]
    assert_rows(
        compute_median_bounds(
            spark.createDataFrame(rows, "k int, amount double"), ["k"], "amount"
        ),
        [
            (k, statistics.median_low(v), statistics.median_high(v))
            for k, v in amounts.items()
        ],
    )


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(2).sample(range(200), 200)
    components = [chain, [999, *range(300, 400)], [500, 501, 502]]
    edges = [
        *pairwise(chain),
        *((999, n) for n in components[1]),
        (500, 501),
        (501, 502),
        (502, 500),
    ]
    roots_df = find_connected_components(
        spark.createDataFrame(edges * 2, "a int, b int")
    )
    assert_rows(
        roots_df,
        [
            (node, min(nodes))
            for nodes in components
            for node in nodes
            if node != min(nodes)
        ],
    )


def test_tiled_join_distributes_hot_key_and_matches_inner_join(spark):
    left_df = spark.range(300).selectExpr("IF(id < 200, 0, id) AS k", "id AS a")
    right_df = spark.range(100, 400).selectExpr("IF(id < 250, 0, id) AS k", "id AS b")
    joined_df = tiled_join(left_df, right_df, ["k"], tile_rows=20)
    assert_rows(joined_df, left_df.join(right_df, "k"))
    partition_sizes = [
        n for _, n in collect_rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 2


def generate_edited_word_sets(seed):
    """Generate word sets, from empty to large, by randomly editing shared base sets."""
    rng = random.Random(seed)
    vocabulary = [f"w{n}" for n in range(150)]
    sizes = (0, 1, 3, 5, 9, 15, 17, 31, 70)
    base_sets = [random.Random(size).sample(vocabulary, size) for size in sizes]
    word_sets = {
        frozenset(rng.sample(words, rng.randint(len(words) // 2, len(words))))
        | frozenset(rng.sample(vocabulary[:12], rng.randrange(3)))
        for words in base_sets * 25
    }
    return [sorted(words) for words in word_sets]


def build_word_set_df(spark, word_sets):
    df = spark.createDataFrame([(words,) for words in word_sets], "words array<string>")
    return df.withColumns(
        {"set": set_id(F.col("words")), "label": F.array_join("words", " ")}
    )


def get_similar_pairs(pairs, threshold):
    """Yield `(left id, right id, right label, similarity)` for pairs meeting the Jaccard threshold.

    Each pair holds two rows from `build_word_set_df`.
    """
    for (left_words, left_id, _), (right_words, right_id, label) in pairs:
        similarity = Fraction(
            len({*left_words} & {*right_words}), len({*left_words, *right_words}) or 1
        )
        if similarity >= threshold:
            yield left_id, right_id, label, float(similarity)


def test_similar_families_and_best_matches_agree_with_brute_force(spark):
    left_df, right_df = (
        build_word_set_df(spark, generate_edited_word_sets(seed)) for seed in (1, 2)
    )
    threshold = Fraction(3, 5)
    pairs = list(
        get_similar_pairs(
            product(collect_rows(left_df), collect_rows(right_df)), threshold
        )
    )
    assert len(pairs) > 200
    left_families_df, right_families_df = find_similar_families(
        left_df, right_df, threshold
    )
    expanded_df = left_families_df.join(
        right_families_df.toDF("other", "family"), "family"
    ).drop("family")
    assert_rows(expanded_df.distinct(), [pair[:2] for pair in pairs])
    pairs_worst_first = sorted(
        pairs, key=lambda pair: (-pair[3], pair[2]), reverse=True
    )
    best_matches = {
        a: (a, label, similarity) for a, _, label, similarity in pairs_worst_first
    }
    assert_rows(find_best_matches(left_df, right_df, threshold), best_matches.values())


def test_similarity_self_join_agrees_with_brute_force(spark):
    sets_df = build_word_set_df(spark, generate_edited_word_sets(1))
    threshold = Fraction(4, 5)
    similar_pairs = get_similar_pairs(
        combinations_with_replacement(collect_rows(sets_df), 2), threshold
    )
    expected = [
        (min(a, b), max(a, b), similarity) for a, b, _, similarity in similar_pairs
    ]
    assert len(expected) > 200
    pairs_df = find_similar_sets(sets_df, threshold)
    assert_rows(pairs_df, expected)
    assert_rows(
        find_connected_components(find_connecting_edges(sets_df, threshold)),
        find_connected_components(pairs_df.drop("similarity")),
    )


def test_near_duplicates_do_not_cause_pair_explosion(spark):
    common_words = "'a', 'b', 'c', 'd', 'e', 'f', 'g', 'h', 'i'"
    variants_df = spark.range(20_000).selectExpr(
        f"array({common_words}, concat('x', id)) AS words",
        "concat('x', id) AS label",
        "id",
    )
    matches_df = find_best_matches(
        variants_df, variants_df.filter("id % 2 = 1"), Fraction(3, 5)
    )
    assert_rows(
        matches_df.groupBy("similarity").agg(F.count("*"), F.count_distinct("label")),
        [(1.0, 10_000, 10_000), (9 / 11, 10_000, 1)],
    )
    assert find_connecting_edges(variants_df, Fraction(4, 5)).count() < 4 * 20_000


def test_write_sorted_preserves_global_order_by_file_name(spark, tmp_path):
    df = spark.range(5000).selectExpr("nullif(id * 7919 % 5000, 17) AS n")
    with with_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = write_sorted(
            df, [F.desc_nulls_last("n")], f"{tmp_path}/out", "place"
        )
    expected_order = [*(n for n in range(4999, -1, -1) if n != 17), None]
    files = sorted(tmp_path.glob("out/*.parquet"))
    assert len(files) > 1
    assert [
        n for file in files for n in pq.read_table(file)["n"].to_pylist()
    ] == expected_order
    assert_rows(
        numbered_df,
        [(n, row_number) for row_number, n in enumerate(expected_order, start=1)],
    )
