"""Exact Jaccard similarity joins on word sets, without an all-pairs comparison.

Candidates come from prefix filtering (Chaudhuri et al., 2006; Xiao et al., 2008). With words sorted
by ascending frequency, two sets that share k words must share one in their prefixes, which exclude
the last k - 1 words. Since k depends on both set sizes, the sizes are part of the join key, so
frequent words are used only when a set has no rarer ones. No qualifying pair is missed.

The intersection of two sets lies in their suffixes (the `tail` column) from the first shared word.
Name variants that differ only in a rare word, such as a model code, have the same suffix. Unless all
pairs are needed, one set represents each suffix and size, which avoids comparing variants pairwise.

Inputs have a `word_set` in the column `words`, and results identify sets by their `set_id`. Empty
sets match nothing.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.text import words
from pricetrail.operators.joins import join_null_safe, tiled_join, add_group_aggregates
from pricetrail.operators.ordered import first_per_group
from pricetrail.sources.workspace import materialize

# Sets below this size are bucketed by exact size, larger ones by power of two.
_EXACT_SIZES = 16


def word_set(text: Column) -> Column:
    """Return the distinct words of `text` as a sorted array."""
    return F.sort_array(words(text))


def set_id(sorted_words: Column) -> Column:
    """Hash a `word_set` to a compact id, so that duplicate sets are compared only once."""
    return F.unhex(F.md5(F.array_join(sorted_words, " ")))


def find_similar_sets(df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return `(left_set, right_set, similarity)` for all set pairs at or above `threshold`.

    Each unordered pair appears once, and each set is also paired with itself.
    """
    sets_df = _sort_words_by_frequency(df, None)
    matches_df = _find_similar_suffixes(
        _explode_suffixes(sets_df, threshold), sets_df, threshold, one_sided=True
    )
    matches_by_pair = matches_df.filter("left_set <= right_set").groupBy(
        "left_set", "right_set"
    )
    return matches_by_pair.agg(F.max("similarity").alias("similarity"))


def find_similar_families(
    left: DataFrame, right: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs in factored form, as one `(set, family)` DataFrame per side.

    A family groups right sets with the same suffix. Two sets match if and only if they share a family.
    """
    sets_df = _sort_words_by_frequency(left, right.withColumn("label", F.lit("")))
    suffixes_df = _explode_suffixes(sets_df, threshold)
    matches_df = _find_similar_suffixes(
        _deduplicate_suffixes(suffixes_df), sets_df, threshold, one_sided=False
    )
    families_df = materialize(matches_df.selectExpr("tail", "right_tail AS family"))
    return (
        suffixes_df.filter("is_left").join(families_df, "tail").select("set", "family"),
        suffixes_df.filter("NOT is_left").selectExpr("set", "tail AS family"),
    )


def find_best_matches(
    left: DataFrame, right: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return `(set, label, similarity)` for each left set's best match at or above `threshold`.

    `right` identifies its sets by the string column `label`. Ties go to the smallest label.
    """
    sets_df = _sort_words_by_frequency(left, right)
    suffixes_df = _explode_suffixes(sets_df, threshold)
    matches_df = _find_similar_suffixes(
        _deduplicate_suffixes(suffixes_df), sets_df, threshold, one_sided=False
    )
    match_order = [F.desc("similarity"), F.asc("label")]
    best_per_suffix_df = first_per_group(
        matches_df.select("tail", "label", "similarity"), ["tail"], match_order
    )
    candidates_df = (
        suffixes_df.filter("is_left")
        .select("set", "tail")
        .join(materialize(best_per_suffix_df), "tail")
    )
    return first_per_group(candidates_df.drop("tail"), ["set"], match_order)


def find_connecting_edges(df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a reduced edge list with the same connected components as `find_similar_sets`."""
    sets_df = _sort_words_by_frequency(df, None)
    suffixes_df = _explode_suffixes(sets_df, threshold)
    matches_df = materialize(
        _find_similar_suffixes(
            _deduplicate_suffixes(suffixes_df), sets_df, threshold, one_sided=True
        )
    )
    matched_suffixes_df = materialize(matches_df.select("tail", "left_set").distinct())
    representative_edges_df = suffixes_df.join(matched_suffixes_df, "tail").select(
        "left_set", "set"
    )
    return matches_df.select("left_set", "right_set").union(representative_edges_df)


def _sort_words_by_frequency(left: DataFrame, right: DataFrame | None) -> DataFrame:
    """Deduplicate each side's sets and sort their words by ascending frequency across both sides."""
    tagged_df = left.selectExpr("true AS is_left", "words", "'' AS label")
    if right is not None:
        tagged_df = tagged_df.union(right.selectExpr("false", "words", "label"))
    exploded_df = (
        tagged_df.groupBy("is_left", "words")
        .agg(F.min("label").alias("label"))
        .withColumn("set", set_id(F.col("words")))
        .selectExpr(
            "is_left", "set", "label", "posexplode_outer(words) AS (place, word)"
        )
        .withColumn("label", F.expr("IF(place = 0, label, NULL)"))
    )
    frequencies_df = add_group_aggregates(
        exploded_df, ["word"], F.count("*").alias("uses")
    )
    sorted_words = F.expr("sort_array(collect_list(struct(uses, word))).word AS words")
    label = F.max("label").alias("label")
    return materialize(
        frequencies_df.groupBy("is_left", "set").agg(sorted_words, label)
    )


def _ceiling_sql(count_sql: str, ratio: Fraction) -> str:
    return f"int(ceil(({count_sql}) * {ratio.numerator} / {ratio.denominator}))"


def _explode_suffixes(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Explode each set into one suffix per word that could be its first overlap with a similar set."""
    start_positions_sql = (
        f"sequence(1, size(words) - {_ceiling_sql('size(words)', threshold)} + 1)"
    )
    return sets_df.selectExpr(
        "*", "size(words) AS size", f"explode({start_positions_sql}) AS start"
    ).selectExpr(
        "* EXCEPT (words)",
        "words[start - 1] AS word",
        "unhex(md5(concat_ws(' ', size, slice(words, start, size)))) AS tail",
    )


def _deduplicate_suffixes(suffixes_df: DataFrame) -> DataFrame:
    order = [F.asc("label"), F.asc("set")]
    return materialize(
        first_per_group(suffixes_df, ["is_left", "tail"], order).drop("label")
    )


def _size_class_sql(size: str) -> str:
    """Return SQL for the lower bound of the size class that contains `size`."""
    return f"IF({size} < {_EXACT_SIZES}, {size}, shiftleft(1, length(bin({size})) - 1))"


def _build_join_keys(
    suffixes_df: DataFrame, side: str, other_side: str, threshold: Fraction
) -> DataFrame:
    """Build a join key for each size class that a suffix is long enough to match."""
    min_size_sql = _ceiling_sql("size", threshold)
    sizes_sql = f"sequence({min_size_sql}, int(size * {threshold.denominator} div {threshold.numerator}))"
    size_classes_sql = (
        f"array_distinct(transform({sizes_sql}, n -> {_size_class_sql('n')}))"
    )
    combined_size_sql = f"size + greatest({other_side}_class, {min_size_sql})"
    return (
        suffixes_df.selectExpr(
            "*",
            f"{_size_class_sql('size')} AS {side}_class",
            f"explode({size_classes_sql}) AS {other_side}_class",
        )
        .filter(
            f"size - start + 1 >= {_ceiling_sql(combined_size_sql, threshold / (1 + threshold))}"
        )
        .selectExpr(
            "xxhash64(word, left_class, right_class) AS signature",
            *(f"{name} AS {side}_{name}" for name in ("set", "start", "tail")),
        )
    )


def _find_similar_suffixes(
    suffixes_df: DataFrame, sets_df: DataFrame, threshold: Fraction, one_sided: bool
) -> DataFrame:
    """Find suffix pairs that start with the same word and whose overlap alone meets `threshold`.

    `similarity` counts only words shared by the suffixes, so it is exact at the pair's first shared
    word and an underestimate at later ones. `tail` is the left suffix; `label` is the right set's.
    """
    is_right = "true" if one_sided else "NOT is_left"
    candidates_df = tiled_join(
        _build_join_keys(suffixes_df.filter("is_left"), "left", "right", threshold),
        _build_join_keys(suffixes_df.filter(is_right), "right", "left", threshold),
        ["signature"],
    )
    left = sets_df.filter("is_left").selectExpr(
        "set AS left_set", "words AS left_words"
    )
    right = sets_df.filter(is_right).selectExpr(
        "set AS right_set", "words AS right_words", "label"
    )
    intersection_size_sql = "size(array_intersect(slice(left_words, left_start, size(left_words)), right_words))"
    union_size_sql = "(size(left_words) + size(right_words) - shared)"
    return (
        join_null_safe(candidates_df.join(left, "left_set"), right, ["right_set"])
        .withColumn("shared", F.expr(intersection_size_sql))
        .filter(
            f"shared * {threshold.denominator} >= {union_size_sql} * {threshold.numerator}"
        )
        .selectExpr(
            "left_set",
            "right_set",
            "left_tail AS tail",
            "right_tail",
            "label",
            f"shared / {union_size_sql} AS similarity",
        )
    )
