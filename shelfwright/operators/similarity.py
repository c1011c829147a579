"""Exact similarity join of word sets, using signatures to avoid an all-pairs comparison."""

import json
import math
from bisect import bisect_left
from fractions import Fraction
from functools import partial
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_min,
    array_union,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from shelfwright.operators.joins import lookup
from shelfwright.runtime.partitions import repartition_without_coalescing
from shelfwright.runtime.scratch import checkpoint

# A set is short if it has few enough words, and may drop few enough, to enumerate its subsets.
MAX_SHORT_WORDS, MAX_DROPPED_WORDS = 20, 2
# A long set uses the longest signatures, up to the maximum, that fit the per-word signature budget.
MAX_SIGNATURE_WORDS, SIGNATURES_PER_WORD = 4, 16


def jaccard_similarity_join(
    df: DataFrame, threshold: Fraction, tile_size: int = 512
) -> DataFrame:
    """Return all pairs `id_a` < `id_b` whose Jaccard `similarity` is at least the threshold.

    `df` must have a unique `id` and `words`, a sorted, non-empty array of distinct strings without
    spaces. Identical sets are deduplicated before comparison and expanded to their ids afterwards.
    """
    members = checkpoint(
        repartition_without_coalescing(
            df.select("id", array_join("words", " ").alias("set")), "id"
        )
    )
    distinct_sets = members.groupBy("set").agg(
        ceil(count("*") / tile_size).alias("tiles")
    )
    distinct_sets = checkpoint(repartition_without_coalescing(distinct_sets, "set"))
    word_sets = distinct_sets.select(
        struct("set", "tiles").alias("entry"), split("set", " ").alias("words")
    )
    word_sets = word_sets.withColumn("size", F.size("words"))
    pairs = word_sets.select(col("entry").alias("a"), col("entry").alias("b"))
    if threshold < 1:
        min_long_size = math.ceil((MAX_DROPPED_WORDS + 1) / (1 - threshold))
        max_short_size = min(min_long_size - 1, MAX_SHORT_WORDS)
        pairs = pairs.union(
            _find_pairs_by_subsets(word_sets, threshold, max_short_size)
        )
        pairs = pairs.union(
            find_prefix_filter_candidates(word_sets, threshold, max_short_size)
        )
    words_a = split("a.set", " ")
    words_b = split("b.set", " ")
    overlap = F.size(array_intersect(words_a, words_b))
    union_size = F.size(array_union(words_a, words_b))
    similar_pairs = pairs.filter(
        overlap * threshold.denominator >= union_size * threshold.numerator
    )
    return _expand_to_id_pairs(
        similar_pairs.withColumn("similarity", overlap / union_size),
        lookup(members, distinct_sets, "set"),
    )


def _find_pairs_by_subsets(
    word_sets: DataFrame, threshold: Fraction, max_short_size: int
) -> DataFrame:
    """Find pairs of short sets by joining on shared subsets. Every match meets the threshold."""
    subset_specs = [[] for _ in range(max_short_size + 1)]
    for size, other_size in product(range(1, max_short_size + 1), repeat=2):
        min_overlap = math.ceil(threshold * (size + other_size) / (1 + threshold))
        if min_overlap <= min(size, other_size) and min_overlap < max(size, other_size):
            for indices in combinations(range(size), min_overlap):
                subset_specs[size].append({"partner": other_size, "kept": indices})
    specs_schema = "array<array<struct<partner: int, kept: array<int>>>>"
    specs_by_size = from_json(lit(json.dumps(subset_specs)), specs_schema)
    subset_hash = xxhash64(transform("kept", lambda index: col("words")[index]))
    signatures = word_sets.select("*", inline(get(specs_by_size, "size"))).select(
        "entry", subset_hash.alias("subset"), "size", "partner"
    )
    left_df = signatures.toDF("a", "subset", "size_a", "size_b")
    right_df = signatures.toDF("b", "subset", "size_b", "size_a")
    matches = left_df.join(right_df.hint("merge"), ["subset", "size_a", "size_b"])
    return matches.filter(col("a") < col("b")).select("a", "b").distinct()


def find_prefix_filter_candidates(
    word_sets: DataFrame, threshold: Fraction, max_short_size: int
) -> DataFrame:
    """Find candidate pairs `a`, `b` of `entry` values where either `size` exceeds `max_short_size`.

    At most a fraction `1 - threshold` of the larger set's `words` can be missing from the other
    set, and only about half that for the smaller set (Xiao et al., "Efficient Similarity Joins for
    Near Duplicate Detection", 2008). With words sorted rarest first, the first k shared words thus
    fall within a prefix of that many words plus k. Sets are joined on k-word signatures from their
    prefixes, which rarely match by chance even if all their words are common.
    """
    eligible_sets = word_sets.filter(
        col("size") >= math.ceil(threshold * (max_short_size + 1))
    )
    eligible_sets = eligible_sets.withColumn(
        "name", unhex(sha2(array_join("words", " "), 256))
    )
    occurrences = eligible_sets.select("name", "size", explode("words").alias("word"))
    word_counts = occurrences.groupBy("word").agg(count("*").alias("uses"))
    words_by_frequency = sort_array(collect_list(struct("uses", "word")))["word"]
    ranked_df = (
        lookup(occurrences, word_counts, "word")
        .groupBy("size", "name")
        .agg(words_by_frequency.alias("words"))
    )

    def scale_size(fraction: Fraction) -> Column:
        return floor(col("size") * fraction.numerator / fraction.denominator).cast(
            "int"
        )

    def get_signature_length(size: Column) -> Column:
        size_limits = _max_set_sizes(
            threshold, math.ceil(threshold * (max_short_size + 1))
        )
        return sum(((size <= limit).cast("int") for limit in size_limits), lit(1))

    # The larger set determines k, so the smaller set emits signatures for each k a match could use.
    own_k = get_signature_length(col("size"))
    min_k = get_signature_length(scale_size(1 / threshold))
    smaller_df = ranked_df.withColumn("k", explode(sequence(min_k, own_k)))
    smaller_df = _build_prefix_signatures(
        smaller_df, scale_size((1 - threshold) / (1 + threshold)), "smaller"
    )
    larger_df = ranked_df.filter(col("size") > max_short_size).withColumn("k", own_k)
    larger_df = _build_prefix_signatures(larger_df, scale_size(1 - threshold), "larger")
    min_size = col("larger.size") * threshold.numerator / threshold.denominator
    pairs = lookup(smaller_df, larger_df, "signature", "inner").filter(
        col("smaller") < col("larger")
    )
    pairs = pairs.filter(col("smaller.size") >= min_size)
    pairs = (
        pairs.select("smaller.name", "larger.name").toDF("name_a", "name_b").distinct()
    )
    for side in ("a", "b"):
        entries = eligible_sets.select("name", "entry").toDF(f"name_{side}", side)
        pairs = lookup(pairs, entries, f"name_{side}", "inner")
    return pairs.select("a", "b")


def _max_set_sizes(threshold: Fraction, min_overlap: int) -> list[int]:
    """Return the largest set size within the signature budget for signatures of 2, 3, ... words."""

    def exceeds_budget(size: int, k: int) -> bool:
        return (
            math.comb(math.floor(size * (1 - threshold)) + k, k)
            > SIGNATURES_PER_WORD * size
        )

    signature_lengths = range(2, min(MAX_SIGNATURE_WORDS, min_overlap) + 1)
    return [
        bisect_left(range(2**31), True, key=partial(exceeds_budget, k=k)) - 1
        for k in signature_lengths
    ]


def _build_prefix_signatures(
    ranked_df: DataFrame, max_unmatched: Column, side: str
) -> DataFrame:
    """Hash every `k`-word combination from the first `max_unmatched + k` of each row's `words`."""
    df = ranked_df.withColumns({"place": lit(-1), "signature": col("k").cast("long")})
    for num_chosen in range(MAX_SIGNATURE_WORDS):
        next_indices = sequence(col("place") + 1, max_unmatched + num_chosen)
        indices = when(col("k") > num_chosen, next_indices).otherwise(array("place"))
        df = df.withColumn("place", explode(indices))
        df = df.withColumn("signature", xxhash64("signature", get("words", "place")))
    return df.select(struct("size", "name").alias(side), "signature")


def _expand_to_id_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand set pairs to id pairs, hashing ids into tiles to spread frequent sets across tasks."""
    tile = pmod(xxhash64("id"), col("tiles")).alias("tile")
    tiles = members.groupBy("set", tile).agg(collect_list("id").alias("ids"))
    for side in ("a", "b"):
        tile_indices = explode(sequence(lit(0), col(f"{side}.tiles") - 1))
        pairs = pairs.select("*", f"{side}.set", tile_indices.alias("tile"))
        pairs = pairs.join(
            tiles.withColumnRenamed("ids", f"ids_{side}"), ["set", "tile"]
        )
        pairs = pairs.drop("set", "tile")
    return (
        repartition_without_coalescing(pairs, array_min("ids_a"), array_min("ids_b"))
        .select("ids_b", "similarity", explode("ids_a").alias("one"))
        .select("one", "similarity", explode("ids_b").alias("other"))
        .filter((col("similarity") < 1) | (col("one") < col("other")))
        .select(
            least("one", "other").alias("id_a"),
            greatest("one", "other").alias("id_b"),
            "similarity",
        )
    )
