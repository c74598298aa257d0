"""Co-occurrence scores for members that share groups, such as products in baskets or buyers of products.

The input is a table of entries (`member`, `group`, `weight`), one per member and group, with positive
integer weights. A pair's `score` sums the product of its two weights over the groups it shares.
Pairs are listed once, as `first` < `second`.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    log2,
    pmod,
    reverse,
    sequence,
    when,
    xxhash64,
)

from cartload.functions.arithmetic import zero_if_null
from cartload.operators.joins import balanced_join, union_by_name
from cartload.operators.ranking import top_per_group
from cartload.sources.scratch import materialize

PAIR_COLUMNS = ["first", "second"]

# Groups with more candidate members than this are pruned by score bounds instead of fully self-joined.
LARGE_GROUP_THRESHOLD = 64

# Approximate number of a group's members per tile (salted join key) in the self-join.
TILE_SIZE = 256


def top_pairs(
    entries: DataFrame,
    k: int,
    at_least: int = 1,
    large_group_threshold: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Return the exact top `k` pairs with a score of `at_least` or more, breaking ties by id.

    Nearly all pairs are pruned without being generated, as in all-pairs similarity search (Bayardo
    et al., 2007). The few highest-potential members of each group give a lower bound on the `k`-th
    best score. Members whose upper bound falls below it are filtered out, and only the remaining
    candidates are compared.
    """
    entries = materialize(entries, "pair-entries")
    upper_bounds = (
        _filter_multi_member_groups(entries)
        .groupBy("member")
        .agg(F.sum("ceiling").alias("potential"))
    )
    bounded_entries = materialize(
        balanced_join(entries, upper_bounds, "member"), "rated-entries"
    )
    min_score = max(at_least, _compute_score_lower_bound(bounded_entries, k))
    candidates = materialize(
        _filter_multi_member_groups(
            bounded_entries.filter(col("potential") >= min_score)
        ),
        "contenders",
    )

    is_large_group = col("size") > large_group_threshold
    scores = _sum_pair_scores(_generate_group_pairs(candidates.filter(~is_large_group)))
    large_groups = candidates.filter(is_large_group)
    if not large_groups.isEmpty():
        scores = _add_large_group_scores(
            union_by_name(
                [scores, _find_large_group_candidates(large_groups, min_score, k)]
            ),
            large_groups,
            min_score,
        )
    return (
        scores.filter(col("score") >= min_score)
        .orderBy(desc("score"), *PAIR_COLUMNS)
        .limit(k)
    )


def score_all_pairs(entries: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Score every pair that shares a group, for callers that need the full pair table.

    Large groups are salted into tiles, each with its own join key, to spread the work across tasks.
    """
    large_group_sizes = (
        entries.groupBy("group").count().filter(col("count") > tile_size)
    )
    sized_entries = balanced_join(entries, large_group_sizes, "group", "left")
    num_tiles = coalesce(ceil(col("count") / tile_size), lit(1))
    replicated = sized_entries.withColumn(
        "tile", explode(sequence(lit(0), num_tiles - 1))
    )
    salted = sized_entries.withColumn("tile", pmod(xxhash64("member"), num_tiles))
    return _sum_pair_scores(_join_pairs(replicated, salted, ["group", "tile"]))


def _filter_multi_member_groups(entries: DataFrame) -> DataFrame:
    """Keep entries of multi-member groups, adding the group's `size` and the entry's `ceiling`.

    `ceiling` is an upper bound on the entry's contribution to the score of any pair.
    """
    group_stats = (
        entries.groupBy("group")
        .agg(count("*").alias("size"), F.max("weight").alias("heaviest"))
        .filter(col("size") > 1)
    )
    upper_bound = col("weight") * col("heaviest")
    return balanced_join(entries, group_stats, "group").select(
        "member", "group", "weight", "size", upper_bound.alias("ceiling")
    )


def _compute_score_lower_bound(bounded_entries: DataFrame, k: int) -> int:
    """Return a lower bound on the `k`-th best score from partial scores, or 0 if there are too few."""
    members_per_group = math.isqrt(2 * k) + 2
    top_members = top_per_group(
        bounded_entries, ["group"], [desc("potential"), "member"], members_per_group
    )
    top_scores = (
        _sum_pair_scores(_generate_group_pairs(top_members))
        .orderBy(desc("score"))
        .limit(k)
    )
    pair_count, min_score = top_scores.agg(count("*"), F.min("score")).first()
    return min_score if pair_count == k else 0


def _find_large_group_candidates(
    large_groups: DataFrame, min_score: int, k: int
) -> DataFrame:
    """Return pairs that could reach the top `k` through large groups alone, with their score set to 0.

    Groups are bucketed into tiers by size, and a pair is found in the lowest tier that it shares.
    Its whole score then comes from that tier and above, so a member is kept in a tier only if its
    upper bound over those tiers reaches `min_score`. This prunes the largest groups. Members with
    identical entries in those tiers are interchangeable, and since ties go to the lowest ids, only
    the first `k + 1` of them are needed.
    """
    tiered = large_groups.withColumn("tier", floor(log2("size")))
    cumulative_window = Window.partitionBy("member").orderBy(desc("tier"))
    fingerprint = bit_xor(xxhash64("group", "weight"))
    eligible_tiers = (
        tiered.groupBy("member", "tier")
        .agg(F.sum("ceiling").alias("reach"), fingerprint.alias("fingerprint"))
        .withColumn("reach", F.sum("reach").over(cumulative_window))
        .withColumn("fingerprint", bit_xor("fingerprint").over(cumulative_window))
        .filter(col("reach") >= min_score)
    )
    eligible_entries = balanced_join(tiered, eligible_tiers, ["member", "tier"])
    representatives = top_per_group(
        eligible_entries, ["group", "reach", "fingerprint"], ["member"], k + 1
    )
    representatives = materialize(
        representatives.select("member", "group", "weight"), "crowd-delegates"
    )
    return score_all_pairs(representatives).withColumn("score", lit(0))


def _add_large_group_scores(
    candidates: DataFrame, large_groups: DataFrame, min_score: int
) -> DataFrame:
    """Add large-group contributions to the scores of candidate pairs that could reach `min_score`."""
    upper_bounds = large_groups.groupBy("member").agg(F.sum("ceiling"))
    candidates = _sum_pair_scores(candidates)
    for side in PAIR_COLUMNS:
        candidates = balanced_join(
            candidates, upper_bounds.toDF(side, f"{side}_reach"), side, "left"
        )
    first_bound = zero_if_null("first_reach")
    second_bound = zero_if_null("second_reach")
    viable_pairs = materialize(
        candidates.filter(col("score") + least(first_bound, second_bound) >= min_score),
        "viable-pairs",
    )
    # Expand the groups of the member with the smaller bound, then look up the other member in each.
    pair = array(*PAIR_COLUMNS)
    ordered_pair = when(first_bound <= second_bound, pair).otherwise(reverse(pair))
    probes = viable_pairs.withColumns(
        {"member": ordered_pair[0], "partner": ordered_pair[1]}
    )
    probe_entries = balanced_join(probes, large_groups, "member")
    partner_entries = large_groups.select("member", "group", "weight").toDF(
        "partner", "group", "partner_weight"
    )
    large_group_scores = balanced_join(
        probe_entries, partner_entries, ["partner", "group"]
    ).select(*PAIR_COLUMNS, (col("weight") * col("partner_weight")).alias("score"))
    return _sum_pair_scores(union_by_name([viable_pairs, large_group_scores]))


def _generate_group_pairs(entries: DataFrame) -> DataFrame:
    """Self-join entries to get one row per pair and group. The caller must bound the group sizes."""
    return _join_pairs(entries, entries, ["group"])


def _join_pairs(left: DataFrame, right: DataFrame, join_keys: list[str]) -> DataFrame:
    def select_side(entries: DataFrame, name: str) -> DataFrame:
        return entries.select(*join_keys, "member", "weight").toDF(
            *join_keys, name, f"{name}_weight"
        )

    return (
        select_side(left, "first")
        .join(select_side(right, "second"), join_keys)
        .filter(col("first") < col("second"))
        .select(
            *PAIR_COLUMNS, (col("first_weight") * col("second_weight")).alias("score")
        )
    )


def _sum_pair_scores(partial_scores: DataFrame) -> DataFrame:
    return partial_scores.groupBy(*PAIR_COLUMNS).agg(F.sum("score").alias("score"))
