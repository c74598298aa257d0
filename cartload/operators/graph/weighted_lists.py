"""Exact top-k over weighted sums of lists, with early termination on long lists.

`lists` has (`list`, `item`, `value`) and `weights` has (`owner`, `list`, `weight`), with positive
integer values and weights. An owner's score for an item is the sum of weight * value over the
owner's lists. A list that contains most items and belongs to most owners would make the join
quadratic, so this runs the threshold algorithm (Fagin, Lotem and Naor, 2001) for all owners at once:

1. Read short lists in full. Truncate each long list to its `depth` highest values; the last of
   these, the cutoff, is an upper bound on every unread value.
2. Select each owner's `depth` items with the highest score upper bound as candidates, and compute
   their exact scores by looking them up in the long lists.
3. An owner is resolved once its `k`-th best item beats the upper bound on all non-candidates.
   Repeat with a greater depth for the remaining owners.
4. The maximum depth caps how many entries of a list one row holds. For owners still unresolved at
   that depth, fall back to a distributed aggregation over their full lists.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    inline,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from cartload.functions.arithmetic import zero_if_null
from cartload.operators.graph.sparse_sums import top_sums_by_shuffle, top_sums_in_memory
from cartload.operators.joins import (
    balanced_join,
    known,
    prefilter_by_key_hash,
    union_by_name,
)
from cartload.operators.ranking import top_per_group
from cartload.sources.scratch import materialize

# The initial depth as a multiple of `k`, its growth factor per iteration, and its upper limit.
INITIAL_DEPTH_FACTOR = 5
DEPTH_GROWTH_FACTOR = 4
MAX_DEPTH = 5000

# Lists up to this length are read in full, which is cheaper than looking up candidates in them.
MAX_SHORT_LIST_LENGTH = 300

# Owners with more list entries to read than this are aggregated across tasks instead of in one.
ENTRIES_PER_TASK = 1_000_000


def top_items_per_owner(
    lists: DataFrame,
    weights: DataFrame,
    excluded: DataFrame,
    k: int,
    short_list: int = MAX_SHORT_LIST_LENGTH,
    entries_per_task: int = ENTRIES_PER_TASK,
    greatest_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Return each owner's top `k` items as (`owner`, `rank`, `item`, `score`).

    Ties are broken by ascending item. `excluded` lists (`owner`, `item`) pairs that must not be
    returned. All three inputs are read several times and should be materialized.
    """
    results = []
    depth = INITIAL_DEPTH_FACTOR * k
    top_entries = _collect_top_entries(lists, max(depth, short_list))
    while True:
        truncated = _truncate_lists(top_entries, depth)
        candidates = _select_candidates(
            truncated, weights, excluded, depth, entries_per_task
        )
        has_unread = col("slack").isNotNull()
        results.append(candidates.filter(~has_unread))
        rescored = _rescore_candidates(
            candidates.filter(has_unread), truncated, weights, lists, k, depth
        )
        results.append(rescored.filter("is_certain"))
        unresolved = rescored.filter(~col("is_certain"))
        if unresolved.isEmpty():
            break
        weights = materialize(known(weights, unresolved, "owner"), "undecided-weights")
        excluded = materialize(
            known(excluded, unresolved, "owner"), "undecided-exclusions"
        )
        depth *= DEPTH_GROWTH_FACTOR
        if depth > greatest_depth:
            results.append(_score_full_lists(lists, weights, excluded, k))
            break
        if depth > short_list:
            top_entries = _collect_top_entries(
                prefilter_by_key_hash(lists, weights, "list"), depth
            )
    top_k = arrays_zip(
        F.slice("items", 1, k).alias("item"), F.slice("sums", 1, k).alias("score")
    )
    return (
        union_by_name(results)
        .select("owner", posexplode(top_k).alias("position", "best"))
        .select("owner", (col("position") + 1).alias("rank"), "best.item", "best.score")
    )


def _collect_top_entries(lists: DataFrame, length: int) -> DataFrame:
    """Collect each list's top entries into one row, sorted, and flag lists longer than `length`."""
    ranked = top_per_group(lists, ["list"], [desc("value"), "item"], length + 1)
    entries = sort_array(collect_list(struct("rank", "item", "value")))
    top_entries = (
        ranked.groupBy("list")
        .agg(entries.alias("entries"))
        .select("list", "entries.item", "entries.value", size("entries") > length)
    )
    return materialize(
        top_entries.toDF("list", "items", "values", "is_long"), "packed-lists"
    )


def _truncate_lists(top_entries: DataFrame, depth: int) -> DataFrame:
    """Truncate long lists to `depth` entries and subtract the cutoff from their values.

    An item's score upper bound is then its partial score plus the owner's weighted cutoffs.
    """
    is_long = col("is_long")
    items = col("items")
    values = col("values")
    above_cutoff = transform(
        F.slice(values, 1, depth), lambda value: value - values[depth - 1]
    )
    return top_entries.select(
        "list",
        when(is_long, F.slice(items, 1, depth)).otherwise(items).alias("items"),
        when(is_long, above_cutoff).otherwise(values).alias("values"),
        when(is_long, values[depth - 1]).alias("cut"),
        when(is_long, items[depth - 1]).alias("cut_item"),
    )


def _select_candidates(
    truncated: DataFrame,
    weights: DataFrame,
    excluded: DataFrame,
    depth: int,
    entries_per_task: int,
) -> DataFrame:
    """Select each owner's `depth` eligible `items` with the highest partial scores (`sums`).

    `slack` is the sum of the owner's weighted cutoffs, or null if no list was truncated.
    """
    weight = col("weight")
    terms = when(weight == 1, col("values")).otherwise(
        transform("values", lambda value: weight * value)
    )
    weighted = balanced_join(weights, truncated, "list").withColumn("terms", terms)
    vectors = union_by_name([weighted, _to_single_entry_vectors(excluded, lit(-1))])
    sizes = truncated.select("list", size("items").alias("size"), "cut", "cut_item")
    sizes = union_by_name(
        [balanced_join(weights, sizes, "list"), excluded.withColumn("size", lit(1))]
    )
    owner_stats = sizes.groupBy("owner").agg(
        (F.sum("size") > entries_per_task).alias("is_large"),
        F.sum(weight * col("cut")).alias("slack"),
        F.max("cut_item").alias("cut_item"),
    )
    flagged_owners = materialize(
        owner_stats.filter("is_large OR slack IS NOT NULL"), "special-owners"
    )
    large_owners = flagged_owners.filter("is_large").select("owner")
    if large_owners.isEmpty():
        sums = top_sums_in_memory(vectors, depth)
    else:
        small_owner_vectors = balanced_join(vectors, large_owners, "owner", "left_anti")
        sums = top_sums_in_memory(small_owner_vectors, depth).union(
            top_sums_by_shuffle(known(vectors, large_owners, "owner"), depth)
        )
    return materialize(
        sums.join(flagged_owners.drop("is_large"), "owner", "left"), "shortlists"
    )


def _rescore_candidates(
    candidates: DataFrame,
    truncated: DataFrame,
    weights: DataFrame,
    lists: DataFrame,
    k: int,
    depth: int,
) -> DataFrame:
    """Re-rank candidates by exact score and flag whether each owner's top `k` is final."""
    cutoffs = truncated.select("list", "cut").dropna()
    exploded = candidates.select("owner", inline(arrays_zip("items", "sums")))
    probes = balanced_join(
        exploded.toDF("owner", "item", "seen"),
        balanced_join(weights, cutoffs, "list"),
        "owner",
    )
    residual = col("weight") * least(zero_if_null("value"), "cut")
    exact_top_k = (
        balanced_join(
            probes,
            prefilter_by_key_hash(lists, cutoffs, "list"),
            ["list", "item"],
            "left",
        )
        .groupBy("owner", "item", "seen")
        .agg(
            _rank_sort_key(col("seen") + F.sum(residual), col("item")).alias("standing")
        )
        .groupBy("owner")
        .agg(F.slice(sort_array(collect_list("standing")), 1, k).alias("best"))
    )
    slack, kth = col("slack"), get("best", k - 1)
    unread_bound = _rank_sort_key(slack, col("cut_item"))
    pruned_bound = _rank_sort_key(
        get("sums", depth - 1) + slack, get("items", depth - 1)
    )
    is_certain = (kth <= unread_bound) & (
        (size("items") < depth) | (kth <= pruned_bound)
    )
    rescored = candidates.join(exact_top_k, "owner", "left").select(
        "owner",
        col("best.item").alias("items"),
        transform("best.negated_score", lambda negated: -negated).alias("sums"),
        coalesce(is_certain, lit(False)).alias("is_certain"),
    )
    return materialize(rescored, "completed-shortlists")


def _score_full_lists(
    lists: DataFrame, weights: DataFrame, excluded: DataFrame, k: int
) -> DataFrame:
    terms = _to_single_entry_vectors(
        balanced_join(lists, weights, "list"), col("weight") * col("value")
    )
    return top_sums_by_shuffle(
        union_by_name([terms, _to_single_entry_vectors(excluded, lit(-1))]), k
    )


def _to_single_entry_vectors(rows: DataFrame, term: Column) -> DataFrame:
    """Build a single-entry vector per `owner` and `item`. A negative term excludes the item."""
    return rows.select(
        "owner", array("item").alias("items"), array(term).alias("terms")
    )


def _rank_sort_key(score: Column, item: Column) -> Column:
    """Build a sort key that orders by descending score, then ascending item."""
    return struct((-score).alias("negated_score"), item.alias("item"))
