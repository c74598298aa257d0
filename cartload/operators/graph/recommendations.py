"""Co-purchase recommendations ("customers also bought"), computed from the purchase graph.

A product's score for a customer is the number of paths from the customer, through a product they
bought and another buyer of it, to that product. Products the customer already bought are excluded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc, log2, when

from cartload.functions.arithmetic import zero_if_null
from cartload.operators.graph.bipartite import (
    LEFT,
    RIGHT,
    BipartiteGraph,
    build_bipartite_graph,
)
from cartload.operators.graph.model import add_reversed_pairs
from cartload.operators.graph.pairs import PAIR_COLUMNS, score_all_pairs
from cartload.operators.graph.purchases import purchase_counts, with_product_category
from cartload.operators.graph.weighted_lists import (
    INITIAL_DEPTH_FACTOR,
    top_items_per_owner,
)
from cartload.operators.joins import (
    balanced_join,
    known,
    prefilter_by_key_hash,
    union_by_name,
)
from cartload.operators.ranking import top_per_group
from cartload.sources.scratch import materialize


def recommend_for_all_customers(
    purchases: DataFrame, k: int = 10, bulk_above: int | None = None
) -> DataFrame:
    """Return each customer's top `k` products as (`customer_id`, `rank`, `product_id`, `score`).

    Paths are grouped into lists, which `top_items_per_owner` reads only as far as needed. Paths
    through regular customers form one co-purchase list per product. Self-joining a bulk buyer's
    basket would be quadratic, so that basket is kept as a separate list, weighted by its overlap
    with each customer. `bulk_above` only splits the work between the two; results are unaffected.
    """
    graph = build_bipartite_graph(purchases, "customer_id", "product_id")
    if bulk_above is None:
        bulk_above = _choose_degree_threshold(graph, INITIAL_DEPTH_FACTOR * k)
    is_bulk = col("left_degree") > bulk_above
    purchased_items = graph.links.select(LEFT, RIGHT, "weight").toDF(
        "owner", "item", "weight"
    )
    regular_baskets = graph.links.filter(~is_bulk).select(LEFT, RIGHT, "weight")
    bulk_baskets = (
        graph.links.filter(is_bulk)
        .select(LEFT, RIGHT, "weight")
        .toDF("list", "item", "value")
    )

    co_purchases = add_reversed_pairs(
        score_all_pairs(regular_baskets.toDF("group", "member", "weight")),
        *PAIR_COLUMNS
    )
    overlaps = (
        balanced_join(purchased_items, bulk_baskets, "item")
        .filter(col("owner") != col("list"))
        .groupBy("owner", "list")
        .agg(F.sum(col("weight") * col("value")).alias("weight"))
    )
    lists = materialize(
        union_by_name([co_purchases.toDF("list", "item", "value"), bulk_baskets]),
        "path-lists",
    )
    weights = materialize(
        union_by_name([purchased_items.toDF("owner", "list", "weight"), overlaps]),
        "list-weights",
    )
    recommendations = top_items_per_owner(
        lists, weights, purchased_items.select("owner", "item"), k
    )
    recommendations = graph.with_keys(recommendations, LEFT, "owner", "customer_id")
    recommendations = graph.with_keys(recommendations, RIGHT, "item", "product_id")
    return recommendations.select("customer_id", "rank", "product_id", "score")


def recommend_for_customer_subset(
    counts: DataFrame, requested_customers: DataFrame, k: int
) -> DataFrame:
    """Compute the `recommend_for_all_customers` result for a few customers, from `purchase_counts`.

    Path counts are aggregated after each hop, so one customer costs at most one pass over the graph.
    """
    customer_counts = known(counts, requested_customers, "customer_id")
    peer_counts = counts.toDF("peer", "product_id", "peer_weight")
    overlaps = (
        balanced_join(
            prefilter_by_key_hash(peer_counts, customer_counts, "product_id"),
            customer_counts,
            "product_id",
        )
        .groupBy("customer_id", "peer")
        .agg(F.sum(col("weight") * col("peer_weight")).alias("overlap"))
    )
    scores = (
        balanced_join(peer_counts, overlaps, "peer")
        .groupBy("customer_id", "product_id")
        .agg(F.sum(col("overlap") * col("peer_weight")).alias("score"))
        .join(customer_counts, ["customer_id", "product_id"], "left_anti")
    )
    recommendations = top_per_group(
        scores, ["customer_id"], [desc("score"), "product_id"], k
    )
    return recommendations.select("customer_id", "rank", "product_id", "score")


def process_lookup_requests(
    requests: DataFrame,
    purchases: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    k: int = 5,
) -> DataFrame:
    """Return the customer's status, purchase count and up to `k` recommendations for each request.

    A request that yields no recommendation still gets one row.
    """
    counts = materialize(purchase_counts(purchases), "purchase-counts")
    purchase_totals = (
        known(counts, requests, "customer_id")
        .groupBy("customer_id")
        .agg(F.sum("weight").alias("purchases"))
    )
    matched_customers = (
        known(customers, requests, "customer_id")
        .join(purchase_totals, "customer_id", "left")
        .select("customer_id", zero_if_null("purchases").alias("purchases"))
    )
    recommendations = with_product_category(
        recommend_for_customer_subset(counts, requests, k), products
    )
    status = (
        when(col("purchases") > 0, "found")
        .when(col("purchases") == 0, "no_purchases")
        .otherwise("unknown")
    )
    return (
        requests.select("request_id", "customer_id")
        .join(matched_customers, "customer_id", "left")
        .join(recommendations, "customer_id", "left")
        .select(
            "request_id",
            "rank",
            "customer_id",
            status.alias("status"),
            "purchases",
            col("product_id").alias("recommended_product_id"),
            "category",
            "score",
        )
    )


def _choose_degree_threshold(graph: BipartiteGraph, list_depth: int) -> int:
    """Return the degree up to which self-joining baskets yields fewer entries than keeping them as lists.

    A self-joined basket costs its size squared. As a list it costs `list_depth` entries for each
    purchase, by any customer, of a product in it. Both costs are summed per power-of-two degree bucket.
    """
    basket_size = count("*").cast("double")
    basket_costs = graph.links.groupBy(LEFT, "left_degree").agg(
        (basket_size * basket_size - list_depth * F.sum("right_degree")).alias(
            "extra_cost"
        )
    )
    bucket_costs = (
        basket_costs.groupBy(ceil(log2("left_degree")))
        .agg(F.sum("extra_cost"))
        .collect()
    )
    costs = {
        2
        ** max_bucket: sum(
            cost for bucket, cost in bucket_costs if bucket <= max_bucket
        )
        for max_bucket, _ in bucket_costs
    }
    return min(costs | {0: 0}, key=lambda threshold: costs.get(threshold, 0))
