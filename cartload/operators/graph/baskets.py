"""Market basket analysis: product co-occurrence and customer similarity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, lit

from cartload.operators.graph.model import add_reversed_pairs
from cartload.operators.graph.pairs import PAIR_COLUMNS, score_all_pairs, top_pairs
from cartload.operators.graph.purchases import purchase_counts, with_product_category
from cartload.operators.joins import balanced_join, known
from cartload.sources.scratch import materialize


def order_baskets(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the distinct (order, product) pairs with a match in both `orders` and `products`."""
    order_products = lines.select("order_id", "product_id").distinct()
    return known(known(order_products, products, "product_id"), orders, "order_id")


def order_basket_pairs(baskets: DataFrame, k: int = 20) -> DataFrame:
    """Return the `k` ordered product pairs that co-occur in the most orders."""
    pairs = _top_ordered_pairs(
        _to_unit_weight_entries(baskets, "product_id", "order_id"), k
    )
    return pairs.toDF("product_1", "product_2", "frequency")


def bought_together(baskets: DataFrame) -> DataFrame:
    """Compute association rules, with count and confidence, for all co-purchased product pairs.

    `confidence` is the fraction of orders with `product_id` that also contain `other_product_id`.
    """
    baskets = materialize(baskets, "baskets")
    pair_counts = score_all_pairs(
        _to_unit_weight_entries(baskets, "product_id", "order_id")
    )
    rules = add_reversed_pairs(pair_counts, *PAIR_COLUMNS).toDF(
        "product_id", "other_product_id", "co_purchase_count"
    )
    support = baskets.groupBy("product_id").agg(count("*").alias("orders"))
    return balanced_join(rules, support, "product_id").select(
        *rules.columns, (col("co_purchase_count") / col("orders")).alias("confidence")
    )


def customer_basket_pairs(
    purchases: DataFrame, products: DataFrame, k: int = 20
) -> DataFrame:
    """Return the `k` product pairs most often bought by the same customer, counting repeats."""
    entries = purchase_counts(purchases).toDF("group", "member", "weight")
    return _with_categories(top_pairs(entries, k), products, "frequency")


def similar_products(
    purchases: DataFrame, products: DataFrame, threshold: int = 5, k: int = 20
) -> DataFrame:
    """Return the top `k` product pairs by common customer count, which must exceed `threshold`."""
    entries = _to_unit_weight_entries(
        purchase_counts(purchases), "product_id", "customer_id"
    )
    pairs = top_pairs(entries, k, at_least=threshold + 1)
    return _with_categories(pairs, products, "common_customers")


def similar_customers(purchases: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` ordered customer pairs by products in common, including best-sellers."""
    entries = _to_unit_weight_entries(
        purchase_counts(purchases), "customer_id", "product_id"
    )
    return _top_ordered_pairs(entries, k).toDF(
        "customer_1", "customer_2", "common_products"
    )


def _to_unit_weight_entries(
    df: DataFrame, member_col: str, group_col: str
) -> DataFrame:
    return df.select(member_col, group_col, lit(1).cast("bigint")).toDF(
        "member", "group", "weight"
    )


def _top_ordered_pairs(entries: DataFrame, k: int) -> DataFrame:
    """Return the top `k` pairs, ranking (a, b) and (b, a) separately.

    Each result is one of the top `k` unordered pairs or its reverse.
    """
    return (
        add_reversed_pairs(top_pairs(entries, k), *PAIR_COLUMNS)
        .orderBy(desc("score"), *PAIR_COLUMNS)
        .limit(k)
    )


def _with_categories(
    pairs: DataFrame, products: DataFrame, score_col: str
) -> DataFrame:
    product_pairs = pairs.toDF("product_1", "product_2", score_col)
    for side in (1, 2):
        product_pairs = with_product_category(
            product_pairs, products, f"product_{side}", f"category_{side}"
        )
    return product_pairs.select(
        "product_1", "product_2", "category_1", "category_2", score_col
    )
