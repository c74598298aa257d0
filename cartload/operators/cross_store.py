"""Reports that join the warehouse, the document store and the graph store in one query."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, desc

from cartload.functions.arithmetic import zero_if_null, safe_divide
from cartload.functions.money import line_amount, total
from cartload.operators.facts import left_join_row_count, review_totals
from cartload.operators.graph.model import PURCHASED, node_key
from cartload.operators.joins import balanced_join


def product_sales_with_reviews(
    sales_fact: DataFrame, reviews: DataFrame, k: int = 20
) -> DataFrame:
    """Return the top `k` products by revenue, with their ratings.

    As in a left join, each sales row counts once per review of its order, or once if it has none.
    """
    return (
        balanced_join(sales_fact, review_totals(reviews), "order_id", "left")
        .groupBy("product_id", "product_category")
        .agg(
            count_distinct("order_id").alias("total_orders"),
            total(line_amount() * left_join_row_count("review_count")).alias("revenue"),
            safe_divide(F.sum("score_sum"), F.sum("review_count")).alias("avg_rating"),
            zero_if_null(F.sum("review_count")).alias("review_count"),
        )
        .orderBy(desc("revenue"), "product_id", "product_category")
        .limit(k)
    )


def customer_360(
    spend: DataFrame, edges: DataFrame, reviews: DataFrame, k: int = 100
) -> DataFrame:
    """Return spend, purchase and review metrics for the top `k` spenders in the purchase graph.

    Each store is aggregated by customer before the join, so fan-out cannot inflate the metrics.
    """
    purchase_counts = (
        edges.filter(col("edge_type") == PURCHASED)
        .groupBy(node_key("src").alias("customer_id"))
        .agg(count("*").alias("purchase_count"))
    )
    review_stats = reviews.groupBy("customer_id").agg(
        count("*").alias("review_count"), avg("review_score").alias("avg_review_score")
    )
    return (
        spend.join(purchase_counts, "customer_id")
        .join(review_stats, "customer_id", "left")
        .select(
            "customer_id",
            "customer_state",
            "purchase_count",
            col("monetary_value").alias("total_spent"),
            safe_divide(col("monetary_value"), col("order_count")).alias(
                "avg_order_value"
            ),
            "review_count",
            "avg_review_score",
        )
        .orderBy(desc("total_spent"), "customer_id")
        .limit(k)
    )
