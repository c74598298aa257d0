"""Queries on products, categories and reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartload.functions.periods import month_bounds
from cartload.marketplace import Marketplace
from cartload.operators import facts, products, reviews
from cartload.plans.defaults import REPORT_MONTH


def reviewed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order line of a known product to its category and every review of its order."""
    marketplace = Marketplace(spark, data_dir)
    lines, review_scores = marketplace.cleaned_once(
        order_items=("row_no", "order_id", "product_id", "price"),
        reviews=("order_id", "review_id", "review_score"),
    )
    return facts.join_lines_with_reviews(lines, marketplace.products, review_scores)


def category_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, revenue, average price and average rating per category."""
    marketplace = Marketplace(spark, data_dir)
    return products.category_metrics(
        marketplace.lines, marketplace.products, marketplace.reviews
    )


def top_products(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top `k` products by revenue."""
    marketplace = Marketplace(spark, data_dir)
    return products.top_products(
        products.categorised(marketplace.product_rollup, marketplace.products), k
    )


def top_categories_by_revenue(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top `k` categories by revenue, excluding freight."""
    marketplace = Marketplace(spark, data_dir)
    return products.top_categories_by_revenue(
        marketplace.product_rollup, marketplace.products, k
    )


def top_products_in_month(
    spark: SparkSession, data_dir: str, month: str = REPORT_MONTH, k: int = 20
) -> DataFrame:
    """Return the `k` best-selling products in `month`, given as `yyyy-MM`."""
    marketplace = Marketplace(spark, data_dir).purchased_between(*month_bounds(month))
    return products.best_sellers(marketplace.lines, k).select(
        lit(month).alias("year_month"), "*"
    )


def abc_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product as A, B or C by cumulative revenue share."""
    return products.abc_segments(Marketplace(spark, data_dir).product_rollup)


def top_categories_by_count(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top `k` categories by product count."""
    return products.top_categories_by_count(Marketplace(spark, data_dir).products, k)


def heaviest_categories(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Return the top `k` categories by average product weight."""
    return products.heaviest_categories(Marketplace(spark, data_dir).products, k)


def review_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per score, with the overall count, average score and positive share."""
    return reviews.review_distribution(Marketplace(spark, data_dir).reviews)


def negative_reviews(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return up to `k` low-scoring reviews that have a message."""
    return reviews.negative_reviews(Marketplace(spark, data_dir).reviews, k)
