"""Queries that train and apply the recommender and the sentiment model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartload.jobs.recommendations import build_recommendations, report_evaluation
from cartload.marketplace import Marketplace
from cartload.operators.ml import interactions, sentiment
from cartload.operators.ml.recommender import train_recommender
from cartload.plans.defaults import resolve_output_root
from cartload.sources.datasets import RECOMMENDATION_STATS, RECOMMENDATIONS


def rating_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the recommender's input ratings from purchases and their reviews."""
    marketplace = Marketplace(spark, data_dir, by_order=True)
    return interactions.rating_interactions(
        marketplace.orders, marketplace.lines, marketplace.reviews
    )


def index_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the ratings' customer and product IDs to contiguous indices, most frequent first."""
    return interactions.index_ids(rating_interactions(spark, data_dir))


def als_evaluation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each rating with its train/test split, its ALS prediction and the test RMSE."""
    model = train_recommender(rating_interactions(spark, data_dir))
    predictions = model.predictions()
    evaluation = report_evaluation(
        predictions, resolve_output_root(spark, output_dir), model.ratings
    )
    return predictions.select(
        "line_row_no",
        "review_id",
        "customer_id",
        "product_id",
        "rating",
        "split",
        "prediction",
        lit(evaluation.test_rmse).cast("double").alias("test_rmse"),
    )


def als_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 5,
    file_count: int = 4,
) -> DataFrame:
    """Train the recommender and write the top `k` products for each customer seen in training."""
    root = resolve_output_root(spark, output_dir)
    build_recommendations(spark, data_dir, root, k, file_count)
    return RECOMMENDATIONS.read(spark, root)


def recommendation_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 5
) -> DataFrame:
    """Build recommendations and return their count and average rating per customer."""
    root = resolve_output_root(spark, output_dir)
    build_recommendations(spark, data_dir, root, k)
    return RECOMMENDATION_STATS.read(spark, root)


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each review text as positive, neutral or negative, with its score-based label."""
    scored = sentiment.review_sentiment(Marketplace(spark, data_dir).reviews)
    return scored.select("review_id", "label", "split", "classification")


def review_polarity_subjectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review text's polarity (-1 to 1) and subjectivity (0 to 1)."""
    scored = sentiment.review_sentiment(Marketplace(spark, data_dir).reviews)
    return scored.select(
        "review_id", "review_score", "split", "polarity", "subjectivity"
    )
