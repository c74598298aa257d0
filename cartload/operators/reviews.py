"""Reports on the cleaned reviews."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cartload.functions.arithmetic import zero_if_null, percentage, safe_divide

MAX_NEGATIVE_SCORE = 2
MIN_POSITIVE_SCORE = 4


def review_distribution(reviews: DataFrame) -> DataFrame:
    """Count reviews per score, adding the overall count, mean score and positive percentage."""
    score = col("review_score")
    count = col("review_count")
    global_window = Window.partitionBy()
    total_reviews = F.sum(count).over(global_window)
    positive_count = zero_if_null(
        F.sum(when(score >= MIN_POSITIVE_SCORE, count)).over(global_window)
    )
    return (
        reviews.groupBy(score)
        .agg(F.count("*").alias("review_count"))
        .select(
            "*",
            total_reviews.alias("total_reviews"),
            safe_divide(F.sum(score * count).over(global_window), total_reviews).alias(
                "avg_score"
            ),
            percentage(positive_count, total_reviews).alias("positive_pct"),
        )
    )


def negative_reviews(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Return the first `k` negative reviews that have a message, ordered by review id."""
    return (
        filter_reviews_with_message(reviews)
        .filter(col("review_score") <= MAX_NEGATIVE_SCORE)
        .select(
            "review_id",
            "order_id",
            "review_score",
            "review_comment_title",
            "review_comment_message",
            "review_creation_date",
        )
        .orderBy("review_id")
        .limit(k)
    )


def filter_reviews_with_message(reviews: DataFrame) -> DataFrame:
    """Keep reviews with a non-empty message. Whitespace counts; a title alone does not."""
    return reviews.filter(col("review_comment_message") != "")
