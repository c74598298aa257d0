"""Tests for recommender and sentiment model invariants and accuracy on held-out data."""

import math
from collections import Counter, defaultdict
from statistics import fmean, pstdev

import numpy as np
import pytest
from cartload.plans import documents, models
from cartload.sources.datasets import RECOMMENDATION_STATS
from tests.comparison import (
    assert_same_rows,
    run_reference_query,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.shops import make_review, write_shop

RATING_COLUMNS = ("line_row_no", "review_id", "customer_id", "product_id", "rating")


def rmse(rows):
    return math.sqrt(fmean((row["prediction"] - row["rating"]) ** 2 for row in rows))


def split(rows):
    train = [row for row in rows if row["split"] == "train"]
    test = [row for row in rows if row["split"] == "test"]
    assert len(train) + len(test) == len(rows)
    assert len(test) / len(rows) == pytest.approx(
        0.2, abs=0.01 + 2 / math.sqrt(len(rows))
    )
    return train, test


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def evaluated(spark, request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, collect_dicts(models.als_evaluation(spark, data_dir))


def test_als_scores_known_customers_and_products_within_rmse_bounds(evaluated):
    data_dir, rows = evaluated
    assert_same_rows(
        [{name: row[name] for name in RATING_COLUMNS} for row in rows],
        [
            {n: row[n] for n in RATING_COLUMNS}
            for row in run_reference_query("rating_interactions", data_dir)
        ],
    )
    train, test = split(rows)
    customers, products = (
        {row[key] for row in train} for key in ("customer_id", "product_id")
    )
    for row in rows:
        is_trained = row["customer_id"] in customers and row["product_id"] in products
        assert row["prediction"] >= 0 if is_trained else row["prediction"] is None
    rating_stddev = pstdev(row["rating"] for row in train)
    (reported_rmse,) = {row["test_rmse"] for row in rows}
    assert reported_rmse == pytest.approx(
        rmse(row for row in test if row["prediction"] is not None)
    )
    assert rmse(train) < rating_stddev
    assert reported_rmse < 2 * rating_stddev


def test_recommendations_match_evaluated_model(spark, evaluated, tmp_path):
    data_dir, rows = evaluated
    stored_df = models.als_recommendations(spark, data_dir, str(tmp_path), file_count=3)
    recommendations = defaultdict(dict)
    for customer, rank, product, rating in collect_sorted_tuples(stored_df):
        recommendations[customer][product] = rating
        assert rank == len(recommendations[customer])
    assert recommendations.keys() == {
        row["customer_id"] for row in rows if row["split"] == "train"
    }
    assert all(
        list(ratings.values()) == sorted(ratings.values())[::-1]
        for ratings in recommendations.values()
    )
    for row in (row for row in rows if row["prediction"] is not None):
        ratings = recommendations[row["customer_id"]]
        if row["product_id"] in ratings:
            assert row["prediction"] == pytest.approx(
                ratings[row["product_id"]], rel=1e-3
            )
        else:
            assert row["prediction"] <= min(ratings.values()) * 1.001
    assert len(stored_df.inputFiles()) == 3
    assert collect_sorted_tuples(RECOMMENDATION_STATS.read(spark, str(tmp_path))) == [
        (customer, 5, pytest.approx(fmean(ratings.values())))
        for customer, ratings in recommendations.items()
    ]


def test_models_return_no_rows_without_sales(spark, unopened_dir):
    for query in (
        models.als_evaluation,
        models.recommendation_stats,
        models.review_sentiment,
    ):
        assert query(spark, unopened_dir).collect() == []


def test_sentiment_beats_majority_class_baseline_on_held_out_reviews(spark, sample_dir):
    rows = collect_dicts(models.review_sentiment(spark, sample_dir))
    labels = [None, "negative", "negative", "neutral", "positive", "positive"]
    assert sorted((row["review_id"], row["label"]) for row in rows) == sorted(
        (row["review_id"], labels[row["review_score"]])
        for row in run_reference_query("clean_reviews", sample_dir)
        if row["review_comment_message"]
    )
    _, test = split(rows)
    accuracy = fmean(row["classification"] == row["label"] for row in test)
    assert (
        accuracy
        >= max(Counter(row["label"] for row in test).values()) / len(test) + 0.1
    )


def test_polarity_increases_with_score_on_held_out_reviews(spark, sample_dir):
    rows = collect_dicts(models.review_polarity_subjectivity(spark, sample_dir))
    assert all(abs(row["polarity"]) <= row["subjectivity"] <= 1 for row in rows)
    _, test = split(rows)
    negative_mean, neutral_mean, positive_mean = (
        fmean(row["polarity"] for row in test if row["review_score"] in scores)
        for scores in ((1, 2), (3,), (4, 5))
    )
    assert negative_mean < neutral_mean < positive_mean
    assert negative_mean < 0 < positive_mean


def test_stored_sentiment_depends_only_on_review_tokens(spark, tmp_path):
    # These review texts are synthetic.
    training_cases = [
        ("5", "lovely parcel"),
        ("3", "plain parcel"),
        ("1", "broken parcel"),
    ] * 20
    test_cases = [
        ("1", "LOVELY!"),
        ("5", "lovely"),
        ("5", "parcel"),
        ("5", " "),
        ("5", None),
    ]
    reviews = [
        make_review(f"{n:02}", "o", *case)
        for n, case in enumerate(training_cases + test_cases)
    ]
    stored_df = documents.load_review_sentiment(
        spark, write_shop(tmp_path, reviews=reviews)
    )
    uppercase, lowercase, objective, blank, missing = (
        row[2:] for row in collect_sorted_tuples(stored_df)[-5:]
    )
    assert uppercase == lowercase
    assert lowercase[0] > 0.5 and lowercase[2] == "positive"
    assert objective[1] < 0.2
    assert blank[:2] == (0, 0) and blank[2] is not None
    assert missing == (None, None, None)
