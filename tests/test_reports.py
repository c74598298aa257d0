"""Tests for cleaning rules, the sales fact table and its reports, using hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest
from cartload.marketplace import Marketplace
from cartload.operators import cleaning
from cartload.operators.subset import consistent_subset
from cartload.plans import products, quality, sales
from tests.comparison import collect_sorted_tuples
from tests.shops import make_order_line, order, make_review, write_shop


def write_daily_sales(data_dir, amounts):
    days = range(1, len(amounts) + 1)
    return write_shop(
        data_dir,
        orders=[
            order(f"o{day}", "c", f"2018-01-{2 * day:02} 12:00:00") for day in days
        ],
        order_items=[
            make_order_line(f"o{day}", 1, "p", str(amount))
            for day, amount in zip(days, amounts)
        ],
    )


def test_later_valid_duplicate_does_not_replace_invalid_first_record(spark, tmp_path):
    data_dir = write_shop(
        tmp_path,
        reviews=[
            make_review("r", "o", "9"),
            make_review("r", "o", "5"),
            make_review("s", "o", "4.5"),
        ],
        order_items=[
            make_order_line("o", 1, "p", "-1"),
            make_order_line("o", 1, "p", "8"),
            make_order_line("o", 2, "p", "x", "-2"),
        ],
    )
    shop = Marketplace(spark, data_dir)
    assert collect_sorted_tuples(shop.reviews, "review_id", "review_score") == [
        ("s", 4)
    ]
    assert collect_sorted_tuples(
        shop.lines, "order_item_id", "price", "freight_value"
    ) == [(2, 0, -2)]
    audit_df = quality.clean_sources(spark, data_dir).filter("rows_before > 0")
    assert collect_sorted_tuples(audit_df) == [
        ("order_items", 3, 1, 1, 1),
        ("reviews", 3, 1, 1, 1),
    ]


def test_clean_products_skips_missing_measure_columns(spark):
    fields = "product_id string, product_category_name string, product_weight_g string"
    raw_df = spark.createDataFrame([(1, "p", None, "12.7")], f"row_no bigint, {fields}")
    assert collect_sorted_tuples(cleaning.clean_products(raw_df)) == [
        (1, "p", "sem_categoria", 12)
    ]


def test_clean_sellers_is_idempotent(spark, awkward_dir):
    cleaned_df = Marketplace(spark, awkward_dir).sellers
    assert collect_sorted_tuples(
        cleaning.clean_sellers(cleaned_df)
    ) == collect_sorted_tuples(cleaned_df)


def test_delivery_after_midnight_on_estimated_date_is_late(spark, tmp_path):
    def make_delivery_order(order_id, delivered_at, estimated_at):
        timestamps = {
            "order_delivered_customer_date": delivered_at,
            "order_estimated_delivery_date": estimated_at,
        }
        return order(order_id, "c", **timestamps)

    midnight = "2018-05-05 00:00:00"
    morning = "2018-05-05 09:00:00"
    orders = [
        make_delivery_order("punctual", midnight, midnight),
        make_delivery_order("late", morning, midnight),
        make_delivery_order("unpromised", morning, None),
        make_delivery_order("on its way", None, midnight),
    ]
    rate_df = sales.on_time_rate(spark, write_shop(tmp_path, orders=orders))
    assert collect_sorted_tuples(rate_df, "total_orders", "on_time_deliveries") == [
        (3, 1)
    ]


@pytest.mark.parametrize(
    ("revenues", "classes"),
    [
        ([80, 15, 5], "ABC"),
        ([60, 20, 20], "ACC"),
        ([7], "C"),
        ([5, -5], "CC"),
        ([-1, -9], "AC"),
    ],
)
def test_abc_classification(spark, tmp_path, revenues, classes):
    lines = [
        make_order_line("o", n, f"p{n}", "0", freight=str(revenue))
        for n, revenue in enumerate(revenues)
    ]
    data_dir = write_shop(tmp_path, orders=[order("o", "c")], order_items=lines)
    segments = collect_sorted_tuples(
        products.abc_segments(spark, data_dir), "product_id", "segment"
    )
    assert "".join(segment for _, segment in segments) == classes


def test_moving_averages_skip_days_without_sales(spark, tmp_path):
    trend_df = sales.daily_sales_trend(spark, write_daily_sales(tmp_path, range(1, 9)))
    _, leading_avg, trailing_avg = zip(
        *collect_sorted_tuples(
            trend_df, "order_date", "revenue_ma7", "revenue_ma7_trailing"
        )
    )
    assert leading_avg == (4, 5, *[None] * 6)
    assert trailing_avg == (*[None] * 6, 4, 5)


@pytest.mark.parametrize(
    ("amounts", "unusual"),
    [([10] * 9 + [100], [(date(2018, 1, 20),)]), ([5], []), ([0.1] * 7, [])],
)
def test_daily_anomalies(spark, tmp_path, amounts, unusual):
    daily_df = sales.daily_anomalies(spark, write_daily_sales(tmp_path, amounts))
    assert (
        collect_sorted_tuples(daily_df.filter("status = 'ANOMALY'"), "order_date")
        == unusual
    )


def test_sales_summary_weights_days_equally(spark, tmp_path):
    data_dir = write_shop(
        tmp_path,
        orders=[
            order("a", "c", "2018-01-01 10:00:00"),
            order("b", "c", "2018-01-02 10:00:00"),
        ],
        order_items=[
            make_order_line("a", 1, "p", "10"),
            make_order_line("a", 2, "p", "30"),
            make_order_line("b", 1, "p", "50"),
        ],
    )
    assert collect_sorted_tuples(sales.sales_summary(spark, data_dir)) == [
        (2, Decimal(90), 35.0)
    ]


def test_subset_contains_exactly_the_keys_referenced_by_its_lines(spark, awkward_dir):
    shop = Marketplace(spark, awkward_dir)
    sample = consistent_subset(
        shop.orders, shop.lines, shop.customers, shop.products, 30, 10, 25
    )
    assert 0 < sample.lines.count() <= 25
    for key, df in zip(("order_id", "customer_id", "product_id"), sample[1:]):
        assert collect_sorted_tuples(df, key) == collect_sorted_tuples(
            sample.lines.select(key).distinct()
        )
