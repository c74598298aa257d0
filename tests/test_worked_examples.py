"""Test query results against hand-calculated values for a small synthetic shop, independent of SQL.

Order o1 has three lines and two reviews, so it fans out to six fact rows. Order o5 has no lines
and an unknown customer. Customers a and b share a customer_unique_id, and d has no orders.
"""

from datetime import date, datetime

import pytest

from cartload.plans.catalog import get_named_queries
from tests.comparison import collect_sorted_tuples
from tests.shops import make_order_line, order, make_review, write_shop

JAN, FEB, MAR = (date(2018, month, 1) for month in (1, 2, 3))
MONEY_TYPE = "decimal(22,2)"


def make_timestamp(month, day):
    return datetime(2018, month, day, 10)


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    def make_customer(customer_id, unique_id, city, state, signup_date):
        address = {"customer_city": city, "customer_state": state}
        signup = {"signup_date": signup_date and f"{signup_date} 00:00:00"}
        return (
            {"customer_id": customer_id, "customer_unique_id": unique_id}
            | address
            | signup
        )

    def make_order(order_id, customer_id, purchased_at, delivery_date):
        delivered_at = delivery_date and f"{delivery_date} 09:00:00"
        return order(
            order_id,
            customer_id,
            str(purchased_at),
            order_delivered_customer_date=delivered_at,
        )

    referrals = [("a", "b", make_timestamp(2, 10))] * 2 + [
        ("a", "a", None),
        ("a", "x", make_timestamp(2, 1)),
    ]
    return write_shop(
        tmp_path_factory.mktemp("worked"),
        customers=[
            make_customer("a", "P1", "rio", "RJ", JAN),
            make_customer("b", "P1", "rio", "RJ", None),
            make_customer("c", "P2", "sp", "SP", "2018-03-10"),
            make_customer("d", "P3", None, None, FEB),
        ],
        products=[
            {"product_id": product_id, "product_category_name": category}
            for product_id, category in [("p", "toys"), ("q", "books"), ("r", None)]
        ],
        sellers=[{"seller_id": "s"}, {"seller_id": "t"}],
        orders=[
            make_order("o1", "a", make_timestamp(1, 5), "2018-01-08"),
            make_order("o2", "a", make_timestamp(3, 1), None),
            make_order("o3", "b", make_timestamp(1, 20), "2018-01-30"),
            make_order("o4", "c", make_timestamp(3, 5), "2018-03-06"),
            make_order("o5", "x", make_timestamp(3, 9), "2018-03-11"),
        ],
        order_items=[
            make_order_line(*fields) | {"seller_id": seller_id}
            for seller_id, *fields in [
                ("s", "o1", 1, "p", "10", "1"),
                ("s", "o1", 2, "p", "10", "1"),
                ("t", "o1", 3, "q", "20", "2"),
                ("t", "o2", 1, "p", "30"),
                ("s", "o3", 1, "p", "10"),
                ("s", "o3", 2, "r", "5"),
                ("t", "o4", 1, "q", "40", "4"),
            ]
        ],
        reviews=[
            make_review("r1", "o1", "5"),
            make_review("r2", "o1", "3"),
            make_review("r3", "o3", "1"),
        ],
        payments=[{"order_id": "o1", "payment_type": "voucher", "payment_value": "44"}],
        customer_referrals=[
            dict(zip(("referrer_id", "referred_id", "referred_at"), row))
            for row in referrals
        ],
        lookup_requests=[
            {"request_id": request_id, "customer_id": customer_id, "product_id": "r"}
            for request_id, customer_id in enumerate("cdA", 1)
        ],
    )


# Expected column types and sorted rows for each query. Trailing nulls are omitted.
EXAMPLES = {
    "cohort_retention": (
        "date int bigint bigint double",
        [(JAN, 0, 2, 2, 100), (JAN, 2, 1, 2, 50), (MAR, 0, 2, 2, 100)],
    ),
    "growth_funnel_monthly": (
        f"date bigint bigint bigint {MONEY_TYPE} bigint",
        [(JAN, 2, 2, 0, 103, 0), (FEB, 1, 0, 0, 0, 2), (MAR, 1, 1, 1, 74, 0)],
    ),
    "customer_activation": ("bigint double", [(3, (4 + 0 - 5) / 3)]),
    "referral_count": ("bigint bigint", [(3, 2)]),
    "category_metrics": (
        f"string bigint {MONEY_TYPE} double double",
        [("books", 3, 80, 80 / 3, 4), ("toys", 6, 80, 80 / 6, 17 / 5)],
    ),
    "monthly_arpu": (
        f"int date bigint {MONEY_TYPE} {MONEY_TYPE} bigint double",
        [(201801, JAN, 8, 95, 103, 2, 103 / 2), (201803, MAR, 3, 70, 74, 3, 74 / 3)],
    ),
    "state_delivery_stats": (
        f"string bigint bigint {MONEY_TYPE} double double",
        [
            ("RJ", 2, 8, 103, 103 / 8, (6 * 3 + 2 * 10) / 8),
            ("SP", 1, 1, 44, 44, 1),
            ("unknown", 1, 1, 0, 0, 2),
        ],
    ),
    "customer_360": (
        f"string string bigint {MONEY_TYPE} double bigint double",
        [
            ("a", "RJ", 3, 74, 37, 2, 4),
            ("b", "RJ", 2, 15, 15, 1, 1),
            ("c", "SP", 1, 44, 44),
        ],
    ),
    "product_sales_with_reviews": (
        f"string string bigint {MONEY_TYPE} double bigint",
        [
            ("p", "toys", 3, 8 * 11 + 30 + 10, 33 / 9, 9),
            ("q", "books", 2, 4 * 22 + 44, 4, 4),
            ("r", "unknown", 1, 5, 1, 1),
            ("unknown", "unknown", 1, 0, None, 0),
        ],
    ),
    "customer_lookup": (
        "bigint int string string bigint string string bigint",
        [
            (1, 1, "c", "found", 1, "p", "toys", 2),
            (2, None, "d", "no_purchases", 0),
            (3, None, "A", "unknown"),
        ],
    ),
    "shared_product_pairs": (
        "string string string",
        [tuple(ids) for ids in ("abp", "abp", "acq", "bap", "bap", "caq")],
    ),
    "customer_seller_paths": (
        "string int string string string",
        [
            ("a", 1, "p", "s", "o1"),
            ("a", 2, "p", "s", "o2"),
            ("a", 3, "p", "t", "o1"),
            ("a", 4, "p", "t", "o2"),
            ("a", 5, "q", "t", "o1"),
            ("b", 1, "p", "s", "o3"),
            ("b", 2, "p", "t", "o3"),
            ("b", 3, "r", "s", "o3"),
            ("c", 1, "q", "t", "o4"),
        ],
    ),
    "index_ids": (
        "string string int bigint",
        [
            *(("customer", *row) for row in [("a", 0, 7), ("b", 1, 2), ("c", 2, 1)]),
            *(("product", *row) for row in [("p", 0, 6), ("q", 1, 3), ("r", 2, 1)]),
        ],
    ),
    "person_segments": (
        f"string string timestamp_ntz bigint {MONEY_TYPE} int string",
        [
            ("P1", "RJ", make_timestamp(3, 1), 6, 89, 337, "Low-value"),
            ("P2", "SP", make_timestamp(3, 5), 1, 44, 333, "One-time"),
        ],
    ),
    # Communities a-p, b-r and c-q give modularity 7/24, higher than any other graph partition.
    "community_summary": (
        "string bigint array<string>",
        [(f"Customer:{customer_id}", 1, [customer_id]) for customer_id in "abc"],
    ),
}


def run(spark, name, shop_dir):
    return get_named_queries()[name](spark, shop_dir)


def collect_non_null_values(df):
    return {
        tuple(value for value in row if value is not None)
        for row in collect_sorted_tuples(df)
    }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows_and_types(spark, shop_dir, name):
    expected_types, expected_rows = EXAMPLES[name]
    result_df = run(spark, name, shop_dir)
    assert [dtype for _, dtype in result_df.dtypes] == expected_types.split()
    for actual, expected in zip(
        collect_sorted_tuples(result_df), expected_rows, strict=True
    ):
        approx_values = [
            pytest.approx(value) if isinstance(value, float) else value
            for value in expected
        ]
        assert list(actual) == approx_values + [None] * (len(actual) - len(expected))


def test_commerce_nodes_have_aggregated_properties(spark, shop_dir):
    order_totals = {"o2": 30, "o3": 15, "o4": 44, "o5": 0}
    assert collect_non_null_values(
        run(spark, "commerce_graph_nodes", shop_dir).drop("label")
    ) == {
        *[("Customer:a", 2, 74), ("Customer:b", 1, 15)],
        *[("Customer:c", 1, 44), ("Customer:d", 0, 0)],
        ("Order:o1", 44, "voucher"),
        *(
            (f"Order:{order_id}", amount, "unknown")
            for order_id, amount in order_totals.items()
        ),
        *[("Product:p", 15), ("Product:q", 30), ("Product:r", 5)],
        *[("Seller:s", 35, 3), ("Seller:t", 90, 4)],
        *[
            ("Category:toys", 1),
            ("Category:books", 1),
            ("City:rio|RJ",),
            ("City:sp|SP",),
        ],
    }


def test_commerce_edges_connect_only_existing_nodes(spark, shop_dir):
    edges_by_type = {}
    for edge_type, src, dst, *properties in collect_non_null_values(
        run(spark, "commerce_graph_edges", shop_dir)
    ):
        edges_by_type.setdefault(edge_type, set()).add(
            (src.split(":")[1], dst.split(":")[1], *properties)
        )
    assert edges_by_type == {
        "PLACED": {
            *[("a", "o1", make_timestamp(1, 5)), ("a", "o2", make_timestamp(3, 1))],
            *[("b", "o3", make_timestamp(1, 20)), ("c", "o4", make_timestamp(3, 5))],
        },
        "CONTAINS": {
            *[("o1", "p", 2, 20, 2), ("o1", "q", 1, 20, 2), ("o2", "p", 1, 30, 0)],
            *[("o3", "p", 1, 10, 0), ("o3", "r", 1, 5, 0), ("o4", "q", 1, 40, 4)],
        },
        "SELLS": {
            *[
                ("s", "p", make_timestamp(1, 5), 3),
                ("s", "r", make_timestamp(1, 20), 1),
            ],
            *[("t", "p", make_timestamp(3, 1), 1), ("t", "q", make_timestamp(1, 5), 2)],
        },
        "BELONGS_TO": {("p", "toys"), ("q", "books")},
        "REVIEWED": {
            *(
                ("a", product_id, *review)
                for product_id in "pq"
                for review in [("r1", 5), ("r2", 3)]
            ),
            *(("b", product_id, "r3", 1) for product_id in "pr"),
        },
        "LOCATED_IN": {("a", "rio|RJ"), ("b", "rio|RJ"), ("c", "sp|SP")},
    }


def test_graph_requests_handle_buyers_non_buyers_and_unknown_customers(spark, shop_dir):
    assert collect_non_null_values(
        run(spark, "answer_graph_requests", shop_dir).drop("path")
    ) == {
        (1, "purchases", 1, "c", 1),
        (1, "recommendation", 1, "c", "p", 2),
        (1, "seller_path", 1, "c", "q", "t", "o4"),
        (1, "connection", 1, "c", "r", 6),
        (2, "purchases", 1, "d", 0),
        (3, "purchases", 1, "A"),
    }


def test_recommendation_count_matches_training_product_count(spark, shop_dir):
    train_rows = collect_sorted_tuples(
        run(spark, "als_evaluation", shop_dir).filter("split = 'train'")
    )
    customers, products = (
        {row[col_index] for row in train_rows} for col_index in (2, 3)
    )
    stats = collect_sorted_tuples(run(spark, "recommendation_stats", shop_dir))
    assert [row[:2] for row in stats] == [
        (customer_id, len(products)) for customer_id in sorted(customers)
    ]
    assert all(0 < mean < 7 for *_, mean in stats)
