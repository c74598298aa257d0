"""Parse the seven raw text exports into typed tables, deduplicated by key.

Deduplication keeps the first record for each key, even if a later one is more complete. If that
record is invalid, the key is dropped with no fallback to a later duplicate. Values are parsed
before deduplication because typed rows are smaller to shuffle.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, to_date, upper

from cartload.functions import parsing
from cartload.functions.arithmetic import zero_if_null
from cartload.functions.text import (
    NO_CATEGORY,
    NO_PAYMENT_TYPE,
    unknown_if_null,
    pad_zip,
    strip,
)
from cartload.operators.ranking import first_by_key
from cartload.sources import inputs
from cartload.sources.inputs import ROW_NO, Export

MIN_REVIEW_SCORE = 1
MAX_REVIEW_SCORE = 5

# Deduplicates by key. Streaming jobs pass a stateful version that tracks keys across batches.
Deduplicator = Callable[[DataFrame, Sequence[str]], DataFrame]


def clean_orders(raw: DataFrame, keep_first: Deduplicator = first_by_key) -> DataFrame:
    """Deduplicate orders, parsing timestamps and defaulting a missing status to 'unknown'."""
    typed = _apply_conversions(
        raw,
        inputs.ORDERS,
        order_status=unknown_if_null("order_status"),
        **{name: parsing.to_time(col(name)) for name in inputs.ORDER_TIMESTAMP_COLUMNS},
    )
    return keep_first(typed, inputs.ORDERS.key)


def clean_customers(raw: DataFrame) -> DataFrame:
    """Deduplicate customers, standardizing addresses and parsing signup dates and coordinates."""
    typed = _apply_conversions(
        raw,
        inputs.CUSTOMERS,
        **_standardize_address("customer"),
        signup_date=to_date(parsing.to_time(col("signup_date"))),
        lon=parsing.to_double(col("lon")),
        lat=parsing.to_double(col("lat")),
    )
    return first_by_key(typed, inputs.CUSTOMERS.key)


def clean_products(raw: DataFrame) -> DataFrame:
    """Deduplicate products, filling missing categories and parsing measures as integers.

    Missing measure values default to 0. Measure columns absent from the export are omitted.
    """
    missing_columns = set(inputs.PRODUCT_MEASURES) - set(raw.columns)
    typed = _apply_conversions(
        raw,
        inputs.PRODUCTS,
        product_category_name=coalesce("product_category_name", lit(NO_CATEGORY)),
        **{
            name: zero_if_null(parsing.to_whole(col(name)))
            for name in inputs.PRODUCT_MEASURES
        },
    )
    return first_by_key(typed, inputs.PRODUCTS.key).drop(*missing_columns)


def clean_order_items(
    raw: DataFrame, keep_first: Deduplicator = first_by_key
) -> DataFrame:
    """Deduplicate order lines and drop those with a negative price. Negative freight is kept."""
    typed = _apply_conversions(
        raw,
        inputs.ORDER_ITEMS,
        shipping_limit_date=parsing.to_time(col("shipping_limit_date")),
        price=zero_if_null(parsing.to_money(col("price"))),
        freight_value=zero_if_null(parsing.to_money(col("freight_value"))),
        is_valid=~parsing.is_negative(col("price")),
    )
    # Parse `order_item_id` last: it is part of the deduplication key, which is compared as text.
    return (
        keep_first(typed, inputs.ORDER_ITEMS.key)
        .filter("is_valid")
        .drop("is_valid")
        .withColumn("order_item_id", parsing.to_whole(col("order_item_id")))
    )


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Deduplicate reviews and keep those scored from 1 to 5.

    Timestamps are parsed, and missing titles and messages default to empty strings.
    """
    typed = _apply_conversions(
        raw,
        inputs.REVIEWS,
        review_score=parsing.to_whole(col("review_score")),
        review_comment_title=coalesce("review_comment_title", lit("")),
        review_comment_message=coalesce("review_comment_message", lit("")),
        review_creation_date=parsing.to_time(col("review_creation_date")),
        review_answer_timestamp=parsing.to_time(col("review_answer_timestamp")),
        is_valid=parsing.is_between(
            col("review_score"), MIN_REVIEW_SCORE, MAX_REVIEW_SCORE
        ),
    )
    return first_by_key(typed, inputs.REVIEWS.key).filter("is_valid").drop("is_valid")


def clean_payments(raw: DataFrame) -> DataFrame:
    """Deduplicate payments, drop negative amounts and fill missing values with defaults.

    Payments have no id, so only records with identical raw text count as duplicates.
    """
    deduped = first_by_key(raw, inputs.PAYMENTS.key)
    return _apply_conversions(
        deduped.filter(~parsing.is_negative(col("payment_value"))),
        inputs.PAYMENTS,
        payment_type=coalesce("payment_type", lit(NO_PAYMENT_TYPE)),
        payment_installments=coalesce(
            parsing.to_whole(col("payment_installments")), lit(1)
        ),
        payment_value=zero_if_null(parsing.to_money(col("payment_value"))),
    )


def clean_sellers(raw: DataFrame) -> DataFrame:
    """Deduplicate sellers and standardize their addresses."""
    typed = _apply_conversions(raw, inputs.SELLERS, **_standardize_address("seller"))
    return first_by_key(typed, inputs.SELLERS.key)


CLEANERS: Mapping[str, Callable[[DataFrame], DataFrame]] = {
    "orders": clean_orders,
    "customers": clean_customers,
    "products": clean_products,
    "order_items": clean_order_items,
    "reviews": clean_reviews,
    "payments": clean_payments,
    "sellers": clean_sellers,
}


def _apply_conversions(
    raw: DataFrame, export: Export, **conversions: Column
) -> DataFrame:
    """Apply `conversions` to the export's declared fields. Missing optional columns are null."""
    raw_columns = raw.columns
    missing_columns = {
        name: lit(None).cast("string")
        for name in export.optional
        if name not in raw_columns
    }
    with_all_columns = raw.withColumns(missing_columns) if missing_columns else raw
    return with_all_columns.select(ROW_NO, *export.fields).withColumns(conversions)


def _standardize_address(prefix: str) -> dict[str, Column]:
    zip_code = f"{prefix}_zip_code_prefix"
    city = f"{prefix}_city"
    state = f"{prefix}_state"
    return {
        zip_code: pad_zip(col(zip_code)),
        city: lower(strip(col(city))),
        state: upper(strip(col(state))),
    }
