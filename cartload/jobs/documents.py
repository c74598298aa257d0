"""Load the document store and validate incoming writes from other applications."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, size

from cartload.marketplace import Marketplace
from cartload.operators import documents
from cartload.operators.customers import customer_profiles
from cartload.operators.facts import PURCHASED_AT
from cartload.operators.joins import union_by_name
from cartload.operators.ml.sentiment import review_sentiment
from cartload.operators.validation import (
    STORED,
    validate_all_writes,
    validate_writes,
    with_insert_outcomes,
)
from cartload.session import overridden
from cartload.sources.datasets import (
    ACCEPTED_WRITES,
    CUSTOMER_DOCUMENTS,
    CUSTOMER_HISTORY_PAGES,
    INGESTED,
    PRODUCT_DOCUMENTS,
    REJECTED_WRITES,
    REVIEW_DOCUMENTS,
    SKIPPED_WRITES,
)
from cartload.sources.scratch import materialize
from cartload.sources.storage import replace_atomically

# JSON allows duplicate keys in an object; the last value is used.
LENIENT_JSON = {"spark.sql.variant.allowDuplicateKeys": "true"}


def load_products(shop: Marketplace, root: str, loaded_at: datetime) -> DataFrame:
    """Overwrite and return the product collection."""
    return PRODUCT_DOCUMENTS.replace(
        documents.product_documents(shop.products, loaded_at), root
    )


def load_reviews(
    shop: Marketplace, root: str, score_sentiment: bool = False
) -> DataFrame:
    """Overwrite and return the review collection, optionally adding sentiment scores."""
    reviews_df = documents.review_documents(
        shop.reviews, shop.orders, shop.lines, shop.products
    )
    if score_sentiment:
        reviews_df = documents.with_sentiment(
            reviews_df, review_sentiment(shop.reviews)
        )
    return REVIEW_DOCUMENTS.replace(reviews_df, root)


def load_customers(
    shop: Marketplace, root: str, as_of: date, page_size: int | None = None
) -> DataFrame:
    """Overwrite and return the customer collection, including full order histories.

    For very large histories, `page_size` limits the number of orders per document. Overflow pages
    are stored in a separate collection and merged back into the returned documents.
    """
    history_cols = (
        "order_id",
        "customer_id",
        PURCHASED_AT,
        "total_amount",
        "order_status",
    )
    totals_df = materialize(shop.order_totals.select(*history_cols), "order-totals")
    pages_df = documents.history_pages(totals_df, page_size)
    profiles_df = customer_profiles(shop.customers, totals_df, as_of)
    outputs = {
        CUSTOMER_DOCUMENTS: documents.customer_documents(profiles_df, pages_df),
        CUSTOMER_HISTORY_PAGES: pages_df.filter(col("page") > 0),
    }
    replace_atomically(outputs, root)
    stored_df, overflow_df = (dataset.read(shop.spark, root) for dataset in outputs)
    return (
        documents.with_whole_history(stored_df, overflow_df) if page_size else stored_df
    )


def validate_and_store_writes(
    writes_df: DataFrame, collection: str, root: str
) -> DataFrame:
    """Store a collection's valid writes. Quarantine and return the rest with their violations."""
    with overridden(writes_df.sparkSession, LENIENT_JSON):
        validated_df = materialize(
            validate_writes(writes_df, collection), "checked-writes"
        )
    is_valid = size("violations") == 0
    ACCEPTED_WRITES[collection].replace(validated_df.filter(is_valid), root)
    return REJECTED_WRITES[collection].replace(validated_df.filter(~is_valid), root)


def ingest_writes(writes_df: DataFrame, root: str) -> DataFrame:
    """Ingest writes into empty collections and return each persisted write with its outcome.

    The three collections and the skipped writes atomically replace the previous run's output.
    """
    spark = writes_df.sparkSession
    with overridden(spark, LENIENT_JSON):
        validated_df = materialize(validate_all_writes(writes_df), "checked-writes")
    outcomes_df = materialize(with_insert_outcomes(validated_df), "judged-writes")
    is_stored = col("outcome") == STORED
    collection = col("collection_name")
    outputs = {
        INGESTED[name]: outcomes_df.filter(is_stored & (collection == name))
        for name in INGESTED
    }
    replace_atomically(outputs | {SKIPPED_WRITES: outcomes_df.filter(~is_stored)}, root)
    stored_df = union_by_name(
        dataset.read(spark, root).withColumn("collection_name", lit(name))
        for name, dataset in INGESTED.items()
    )
    stored_df = stored_df.withColumns({"outcome": lit(STORED), "violations": array()})
    return union_by_name([SKIPPED_WRITES.read(spark, root), stored_df])
