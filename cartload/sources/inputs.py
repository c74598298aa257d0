"""Schemas of the marketplace inputs: seven exports of string fields and four typed feeds."""

from dataclasses import dataclass

# A record's position in its export, used to determine the first or last of several records.
ROW_NO = "row_no"


@dataclass(frozen=True)
class Export:
    """Definition of an exported table: its fields, key columns and optional columns."""

    name: str
    fields: tuple[str, ...]
    key: tuple[str, ...]
    optional: tuple[str, ...] = ()

    @property
    def required(self) -> tuple[str, ...]:
        """The columns that the export must contain."""
        return (ROW_NO, *(field for field in self.fields if field not in self.optional))

    @property
    def schema(self) -> str:
        """The schema as DDL: the row number, followed by every field as a string."""
        return ", ".join(
            [f"{ROW_NO} bigint", *(f"{field} string" for field in self.fields)]
        )


ORDER_TIMESTAMP_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

# The "lenght" misspelling comes from the source export.
PRODUCT_MEASURES = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

ORDERS = Export(
    "orders",
    fields=("order_id", "customer_id", "order_status", *ORDER_TIMESTAMP_COLUMNS),
    key=("order_id",),
    optional=ORDER_TIMESTAMP_COLUMNS[1:],
)
CUSTOMERS = Export(
    "customers",
    fields=(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
        "signup_date",
        "lon",
        "lat",
    ),
    key=("customer_id",),
    optional=("customer_unique_id", "signup_date", "lon", "lat"),
)
PRODUCTS = Export(
    "products",
    fields=("product_id", "product_category_name", *PRODUCT_MEASURES),
    key=("product_id",),
    optional=PRODUCT_MEASURES,
)
ORDER_ITEMS = Export(
    "order_items",
    fields=(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    key=("order_id", "order_item_id", "product_id"),
)
REVIEWS = Export(
    "reviews",
    fields=(
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
    key=("review_id",),
)
PAYMENTS = Export(
    "payments",
    fields=("order_id", "payment_type", "payment_installments", "payment_value"),
    key=("order_id", "payment_type", "payment_installments", "payment_value"),
)
SELLERS = Export(
    "sellers",
    fields=("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    key=("seller_id",),
)

EXPORTS = {
    export.name: export
    for export in (ORDERS, CUSTOMERS, PRODUCTS, ORDER_ITEMS, REVIEWS, PAYMENTS, SELLERS)
}

FEED_SCHEMAS = {
    "customer_events": (
        "event_id bigint, customer_id string, event_time timestamp_ntz, "
        "received_at timestamp_ntz, event_type string, product_id string"
    ),
    "customer_referrals": "referrer_id string, referred_id string, referred_at timestamp_ntz",
    "document_writes": "write_no bigint, collection_name string, body string",
    "lookup_requests": "request_id bigint, customer_id string, product_id string",
}
