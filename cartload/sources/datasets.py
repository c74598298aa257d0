"""Catalog of the datasets written by batch jobs: location, format, schema and partitioning."""

from dataclasses import replace

from pyspark.sql import SparkSession

from cartload.sources.storage import Dataset

CLEANED_SCHEMAS = {
    "orders": """
        row_no bigint, order_id string, customer_id string, order_status string,
        order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz,
        order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz,
        order_estimated_delivery_date timestamp_ntz""",
    "customers": """
        row_no bigint, customer_id string, customer_unique_id string,
        customer_zip_code_prefix string, customer_city string, customer_state string,
        signup_date date, lon double, lat double""",
    "products": """
        row_no bigint, product_id string, product_category_name string, product_name_lenght int,
        product_description_lenght int, product_photos_qty int, product_weight_g int,
        product_length_cm int, product_height_cm int, product_width_cm int""",
    "order_items": """
        row_no bigint, order_id string, order_item_id int, product_id string, seller_id string,
        shipping_limit_date timestamp_ntz, price decimal(12,2), freight_value decimal(12,2)""",
    "reviews": """
        row_no bigint, review_id string, order_id string, review_score int,
        review_comment_title string, review_comment_message string,
        review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz""",
    "payments": """
        row_no bigint, order_id string, payment_type string, payment_installments int,
        payment_value decimal(12,2)""",
    "sellers": """
        row_no bigint, seller_id string, seller_zip_code_prefix string, seller_city string,
        seller_state string""",
}
CLEANED = {name: Dataset("cleaned", name, ddl) for name, ddl in CLEANED_SCHEMAS.items()}
CLEANED_CSV = {
    name: Dataset("cleaned_csv", f"{name}.csv", ddl, "csv")
    for name, ddl in CLEANED_SCHEMAS.items()
}

PRODUCT_DOCUMENTS = Dataset(
    "documents",
    "products",
    """_id string, product_id string, product_category_name string, product_name_lenght int,
    product_description_lenght int, product_photos_qty int, product_weight_g int,
    product_length_cm int, product_height_cm int, product_width_cm int,
    created_at timestamp_ntz, updated_at timestamp_ntz""",
    format="json",
)
REVIEW_DOCUMENTS = Dataset(
    "documents",
    "reviews",
    """_id string, review_id string, order_id string, customer_id string, review_score int,
    review_comment_title string, review_comment_message string,
    review_creation_date timestamp_ntz,
    sentiment struct<polarity: double, subjectivity: double, classification: string>,
    order_details struct<
        product_id: string, product_category: string, price: decimal(12,2),
        delivery_status: string>""",
    format="json",
)
ORDER_HISTORY = """order_history array<struct<
    order_id: string, purchase_date: timestamp_ntz, total_amount: decimal(22,2), status: string>>"""
CUSTOMER_DOCUMENTS = Dataset(
    "documents",
    "customers",
    f"""_id string, customer_id string, customer_unique_id string,
    customer_zip_code_prefix string, customer_city string, customer_state string,
    location struct<type: string, coordinates: array<double>>,
    profile struct<
        segment: string, lifetime_value: decimal(22,2), total_orders: bigint,
        avg_order_value: double, last_purchase_date: timestamp_ntz, signup_date: timestamp_ntz>,
    {ORDER_HISTORY}, history_pages int""",
    format="json",
    unit="customers",
)
CUSTOMER_HISTORY_PAGES = Dataset(
    "documents",
    "customer_history",
    f"customer_id string, page int, {ORDER_HISTORY}",
    format="json",
    unit="customers",
)

SALES_FACT = Dataset(
    "warehouse",
    "sales_fact",
    """order_id string, customer_id string, product_id string,
    order_purchase_timestamp timestamp_ntz, order_status string, price decimal(12,2),
    freight_value decimal(12,2), customer_state string, product_category string,
    review_score int, payment_type string, order_month string""",
    partition_by=("order_month",),
    sort_by=("order_purchase_timestamp", "order_id"),
)
DELIVERY_FACT = replace(
    SALES_FACT,
    name="delivery_fact",
    ddl=f"""{SALES_FACT.ddl}, order_date date, total_amount decimal(13,2),
    order_delivered_timestamp timestamp_ntz, order_estimated_delivery_date timestamp_ntz,
    delivery_time_days int""",
)
CUSTOMER_SPEND = Dataset(
    "warehouse",
    "customer_spend",
    """customer_id string, customer_state string, last_purchase_date timestamp_ntz,
    frequency bigint, monetary_value decimal(22,2), order_count bigint""",
)

PURCHASE_NODES = Dataset(
    "graph",
    "nodes",
    "node_id string, label string, city string, state string, category string",
    partition_by=("label",),
    unit="graph",
)
PURCHASE_EDGES = Dataset(
    "graph",
    "edges",
    """edge_type string, src string, dst string, order_id string, price decimal(12,2),
    freight_value decimal(12,2)""",
    partition_by=("edge_type",),
    unit="graph",
)
COMMERCE_NODES = Dataset(
    "commerce_graph",
    "nodes",
    """node_id string, label string, total_orders bigint, lifetime_value decimal(22,2),
    total_amount decimal(22,2), payment_type string, price_avg double,
    total_sales decimal(22,2), rating_avg double, product_count bigint, unique_id string,
    zip_code string, city string, state string, segment string, category string,
    name_length int, description_length int, weight_g int, status string,
    purchase_date timestamp_ntz, delivery_date timestamp_ntz""",
    partition_by=("label",),
    unit="graph",
)
COMMERCE_EDGES = Dataset(
    "commerce_graph",
    "edges",
    """edge_type string, src string, dst string, review_id string, edge_time timestamp_ntz,
    quantity bigint, price decimal(22,2), freight_value decimal(22,2), review_score int,
    order_status string, sentiment string""",
    partition_by=("edge_type",),
    unit="graph",
)

ORDERS_BY_DATE = Dataset(
    "serving",
    "orders_by_date",
    """order_id string, order_date date, order_hour int, customer_id string, order_status string,
    purchase_timestamp timestamp_ntz, approved_at timestamp_ntz, delivered_at timestamp_ntz,
    estimated_delivery_date timestamp_ntz, total_amount decimal(22,2), payment_type string,
    order_month string""",
    partition_by=("order_month",),
    sort_by=("order_date", "-order_hour", "order_id"),
)
ORDERS_BY_CUSTOMER = Dataset(
    "serving",
    "orders_by_customer",
    """customer_id string, order_id string, purchase_timestamp timestamp_ntz,
    order_status string, total_amount decimal(22,2), order_rank int""",
)
PRODUCT_SALES = Dataset(
    "serving",
    "product_sales",
    """product_id string, order_id string, year_month string, purchase_timestamp timestamp_ntz,
    quantity bigint, price decimal(22,2), seller_id string""",
    partition_by=("year_month",),
    sort_by=("product_id", "-purchase_timestamp", "order_id"),
)
CUSTOMER_EVENT_SERIES = Dataset(
    "serving",
    "customer_event_series",
    """customer_id string, minute_start timestamp_ntz, event_count bigint,
    first_event_time timestamp_ntz, last_event_time timestamp_ntz, bucket_rank int""",
)

SALES_BY_STATE = Dataset(
    "marts",
    "sales_by_state",
    """customer_state string, total_orders bigint, total_revenue decimal(22,2),
    avg_order_value double, unique_customers bigint""",
)
SALES_BY_MONTH = Dataset(
    "marts",
    "sales_by_month",
    """order_month string, total_orders bigint, total_revenue decimal(22,2),
    unique_customers bigint""",
    partition_by=("order_month",),
)
PRODUCT_BY_CATEGORY = Dataset(
    "marts",
    "product_by_category",
    """product_category_name string, total_sales bigint, total_revenue decimal(22,2),
    avg_price double, avg_rating double""",
)
CUSTOMER_SEGMENTS = Dataset(
    "marts",
    "customer_segments",
    """customer_id string, customer_state string, last_purchase_date timestamp_ntz,
    frequency bigint, monetary_value decimal(22,2), recency_days int, customer_segment string""",
)

RECOMMENDATIONS = Dataset(
    "model",
    "recommendations",
    "customer_id string, rank int, product_id string, predicted_rating double",
)
RECOMMENDATION_STATS = Dataset(
    "model",
    "recommendation_stats",
    "customer_id string, num_recommendations bigint, avg_predicted_rating double",
)

SOURCE_PROFILE = Dataset(
    "quality",
    "source_profile",
    """table_name string, row_count bigint, column_count int, null_cells bigint,
    duplicate_rows bigint""",
)
CLEANING_AUDIT = Dataset(
    "quality",
    "cleaning_audit",
    """table_name string, rows_before bigint, repeats_removed bigint, invalid_removed bigint,
    rows_after bigint""",
)

COLLECTIONS = ("products", "reviews", "customers")
VIOLATIONS = "violations array<struct<path: string, rule: string>>"

# Incoming documents that passed validation (stored verbatim) or failed it, per collection.
ACCEPTED_WRITES = {
    name: Dataset("accepted_writes", name, "write_no bigint, body string")
    for name in COLLECTIONS
}
REJECTED_WRITES = {
    name: Dataset(
        "rejected_writes", name, f"write_no bigint, body string, {VIOLATIONS}"
    )
    for name in COLLECTIONS
}
# The collections after ingesting all incoming documents, and the writes that were skipped.
INGESTED = {
    name: Dataset(
        "ingested", name, "write_no bigint, document_id string, body string", unit="all"
    )
    for name in COLLECTIONS
}
SKIPPED_WRITES = Dataset(
    "ingested",
    "set_aside",
    f"""write_no bigint, collection_name string, body string, outcome string, {VIOLATIONS},
    document_id string, conflicts_with bigint""",
    unit="all",
)

CATALOG = (
    *CLEANED.values(),
    PRODUCT_DOCUMENTS,
    REVIEW_DOCUMENTS,
    CUSTOMER_DOCUMENTS,
    CUSTOMER_HISTORY_PAGES,
    *ACCEPTED_WRITES.values(),
    *REJECTED_WRITES.values(),
    *INGESTED.values(),
    SKIPPED_WRITES,
    SALES_FACT,
    DELIVERY_FACT,
    CUSTOMER_SPEND,
    PURCHASE_NODES,
    PURCHASE_EDGES,
    COMMERCE_NODES,
    COMMERCE_EDGES,
    ORDERS_BY_DATE,
    ORDERS_BY_CUSTOMER,
    PRODUCT_SALES,
    CUSTOMER_EVENT_SERIES,
    SALES_BY_STATE,
    SALES_BY_MONTH,
    PRODUCT_BY_CATEGORY,
    CUSTOMER_SEGMENTS,
    RECOMMENDATIONS,
    RECOMMENDATION_STATS,
    SOURCE_PROFILE,
    CLEANING_AUDIT,
)


def register_stored_datasets(spark: SparkSession, root: str) -> list[str]:
    """Register each dataset in `root`, in any format, as a temp view and return the view names."""
    stored = [dataset for dataset in CATALOG if dataset.is_stored(spark, root)]
    for dataset in stored:
        dataset.read(spark, root).createOrReplaceTempView(dataset.view_name)
    return [dataset.view_name for dataset in stored]
