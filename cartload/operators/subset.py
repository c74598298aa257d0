"""Extract a small sample that preserves referential integrity, for demos and experiments."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

from cartload.sources.inputs import ROW_NO
from cartload.sources.scratch import materialize


class Subset(NamedTuple):
    """Sampled order lines and exactly the orders, customers and products they reference."""

    lines: DataFrame
    orders: DataFrame
    customers: DataFrame
    products: DataFrame


def consistent_subset(
    orders: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    max_orders: int = 100,
    max_ids: int = 100,
    max_lines: int = 200,
) -> Subset:
    """Build a referentially consistent sample from the first orders in the input.

    Select the first `max_ids` customers and products that appear in the lines of the first
    `max_orders` orders. Take the first `max_lines` lines that reference both a selected customer
    and a selected product, and keep those whose customer and product both exist. These limits
    also bound the size of every broadcast.
    """
    first_orders = (
        orders.orderBy(ROW_NO)
        .limit(max_orders)
        .select("order_id", "customer_id", col(ROW_NO).alias("order_row_no"))
    )
    order_lines = materialize(
        lines.join(broadcast(first_orders), "order_id").select(
            struct("order_row_no", ROW_NO).alias("place"),
            col(ROW_NO).alias("line_row_no"),
            "order_id",
            "customer_id",
            "product_id",
            "price",
            "freight_value",
        ),
        "subset-sequence",
    )
    sample = order_lines
    for key in ("customer_id", "product_id"):
        first_seen = (
            order_lines.dropna(subset=key)
            .groupBy(key)
            .agg(F.min("place").alias("place"))
        )
        sample = _broadcast_semi_join(
            sample, first_seen.orderBy("place").limit(max_ids), key
        )
    sample = materialize(sample.orderBy("place").limit(max_lines), "subset-candidates")

    valid_lines = sample
    for key, table in (("customer_id", customers), ("product_id", products)):
        valid_lines = _broadcast_semi_join(
            valid_lines, _broadcast_semi_join(table, sample, key), key
        )
    valid_lines = materialize(valid_lines.drop("place"), "subset-lines")
    return Subset(
        lines=valid_lines,
        orders=_broadcast_semi_join(orders, valid_lines, "order_id"),
        customers=_broadcast_semi_join(customers, valid_lines, "customer_id"),
        products=_broadcast_semi_join(products, valid_lines, "product_id"),
    )


def _broadcast_semi_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    return rows.join(broadcast(lookup.select(key)), key, "left_semi").select(
        *rows.columns
    )
