"""Build and query the purchase graph, whose edges link customers to the products they bought."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    least,
    lit,
    max_by,
    sequence,
    size,
    struct,
)

from cartload.functions.money import total
from cartload.functions.text import category_label
from cartload.operators.facts import PURCHASED_AT
from cartload.operators.graph.model import (
    CUSTOMER,
    PRODUCT,
    PURCHASED,
    Graph,
    to_edges,
    to_nodes,
    node_id,
    node_key,
)
from cartload.operators.joins import balanced_join, known, union_by_name
from cartload.operators.ranking import top_per_group
from cartload.sources.inputs import ROW_NO
from cartload.sources.scratch import materialize


def build_purchases(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    among: Callable[[DataFrame, DataFrame, str], DataFrame] = known,
) -> DataFrame:
    """Build one purchase per customer, order and product, dropping rows with unmatched keys.

    Multiple units in one order are deduplicated to one purchase with the price and freight of the
    last line, whose row number is `last_row_no`. `among` is the semi-join that keeps rows whose key
    exists in the reference table.
    """
    order_products = lines.groupBy("order_id", "product_id").agg(
        max_by("price", ROW_NO).alias("price"),
        max_by("freight_value", ROW_NO).alias("freight_value"),
        F.max(ROW_NO).alias("last_row_no"),
    )
    purchases = balanced_join(
        order_products, orders.select("order_id", "customer_id"), "order_id"
    )
    valid_purchases = among(
        among(purchases, customers, "customer_id"), products, "product_id"
    )
    return valid_purchases.select("customer_id", *order_products.columns)


def build_offers(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate the order line count and first sale time per seller id and product id."""
    return (
        balanced_join(lines, orders.select("order_id", PURCHASED_AT), "order_id")
        .groupBy("seller_id", "product_id")
        .agg(count("*").alias("quantity"), F.min(PURCHASED_AT).alias("first_sale"))
    )


def purchase_counts(purchases: DataFrame) -> DataFrame:
    """Collapse parallel edges into a purchase count (`weight`) per customer and product."""
    return purchases.groupBy("customer_id", "product_id").agg(
        count("*").alias("weight")
    )


def build_purchase_graph(
    purchases: DataFrame, customers: DataFrame, products: DataFrame
) -> Graph:
    """Build a graph with purchases as edges and only the customers and products they reference as nodes."""
    buyers = customers.join(purchases.select("customer_id").distinct(), "customer_id")
    purchased_products = products.join(
        purchases.select("product_id").distinct(), "product_id"
    )
    nodes = [
        to_nodes(_select_addresses(buyers), CUSTOMER, "customer_id", "city", "state"),
        to_nodes(
            _select_categories(purchased_products), PRODUCT, "product_id", "category"
        ),
    ]
    edges = to_edges(
        purchases,
        PURCHASED,
        node_id(CUSTOMER, "customer_id"),
        node_id(PRODUCT, "product_id"),
        *purchases.drop("customer_id", "product_id").columns,
    )
    return Graph(union_by_name(nodes), edges)


def extract_purchases(graph: Graph) -> DataFrame:
    """Return the edges of a stored or streamed purchase graph in the `build_purchases` schema."""
    return graph.edges.select(
        node_key("src").alias("customer_id"),
        "order_id",
        node_key("dst").alias("product_id"),
        *graph.edges.drop("edge_type", "src", "dst", "order_id").columns,
    )


def purchase_triplets(graph: Graph) -> DataFrame:
    """Join each purchase edge to the properties of its source and destination nodes."""
    label = col("label")
    customer_nodes = graph.nodes.filter(label == CUSTOMER).selectExpr(
        "node_id AS src", "city", "state"
    )
    product_nodes = graph.nodes.filter(label == PRODUCT).selectExpr(
        "node_id AS dst", "category"
    )
    return balanced_join(
        balanced_join(graph.edges, customer_nodes, "src"), product_nodes, "dst"
    ).select(
        node_key("src").alias("customer_id"),
        "order_id",
        node_key("dst").alias("product_id"),
        "city",
        "state",
        "category",
        "price",
        "freight_value",
    )


def top_purchasers(
    purchases: DataFrame, customers: DataFrame, k: int = 20
) -> DataFrame:
    """Return the top `k` customers by purchase count, with the total price of their purchases."""
    customer_totals = purchases.groupBy("customer_id").agg(
        count("*").alias("purchases"), total("price").alias("total_spent")
    )
    return (
        _select_addresses(customers)
        .join(customer_totals, "customer_id")
        .orderBy(desc("purchases"), "customer_id")
        .limit(k)
    )


def customer_seller_paths(
    purchases: DataFrame, offers: DataFrame, k: int = 10
) -> DataFrame:
    """Return each customer's first `k` paths through a purchase to any seller of the product.

    Paths are sorted by product, seller and order. Only a product's first `k` sellers and a
    customer's first `k` purchases can appear in them, so both are limited before the explode.
    """
    sellers = (
        top_per_group(offers, ["product_id"], ["seller_id"], k)
        .groupBy("product_id")
        .agg(collect_list("seller_id").alias("sellers"))
    )
    purchases_with_sellers = balanced_join(purchases, sellers, "product_id")
    paths = top_per_group(
        purchases_with_sellers, ["customer_id"], ["product_id", "order_id"], k
    ).withColumn("seller_id", explode("sellers"))
    path_columns = ["product_id", "seller_id", "order_id"]
    ranked = top_per_group(paths, ["customer_id"], path_columns, k, rank="path_rank")
    return ranked.select("customer_id", "path_rank", *path_columns)


def shared_product_pairs(purchases: DataFrame, k: int = 20) -> DataFrame:
    """Return the first `k` rows, ordered by id, that pair two customers who bought the same product.

    Each pair of purchases yields a row in both directions. The first `k` rows can only involve a
    product's `k + 1` lowest buyer ids, and `customer_1` must be among the `k` lowest such customers.
    """
    buyers = materialize(
        top_per_group(
            purchase_counts(purchases), ["product_id"], ["customer_id"], k + 1
        )
        .groupBy("product_id")
        .agg(collect_list(struct("customer_id", "weight")).alias("buyers"))
        .filter(size("buyers") > 1),
        "lowest-buyers",
    )
    exploded_buyers = buyers.select("product_id", "buyers", inline("buyers"))
    first_customers = (
        exploded_buyers.select("customer_id").distinct().orderBy("customer_id").limit(k)
    )
    pair_columns = ["customer_1", "customer_2", "product_id"]
    distinct_pairs = (
        exploded_buyers.join(broadcast(first_customers), "customer_id")
        .withColumn("other", explode("buyers"))
        .filter(col("customer_id") != col("other.customer_id"))
        .select(
            col("customer_id").alias("customer_1"),
            col("other.customer_id").alias("customer_2"),
            "product_id",
            (least("weight", lit(k)) * least("other.weight", lit(k))).alias("copies"),
        )
    )
    return (
        distinct_pairs.orderBy(*pair_columns)
        .limit(k)
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select(*pair_columns)
        .orderBy(*pair_columns)
        .limit(k)
    )


def with_product_category(
    df: DataFrame,
    products: DataFrame,
    product_column: str = "product_id",
    category_column: str = "category",
) -> DataFrame:
    """Join on `product_column` to add the category as `category_column`, dropping unmatched rows."""
    return balanced_join(
        df,
        _select_categories(products).toDF(product_column, category_column),
        product_column,
    )


def _select_addresses(customers: DataFrame) -> DataFrame:
    return customers.selectExpr(
        "customer_id", "customer_city AS city", "customer_state AS state"
    )


def _select_categories(products: DataFrame) -> DataFrame:
    return products.select(
        "product_id", category_label("product_category_name").alias("category")
    )
