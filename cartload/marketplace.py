"""Access to a marketplace's cleaned tables and the data models shared across reports."""

from collections.abc import Sequence
from datetime import date
from functools import cached_property, partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from cartload.operators import facts
from cartload.operators.blocks import block_count
from cartload.operators.cleaning import CLEANERS, clean_order_items
from cartload.operators.customers import customer_spend, merge_accounts
from cartload.operators.graph.baskets import order_baskets
from cartload.operators.graph.purchases import build_offers, build_purchases
from cartload.operators.joins import (
    UNSKEWED_METADATA,
    known,
    mostly_known,
    is_evenly_distributed,
)
from cartload.operators.ranking import first_by_key
from cartload.session import run_concurrently
from cartload.sources.datasets import CLEANED
from cartload.sources.folders import read_input
from cartload.sources.scratch import materialize, materialize_bucketed

# The tables whose rows belong to an order.
ORDER_TABLES = ("orders", "order_items", "reviews", "payments")
ORDERS_PER_BUCKET = 100_000


class Marketplace:
    """Marketplace data read from a folder, using cleaned output if present and raw exports if not.

    Tables are lazy DataFrames, so a query reads only the tables and columns it uses.

    Set `by_order` for jobs that repeatedly join on `order_id`. The `ORDER_TABLES` are then
    co-partitioned during cleaning and need no further shuffle on that key. Tables skewed by very
    large orders are left unbucketed so that joins can split their hot keys.
    """

    def __init__(
        self, spark: SparkSession, folder: str, by_order: bool = False
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.by_order = by_order
        self._tables: dict[str, DataFrame] = {}
        self._stored: set[str] = set()
        self._saving = Lock()

    def table(self, name: str) -> DataFrame:
        """Return the cleaned table for the export `name`."""
        if name not in self._tables:
            is_clean = self._has_cleaned(name)
            read = CLEANED[name].read if is_clean else partial(read_input, name=name)
            rows = read(self.spark, self.folder)
            if self._fits_buckets(name, rows):
                rows = (
                    self._dealt(rows)
                    if is_clean
                    else self._cleaned_in_buckets(name, rows)
                )
                self._tables[name] = rows.withMetadata("order_id", UNSKEWED_METADATA)
            elif is_clean:
                self._tables[name] = rows
                self._stored.add(name)
            else:
                self._tables[name] = CLEANERS[name](rows)
        return self._tables[name]

    def save(self, *names: str) -> None:
        """Materialize the named cleaned tables ahead of a job that reads them several times."""
        with self._saving:
            tables = {name: self.table(name) for name in names}
            unsaved = [name for name in names if name not in self._stored]
            save_tasks = {
                name: partial(self._store, tables[name], name) for name in unsaved
            }
            self._tables.update(run_concurrently(self.spark, save_tasks))
            self._stored.update(unsaved)

    def cleaned_once(self, **columns: Sequence[str]) -> list[DataFrame]:
        """Return the given columns of each table, materialized to avoid cleaning it twice."""
        tables = {name: self.table(name).select(*columns[name]) for name in columns}
        unsaved = [name for name in tables if name not in self._stored]
        save_tasks = {
            name: partial(self._store, tables[name], name) for name in unsaved
        }
        return list((tables | run_concurrently(self.spark, save_tasks)).values())

    def with_tables(self, **tables: DataFrame) -> "Marketplace":
        """Return a copy with the given cleaned tables replaced, keyed by export name."""
        updated = Marketplace(self.spark, self.folder)
        updated._tables = self._tables | tables
        updated._stored = self._stored - tables.keys()
        return updated

    def purchased_between(
        self, first_day: date, last_day: date = date.max
    ) -> "Marketplace":
        """Return a copy with orders and their lines filtered to an inclusive purchase date range.

        Duplicates of a line share an `order_id`, so raw lines can be filtered before they are
        parsed and shuffled for cleaning.
        """
        orders = self.orders.filter(
            to_date(facts.PURCHASED_AT).between(first_day, last_day)
        )
        if "order_items" in self._tables or self._has_cleaned("order_items"):
            lines = known(self.lines, orders, "order_id")
        else:
            raw_lines = read_input(self.spark, self.folder, "order_items")
            lines = clean_order_items(known(raw_lines, orders, "order_id"))
        return self.with_tables(orders=orders, order_items=lines)

    def by_person(self) -> "Marketplace":
        """Return a copy with each person's accounts merged into one customer."""
        merged_customers, orders = merge_accounts(self.customers, self.orders)
        return self.with_tables(customers=merged_customers, orders=orders)

    def with_latest_reviews(self) -> "Marketplace":
        """Return a copy with the latest review per order, so join fan-out cannot inflate revenue."""
        return self.with_tables(reviews=facts.latest_reviews(self.reviews))

    @property
    def orders(self) -> DataFrame:
        """The cleaned orders."""
        return self.table("orders")

    @property
    def lines(self) -> DataFrame:
        """The cleaned order items, one row per unit sold."""
        return self.table("order_items")

    @property
    def customers(self) -> DataFrame:
        """The cleaned customers."""
        return self.table("customers")

    @property
    def products(self) -> DataFrame:
        """The cleaned products."""
        return self.table("products")

    @property
    def sellers(self) -> DataFrame:
        """The cleaned sellers."""
        return self.table("sellers")

    @property
    def reviews(self) -> DataFrame:
        """The cleaned reviews."""
        return self.table("reviews")

    @property
    def payments(self) -> DataFrame:
        """The cleaned payments."""
        return self.table("payments")

    @property
    def ordered_lines(self) -> DataFrame:
        """The order lines that have a matching order."""
        return known(self.lines, self.orders, "order_id")

    @property
    def delivery_fact(self) -> DataFrame:
        """The sales fact table with delivery columns."""
        lines, reviews = self.cleaned_once(
            order_items=facts.LINE_COLUMNS, reviews=("order_id", "review_score")
        )
        return facts.delivery_fact(
            self.orders, lines, self.customers, self.products, reviews, self.payments
        )

    @property
    def order_rollup(self) -> DataFrame:
        """The sales fact table aggregated by order."""
        return facts.order_rollup(self.orders, self.lines, self.reviews)

    @property
    def product_rollup(self) -> DataFrame:
        """The sales fact table aggregated by product."""
        (lines,) = self.cleaned_once(order_items=facts.LINE_COLUMNS)
        return facts.product_rollup(self.orders, lines, self.reviews)

    @property
    def order_totals(self) -> DataFrame:
        """Every order with the totals of its lines."""
        return facts.order_totals(self.orders, self.lines)

    @property
    def sold_orders(self) -> DataFrame:
        """The orders that have at least one line, with their totals."""
        return facts.sold_orders(self.orders, self.lines)

    @property
    def customer_spend(self) -> DataFrame:
        """Latest purchase, line count and total spend for each buyer in the customers table."""
        return customer_spend(self.sold_orders, self.customers)

    @property
    def purchases(self) -> DataFrame:
        """The purchase graph edges, one per matched customer, order and product."""
        tables = self.lines, self.orders, self.customers, self.products
        are_materialized = self.by_order and {"orders", "order_items"} <= self._stored
        return build_purchases(
            *tables, among=mostly_known if are_materialized else known
        )

    @property
    def offers(self) -> DataFrame:
        """Pairs of seller and sold product id, for sellers in the sellers table."""
        return known(build_offers(self.lines, self.orders), self.sellers, "seller_id")

    @property
    def baskets(self) -> DataFrame:
        """The distinct products in each order, excluding unmatched products and orders."""
        return order_baskets(self.lines, self.orders, self.products)

    def _has_cleaned(self, name: str) -> bool:
        return CLEANED[name].is_stored(self.spark, self.folder)

    @cached_property
    def _buckets(self) -> int:
        if self._has_cleaned("orders"):
            orders = CLEANED["orders"].read(self.spark, self.folder)
        else:
            orders = read_input(self.spark, self.folder, "orders")
        return block_count(self.spark, orders.count(), ORDERS_PER_BUCKET)

    def _fits_buckets(self, name: str, rows: DataFrame) -> bool:
        bucketing_enabled = self.by_order and name in ORDER_TABLES
        return bucketing_enabled and is_evenly_distributed(
            rows, "order_id", self._buckets
        )

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return rows.repartition(self._buckets, "order_id")

    def _cleaned_in_buckets(self, name: str, raw: DataFrame) -> DataFrame:
        """Clean and bucket a table, in one shuffle if its deduplication key includes `order_id`."""
        clean = CLEANERS[name]
        if name == "reviews":
            return self._dealt(clean(raw))
        if name == "payments":
            return clean(self._dealt(raw))
        return clean(raw, lambda typed, key: first_by_key(self._dealt(typed), key))

    def _store(self, rows: DataFrame, name: str) -> DataFrame:
        if any(field.metadata == UNSKEWED_METADATA for field in rows.schema):
            return materialize_bucketed(rows, name, "order_id", self._buckets)
        return materialize(rows, name)
