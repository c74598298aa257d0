"""Small synthetic marketplace datasets for tests. Malformed values are intentional."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cartload.sources.inputs import (
    EXPORTS,
    FEED_SCHEMAS,
    ORDER_TIMESTAMP_COLUMNS,
    PRODUCT_MEASURES,
    ROW_NO,
)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

EDGE_CASE_NUMBERS = [
    None,
    "NaN",
    "12,90",
    "1e2",
    "-0.001",
    "-0",
    "-7.5",
    " 4.005 ",
    "+3",
    "5.",
    "\t5",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "pending",
    "2018-02-30 10:15:00",
    "2018-03-01",
    "2018-03-01 10:00:00\n",
]
# In Sao Paulo the first local time is nonexistent (DST gap) and the second is ambiguous (overlap).
DST_TRANSITION_TIMESTAMPS = ["2018-11-04 00:30:00", "2018-02-17 23:30:00"]
EDGE_CASE_TEXTS = [
    None,
    " ",
    'a "b", c',
    "one\ntwo",
    "one\r\ntwo",
    "back\\",
    "\N{SNOWMAN}",
    "NaN",
    "#x",
]
CITIES = [
    None,
    " ",
    "Vila Nova",
    "\tvila nova\N{NO-BREAK SPACE}",
    "S\xc3O JO\xc3O",
    "porto",
]
STATES = [None, " ", "aa", " AA", "bb\t", "Cc"]
ZIPS = [None, "123", "12345", "1234567"]


def make_arrow_table(name: str, rows: list[dict], first_row_no: int = 1) -> pa.Table:
    """Build an export or feed table. Missing fields are null; rows are numbered in input order."""
    ddl = EXPORTS[name].schema if name in EXPORTS else FEED_SCHEMAS[name]
    columns = (column.split() for column in ddl.split(","))
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    numbered_rows = [
        {ROW_NO: row_no, **row} for row_no, row in enumerate(rows, first_row_no)
    ]
    return pa.Table.from_pylist(numbered_rows, schema)


def write_shop(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet in reverse row order. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in (*EXPORTS, *FEED_SCHEMAS):
        table = make_arrow_table(name, tables.get(name, []))
        file_name = f"raw_{name}.parquet" if name in EXPORTS else f"{name}.parquet"
        pq.write_table(table[::-1] if table.num_rows else table, data_dir / file_name)
    return str(data_dir)


def order(
    order_id: str,
    customer_id: str | None,
    purchased_at: str | None = None,
    **extra_fields,
) -> dict:
    """Build a raw order record."""
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_purchase_timestamp": purchased_at,
        **extra_fields,
    }


def make_order_line(
    order_id: str, item_id: int, product_id: str | None, price: str, freight: str = "0"
) -> dict:
    """Build a raw order line record."""
    return {
        "order_id": order_id,
        "order_item_id": str(item_id),
        "product_id": product_id,
        "price": price,
        "freight_value": freight,
    }


def make_review(
    review_id: str, order_id: str | None, score: str, message: str | None = None
) -> dict:
    """Build a raw review record."""
    return {
        "review_id": review_id,
        "order_id": order_id,
        "review_score": score,
        "review_comment_message": message,
    }


def generate_edge_case_shop(seed: int = 7) -> dict[str, list[dict]]:
    """Generate tables with nulls, duplicates, ties, orphaned rows and a hot key per foreign key.

    All tables draw their IDs from the same short strings, so a customer, a product and a seller
    can have the same ID.
    """
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_edge_case(value, edge_cases: list):
        return choice(edge_cases) if rng.random() < 0.15 else value

    def generate_ids_with_duplicates(count: int) -> list[str]:
        ids = [*range(count), *(rng.randrange(count) for _ in range(count // 4))]
        return [str(number) for number in rng.sample(ids, len(ids))]

    def random_foreign_key(count: int, nullable: bool = True) -> str | None:
        key = "0" if rng.random() < 1 / 3 else str(rng.randrange(count))
        return maybe_edge_case(
            key, ["unknown", " 1", *([None] if nullable else []), key, key]
        )

    def random_datetime() -> datetime:
        return datetime(2019, 2, 3) - timedelta(
            hours=rng.randrange(24 * choice([60, 420]))
        )

    def random_timestamp() -> str | None:
        return maybe_edge_case(
            str(random_datetime()), EDGE_CASE_TIMESTAMPS + DST_TRANSITION_TIMESTAMPS
        )

    def random_number(*values: str) -> str | None:
        return maybe_edge_case(choice(values), EDGE_CASE_NUMBERS)

    def random_address(prefix: str) -> dict:
        return {
            f"{prefix}_zip_code_prefix": choice(ZIPS),
            f"{prefix}_city": choice(CITIES),
            f"{prefix}_state": choice(STATES),
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 5)

    def random_event_time() -> datetime | None:
        start = datetime.fromisoformat(choice(DST_TRANSITION_TIMESTAMPS))
        return maybe_edge_case(
            start + timedelta(milliseconds=rng.randrange(300_000)), [None]
        )

    return {
        "orders": [
            order(
                order_id,
                random_foreign_key(40),
                order_status=choice([None, "delivered", "DELIVERED"]),
            )
            | {name: random_timestamp() for name in ORDER_TIMESTAMP_COLUMNS}
            for order_id in generate_ids_with_duplicates(200)
        ],
        "order_items": [
            make_order_line(
                random_foreign_key(210, nullable=False),
                0,
                random_foreign_key(25),
                random_number("10", "75.00", "149.995"),
            )
            | {
                "order_item_id": random_number(*"123456"),
                "freight_value": random_number("0", "5.25"),
            }
            | {
                "seller_id": random_foreign_key(14),
                "shipping_limit_date": random_timestamp(),
            }
            for _ in range(700)
        ],
        "customers": [
            {
                "customer_id": customer_id,
                "customer_unique_id": random_foreign_key(60),
                "signup_date": random_timestamp(),
            }
            | {
                "lon": random_number("-46.6", "-46.9", "313.4"),
                "lat": random_number("-23.5", "-23.6", "-24.1"),
            }
            | random_address("customer")
            for customer_id in generate_ids_with_duplicates(45)
        ],
        "products": [
            {name: random_number("0", "12.7", "900") for name in PRODUCT_MEASURES}
            | {"product_id": product_id}
            | {
                "product_category_name": choice(
                    [None, "toys", "Toys", "tools", "unknown"]
                )
            }
            for product_id in generate_ids_with_duplicates(28)
        ],
        "sellers": [
            {"seller_id": seller_id} | random_address("seller")
            for seller_id in generate_ids_with_duplicates(13)
        ],
        "reviews": [
            make_review(
                review_id,
                random_foreign_key(210),
                random_number(*"123456", "4.5", "5.0", "5.01", "0.9"),
            )
            | {
                "review_comment_title": choice(EDGE_CASE_TEXTS),
                "review_comment_message": choice(EDGE_CASE_TEXTS),
            }
            | {
                "review_creation_date": random_timestamp(),
                "review_answer_timestamp": random_timestamp(),
            }
            for review_id in generate_ids_with_duplicates(180)
        ],
        "payments": [
            {"order_id": random_foreign_key(210, nullable=False)}
            | {"payment_type": choice([None, "card", "slip"])}
            | {
                "payment_installments": random_number("0", "2.9"),
                "payment_value": random_number("10.5", "10.50"),
            }
            for _ in range(250)
        ],
        "customer_events": add_duplicates(
            [
                {
                    "event_id": event_id,
                    "customer_id": random_foreign_key(8),
                    "event_time": random_event_time(),
                }
                | {
                    "received_at": random_datetime(),
                    "event_type": choice([None, "view"]),
                }
                for event_id in range(200)
            ]
        ),
        "customer_referrals": add_duplicates(
            [
                {
                    "referrer_id": random_foreign_key(50),
                    "referred_id": random_foreign_key(50),
                }
                | {
                    "referred_at": maybe_edge_case(
                        random_datetime(), [None, datetime(2021, 5, 5)]
                    )
                }
                for _ in range(60)
            ]
        ),
        "lookup_requests": [
            {
                "request_id": request_id,
                "customer_id": random_foreign_key(48),
                "product_id": random_foreign_key(30),
            }
            for request_id in range(40)
        ],
    }
