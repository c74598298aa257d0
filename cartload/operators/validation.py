"""Document collection schemas and validation of incoming writes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_json, size, when

from cartload.functions.json_rules import (
    Rule,
    parse_document,
    find_violations,
    clamp_large_integers,
)
from cartload.operators.joins import balanced_join, union_by_name
from cartload.operators.cleaning import MAX_REVIEW_SCORE, MIN_REVIEW_SCORE

STRING = Rule("string")
INTEGER = Rule("integer")
NUMBER = Rule("number")
TIME = Rule("time")


def _object_rule(**members: Rule) -> Rule:
    return Rule("object", members=members)


# The fields that each collection declares, with their types and allowed values.
COLLECTION_RULES = {
    "products": _object_rule(
        product_id=Rule("string", required=True),
        product_category=Rule("string", required=True),
        name_length=Rule("integer", required=True),
        description_length=Rule("integer", required=True),
        photos_qty=INTEGER,
        weight_g=INTEGER,
        length_cm=INTEGER,
        height_cm=INTEGER,
        width_cm=INTEGER,
        attributes=_object_rule(),
        created_at=TIME,
        updated_at=TIME,
    ),
    "reviews": _object_rule(
        review_id=Rule("string", required=True),
        order_id=Rule("string", required=True),
        customer_id=STRING,
        review_score=Rule(
            "integer", required=True, between=(MIN_REVIEW_SCORE, MAX_REVIEW_SCORE)
        ),
        review_comment_title=Rule("string", nullable=True),
        review_comment_message=Rule("string", nullable=True),
        review_creation_date=TIME,
        review_answer_timestamp=Rule("time", nullable=True),
        sentiment=_object_rule(
            polarity=NUMBER,
            subjectivity=NUMBER,
            classification=Rule("string", one_of=("positive", "neutral", "negative")),
        ),
        order_details=_object_rule(
            product_id=STRING,
            product_category=STRING,
            price=NUMBER,
            delivery_status=STRING,
        ),
    ),
    "customers": _object_rule(
        customer_id=Rule("string", required=True),
        customer_unique_id=Rule("string", required=True),
        customer_zip_code_prefix=STRING,
        customer_city=STRING,
        customer_state=STRING,
        location=_object_rule(
            type=Rule("string", one_of=("Point",)), coordinates=Rule("array")
        ),
        profile=_object_rule(
            segment=Rule(
                "string", one_of=("Champions", "Loyal", "At Risk", "Lost", "New")
            ),
            lifetime_value=NUMBER,
            total_orders=INTEGER,
            avg_order_value=NUMBER,
            last_purchase_date=TIME,
            signup_date=TIME,
        ),
        order_history=Rule(
            "array",
            entries=_object_rule(
                order_id=STRING, purchase_date=TIME, total_amount=NUMBER, status=STRING
            ),
        ),
    ),
}


# The id field of each collection, and the collections in which it must be unique.
ID_FIELDS = {
    "products": "product_id",
    "reviews": "review_id",
    "customers": "customer_id",
}
UNIQUE_COLLECTIONS = ("products", "customers")

STORED = "stored"
DUPLICATE = "duplicate"
INVALID = "invalid"
UNROUTED = "unrouted"


def validate_writes(writes: DataFrame, collection: str) -> DataFrame:
    """Return the writes to `collection` with their `violations`; an empty array means valid."""
    return (
        writes.filter(col("collection_name") == collection)
        .withColumn("document", parse_document(clamp_large_integers(col("body"))))
        .select(
            "write_no",
            "collection_name",
            "body",
            find_violations(col("document"), COLLECTION_RULES[collection]).alias(
                "violations"
            ),
        )
    )


def validate_all_writes(writes: DataFrame) -> DataFrame:
    """Return every write with its `violations`, which is null if the collection is unknown."""
    is_routed = col("collection_name").isin(*COLLECTION_RULES).eqNullSafe(True)
    validated = [validate_writes(writes, collection) for collection in COLLECTION_RULES]
    return union_by_name([*validated, writes.filter(~is_routed)])


def with_insert_outcomes(validated: DataFrame) -> DataFrame:
    """Add the `outcome` each write would have if the writes were inserted in order.

    `validated` is the materialized output of `validate_all_writes`. Valid writes get a
    `document_id`. In a collection with unique ids, the first valid write of an id is stored;
    later ones are duplicates that reference it in `conflicts_with`.
    """
    collection = col("collection_name")
    is_valid = size("violations") == 0
    parsed = from_json(
        "body", ", ".join(f"{field} string" for field in ID_FIELDS.values())
    )
    ids = (when(collection == name, parsed[field]) for name, field in ID_FIELDS.items())
    document_id = coalesce(*ids)
    writes_with_id = validated.withColumn("document_id", when(is_valid, document_id))
    join_keys = ["collection_name", "document_id"]
    first_writes = writes_with_id.filter(
        collection.isin(*UNIQUE_COLLECTIONS) & is_valid
    ).groupBy(*join_keys)
    first_writes = first_writes.agg(F.min("write_no").alias("holder"))
    is_duplicate = col("holder") < col("write_no")
    outcome = (
        when(col("violations").isNull(), UNROUTED)
        .when(~is_valid, INVALID)
        .when(is_duplicate, DUPLICATE)
        .otherwise(STORED)
    )
    return balanced_join(writes_with_id, first_writes, join_keys, "left").select(
        *writes_with_id.columns,
        outcome.alias("outcome"),
        when(is_duplicate, col("holder")).alias("conflicts_with"),
    )
