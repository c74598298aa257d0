"""Schema validation of incoming documents. The malformed bodies in this module are synthetic."""

import json
import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from cartload.jobs import documents as document_jobs
from cartload.marketplace import Marketplace
from cartload.operators.validation import COLLECTION_RULES
from cartload.plans import documents
from cartload.plans.defaults import AS_OF
from cartload.sources.datasets import (
    ACCEPTED_WRITES,
    CUSTOMER_DOCUMENTS,
    REVIEW_DOCUMENTS,
)
from tests.comparison import collect_sorted_tuples
from tests.shops import write_shop

QUERIES = {
    "products": documents.validate_product_documents,
    "reviews": documents.validate_review_documents,
    "customers": documents.validate_customer_documents,
}

REVIEW_FIELDS = '"review_id": "r", "order_id": "o"'
CUSTOMER_FIELDS = '"customer_id": "c", "customer_unique_id": "u"'
NOT_AN_OBJECT = {"$": "type"}

REVIEW_CASES = {
    None: NOT_AN_OBJECT,
    "": NOT_AN_OBJECT,
    "null": NOT_AN_OBJECT,
    "[{}]": NOT_AN_OBJECT,
    "{'review_id': 'r'}": NOT_AN_OBJECT,
    "{" + REVIEW_FIELDS: NOT_AN_OBJECT,
    "{} trailing": NOT_AN_OBJECT,
    "{}{}": NOT_AN_OBJECT,
    '{}, "more": 1': NOT_AN_OBJECT,
    "{}}]": NOT_AN_OBJECT,
    '{"Review_id": "r"}': dict.fromkeys(
        ["review_id", "order_id", "review_score"], "required"
    ),
    ' {%s, "review_score": 5, "extra": [1]}\n' % REVIEW_FIELDS: {},
    '{%s, "review_score": 9, "review_score": 1}' % REVIEW_FIELDS: {},
    '{%s, "review_score": 4.0}' % REVIEW_FIELDS: {"review_score": "type"},
    '{%s, "review_score": 4e0}' % REVIEW_FIELDS: {"review_score": "type"},
    '{%s, "review_score": "4"}' % REVIEW_FIELDS: {"review_score": "type"},
    '{%s, "review_score": true}' % REVIEW_FIELDS: {"review_score": "type"},
    '{%s, "review_score": null, "review_comment_title": null}'
    % REVIEW_FIELDS: {"review_score": "type"},
    '{%s, "review_score": 0}' % REVIEW_FIELDS: {"review_score": "range"},
    '{%s, "review_score": 123456789012345678901}'
    % REVIEW_FIELDS: {"review_score": "range"},
    '{%s, "review_score": 1, "sentiment": [{"polarity": "x"}]}'
    % REVIEW_FIELDS: {"sentiment": "type"},
    '{%s, "review_score": 1, "sentiment": {"polarity": 1, "classification": 3}}'
    % REVIEW_FIELDS: {"sentiment.classification": "enum"},
}
CUSTOMER_CASES = {
    '{%s, "order_history": []}' % CUSTOMER_FIELDS: {},
    '{%s, "order_history": {"status": 1}}' % CUSTOMER_FIELDS: {"order_history": "type"},
    '{%s, "order_history": [{}, null, {"purchase_date": "2018-02-30 00:00:00"}]}'
    % CUSTOMER_FIELDS: {
        "order_history.1": "type",
        "order_history.2.purchase_date": "type",
    },
    '{%s, "location": {"type": null, "coordinates": [null, "x"]}}'
    % CUSTOMER_FIELDS: {"location.type": "enum"},
}


def is_valid_timestamp(value):
    try:
        return bool(
            re.fullmatch(r"[\d-]{10} [\d:]{8}", value) and datetime.fromisoformat(value)
        )
    except (TypeError, ValueError):
        return False


def find_violations(value, rule, path=()):
    """Yield (path, violation type) for each rule violation in a parsed JSON value."""
    types = {
        "string": [str],
        "integer": [int],
        "number": [int, float],
        "object": [dict],
    }
    has_valid_type = (
        is_valid_timestamp(value)
        if rule.kind == "time"
        else type(value) in types.get(rule.kind, [list])
    )
    field_path = ".".join(path) or "$"
    if value is None and rule.nullable:
        return
    if rule.one_of and value not in rule.one_of:
        yield field_path, "enum"
    elif not has_valid_type:
        yield field_path, "type"
    elif rule.between and not rule.between[0] <= value <= rule.between[1]:
        yield field_path, "range"
    elif rule.entries:
        for index, entry in enumerate(value):
            yield from find_violations(entry, rule.entries, (*path, str(index)))
    else:
        for name, field_rule in rule.members.items():
            if name in value:
                yield from find_violations(value[name], field_rule, (*path, name))
            elif field_rule.required:
                yield ".".join((*path, name)), "required"


def try_parse_json(body):
    try:
        return json.loads(body)
    except (TypeError, ValueError):
        return None


@pytest.mark.parametrize("collection", QUERIES)
def test_violations_match_python_reference(spark, sample_dir, tmp_path, collection):
    writes = pq.read_table(f"{sample_dir}/document_writes.parquet").to_pylist()
    bodies = {
        w["write_no"]: w["body"] for w in writes if w["collection_name"] == collection
    }
    expected = sorted(
        (write_no, *violation)
        for write_no, body in bodies.items()
        for violation in find_violations(
            try_parse_json(body), COLLECTION_RULES[collection]
        )
    )
    assert (
        collect_sorted_tuples(QUERIES[collection](spark, sample_dir, str(tmp_path)))
        == expected
        != []
    )
    valid_write_nos = bodies.keys() - {write_no for write_no, _, _ in expected}
    accepted_df = ACCEPTED_WRITES[collection].read(spark, str(tmp_path))
    assert collect_sorted_tuples(accepted_df) == [
        (write_no, bodies[write_no]) for write_no in sorted(valid_write_nos)
    ]


@pytest.mark.parametrize(
    ("collection", "cases"), [("reviews", REVIEW_CASES), ("customers", CUSTOMER_CASES)]
)
def test_edge_case_documents_report_expected_violations(
    spark, tmp_path, collection, cases
):
    bodies = list(cases)
    writes = [
        {"write_no": write_no, "collection_name": collection, "body": body}
        for write_no, body in enumerate(bodies)
    ]
    writes.append({"write_no": -1, "collection_name": collection.upper(), "body": "{}"})
    actual = {body: {} for body in bodies}
    data_dir = write_shop(tmp_path, document_writes=writes)
    for write_no, path, rule in QUERIES[collection](spark, data_dir).collect():
        actual[bodies[write_no]][path] = rule
    assert actual == cases


def test_documents_written_by_jobs_pass_schema_validation(spark, tiny_dir, tmp_path):
    marketplace = Marketplace(spark, tiny_dir)
    root = str(tmp_path)
    document_jobs.load_reviews(marketplace, root, score_sentiment=True)
    document_jobs.load_customers(marketplace, root, AS_OF)
    for dataset, required_field in (
        (REVIEW_DOCUMENTS, "order_id"),
        (CUSTOMER_DOCUMENTS, "unique_id"),
    ):
        bodies_df = spark.read.text(dataset.path(root)).filter(
            f"contains(value, '{required_field}')"
        )
        writes_df = bodies_df.selectExpr(
            "0L write_no", f"'{dataset.name}' collection_name", "value body"
        )
        assert (
            document_jobs.validate_and_store_writes(
                writes_df, dataset.name, root
            ).collect()
            == []
        )
        assert ACCEPTED_WRITES[dataset.name].read(spark, root).count() > 100
