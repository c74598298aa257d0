"""JSON validation rules, evaluated as column expressions over Spark's variant type."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    is_variant_null,
    lit,
    parse_json,
    regexp_replace,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)

from cartload.functions.parsing import to_time

JsonType = Literal["string", "integer", "number", "time", "object", "array"]

ROOT = "$"

# Patterns matching the `schema_of_variant` output for each JSON type.
VARIANT_TYPES = {
    "string": r"^STRING",
    "integer": r"^BIGINT",
    "number": r"^(BIGINT|DECIMAL|DOUBLE)",
    "time": r"^STRING",
    "object": r"^OBJECT",
    "array": r"^ARRAY",
}

# Matches integers that may overflow a bigint and would then be parsed as another numeric type.
LONG_INTEGER = r"(?<=[\s:,\[])(-?)[1-9][0-9]{18,}+(?![.eE])"


@dataclass(frozen=True)
class Rule:
    """Schema constraints for a JSON value. Types are not coerced: a numeric string is a string.

    `members` holds the rules for object fields, and `entries` the rule for array elements. Fields
    without a rule are allowed.
    """

    kind: JsonType
    required: bool = False
    nullable: bool = False
    one_of: tuple[str, ...] = ()
    between: tuple[int, int] | None = None
    members: Mapping[str, "Rule"] = field(default_factory=dict)
    entries: "Rule | None" = None


def parse_document(body: Column) -> Column:
    """Parse JSON text as a variant. Return JSON null unless it is exactly one well-formed value."""
    # The parser ignores trailing content after the first value. To detect it, parse the text in an
    # array, followed by its own hash as a sentinel, and require the sentinel to be at index 1.
    sentinel = xxhash64(body)
    wrapped = try_parse_json(concat(lit("["), body, lit(","), sentinel, lit("]")))
    valid = F.filter(
        array(wrapped), lambda pair: try_variant_get(pair, "$[1]", "long") == sentinel
    )
    document = variant_get(get(valid, 0), "$[0]", "variant")
    return coalesce(document, parse_json(lit("null")))


def clamp_large_integers(body: Column) -> Column:
    """Clamp oversized integers in JSON text to 18 digits, so they are still parsed as integers.

    Digits inside strings may change too, so use the result only for `find_violations`.
    """
    return regexp_replace(body, LONG_INTEGER, "$1" + r"\9" * 18)


def find_violations(document: Column, rule: Rule) -> Column:
    """Return an array with a (path, rule) struct for each invalid field of a parsed document.

    Paths use dot notation with zero-based array indexes. The violated rule is 'required', 'enum',
    'type' or 'range'. Violations nested inside a field of the wrong type are not reported.
    """
    return _collect_violations(document, rule, path=None)


def _collect_violations(value: Column, rule: Rule, path: Column | None) -> Column:
    violation = struct(
        (lit(ROOT) if path is None else path).alias("path"),
        _get_violated_rule(value, rule).alias("rule"),
    )
    violations = [F.filter(array(violation), lambda entry: entry["rule"].isNotNull())]
    for name, member_rule in rule.members.items():
        member = try_variant_get(value, f"$['{name}']", "variant")
        violations.append(
            _collect_violations(member, member_rule, _append_path(path, lit(name)))
        )
    if rule.entries:
        entry_violations = transform(
            try_variant_get(value, "$", "array<variant>"),
            lambda entry, index: _collect_violations(
                entry, rule.entries, _append_path(path, index)
            ),
        )
        violations.append(flatten(entry_violations))
    direct, *nested = violations
    return (
        when(_matches_type(value, rule), concat(*nested)).otherwise(direct)
        if nested
        else direct
    )


def _get_violated_rule(value: Column, rule: Rule) -> Column:
    violated_rule = when(value.isNull(), "required" if rule.required else None)
    if rule.nullable:
        violated_rule = violated_rule.when(is_variant_null(value), None)
    if rule.one_of:
        is_allowed = _matches_type(value, rule) & value.try_cast("string").isin(
            *rule.one_of
        )
        return violated_rule.when(~is_allowed, "enum")
    violated_rule = violated_rule.when(~_matches_type(value, rule), "type")
    if rule.between:
        violated_rule = violated_rule.when(
            ~value.try_cast("double").between(*rule.between), "range"
        )
    return violated_rule


def _matches_type(value: Column, rule: Rule) -> Column:
    matches = schema_of_variant(value).rlike(VARIANT_TYPES[rule.kind])
    if rule.kind == "time":
        return matches & to_time(value.try_cast("string")).isNotNull()
    return matches


def _append_path(path: Column | None, segment: Column) -> Column:
    return segment if path is None else concat_ws(".", path, segment)
