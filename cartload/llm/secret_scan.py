"""Detect and redact credentials, including those inside nested encodings.

Each text is scanned independently, so the scan needs no shuffle. A vectorised regex prefilter skips
texts that contain neither a candidate secret nor encoded content.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, length

from cartload.llm.batches import map_texts, repartition_small_input
from cartload.llm.decoding import ENCODED_PATTERNS, MAX_DECODED_CHARS, decode_layers

PLACEHOLDER = "[REDACTED]"

# Kind reported for a span that exceeds the decoding limit and so cannot be verified as safe.
OPAQUE = "opaque"


@dataclass(frozen=True)
class Rule:
    """A regex rule for detecting secrets.

    Capture `group` of a leftmost match of `pattern` is a secret if it has at least `min_length`
    characters. With `whole_match`, the span covers the entire match, such as a key and its value.
    The pattern must behave the same in Python and RE2, so lookarounds are not supported.
    """

    kind: str
    pattern: str
    min_length: int
    group: int = 0
    whole_match: bool = False

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the (start, end) span of each secret this rule matches in `text`."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[self.group]) >= self.min_length:
                yield match.span(0 if self.whole_match else self.group)


# Default rules: credential assignments, cloud access key ids, and long hexadecimal keys.
RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", r"[0-9a-f]{24,}", min_length=24),
)


class Secret(NamedTuple):
    """A detected secret. Offsets are in code points, and `encodings` are listed outermost first."""

    kind: str
    start: int
    end: int
    encodings: list[str]


SECRETS_DDL = (
    "array<struct<kind string, start long, end long, encodings array<string>>>"
)
_SECRETS_TYPE = pa.list_(
    pa.struct(
        zip(
            Secret._fields, [pa.string(), pa.int64(), pa.int64(), pa.list_(pa.string())]
        )
    )
)


def find_secrets(
    text: str, rules: Sequence[Rule] = RULES, max_decoded_chars: int = MAX_DECODED_CHARS
) -> list[Secret]:
    """Return the secrets in all decoding layers of `text`, sorted by start offset, then rule order.

    A span found in several layers is reported once, for the outermost layer. An encoded secret
    contained in another secret of the same kind is omitted.
    """
    kinds = [*(rule.kind for rule in rules), OPAQUE]
    candidates = {}
    for layer in decode_layers(text, max_decoded_chars):
        spans = [
            (i, span) for i, rule in enumerate(rules) for span in rule.spans(layer.text)
        ]
        for kind_idx, span in [(len(rules), layer.extent)] if layer.opaque else spans:
            start, end = layer.origin(*span)
            secret = Secret(kinds[kind_idx], start, end, layer.encodings())
            candidates.setdefault((start, kind_idx, -end), secret)
    secrets = []
    max_end_by_kind = dict.fromkeys(kinds, 0)
    for _, secret in sorted(candidates.items()):
        if secret.end > max_end_by_kind[secret.kind] or not secret.encodings:
            secrets.append(secret)
        max_end_by_kind[secret.kind] = max(max_end_by_kind[secret.kind], secret.end)
    return secrets


def secrets_in(text: Column | str, rules: Sequence[Rule] = RULES) -> Column:
    """Return an array column of the secrets in the full text, empty for null or empty text."""

    def scan_batch(texts: pa.Array) -> pa.Array:
        secrets_by_row = [[]] * len(texts)
        for row_idx, candidate in _iter_candidate_texts(texts, rules):
            secrets_by_row[row_idx] = find_secrets(candidate, rules)
        return pa.array(secrets_by_row, _SECRETS_TYPE)

    return map_texts(scan_batch, text, SECRETS_DDL)


def scan_documents(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return `doc_id` and `secrets` for every row, including duplicate rows and null ids."""
    return repartition_small_input(docs.select("doc_id", "text")).select(
        "doc_id", secrets_in("text", rules).alias("secrets")
    )


def redact_documents(
    docs: DataFrame, rules: Sequence[Rule] = RULES, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each secret in `text` with `placeholder`, and update `n_chars` if present.

    Overlapping secrets are merged into one placeholder. All rows and columns are preserved, and
    rows without secrets are unchanged, including those with null text.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted_texts = [None] * len(texts)
        for row_idx, candidate in _iter_candidate_texts(texts, rules):
            if secrets := find_secrets(candidate, rules):
                redacted_texts[row_idx] = _redact_text(candidate, secrets, placeholder)
        return pa.array(redacted_texts, pa.string())

    redacted_col = map_texts(redact_batch, "text", "string")
    updates = {"text": coalesce(redacted_col, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = coalesce(length(redacted_col), "n_chars")
    return repartition_small_input(docs).withColumns(updates)


def _iter_candidate_texts(
    texts: pa.Array, rules: Sequence[Rule]
) -> Iterator[tuple[int, str]]:
    patterns = [*(rule.pattern for rule in rules), *ENCODED_PATTERNS]
    row_indices = pc.indices_nonzero(
        pc.match_substring_regex(texts, "|".join(patterns))
    )
    return zip(row_indices.to_pylist(), texts.take(row_indices).to_pylist())


def _redact_text(text: str, secrets: Sequence[Secret], placeholder: str) -> str:
    parts, position = [], 0
    for secret in secrets:
        if secret.start >= position:
            parts += [text[position : secret.start], placeholder]
        position = max(position, secret.end)
    return "".join([*parts, text[position:]])
