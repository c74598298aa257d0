"""Secrets are detected under arbitrarily nested encodings. All credentials here are fake."""

import base64
import bz2
import codecs
import gzip
import hashlib
import json
import lzma
import re
import zlib
from urllib.parse import quote, quote_plus

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from cartload.llm import queries
from cartload.llm.decoding import Layer, decode_layers
from cartload.llm.secret_scan import find_secrets, redact_documents
from tests.comparison import assert_same_rows, collect_dicts
from tests.llm.corpora import make_edge_case_documents, write_tables

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00FORTESTS"
ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ALL_ESCAPES = r"a%20b%2520c d+e \u00e9 \"f\" \\\"g\\\""

ENCODERS = {
    "url": lambda data: "".join(f"%{byte:02X}" for byte in data).encode(),
    "escapes": lambda data: "".join(f"\\u{byte:04x}" for byte in data).encode(),
    "references": lambda data: "".join(f"&#{byte};" for byte in data).encode(),
    "base64": base64.b64encode,
    "base64url": lambda data: base64.urlsafe_b64encode(data).rstrip(b"="),
    "mime": lambda data: base64.encodebytes(b" " * 50 + data).strip(),
    "utf16": lambda data: base64.b64encode(data.decode().encode("utf-16-le")),
    "gzip": lambda data: base64.b64encode(gzip.compress(data)),
    "zlib": lambda data: quote(zlib.compress(data), safe="").encode(),
    "bzip2": lambda data: base64.b64encode(bz2.compress(data)),
    "xz": lambda data: base64.b64encode(lzma.compress(data, preset=0)),
    "zstd": lambda data: base64.b64encode(zstandard.compress(data)),
}


def reference_spans(text):
    assignments = [m for m in ASSIGNMENT_PATTERN.finditer(text) if len(m[2]) >= 6]
    candidates = [
        *((m.start(), 0, "assign", m.end(), 6) for m in assignments),
        *(
            (m.start(), 1, "access", m.end(), 20)
            for m in re.finditer("AKIA[A-Z0-9]+", text)
        ),
        *((m.start(), 2, "hex", m.end(), 24) for m in re.finditer("[0-9a-f]+", text)),
    ]
    return [
        (kind, start, end)
        for start, _, kind, end, min_length in sorted(candidates)
        if end - start >= min_length
    ]


@given(st.lists(st.sampled_from(sorted(ENCODERS)), min_size=1, max_size=4))
@settings(deadline=None, max_examples=150, derandomize=True)
def test_detects_and_locates_key_under_nested_encodings(layers):
    payload = f"id {FAKE_ACCESS_KEY}!".encode()
    for name in layers:
        payload = ENCODERS[name](payload)
    findings = find_secrets(f"né 😀 {payload.decode()} end")
    (secret,) = [finding for finding in findings if finding.kind == "access"]
    assert 5 <= secret.start < secret.end <= 5 + len(payload)
    # Zstandard stores short input uncompressed, so the key is visible without decoding that layer.
    assert len(secret.encodings) >= len(layers) - layers.count("zstd")


@pytest.mark.parametrize(
    ("text", "span", "encodings"),
    [
        ("a?password%3Dhunter%32hunter&b", "hunter%32hunter", ["url"]),
        (r'{"pass\u0077ord": "opensesame"}', "opensesame", ["unicode"]),
        ("see token%253Dabcdef%2520now", "abcdef", ["url", "url"]),
        (quote_plus('{"token": "abcdef"}'), "abcdef", ["form", "url"]),
        (json.dumps(json.dumps('{"token": "abcdef"}')), "abcdef", ["quoted", "quoted"]),
        ("x " + base64.b64encode(b"token=abcdef !!").decode(), "YWJjZGVm", ["base64"]),
        (
            "host/p/" + base64.b64encode(b"token=abcdef !!").decode(),
            "YWJjZGVm",
            ["base64"],
        ),
    ],
)
def test_spans_cover_only_the_encoded_secret(text, span, encodings):
    assert [
        (text[finding.start : finding.end], finding.encodings)
        for finding in find_secrets(text)
    ] == [(span, encodings)]


def test_decoding_has_no_depth_limit():
    text = "secret=abcdefgh"
    for _ in range(300):
        text = quote(text)
    assert [
        len(finding.encodings)
        for finding in find_secrets(text)
        if finding.kind == "assign"
    ] == [300]


def test_escapes_do_not_consume_decompression_budget():
    text = f"{'word ' * 2000}{ALL_ESCAPES} {quote(quote(quote('token=abcdef')))} end"
    findings = find_secrets(text, max_decoded_chars=0)
    assert [
        (finding.kind, text[finding.start : finding.end]) for finding in findings
    ] == [("assign", "abcdef")]


def test_stream_shared_by_multiple_decodings_counts_against_budget_once():
    stream = ENCODERS["zlib"](f"{'word ' * 15_000}{FAKE_ACCESS_KEY}".encode()).decode()
    findings = find_secrets(f"{ALL_ESCAPES} {stream}", max_decoded_chars=100_000)
    assert [finding.kind for finding in findings] == ["access"]


def test_long_clean_line_with_mixed_escapes_is_not_redacted(spark, tmp_path):
    rows = [(1, f"{'word ' * 1000}{ALL_ESCAPES} " * 600)]
    docs_df = queries.table(spark, write_tables(tmp_path, documents=rows), "documents")
    assert [row.text == rows[0][1] for row in redact_documents(docs_df).collect()] == [
        True
    ]


def test_decoding_cycle_terminates():
    def decode_rot13(layer, budget):
        rotated = codecs.encode(layer.text.strip(), "rot13")
        yield Layer(rotated, layer, "rot13", (0, len(layer.text)))

    assert [
        layer.text for layer in decode_layers(" abc", decoders=(decode_rot13,))
    ] == [" abc", "nop", "abc"]


@pytest.mark.parametrize("compression", ["gzip", "zstd"])
def test_decompression_bomb_is_reported_instead_of_expanded(compression):
    bomb = ENCODERS[compression](bytes(20_000_000)).decode()
    findings = find_secrets(f"{bomb} {FAKE_ACCESS_KEY}", max_decoded_chars=100_000)
    assert [(finding.kind, finding.encodings) for finding in findings] == [
        ("opaque", ["base64", compression]),
        ("access", []),
    ]


@pytest.mark.parametrize("compression", ["gzip", "zlib", "bzip2", "xz", "zstd"])
def test_detects_key_visible_only_after_decompression(compression):
    text = ENCODERS[compression](
        f"{FAKE_ACCESS_KEY[:12]} {FAKE_ACCESS_KEY[8:]} ".encode() * 20
        + FAKE_ACCESS_KEY.encode()
    ).decode()
    (secret,) = find_secrets(text)
    assert (secret.kind, secret.encodings[-1]) == ("access", compression)


def test_detects_key_in_truncated_stream():
    truncated = base64.b64encode(
        gzip.compress(f"{FAKE_ACCESS_KEY} and more".encode())[:-9]
    ).decode()
    assert [secret.kind for secret in find_secrets(truncated)] == ["access"]


EDGE_CASE_TEXTS = [
    'token=token = "abcdefg"',
    f"😀 API_KEY : '{'0a' * 12}' {FAKE_ACCESS_KEY}{FAKE_ACCESS_KEY} {FAKE_ACCESS_KEY[:-1]} {'f' * 23}",
    "paſſword=abcdefgh to\N{KELVIN SIGN}en=abcdefgh PassWd=12345 passwd=123456",
    f"100%25 {base64.b64encode(FAKE_ACCESS_KEY.encode()).decode()} \\UFFFFFFFF \\ud800",
]


def test_plaintext_spans_match_regex_reference(spark, tmp_path):
    long_text = f"{'word ' * 300_000}secret={FAKE_ACCESS_KEY}"
    rows = [*enumerate([*EDGE_CASE_TEXTS, long_text]), *make_edge_case_documents()]
    actual_df = queries.secret_scan(spark, write_tables(tmp_path, documents=rows))

    def build_expected_row(doc_id, text):
        spans = reference_spans(text or "")
        formatted_spans = ",".join(":".join(map(str, span)) for span in spans)
        kinds = [kind for kind, *_ in spans]
        counts = {
            f"n_{kind}": kinds.count(kind) for kind in ("assign", "access", "hex")
        }
        digest = hashlib.sha256(formatted_spans.encode()).hexdigest()
        spans = "access:7:34" if doc_id == 3 else formatted_spans
        return {"doc_id": doc_id, **counts, "base_sha256": digest, "spans": spans}

    assert_same_rows(
        collect_dicts(actual_df.drop("n_encoded")),
        [build_expected_row(*row) for row in rows],
    )


def test_assignment_span_starts_at_name_and_min_length_applies_to_value(
    spark, tmp_path
):
    rows = [(1, 'é token = "abcdef" password=abcde secret%3Dabcdef')]
    (result,) = queries.secret_scan(
        spark, write_tables(tmp_path, documents=rows)
    ).collect()
    assert (result.n_assign, result.spans) == (1, "assign:2:17,assign:34:49")
    assert result.base_sha256 == hashlib.sha256(b"assign:2:17").hexdigest()


def test_redaction_removes_all_secrets_and_preserves_other_content(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), *make_edge_case_documents()]
    docs_df = queries.table(spark, write_tables(tmp_path, documents=rows), "documents")
    redacted_texts = {
        1: f"😀 API_KEY : '[REDACTED]' [REDACTED] {FAKE_ACCESS_KEY[:-1]} {'f' * 23}",
        2: EDGE_CASE_TEXTS[2].replace("123456", "[REDACTED]"),
        3: "100%25 [REDACTED]= \\UFFFFFFFF \\ud800",
    }
    changes = {
        doc_id: {"text": text, "n_chars": len(text)}
        for doc_id, text in redacted_texts.items()
    }
    expected = [row | changes.get(row["doc_id"], {}) for row in collect_dicts(docs_df)]
    assert_same_rows(collect_dicts(redact_documents(docs_df)), expected)
    assert not any(map(find_secrets, redacted_texts.values()))
