"""The multiset hash matches a reference implementation and is additive."""

import hashlib
import struct
from itertools import product

import pytest
import xxhash
from pyspark.sql.functions import lit, repeat

from cartload.llm import multiset_hash as hashing
from cartload.llm import queries
from tests.comparison import collect_sorted_tuples
from tests.llm.corpora import make_edge_case_documents, write_tables


def reference_fingerprint(text):
    digests = [
        hashlib.sha256(line.encode()).digest()
        for line in (text or "").split("\n")
        if line
    ]
    fingerprint = ""
    for lane in range(144):
        seed = xxhash.xxh64_intdigest(struct.pack("<i", lane), 42)
        hashes = [xxhash.xxh64_intdigest(digest, seed) for digest in digests]
        if lane < 16:
            fingerprint += f"{sum(value >> 32 for value in hashes) % 2**32:08x}"
        else:
            fingerprint += (
                f"{sum(-1 if value >> 63 else 1 for value in hashes) % 2**16:04x}"
            )
    return fingerprint


def lines(paragraph_ids):
    return "\n".join(f"paragraph {paragraph_id}" for paragraph_id in paragraph_ids)


def make_hash_vector(paragraph_ids):
    return hashing.compute_hash_vector(lit(lines(paragraph_ids)))


def test_fingerprints_match_reference_without_python_udf_or_shuffle(spark, tmp_path):
    rows = [*make_edge_case_documents(), (1, "a\n\n\nb\n")]
    actual_df = hashing.fingerprint_documents(
        queries.table(spark, write_tables(tmp_path, documents=rows), "documents")
    )
    expected = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    assert sorted(collect_sorted_tuples(actual_df), key=str) == sorted(
        expected, key=str
    )
    plan = actual_df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))


def test_hash_ignores_order_counts_duplicates_and_updates_incrementally(spark):
    full_vector = make_hash_vector([1, 2, 2, 3])
    checks = {
        "order": full_vector == make_hash_vector([2, 3, 2, 1]),
        "repeats": full_vector != make_hash_vector([1, 2, 3]),
        "insert": full_vector
        == hashing.add_paragraphs(make_hash_vector([2, 3]), lit(lines([1, 2]))),
        "delete": make_hash_vector([2, 3])
        == hashing.delete(full_vector, lit(lines([2, 1]))),
        "delete_all": make_hash_vector([])
        == hashing.delete(full_vector, lit(lines([3, 2, 2, 1]))),
        "union": full_vector
        == hashing.union(make_hash_vector([2]), make_hash_vector([1, 2, 3])),
        "stored": full_vector
        == hashing.from_hex(lit(reference_fingerprint(lines([1, 2, 2, 3])))),
        "wrapped": make_hash_vector([])
        != hashing.compute_hash_vector(repeat(lit("a\n"), 2**16)),
    }
    results = (
        spark.range(1)
        .select(*(check.alias(name) for name, check in checks.items()))
        .first()
    )
    assert results.asDict() == dict.fromkeys(checks, True)


def test_incremental_update_matches_full_recompute(spark):
    texts = [None, "", "a", "a\na", "a\nb\nc", "a\n\nB\nc\n", "new\na\nb\nc", "c\nb\na"]
    pairs_df = spark.createDataFrame(product(texts, texts), "old string, new string")
    rows = hashing.compare_texts(
        pairs_df, "old", {"new": "new"}, revisions=["new"]
    ).collect()
    assert [row.new_fingerprint for row in rows] == [
        reference_fingerprint(row.new) for row in rows
    ]


def test_similarity_approximates_paragraph_overlap(spark):
    overlap_percentages = [0, 25, 50, 75, 100]
    rows = [
        (n / 100, lines(range(100)), lines(range(100 - n, 200 - n)))
        for n in overlap_percentages
    ]
    rows += [(1.0, None, ""), (0.0, None, "text")]
    pairs_df = spark.createDataFrame(
        rows, "vectors double, text string, fingerprint string"
    )
    compared_df = hashing.compare_texts(pairs_df, "text", {"other": "fingerprint"})
    assert compared_df.columns == [
        "vectors",
        "text",
        "fingerprint",
        "other_fingerprint",
        "near_other",
    ]
    for row in compared_df.collect():
        assert 0 <= row.near_other == pytest.approx(row.vectors, abs=0.2)
        assert (row.near_other == 1) == (row.fingerprint == row.other_fingerprint)
        assert (row.near_other == 1) == (row.vectors == 1)
