"""Tests that the prefix-filtered join finds the same benchmark passages as a brute-force search."""

import math
import random
import re

import pytest

from cartload.llm import decontamination, queries
from tests.comparison import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)
from tests.llm.corpora import make_edge_case_documents, generate_text, write_tables


def tokenize_words(text):
    lowercase_text = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text))


def extract_ngrams(words, size):
    return (
        [words[start : start + size] for start in range(len(words) - size + 1)]
        if size
        else []
    )


def brute_force_contamination(rows, benchmark_items, min_containment=1.0):
    item_ids_by_window = {}
    for item_id, words in (
        (item_id, tokenize_words(text)) for item_id, text in benchmark_items
    ):
        for window in extract_ngrams(words, min(13, len(words))):
            item_ids_by_window.setdefault(window, set()).add(item_id)

    def meets_containment_threshold(span, window):
        shingle_pairs = list(
            zip(
                *(
                    extract_ngrams(words, min(3, len(window)))
                    for words in (span, window)
                )
            )
        )
        num_matches = sum(left == right for left, right in shingle_pairs)
        return len(span) == len(window) and num_matches >= math.ceil(
            min_containment * len(shingle_pairs)
        )

    for doc_id, text in rows:
        words, matched_positions, matched_item_ids = tokenize_words(text), set(), set()
        for size in set(map(len, item_ids_by_window)):
            for start, span in enumerate(extract_ngrams(words, size)):
                for window in (
                    item_ids_by_window
                    if min_containment < 1
                    else item_ids_by_window.keys() & {span}
                ):
                    if meets_containment_threshold(span, window):
                        matched_positions.update(range(start, start + size))
                        matched_item_ids |= item_ids_by_window[window] - {None}
        yield {
            "doc_id": doc_id,
            "n_words": len(words),
            "n_hit": len(matched_positions),
            "item_ids": sorted(map(str, matched_item_ids)),
            "contaminated": bool(matched_positions)
            and 20 * len(matched_positions) >= len(words),
        }


def load_tables(spark, data_dir):
    return queries.table(spark, data_dir, "documents"), queries.table(
        spark, data_dir, "benchmark"
    )


def test_edge_case_passages_match_brute_force(spark, tmp_path):
    passage = " ".join(f"w{i}" for i in range(20))
    window_text = " ".join(passage.split()[4:17])
    benchmark_items = [
        *[(2, passage)] * 2,
        (10, window_text.upper()),
        (3, "Solo"),
        (4, "red, fox"),
        (5, "la " * 15),
        (6, None),
        (7, "?!"),
        (8, "abcdefgh1stuvwxyz is long"),
        (9, " ".join(tokenize_words(generate_text(1, 220_000))[-14:])),
        (None, "nameless item here"),
    ]
    texts = [
        *[passage.replace(" ", ";\n_")] * 30,
        " ".join(passage.split()[:12]),
        " ".join(passage.split()[12:]),
        window_text + " filler" * 247,
        window_text + " filler" * 248,
        f"{window_text} solo {window_text} red",
        "fox SOLO solos sólo red fox",
        "la " * 40,
        "abcdefgh2stuvwxyz is long",
        "a nameless item here",
    ]
    rows = [*enumerate(texts), (0, passage), *make_edge_case_documents()]
    docs, benchmark = load_tables(
        spark, write_tables(tmp_path, documents=rows, benchmark=benchmark_items)
    )
    expected = list(brute_force_contamination(rows, benchmark_items))
    assert [row["contaminated"] for row in expected[30:34]] == [
        False,
        False,
        True,
        False,
    ]
    assert_same_rows(
        collect_dicts(decontamination.detect_contamination(docs, benchmark)), expected
    )

    decontaminated_df = decontamination.drop_contaminated(docs, benchmark)
    clean_rows = [
        row for row, result in zip(rows, expected) if not result["contaminated"]
    ]
    assert decontaminated_df.dtypes == docs.dtypes
    assert sorted(
        collect_sorted_tuples(decontaminated_df, "doc_id", "text"), key=str
    ) == sorted(clean_rows, key=str)


@pytest.mark.parametrize("min_containment", [1.0, 0.7])
def test_two_word_vocabulary_matches_brute_force(spark, tmp_path, min_containment):
    rng = random.Random(0)
    rows, benchmark_items = (
        [
            (n, " ".join(rng.choices("ab", k=rng.randint(7, max_words))))
            for n in range(num_rows)
        ]
        for num_rows, max_words in [(60, 60), (12, 24)]
    )
    docs, benchmark = load_tables(
        spark, write_tables(tmp_path, documents=rows, benchmark=benchmark_items)
    )
    actual_df = decontamination.detect_contamination(
        docs, benchmark, min_containment=min_containment
    )
    expected = list(brute_force_contamination(rows, benchmark_items, min_containment))
    assert 5 < sum(row["contaminated"] for row in expected) < 60
    assert_same_rows(collect_dicts(actual_df), expected)


def test_prefix_index_uses_rarest_shingle_in_corpus(spark):
    texts = spark.createDataFrame(
        [("a b c x c d e",)] * 5 + [("b c d",)], "text string"
    )
    windows = spark.createDataFrame([("a b c d e",)], "window string")
    prefix_index = decontamination.build_prefix_index(windows, texts, 1.0)
    assert collect_sorted_tuples(prefix_index, "offset", "needs") == [(1, 3)]


def test_contamination_query_matches_reference_sql(spark, sample_dir):
    actual = collect_dicts(queries.benchmark_contamination(spark, sample_dir))
    assert any(row["contaminated"] for row in actual)
    assert_same_rows(actual, run_sql(queries.BENCHMARK_CONTAMINATION_SQL, sample_dir))
