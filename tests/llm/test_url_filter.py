"""URL rules are applied as specified, and the character n-gram models match a Python reference."""

import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from cartload.llm import queries
from cartload.llm.calibration import fit_sigmoid
from cartload.llm.url_filter import score_addresses
from tests.comparison import collect_sorted_tuples
from tests.llm.corpora import write_tables

# Synthetic URLs mapped to their expected (host, path, matching rule, rule verdict).
URL_RULE_CASES = {
    "http://A.Example.COM/en/X?q=/fr/#top": (
        "a.example.com",
        "/en/X",
        "example.com/en/",
        "block",
    ),
    "https://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "https://myexample.com/en/1": ("myexample.com", "/en/1", "com/", "allow"),
    "https://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
    "://com/": ("com", "/", "com/", "allow"),
    "x://É.net/fr/😀\n://y.com/": ("É.net", "/fr/😀\n://y.com/", "net/fr/", "block"),
    "http://a.net/es/"
    + "z" * 200_000: ("a.net", "/es/" + "z" * 200_000, "net/es/", "block"),
    "http://example.com?/en/": ("example.com", "", None, None),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, None),
    "http://planet/fr/": ("planet", "/fr/", None, None),
    "http://a.net/fr": ("a.net", "/fr", None, None),
    "example.com/en/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def steps(address):
    padded = "\x02" * 4 + address + "\x03"
    return [(padded[i - 4 : i], padded[i]) for i in range(4, len(padded))]


def fit_language_model(addresses):
    next_char_counts = defaultdict(Counter)
    for context, character in (
        ngram for address in addresses for ngram in steps(address)
    ):
        for order in range(5):
            next_char_counts[context[4 - order :]][character] += 1

    def log_probability(context, character):
        probability = 1 / 128
        for counts in (next_char_counts[context[4 - order :]] for order in range(5)):
            if counts.total() >= 3:
                probability = (counts[character] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        return math.log(probability)

    return lambda address: fmean(log_probability(*ngram) for ngram in steps(address))


def generate_labeled_urls(count):
    rng = random.Random(0)
    words_by_label = {
        True: "casino bets pills x-win".split(),
        False: "news library school town".split(),
    }
    for i in range(count):
        blocked = rng.random() < 0.3
        yield f"{'-'.join(rng.choices(words_by_label[blocked], k=2))}.test/{i}😀", blocked


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, tmp_path):
    rows = [*enumerate(URL_RULE_CASES)] * 2 + [(None, "://com/")]
    verdicts = queries.url_verdicts(spark, write_tables(tmp_path, pages=rows)).collect()
    assert {row.verdict for row in verdicts} == {"allow", "block"}
    actual = [(*row[:4], row.rule and row.verdict) for row in verdicts]
    assert Counter(actual) == Counter(
        (page_id, *URL_RULE_CASES[url]) for page_id, url in rows
    )


def test_allows_all_urls_when_no_rule_matches(spark, tmp_path):
    data_dir = write_tables(tmp_path, pages=[(1, "http://a.test/"), (2, None)])
    assert (
        collect_sorted_tuples(queries.url_verdicts(spark, data_dir), "verdict")
        == [("allow",)] * 2
    )


def test_scores_match_reference_and_generalize_to_unlabeled_addresses(spark):
    ground_truth = dict(generate_labeled_urls(600))
    labels = {address: blocked for address, blocked in list(ground_truth.items())[:400]}
    rows = [(address, labels.get(address)) for address in ground_truth] + [
        *labels.items()
    ][:1] * 300
    addresses_df = spark.createDataFrame(rows, "address string, blocked boolean")
    scored = score_addresses(addresses_df).collect()

    allowed_model, blocked_model = (
        fit_language_model(a for a in labels if labels[a] == label) for label in (0, 1)
    )
    expected = {
        address: blocked_model(address) - allowed_model(address)
        for address in ground_truth
    }
    assert {row.address: row.log_ratio for row in scored} == pytest.approx(expected)
    unlabeled = [row for row in scored if row.address not in labels]
    errors = [
        abs(row.block_probability - ground_truth[row.address]) for row in unlabeled
    ]
    assert max(errors) < 0.5 and fmean(errors) < 0.06


def test_calibration_recovers_known_sigmoid_and_handles_separable_scores():
    probabilities = {
        score / 4: 1 / (1 + math.exp(1 - 3 * score / 4)) for score in range(-8, 9)
    }
    counts = [(score, 1e5 * (1 - p), 1e5 * p) for score, p in probabilities.items()]
    assert fit_sigmoid(counts) == pytest.approx((3, -1), abs=0.01)
    assert fit_sigmoid([(-1, 8, 0), (1, 0, 8)]) == pytest.approx(
        (math.log(9), 0), abs=0.01
    )
    assert fit_sigmoid([]) == (0, 0)
