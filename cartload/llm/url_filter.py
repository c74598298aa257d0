"""Classify URLs by rules, falling back to a model trained on the rule-labelled URLs.

Two character-level Markov models are trained, one on allowed and one on blocked URLs. They
interpolate orders from 0 upward with Witten-Bell smoothing and skip contexts below a minimum count,
so the effective order varies by position. A URL's score is its mean per-character log-likelihood
ratio of blocked to allowed.

Everything is a DataFrame expression. The models are tables, and each shuffle follows a partial
aggregation or can be split, so neither hot hosts nor frequent n-grams cause task skew.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exp,
    explode,
    left,
    length,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    right,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from cartload.llm.calibration import fit_sigmoid
from cartload.operators.joins import balanced_join
from cartload.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

MAX_ORDER = 4
MIN_CONTEXT_COUNT = 3
ALPHABET_SIZE = 128
CALIBRATION_FOLDS = 5
START, END = "\x02", "\x03"

# Each model is trained twice: on all labelled URLs, and with the calibration fold held out.
MODELS = ("allow", "block", "trial_allow", "trial_block")

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule for the prefix `path` on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased text from the first `://` to `/`, `?` or `#`, or '' if absent."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1)
    return translate(host, _UPPER, _LOWER)


def extract_path(url: Column | str) -> Column:
    """Return the URL path without its query string or fragment, or '' if absent."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the longest matching rule's `name` and `verdict`, or null. Ties go to the first."""
    best_match = when(lit(False), lit(None).cast("struct<name string, verdict string>"))
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        rule_struct = struct(name.alias("name"), verdict.alias("verdict"))
        best_match = best_match.when(
            host_matches & path.startswith(rule.path), rule_struct
        )
    return best_match


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    block_threshold: float = 0.5,
    max_order: int = MAX_ORDER,
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns `page_id`, `host`, `path`, `rule`, `verdict`, `log_ratio` and `block_probability`.

    A URL with no matching rule is blocked if its probability exceeds `block_threshold`. The models
    are trained on deduplicated addresses (host plus path). A null URL, or one without `://`, is
    scored as the empty address. If no rule matches any URL, all are allowed.
    """
    host, path = col("host"), col("path")
    labelled_pages = (
        pages.select(
            "page_id",
            extract_host("url").alias("host"),
            extract_path("url").alias("path"),
        )
        .withColumn("fit", match_longest_rule(host, path, rules))
        .withColumn("address", concat(host, path))
    )
    addresses = labelled_pages.select(
        "address", (col("fit.verdict") == BLOCK).alias("blocked")
    )
    scores = score_addresses(addresses, max_order)
    predicted_verdict = when(
        col("block_probability") > block_threshold, BLOCK
    ).otherwise(ALLOW)
    return balanced_join(labelled_pages, scores, "address").select(
        "page_id",
        host,
        path,
        col("fit.name").alias("rule"),
        coalesce("fit.verdict", predicted_verdict).alias("verdict"),
        "log_ratio",
        "block_probability",
    )


def score_addresses(
    addresses: DataFrame,
    max_order: int = MAX_ORDER,
    min_context_count: int = MIN_CONTEXT_COUNT,
) -> DataFrame:
    """Return `log_ratio` and calibrated `block_probability` for each distinct non-null `address`.

    The models train on all rows where `blocked` is not null; conflicting labels resolve to blocked.
    The sigmoid is fitted on a held-out fifth of those rows, scored by models trained on the rest.
    """
    blocked = col("blocked")
    is_holdout = pmod(xxhash64("address"), CALIBRATION_FOLDS) == 0
    deduped = addresses.groupBy("address").agg(F.max(blocked).alias("blocked"))
    address_id = monotonically_increasing_id()
    deduped = deduped.withColumns({"calibrates": is_holdout, "number": address_id})
    deduped = materialize(deduped, "addresses")

    padded = concat(lit(START * max_order), "address", lit(END))
    ngram_array = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{max_order + 1}}}))."), 1)
    ngrams = deduped.select(
        "number", blocked, "calibrates", explode(ngram_array).alias("gram")
    )
    ratios = materialize(
        _compute_ngram_ratios(ngrams, max_order, min_context_count), "ratios"
    )
    mean_ratios = (
        balanced_join(ngrams.select("number", "gram"), ratios, "gram")
        .groupBy("number")
        .agg(
            avg("log_ratio").alias("log_ratio"), avg("trial_ratio").alias("trial_ratio")
        )
    )
    scored = materialize(deduped.join(mean_ratios, "number"), "scores")

    # Character probabilities are at least 1e-100, so fewer than 50,000 bins are collected.
    histogram = (
        scored.filter(col("calibrates") & blocked.isNotNull())
        .groupBy(F.round("trial_ratio", 2))
        .agg(count_if(~blocked), count_if(blocked))
    )
    sigmoid = fit_sigmoid(sorted(histogram.collect()))
    log_odds = sigmoid.slope * col("log_ratio") + sigmoid.intercept
    probability = 1 / (1 + exp(-log_odds))
    return scored.select("address", "log_ratio", probability.alias("block_probability"))


def _compute_ngram_ratios(
    ngrams: DataFrame, max_order: int, min_context_count: int
) -> DataFrame:
    """Compute the blocked/allowed log-likelihood ratio of each distinct `gram`'s last character."""
    blocked = col("blocked")
    is_train = ~col("calibrates")
    model_filters = dict(
        zip(MODELS, [~blocked, blocked, ~blocked & is_train, blocked & is_train])
    )
    counts = [
        count_if(condition).alias(model) for model, condition in model_filters.items()
    ]
    ngram_counts = materialize(ngrams.groupBy("gram").agg(*counts), "grams")

    suffixes = [right("gram", lit(order + 1)) for order in range(max_order + 1)]
    by_order = ngram_counts.select(
        "*", posexplode(array(*suffixes)).alias("order", "ending")
    )
    suffix_counts = by_order.groupBy("ending").agg(
        *(F.sum(model).alias(model) for model in MODELS)
    )
    suffix_counts = suffix_counts.withColumn(
        "context", left("ending", length("ending") - 1)
    )
    context_counts = suffix_counts.groupBy("context").agg(
        *(F.sum(model).alias(f"{model}_total") for model in MODELS),
        *(count_if(col(model) > 0).alias(f"{model}_kinds") for model in MODELS),
    )
    suffix_stats = balanced_join(suffix_counts, context_counts, "context").drop(
        "context"
    )
    stat_columns = [name for name in suffix_stats.columns if name != "ending"]
    ngram_stats = (
        balanced_join(
            by_order.select("gram", "order", "ending"), suffix_stats, "ending"
        )
        .groupBy("gram")
        .agg(sort_array(collect_list(struct("order", *stat_columns))).alias("orders"))
    )

    def log_probability(model: str) -> Column:
        def interpolate(lower_order_prob: Column, stats: Column) -> Column:
            total = stats[f"{model}_total"]
            distinct_chars = stats[f"{model}_kinds"]
            smoothed = (stats[model] + distinct_chars * lower_order_prob) / (
                total + distinct_chars
            )
            return when(total >= max(1, min_context_count), smoothed).otherwise(
                lower_order_prob
            )

        return log(aggregate("orders", lit(1 / ALPHABET_SIZE), interpolate))

    allow, block, trial_allow, trial_block = map(log_probability, MODELS)
    return ngram_stats.select(
        "gram",
        (block - allow).alias("log_ratio"),
        (trial_block - trial_allow).alias("trial_ratio"),
    )
