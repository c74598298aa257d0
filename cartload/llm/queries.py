"""Named queries that apply the corpus operators to the tables in a data directory.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality,
toxic), `pages` (page_id, url, html) and `benchmark` (item_id, text), each as `<name>.parquet`.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from cartload.llm import packing, token_files, toxicity
from cartload.llm.decontamination import detect_contamination
from cartload.llm.html_extraction import extract_articles
from cartload.llm.labelled import is_held_out
from cartload.llm.quality import classify_quality
from cartload.llm.secret_scan import RULES, scan_documents
from cartload.llm.simhash import find_near_duplicates
from cartload.llm.tokenizing import Encoder
from cartload.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from cartload.sources import files
from cartload.sources.scratch import new_scratch_path

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

# DuckDB reference query for `benchmark_contamination`. Not designed to scale.
BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, true AS is_document, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, false, text FROM benchmark
), split AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), windows AS (
    SELECT item_id, size, words[first:first + size - 1] AS passage
    FROM (
        SELECT *, least(len(words), 13) AS size, unnest(range(1, len(words) - size + 2)) AS first
        FROM split WHERE NOT is_document AND len(words) > 0
    )
), stretches AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS first,
        unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM split JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
    WHERE is_document
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(first, first + size)) AS place
        FROM stretches JOIN windows USING (size, passage)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE is_document
"""


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def load_packing_encoder(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Encoder:
    """Load the encoder (tokenizer and EOS token id) used for sequence packing."""
    return Encoder.load(spark, "word_bpe_49k.json", 0, tokenizer_dir)


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Load `label_col` as `label`, excluding the 20% of ids in the holdout set."""
    labels = table(spark, data_dir, "labels").filter(~is_held_out())
    return labels.select("doc_id", col(label_col).alias("label"))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.SubwordModel:
    """Fit the toxicity classifier on the data directory's training labels."""
    docs = table(spark, data_dir, "documents")
    return toxicity.fit_toxicity(docs, load_training_labels(spark, data_dir, "toxic"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of plaintext secrets, plus the spans of all secrets.

    The span of an assignment runs from the credential's name to the end of its value.
    """

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets,
            lambda secret: concat_ws(":", secret.kind, secret.start, secret.end),
        )
        return array_join(spans, ",")

    def count_plaintext(kind: str) -> Column:
        return size(
            F.filter(plaintext_secrets, lambda secret: secret.kind == kind)
        ).cast("long")

    plaintext_secrets = F.filter("secrets", lambda secret: size(secret.encodings) == 0)
    rules = [replace(rule, whole_match=True) for rule in RULES]
    return scan_documents(table(spark, data_dir, "documents"), rules).select(
        "doc_id",
        *(count_plaintext(rule.kind).alias(f"n_{rule.kind}") for rule in RULES),
        sha2(format_spans(plaintext_secrets), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        (size("secrets") - size(plaintext_secrets)).cast("long").alias("n_encoded"),
    )


def addressable_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to token files and read back each document's offset and checksum."""
    path = output_dir or new_scratch_path(spark, "tokens")
    encoder = Encoder.load(spark, "byte_bpe_50k.json", 2, tokenizer_dir)
    token_files.write_tokens(table(spark, data_dir, "documents"), encoder, path)
    if not output_dir:
        files.delete_on_exit(spark, path)
    return token_files.read_documents(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it is in the holdout set."""
    docs = table(spark, data_dir, "documents")
    return _to_predictions(
        toxicity.score_documents(docs, train_toxicity_model(spark, data_dir))
    )


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text, removing menus, ads, comments and markup."""
    articles = extract_articles(table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    components = find_near_duplicates(table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by rule, falling back to character models."""
    return classify_urls(table(spark, data_dir, "pages"), URL_RULES)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and summarize the matched items."""
    docs = table(spark, data_dir, "documents")
    benchmark = table(spark, data_dir, "benchmark")
    return detect_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return every document chunk with its checksum and its position in a training sequence."""
    docs = table(spark, data_dir, "documents")
    chunks = packing.chunk_documents(docs, load_packing_encoder(spark, tokenizer_dir))
    return packing.pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality, overall and per feature view."""
    labels = load_training_labels(spark, data_dir, "quality")
    return _to_predictions(
        classify_quality(table(spark, data_dir, "documents"), labels)
    )


def _to_predictions(scores: DataFrame) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    extra_cols = scores.drop("doc_id", "score").columns
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *extra_cols
    )
