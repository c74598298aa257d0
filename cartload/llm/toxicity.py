"""Score and filter toxic documents with a bag-of-subwords classifier.

Spark selects the vocabulary and extracts features from a bounded sample of labelled texts. Only
those features are collected to the driver for training. Scoring is map-only and needs no shuffle.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, greatest, lit, log

from cartload.llm.batches import (
    select_id_and_text,
    map_texts,
    lengths_to_offsets,
    iter_batch_slices,
    repartition_small_input,
)
from cartload.llm.labelled import MAX_PER_LABEL, sample_training_examples
from cartload.llm.subword_model import (
    Bags,
    SubwordModel,
    TrainingConfig,
    Vocabulary,
    count_document_frequencies,
    train,
)
from cartload.sources.scratch import materialize

VOCABULARY_SIZE = 8192
# Critical value of the G-test for independence of subword and label, at p = 0.001.
MIN_G_STATISTIC = 10.8
# In a large sample nearly every common subword passes the G-test, which would make the features
# dense. A subword must therefore also be this many times as frequent in one class as in the other.
MIN_RATIO = 4
THRESHOLD = 0.5


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int = MAX_PER_LABEL,
    vocabulary_size: int = VOCABULARY_SIZE,
    config: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Train a classifier to predict `label` from the full `text` only, joining on `doc_id`.

    Uses at most `max_per_label` documents per class, each with at most `vocabulary_size` features.
    If there are no labels, the model classifies everything as non-toxic.
    """
    sample = materialize(
        sample_training_examples(select_id_and_text(docs), labels, max_per_label),
        "examples",
    )
    vocabulary = _select_vocabulary(sample, vocabulary_size)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches):
            bags = vocabulary.bags(batch["text"])
            batch = batch.drop_columns("text")
            for name, values in (("rows", bags.rows), ("shares", bags.shares)):
                batch = batch.append_column(
                    name, pa.ListArray.from_arrays(bags.offsets, values)
                )
            yield batch

    output_schema = (
        "doc_id long, label int, weight double, rows array<int>, shares array<float>"
    )
    table = (
        sample.mapInArrow(extract_features, output_schema).toArrow().sort_by("doc_id")
    )
    bags = Bags(
        lengths_to_offsets(pc.list_value_length(table["rows"]).to_numpy()),
        *(pc.list_flatten(table[name]).to_numpy() for name in ("rows", "shares")),
    )
    return train(
        vocabulary, bags, table["label"].to_numpy(), table["weight"].to_numpy(), config
    )


def predict_toxicity(text: Column | str, model: SubwordModel) -> Column:
    """Return the toxicity probability of the full text. Null or empty text scores as non-toxic."""
    return map_texts(model.scores, text, "double")


def score_documents(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Return `doc_id` and `score` for every row, including duplicate rows and null ids."""
    partitioned_docs = repartition_small_input(docs.select("doc_id", "text"))
    return partitioned_docs.select(
        "doc_id", predict_toxicity("text", model).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below `threshold`, preserving all columns."""
    return docs.filter(predict_toxicity("text", model) < threshold)


def _select_vocabulary(sample: DataFrame, max_size: int) -> Vocabulary:
    """Select the subwords most strongly associated with the label, ranked by G statistic."""

    def count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches):
            counts = count_document_frequencies(
                batch["text"], batch["label"].to_numpy()
            )
            yield pa.record_batch([*counts], ["key", "texts", "positives"])

    def entropy(n_docs: Column, n_pos: Column) -> Column:
        counts = n_docs, n_pos, n_docs - n_pos
        total_term, pos_term, neg_term = (n * log(greatest(n, lit(1))) for n in counts)
        return total_term - pos_term - neg_term

    totals = sample.agg(count("*"), count_if(col("label") == 1)).first()
    total_docs, total_pos = map(lit, totals)
    n_docs, n_pos = F.sum("texts"), F.sum("positives")
    cond_entropy = entropy(n_docs, n_pos) + entropy(
        total_docs - n_docs, total_pos - n_pos
    )
    odds = (n_pos + 0.5) / (n_docs - n_pos + 0.5)
    log_ratio = F.abs(log(odds * (total_docs - total_pos + 1) / (total_pos + 1))).alias(
        "lean"
    )
    top_subwords = (
        sample.select("text", "label")
        .mapInArrow(count_subwords, "key long, texts long, positives long")
        .groupBy("key")
        .agg(
            (2 * (entropy(total_docs, total_pos) - cond_entropy)).alias("association"),
            log_ratio,
        )
        .filter(
            (col("association") >= MIN_G_STATISTIC)
            & (col("lean") >= math.log(MIN_RATIO))
        )
        .orderBy(desc("association"), "key")
        .limit(max_size)
    )
    return Vocabulary(np.array([row.key for row in top_subwords.collect()], np.int64))
