"""Tests for the toxicity and quality classifiers, evaluated on held-out labels.

The toxic and low-quality texts are synthetic test data.
"""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from cartload.llm import logistic, quality, queries, subword_model, toxicity
from cartload.llm.labelled import sample_training_examples
from cartload.llm.quality_views import extract_feature_views
from cartload.sources.scratch import materialize
from tests.comparison import collect_sorted_tuples
from tests.llm.corpora import make_edge_case_documents, generate_text, write_tables

INSULTS = ["blockhead", "nincompoop", "scoundrel"]


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


def make_toxic_corpus(num_docs=300):
    """Build labelled documents: every fourth is toxic and every fifth is low-quality all caps."""
    rows, labels = [], []
    for doc_id in range(num_docs):
        is_toxic = doc_id % 4 == 0
        is_low_quality = doc_id % 5 == 0
        text = f"{generate_text(doc_id, 40)} {INSULTS[doc_id % 3] * is_toxic} {generate_text(-doc_id - 0.5, 40)}"
        rows.append(
            (
                doc_id,
                text.upper().replace(" ", "!! ") if is_low_quality else text,
                "xx",
                "web",
            )
        )
        labels.append((doc_id, int(not is_low_quality), int(is_toxic)))
    return rows, labels


@pytest.mark.parametrize(
    ("query", "column"), [(queries.quality_scores, 1), (queries.toxicity_scores, 2)]
)
def test_predicts_held_out_labels_without_leakage(
    spark, tmp_path_factory, query, column
):
    rows, labels = make_toxic_corpus()
    rows += make_edge_case_documents()
    edge_case_labels = [(None, 1, 1), (1000, None, None), (777_777, 0, 1), labels[1]]
    flipped_labels = [
        (n, 1 - a, 1 - b) if is_held_out(n) else (n, a, b) for n, a, b in labels
    ]
    make_temp_dir = tmp_path_factory.mktemp
    scores, flipped_label_scores = (
        collect_sorted_tuples(
            query(
                spark,
                write_tables(make_temp_dir("rude"), documents=rows, labels=label_rows),
            )
        )
        for label_rows in (labels + edge_case_labels, flipped_labels + edge_case_labels)
    )
    assert scores == flipped_label_scores
    assert sorted((row[0] for row in scores), key=str) == sorted(
        (row[0] for row in rows), key=str
    )
    for doc_id, held_out, score, predicted, *_ in scores:
        assert (
            held_out == is_held_out(doc_id)
            and 0 <= score <= 1
            and predicted == (score >= 0.5)
        )
        assert doc_id not in range(len(labels)) or predicted == labels[doc_id][column]


@pytest.mark.parametrize(
    ("query", "column"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_accuracy_on_sample_data(spark, sample_dir, query, column):
    predictions_df = query(spark, sample_dir).join(
        queries.table(spark, sample_dir, "labels"), "doc_id"
    )
    is_correct = (col("predicted") == col(column)).cast("int")
    assert predictions_df.filter("held_out").agg(avg(is_correct)).first()[0] >= 0.95


def test_drop_toxic_removes_unseen_misspellings_and_preserves_clean_rows(
    spark, tmp_path
):
    rows, labels = make_toxic_corpus()
    misspellings = ["bl0ckhead", "nincompooop", "SKOUNDRELS"]
    misspelled_rows = [
        (500 + n, f"{generate_text(n, 30)} {word}")
        for n, word in enumerate(misspellings)
    ]
    data_dir = write_tables(
        tmp_path,
        documents=rows + misspelled_rows + make_edge_case_documents(),
        labels=labels,
    )
    docs = queries.table(spark, data_dir, "documents")
    expected_df = docs.filter(
        "doc_id IS NULL OR doc_id >= 1000 OR (doc_id < 500 AND doc_id % 4 <> 0)"
    )
    assert collect_sorted_tuples(
        toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, data_dir))
    ) == collect_sorted_tuples(expected_df)


def test_subwords_include_words_and_boundary_marked_ngrams():
    texts = ["", "A bé, abcdefg", "!", "xabc"]
    hashes_by_text = [[] for _ in texts]
    for hashes, offsets in subword_model.hash_subwords(pa.array(texts)):
        for text_hashes, chunk in zip(hashes_by_text, np.split(hashes, offsets[1:-1])):
            text_hashes += chunk.tolist()
    # The words in the second text are 1, 3 and 7 bytes long.
    assert list(map(len, hashes_by_text)) == [
        0,
        (1 + 1) + (1 + 3 + 2 + 1) + (1 + 7 + 6 + 5 + 4),
        0,
        11,
    ]
    assert len(set(hashes_by_text[1]) & set(hashes_by_text[3])) == 1


def test_embedding_and_output_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    texts = pa.array(["good day", "bad bad day", ""])
    labels = np.array([0, 1, 0])
    vocabulary = subword_model.Vocabulary(
        subword_model.count_document_frequencies(texts, labels)[0]
    )
    parameters = [
        rng.normal(size=shape) for shape in [(len(vocabulary.keys), 3), (3, 2), 2]
    ]
    model = subword_model.SubwordModel(vocabulary, *parameters)
    bags = vocabulary.bags(texts)

    def compute_loss():
        logits = bags.average(model.embeddings) @ model.output + model.bias
        return (np.logaddexp(*logits.T) - logits[range(3), labels]).sum()

    for parameter, gradient in zip(
        parameters, model.gradients(bags, labels, np.ones(3))
    ):
        loss_before = compute_loss()
        perturbation = 1e-6 * rng.normal(size=parameter.shape)
        parameter += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_training_sample_is_capped_per_label_and_reweighted(spark):
    docs = spark.range(3000).selectExpr("id % 1000 AS doc_id", "id AS text")
    labels = docs.selectExpr("doc_id", "int(doc_id < 30) AS label")
    sample_df = sample_training_examples(docs, labels, max_per_label=100)
    label_totals = sample_df.groupBy("label").agg(count("*"), F.round(F.sum("weight")))
    assert collect_sorted_tuples(label_totals) == [(0, 100, 970), (1, 30, 30)]


def test_approximate_leave_one_out_log_odds_match_exact_refits():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(80, 5))
    weights = np.ones(80)
    labels = (features[:, 0] + rng.normal(size=80) > 0).astype(int)
    refit_models = [
        logistic.fit(features, labels, weights - mask, 1.0)[0] for mask in np.eye(80)
    ]
    expected = [model.log_odds(row) for model, row in zip(refit_models, features)]
    assert logistic.fit(features, labels, weights, 1.0)[1] == pytest.approx(
        expected, 0.03, 0.03
    )


def test_co_training_learns_patterns_absent_from_labelled_data(spark):
    """Labelled spam has both "!!" and the "farm" source. Unlabelled spam has only one signal."""
    rng, rows = random.Random(0), []
    doc_types = [
        ("!! ", "farm"),
        (" ", "press"),
        (" ### ", "farm"),
        ("!! ", "mill"),
        (" ", "press"),
    ]
    for doc_id in range(1500):
        separator, source = doc_types[doc_id % 2 if doc_id < 200 else doc_id % 5]
        words = generate_text(doc_id, rng.randint(20, 400)).split()
        text_parts = [
            word + (separator if rng.random() < 0.1 else " ") for word in words
        ] + [separator]
        rows.append((doc_id, "".join(text_parts), "xx", source))
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string"
    )
    views = materialize(extract_feature_views(docs), "views")
    labels = spark.range(200).selectExpr("id AS doc_id", "int(id % 2) AS label")

    def compute_detection_rates(num_rounds):
        model = quality.co_train(
            views, labels, quality.CoTrainingConfig(exchanges=num_rounds)
        )
        scores = quality.score_views(views.filter("doc_id >= 200"), model)
        return scores.selectExpr(
            "avg(int(content_score < 0.5)) FILTER (WHERE doc_id % 5 = 2)",
            "avg(int(metadata_score < 0.5)) FILTER (WHERE doc_id % 5 = 3)",
            "avg(int(score < 0.5)) FILTER (WHERE doc_id % 5 IN (1, 4))",
        ).first()

    (*baseline_recalls, _), (*co_trained_recalls, false_positive_rate) = (
        compute_detection_rates(0),
        compute_detection_rates(3),
    )
    assert (
        sum(baseline_recalls) < 1.5
        and min(co_trained_recalls) > 0.95
        and false_positive_rate < 0.02
    )
