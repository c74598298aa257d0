"""Semi-supervised quality classification from few labels by co-training (Blum and Mitchell, 1998).

One classifier uses only content features and the other only metadata features. In each round, both
score every unlabelled document, and each is refitted with the other's high-confidence
pseudo-labels. A small stacking model combines their calibrated log odds.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from cartload.llm import logistic
from cartload.llm.labelled import MAX_PER_LABEL, sample_training_examples
from cartload.llm.quality_views import (
    FEATURE_DIMS,
    to_feature_matrices,
    extract_feature_views,
)
from cartload.operators.joins import balanced_join
from cartload.session import run_concurrently
from cartload.sources.scratch import drop_materialized, materialize

RIDGE_PENALTIES = {"content": 0.003, "metadata": 0.3}
TEACHER_VIEWS = {"content": "metadata", "metadata": "content"}


@dataclass(frozen=True)
class CoTrainingConfig:
    """Sample limits and pseudo-labelling settings for co-training.

    Each classifier is fitted on at most `max_per_label` ground-truth examples per class. In each of
    the `exchanges` rounds, it also receives up to `max_per_pseudo_label` pseudo-labels per class
    with a teacher probability of at least `confidence`. These replace the previous round's
    pseudo-labels, so mistakes can be corrected.
    """

    max_per_label: int = MAX_PER_LABEL
    exchanges: int = 3
    max_per_pseudo_label: int = 3000
    confidence: float = 0.95
    pseudo_label_weight: float = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Per-view classifiers, their stacking model, and the number of pseudo-labels each received."""

    views: dict[str, logistic.LinearModel]
    combination: logistic.LinearModel
    received: dict[str, int]


class _TrainingSet(NamedTuple):
    """Per-view feature matrices, labels, and sample weights normalized to a mean of 1."""

    features: dict[str, np.ndarray]
    labels: np.ndarray
    weights: np.ndarray


def classify_quality(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Train on `labels` (`doc_id`, `label`) and score every document with `score_views`.

    Null text is treated as empty. Duplicate rows and null ids are scored like any other row. With
    no labels, every score is 0.5.
    """
    views = materialize(extract_feature_views(docs), "views")
    return score_views(views, co_train(views, labels, config))


def co_train(
    views: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Fit both classifiers on `extract_feature_views` output, calibrating only on ground truth."""
    ground_truth = _build_training_set(views, labels, config.max_per_label)
    labelled_ids = labels.filter(col("label").isin(0, 1)).select("doc_id")
    # Key unlabelled documents by a hash of their features so that duplicates count once.
    unlabelled = balanced_join(views, labelled_ids, "doc_id", "left_anti")
    unlabelled = materialize(
        unlabelled.withColumn("doc_id", xxhash64(*FEATURE_DIMS)), "unlabelled"
    )
    model = _fit(ground_truth, {}, config)
    for _ in range(config.exchanges):
        model = _fit(
            ground_truth, _exchange_pseudo_labels(unlabelled, model, config), config
        )
    drop_materialized(unlabelled)
    return model


def score_views(views: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and probabilities of label 1: `score`, `content_score`, `metadata_score`."""
    score_cols = ["score", *(f"{view}_score" for view in FEATURE_DIMS)]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            log_odds = [
                model.views[view].log_odds(features)
                for view, features in to_feature_matrices(batch).items()
            ]
            log_odds = [
                model.combination.log_odds(np.column_stack(log_odds)),
                *log_odds,
            ]
            scores = map(logistic.probability, log_odds)
            yield pa.record_batch([batch["doc_id"], *scores], ["doc_id", *score_cols])

    return views.mapInArrow(
        score_batches, ", ".join(["doc_id long", *(f"{n} double" for n in score_cols)])
    )


def _exchange_pseudo_labels(
    unlabelled: DataFrame, model: QualityModel, config: CoTrainingConfig
) -> dict[str, _TrainingSet]:
    """Build a training set for each view from its teacher's high-confidence predictions.

    Rows for which the student confidently predicts the opposite label are excluded.
    """
    scores = materialize(score_views(unlabelled, model), "verdicts")

    def build_pseudo_set(student_view: str) -> _TrainingSet:
        student_score, teacher_score = (
            col(f"{view}_score") for view in (student_view, TEACHER_VIEWS[student_view])
        )
        label = (teacher_score >= 0.5).cast("int")
        is_confident = F.abs(label - teacher_score) <= 1 - config.confidence
        candidates = scores.filter(
            is_confident & (F.abs(label - student_score) < config.confidence)
        )
        return _build_training_set(
            unlabelled,
            candidates.withColumn("label", label),
            config.max_per_pseudo_label,
        )

    pseudo_sets = run_concurrently(
        scores.sparkSession,
        {view: partial(build_pseudo_set, view) for view in FEATURE_DIMS},
    )
    drop_materialized(scores)
    return pseudo_sets


def _build_training_set(
    views: DataFrame, labels: DataFrame, max_per_label: int
) -> _TrainingSet:
    examples = (
        sample_training_examples(views, labels, max_per_label)
        .toArrow()
        .sort_by("doc_id")
    )
    weights = examples["weight"].to_numpy()
    weights = weights * len(weights) / max(1, weights.sum())
    return _TrainingSet(
        to_feature_matrices(examples), examples["label"].to_numpy(), weights
    )


def _fit(
    ground_truth: _TrainingSet,
    pseudo_sets: dict[str, _TrainingSet],
    config: CoTrainingConfig,
) -> QualityModel:
    models, loo_log_odds = {}, {}
    for view, ridge in RIDGE_PENALTIES.items():
        datasets = [
            (ground_truth.features[view], ground_truth.labels, ground_truth.weights)
        ]
        if pseudo_set := pseudo_sets.get(view):
            weights = config.pseudo_label_weight * pseudo_set.weights
            datasets.append((pseudo_set.features[view], pseudo_set.labels, weights))
        model, log_odds = logistic.fit(*map(np.concatenate, zip(*datasets)), ridge)
        log_odds = log_odds[: len(ground_truth.labels)]
        models[view], loo_log_odds[view] = logistic.calibrate(
            model, log_odds, ground_truth.labels, ground_truth.weights
        )
    stacked_log_odds = np.column_stack([loo_log_odds[view] for view in FEATURE_DIMS])
    stacking_model, _ = logistic.fit(
        stacked_log_odds, ground_truth.labels, ground_truth.weights, ridge=1.0
    )
    pseudo_label_counts = {
        view: len(pseudo_set.labels) for view, pseudo_set in pseudo_sets.items()
    }
    return QualityModel(models, stacking_model, pseudo_label_counts)
