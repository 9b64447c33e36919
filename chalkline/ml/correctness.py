"""Correctness models for the quiz answer log: feature preparation, training, scoring and persistence."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chalkline.concurrency import repartition_small_scan, run_concurrently
from chalkline.ml.classifiers import (
    ALL_CLASSIFIERS,
    LOGISTIC,
    TREE_CLASSIFIERS,
    Classifier,
)
from chalkline.ml.metrics import all_metrics
from chalkline.ml.model import IMPORTANCE_SCHEMA, Model, Trainer, training_on
from chalkline.ml.preprocessing import FeatureSet
from chalkline.operators.priors import (
    CATEGORICAL_FEATURES,
    DEMOGRAPHIC_FEATURES,
    ENTITIES,
    NUMERIC_FEATURES,
    FeatureTables,
    TrainTotals,
    with_split_label,
)
from chalkline.operators.sampling import DEFAULT_SEED
from chalkline.scratch import materialize
from chalkline.sources.results import ResultFolder, create_small_table

ANSWER_FEATURES = FeatureSet(
    row_id="answer_id",
    label="is_correct",
    numeric=NUMERIC_FEATURES,
    categorical=CATEGORICAL_FEATURES,
    nullable=("birth_year",),
    rates=tuple(f"{entity}_accuracy_prior" for entity in ENTITIES),
    min_frequency=20,
)


@dataclass(frozen=True)
class TrainLog:
    """A training log with its aggregate totals and feature tables."""

    answers: DataFrame
    totals: TrainTotals
    tables: FeatureTables

    @classmethod
    def of(
        cls, answers: DataFrame, question_meta: DataFrame, student_meta: DataFrame
    ) -> TrainLog:
        """Aggregate the log and join the totals with the metadata."""
        totals = TrainTotals.of(answers, question_meta)
        return cls(
            answers, totals, FeatureTables.of(totals, question_meta, student_meta)
        )

    def train_features(self, answers: DataFrame | None = None) -> DataFrame:
        """Return leave-one-out features for a subset of the training answers, or for all of them by default."""
        train_df = repartition_small_scan(
            self.answers if answers is None else answers, "answer_id"
        )
        return self.tables.features(with_split_label(train_df, "train"))

    def test_features(self, test_answers: DataFrame) -> DataFrame:
        """Return features for answers that are not in the training log."""
        return self.tables.features(
            with_split_label(repartition_small_scan(test_answers, "answer_id"), "test")
        )

    def training(
        self,
        features: FeatureSet = ANSWER_FEATURES,
        classifiers: Sequence[Classifier] = ALL_CLASSIFIERS,
    ) -> AbstractContextManager[Trainer]:
        """Return a context manager that yields a trainer for fitting the classifiers on the full log."""
        return training_on(
            self.train_features(), self.totals.n_rows, features, classifiers
        )

    def fit(self, classifier: Classifier, seed: int = DEFAULT_SEED) -> Model:
        """Fit one classifier on the full log, preprocessing only the features that it uses."""
        unused_features = () if classifier.layout.categories else CATEGORICAL_FEATURES
        with self.training(
            ANSWER_FEATURES.without(unused_features), [classifier]
        ) as trainer:
            return trainer.fit(classifier, seed)


@dataclass(frozen=True)
class Scorer:
    """A saved model, ready to score answers without the training log."""

    model: Model
    tables: FeatureTables

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        model_dir: str,
        question_meta: DataFrame,
        student_meta: DataFrame,
    ) -> Scorer:
        """Load the artifacts written by :func:`save_scorer` and join the totals with the current metadata."""
        folder = ResultFolder(model_dir)

        def load_tables() -> FeatureTables:
            return FeatureTables.of(
                TrainTotals.load(spark, folder), question_meta, student_meta
            )

        return cls(
            *run_concurrently(spark, [partial(Model.load, spark, folder), load_tables])
        )

    def score(self, answers: DataFrame) -> DataFrame:
        """Return each answer's ids, label, ``score``, ``probability`` and ``prediction``. The label is optional."""
        if "is_correct" not in answers.columns:
            answers = answers.withColumn("is_correct", lit(None).cast("int"))
        features_df = self.tables.features(with_split_label(answers, "test"))
        return self.model.predict(
            features_df, ["answer_id", "question_id", "user_id", "is_correct"]
        )


def save_scorer(model: Model, totals: TrainTotals, model_dir: str) -> None:
    """Save the scoring artifacts: the classifier, its preprocessing, the training totals and the answer keys."""
    spark = totals.questions.sparkSession
    folder = ResultFolder(model_dir)
    run_concurrently(
        spark, [partial(model.save, spark, folder), partial(totals.save, folder)]
    )


def format_predictions(scored_df: DataFrame, model: Model) -> DataFrame:
    """Rename the prediction columns for output, distinguishing a probability from a decision margin."""
    score_col = (
        "predicted_probability_correct"
        if model.classifier.gives_probability
        else "decision_score_correct"
    )
    return scored_df.drop("probability").withColumnsRenamed(
        {"score": score_col, "prediction": "predicted_is_correct"}
    )


def feature_importance(
    train_log: TrainLog, classifiers: Sequence[Classifier] = TREE_CLASSIFIERS
) -> DataFrame:
    """Fit the tree models and rank each model's features by normalised impurity reduction."""
    spark = train_log.answers.sparkSession
    with train_log.training(classifiers=classifiers) as trainer:
        models = list(trainer.fit_each(classifiers))
    return create_small_table(
        spark,
        [row for model in models for row in model.importances()],
        IMPORTANCE_SCHEMA,
    )


def demographic_ablation(train_log: TrainLog, test_answers: DataFrame) -> DataFrame:
    """Return test metrics for logistic regression with and without the student demographic features."""
    test_df = train_log.test_features(test_answers)
    group_cols = ["feature_set", "n_features"]

    def fit_and_predict(feature_set_name: str, trainer: Trainer) -> DataFrame:
        features = trainer.preprocessor.features
        tags = dict(
            zip(
                group_cols,
                (
                    lit(feature_set_name),
                    lit(len(features.numeric) + len(features.categorical)),
                ),
            )
        )
        return materialize(
            trainer.fit(LOGISTIC).predict(test_df, ["is_correct"])
        ).withColumns(tags)

    with train_log.training() as trainer:
        jobs = [
            lambda: fit_and_predict("all", trainer),
            lambda: fit_and_predict(
                "no_demographics", trainer.without(DEMOGRAPHIC_FEATURES)
            ),
        ]
        scored_df = reduce(
            DataFrame.unionByName, run_concurrently(test_df.sparkSession, jobs)
        )
    n_train = lit(train_log.totals.n_rows).cast("bigint").alias("n_train")
    return all_metrics(scored_df, group_cols).select(
        *group_cols, n_train, "n_test", "auc", "accuracy", "log_loss", "brier_score"
    )
