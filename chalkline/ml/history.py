"""Predict whether an attempt in the tutor's interaction log is correct from the history before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    xxhash64,
)

from chalkline.functions.numeric import to_three_places
from chalkline.ml.classifiers import LOGISTIC
from chalkline.ml.model import Model, training_on
from chalkline.ml.preprocessing import FeatureSet
from chalkline.operators.history import (
    HISTORY_FEATURES,
    DEFAULT_ACCURACY,
    history_features,
    time_order,
)
from chalkline.operators.lookup import lookup
from chalkline.operators.mastery import PAIR, skill_mastery
from chalkline.operators.recommend import RankedBank, recommend_next
from chalkline.operators.sampling import DEFAULT_SEED, stratified_split
from chalkline.scratch import materialize

ATTEMPT_FEATURES = FeatureSet(
    row_id="seq", label="correct", numeric=HISTORY_FEATURES, categorical=("skill_id",)
)


def fit_history_model(train_df: DataFrame) -> Model:
    """Fit a logistic regression on the standardised history features and the one-hot encoded skill."""
    with training_on(train_df, train_df.count(), ATTEMPT_FEATURES) as trainer:
        return trainer.fit(LOGISTIC)


def split_history(
    interactions: DataFrame, seed: int = DEFAULT_SEED, by_time: bool = False
) -> DataFrame:
    """Return the history features of every attempt, with a stratified 25% marked as ``test`` in ``split``."""
    return stratified_split(
        materialize(history_features(interactions, by_time)),
        "seq",
        "correct",
        seed=seed,
    )


def recommend_with_model(
    interactions: DataFrame, question_bank: DataFrame, model_weight: float = 0.5
) -> DataFrame:
    """Recommend each student's next question using a model fitted on the log in chronological order.

    The mastery formula is noisy after only one or two attempts, so it is blended with the predicted
    probability that the student answers an average question of the skill correctly. The resulting
    ``guided_mastery`` determines the weakest skill. Within a skill, questions are ranked by historical accuracy,
    the model's only question-level feature, rather than by their authored difficulty. The tiers are those of
    :func:`~chalkline.operators.recommend.recommend_next`. ``predicted_success`` is the predicted probability for the
    recommended question; both mastery columns are null if the student has not attempted its skill.
    """
    model = fit_history_model(materialize(history_features(interactions, by_time=True)))
    predictor = _NextAttemptPredictor(interactions, model)
    skill_scores_df = predictor.predict(
        skill_mastery(interactions).select(*PAIR, "mastery")
    )
    blended_mastery = to_three_places(
        (1 - model_weight) * col("mastery") + model_weight * col("probability")
    )
    mastery_df = materialize(
        skill_scores_df.select(
            *PAIR, "mastery", blended_mastery.alias("guided_mastery")
        )
    )

    enriched_bank_df = lookup(
        question_bank, predictor.questions, "question_id", spread_by="bank_pos"
    )
    difficulty = 1.0 - coalesce("question_prior_accuracy", lit(DEFAULT_ACCURACY))
    ranked_bank = RankedBank.of(enriched_bank_df.withColumn("difficulty", difficulty))
    guided_mastery_df = mastery_df.select(*PAIR, col("guided_mastery").alias("mastery"))
    recommendations_df = recommend_next(
        guided_mastery_df, interactions, ranked_bank, separate_random=False
    )
    return (
        predictor.predict(recommendations_df.drop("difficulty"))
        .join(mastery_df, PAIR, "left")
        .select(
            "student_id",
            "tier",
            "question_id",
            "skill_id",
            "mastery",
            "guided_mastery",
            col("probability").alias("predicted_success"),
        )
    )


class _NextAttemptPredictor:
    """Predicts future attempts from the history features as of the end of the log."""

    def __init__(self, interactions: DataFrame, model: Model):
        def prior_accuracy(entity: str) -> Column:
            return avg("correct").alias(f"{entity}_prior_accuracy")

        n_attempts = count("*").alias("prior_attempts")
        last_hint_used = max_by("hint_used", struct(*time_order())).alias(
            "hint_used_prev"
        )
        self.model = model
        self.students = materialize(
            interactions.groupBy("student_id").agg(
                n_attempts, prior_accuracy("student"), last_hint_used
            )
        )
        self.skills = interactions.groupBy("skill_id").agg(prior_accuracy("skill"))
        self.questions = interactions.groupBy("question_id").agg(
            prior_accuracy("question")
        )

    def predict(self, attempts: DataFrame) -> DataFrame:
        """Add ``probability`` per student and skill, assuming an average question if ``question_id`` is absent."""
        row_id = ATTEMPT_FEATURES.row_id
        features_df = base_df = materialize(
            attempts.withColumn(row_id, xxhash64(*PAIR))
        )
        for join_key, lookup_df in (
            ("student_id", self.students),
            ("skill_id", self.skills),
            ("question_id", self.questions),
        ):
            if join_key in base_df.columns:
                features_df = lookup(
                    features_df, lookup_df, join_key, spread_by=row_id, source=base_df
                )
        if "question_id" not in base_df.columns:
            features_df = features_df.withColumn(
                "question_prior_accuracy", col("skill_prior_accuracy")
            )
        features_df = features_df.fillna(
            DEFAULT_ACCURACY, ["skill_prior_accuracy", "question_prior_accuracy"]
        )
        return self.model.predict(features_df, attempts.columns).drop(
            "score", "prediction"
        )
