"""Train the neural network in rounds until its validation accuracy stops improving."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chalkline.ml.blocks import in_blocks
from chalkline.ml.classifiers import LABEL, NEURAL_NETWORK, get_layer_sizes
from chalkline.ml.correctness import ANSWER_FEATURES, TrainLog
from chalkline.ml.descent import run_iterations
from chalkline.ml.metrics import roc_auc
from chalkline.ml.model import Model, training_on
from chalkline.ml.network import (
    MLPScorer,
    count_correct_predictions,
    initialize_weights,
    pack_inputs,
    train,
)
from chalkline.operators.priors import CATEGORICAL_FEATURES
from chalkline.operators.sampling import DEFAULT_SEED, stratified_split
from chalkline.sources.results import create_small_table

MAX_ROUNDS = 50
VALIDATION_FRACTION = 0.1
# Training stops after PATIENCE + 1 consecutive rounds that fail to improve the best accuracy by at least MIN_GAIN.
MIN_GAIN, PATIENCE = 1e-4, 5

_ITERATIONS_PER_ROUND = 4
_TOLERANCE = 1e-6
_TRAINING_HISTORY_SCHEMA = "round_no int, n_fit bigint, n_validation bigint, validation_accuracy double, kept boolean, test_auc double"


@dataclass(frozen=True)
class EarlyStoppingResult:
    """The model from the best round (the earliest on a tie) and the validation accuracy of each completed round."""

    model: Model
    accuracies: list[float]
    n_fit: int
    n_validation: int

    @classmethod
    def fit(cls, train_log: TrainLog, seed: int = DEFAULT_SEED) -> EarlyStoppingResult:
        """Hold out a stratified 10% validation set and train on the rest, with a few L-BFGS iterations per round."""
        split_df = stratified_split(
            train_log.answers, "answer_id", "is_correct", VALIDATION_FRACTION, seed
        )
        train_df, validation_df = (
            split_df.where(col("split") == split) for split in ("train", "test")
        )
        features = ANSWER_FEATURES.without(CATEGORICAL_FEATURES)
        layout = NEURAL_NETWORK.layout
        with training_on(
            train_log.train_features(train_df), train_df.count(), features
        ) as trainer:
            examples = trainer.examples(layout, seed)
            encoded_validation_df = trainer.encoded(
                train_log.train_features(validation_df), layout
            )
            n_fit = trainer.n_rows
            n_validation = train_log.totals.n_rows - trainer.n_rows
            layer_sizes = get_layer_sizes(examples)
            with (
                in_blocks(
                    examples.rows, n_fit, LABEL, examples.inputs, pack_inputs
                ) as train_blocks,
                in_blocks(
                    encoded_validation_df,
                    n_validation,
                    LABEL,
                    examples.inputs,
                    pack_inputs,
                ) as validation_blocks,
            ):
                weights, accuracies = initialize_weights(layer_sizes, seed), []
                while not should_stop(accuracies):
                    iterations = train(
                        train_blocks, n_fit, layer_sizes, weights, _TOLERANCE
                    )
                    weights = run_iterations(iterations, weights, _ITERATIONS_PER_ROUND)
                    accuracy = (
                        count_correct_predictions(
                            validation_blocks, layer_sizes, weights
                        )
                        / n_validation
                    )
                    if accuracy > max(accuracies, default=-1):
                        best_scorer = MLPScorer.of(
                            examples.inputs, sizes=layer_sizes, weights=weights
                        )
                    accuracies.append(accuracy)
        return cls(
            Model(NEURAL_NETWORK, trainer.preprocessor, PipelineModel([best_scorer])),
            accuracies,
            n_fit,
            n_validation,
        )

    def course(self, test_features: DataFrame) -> DataFrame:
        """Return the training history, with one row per round up to ``MAX_ROUNDS``.

        Rounds that were not run have a null accuracy. Only the best round has a test AUC.
        """
        test_auc = (
            roc_auc(self.model.predict(test_features, ["is_correct"]), by=[])
            .first()
            .auc
        )
        row_counts = {"n_fit": self.n_fit, "n_validation": self.n_validation}
        history = [
            {"round_no": round_no, **row_counts, "kept": False}
            for round_no in range(1, MAX_ROUNDS + 1)
        ]
        for row, accuracy in zip(history, self.accuracies):
            row["validation_accuracy"] = accuracy
        history[self.accuracies.index(max(self.accuracies))] |= {
            "kept": True,
            "test_auc": test_auc,
        }
        return create_small_table(
            test_features.sparkSession, history, _TRAINING_HISTORY_SCHEMA
        )


def should_stop(accuracies: list[float]) -> bool:
    """Return whether training has reached ``MAX_ROUNDS`` or the validation accuracy has plateaued."""
    no_improvement = [
        accuracy < max(accuracies[:i]) + MIN_GAIN
        for i, accuracy in enumerate(accuracies[1:], 1)
    ]
    return len(accuracies) >= MAX_ROUNDS or (
        len(no_improvement) > PATIENCE and all(no_improvement[-PATIENCE - 1 :])
    )
