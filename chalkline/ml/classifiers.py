"""The eight correctness classifiers and their hyperparameters.

The majority baseline and Gaussian naive Bayes each fit with one aggregation and predict with a SQL expression. The
linear SVM uses MLlib. The others train on compact blocks, as MLlib's versions need too much time or disk at scale.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.classification import LinearSVC
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, avg, col, count, count_if, var_pop

from chalkline.ml.array_model import SCORE
from chalkline.ml.blocks import Blocks, in_blocks
from chalkline.ml.boosting import fit_boosted_trees
from chalkline.ml.descent import run_iterations
from chalkline.ml.forest import fit_forest
from chalkline.ml.logistic import fit_logistic
from chalkline.ml.network import MLPScorer, initialize_weights, pack_inputs, train
from chalkline.ml.preprocessing import FEATURES, FeatureLayout
from chalkline.ml.trees import in_bins
from chalkline.scratch import checkpointed

LABEL = "label"
ROW_ID = "row_id"

_SMALL_TASK_ROWS = 1 << 16
_LARGE_TASK_ROWS = 1 << 20
_SMALL_TASKS = 64
_VARIANCE_SMOOTHING = 1e-9


@dataclass(frozen=True)
class TrainingSet:
    """Training rows with a ``row_id``, a ``label``, the ``inputs`` columns and their assembled ``features`` vector.

    One-hot encoded inputs also come as index columns; ``n_slots`` maps each of these to its one-hot size.
    """

    rows: DataFrame
    inputs: list[str]
    n_rows: int
    n_positive: int
    seed: int
    n_slots: Mapping[str, int] = field(default_factory=dict)
    _held: ExitStack = field(default_factory=ExitStack, init=False)

    @property
    def has_one_class(self) -> bool:
        """Whether all the rows have the same label."""
        return self.n_positive in (0, self.n_rows)

    @cached_property
    def vectors(self) -> DataFrame:
        """The labels and feature vectors, checkpointed once so iterations don't serialise or recompute the lineage."""
        return checkpointed(self.rows.select(LABEL, FEATURES))

    @cached_property
    def binned(self) -> tuple[Blocks, np.ndarray]:
        """The binned blocks (one byte per input) and the bin thresholds, cached until :meth:`close`."""
        return self._held.enter_context(
            in_bins(self.rows, self.n_rows, ROW_ID, LABEL, self.inputs)
        )

    def close(self) -> None:
        """Release the cached blocks shared across fits."""
        self._held.close()

    def in_fewer_tasks(self, factor: int) -> DataFrame:
        """Coalesce the vectors by ``factor``, for fits where merging task results costs more than processing rows."""
        return self.vectors.coalesce(
            math.ceil(num_training_partitions(self.n_rows) / factor)
        )


@dataclass(frozen=True)
class Classifier:
    """A specification for training one model, or an ensemble whose scores are averaged.

    The score is the probability of a correct answer, or a margin if ``gives_probability`` is false.
    """

    name: str
    layout: FeatureLayout
    learn: Callable[[TrainingSet], list[Transformer]]
    gives_probability: bool = True


def num_training_partitions(n_rows: int) -> int:
    """Return the number of partitions to train on, as a power of two.

    MLlib seeds its sampling per partition, so the number depends only on the row count, never on the cluster size.
    """
    target_partitions = max(
        min(n_rows / _SMALL_TASK_ROWS, _SMALL_TASKS), n_rows / _LARGE_TASK_ROWS, 1
    )
    return 1 << math.ceil(math.log2(target_partitions))


def count_labels(rows: DataFrame, label: str) -> tuple[int, int]:
    """Return the total row count and the number of rows whose binary label is 1."""
    return tuple(rows.agg(count("*"), count_if(col(label) == 1)).collect()[0])


def majority_label(n_rows: int, n_positive: int) -> int:
    """Return the most frequent label, or 0 on a tie."""
    return int(2 * n_positive > n_rows)


def _train_majority(examples: TrainingSet) -> list[Transformer]:
    return _build_sql_scorer(f"{majority_label(examples.n_rows, examples.n_positive)}D")


def _train_logistic(examples: TrainingSet) -> list[Transformer]:
    if examples.has_one_class:
        # With a single class the optimal intercept is infinite.
        return _train_majority(examples)
    numeric_cols = examples.inputs[: len(examples.inputs) - len(examples.n_slots)]
    counts = examples.n_rows, examples.n_positive
    return [
        fit_logistic(
            examples.rows,
            *counts,
            LABEL,
            numeric_cols,
            examples.n_slots,
            max_iterations=500,
        )
    ]


def _train_linear_svm(examples: TrainingSet) -> list[Transformer]:
    svm = LinearSVC(maxIter=1000, regParam=1e-4, tol=1e-3, standardization=False)
    return [svm.fit(examples.in_fewer_tasks(2))]


def _train_decision_tree(examples: TrainingSet) -> list[Transformer]:
    """Train a decision tree using Gini impurity. Each leaf predicts its fraction of positive labels."""
    params = {"n_trees": 1, "max_depth": 8, "min_leaf_rows": 200, "is_random": False}
    return [fit_forest(*examples.binned, examples.inputs, **params, seed=examples.seed)]


def _train_random_forest(examples: TrainingSet) -> list[Transformer]:
    params = {"n_trees": 80, "max_depth": 14, "min_leaf_rows": 50}
    return [fit_forest(*examples.binned, examples.inputs, **params, seed=examples.seed)]


def _train_gradient_boosting(examples: TrainingSet) -> list[Transformer]:
    params = {"n_rounds": 120, "learning_rate": 0.05, "max_depth": 3, "row_share": 0.8}
    return [
        fit_boosted_trees(
            *examples.binned, examples.inputs, **params, seed=examples.seed
        )
    ]


def get_layer_sizes(examples: TrainingSet) -> list[int]:
    """Return the sizes of the input layer, the two hidden layers and the two-class output layer."""
    return [len(examples.inputs), 32, 16, 2]


def _train_neural_network(examples: TrainingSet) -> list[Transformer]:
    layer_sizes = get_layer_sizes(examples)
    initial_weights = initialize_weights(layer_sizes, examples.seed)
    with in_blocks(
        examples.rows, examples.n_rows, LABEL, examples.inputs, pack_inputs
    ) as blocks:
        weights = run_iterations(
            train(
                blocks, examples.n_rows, layer_sizes, initial_weights, tolerance=1e-4
            ),
            initial_weights,
            n_iterations=50,
        )
    return [MLPScorer.of(examples.inputs, sizes=layer_sizes, weights=weights)]


def _train_naive_bayes(examples: TrainingSet) -> list[Transformer]:
    """Train Gaussian naive Bayes. MLlib's sum-of-squares variance loses precision on a feature such as a year."""
    if examples.has_one_class:
        return _train_majority(examples)
    moments_df = examples.rows.groupBy(LABEL).agg(
        (count("*") / examples.n_rows).alias("share"),
        array(*map(avg, examples.inputs)).alias("means"),
        array(*map(var_pop, examples.inputs)).alias("variances"),
    )
    neg, pos = sorted(moments_df.collect())
    overall_variances = (
        neg.share * variance_0
        + pos.share * variance_1
        + neg.share * pos.share * (mean_1 - mean_0) ** 2
        for mean_0, variance_0, mean_1, variance_1 in zip(
            neg.means, neg.variances, pos.means, pos.variances
        )
    )
    # If all features are constant, any positive variance cancels out and leaves the class priors.
    smoothing = _VARIANCE_SMOOTHING * max(overall_variances) or 1.0

    def log_joint_sql(class_stats: Row) -> str:
        variances = [variance + smoothing for variance in class_stats.variances]
        constant = math.log(class_stats.share) - sum(map(math.log, variances)) / 2
        terms = zip(examples.inputs, class_stats.means, variances)
        return " - ".join(
            [
                f"{constant}D",
                *(f"pow({x} - ({mean}D), 2) / {2 * var}D" for x, mean, var in terms),
            ]
        )

    return _build_sql_scorer(
        f"1 / (1 + exp(({log_joint_sql(neg)}) - ({log_joint_sql(pos)})))"
    )


def _build_sql_scorer(expression: str) -> list[Transformer]:
    return [
        SQLTransformer(statement=f"SELECT *, {expression} AS {SCORE} FROM __THIS__")
    ]


MAJORITY = Classifier(
    "baseline_most_frequent", FeatureLayout("filled"), _train_majority
)
LOGISTIC = Classifier(
    "logistic_regression", FeatureLayout("standardized", "indicators"), _train_logistic
)
LINEAR_SVM = Classifier(
    "linear_svm",
    FeatureLayout("standardized", "indicators"),
    _train_linear_svm,
    gives_probability=False,
)
DECISION_TREE = Classifier(
    "decision_tree", FeatureLayout("binned", "code"), _train_decision_tree
)
RANDOM_FOREST = Classifier(
    "random_forest", FeatureLayout("binned", "code"), _train_random_forest
)
GRADIENT_BOOSTING = Classifier(
    "gradient_boosting", FeatureLayout("binned"), _train_gradient_boosting
)
NEURAL_NETWORK = Classifier(
    "neural_network_mlp", FeatureLayout("standardized"), _train_neural_network
)
NAIVE_BAYES = Classifier(
    "gaussian_naive_bayes", FeatureLayout("filled", "code"), _train_naive_bayes
)

TREE_CLASSIFIERS = (DECISION_TREE, RANDOM_FOREST, GRADIENT_BOOSTING)
ALL_CLASSIFIERS = (
    MAJORITY,
    LOGISTIC,
    LINEAR_SVM,
    *TREE_CLASSIFIERS,
    NEURAL_NETWORK,
    NAIVE_BAYES,
)
CLASSIFIERS_BY_NAME = {classifier.name: classifier for classifier in ALL_CLASSIFIERS}
