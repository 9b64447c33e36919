"""Fit, apply, save and load a classifier together with its preprocessing."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chalkline.ml.array_model import SCORE
from chalkline.ml.classifiers import (
    ALL_CLASSIFIERS,
    CLASSIFIERS_BY_NAME,
    LABEL,
    ROW_ID,
    TREE_CLASSIFIERS,
    Classifier,
    TrainingSet,
    count_labels,
    num_training_partitions,
)
from chalkline.ml.preprocessing import (
    FEATURES,
    FeatureSet,
    Preprocessor,
    build_nominal_metadata,
)
from chalkline.operators.sampling import DEFAULT_SEED
from chalkline.scratch import cached, stored
from chalkline.sources.results import ResultFolder

IMPORTANCE_SCHEMA = "model string, feature string, importance double, place int"


@dataclass(frozen=True)
class Model:
    """A fitted classifier and the preprocessor it was trained with."""

    classifier: Classifier
    preprocessor: Preprocessor
    fitted: PipelineModel

    def predict(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` with ``score``, ``probability`` and the binary ``prediction``.

        If the classifier does not output probabilities, the score is its margin and ``probability`` is null.
        """
        scored_df = self.fitted.transform(
            self.preprocessor.transform(df, self.classifier.layout)
        )
        has_probability = self.classifier.gives_probability
        if SCORE not in scored_df.columns:
            stages = self.fitted.stages
            output_cols = [
                s.getProbabilityCol() if has_probability else s.getRawPredictionCol()
                for s in stages
            ]
            scored_df = scored_df.withColumn(
                SCORE,
                sum(vector_to_array(col(name))[1] for name in output_cols)
                / len(stages),
            )
        return scored_df.select(
            *keep_cols,
            SCORE,
            (col(SCORE) if has_probability else lit(None).cast("double")).alias(
                "probability"
            ),
            (col(SCORE) > (0.5 if has_probability else 0.0))
            .cast("int")
            .alias("prediction"),
        )

    def importances(self) -> list[dict[str, object]]:
        """Return normalized impurity-based feature importances in descending order; empty for non-tree models."""
        if self.classifier not in TREE_CLASSIFIERS:
            return []
        totals = sum(stage.featureImportances.toArray() for stage in self.fitted.stages)
        normalized = (totals / (totals.sum() or 1.0)).tolist()
        ranked = sorted(
            zip(self.preprocessor.inputs(self.classifier.layout), normalized),
            key=lambda x: (-x[1], x[0]),
        )
        return [
            {
                "model": self.classifier.name,
                "feature": name,
                "importance": importance,
                "place": rank,
            }
            for rank, (name, importance) in enumerate(ranked, 1)
        ]

    def save(self, spark: SparkSession, folder: ResultFolder) -> None:
        """Save the model to the folder, overwriting any existing model."""
        self.preprocessor.save(folder)
        self.fitted.write().overwrite().save(folder.claim(spark, "classifier"))
        folder.document(spark, "description", {"classifier": self.classifier.name})

    @classmethod
    def load(cls, spark: SparkSession, folder: ResultFolder) -> Model:
        """Load a model written by :meth:`save`."""
        classifier = CLASSIFIERS_BY_NAME[
            folder.read_document(spark, "description")["classifier"]
        ]
        return cls(
            classifier,
            Preprocessor.load(spark, folder),
            PipelineModel.load(folder.path("classifier")),
        )


@dataclass(frozen=True)
class Trainer:
    """Persisted training data and its fitted preprocessor, reusable across classifiers."""

    rows: DataFrame
    n_rows: int
    n_positive: int
    preprocessor: Preprocessor

    def fit(self, classifier: Classifier, seed: int = DEFAULT_SEED) -> Model:
        """Fit a classifier on the full training set."""
        [model] = self.fit_each([classifier], seed)
        return model

    def fit_each(
        self, classifiers: Sequence[Classifier], seed: int = DEFAULT_SEED
    ) -> Iterator[Model]:
        """Fit the classifiers sequentially. Consecutive classifiers with the same layout reuse the encoded data."""
        for layout, group in groupby(classifiers, lambda classifier: classifier.layout):
            with closing(self.examples(layout, seed)) as training_set:
                for classifier in group:
                    yield Model(
                        classifier,
                        self.preprocessor,
                        PipelineModel(classifier.learn(training_set)),
                    )

    def examples(self, layout: Layout, seed: int) -> TrainingSet:
        """Build the training set for the given feature layout."""
        input_cols = self.preprocessor.inputs(layout)
        encoded_df = self.encoded(self.rows, layout)
        n_slots = self.preprocessor.index_columns(layout)
        return TrainingSet(
            encoded_df,
            [*input_cols.values()],
            self.n_rows,
            self.n_positive,
            seed,
            n_slots,
        )

    def encoded(self, df: DataFrame, layout: Layout) -> DataFrame:
        """Encode any DataFrame that has the training features into the :class:`TrainingSet` schema."""
        row_id = col(self.preprocessor.features.row_id).alias(ROW_ID)
        label = (
            col(self.preprocessor.features.label)
            .cast("double")
            .alias(LABEL, metadata=build_nominal_metadata(2))
        )
        input_cols = [
            *self.preprocessor.inputs(layout).values(),
            *self.preprocessor.index_columns(layout),
        ]
        return self.preprocessor.transform(df, layout).select(
            row_id, label, FEATURES, *input_cols
        )

    def without(self, excluded: Sequence[str]) -> Trainer:
        """Return a trainer on the same data that excludes the given features."""
        return replace(self, preprocessor=self.preprocessor.without(excluded))


@contextmanager
def training_on(
    train: DataFrame,
    n_rows: int,
    features: FeatureSet,
    classifiers: Sequence[Classifier] = ALL_CLASSIFIERS,
) -> Iterator[Trainer]:
    """Fit the preprocessor and yield a trainer for ``classifiers``, persisting the ``n_rows`` rows until exit.

    Rows are repartitioned and sorted by ID so that floating-point sums are deterministic across runs and when a lost
    partition is recomputed. Tree models use exact, order-independent counts, so a compressed table is enough for them.
    """
    if not n_rows:
        raise ValueError("There are no train rows to learn from.")
    row_id = features.row_id
    selected_df = train.select(
        row_id, features.label, *features.numeric, *features.categorical
    )
    if all(classifier in TREE_CLASSIFIERS for classifier in classifiers):
        persisted = stored(selected_df, compression="zstd")
    else:
        persisted = cached(
            selected_df.repartition(
                num_training_partitions(n_rows), row_id
            ).sortWithinPartitions(row_id)
        )
    with persisted as train_df:
        # Counting materializes the cache before concurrent jobs read it.
        yield Trainer(
            train_df,
            *count_labels(train_df, features.label),
            Preprocessor.fit(train_df, features),
        )
