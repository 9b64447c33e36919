"""Transform feature columns into model inputs, using statistics fitted on the training data only.

MLlib's built-in stages differ in ways that change results: ``Imputer`` uses an approximate median,
``StandardScaler`` uses the sample standard deviation, and ``StringIndexer`` cannot group rare categories.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate
from typing import Literal

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    floor,
    lit,
    struct,
    try_divide,
    var_pop,
    when,
)

from chalkline.concurrency import run_concurrently
from chalkline.functions.rows import explode_rows
from chalkline.operators.lookup import lookup
from chalkline.operators.ordered import build_ordered_groups
from chalkline.scratch import materialize, materialize_and_aggregate
from chalkline.sources.results import ResultFolder

FEATURES = "features"
UNSEEN_CODE = -1

# 31 steps give a rate 32 distinct values, matching the number of bins in an MLlib tree.
_RATE_STEPS = 31


@dataclass(frozen=True)
class FeatureSet:
    """The input columns of a model.

    ``nullable`` lists the numeric features that may be null. Their exact median is computed, so each
    must have low cardinality (a year, for example). ``rates`` lists those that are leave-one-out rates.
    Categories with fewer than ``min_frequency`` training rows share a single one-hot slot.
    """

    row_id: str
    label: str
    numeric: Sequence[str]
    categorical: Sequence[str]
    nullable: Sequence[str] = ()
    rates: Sequence[str] = ()
    min_frequency: int = 1

    def without(self, excluded: Sequence[str]) -> FeatureSet:
        """Return a copy that excludes the given features."""
        groups = (self.numeric, self.categorical, self.nullable, self.rates)
        filtered_groups = [
            tuple(name for name in group if name not in excluded) for group in groups
        ]
        return FeatureSet(self.row_id, self.label, *filtered_groups, self.min_frequency)


@dataclass(frozen=True)
class FeatureLayout:
    """The encoding a model requires for numeric features and, if it uses them, categorical features."""

    numbers: Literal["filled", "standardized", "binned"]
    categories: Literal["indicators", "code"] | None = None


@dataclass(frozen=True)
class Scaler:
    """Training medians for imputing numeric features, and their means and standard deviations after imputation."""

    medians: dict[str, float]
    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, train_df: DataFrame, features: FeatureSet) -> Scaler:
        """Compute the medians and non-null moments concurrently, then derive the moments after imputation."""

        def build_stats(name: str) -> Column:
            return struct(
                try_divide(count(name), count("*")).alias("given_share"),
                avg(name).alias("mean"),
                var_pop(name).alias("variance"),
                (F.min(name) < F.max(name)).alias("varies"),
            ).alias(name)

        moments_df = train_df.agg(*map(build_stats, features.numeric))
        median_dfs = [train_df.agg(F.median(name)) for name in features.nullable]
        stats, *median_rows = run_concurrently(
            train_df.sparkSession, [df.first for df in (moments_df, *median_dfs)]
        )
        medians = {
            name: row[0] or 0.0 for name, row in zip(features.nullable, median_rows)
        }
        imputed = {
            name: _compute_imputed_moments(stats[name], medians.get(name, 0.0))
            for name in features.numeric
        }
        means, stddevs = (
            {name: moments[index] for name, moments in imputed.items()}
            for index in (0, 1)
        )
        return cls(medians, means, stddevs)

    def filled(self, name: str) -> Column:
        """Cast the feature to double and impute nulls with the training median."""
        value = col(name).cast("double")
        return (
            coalesce(value, lit(self.medians[name])) if name in self.medians else value
        )

    def standardized(self, name: str) -> Column:
        """Scale the imputed feature to mean 0 and variance 1 on the training data; constants are only centered."""
        return (self.filled(name) - self.means[name]) / self.deviations[name]


def _compute_imputed_moments(stats: Row, median: float) -> tuple[float, float]:
    if not stats.varies:
        return stats.mean or 0.0, 1.0
    coverage = stats.given_share
    delta = median - stats.mean
    return stats.mean + (1 - coverage) * delta, math.sqrt(
        coverage * stats.variance + coverage * (1 - coverage) * delta**2
    )


@dataclass(frozen=True)
class Vocabulary:
    """A lookup table, of any size, of each categorical feature's training values, indexed in code point order.

    ``code`` is an ordinal index over all of a feature's values. ``slot`` indexes its frequent values and maps
    the rare ones to one extra shared index; ``n_slots`` holds the number of slots per feature.
    """

    table: DataFrame
    n_slots: dict[str, int]

    SCHEMA = "feature string, value string, code int, slot int"

    @classmethod
    def fit(cls, train_df: DataFrame, features: FeatureSet) -> Vocabulary:
        """Count the values of all categorical features in a single pass and assign their indices."""
        if not features.categorical:
            return cls(train_df.sparkSession.createDataFrame([], cls.SCHEMA), {})
        values_df = train_df.select(
            explode_rows(
                {"feature": name, "value": col(name)} for name in features.categorical
            )
        )
        is_frequent = col("count") >= features.min_frequency
        frequency_buckets = {"frequent": is_frequent, "rare": ~is_frequent}
        counts_df, n_values = materialize_and_aggregate(
            values_df.groupBy("feature", "value").count(),
            total=count("*"),
            **{
                f"{bucket}_{name}": count(when((col("feature") == name) & in_bucket, 1))
                for name in features.categorical
                for bucket, in_bucket in frequency_buckets.items()
            },
        )
        n_frequent = {
            name: n_values[f"frequent_{name}"] for name in features.categorical
        }
        rare_slot = coalesce(
            *(when(col("feature") == name, n) for name, n in n_frequent.items())
        )
        vocab_df = (
            build_ordered_groups(
                counts_df, ["feature"], ["value"], largest_group=n_values["total"]
            )
            .totals_before(code=lit(1), own_slot=is_frequent.cast("int"))
            .rows()
            .withColumn("slot", when(is_frequent, col("own_slot")).otherwise(rare_slot))
            .select(
                "feature", "value", col("code").cast("int"), col("slot").cast("int")
            )
        )
        return cls(
            materialize(vocab_df),
            {
                name: n + min(n_values[f"rare_{name}"], 1)
                for name, n in n_frequent.items()
            },
        )

    def with_codes(self, df: DataFrame, row_id: str) -> DataFrame:
        """Add ``<feature>_code`` for each feature, using -1 for values not seen in training."""
        code_cols = [f"{name}_code" for name in self.n_slots]
        return self._looked_up(df, row_id, "code").fillna(UNSEEN_CODE, code_cols)

    def with_slots(self, df: DataFrame, row_id: str) -> DataFrame:
        """Add ``<feature>_slot``, offset to be unique across features, using null for values not seen in training."""
        offsets = zip(self.n_slots, accumulate(self.n_slots.values(), initial=0))
        slot_cols = {
            f"{name}_slot": col(f"{name}_slot") + offset for name, offset in offsets
        }
        return self._looked_up(df, row_id, "slot").withColumns(slot_cols)

    def with_indicators(self, df: DataFrame, row_id: str) -> DataFrame:
        """Add ``<feature>_indicators``, a sparse one-hot vector of the value's slot (all zeros for unseen values)."""
        index_cols = {
            # Declaring the cardinality in the metadata saves the encoder a pass over the data.
            f"{name}_index": coalesce(f"{name}_slot", lit(n)).alias(
                f"{name}_index", metadata=build_nominal_metadata(n)
            )
            for name, n in self.n_slots.items()
        }
        indexed_df = self._looked_up(df, row_id, "slot").select(
            "*", *index_cols.values()
        )
        output_cols = [f"{name}_indicators" for name in self.n_slots]
        encoder = OneHotEncoder(
            inputCols=list(index_cols),
            outputCols=output_cols,
            handleInvalid="keep",
            dropLast=True,
        )
        return encoder.fit(indexed_df).transform(indexed_df)

    def _looked_up(self, df: DataFrame, row_id: str, index_col: str) -> DataFrame:
        for name in self.n_slots:
            lookup_df = self.table.where(col("feature") == name).select(
                col("value").alias(name), col(index_col).alias(f"{name}_{index_col}")
            )
            df = lookup(df, lookup_df, name, spread_by=row_id, store_facts=True)
        return df


def assemble_features(df: DataFrame, input_cols: list[str]) -> DataFrame:
    """Assemble the input columns into the ``features`` vector, using a much faster path if all are scalars."""
    if any(isinstance(df.schema[name].dataType, VectorUDT) for name in input_cols):
        return VectorAssembler(inputCols=input_cols, outputCol=FEATURES).transform(df)
    vector = array_to_vector(array(*input_cols).cast("array<double>"))
    return df.select(
        "*",
        vector.alias(FEATURES, metadata={"ml_attr": {"num_attrs": len(input_cols)}}),
    )


def build_nominal_metadata(n_values: int) -> dict:
    """Build the MLlib metadata that marks a column as nominal, with values from 0 to ``n_values - 1``."""
    return {"ml_attr": {"type": "nominal", "num_vals": n_values}}


@dataclass(frozen=True)
class Preprocessor:
    """A fitted scaler and vocabulary, shared by all models trained on the same data."""

    features: FeatureSet
    scaler: Scaler
    vocabulary: Vocabulary

    @classmethod
    def fit(cls, train_df: DataFrame, features: FeatureSet) -> Preprocessor:
        """Fit the scaler and vocabulary. Both scan the training data, so it should be cached."""
        fit_tasks = [
            lambda: Scaler.fit(train_df, features),
            lambda: Vocabulary.fit(train_df, features),
        ]
        return cls(features, *run_concurrently(train_df.sparkSession, fit_tasks))

    def without(self, excluded: Sequence[str]) -> Preprocessor:
        """Return a copy that excludes the given features. Features are fitted independently, so no refit is needed."""

        def drop_excluded(per_feature: dict) -> dict:
            return {
                name: value
                for name, value in per_feature.items()
                if name not in excluded
            }

        vocab_df = self.vocabulary.table.where(~col("feature").isin(*excluded))
        scaler = Scaler(*map(drop_excluded, asdict(self.scaler).values()))
        return Preprocessor(
            self.features.without(excluded),
            scaler,
            Vocabulary(vocab_df, drop_excluded(self.vocabulary.n_slots)),
        )

    def inputs(self, layout: FeatureLayout) -> dict[str, str]:
        """Map each feature the layout uses to the column that :meth:`transform` adds for it, in vector order."""
        categorical = self.features.categorical if layout.categories else ()
        return {name: f"{name}_input" for name in self.features.numeric} | {
            name: f"{name}_{layout.categories}" for name in categorical
        }

    def index_columns(self, layout: FeatureLayout) -> dict[str, int]:
        """Map each category index column that :meth:`transform` adds to the size of its one-hot vector."""
        n_slots = self.vocabulary.n_slots if layout.categories == "indicators" else {}
        return {f"{name}_index": n for name, n in n_slots.items()}

    def transform(self, df: DataFrame, layout: FeatureLayout) -> DataFrame:
        """Add the layout's input columns and assemble them into the ``features`` vector."""
        if layout.categories and self.features.categorical:
            encode = (
                self.vocabulary.with_codes
                if layout.categories == "code"
                else self.vocabulary.with_indicators
            )
            df = encode(df, self.features.row_id)
        input_cols = self.inputs(layout)
        df = df.withColumns(
            {
                input_cols[name]: self._number(name, layout)
                for name in self.features.numeric
            }
        )
        return assemble_features(df, list(input_cols.values()))

    def _number(self, name: str, layout: FeatureLayout) -> Column:
        """Build the input expression for a numeric feature.

        A very active student's leave-one-out rate takes just two nearly identical values, and the lower one
        identifies their correct answers. Splitting between the two causes target leakage, so tree models get
        rates in equal-width bins, whose edges are then the only candidate thresholds.
        """
        if layout.numbers == "standardized":
            return self.scaler.standardized(name)
        value = self.scaler.filled(name)
        is_binned = layout.numbers == "binned" and name in self.features.rates
        return floor(value * _RATE_STEPS) / _RATE_STEPS if is_binned else value

    def save(self, folder: ResultFolder) -> None:
        """Write the vocabulary as Parquet and everything else as one JSON document."""
        spark = self.vocabulary.table.sparkSession
        folder.parquet("vocabulary", self.vocabulary.table)
        state = {
            "features": asdict(self.features),
            "scaler": asdict(self.scaler),
            "n_slots": self.vocabulary.n_slots,
        }
        folder.document(spark, "preprocessing", state)

    @classmethod
    def load(cls, spark: SparkSession, folder: ResultFolder) -> Preprocessor:
        """Load a preprocessor written by :meth:`save`."""
        state = folder.read_document(spark, "preprocessing")
        vocab_df = spark.read.schema(Vocabulary.SCHEMA).parquet(
            folder.path("vocabulary")
        )
        vocabulary = Vocabulary(vocab_df, state["n_slots"])
        return cls(
            FeatureSet(**state["features"]), Scaler(**state["scaler"]), vocabulary
        )
