"""Queries that build, split and encode features for the correctness models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chalkline.concurrency import repartition_small_scan
from chalkline.ml.correctness import ANSWER_FEATURES, TrainLog
from chalkline.ml.preprocessing import Scaler, Vocabulary
from chalkline.operators import history, metadata, priors, sampling, subjects
from chalkline.scratch import materialize, create_scratch_folder
from chalkline.sources.results import ResultFolder
from chalkline.sources.tables import TableReader

TRIAL_SAMPLE_SIZE = 5_000
FITTING_SAMPLE_SIZE = 300_000


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative history features for each attempt, with the log ordered by student."""
    return history.history_features(TableReader(spark, data_dir)["interactions"])


def history_features_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative history features for each attempt, with the log ordered chronologically."""
    return history.history_features(
        TableReader(spark, data_dir)["interactions"], by_time=True
    )


def question_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's tag count, subject area and leaf subject."""
    return subjects.question_features(TableReader(spark, data_dir)["question_meta"])


def student_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's demographics, birth year and missing-value flags."""
    return metadata.student_features(TableReader(spark, data_dir)["student_meta"])


def infer_answer_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each question's answer key from the training set."""
    return priors.infer_answer_key(TableReader(spark, data_dir)["answers"])


def train_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate training set totals per student, question and leaf subject, and overall."""
    tables = TableReader(spark, data_dir)
    return priors.train_stats(tables["answers"], tables["question_meta"])


def loo_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leave-one-out priors for each training answer."""
    tables = TableReader(spark, data_dir)
    return priors.loo_priors(tables["answers"], tables["question_meta"])


def holdout_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute priors for each test answer."""
    tables = TableReader(spark, data_dir)
    return priors.holdout_priors(
        tables["answers"], tables["test_answers"], tables["question_meta"]
    )


def student_subject_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute priors for each answer from the student's other training answers in the same leaf subject."""
    tables = TableReader(spark, data_dir)
    return priors.student_subject_priors(
        tables["answers"], tables["test_answers"], tables["question_meta"]
    )


def split_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of the test set refers to entities seen in the training set."""
    return priors.split_coverage(holdout_priors(spark, data_dir))


def modeling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the IDs, label and 15 features of every training and test answer."""
    return ResultFolder(create_scratch_folder(spark, "features")).parquet(
        "modeling_table", _features(spark, data_dir)
    )


def sample_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw deterministic uniform samples of the training set at the trial and fitting sample sizes."""
    sizes = [TRIAL_SAMPLE_SIZE, FITTING_SAMPLE_SIZE]
    return sampling.sample_rows(
        TableReader(spark, data_dir)["answers"], "answer_id", sizes
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 75/25 split of the training set, stratified by ``is_correct``."""
    labels = TableReader(spark, data_dir)["answers"].select(
        "answer_id", col("is_correct").cast("int")
    )
    return sampling.stratified_split(labels, "answer_id", "is_correct")


def student_group_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic group split of the training set that holds out 25% of students."""
    return sampling.group_split(
        TableReader(spark, data_dir)["answers"].select("answer_id", "user_id"),
        "user_id",
    )


def scale_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardise the ten numeric features using training set statistics."""
    features_df = _materialize_features(spark, data_dir, ANSWER_FEATURES.numeric)
    scaler = Scaler.fit(_filter_train_rows(features_df), ANSWER_FEATURES)
    return features_df.select(
        "split",
        "answer_id",
        *(scaler.standardized(f).alias(f) for f in ANSWER_FEATURES.numeric),
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot index of each categorical feature, grouping infrequent categories together."""
    features_df = _materialize_features(spark, data_dir, ANSWER_FEATURES.categorical)
    vocabulary = Vocabulary.fit(_filter_train_rows(features_df), ANSWER_FEATURES)
    encoded_df = _select_encoded_columns(
        vocabulary.with_slots(features_df, "answer_id"), "slot"
    )
    return encoded_df.withColumn("n_slots", lit(sum(vocabulary.n_slots.values())))


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each categorical feature as an integer code."""
    features_df = _materialize_features(spark, data_dir, ANSWER_FEATURES.categorical)
    return _select_encoded_columns(
        Vocabulary.fit(_filter_train_rows(features_df), ANSWER_FEATURES).with_codes(
            features_df, "answer_id"
        ),
        "code",
    )


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = TableReader(spark, data_dir)
    train_log = TrainLog.of(
        tables["answers"], tables["question_meta"], tables["student_meta"]
    )
    all_answers = priors.union_splits(tables["answers"], tables["test_answers"])
    return train_log.tables.features(repartition_small_scan(all_answers, "answer_id"))


def _materialize_features(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> DataFrame:
    """Materialize the named features so the joins run once for both fitting and applying an encoder."""
    return materialize(_features(spark, data_dir).select("split", "answer_id", *names))


def _filter_train_rows(rows: DataFrame) -> DataFrame:
    return rows.where(col("split") == "train")


def _select_encoded_columns(rows: DataFrame, suffix: str) -> DataFrame:
    rename_map = {
        f"{name}_{suffix}": f"{name.removesuffix('_id')}_{suffix}"
        for name in ANSWER_FEATURES.categorical
    }
    return rows.select("split", "answer_id", *rename_map).withColumnsRenamed(rename_map)
