"""Features for predicting whether an answer is correct: prior rates, question tags and demographics.

A *prior* is the count and accuracy of the training answers for the row's student, question or leaf subject.
Training rows use leave-one-out values; holdout rows use the full training log. Priors are unsmoothed and
ignore time. A key with no other answers falls back to the overall training accuracy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, min_by, struct, when

from chalkline.functions.numeric import null_to_zero, safe_divide
from chalkline.functions.rows import explode_rows
from chalkline.functions.tags import NO_SUBJECT
from chalkline.functions.text import to_category
from chalkline.operators.answers import aggregate_answer_totals, sum_totals
from chalkline.operators.lookup import lookup
from chalkline.operators.metadata import student_features
from chalkline.operators.subjects import question_features, with_leaf_subject
from chalkline.scratch import materialize, materialize_all
from chalkline.sources.results import ResultFolder

ENTITIES = ("student", "question", "subject")
PRIOR_FEATURES = tuple(
    f"{entity}_{metric}_prior"
    for entity in ENTITIES
    for metric in ("attempts", "accuracy")
)
NUMERIC_FEATURES = (
    *PRIOR_FEATURES,
    "subject_count",
    "birth_year",
    "birth_year_missing",
    "premium_missing",
)
CATEGORICAL_FEATURES = (
    "gender",
    "premium_pupil",
    "correct_answer",
    "leaf_subject_id",
    "level1_subject_id",
)
DEMOGRAPHIC_FEATURES = (
    "gender",
    "premium_pupil",
    "birth_year",
    "birth_year_missing",
    "premium_missing",
)

TRAIN_STATS_SCHEMA = "key_type string, key_id bigint, attempts bigint, correct bigint"
NO_ANSWER_KEY = -1

_UNTAGGED_DEFAULTS = {
    "subject_count": 0,
    "level1_subject_id": NO_SUBJECT,
    "leaf_subject_id": NO_SUBJECT,
}


def question_totals_and_keys(answers: DataFrame) -> DataFrame:
    """Return each question's totals, most frequent ``correct_answer`` (lowest on ties) and that value's row count."""
    most_frequent = min_by("correct_answer", struct(-col("attempts"), "correct_answer"))
    return (
        aggregate_answer_totals(answers, "question_id", "correct_answer")
        .groupBy("question_id")
        .agg(
            most_frequent.cast("int").alias("correct_answer"),
            F.max("attempts").alias("key_rows"),
            *sum_totals(),
        )
    )


def infer_answer_key(answers: DataFrame) -> DataFrame:
    """Infer each question's answer key from a training log, for use with logs that lack one."""
    return question_totals_and_keys(answers).drop("correct")


def train_stats(answers: DataFrame, question_meta: DataFrame) -> DataFrame:
    """Count attempts and correct answers per student, question and leaf subject, and overall, in long format.

    Subject and overall totals are rolled up from the question totals to avoid joining the full log.
    """
    students = aggregate_answer_totals(
        answers, lit("student").alias("key_type"), col("user_id").alias("key_id")
    )
    rollup_keys = [
        {"key_type": "question", "key_id": col("question_id")},
        {"key_type": "subject", "key_id": col("leaf_subject_id")},
        {"key_type": "overall", "key_id": 0},
    ]
    questions = with_leaf_subject(
        aggregate_answer_totals(answers, "question_id"), question_meta
    )
    exploded = questions.select(explode_rows(rollup_keys), "attempts", "correct")
    return students.unionByName(
        exploded.groupBy("key_type", "key_id").agg(*sum_totals())
    )


@dataclass(frozen=True)
class TrainTotals:
    """Training log aggregates needed to build features. Once they are saved, scoring does not reread the log."""

    students: DataFrame
    questions: DataFrame
    n_rows: int
    accuracy: float | None

    STUDENT_SCHEMA = "user_id bigint, attempts bigint, correct bigint"
    QUESTION_SCHEMA = "question_id bigint, leaf_subject_id bigint, correct_answer int, attempts bigint, correct bigint"

    @classmethod
    def of(cls, answers: DataFrame, question_meta: DataFrame) -> TrainTotals:
        """Aggregate the log by student and by question, including each question's answer key and leaf subject."""
        students, questions = materialize_all(
            aggregate_answer_totals(answers, "user_id"),
            with_leaf_subject(question_totals_and_keys(answers), question_meta).drop(
                "key_rows"
            ),
        )
        n_rows, n_correct = aggregate_answer_totals(questions).collect()[0]
        return cls(
            students, questions, n_rows or 0, n_correct / n_rows if n_rows else None
        )

    @property
    def subjects(self) -> DataFrame:
        """Totals per leaf subject, with -1 (no subject) treated as a regular group."""
        return self.questions.groupBy("leaf_subject_id").agg(*sum_totals())

    def save(self, folder: ResultFolder) -> None:
        """Write the totals and answer keys as Parquet."""
        folder.parquet("student_totals", self.students)
        folder.parquet("question_totals_and_keys", self.questions)
        folder.document(
            self.questions.sparkSession,
            "overall",
            {"n_rows": self.n_rows, "accuracy": self.accuracy},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: ResultFolder) -> TrainTotals:
        """Load the totals written by :meth:`save`."""
        students = spark.read.schema(cls.STUDENT_SCHEMA).parquet(
            folder.path("student_totals")
        )
        questions = spark.read.schema(cls.QUESTION_SCHEMA).parquet(
            folder.path("question_totals_and_keys")
        )
        return cls(students, questions, **folder.read_document(spark, "overall"))


@dataclass(frozen=True)
class FeatureTables:
    """Training totals and metadata combined into one lookup table per entity, so a log needs one join for each."""

    students: DataFrame
    questions: DataFrame
    subjects: DataFrame
    accuracy: float | None

    @classmethod
    def of(
        cls,
        totals: TrainTotals,
        question_meta: DataFrame,
        student_meta: DataFrame | None = None,
    ) -> FeatureTables:
        """Join and materialize the tables. Without ``student_meta``, only :meth:`with_priors` is supported."""
        question_totals = _prefix_totals(
            totals.questions, "question"
        ).withColumnRenamed("correct_answer", "inferred_key")
        questions = question_totals.drop("leaf_subject_id").join(
            question_features(question_meta), "question_id", "full"
        )
        students = _prefix_totals(totals.students, "student")
        if student_meta is None:
            questions = materialize(questions)
        else:
            students = students.join(student_features(student_meta), "user_id", "full")
            students, questions = materialize_all(students, questions)
        return cls(
            students,
            questions,
            _prefix_totals(totals.subjects, "subject"),
            totals.accuracy,
        )

    def with_priors(self, answers: DataFrame) -> DataFrame:
        """Add the six prior columns. Rows whose ``split`` is ``train`` must be included in the training totals."""
        joined = lookup(
            answers, self.questions, "question_id", spread_by="answer_id"
        ).fillna(_UNTAGGED_DEFAULTS)
        joined = lookup(
            joined,
            self.subjects,
            "leaf_subject_id",
            spread_by="answer_id",
            store_facts=True,
        )
        joined = lookup(
            joined, self.students, "user_id", spread_by="answer_id", source=answers
        )
        priors = {
            name: prior
            for entity in ENTITIES
            for name, prior in _prior_columns(entity, self.accuracy).items()
        }
        return joined.withColumns(
            {**priors, "is_correct": col("is_correct").cast("int")}
        )

    def features(self, answers: DataFrame) -> DataFrame:
        """Return the split, ids, label and fifteen features for each answer.

        A missing ``correct_answer`` falls back to the answer key inferred from the training log. The selected
        option is excluded because, combined with the answer key, it would leak the label.
        """
        provided_key = (
            col("correct_answer") if "correct_answer" in answers.columns else lit(None)
        )
        return (
            self.with_priors(answers)
            .withColumn(
                "correct_answer",
                coalesce(provided_key, "inferred_key", lit(NO_ANSWER_KEY)),
            )
            .fillna({"birth_year_missing": 1, "premium_missing": 1})
            .select(
                "split",
                "answer_id",
                "user_id",
                "question_id",
                "is_correct",
                *NUMERIC_FEATURES,
                *(to_category(col(name)).alias(name) for name in CATEGORICAL_FEATURES),
            )
        )


def with_split_label(answers: DataFrame, split: str) -> DataFrame:
    """Add a constant ``split`` column, either ``train`` or ``test``."""
    return answers.withColumn("split", lit(split))


def union_splits(answers: DataFrame, test_answers: DataFrame) -> DataFrame:
    """Union the training and test logs, labelling each row with its ``split``."""
    return with_split_label(answers, "train").unionByName(
        with_split_label(test_answers, "test"), allowMissingColumns=True
    )


def loo_priors(answers: DataFrame, question_meta: DataFrame) -> DataFrame:
    """Compute leave-one-out priors for every training answer."""
    return _compute_priors(answers, with_split_label(answers, "train"), question_meta)


def holdout_priors(
    answers: DataFrame, test_answers: DataFrame, question_meta: DataFrame
) -> DataFrame:
    """Compute priors for every test answer using only the training log."""
    return _compute_priors(
        answers, with_split_label(test_answers, "test"), question_meta
    )


def student_subject_priors(
    answers: DataFrame, test_answers: DataFrame, question_meta: DataFrame
) -> DataFrame:
    """Compute (student, leaf subject) priors for every training and test answer from the other training answers.

    These distinguish a student who is weak in one topic from one who is weak overall. Accuracy is null when
    there are no such answers, which is common, so the caller can choose how to impute it.
    """
    leaf_subjects = question_features(question_meta).select(
        "question_id", "leaf_subject_id"
    )
    df = lookup(
        union_splits(answers, test_answers),
        leaf_subjects,
        "question_id",
        spread_by="answer_id",
    )
    join_keys = ["user_id", "leaf_subject_id"]
    df = materialize(
        df.select("split", "answer_id", *join_keys, "is_correct").fillna(
            {"leaf_subject_id": NO_SUBJECT}
        )
    )
    totals = _prefix_totals(
        aggregate_answer_totals(df.where(col("split") == "train"), *join_keys),
        "student_subject",
    )
    joined = lookup(df, totals, join_keys, spread_by="answer_id")
    priors = _prior_columns("student_subject", default=None)
    return joined.withColumns(priors).select("split", "answer_id", *join_keys, *priors)


def split_coverage(test_priors: DataFrame) -> DataFrame:
    """Compute the share of holdout rows whose student, question, subject and answer key were seen in training."""

    def compute_coverage(entity: str) -> Column:
        return avg((col(f"{entity}_attempts_prior") > 0).cast("int"))

    return test_priors.agg(
        lit("test").alias("split"),
        count("*").alias("n_rows"),
        avg("is_correct").alias("accuracy"),
        compute_coverage("student").alias("known_user_share"),
        compute_coverage("question").alias("known_question_share"),
        compute_coverage("subject").alias("known_subject_share"),
        # Every training answer has an answer key, so answer key coverage equals question coverage.
        compute_coverage("question").alias("known_correct_answer_share"),
    )


def _compute_priors(
    answers: DataFrame, target_answers: DataFrame, question_meta: DataFrame
) -> DataFrame:
    tables = FeatureTables.of(TrainTotals.of(answers, question_meta), question_meta)
    return tables.with_priors(target_answers).select(
        "answer_id", "is_correct", *PRIOR_FEATURES
    )


def _prior_columns(entity: str, default: float | None) -> dict[str, Column]:
    """Build an entity's attempts and accuracy priors from its joined totals, using leave-one-out for training rows."""
    is_train = col("split") == "train"
    attempts = null_to_zero(f"{entity}_attempts") - is_train.cast("int")
    correct = col(f"{entity}_correct") - when(is_train, col("is_correct")).otherwise(0)
    return {
        f"{entity}_attempts_prior": attempts,
        f"{entity}_accuracy_prior": safe_divide(correct, attempts, default),
    }


def _prefix_totals(totals: DataFrame, entity: str) -> DataFrame:
    return totals.withColumnsRenamed(
        {name: f"{entity}_{name}" for name in ("attempts", "correct")}
    )
