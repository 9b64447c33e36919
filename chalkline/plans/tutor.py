"""Batch tutoring queries across all students: grading, feedback, mastery and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chalkline.generators import OfflineCoach, TextGenerator, get_configured_generator
from chalkline.jobs import tutor as tutor_jobs
from chalkline.operators import (
    activity,
    feedback,
    grading,
    history,
    mastery,
    misconceptions,
    recommend,
    sessions,
)
from chalkline.scratch import create_scratch_folder
from chalkline.sources.tables import TableReader


def interaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write overall, per-skill and per-question interaction summaries, and return the overall summary."""
    return tutor_jobs.interaction_report(
        spark, data_dir, create_scratch_folder(spark, "report")
    )


def student_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three dashboard tables and return summary metrics per student."""
    return tutor_jobs.student_dashboard(
        spark, data_dir, create_scratch_folder(spark, "dashboard")
    )


def student_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all attempts by students with pending submissions."""
    tables = TableReader(spark, data_dir)
    return activity.student_history(tables["interactions"], tables["submissions"])


def skill_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attempt count, accuracy and hint usage per skill."""
    return activity.skill_summary(TableReader(spark, data_dir)["interactions"])


def question_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attempt count, accuracy and hint usage per question."""
    return activity.question_summary(TableReader(spark, data_dir)["interactions"])


def attempt_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each student's attempts in chronological order."""
    return history.attempt_trend(TableReader(spark, data_dir)["interactions"])


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's accuracy and hint usage over successive attempts."""
    return history.learning_curves(TableReader(spark, data_dir)["interactions"])


def skill_mastery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mastery per student and practised skill."""
    return mastery.skill_mastery(TableReader(spark, data_dir)["interactions"])


def mastery_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mastery after each attempt, along with the previous status."""
    return mastery.mastery_timeline(TableReader(spark, data_dir)["interactions"])


def unseen_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of unattempted questions, and the easiest one, per student and practised skill."""
    tables = TableReader(spark, data_dir)
    return recommend.unseen_questions(
        tables["interactions"], recommend.RankedBank.of(tables["question_bank"])
    )


def recommend_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the next question for each student, including new students."""
    return tutor_jobs.next_questions(TableReader(spark, data_dir))


def grade_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each distinct, non-blank submission."""
    tables = TableReader(spark, data_dir)
    return grading.grade_submissions(tables["submissions"], tables["question_bank"])


def explain_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compared values and the reason for each grade."""
    tables = TableReader(spark, data_dir)
    return grading.explain_grades(tables["submissions"], tables["question_bank"])


def regrade_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regrade logged attempts against the current question bank and return the mismatches."""
    tables = TableReader(spark, data_dir)
    return grading.regrade_log(tables["interactions"], tables["question_bank"])


def tag_misconceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each question in the bank with the most likely misconception behind an incorrect answer."""
    return misconceptions.tag_misconceptions(
        TableReader(spark, data_dir)["question_bank"]
    )


def misconception_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the misconceptions associated with each student's incorrect attempts."""
    tables = TableReader(spark, data_dir)
    return misconceptions.misconception_profile(
        tables["interactions"], tables["question_bank"]
    )


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often incorrect attempts are retried and corrected, by misconception and hint level."""
    tables = TableReader(spark, data_dir)
    return misconceptions.retry_outcomes(
        tables["interactions"], tables["question_bank"]
    )


def cohort_progress_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review progress for all practice page users, with a 0.05 tolerance and at least three attempts per skill."""
    cohort_path = TableReader(spark, data_dir).path("practice_actions")
    output_dir = create_scratch_folder(spark, "review")
    return tutor_jobs.progress_review(
        spark, data_dir, output_dir, cohort_path, tolerance=0.05, min_attempts=3
    )


def hint_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active hint level for each answer submitted in a practice session."""
    tables = TableReader(spark, data_dir)
    return sessions.hint_levels(tables["practice_actions"], tables["question_bank"])


def hint_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a tutoring prompt for each incorrect submission."""
    tables = TableReader(spark, data_dir)
    return feedback.hint_prompts(tables["submissions"], tables["question_bank"])


def generate_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run batch inference over all hint prompts using the offline generator."""
    responses = feedback.generate_feedback(
        hint_prompts(spark, data_dir), OfflineCoach()
    )
    return responses.select("submission_id", "feedback", "used_llm", "model")


def hosted_model_hints(
    spark: SparkSession, data_dir: str, generator: TextGenerator | None = None
) -> DataFrame:
    """Generate a hint for each incorrect submission.

    ``generator`` defaults to the one configured on the session. Falls back to rule-based hints if neither is set.
    """
    tables = TableReader(spark, data_dir)
    generator = generator or get_configured_generator(spark)
    return feedback.scaffolded_hints(
        tables["submissions"], tables["question_bank"], generator
    )


def tutor_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tutor's response to each submission without a text generator."""
    tables = TableReader(spark, data_dir)
    return feedback.tutor_turns(tables["submissions"], tables["question_bank"])
