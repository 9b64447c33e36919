"""Streaming results match batch results despite late data, duplicates, a crash and restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import isnull
from chalkline.operators.feedback import tutor_turns
from chalkline.operators.grading import to_attempts, with_grades
from chalkline.operators.metadata import answer_activity
from chalkline.operators.sessions import classify_actions
from chalkline.plans.sql import load_statement
from chalkline.stores import batches
from chalkline.streaming.answers import ActivityStream
from chalkline.streaming.tutor import GradingStream, HintLevelStream
from tests.helpers import assert_same_rows, to_sorted_tuples


@pytest.fixture
def feed(spark, awkward, tmp_path):
    """Stream a table in random order as three files, crashing and restarting the job after it stores the first."""

    def run_stream(job_class, table_name, *static_tables):
        table = pq.read_table(awkward.path(table_name))
        shuffled_indices = random.Random(5).sample(range(len(table)), len(table))
        input_dir = tmp_path / "inbox"
        job_dir = f"{tmp_path}/job"
        input_dir.mkdir()

        class FailingJob(job_class):
            def process(self, batch_df, batch_id):
                super().process(batch_df, batch_id)
                raise OSError("stopped on purpose")

        pq.write_table(table.take(shuffled_indices[0::3]), input_dir / "0.parquet")
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            FailingJob(spark, job_dir, *static_tables).run(str(input_dir))
        for part in (1, 2):
            pq.write_table(
                table.take(shuffled_indices[part::3]), input_dir / f"{part}.parquet"
            )
        job = job_class(spark, job_dir, *static_tables)
        job.run(str(input_dir), files_per_batch=1)
        return job

    return run_stream


def test_grading_stream_matches_batch(feed, awkward):
    job = feed(GradingStream, "submissions", awkward["question_bank"])
    graded_df = with_grades(awkward["submissions"], awkward["question_bank"])
    assert_same_rows(job.result(), to_attempts(graded_df))
    assert_same_rows(
        job.set_aside(),
        graded_df.where(isnull("correct")).select("submission_id", "student_answer"),
    )


def test_hint_level_stream_matches_batch(feed, awkward):
    actions_df = classify_actions(awkward["practice_actions"], awkward["question_bank"])
    session_states = {}
    for action in actions_df.orderBy("acted_at", "action_id").collect():
        n_actions, level = session_states.get(action.session_id, (0, 1))
        session_states[action.session_id] = n_actions + 1, (
            1 if action.is_reset else level + action.is_hint
        )
    result_df = feed(
        HintLevelStream, "practice_actions", awkward["question_bank"]
    ).result()
    assert to_sorted_tuples(result_df) == sorted(
        (session_id, *state) for session_id, state in session_states.items()
    )


def test_activity_stream_matches_batch(feed, awkward):
    assert_same_rows(
        feed(ActivityStream, "answer_meta").result(),
        answer_activity(awkward["answer_meta"]),
    )
