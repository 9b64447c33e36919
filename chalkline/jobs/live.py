"""Start a streaming job by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chalkline.generators import get_configured_generator
from chalkline.ml.correctness import Scorer
from chalkline.operators.grading import ABSOLUTE_TOLERANCE
from chalkline.scratch import scratch_scope
from chalkline.sources.tables import TableReader
from chalkline.streaming.answers import ActivityStream, ScoringStream
from chalkline.streaming.tutor import (
    GradingStream,
    HintLevelStream,
    MasteryStream,
    NextQuestionStream,
    TutorLoopStream,
)

STREAMS = (
    "activity",
    "mastery",
    "grading",
    "hint-levels",
    "next-question",
    "tutor",
    "scoring",
)


@scratch_scope()
def run_stream(
    spark: SparkSession,
    stream: str,
    inbox: str,
    store_dir: str,
    input_dir: str | None = None,
    model_dir: str | None = None,
    every: str | None = None,
    tolerance: float = ABSOLUTE_TOLERANCE,
    min_attempts: int = 1,
) -> DataFrame:
    """Process newly arrived files into a stream's output table, resuming where the last run stopped.

    ``input_dir`` contains the static tables required by all streams except activity and mastery; scoring also
    requires a saved model. ``tolerance`` applies to the streams that grade answers, and ``min_attempts`` to mastery.
    Returns the output table.
    """
    if stream not in STREAMS:
        raise ValueError(f"No stream called {stream!r}; there are {', '.join(STREAMS)}")
    if input_dir is None and stream not in ("activity", "mastery"):
        raise ValueError(
            f"The {stream} stream needs an input folder with its static tables."
        )
    if model_dir is None and stream == "scoring":
        raise ValueError("The scoring stream needs the folder of a saved model.")
    tables = TableReader(spark, input_dir)
    match stream:
        case "activity":
            job = ActivityStream(spark, store_dir)
        case "mastery":
            job = MasteryStream(spark, store_dir, min_attempts)
        case "grading":
            job = GradingStream(spark, store_dir, tables["question_bank"], tolerance)
        case "hint-levels":
            job = HintLevelStream(spark, store_dir, tables["question_bank"], tolerance)
        case "next-question":
            job = NextQuestionStream(spark, store_dir, tables["question_bank"])
        case "tutor":
            bank = tables["question_bank"]
            history = tables["interactions"] if "interactions" in tables else None
            job = TutorLoopStream(
                spark,
                store_dir,
                bank,
                tolerance,
                history,
                get_configured_generator(spark),
            )
        case _:
            scorer = Scorer.load(
                spark, model_dir, tables["question_meta"], tables["student_meta"]
            )
            job = ScoringStream(spark, store_dir, scorer)
    job.run(inbox, every)
    return job.result()
