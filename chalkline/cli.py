"""Command-line interface. Each job is a function whose parameters become the options of a subcommand."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from chalkline.jobs import experiments, ingest, live, profile, scoring, tutor, updates
from chalkline.ml.classifiers import CLASSIFIERS_BY_NAME, Classifier
from chalkline.plans.catalog import NAMED_QUERIES, export_query
from chalkline.session import build_session, build_local_session

JOBS = {
    "import-csv": ingest.import_csv,
    "load-uploads": ingest.load_uploads,
    "profile": profile.profile_answer_log,
    "gradebook": profile.class_gradebook,
    "holdout-experiment": experiments.holdout_experiment,
    "random-split-experiment": experiments.random_split_experiment,
    "generalization-experiment": experiments.generalization_experiment,
    "train-network": experiments.train_network,
    "train-scorer": scoring.train_scorer,
    "score": scoring.score_answers,
    "history-model": scoring.train_history_model,
    "interaction-report": tutor.interaction_report,
    "dashboard": tutor.student_dashboard,
    "respond": tutor.respond_to_submissions,
    "recommend": tutor.recommend_questions,
    "review": tutor.progress_review,
    "append-uploads": updates.append_uploads,
    "upsert-mastery": updates.upsert_mastery,
    "merge-train-stats": updates.merge_train_stats,
    "practice": updates.practice_loop,
    "stream": live.run_stream,
    "query": export_query,
}


def _get_classifier(name: str) -> Classifier:
    if name not in CLASSIFIERS_BY_NAME:
        raise argparse.ArgumentTypeError(
            f"choose from {', '.join(CLASSIFIERS_BY_NAME)}"
        )
    return CLASSIFIERS_BY_NAME[name]


_OPTIONS = {
    "input_dir": {"help": "folder of <table>.parquet inputs"},
    "output_dir": {"help": "folder for the results"},
    "store_dir": {"help": "folder of the stored table"},
    "model_dir": {"help": "folder of the saved model"},
    "batch_id": {
        "help": "name of this batch; a batch that is stored already is skipped"
    },
    "table": {"choices": list(ingest.CSV_READERS)},
    "csv_path": {"help": "a CSV file or a folder of them"},
    "seed": {"type": int},
    "sample_size": {
        "type": int,
        "help": "fit on a uniform sample of this many answers",
    },
    "cohort": {
        "help": "a Parquet table whose student_id column names the students to cover"
    },
    "tolerance": {
        "type": float,
        "help": "how far a numeric answer may be from the key",
    },
    "min_attempts": {
        "type": int,
        "help": "the fewest attempts for which a skill is scored",
    },
    "classifier": {"type": _get_classifier, "help": "the model to fit"},
    "classifiers": {
        "type": _get_classifier,
        "nargs": "+",
        "help": "the models to compare",
    },
    "by_time": {
        "action": "store_true",
        "help": "build the history features in true time order",
    },
    "calls_per_task": {
        "type": int,
        "help": "calls to the hosted model in flight per task",
    },
    "stream": {"choices": list(live.STREAMS)},
    "inbox": {"help": "folder in which Parquet files arrive"},
    "every": {"help": "keep watching at this interval, such as '30 seconds'"},
    "query": {
        "choices": sorted(NAMED_QUERIES),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="chalkline", description="Learning analytics on Spark."
    )
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this many cores of this machine; omit under spark-submit",
    )
    parser.add_argument(
        "--memory",
        default="4g",
        help="memory for a run with --cores (default: %(default)s)",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            arg_kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **arg_kwargs,
                **_OPTIONS[parameter.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and show the first rows of its result."""
    arguments = vars(build_parser().parse_args(argv))
    cores = arguments.pop("cores")
    memory = arguments.pop("memory")
    spark = build_local_session(cores, memory) if cores else build_session()
    result = JOBS[arguments.pop("command")](spark, **arguments)
    if result is not None:
        result.show(truncate=40)
