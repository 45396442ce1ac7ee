"""Run Linemill's jobs on directories of input files or on stored tables."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from linemill.plans.ads.responses import extract_purchases_from_files
from linemill.plans.cars.specs import (
    list_powerful_cars_from_files,
    load_cars_from_files,
)
from linemill.plans.comments.classifiers import classify_comments_from_files
from linemill.plans.comments.cleaning import clean_comments_from_files
from linemill.plans.comments.scoring import (
    score_comments_from_files,
    train_scorer_from_files,
)
from linemill.plans.documents.words import count_words_from_files
from linemill.plans.films.appends import append_film_file
from linemill.plans.films.tables import load_database_from_files
from linemill.plans.fuel.regression import model_fuel_economy_from_files
from linemill.plans.staff.departments import report_departments_from_files
from linemill.plans.staff.schema import infer_schema_from_files
from linemill.queries import run_query
from linemill.session import get_cluster_session, get_local_session
from linemill.sources.lexicon import import_lexicon
from linemill.streaming.launch import catch_up_job

COMMANDS = {
    "count-words": count_words_from_files,
    "extract-purchases": extract_purchases_from_files,
    "load-cars": load_cars_from_files,
    "list-powerful-cars": list_powerful_cars_from_files,
    "report-departments": report_departments_from_files,
    "infer-schema": infer_schema_from_files,
    "load-films": load_database_from_files,
    "append-film-file": append_film_file,
    "model-fuel-economy": model_fuel_economy_from_files,
    "import-lexicon": import_lexicon,
    "clean-comments": clean_comments_from_files,
    "classify-comments": classify_comments_from_files,
    "train-scorer": train_scorer_from_files,
    "score-comments": score_comments_from_files,
    "query": run_query,
    "catch-up": catch_up_job,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving options from the job's signature."""
    parser = argparse.ArgumentParser(prog="linemill", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of by spark-submit",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"), **_argument_options(parameter)
            )
    return parser


def _argument_options(parameter: inspect.Parameter) -> dict:
    default = parameter.default
    if default is parameter.empty:
        return {"required": True}
    if isinstance(default, bool):
        return {"default": default, "action": argparse.BooleanOptionalAction}
    return {"default": default, "type": int if isinstance(default, int) else str}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    cores = options.pop("local")
    spark = (
        get_local_session(cores)
        if cores
        else get_cluster_session(f"linemill {command}")
    )
    COMMANDS[command](spark, **options).show(truncate=60)
