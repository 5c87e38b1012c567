"""Command-line interface. Each job is a subcommand whose options mirror its parameters."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playlore.models import ALGORITHMS, ModelError, Predictor, Scale
from playlore.operators.ratings import RATING_COLUMNS
from playlore.plans import (
    comparison,
    deliveries,
    ingest,
    monitoring,
    preparation,
    retraining,
    serving,
    training,
)
from playlore.queries.registry import QUERIES
from playlore.session import build_session
from playlore.sources.lines import Delivery
from playlore.sources.schemas import SchemaError
from playlore.sources.store import Store, StoreError, publish
from playlore.sources.tables import read_location
from playlore.streaming import plays, requests
from playlore.streaming.runner import TriggerOptions


def run_query(
    spark: SparkSession, query: str, tables: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query over a directory of tables, and optionally publish the result."""
    result = QUERIES[query](spark, tables)
    return publish(result, output, query) if output else result


def read_output(
    spark: SparkSession, location: str, table: str | None = None
) -> DataFrame:
    """Show one of a job's output tables, by default the main one."""
    return (
        Store(spark, location).read(table) if table else read_location(spark, location)
    )


JOBS: dict[str, Callable] = {
    "ingest-plays": ingest.ingest_plays,
    "ingest-songs": ingest.ingest_songs,
    "ingest-moods": ingest.ingest_moods,
    "ingest-workbooks": ingest.ingest_workbooks,
    "merge-labels": preparation.write_merged_labels,
    "listens": preparation.write_listens,
    "ratings": preparation.write_ratings,
    "chart": preparation.write_chart,
    "deliver-songs": deliveries.deliver_songs,
    "deliver-plays": deliveries.deliver_plays,
    "deliver-ratings": deliveries.deliver_ratings,
    "train": training.train_from_tables,
    "train-from-files": training.train_from_files,
    "train-from-ratings": training.train_from_ratings,
    "retrain": retraining.retrain,
    "factors": training.write_factors,
    "compare": comparison.compare_on_listens,
    "compare-on-ratings": comparison.compare_on_ratings,
    "publish-best": comparison.publish_best,
    "score": serving.write_scores,
    "recommend": serving.write_recommendations,
    "recommend-newcomers": serving.welcome_newcomers,
    "check-labels": monitoring.check_labels,
    "check-delivery": monitoring.check_delivery,
    "check-recommendations": monitoring.check_recommendations,
    "stream-listens": plays.append_listens,
    "stream-chart": plays.maintain_chart,
    "stream-shares": plays.maintain_user_shares,
    "stream-scores": requests.answer_requests,
    "stream-coverage": requests.count_coverage,
    "query": run_query,
    "show": read_output,
}


def parse_predictor(text: str) -> Predictor:
    """Parse a predictor spec such as ``KNNBaseline`` or ``KNNBaseline:{"k": 20}``."""
    name, _, params_json = text.partition(":")
    if name not in ALGORITHMS:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(ALGORITHMS)}")
    try:
        return ALGORITHMS[name](**json.loads(params_json or "{}"))
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def parse_scale(text: str) -> Scale:
    """Parse a rating scale given as ``low,high``."""
    return Scale(*map(float, text.split(",")))


# argparse settings for parameters that need custom parsing. Parameters that match neither these
# names nor ``_ARG_TYPES`` are not exposed as options and keep their defaults.
_OPTION_OVERRIDES = {
    "predictor": {"type": parse_predictor, "metavar": "NAME[:JSON]"},
    "predictors": {
        "type": parse_predictor,
        "metavar": "NAME[:JSON]",
        "nargs": "+",
        "help": None,
    },
    "scale": {"type": parse_scale, "metavar": "LOW,HIGH"},
    "pace": {"type": TriggerOptions, "metavar": "INTERVAL"},
    "rating": {"choices": RATING_COLUMNS},
    "plays_have_header": {"action": "store_true"},
    "query": {"choices": QUERIES},
}
_ARG_TYPES = {str: str, str | None: str, Delivery: str, int: int, float: float}


def build_parser() -> argparse.ArgumentParser:
    """Build the subcommands and their options from the job function signatures."""
    parser = argparse.ArgumentParser(prog="playlore")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in _OPTION_OVERRIDES:
                settings = _OPTION_OVERRIDES[parameter.name]
            elif parameter.annotation in _ARG_TYPES:
                settings = {"type": _ARG_TYPES[parameter.annotation]}
            else:
                continue
            is_required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=is_required,
                default=argparse.SUPPRESS,
                **{"help": None if is_required else f"default: {parameter.default}"}
                | settings,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then preview its DataFrame or wait for its streaming query to terminate."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("playlore").setLevel(logging.INFO)
    command = options.pop("command")
    try:
        result = JOBS[command](build_session(f"playlore {command}"), **options)
    except (ModelError, SchemaError, StoreError) as error:
        raise SystemExit(f"playlore {command}: {error}") from error
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(truncate=40)
