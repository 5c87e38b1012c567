"""Monitoring jobs for a saved model and its inputs. Rerunning a job overwrites its report."""

from pyspark.sql import DataFrame, SparkSession

from playlore.evaluation.monitoring import catalog_coverage, delivery_errors
from playlore.models import load_model
from playlore.operators.labels import find_near_misses
from playlore.plans.preparation import read_listening_data
from playlore.scratch import frees_scratch
from playlore.sources.lines import PLAY_FILES, read_records
from playlore.sources.store import publish
from playlore.sources.tables import read_location


def check_labels(
    spark: SparkSession, plays: str, songs: str, moods: str, output: str
) -> DataFrame:
    """Report played titles that fail to match a label only because of spelling differences."""
    data = read_listening_data(spark, plays, songs, moods)
    return publish(
        find_near_misses(data.plays, data.songs, data.moods), output, "near_misses"
    )


@frees_scratch
def check_delivery(
    spark: SparkSession,
    model: str,
    plays: str,
    songs: str,
    moods: str,
    folder: str,
    output: str,
) -> DataFrame:
    """Report prediction error on the new plays in ``folder`` for a model trained on ``plays``."""
    data = read_listening_data(spark, plays, songs, moods)
    new_plays_df = read_records(spark, folder, PLAY_FILES).filter("accepted")
    return publish(
        delivery_errors(load_model(spark, model), data, new_plays_df), output, "errors"
    )


def check_recommendations(
    spark: SparkSession, model: str, lists: str, output: str
) -> DataFrame:
    """Report the catalog coverage of a model's recommendation lists by song popularity."""
    coverage_df = catalog_coverage(
        load_model(spark, model), read_location(spark, lists)
    )
    return publish(coverage_df, output, "coverage")
