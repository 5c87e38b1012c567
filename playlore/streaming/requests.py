"""Streaming jobs for incoming Parquet files of scoring requests.

A request may be redelivered at any time and must still be counted only once. The streams
therefore deduplicate without a watermark, keeping every request id in Spark's state store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from playlore.models import load_model
from playlore.operators.joins import lookup_join
from playlore.operators.ratings import PAIR, filter_valid_ratings
from playlore.plans.serving import answer, distinct_requests
from playlore.scratch import materialize
from playlore.sources import schemas
from playlore.sources.store import Append, Change, Store
from playlore.sources.tables import read_table, stream_table
from playlore.streaming.runner import TriggerOptions, stream_to_store

MICROSECONDS_PER_HOUR = 3_600_000_000

COVERAGE_COUNTS = {
    "n_requests": "true",
    "n_unknown_user": "knows_user_id IS NULL",
    "n_unknown_item": "knows_item_id IS NULL",
    "n_both_known": "knows_user_id AND knows_item_id",
}


def answer_requests(
    spark: SparkSession,
    model: str,
    requests: str,
    output: str,
    pace: TriggerOptions = TriggerOptions(),
) -> StreamingQuery:
    """Score requests as they arrive, and append each result exactly once to the ``scores`` table.

    The model is loaded at startup. A new model saved to the same location takes effect on restart.
    """
    loaded_model = load_model(spark, model)

    def build_changes(batch_df: DataFrame, store: Store) -> dict[str, Change]:
        return {"scores": Append(answer(loaded_model.narrowed_to(batch_df), batch_df))}

    stream_df = stream_table(spark, requests, schemas.REQUESTS, pace.files_per_batch)
    deduplicated_df = distinct_requests(stream_df, *PAIR)
    return stream_to_store(
        deduplicated_df, output, build_changes, pace, is_stateful=True
    )


def count_coverage(
    spark: SparkSession,
    ratings: str,
    requests: str,
    output: str,
    pace: TriggerOptions = TriggerOptions(),
) -> StreamingQuery:
    """Count requests for rated and unrated ids per UTC hour in the ``coverage`` table."""
    ratings_df = filter_valid_ratings(read_table(spark, ratings, schemas.RATINGS))
    known_ids = {
        name: materialize(
            ratings_df.selectExpr(name, f"true AS knows_{name}").distinct()
        )
        for name in PAIR
    }
    # Truncate in epoch time, since ``date_trunc`` depends on the session time zone.
    epoch_micros = unix_micros("requested_at")
    hour = timestamp_micros(
        epoch_micros - pmod(epoch_micros, lit(MICROSECONDS_PER_HOUR))
    )

    def build_changes(batch_df: DataFrame, store: Store) -> dict[str, Change]:
        flagged_df = batch_df
        for name, ids_df in known_ids.items():
            # Semi-join first, so that a small batch does not shuffle all known ids.
            matched_df = ids_df.join(
                batch_df.select(name).distinct(), name, "left_semi"
            )
            flagged_df = lookup_join(flagged_df, matched_df, [name], "left")
        counts_df = flagged_df.groupBy(hour.alias("hour_start")).agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in COVERAGE_COUNTS.items()
            )
        )
        if store.exists:
            grouped = counts_df.unionByName(store.read("coverage")).groupBy(
                "hour_start"
            )
            counts_df = grouped.agg(
                *(F.sum(name).alias(name) for name in COVERAGE_COUNTS)
            )
        return {"coverage": counts_df}

    stream_df = stream_table(spark, requests, schemas.REQUESTS, pace.files_per_batch)
    deduplicated_df = distinct_requests(
        stream_df.filter("requested_at IS NOT NULL"), "requested_at", *PAIR
    )
    return stream_to_store(
        deduplicated_df, output, build_changes, pace, is_stateful=True
    )
