"""Streaming sinks that apply each micro-batch exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from playlore.scratch import materialize, scratch_scope
from playlore.sources import files
from playlore.sources.store import Change, Store, StoreError

# Output versions stay readable for this many batches before their files may be deleted.
RETAINED_VERSIONS = 20


@dataclass(frozen=True)
class TriggerOptions:
    """Trigger interval and maximum files per micro-batch for a file stream.

    Without an ``interval``, such as ``"1 minute"``, the stream processes available files and stops.
    """

    interval: str | None = None
    files_per_batch: int | None = 1000


def _build_checkpointed_writer(
    stream_df: DataFrame, output: str, options: TriggerOptions
) -> DataStreamWriter:
    """Build a writer that checkpoints under the output directory, so that a restart resumes."""
    spark = stream_df.sparkSession
    checkpoint_dir = f"{output}/_progress"
    if files.list_names(spark, output) and not files.exists(spark, checkpoint_dir):
        raise StoreError(
            f"{output} is in use, but holds no progress of a stream to resume from"
        )
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    return stream_df.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
        **trigger
    )


def stream_to_parquet(
    stream_df: DataFrame, output: str, options: TriggerOptions
) -> StreamingQuery:
    """Start appending a stream to a Parquet sink, whose log records each micro-batch once."""
    return (
        _build_checkpointed_writer(stream_df, output, options)
        .format("parquet")
        .start(output)
    )


def stream_to_store(
    stream_df: DataFrame,
    output: str,
    build_changes: Callable[[DataFrame, Store], dict[str, Change]],
    options: TriggerOptions,
    is_stateful: bool = False,
) -> StreamingQuery:
    """Start a stream that commits ``build_changes(batch_df, store)`` for each micro-batch.

    Each commit includes the batch id, which makes it idempotent: if the job stops after a commit
    but before Spark checkpoints it, the replayed batch is skipped.
    """
    spark = stream_df.sparkSession
    store = Store(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            if is_stateful:
                # Materializing updates the state exactly once, even if the batch is then skipped.
                # Reading it back in the job's own session restores adaptive execution.
                batch_df = materialize(batch_df, spark)
            if batch_id > store.properties.get("batch_id", -1):
                store.commit(build_changes(batch_df, store), batch_id=batch_id)
                store.discard_own_history(RETAINED_VERSIONS)

    return (
        _build_checkpointed_writer(stream_df, output, options)
        .foreachBatch(process_batch)
        .start()
    )
