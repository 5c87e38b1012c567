"""Tests that streaming jobs match batch results regardless of batching, arrival order and restarts."""

from datetime import datetime, timezone
from functools import partial
from pathlib import Path

import pytest

from playlore.models import NormalPredictor
from playlore.queries import streams
from playlore.sources import schemas
from playlore.sources.store import Store, StoreError, publish
from playlore.sources.tables import read_location
from playlore.streaming import plays, requests
from playlore.streaming.runner import TriggerOptions
from tests.samples import MOODS, PLAYS, SONGS
from tests.support import (
    assert_rows,
    run_sql,
    settings,
    stopped_before_commit,
    table,
    write_table,
)

RATINGS = [("a", "x", 1.0), ("a", "y", 3.0), ("b", "x", 2.0), ("c", "z", float("nan"))]


def make_timestamp(day: int, hour: int, minute: int) -> datetime:
    return datetime(2024, 3, day, hour, minute, tzinfo=timezone.utc)


# Request 1 is delivered three times, and request 5 arrives weeks after its hourly window ended.
REQUEST_FILES = [
    [
        (1, make_timestamp(4, 9, 5), "a", "x"),
        (1, make_timestamp(4, 9, 5), "a", "x"),
        (2, None, "b", "y"),
    ],
    [
        (3, make_timestamp(30, 0, 0), "c", "z"),
        (4, make_timestamp(30, 0, 59), None, "x"),
    ],
    [(1, make_timestamp(4, 9, 5), "a", "x"), (5, make_timestamp(4, 9, 55), "b", None)],
]
PLAY_FILES = [PLAYS[4:], PLAYS[:4], [(20, "u1", "s2", 7), (21, "u6", "s1", 0)]]


def feed_stream_with_restarts(
    start_stream, input_dir: Path, schema, batches, output_dir: Path
) -> None:
    """Stream three files, simulating one crash after a store commit and another just before one."""
    start_query = partial(
        start_stream, str(output_dir), TriggerOptions(files_per_batch=1)
    )
    write_table(input_dir / "0.parquet", batches[0], schema)
    write_table(input_dir / "1.parquet", batches[1], schema)
    start_query().awaitTermination()
    for commit_file in (output_dir / "_progress" / "commits").glob("*1*"):
        commit_file.unlink()
    write_table(input_dir / "2.parquet", batches[2], schema)
    with stopped_before_commit():
        start_query().awaitTermination()
    start_query().awaitTermination()


@pytest.fixture
def songs_and_moods(tmp_path) -> tuple[str, str]:
    """Write the static tables and return their paths.

    Also write a single table of all the plays to be streamed, for batch comparison.
    """
    write_table(tmp_path / "plays.parquet", sum(PLAY_FILES, []), schemas.PLAYS)
    songs_path = write_table(tmp_path / "songs.parquet", SONGS, schemas.SONGS)
    return songs_path, write_table(tmp_path / "moods.parquet", MOODS, schemas.MOODS)


def test_listens_are_appended_exactly_once_across_restarts(
    spark, tmp_path, songs_and_moods
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    start_query = partial(
        plays.append_listens, spark, str(input_dir), *songs_and_moods, str(output_dir)
    )
    # Simulate one crash after a batch became visible in the sink, and another just before.
    logs_to_roll_back = [
        ["_progress/commits"],
        ["_progress/commits", "_spark_metadata"],
        [],
    ]
    for batch_id, (rows, log_dirs) in enumerate(zip(PLAY_FILES, logs_to_roll_back)):
        write_table(input_dir / f"{batch_id}.parquet", rows, schemas.PLAYS)
        start_query().awaitTermination()
        for log_dir in log_dirs:
            (output_dir / log_dir / str(batch_id)).unlink()
            (output_dir / log_dir / f".{batch_id}.crc").unlink(missing_ok=True)

    assert_rows(
        read_location(spark, str(output_dir)),
        run_sql(tmp_path, streams.STREAM_LISTENS_SQL),
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(plays.maintain_chart, streams.STREAM_SONG_CHART_SQL, id="chart"),
        pytest.param(
            plays.maintain_user_shares, streams.STREAM_USER_SHARES_SQL, id="shares"
        ),
    ],
)
def test_play_streams_match_batch_results_across_restarts(
    spark, tmp_path, songs_and_moods, job, statement
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    start_stream = partial(job, spark, str(input_dir), *songs_and_moods)

    feed_stream_with_restarts(
        start_stream, input_dir, schemas.PLAYS, PLAY_FILES, output_dir
    )

    expected = run_sql(tmp_path, statement)
    store = Store(spark, output_dir)
    assert store.version == 3
    assert_rows(store.read().select(expected.column_names), expected)


def test_coverage_counts_late_and_duplicate_requests_once_in_their_utc_hour(
    spark, tmp_path
):
    ratings_path = write_table(tmp_path / "ratings.parquet", RATINGS, schemas.RATINGS)
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    start_stream = partial(requests.count_coverage, spark, ratings_path, str(input_dir))
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        feed_stream_with_restarts(
            start_stream, input_dir, schemas.REQUESTS, REQUEST_FILES, output_dir
        )
    expected = [
        (make_timestamp(4, 9, 0), 2, 0, 1, 1),
        (make_timestamp(30, 0, 0), 2, 2, 1, 0),
    ]
    assert_rows(Store(spark, output_dir).read(), expected)


def test_existing_output_without_checkpoint_is_rejected(spark, tmp_path):
    ratings_path = write_table(tmp_path / "ratings.parquet", RATINGS, schemas.RATINGS)
    requests_path = write_table(
        tmp_path / "requests.parquet", REQUEST_FILES[0], schemas.REQUESTS
    )
    publish(spark.range(1), str(tmp_path / "output"), "other")
    with pytest.raises(StoreError, match="no progress"):
        requests.count_coverage(
            spark, ratings_path, requests_path, str(tmp_path / "output")
        )
