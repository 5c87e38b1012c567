"""Ingest folders of raw files into typed tables.

Each job overwrites two tables at its output location: the accepted records, with a ``seq`` column
that preserves file order, and ``quarantine``, with the rejected input and the rejection reasons.
It returns the validation status of each record. Files may be in subfolders, and are identified
and ordered by their relative path.
"""

from pyspark.sql import DataFrame, SparkSession

from playlore.scratch import materialize
from playlore.sources import lines, workbooks
from playlore.sources.lines import LineFormat
from playlore.sources.store import Store


def _ingest_text(
    spark: SparkSession, folder: str, output: str, form: LineFormat, table_name: str
) -> DataFrame:
    parsed_df = lines.read_records(spark, folder, form)
    Store(spark, output).replace(
        {
            table_name: lines.accepted_in_order(parsed_df),
            "quarantine": lines.rejected_lines(parsed_df),
        }
    )
    return parsed_df.drop("line", "reason")


def ingest_plays(
    spark: SparkSession, folder: str, output: str, plays_have_header: bool = False
) -> DataFrame:
    """Load tab-separated files of user id, song id and play count."""
    return _ingest_text(
        spark, folder, output, lines.play_format(plays_have_header), "plays"
    )


def ingest_songs(
    spark: SparkSession, folder: str, output: str, form: LineFormat = lines.SONG_FILES
) -> DataFrame:
    """Load catalog CSV files of song id, title, release, artist name and year."""
    return _ingest_text(spark, folder, output, form, "songs")


def ingest_moods(
    spark: SparkSession, folder: str, output: str, form: LineFormat = lines.MOOD_FILES
) -> DataFrame:
    """Load CSV files of label id, artist, title and mood."""
    return _ingest_text(spark, folder, output, form, "moods")


def ingest_workbooks(
    spark: SparkSession,
    folder: str,
    output: str,
    header_row: int = workbooks.HEADER_ROW,
) -> DataFrame:
    """Load mood labels from spreadsheets."""
    workbooks_df = workbooks.read_workbooks(spark, folder)
    parsed_df = materialize(workbooks.parse_workbooks(workbooks_df, header_row))
    Store(spark, output).replace(
        {
            "moods": lines.accepted_in_order(parsed_df.drop("content"), "row_no"),
            "quarantine": workbooks.get_rejected_workbooks(parsed_df),
        }
    )
    return parsed_df.drop("reason", "content")
