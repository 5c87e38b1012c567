"""Tests for model monitoring reports against hand-computed results. All ids and titles are synthetic."""

from playlore.models import NormalPredictor
from playlore.plans import monitoring
from playlore.sources import schemas
from tests.support import assert_rows, make_ratings_df, write_table


def write_listening_tables(
    folder, plays, titles: dict[str, str | None], labels
) -> list[str]:
    tables = {
        "plays": plays,
        "songs": [
            (song, title, "Album", "Ana", 2001) for song, title in titles.items()
        ],
        "moods": [("L", "Ana", title, mood) for title, mood in labels],
    }
    return [
        write_table(
            folder / f"{name}.parquet",
            [(seq, *row) for seq, row in enumerate(rows)],
            schemas.BY_TABLE_NAME[name],
        )
        for name, rows in tables.items()
    ]


def test_near_matches_ignore_case_whitespace_and_unicode_form_but_not_accents(
    spark, tmp_path
):
    composed, decomposed = "Café", "Café"
    titles = {
        "a": "Rain",
        "b": "Rain",
        "c": composed,
        "d": "Cafe",
        "e": "Sun",
        "f": None,
    }
    plays = [("u", song, 1) for song in titles] + [("u", "a", 5), (None, "a", 1)]
    labels = [
        (title, "sad") for title in ("RAIN", "rain ", "rain ", decomposed, "Sun", "SUN")
    ]
    labels += [("Rain", None), (None, "sad"), ("fog", "sad")]
    table_paths = write_listening_tables(
        tmp_path, plays, titles | {"unplayed": "Fog"}, labels
    )

    report_df = monitoring.check_labels(spark, *table_paths, str(tmp_path / "report"))

    assert_rows(
        report_df, [("Rain", 2, 3, 3, "rain "), (composed, 1, 1, 1, decomposed)]
    )
