"""Input table schemas. ``seq`` is a row's position in its source."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT, _LONG = StringType(), LongType()


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


PLAYS = _table(seq=_LONG, user_id=_TEXT, song_id=_TEXT, listen_count=_LONG)
SONGS = _table(
    seq=_LONG,
    song_id=_TEXT,
    title=_TEXT,
    release=_TEXT,
    artist_name=_TEXT,
    year=IntegerType(),
)
MOODS = _table(seq=_LONG, label_id=_TEXT, artist=_TEXT, title=_TEXT, mood=_TEXT)
RATINGS = _table(user_id=_TEXT, item_id=_TEXT, rating=DoubleType())
REQUESTS = _table(
    request_id=_LONG, requested_at=TimestampType(), user_id=_TEXT, item_id=_TEXT
)
LINES = _table(file_name=_TEXT, line_no=_LONG, line=_TEXT)
WORKBOOKS = _table(file_name=_TEXT, content=BinaryType())

BY_TABLE_NAME = {
    "plays": PLAYS,
    "songs": SONGS,
    "moods": MOODS,
    "moods_raw": MOODS,
    "ratings": RATINGS,
    "requests": REQUESTS,
    "play_lines": LINES,
    "song_lines": LINES,
    "mood_lines": LINES,
    "mood_workbooks": WORKBOOKS,
}

# Narrower types that can be upcast to the declared type without loss.
_SAFE_UPCAST_SOURCES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
}


class SchemaError(ValueError):
    """Raised when an input column is missing or has the wrong type."""


def conform_to_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Select and safely upcast the schema's columns, or raise one error listing all mismatches."""
    actual_types = dict(df.dtypes)
    columns, errors = [], []
    for field in schema:
        actual = actual_types.get(field.name)
        expected = field.dataType.simpleString()
        if actual == expected:
            columns.append(field.name)
        elif actual in _SAFE_UPCAST_SOURCES.get(expected, ()):
            columns.append(col(field.name).cast(expected))
        else:
            errors.append(
                f"{field.name} should be {expected} but is {actual or 'missing'}"
            )
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")
    return df.select(*columns)
