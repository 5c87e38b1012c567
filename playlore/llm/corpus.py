"""Schema conventions and shared helpers for document tables.

A document is a row with an integer ``doc_id`` and a ``text``. Ids should be unique, but null and
duplicate ids are tolerated: results are joined back on a composite key of the id and a hash of the
text. Operators that return the input rows preserve all other columns, whatever their names, and
overwrite only their documented output columns.
"""

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

# Words are separated by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]*"

DOC_KEY = ["key_id", "key_hash"]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Select ``DOC_KEY``, ``doc_id``, a non-null ``text`` and a ``row`` struct of all columns."""
    doc_id = col("doc_id").cast("bigint")
    return docs.select(
        coalesce(doc_id, xxhash64(text_or_empty())).alias("key_id"),
        F.hash(doc_id.isNull(), text_or_empty()).alias("key_hash"),
        doc_id.alias("doc_id"),
        text_or_empty().alias("text"),
        struct("*").alias("row"),
    )


def unpack_row(
    packed: DataFrame, outputs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Expand the ``row`` struct into the original columns, adding or overwriting ``outputs``."""
    row = col("row")
    for name, value in (outputs or {}).items():
        row = row.withField(name, value)
    return packed.select(row.alias("row")).select("row.*")


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)
