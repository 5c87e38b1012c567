"""Helpers for building small test corpora. All texts, URLs and vectors here are synthetic."""

import random

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "en": "th er on an he in ed nd ha wh ing sh ly".split(),
    "de": "sch ung keit ä ö ü ß pf tz ein ber ge".split(),
    "fr": "é è ê ç eau aux oi que ment elle ier".split(),
}
# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMN_NAMES = """row key_id key_hash key size spans cut fingerprint root votes epochs target _source
    a.b tokens matches number vector part shard phrase n offset named original"""

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r  \n",
    "one",
    "  Two WORDS  here \n\n next\r\n",
    "it's we'll 'tis they'RE ''s I'd've 'm x'",
    "nul\x00byte \x00\x00 \x1c\x85 ",
    "ÉCOLE école 12 3.5½ ٣ 日本語のテキスト 🙂🙂 é \U00016ea0a \U0001e5d0b",
    "<|endoftext|> a<|endoftext|><|endoftext|> b <s> </s> <unk> <0x41>",
    "x" * 3000 + " " * 70 + "ab" * 500 + "-" * 99,
]


def generate_text(seed: int, n_words: int, language: str = "en") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_texts_df(spark: SparkSession, rows) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("mine").alias(name) for name in CLASHING_COLUMN_NAMES.split())
    )


def make_vectors_df(
    spark: SparkSession, rows, element_type: str = "double"
) -> DataFrame:
    converted_rows = [
        (vec_id, v.tolist() if isinstance(v, np.ndarray) else v) for vec_id, v in rows
    ]
    return table(
        spark, converted_rows, f"vec_id bigint, embedding array<{element_type}>"
    )


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_reference_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()
