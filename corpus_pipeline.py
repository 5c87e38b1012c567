"""A five-stage pipeline that turns raw documents into token ids for training.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
Nulls in any column, duplicate rows and empty tables are supported. Stages that modify a text also
update ``n_chars``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, size, struct, when

from playlore.llm.corpus import resolve_tokenizer_path, unpack_row
from playlore.llm.language_id import keep_identified
from playlore.llm.language_profiles import train_profiles
from playlore.llm.pieces import PieceTokenizer
from playlore.llm.queries import PIECE_MODEL_FILE, read, plan_standard_mix
from playlore.llm.repeats import PASSAGE_BYTES, remove_repeats
from playlore.llm.simhash import drop_near_duplicates
from playlore.scratch import materialize_and_clean_up


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only documents in one of the languages that appear as labels in ``sf_dir``.

    Null texts and texts without letters are dropped. Long texts are classified without truncation.
    """
    return keep_identified(docs, train_profiles(read(spark, sf_dir, "documents")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Long texts are fingerprinted in full, in chunks of bounded size.
    """
    return drop_near_duplicates(docs, shingle_length=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage that occurs more than once, and drop rows that become empty.

    Long texts are searched in full, in slabs. A text made up entirely of repeats becomes empty.
    """
    deduplicated = remove_repeats(_pack_input_columns(docs), PASSAGE_BYTES)
    return _unpack_input_columns(deduplicated.filter("n_removed = 0 OR text != ''"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its word budget, emitting a row once per epoch.

    Rows without words are dropped. A text that crosses its source's budget, as a very long one
    may, is truncated at the budget in that epoch.
    """
    return _unpack_input_columns(
        plan_standard_mix(docs).apply(_pack_input_columns(docs))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, source, token_ids, n_tokens`` for every row; a null text has no tokens.

    Long texts are encoded into a single array without truncation.
    """
    tokenizer = PieceTokenizer(spark, resolve_tokenizer_path(PIECE_MODEL_FILE))
    encoded = docs.select(
        "doc_id", "source", tokenizer.encode("text").alias("token_ids")
    )
    return encoded.withColumn("n_tokens", size("token_ids").cast("bigint"))


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("mix_sources", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _pack_input_columns(docs: DataFrame) -> DataFrame:
    """Select the operator's inputs, nesting all columns in ``row`` to avoid name collisions."""
    packed_row = struct("*").withField("text", octet_length("text"))
    return docs.select("doc_id", "source", "text", packed_row.alias("row"))


def _unpack_input_columns(packed: DataFrame) -> DataFrame:
    outputs = {"text": col("text")}
    if "n_chars" in packed.schema["row"].dataType.names:
        is_changed = octet_length("text") != col("row.text")
        outputs["n_chars"] = when(is_changed, length("text")).otherwise(
            col("row.n_chars")
        )
    return unpack_row(packed, outputs)
