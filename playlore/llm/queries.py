"""Queries that run each operator on a full table from a directory of ``<table>.parquet`` inputs.

Where the result can be expressed in SQL, the query is followed by a brute-force DuckDB reference
query, and the tests compare the two.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from playlore.llm.collocations import top_n_per_language, find_collocations
from playlore.llm.corpus import resolve_tokenizer_path, text_or_empty
from playlore.llm.curve_search import approximate_top_k
from playlore.llm.exact_search import exact_top_k
from playlore.llm.language_id import (
    document_evidence,
    identify_languages,
    page_evidence,
)
from playlore.llm.language_model import train_language_model
from playlore.llm.language_profiles import train_profiles
from playlore.llm.mixing import (
    MixPlan,
    assign_round_robin_weights,
    plan_mix,
    compute_corpus_sizes,
)
from playlore.llm.pieces import PieceTokenizer
from playlore.llm.repeats import PASSAGE_BYTES, remove_repeats
from playlore.llm.simhash import find_near_duplicate_groups
from playlore.llm.token_counts import count_tokens
from playlore.llm.vector_codes import compress_vectors
from playlore.llm.vectors import is_finite
from playlore.llm.warc import read_warc, resolve_revisits, write_warc
from playlore.operators.joins import lookup_join
from playlore.scratch import materialize_and_clean_up, new_location
from playlore.sources.tables import read_location, table_location

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 1024


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``embeddings`` table."""
    return read_location(spark, table_location(sf_dir, table))


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus word count, with round-robin weights 5/2/1 and max 2 epochs."""
    sizes = compute_corpus_sizes(docs)
    return plan_mix(
        sizes,
        assign_round_robin_weights(sizes.sources, (5, 2, 1)),
        volume=1.5,
        max_epochs=2,
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document statistics from removing duplicate passages of at least 400 bytes.

    A 50-word passage is below that threshold, so the last three columns also cover shorter repeats.
    """
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs, min_length=400, report_length=PASSAGE_BYTES).selectExpr(
        *(
            "doc_id",
            "n_bytes",
            "n_removed",
            "n_spans",
            "sha2(kept, 256) AS kept_sha256",
        ),
        *("n_repeated", "longest_repeat", "n_repeated > 0 AS has_repeat"),
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed the context window."""
    docs = read(spark, sf_dir, "documents").select(
        "doc_id", text_or_empty().alias("text")
    )
    return count_tokens(docs, resolve_tokenizer_path(BYTE_BPE_FILE)).selectExpr(
        *("doc_id", "bigint(octet_length(text)) AS n_bytes", "n_tokens"),
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def exact_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the exact top 10 neighbours of every 100th vector, using fixed-point arithmetic."""
    vectors = read(spark, sf_dir, "embeddings").filter(is_finite("embedding"))
    quantized_df = vectors.selectExpr(
        "vec_id", "transform(embedding, x -> floor(1024D * x)) AS embedding"
    )
    return exact_top_k(quantized_df.filter("vec_id % 100 = 0"), quantized_df, k=10)


EXACT_NEIGHBOURS_SQL = """
WITH fixed AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
SELECT q.vec_id AS query_id,
    (row_number() OVER (
        PARTITION BY q.vec_id ORDER BY list_inner_product(q.v, c.v) DESC, c.vec_id))::INT AS rank,
    c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
FROM fixed q JOIN fixed c ON q.vec_id != c.vec_id
WHERE q.vec_id % 100 = 0
QUALIFY rank <= 10
"""


def approximate_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours of every 20th vector."""
    vectors = read(spark, sf_dir, "embeddings")
    return approximate_top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a language model trained on 6/7 of the documents."""
    docs = read(spark, sf_dir, "documents")
    is_held_out = expr("crc32(binary(string(doc_id))) % 7 <=> 2")
    model = train_language_model(docs.filter(~is_held_out))
    return model.score(docs).select(
        *("doc_id", is_held_out.alias("held_out"), "n_tokens", "n_known"),
        *(
            lit(model.n_tokens).cast("bigint").alias("train_tokens"),
            "base_score",
            "score",
        ),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word allocation under ``plan_standard_mix``."""
    return plan_standard_mix(read(spark, sf_dir, "documents")).allocation()


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    tokenizer = PieceTokenizer(spark, resolve_tokenizer_path(PIECE_MODEL_FILE))
    docs = read(spark, sf_dir, "documents")
    encoded_df = docs.select("doc_id", tokenizer.encode_checked("text").alias("pieces"))
    return encoded_df.selectExpr(
        "doc_id", "bigint(size(pieces.token_ids)) AS n_tokens", "pieces.*"
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(
        read(spark, sf_dir, "documents"), 3, max_distance=3
    )
    hex_fingerprint = "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint"
    return groups.selectExpr("doc_id", hex_fingerprint, "component_id")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC with payload deduplication, then read the records back."""

    def write_and_read() -> DataFrame:
        archive_dir = new_location(spark, "archives")
        write_warc(read(spark, sf_dir, "pages"), archive_dir, min_revisit_bytes=100)
        return read_warc(spark, archive_dir, keep_payload=False)

    records = resolve_revisits(materialize_and_clean_up(spark, write_and_read))
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
firsts AS (
    SELECT *, if(strlen(payload) >= 100, min(page_id) OVER (PARTITION BY payload), page_id) AS first
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
    if(first = page_id, 'response', 'revisit') AS record_type, nullif(first, page_id) AS refers_to,
    NULL::TEXT AS error
FROM firsts
"""


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify the language of each document (by ``doc_id``) and web page (by ``page_id``).

    Document labels are used only to train the profiles, not as evidence for their own rows.
    """
    docs, pages = (read(spark, sf_dir, table) for table in ("documents", "pages"))
    null_id = lit(None).cast("bigint")
    evidence = docs.select(
        "doc_id", null_id.alias("page_id"), *document_evidence()
    ).unionByName(pages.select(null_id.alias("doc_id"), "page_id", *page_evidence()))
    return identify_languages(evidence, train_profiles(docs))


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compress each embedding to four bytes and report quantization error per vector and label."""
    vectors = read(spark, sf_dir, "embeddings").select("vec_id", "embedding", "label")
    compressed = compress_vectors(
        vectors, n_parts=4, n_entries=256, rounds=4, scale=1024
    )
    codes = compressed.codes.withColumn("label", struct("label"))
    label_errors = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(
        ",".join(map(str, compressed.codebooks.ravel())).encode()
    ).hexdigest()
    return lookup_join(codes, label_errors, ["label"]).selectExpr(
        *("vec_id", "lower(hex(code)) AS code", "error", "label_error"),
        f"'{digest}' AS codebooks_sha256",
    )


def collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of 2-5 words that occur at least 100 times."""
    phrases = find_collocations(
        read(spark, sf_dir, "documents"), min_count=100, max_words=5
    )
    return top_n_per_language(phrases, 2000)


COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents),
split AS MATERIALIZED (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM split GROUP BY lang),
counts AS MATERIALIZED (
    SELECT lang, words, count(*) AS f
    FROM (SELECT lang, unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)])
          FROM split, range(1, 6) sizes(size)) phrases(lang, words)
    GROUP BY ALL HAVING f >= 100),
candidates AS MATERIALIZED (
    SELECT *, array_to_string(words, ' ') AS phrase FROM counts WHERE len(words) > 1),
scored AS (
    SELECT c.lang, phrase, c.f AS a, head.f AS l, tail.f AS r, n,
        (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM candidates c JOIN totals USING (lang) JOIN range(1, 5) cuts(k) ON k < len(c.words)
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
    WHERE NOT EXISTS (
        FROM candidates longer
        WHERE longer.lang = c.lang AND longer.f >= c.f AND longer.phrase != c.phrase
            AND contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' '))
    QUALIFY row_number() OVER (PARTITION BY c.lang, phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
"""
