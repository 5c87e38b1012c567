"""Tests for token counting, using the tokenizers library as the reference."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playlore.llm import queries
from playlore.llm.corpus import resolve_tokenizer_path
from playlore.llm.token_counts import TokenCounter, build_hash_table, count_tokens
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_stored_rows,
    make_texts_df,
    with_clashing_columns,
)
from tests.support import assert_rows

TEXT_FRAGMENTS = [
    *" \n\t ''stdmlrev1!é日",
    "  ",
    "'re",
    "<|endoftext|>",
    " the",
    "a" * 23,
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=12
).map("".join)


@pytest.fixture(scope="module")
def length():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_BPE_FILE))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter(length):
    hash_table = build_hash_table(
        {fragment.encode(): length(fragment) for fragment in TEXT_FRAGMENTS}
    )
    tokenizer_json = Tokenizer.from_file(
        resolve_tokenizer_path(queries.BYTE_BPE_FILE)
    ).to_str()
    return TokenCounter(tokenizer_json, hash_table, cache_size=7)


@settings(max_examples=600, deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=5))
def test_lookup_and_fallback_counts_match_tokenizer(counter, length, texts):
    assert counter.count(pa.array(texts)).tolist() == list(map(length, texts))


def test_counts_edge_case_rows_without_shuffle(spark, length):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(0, 800_000)),
        (1, "again"),
        (1, "again"),
    ]
    docs_df = with_clashing_columns(make_texts_df(spark, rows))
    counts_df = count_tokens(
        docs_df, resolve_tokenizer_path(queries.BYTE_BPE_FILE), table_size=50
    )
    assert counts_df.columns == [*docs_df.columns, "n_tokens"]
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()
    assert_rows(
        counts_df.select("doc_id", "n_tokens"),
        [(doc_id, length(text)) for doc_id, text in rows],
    )


def test_handles_empty_input_and_rejects_unsupported_tokenizer(spark):
    empty_df = make_texts_df(spark, [])
    assert (
        count_tokens(empty_df, resolve_tokenizer_path(queries.BYTE_BPE_FILE)).collect()
        == []
    )
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(empty_df, resolve_tokenizer_path("word_bpe_49k.json"))


def test_token_counts_query_matches_tokenizer(spark, tiny_tables, length):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_stored_rows(tiny_tables, "documents")
    }
    expected = [
        (doc_id, len(t.encode()), length(t), length(t) > 1024)
        for doc_id, t in texts.items()
    ]
    assert_rows(queries.token_counts(spark, tiny_tables), expected)
