"""End-to-end tests that run the corpus pipeline stages in order on a corpus with injected cases."""

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from playlore.llm import queries
from playlore.llm.corpus import resolve_tokenizer_path
from playlore.scratch import materialize
from tests.llm.samples import DOCUMENTS_SCHEMA, generate_text, with_clashing_columns
from tests.support import assert_rows, write_table

PASSAGE = generate_text(99, 51)
CLEAN_TEXTS = {
    doc_id: generate_text(doc_id, 120, ["en", "de"][doc_id % 2]) for doc_id in range(30)
} | {30: generate_text(30, 9000)}
INJECTED_TEXTS = [
    *((40, None), (41, ""), (42, "это совсем другой язык")),
    *((50, CLEAN_TEXTS[0]), (51, f"{CLEAN_TEXTS[30]} ing"), (2, CLEAN_TEXTS[2])),
    *(
        (60, f"{generate_text(60, 200)}<{PASSAGE}>"),
        (61, f"[{PASSAGE}]{generate_text(61, 200)}"),
    ),
    *((62, "then " * 200), (None, generate_text(70, 80))),
    (63, "the" * (3 << 20)),
]


def make_document(doc_id, text):
    lang = ["en", "de"][doc_id % 2] if doc_id in CLEAN_TEXTS else None
    return (
        doc_id,
        text,
        lang,
        ["a", "b", None][(doc_id or 0) % 3],
        text and len(text) or None,
    )


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [make_document(*row) for row in [*CLEAN_TEXTS.items(), *INJECTED_TEXTS]]
    write_table(
        data_dir / "documents.parquet", rows, StructType.fromDDL(DOCUMENTS_SCHEMA)
    )
    docs = with_clashing_columns(queries.read(spark, str(data_dir), "documents"))
    docs = docs.withColumns(
        {name: lit("mine") for name in ("epoch", "kept", "n_removed")}
    )
    results = [docs.toArrow()]
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(data_dir)))
        results.append(docs.toArrow())
    return results


def ids(result):
    return sorted(result["doc_id"].to_pylist(), key=str)


def test_all_stages_except_last_preserve_schema(outputs):
    for result in outputs[1:-1]:
        assert result.schema.names == outputs[0].schema.names
        assert result.schema.types == outputs[0].schema.types
        assert all(
            set(result[name].to_pylist()) == {"mine"}
            for name in ("epoch", "kept", "row")
        )
        assert all(row["n_chars"] == len(row["text"]) for row in result.to_pylist())


def test_each_filter_removes_only_its_target_cases(outputs):
    assert ids(outputs[1]) == [
        doc_id for doc_id in ids(outputs[0]) if doc_id not in (40, 41, 42)
    ]
    assert ids(outputs[2]) == sorted([*CLEAN_TEXTS, 60, 61, 62, 63, None], key=str)
    deduplicated_texts = {
        60: f"{generate_text(60, 200)}<>",
        61: f"[]{generate_text(61, 200)}",
        None: generate_text(70, 80),
    }
    assert_rows(
        outputs[3].select(["doc_id", "text"]),
        (CLEAN_TEXTS | deduplicated_texts).items(),
    )


def test_mixed_corpus_is_tokenized(outputs):
    words_before, words_after = (
        sum(len(t.split()) for t in o["text"].to_pylist()) for o in outputs[3:5]
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=1.5)
    reference = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_MODEL_FILE)
    )
    expected = [
        (row["doc_id"], reference.encode(row["text"])) for row in outputs[4].to_pylist()
    ]
    assert_rows(outputs[5].select(["doc_id", "token_ids"]), expected)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_table(
        tmp_path / "documents.parquet", [], StructType.fromDDL(DOCUMENTS_SCHEMA)
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (result.columns, result.count()) == (
        ["doc_id", "source", "token_ids", "n_tokens"],
        0,
    )
