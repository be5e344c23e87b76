"""Tests that each pipeline stage's results propagate downstream and that all stages handle edge cases."""

from collections import Counter

import pytest

import corpus_pipeline
from rollvault.llm.frames import write_stage
from rollvault.llm.queries import default_piece_model_path
from rollvault.llm.tokenization import decode_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_removes_low_quality_and_duplicate_text_before_tokenization(spark, tmp_path):
    generator = TextGenerator(0)
    clean_texts = {doc_id: generator.sentences(20) for doc_id in range(12)}
    passage = generator.sentences(6)
    texts = clean_texts | {
        0: f"{clean_texts[0]}\n{passage}",
        1: f"{passage}\n{clean_texts[1]}",
        20: clean_texts[2],
        21: generator.edited(clean_texts[3], 1),
        22: generator.text(80).upper(),
        23: passage,
        24: None,
    }
    rows = [
        (doc_id, text, "xx", "a" if doc_id < 4 else None, None)
        for doc_id, text in texts.items()
    ]
    documents(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")

    actual = decode_tokens(
        corpus_pipeline.run(spark, str(tmp_path)), default_piece_model_path()
    ).collect()
    expected = clean_texts | {0: texts[0]}
    assert {row.doc_id for row in actual} == set(clean_texts)
    assert Counter(row.text for row in actual if row.source == "a") == {
        expected[doc_id]: 2 for doc_id in range(4)
    }
    assert sum(len(row.text.split()) for row in actual) == 1.5 * sum(
        len(text.split()) for text in expected.values()
    )
    assert all(
        row.n_chars == len(row.text) and row.round_trip and row.parity for row in actual
    )


def test_tokenized_output_key_preserves_input_order(spark):
    rows = [(n % 3, "word " * (n % 50), "xx", "a", n) for n in range(300)]
    sorted_df = (
        documents(spark, rows, SCHEMA)
        .repartitionByRange(7, "n_chars")
        .sortWithinPartitions("n_chars")
    )
    tokens_df = corpus_pipeline.tokenize(spark, write_stage(sorted_df), "")
    actual = {(row.part, row.position): row.n_chars for row in tokens_df.collect()}
    assert [actual[key] for key in sorted(actual)] == list(range(300))


# Edge case IDs expected in each stage's output. Which ones the mix repeats depends on random sampling.
EXPECTED_EDGE_CASE_IDS = {
    "quality_rules": [],
    "ngram_jaccard_join": [9001, 9002, 9003, 9004, 9005, -9006],
    "substring_dedup": [9001, 9002, 9003, 9004, 9005, -9006],
    "source_mix": [9001, 9002, -9006],
    "sentencepiece_tokens": [doc_id for doc_id, _ in EDGE_CASE_TEXTS],
}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, name, stage):
    prose_row = (1, TextGenerator(1).sentences(5000))
    result_df = stage(
        spark,
        documents(
            spark,
            [(*row, None, None, None) for row in [prose_row, *EDGE_CASE_TEXTS]],
            SCHEMA,
        ),
        "",
    )
    ids = [row.doc_id for row in result_df.collect()]
    assert Counter(set(ids) if name == "source_mix" else ids) == Counter(
        [1, *EXPECTED_EDGE_CASE_IDS[name]]
    )
    assert (
        result_df.columns == corpus_pipeline.COLUMNS
        or name == corpus_pipeline.STAGES[-1][0]
    )
    assert stage(spark, documents(spark, [], SCHEMA), "").collect() == []
