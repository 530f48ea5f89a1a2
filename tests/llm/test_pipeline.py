from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from curul.llm.bpe import decode_tokens
from curul.llm.vocabulary import Vocabulary
from tests.comparison import assert_rows
from tests.llm.corpus import (
    collect_checking_passthrough,
    prose,
    collect_records,
    with_conflicting_columns,
)
from tests.side_by_side import run_concurrently

pytestmark = run_concurrently

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SHARED_PASSAGE = prose(1000, 60)
# Operator output columns. A stage must not overwrite input columns that have the same names.
RESULT_COLUMNS = (
    "score",
    "strength",
    "kept",
    "class_id",
    "n_words",
    "n_removed",
    "domain",
    "epoch",
)


def make_document(doc_id: int | None, text: str | None) -> tuple:
    return doc_id, text, "en", "src0", None if text is None else len(text)


def make_corpus() -> list[tuple]:
    """Build 40 clean documents (30-39 share a passage), 10 corrupted ones, an exact duplicate and a near-duplicate."""
    texts = {n: prose(n, 100) + f"\n{SHARED_PASSAGE}" * (n >= 30) for n in range(40)}
    texts |= {n: prose(n, 100).replace(" ", "$$$ ") for n in range(40, 50)}
    texts |= {50: texts[0], 51: f"{texts[1]} more"}
    return [make_document(*entry) for entry in texts.items()]


def write_tables(frame, output_dir, rows: list[tuple]) -> str:
    frame(DOCS_SCHEMA, rows).write.parquet(f"{output_dir}/documents.parquet")
    frame(
        "doc_id bigint, quality int", [(n, int(n < 40)) for n in range(50)]
    ).write.parquet(f"{output_dir}/labels.parquet")
    return str(output_dir)


def test_pipeline_applies_all_stages(spark, frame, tmp_path):
    encoded_df = corpus_pipeline.run(
        spark, write_tables(frame, tmp_path, make_corpus())
    )
    actual = collect_records(decode_tokens(encoded_df, Vocabulary(spark)))
    assert len(actual) == len({row["doc_id"] for row in actual} & set(range(40))) == 32
    assert all(
        row["text"].strip() == prose(row["doc_id"], 100)
        and row["n_chars"] == len(row["text"])
        for row in actual
    )


@pytest.mark.parametrize(
    "stage, kept",
    [
        ("quality", [None, 62, 62, 63, 64]),
        ("near_duplicates", [None, 60, 62, 63, 64]),
        ("repeated_passages", [None, 60, 61, 63, 64]),
        ("source_mix", [63, 64]),
        ("tokens", [None, 60, 61, 62, 62, 63, 64]),
    ],
)
def test_stage_handles_edge_case_rows_and_preserves_input_columns(
    spark, frame, tmp_path, stage, kept
):
    edge_case_rows = [
        make_document(60, None),
        make_document(61, ""),
        *[make_document(62, prose(62, 100))] * 2,
        make_document(63, prose(63, 20_000)),
    ]
    edge_case_rows += [
        make_document(None, prose(65, 100)),
        (64, prose(64, 100), None, None, None),
    ]
    docs_df = with_conflicting_columns(
        frame(DOCS_SCHEMA, make_corpus() + edge_case_rows)
    )
    docs_df = docs_df.withColumns({name: lit(name) for name in RESULT_COLUMNS})
    actual_df = dict(corpus_pipeline.STAGES)[stage](
        spark, docs_df, write_tables(frame, tmp_path, [])
    )
    actual = collect_checking_passthrough(actual_df)
    assert all(row[name] == name for row in actual for name in RESULT_COLUMNS)
    assert stage == "tokens" or actual_df.dtypes == docs_df.dtypes
    # The trained model decides whether empty texts pass the quality filter, and sampling within a source is random.
    ignored_ids = {"quality": (60, 61), "source_mix": (None, 62)}.get(stage, ())
    assert Counter(
        row["doc_id"]
        for row in actual
        if row["doc_id"] not in (*range(60), *ignored_ids)
    ) == Counter(kept)


def test_empty_input_returns_no_rows(spark, frame, tmp_path):
    assert_rows(corpus_pipeline.run(spark, write_tables(frame, tmp_path, [])), [])
