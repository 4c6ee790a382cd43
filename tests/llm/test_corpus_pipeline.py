"""Tests for the corpus pipeline, validating each stage against the previous stage's output."""

from collections import Counter

import corpus_pipeline
from hullmark.session import materialize
from hullmark.sources.tables import table_path
from tests.helpers import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    collect_document_rows,
    generate_text,
    split_words,
)
from tests.llm.test_packing import validate_and_count_sequences

ORIGINAL_TEXT = generate_text("original", 20_000)
INJECTED_ROWS = [
    (900, ORIGINAL_TEXT, "b"),
    (901, "Too short", "b"),
    (902, ORIGINAL_TEXT.replace(" ", "\t "), "Z"),
    (903, f"{ORIGINAL_TEXT} Postscript", "hot"),
]


def test_each_stage_removes_only_expected_rows(spark, odd_docs):
    docs_df = odd_docs.union(make_documents_df(spark, INJECTED_ROWS))
    stage_outputs = []
    *selection_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in selection_stages:
        docs_df = materialize(stage(spark, docs_df, ""), name)
        stage_outputs.append(collect_document_rows(docs_df))
    filtered, exact_deduped, near_deduped, mixed = stage_outputs
    assert [
        [row[0] for row in INJECTED_ROWS if row in rows] for rows in stage_outputs[:3]
    ] == [[900, 902, 903], [900, 903], [900]]
    assert (
        set(EDGE_CASE_ROWS[20:-1])
        <= set(near_deduped)
        <= set(exact_deduped)
        <= set(filtered)
    )
    assert len(exact_deduped) == len(set(exact_deduped)) and all(
        len(split_words(row[1])) >= 10 for row in filtered
    )
    assert set(mixed) <= set(near_deduped) and max(Counter(mixed).values()) == 3

    pieces = collect_rows(pack(spark, docs_df, ""))
    assert Counter(
        piece["doc_id"] for piece in pieces if piece["piece"] == 0
    ) == Counter(row[0] for row in mixed)
    assert validate_and_count_sequences(pieces, 2048) < len(pieces)


def test_empty_corpus_returns_no_sequences(spark, no_docs, tmp_path):
    no_docs.write.parquet(table_path(tmp_path, "documents"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert packed_df.collect() == []
