"""Test unigram token counts against brute-force segmentation and an independent implementation."""

import math
import tracemalloc

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers.models import Unigram

from hullmark.llm import queries, token_counts
from hullmark.llm.token_counts import (
    WORD_START,
    ScoredTrie,
    count_tokens,
    read_piece_scores,
)
from tests.helpers import read_raw_rows, collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, split_words

PIECE_SCORES = {"a": -2.11, "b": -2.53, "ab": -3.07, "bab": -4.79, "aaaa": -7.13}
SUFFIX_SCORES = {"aa": -math.inf, "aaa": -math.inf, **PIECE_SCORES}


@pytest.fixture(scope="module")
def piece_scores():
    return read_piece_scores(
        queries.resolve_tokenizer_path(queries.COUNTING_VOCABULARY)
    )


@pytest.fixture(scope="module")
def counted(piece_scores):
    """Return a function that computes a text's word and token counts using the ``tokenizers`` unigram model."""
    fallback_pieces = [
        (piece, min(piece_scores.values()))
        for piece in ("<unk>", *(f"<0x{byte:02X}>" for byte in range(256)))
    ]
    model = Unigram([*fallback_pieces, *piece_scores.items()], 0, byte_fallback=True)
    return lambda text: (
        len(split_words(text)),
        sum(len(model.tokenize(WORD_START + word)) for word in split_words(text)),
    )


def enumerate_segmentations(word):
    if not word:
        yield 0.0, 0
    for piece, score, count in [
        *((piece, score, 1) for piece, score in PIECE_SCORES.items()),
        ("é", -20, 2),
    ]:
        if word.startswith(piece):
            yield from (
                (score + tail_score, count + tail_count)
                for tail_score, tail_count in enumerate_segmentations(
                    word[len(piece) :]
                )
            )


@given(st.lists(st.text("aabé", min_size=1, max_size=9), max_size=8))
def test_trie_scores_each_prefix_once_and_finds_best_segmentation(words):
    trie = ScoredTrie(SUFFIX_SCORES, unknown_score=-20)
    for word in words:
        node = trie.insert(word)
        assert (trie.scores[node], trie.counts[node]) == pytest.approx(
            max(enumerate_segmentations(word))
        )
    assert len(trie.scores) - 1 == len(
        {word[:end] for word in words for end in range(1, len(word) + 1)}
    )


def test_long_word_uses_bounded_memory_per_character():
    trie = ScoredTrie(SUFFIX_SCORES, unknown_score=-20)
    word = "ab" * 20_000
    tracemalloc.start()
    node = trie.insert(word)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert trie.counts[node] == 20_000 and peak_bytes < 40 * len(word)


def test_edge_case_counts_match_tokenizers_library(
    odd_docs, piece_scores, counted, monkeypatch
):
    monkeypatch.setattr(token_counts, "BATCH_BYTES", 5000)
    monkeypatch.setattr(token_counts, "TRIE_BYTES", 500)
    actual = collect_sorted_tuples(
        count_tokens(odd_docs, piece_scores), "doc_id", "n_words", "n_tokens"
    )
    assert sorted(actual, key=str) == sorted(
        ((doc_id, *counted(text)) for doc_id, text, _ in EDGE_CASE_ROWS), key=str
    )


def test_scores_are_summed_over_repeated_words(spark, no_docs):
    docs_df = make_documents_df(spark, [(1, " ab\nab bab ", None)])
    scores = {WORD_START: -1.0, **PIECE_SCORES}
    assert collect_sorted_tuples(count_tokens(docs_df, scores)) == [
        (1, 3, 6, pytest.approx(-3 - 2 * 3.07 - 4.79))
    ]
    assert count_tokens(no_docs, scores).collect() == []


def test_ranks_are_converted_to_log_probabilities(piece_scores):
    assert sum(map(math.exp, piece_scores.values())) == pytest.approx(1)
    assert piece_scores[f"{WORD_START}the"] > piece_scores[f"{WORD_START}vessel"]


def test_query_counts_tokens_for_every_document(spark, sample_dir, counted):
    expected = sorted(
        (row["doc_id"], *counted(row["text"]))
        for row in read_raw_rows(sample_dir, "documents")
    )
    assert (
        collect_sorted_tuples(
            queries.document_token_counts(spark, sample_dir),
            "doc_id",
            "n_words",
            "n_tokens",
        )
        == expected
    )
