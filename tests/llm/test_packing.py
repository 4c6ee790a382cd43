"""Test tokenization against the reference tokenizer, and packing against round trips, bounds and best-fit decreasing."""

import json
import math
import zlib
from collections import Counter
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hullmark.llm import packing, queries, tokenizing
from hullmark.llm.packing import SearchConfig, assemble_sequences, pack_pieces
from hullmark.llm.packing_island import Island
from hullmark.llm.tokenizing import tokenize_documents
from tests.brute_force import group
from tests.helpers import read_raw_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS

FRAGMENTS = [
    *"  \n\n\t\r'.1aZéЖ漢😀\xa0\x85 \x1c\0",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "x" * 50,
]


@pytest.fixture(scope="module")
def tokenizer_path():
    return queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def encoder(tokenizer_path):
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    return tokenizing._WordEncoder(
        tokenizer_json, tokenizing._load_merge_ranks(json.loads(tokenizer_json))
    )


def expected_pieces(tokenizer_path, rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = sorted(range(len(ids), 0, -capacity))
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, ids[start:end].tobytes()


def validate_and_count_sequences(pieces, capacity):
    sequences = group(
        sorted(pieces, key=lambda piece: piece["offset"]),
        lambda piece: piece["sequence_id"],
    )
    for sequence_pieces in sequences.values():
        ends = np.cumsum([piece["length"] for piece in sequence_pieces]).tolist()
        assert [piece["offset"] for piece in sequence_pieces] == [
            0,
            *ends[:-1],
        ] and ends[-1] <= capacity
    return len(sequences)


def best_fit_decreasing(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if best_fit < capacity:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)
    return len(remaining_capacities)


def brute_force_min_bins(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    placements = [
        (*loads[:i], load + first, *loads[i + 1 :])
        for i, load in enumerate(loads)
        if load + first <= capacity
    ]
    return min(
        brute_force_min_bins(rest, capacity, placement)
        for placement in [*placements, (*loads, first)]
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_word_encoder_matches_reference_tokenizer(encoder, texts):
    slices = encoder.encode(
        [pa.array(texts)[start : start + 2] for start in range(0, len(texts), 2)]
    )
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        part.tolist()
        for ids, offsets in slices
        for part in np.split(ids, offsets[1:-1])
    ] == expected


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), min_size=20).map(
        "".join
    ),
    st.integers(1, 12),
)
def test_token_ids_are_independent_of_window_size(encoder, text, window_chars):
    with patch.object(tokenizing, "WINDOW_CHARS", window_chars):
        actual = np.concatenate([*encoder._encode_by_windows(text)])
    assert (
        actual.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_long_text_without_spaces_is_tokenized_in_windows(encoder):
    text = "漢字の文。\n1.5,x2/" * 10_000
    with patch.object(encoder, "tokenizer", wraps=encoder.tokenizer) as tokenizer_spy:
        [(ids, _)] = encoder.encode([pa.array([text])])
    assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert (
        max(len(call.args[0]) for call in tokenizer_spy.encode.call_args_list)
        < 2 * tokenizing.WINDOW_CHARS
    )


def test_documents_round_trip_through_packed_sequences(
    odd_docs, tokenizer_path, monkeypatch
):
    monkeypatch.setattr(tokenizing, "BATCH_BYTES", 20_000)
    monkeypatch.setattr(tokenizing, "SLICE_BYTES", 2000)
    packed_df = pack_pieces(
        tokenize_documents(odd_docs, tokenizer_path, 300),
        300,
        SearchConfig(pool_pieces=40),
    )
    pieces = collect_rows(packed_df)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert validate_and_count_sequences(pieces, 300) == len(sequences)
    actual = Counter(
        (
            doc_id,
            piece_index,
            start,
            length,
            sequences[sequence_id][4 * offset : 4 * (offset + length)],
        )
        for doc_id, piece_index, start, length, _, sequence_id, offset in map(
            dict.values, pieces
        )
    )
    assert actual == Counter(expected_pieces(tokenizer_path, EDGE_CASE_ROWS, 300))


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=8))
def test_island_bin_count_is_between_optimum_and_best_fit(lengths):
    island = Island(np.sort(lengths)[::-1], 20, np.random.default_rng(0))
    loads = island.fills(island.evolve([], size=4, n_children=20)[0])
    assert loads.sum() == sum(lengths) and 0 < loads.min() <= loads.max() <= 20
    assert (
        island.fewest_bins()
        <= brute_force_min_bins(lengths, 20)
        <= loads.size
        <= best_fit_decreasing(lengths, 20)
    )


def test_genetic_search_at_least_halves_best_fit_waste_on_triplets(spark):
    rng = np.random.default_rng(2)
    first_lengths = rng.integers(380, 490, 60)
    second_lengths = rng.integers(250, (1000 - first_lengths) // 2)
    lengths = np.concatenate(
        [first_lengths, second_lengths, 1000 - first_lengths - second_lengths]
    ).tolist()
    pieces_df = spark.createDataFrame(
        [(n, "old", "own") for n in lengths], "length int, offset string, row string"
    )
    packed = collect_rows(pack_pieces(pieces_df, 1000))
    assert {piece["row"] for piece in packed} == {"own"} and len(packed) == len(lengths)
    assert (
        validate_and_count_sequences(packed, 1000) - 60
        <= (best_fit_decreasing(lengths, 1000) - 60) / 2
    )


def test_best_packing_migrates_to_next_island_in_ring():
    initial_population = pa.table(
        {"pool": [7], "island": [2], "lengths": [[5, 4, 4, 3, 2, 2]], "packing": [None]}
    )
    *population, migrant = packing._make_epoch_fn(10, SearchConfig(islands=3), 0)(
        initial_population
    ).to_pylist()
    assert {row["island"] for row in population} == {2} and migrant["island"] == 0
    assert migrant["cost"] == min(row["cost"] for row in population)


def test_empty_and_invalid_inputs(spark, no_docs, tokenizer_path):
    assert pack_pieces(tokenize_documents(no_docs, tokenizer_path)).collect() == []
    with pytest.raises(ValueError, match="3 pieces have no length from 1 to 8"):
        pack_pieces(spark.createDataFrame([(8,), (9,), (0,), (None,)], "length int"), 8)
    with pytest.raises(ValueError, match="byte-level BPE"):
        tokenize_documents(no_docs, queries.resolve_tokenizer_path("word_bpe_49k.json"))


def test_query_packs_all_tokens_with_low_waste(spark, sample_dir, tokenizer_path):
    rows = [
        (row["doc_id"], row["text"]) for row in read_raw_rows(sample_dir, "documents")
    ]
    expected = sorted(
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(tokenizer_path, rows, 2048)
    )
    pieces = collect_rows(queries.packed_pieces(spark, sample_dir))
    assert sorted(tuple(piece.values())[:5] for piece in pieces) == expected
    assert validate_and_count_sequences(pieces, 2048) <= 1.005 * math.ceil(
        sum(piece[3] for piece in expected) / 2048
    )
