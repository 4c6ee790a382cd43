"""Tokenize documents and split their token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from hullmark.llm.batches import concat_aranges, split_batches_by_bytes
from hullmark.llm.columns import select_id_and_text

BATCH_BYTES = 8 * 1024 * 1024
SLICE_BYTES = 512 * 1024
WINDOW_CHARS = 16 * 1024

_WORD_BATCH_SIZE = 16 * 1024

# The byte-level BPE pre-tokenization regex, and the bytes that map to themselves in its vocabulary files.
_PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Short Latin, Greek or Cyrillic words, whose characters are classified the same way in every Unicode version.
_PLAIN_WORD_PATTERN = r"^[ \n][!-~\x{C0}-\x{24F}\x{391}-\x{4FF}]{1,48}$"


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str, max_length: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize documents into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``end_id`` is appended to each document. Documents with more than ``max_length`` ids are split into pieces, and
    only the first may be shorter than that. ``ids`` holds little-endian unsigned 32-bit integers. The tokenizer is a
    byte-level BPE file from the ``tokenizers`` library. The driver reads and broadcasts it, so executors need no copy.

    Null or empty text produces only ``end_id``, and long text is never truncated. Duplicate rows and null ids pass
    through, other columns are ignored, and empty input returns an empty result.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    model = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, _load_merge_ranks(json.loads(tokenizer_json)))
    )
    encode = partial(
        _tokenize_batches, model=model, max_length=max_length, end_id=end_id
    )
    return select_id_and_text(docs).mapInArrow(
        encode, "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    )


def _load_merge_ranks(config: dict) -> dict[bytes, int]:
    """Validate that the tokenizer supports word-by-word encoding, and return a mapping of token bytes to ids."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("BPE", "ByteLevel", True)
        or any(
            [
                pre_tokenizer["add_prefix_space"],
                *(config[step] for step in ("normalizer", "truncation", "padding")),
            ]
        )
        or any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
        or any(token["content"].split() != [token["content"]] for token in added_tokens)
        or (
            ranks := [
                model["vocab"]["".join(pair).replace(" ", "")]
                for pair in model["merges"]
            ]
        )
        != sorted(ranks)
    ):
        raise ValueError(
            "the tokenizer must be a plain byte-level BPE whose ids follow the order of its merges"
        )
    remapped_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    byte_decoder = dict(enumerate(remapped_bytes, 256))
    ordinary_tokens = model["vocab"].keys() - {
        token["content"] for token in added_tokens
    }
    return {
        text.translate(byte_decoder).encode("latin1"): model["vocab"][text]
        for text in ordinary_tokens
    }


class _WordEncoder:
    """Produces the same ids as the tokenizer, much faster, by encoding each distinct word in a batch once.

    Plain words use ``tiktoken``, loaded with the same vocabulary. All others fall back to the original tokenizer.
    """

    def __init__(self, tokenizer_json: str, ranks: dict[bytes, int]):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # No special tokens are added, so a post-processor would only trim the offsets used to start the next window.
        self.tokenizer.post_processor = None
        self.added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self.merger = tiktoken.Encoding(
            "words",
            pat_str=_PRE_TOKEN_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self.token_bytes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        self.token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(
        self, slices: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flattened token ids and per-text offsets for each slice. The last offset is the total id count.

        The slices share one word dictionary. Larger intermediates are held in memory for one slice at a time.
        """
        words, word_offsets = zip(*map(_split_words, slices))
        word_counts = list(map(len, words))
        # Append an empty word so the dictionary exists even if no text contains a word.
        words = pa.chunked_array([*words, [""]]).dictionary_encode()
        distinct = words.chunk(0).dictionary
        word_indices = pa.chunked_array(chunk.indices for chunk in words.chunks)
        word_batches = (
            distinct.slice(start, _WORD_BATCH_SIZE)
            for start in range(0, len(distinct), _WORD_BATCH_SIZE)
        )
        ids_by_word = pa.concat_arrays(map(self._encode_words, word_batches))
        for start, count, offsets in zip(
            accumulate(word_counts, initial=0), word_counts, word_offsets
        ):
            encoded = ids_by_word.take(
                word_indices.slice(start, count).combine_chunks()
            )
            yield encoded.values.to_numpy(), encoded.offsets.to_numpy()[offsets].astype(
                np.int64
            )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        for token in self.added_tokens:
            is_plain = pc.and_not(is_plain, pc.match_substring(words, token))
        data, offsets = _get_bytes_and_offsets(words.filter(is_plain))
        ids = np.array(self.merger.encode_ordinary(data.tobytes().decode()), np.uint32)
        plain = pa.ListArray.from_arrays(
            np.searchsorted(np.cumsum(self.token_bytes[ids]), offsets, side="right"),
            ids,
        )
        fallback_words = words.filter(pc.invert(is_plain)).to_pylist()
        fallback = pa.array(
            (
                np.concatenate([*self._encode_by_windows(word)])
                for word in fallback_words
            ),
            plain.type,
        )
        return pa.concat_arrays([fallback, plain]).take(
            pc.rank(is_plain, tiebreaker="first").to_numpy() - 1
        )

    def _encode_by_windows(self, word: str) -> Iterator[np.ndarray]:
        """Encode a word, which may be an entire text without spaces, in windows of about ``WINDOW_CHARS`` characters.

        The tokenizer uses hundreds of bytes of memory per input byte. A pre-token boundary depends on at most the next
        two characters and any added token that starts there. Ids are therefore final up to the pre-token that reaches
        this lookahead margin, where the next window starts. The window grows if a single pre-token fills it.
        """
        margin = max(map(len, self.added_tokens), default=0) + 2
        start, width = 0, WINDOW_CHARS
        while start + width + margin < len(word):
            window = self.tokenizer.encode(
                word[start : start + width + margin], add_special_tokens=False
            )
            if boundary_word_index := window.char_to_word(width):
                yield np.array(
                    window.ids[: window.word_to_tokens(boundary_word_index)[0]],
                    np.uint32,
                )
                start = start + window.word_to_chars(boundary_word_index)[0]
                width = WINDOW_CHARS
            else:
                width *= 4
        yield np.array(
            self.tokenizer.encode(word[start:], add_special_tokens=False).ids, np.uint32
        )


def _get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space or line feed that follows a visible one- or two-byte character.

    No pre-token spans or looks ahead across these boundaries. Returns the words and each text's offset into them,
    followed by the total word count.
    """
    data, text_offsets = _get_bytes_and_offsets(texts)
    is_boundary = np.zeros(data.size + 1, bool)
    is_boundary[1:] = (data > 0x20) & (data < 0x7F)
    is_boundary[2:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary[:-1] &= (data == 0x20) | (data == 0x0A)
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    words = pa.StringArray.from_buffers(
        offsets.size - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )
    return words, np.searchsorted(offsets, text_offsets)


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], model: Broadcast, max_length: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in split_batches_by_bytes(batches, BATCH_BYTES):
        encoder, slices = encoder or _WordEncoder(*model.value), list(
            split_batches_by_bytes([batch], SLICE_BYTES)
        )
        for docs, (ids, offsets) in zip(
            slices, encoder.encode([docs["text"] for docs in slices]), strict=True
        ):
            yield _split_into_pieces(
                docs["doc_id"],
                np.insert(ids, offsets[1:], end_id),
                np.diff(offsets) + 1,
                max_length,
            )
        pa.default_memory_pool().release_unused()


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    n_pieces = -(-doc_lengths // max_length)
    row = np.repeat(np.arange(doc_lengths.size), n_pieces)
    piece = concat_aranges(n_pieces)
    end = doc_lengths[row] - (n_pieces[row] - 1 - piece) * max_length
    length = np.minimum(end, max_length)
    offsets = (np.concatenate([[0], np.cumsum(length)]) * ids.itemsize).astype(np.int32)
    blobs = pa.Array.from_buffers(
        pa.binary(),
        row.size,
        [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))],
    )
    columns = [doc_ids.take(row), piece.astype(np.int32), end - length, length, blobs]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])
