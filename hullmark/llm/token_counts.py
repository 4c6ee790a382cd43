"""Count tokens with a unigram model, scoring each distinct prefix once.

The best segmentation of a prefix does not depend on what follows it. The distinct words of a batch are therefore
inserted into a trie whose nodes store the Viterbi forward score, and each word's count is read from its terminal node.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from hullmark.llm.batches import split_ranges_by_weight, split_batches_by_bytes
from hullmark.llm.columns import select_id_and_text

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0
BATCH_BYTES = 32 * 1024 * 1024
TRIE_BYTES = 256 * 1024

_CHAIN_END = -1


def read_piece_scores(model_path: str) -> dict[str, float]:
    """Read the log probability of each piece from a SentencePiece model.

    Unigram models store log probabilities. BPE models store only integer ranks, which are converted using Zipf's law;
    token counts then reflect the best segmentation into their pieces, which can differ from the result of BPE merges.
    """
    model = SentencePieceProcessor(model_file=model_path)
    ids = [
        i
        for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]
    scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    ranked_pieces = sorted(scores, key=scores.get, reverse=True)
    return {
        piece: -math.log(rank * harmonic_sum)
        for rank, piece in enumerate(ranked_pieces, 1)
    }


def count_tokens(docs: DataFrame, piece_scores: Mapping[str, float]) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_words``, with the ``n_tokens`` and ``log_prob`` of its best segmentation.

    Pre-tokens are words prefixed with ``WORD_START``. An out-of-vocabulary character falls back to one token per
    UTF-8 byte and scores ``UNKNOWN_PENALTY`` below the rarest piece. Only the vocabulary is broadcast, and nothing is
    shuffled: joining every word occurrence to one global trie would shuffle more bytes than the corpus contains.

    Null or blank text counts as zero. Texts and words are never truncated. Duplicate rows and null ids pass through,
    other columns are ignored, and empty input returns an empty result.
    """
    suffix_scores = {
        piece[start:]: -math.inf
        for piece in piece_scores
        for start in range(1, len(piece))
    }
    model = docs.sparkSession.sparkContext.broadcast(suffix_scores | dict(piece_scores))
    count = partial(
        _count_batches,
        endings=model,
        unknown_score=min(piece_scores.values()) - UNKNOWN_PENALTY,
    )
    return select_id_and_text(docs).mapInArrow(
        count, "doc_id bigint, n_words bigint, n_tokens bigint, log_prob double"
    )


class ScoredTrie:
    """A trie that stores the score and token count of each prefix's best segmentation in ``scores`` and ``counts``.

    ``endings`` maps each piece to its score, and every other suffix of a piece to negative infinity. The nodes added
    for a word form a chain with consecutive ids, so ``branches`` stores only the edge into each chain. Within a
    chain, the code point ``onward[n]`` leads from node ``n`` to ``n + 1``. Each node takes 20 bytes in flat arrays.
    """

    def __init__(self, endings: Mapping[str, float], unknown_score: float):
        self.endings = endings
        self.unknown_score = unknown_score
        self.branches: dict[tuple[int, str], int] = {}
        self.onward = array("i", [_CHAIN_END])
        self.scores = array("d", [0])
        self.counts = array("q", [0])

    def insert(self, word: str) -> int:
        """Insert ``word``, score any new nodes, and return its terminal node."""
        path = self._descend(word)
        if suffix := word[len(path) - 1 :]:
            self.branches[path[-1], suffix[0]] = len(self.onward)
            self.onward.extend(map(ord, suffix[1:]))
            self.onward.append(_CHAIN_END)
            self._score_chain(word, path)
        return path[-1]

    def _descend(self, word: str) -> array:
        """Return the path of nodes from the root to the longest prefix of ``word`` in the trie."""
        path, node = array("i", [0]), 0
        for character in word:
            node = (
                node + 1
                if self.onward[node] == ord(character)
                else self.branches.get((node, character))
            )
            if node is None:
                break
            path.append(node)
        return path

    def _score_chain(self, word: str, path: array) -> None:
        """Extend ``path`` to the end of ``word``, scoring each new node from the ancestors at which a piece starts."""
        scores = self.scores
        counts = self.counts
        get_score = self.endings.get
        for end in range(len(path), len(word) + 1):
            best_score, best_start = -math.inf, 0
            for start in range(end - 1, -1, -1):
                if (score := get_score(word[start:end])) is None:
                    break
                if (score := score + scores[path[start]]) >= best_score:
                    best_score, best_start = score, start
            count = counts[path[best_start]] + 1
            if (fallback_score := scores[path[-1]] + self.unknown_score) > best_score:
                best_score = fallback_score
                count = counts[path[-1]] + len(word[end - 1].encode())
            path.append(len(scores))
            scores.append(best_score)
            counts.append(count)


def _score_words(
    words: pa.Array, endings: Mapping[str, float], unknown_score: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return token counts and scores for distinct words. Sorting preserves prefix sharing when using small tries."""
    counts = np.zeros(len(words), np.int64)
    scores = np.zeros(len(words))
    lengths = pc.binary_length(words).to_numpy()
    order = pc.sort_indices(words).to_numpy()
    order = order[lengths[order] > 0]
    for start, stop in split_ranges_by_weight(lengths[order], TRIE_BYTES):
        trie, indices = ScoredTrie(endings, unknown_score), order[start:stop]
        terminals = [
            trie.insert(WORD_START + word)
            for word in words.take(indices).to_numpy(zero_copy_only=False)
        ]
        counts[indices], scores[indices] = np.take(trie.counts, terminals), np.take(
            trie.scores, terminals
        )
    return counts, scores


def _count_batches(
    batches: Iterator[pa.RecordBatch], endings: Broadcast, unknown_score: float
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, BATCH_BYTES):
        words = pc.ascii_split_whitespace(batch["text"])
        # Empty text still splits into one empty item, so no row has an empty range in reduceat.
        row_offsets, words = (
            words.offsets.to_numpy()[:-1],
            words.flatten().dictionary_encode(),
        )
        counts, scores = _score_words(words.dictionary, endings.value, unknown_score)
        stats = {"n_words": np.sign(counts), "n_tokens": counts, "log_prob": scores}
        sums = {
            name: np.add.reduceat(values[words.indices.to_numpy()], row_offsets)
            for name, values in stats.items()
        }
        yield pa.record_batch({"doc_id": batch["doc_id"], **sums})
