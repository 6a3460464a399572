"""Token counting for a unigram vocabulary, using Viterbi search without materializing tokens.

Follows Kudo, "Subword Regularization", ACL 2018: text is segmented into the pieces with the
highest total score. An Aho-Corasick automaton finds every matching piece, and each position stores
only the best score and token count of its prefix, so no backtracking is needed.
"""

import math
from collections.abc import Mapping
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from rillstat.llm.batches import Parts, map_texts, broadcast_model
from rillstat.session import register_pickle_by_value

register_pickle_by_value(__name__)

SPACE_MARKER = "▁"
# Unigram tokenizers score an out-of-vocabulary character this far below their lowest-scoring piece.
UNKNOWN_PENALTY = 10.0
_WORD_CACHE_SIZE = 600_000
_MAX_CACHED_WORD_LENGTH = 32


class UnigramCounter:
    """Counts tokens using ``scores``, a mapping from each matchable piece to its score.

    Follows standard unigram tokenizer rules. Ties at a position go to the path with the longest last
    piece. An out-of-vocabulary character may be treated as unknown: one token per UTF-8 byte with
    ``byte_fallback``, otherwise one token per run of unknown characters. Scores are summed in
    double precision, as in the ``tokenizers`` library. Without a ``normalizer``, the only
    preprocessing is adding a leading space.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        byte_fallback: bool,
        normalizer: SentencePieceProcessor | None = None,
    ):
        self._byte_fallback = byte_fallback
        self._normalizer = normalizer
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._within_words = SPACE_MARKER in scores and not any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in scores
        )
        self._alphabet = frozenset(piece for piece in scores if len(piece) == 1)
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score, 1))
        self._pieces.make_automaton()
        self._remembered: dict[str, int] = {}

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramCounter":
        """Load the pieces, scores and normalizer from a SentencePiece model, excluding control pieces.

        Other model types are also read as a unigram vocabulary, so counts may differ from the model's own.
        """
        model = SentencePieceProcessor(model_proto=Path(path).read_bytes())
        ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in ids
            if not any(check(i) for check in reserved_checks)
        }
        return cls(scores, any(map(model.is_byte, ids)), model)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. Counts are cached per word unless tokens can span words."""
        normalized = pa.array(
            [self._normalize(text.as_py()) for text in texts], pa.large_string()
        )
        words = (
            Parts.at_spaces(normalized)
            if self._within_words
            else Parts.of(normalized, np.arange(len(normalized) + 1))
        )
        get_cached = self._remembered.get
        return words.total(
            np.array(
                [get_cached(word) or self._count_new(word) for word in words.strings()],
                np.int64,
            )
        )

    def _normalize(self, text: str) -> str:
        normalized = (
            self._normalizer.normalize(text)
            if self._normalizer
            else text and f" {text}"
        )
        return normalized.replace(SPACE_MARKER, " ")

    def _count_new(self, word: str) -> int:
        count = self._viterbi(word.replace(" ", SPACE_MARKER))
        if (
            len(word) <= _MAX_CACHED_WORD_LENGTH
            and len(self._remembered) < _WORD_CACHE_SIZE
        ):
            self._remembered[word] = count
        return count

    def _viterbi(self, word: str) -> int:
        """Count tokens on the best path. Matches are ordered by end, then longest first, so ties keep the longest."""
        matches = self._pieces.iter(word)
        if not self._alphabet.issuperset(word):
            unknown_matches = [
                (
                    index,
                    (
                        1,
                        self._unknown_score,
                        len(char.encode()) if self._byte_fallback else 0,
                    ),
                )
                for index, char in enumerate(word)
                if char not in self._alphabet
            ]
            matches = sorted([*matches, *unknown_matches], key=lambda match: match[0])
        # Entry i covers the prefix ending at character i. The last entry (index -1) is the empty prefix.
        best_scores = [-math.inf] * len(word) + [0.0]
        counts = [0] * len(best_scores)
        ends_with_known = [True] * len(best_scores)
        for end, (length, score, n_tokens) in matches:
            score += best_scores[end - length]
            if score > best_scores[end]:
                best_scores[end] = score
                counts[end] = counts[end - length] + (
                    n_tokens or ends_with_known[end - 1]
                )
                ends_with_known[end] = n_tokens > 0
        return counts[len(word) - 1]


def count_tokens(docs: DataFrame, counter: UnigramCounter) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for each row, without truncating text or shuffling.

    Null or empty text has 0 tokens. See ``UnigramCounter`` for tie-breaking rules. Null and duplicate
    IDs pass through, and empty input returns an empty result.
    """
    broadcast_counter = broadcast_model(docs.sparkSession, counter)
    return map_texts(
        docs,
        lambda texts: {"n_tokens": broadcast_counter.value.count(texts)},
        "n_tokens long",
    )
