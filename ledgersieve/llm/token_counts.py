"""Count the tokens a unigram tokenizer produces for each text, without materializing them.

An Aho-Corasick automaton finds every vocabulary piece that ends at each character. The Viterbi
recurrence then tracks the best score and its token count, so no lattice or backtracking is needed.
No shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from functools import partial
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from ledgersieve.llm.tasks import (
    WordCache,
    decode_utf8,
    encode_utf8,
    with_arrow_columns,
)

# Unigram tokenizers score an unknown character this far below their lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
# SentencePiece encodes a space as U+2581.
_WORD = re.compile("▁*+[^▁]+|▁+")


def count_tokens(
    documents: DataFrame, vocabulary: Unigrams, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``: the token count of the full text, excluding BOS and EOS tokens.

    Null and empty texts have zero tokens. Every row is counted, including duplicates, and only
    ``text_col`` is read. See ``Unigrams`` for tie-breaking and unknown characters.
    """
    count_batch = partial(
        _count_batch_tokens, vocabulary, WordCache(vocabulary.count_words)
    )
    return with_arrow_columns(
        documents, "n_tokens long", count_batch, encode_utf8(text_col)
    )


class Unigrams:
    """A unigram vocabulary that follows the rules of the ``tokenizers`` library's Unigram model.

    Scores are summed in double precision. If two segmentations ending at the same character have
    equal scores, the one with the longer last piece is chosen.

    Args:
        scores: The score of each piece, such as its log probability.
        byte_fallback: Whether an unknown character counts as one token per UTF-8 byte. Otherwise a
            run of unknown characters counts as one token.
        normalizer: A SentencePiece model whose normalization is applied first.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        byte_fallback: bool = False,
        normalizer: SentencePieceProcessor | None = None,
    ):
        if not scores:
            raise ValueError("The vocabulary has no pieces")
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._within_words = (
            all(_WORD.fullmatch(piece) for piece in scores) and "▁" in scores
        )
        self._byte_fallback = byte_fallback
        self._normalizer = normalizer

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> Unigrams:
        """Load the pieces, scores and normalization from a SentencePiece model file.

        BPE models can also be loaded, but the counts then reflect the highest-scoring segmentation
        rather than the one the BPE merges produce.
        """
        model = SentencePieceProcessor(model_file=str(path))
        piece_ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in piece_ids
            if not any(check(piece_id) for check in reserved_checks)
        }
        return cls(scores, any(map(model.is_byte, piece_ids)), model)

    def words(self, text: str) -> list[str]:
        """Normalize the text and split it into words, provided no piece can span word boundaries."""
        if self._normalizer is not None:
            text = self._normalizer.normalize(text)
        return _WORD.findall(text) if self._within_words else [text]

    def count_words(self, words: Iterable[str]) -> dict[str, int]:
        return {word: self._count(word) for word in words}

    def _count(self, word: str) -> int:
        # Matches are ordered by end position, longest first, so ties keep the longer piece.
        matches = self._automaton.iter(word)
        if not self._characters.issuperset(word):
            unknown_matches = [
                (i, (1, None))
                for i, char in enumerate(word)
                if char not in self._characters
            ]
            matches = sorted([*matches, *unknown_matches], key=lambda match: match[0])
        best_scores = [0.0] + [float("-inf")] * len(word)
        counts = [0] * len(best_scores)
        unknown_run_end = None
        for last_index, (length, score) in matches:
            end = last_index + 1
            start = end - length
            if score is not None:
                if (path_score := best_scores[start] + score) > best_scores[end]:
                    best_scores[end], counts[end] = path_score, counts[start] + 1
            elif (path_score := best_scores[start] + self._unknown_score) > best_scores[
                end
            ]:
                num_tokens = (
                    len(word[last_index].encode())
                    if self._byte_fallback
                    else start != unknown_run_end
                )
                best_scores[end], counts[end], unknown_run_end = (
                    path_score,
                    counts[start] + num_tokens,
                    end,
                )
        return counts[-1]


def _count_batch_tokens(
    vocabulary: Unigrams, memo: WordCache, texts: pa.Array
) -> list[list[int]]:
    word_lists = [vocabulary.words(text) for text in decode_utf8(texts)]
    get_token_count = memo.covering(word_lists).__getitem__
    return [[sum(map(get_token_count, words)) for words in word_lists]]
