"""Tokenizers that expose each token's bytes, so that their outputs can be aligned."""

from __future__ import annotations

import json
import os
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from ledgersieve.llm.tasks import split_bytes, decode_utf8

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Bytes that a byte-level vocabulary maps to themselves. The rest map to code points from 256 up.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# UTF-8 leading bytes that can never start a whitespace character.
_IS_WORD_START_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_MAX_REMEMBERED_BYTES = 1 << 23


class Vocabulary(ABC):
    """A tokenizer file that is read on the driver and loaded lazily in each task."""

    def __init__(self, path: str | os.PathLike):
        self._file = Path(path).read_bytes()

    def __getstate__(self) -> dict:
        return {"_file": self._file}

    @staticmethod
    def at(path: str | os.PathLike) -> Vocabulary:
        """Load a ``.json`` file as a byte-level vocabulary and any other file as SentencePiece."""
        return (
            ByteLevelVocabulary(path)
            if Path(path).suffix == ".json"
            else PieceVocabulary(path)
        )

    @property
    @abstractmethod
    def spellings(self) -> pa.BinaryArray:
        """The bytes of each token, indexed by token id."""

    @property
    @abstractmethod
    def is_wordwise(self) -> bool:
        """Whether a word and its leading space get the same tokens regardless of context."""

    @abstractmethod
    def encode(self, texts: list[str]) -> list[list[int]]:
        """Encode space-prefixed texts to token ids, treating special tokens as plain text."""


class ByteLevelVocabulary(Vocabulary):
    """A byte-level tokenizer in the JSON format of the ``tokenizers`` library."""

    @cached_property
    def spellings(self) -> pa.BinaryArray:
        remapped_bytes = sorted(set(range(256)).difference(_VISIBLE_BYTES))
        to_latin1 = dict(enumerate(remapped_bytes, start=256))
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        latin1_tokens = ((token or "").translate(to_latin1) for token in tokens)
        return pa.array([token.encode("latin-1", "replace") for token in latin1_tokens])

    @cached_property
    def is_wordwise(self) -> bool:
        config = json.loads(self._file)
        pre_tokenizer = config["pre_tokenizer"] or {}
        splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        has_custom_tokens = not all(
            token["special"] for token in config["added_tokens"]
        )
        return splits_words and not has_custom_tokens and config["normalizer"] is None

    def encode(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self._file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer


class PieceVocabulary(Vocabulary):
    """A SentencePiece model that prepends a space to each text."""

    @cached_property
    def spellings(self) -> pa.BinaryArray:
        def get_token_bytes(token_id: int) -> bytes:
            piece = self._model.id_to_piece(token_id)
            if self._model.is_byte(token_id):
                return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
            return piece.replace(_SPACE_MARK, " ").encode()

        return pa.array(map(get_token_bytes, range(len(self._model))), pa.binary())

    @cached_property
    def is_wordwise(self) -> bool:
        return not any(
            b" " in piece.lstrip(b" ") for piece in self.spellings.to_pylist()
        )

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode([text[1:] for text in texts], num_threads=1)

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._file)


class JointEncoder:
    """Encodes texts with several vocabularies, caching each distinct word's ids within a task."""

    def __init__(self, vocabularies: Sequence[Vocabulary]):
        self._vocabularies = vocabularies
        self._forget()

    def encode(self, texts: pa.Array) -> list[pa.ListArray]:
        """Prefix each text with a space and return its token ids, as one array per vocabulary.

        A text gets no ids in any array if it is empty or any vocabulary fails to round-trip it.
        """
        words, text_offsets = self._words(texts)
        dict_encoded = words.dictionary_encode()
        cache_indices = self._places(dict_encoded.dictionary).take(dict_encoded.indices)
        word_ids = [ids.take(cache_indices) for ids in self._ids]

        is_lossless = np.logical_and.reduce(
            [np.asarray(ids.is_valid()) for ids in word_ids]
        )
        has_tokens = np.logical_and.reduceat(is_lossless, text_offsets[:-1])
        has_tokens &= pc.binary_length(texts).to_numpy() > 0
        word_mask = has_tokens.repeat(np.diff(text_offsets))
        text_offsets = np.cumsum([0, *np.diff(text_offsets) * has_tokens])
        word_ids = (
            word_ids
            if has_tokens.all()
            else [ids.filter(word_mask) for ids in word_ids]
        )
        return [
            pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)
            for ids in word_ids
        ]

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split the space-prefixed texts into segments that can be encoded independently.

        Returns the segments and each text's offset into them.
        """
        buffer = np.frombuffer(b" ".join([b"", *texts.to_pylist()]), np.uint8)
        text_bounds = np.cumsum([0, *pc.binary_length(texts).to_numpy() + 1])
        is_boundary = np.zeros(len(buffer) + 1, bool)
        if all(vocabulary.is_wordwise for vocabulary in self._vocabularies):
            is_space = buffer == ord(" ")
            is_boundary[1:-2] = (
                ~is_space[:-2] & is_space[1:-1] & _IS_WORD_START_BYTE[buffer[2:]]
            )
        is_boundary[text_bounds] = True
        split_offsets = np.flatnonzero(is_boundary)
        return split_bytes(buffer, split_offsets), np.searchsorted(
            split_offsets, text_bounds
        )

    def _places(self, distinct_words: pa.Array) -> pa.Array:
        """Return each word's cache index, encoding and caching any words that are missing."""
        if self._remembered_bytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        cache_indices = pc.index_in(distinct_words, self._known)
        new_words = distinct_words.filter(cache_indices.is_null())
        new_indices = np.arange(len(new_words), dtype=np.int32) + len(self._known)
        self._remembered_bytes += pc.sum(
            pc.binary_length(new_words), min_count=0
        ).as_py()
        self._known = pa.concat_arrays([self._known, new_words])
        self._ids = [
            pa.concat_arrays([ids, _encode_lossless(vocabulary, new_words)])
            for vocabulary, ids in zip(self._vocabularies, self._ids)
        ]
        return pc.replace_with_mask(cache_indices, cache_indices.is_null(), new_indices)

    def _forget(self) -> None:
        self._known, self._remembered_bytes = pa.array([], pa.large_binary()), 0
        self._ids = [pa.array([], pa.list_(pa.int32())) for _ in self._vocabularies]


def _encode_lossless(vocabulary: Vocabulary, words: pa.Array) -> pa.ListArray:
    """Return each word's token ids, or null if they do not decode back to the same bytes."""
    ids = pa.array(vocabulary.encode(decode_utf8(words)), pa.list_(pa.int32()))
    tokens = pa.ListArray.from_arrays(
        ids.offsets, vocabulary.spellings.take(ids.values)
    )
    is_lossy = pc.not_equal(pc.binary_join(tokens, b""), words)
    return pa.ListArray.from_arrays(ids.offsets, ids.values, mask=is_lossy)
