"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizers`` JSON file.

Removing the last token of an encoding yields the encoding of the remaining text. A word's encoding
can therefore be reconstructed from the last token of each prefix, which depends only on that
prefix. Each task inserts its distinct words into a trie and computes that token once per node in a
depth-first traversal. No shuffle is required.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from functools import partial
from itertools import pairwise
from pathlib import Path
from string import ascii_letters, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgersieve.functions.literals import quoted
from ledgersieve.llm.tasks import (
    WordCache,
    decode_utf8,
    encode_utf8,
    with_arrow_columns,
)

_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Flags the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IS_MULTIBYTE_SPACE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])
# Word terminator in the trie. Safe because byte-level vocabularies map spaces to another character.
_END_OF_WORD = " "
_NO_MERGE_RANK = 1 << 62
_MAX_CACHED_PAIRS = 500_000


def encode(
    documents: DataFrame, tokenizer: BytePairTokenizer, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids`` for the full text, without truncation, padding or added tokens.

    A special token that appears literally in a text maps to its own id. Null and empty texts yield
    an empty array. Every row is encoded, including duplicates, and no other column is read.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [_unpack_int32_lists(tokenizer.encode_texts(texts))]

    return with_arrow_columns(
        documents, "token_ids array<int>", encode_batch, encode_utf8(text_col)
    )


def decode(
    df: DataFrame, tokenizer: BytePairTokenizer, ids_col: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text of the token ids, including special tokens.

    If the tokenizer file defines no decoder, tokens are joined with spaces. Null and unknown ids
    are skipped, and a null array decodes to an empty string.
    """
    return with_arrow_columns(
        df,
        "decoded string",
        partial(_decoded, tokenizer.spellings, tokenizer.separator),
        F.col(quoted(ids_col)).cast("array<int>"),
    )


def round_trip(
    documents: DataFrame, tokenizer: BytePairTokenizer, text_col: str = "text"
) -> DataFrame:
    """Run ``encode`` followed by ``decode`` in a single Python worker.

    Also adds ``token_bytes``: the ids packed as little-endian 32-bit integers, for training files.
    """

    def round_trip_batch(texts: pa.Array) -> list:
        packed = tokenizer.encode_texts(texts)
        ids = _unpack_int32_lists(packed)
        return [ids, packed, *_decoded(tokenizer.spellings, tokenizer.separator, ids)]

    schema = "token_ids array<int>, token_bytes binary, decoded string"
    return with_arrow_columns(
        documents, schema, round_trip_batch, encode_utf8(text_col)
    )


class BytePairTokenizer:
    """A byte-level BPE tokenizer, with or without an end-of-word suffix.

    Each distinct chunk is normalized and pre-tokenized by the ``tokenizers`` library, so results
    match the library for every Unicode character. Merging and decoding are implemented here.

    Raises:
        ValueError: If the file uses a feature that would make the ids differ from the library's.
    """

    def __init__(self, path: str | Path):
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        hf_tokenizer = Tokenizer.from_str(config_json)
        self._normalizer = hf_tokenizer.normalizer
        self._splitter = hf_tokenizer.pre_tokenizer
        model = config["model"]
        if model["type"] != "BPE" or "ByteLevel" not in json.dumps(
            config["pre_tokenizer"]
        ):
            raise ValueError("Only byte-level BPE tokenizers are supported")
        # Precompute a per-character translation table so that plain words need no library call.
        self._in_word = [
            "".join(self._words(f"{chr(code)}a"))[:-1] for code in range(256)
        ]
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._at_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._chunk_ends = _chunk_ends(self._special)
        self._memo = WordCache(self._encode_chunks)
        self._refuse_unsupported(config)
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = MergeTable(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )

        byte_decoder = _byte_alphabet() if config["decoder"] else None
        bytes_by_id = {
            token_id: (
                token.translate(byte_decoder).encode("latin-1")
                if byte_decoder
                else token.encode()
            )
            for token, token_id in model["vocab"].items()
            if token not in self._special
        } | {token_id: token.encode() for token, token_id in self._special.items()}
        self.spellings = pa.array(
            map(bytes_by_id.get, range(max(bytes_by_id) + 1)), pa.binary()
        )
        self.separator = b"" if byte_decoder else b" "

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Encode each UTF-8 text to token ids, packed as little-endian 32-bit integers."""
        chunks = self._chunked(texts)
        dict_encoded = chunks.values.dictionary_encode()
        distinct = decode_utf8(dict_encoded.dictionary)
        ids = pa.array(
            list(map(self._memo.covering([distinct]).get, distinct)), pa.binary()
        )
        ids_by_text = pa.ListArray.from_arrays(
            chunks.offsets, ids.take(dict_encoded.indices)
        )
        return pc.binary_join(ids_by_text, b"")

    def _chunked(self, texts: pa.Array) -> pa.ListArray:
        """Split each text at word boundaries into chunks that encode the same in any context."""
        joined = b"".join(texts.to_pylist())
        codes = np.frombuffer(b"  " + joined + b" ", np.uint8)
        second_last = codes[:-2]
        last = codes[1:-1]
        following = codes[2:]
        is_boundary = self._chunk_ends[last, following] & ~(
            _IS_MULTIBYTE_SPACE_BYTE[second_last] & (last >= 0x80)
        )
        text_offsets = np.cumsum([0, *pc.binary_length(texts).to_pylist()])
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(joined)]
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(chunk_offsets) - 1, buffers
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(chunk_offsets, text_offsets), chunks
        )

    def _encode_chunks(self, chunks: Iterable[str]) -> dict[str, bytes]:
        chunk_parts = {chunk: self._parts(chunk) for chunk in chunks}
        words = {
            part
            for parts in chunk_parts.values()
            for part in parts
            if isinstance(part, str)
        }
        ids = self._merges.encode_words(words)
        ids.update(
            (token_id, token_id.to_bytes(4, "little"))
            for token_id in self._special.values()
        )
        return {
            chunk: b"".join(map(ids.__getitem__, parts))
            for chunk, parts in chunk_parts.items()
        }

    def _parts(self, chunk: str) -> list[str | int]:
        """Split a chunk into words and special token ids, preserving their order."""
        if _PLAIN_WORD.fullmatch(chunk):
            return [chunk.translate(self._in_word)]
        parts = []
        for piece in self._at_special.split(chunk):
            parts += (
                [self._special[piece]] if piece in self._special else self._words(piece)
            )
        return parts

    def _words(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return [word for word, _ in self._splitter.pre_tokenize_str(text) if word]

    def _refuse_unsupported(self, config: dict) -> None:
        model = config["model"]
        suffixes = {"", model.get("end_of_word_suffix") or ""}
        sample_text = "One,\n\n twoÉclairs  3's.\r\n\tfour4 it's !\n"
        chunks = decode_utf8(self._chunked(pa.array([sample_text.encode()])).values)
        chunked_words = [word for chunk in chunks for word in self._parts(chunk)]
        checks = {
            "dropout": model.get("dropout"),
            "subword prefixes": model.get("continuing_subword_prefix"),
            "ignored merges": model.get("ignore_merges"),
            "its decoder": config["decoder"]
            and config["decoder"]["type"] != "ByteLevel",
            "how it cuts words": chunked_words != self._words(sample_text),
            "bytes without a token": any(
                chr(code) + suffix not in model["vocab"]
                for code in _byte_alphabet()
                for suffix in suffixes
            ),
            "added tokens that depend on their context": any(
                token[option]
                for token in config["added_tokens"]
                for option in ("normalized", "lstrip", "rstrip", "single_word")
            )
            or not all(re.fullmatch(r"[^\w\s]\S*", token) for token in self._special),
        }
        if errors := [reason for reason, failed in checks.items() if failed]:
            raise ValueError(
                f"The tokenizer is not supported because of {', '.join(errors)}"
            )


class MergeTable:
    """Ranked BPE merge rules, applied to words whose characters are all in the vocabulary.

    Args:
        vocabulary: Mapping from token to id.
        merges: Merge pairs, highest priority first. Each must follow the merges that produce its
            two parts.
        end_of_word_suffix: Suffix appended to the last symbol of a word.
    """

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: list[list[str]],
        end_of_word_suffix: str = "",
    ):
        self._word_end = end_of_word_suffix
        self._size = max(vocabulary.values()) + 1
        self._made_at = [-1] * self._size
        self._halves = {}
        self._ranks = {}
        self._verdicts = {}
        # A token can appear in an encoding only if its own text encodes to that single token.
        self._tokens = {
            t: n
            for t, n in vocabulary.items()
            if len(t.removesuffix(end_of_word_suffix)) == 1
        }
        used_tokens = set()
        for rank, (left, right) in enumerate(merges):
            merged = left + right
            pair_ids = (vocabulary[left], vocabulary[right])
            if (
                left in self._tokens
                and right in self._tokens
                and self._stay_apart(*pair_ids)
            ):
                if merged in used_tokens:
                    raise ValueError(
                        f"The token {merged!r} is merged before it is made"
                    )
                token_id = self._tokens[merged] = vocabulary[merged]
                self._made_at[token_id], self._halves[token_id] = rank, pair_ids
            self._ranks[pair_ids[0] * self._size + pair_ids[1]] = rank
            used_tokens.update((left, right))

    def encode_words(self, words: set[str]) -> dict[str, bytes]:
        """Encode each word to token ids, packed as little-endian 32-bit integers."""
        encodings = {}
        # Track the symbols from the root to the current node, and one state per prefix: the last
        # token of the prefix's encoding and the depth at which that token starts.
        path, states = [], [None]
        stack = [(0, *edge) for edge in _build_trie(words).items()]
        while stack:
            depth, symbol, node = stack.pop()
            del path[depth:], states[depth + 1 :]
            if isinstance(node, dict):
                path.append(symbol)
                states.append(self._state(path, states, depth + 1))
                stack += [(depth + 1, *edge) for edge in node.items()]
                continue
            word = node[:-1]
            for length in range(depth + 1, len(word)):
                states.append(self._state(word, states, length))
            state = self._state(word, states, len(word), self._word_end)
            ids = []
            while state:
                ids.append(state[0].to_bytes(4, "little"))
                state = states[state[1]]
            encodings[word] = b"".join(reversed(ids))
        return encodings

    def _state(
        self, symbols, states: list, depth: int, suffix: str = ""
    ) -> tuple[int, int]:
        """Return the id and start depth of the last token of the prefix ending at ``depth``.

        Exactly one of the tokens ending there is compatible with the encoding that precedes it.
        """
        while True:
            depth -= 1
            suffix = symbols[depth] + suffix
            token_id = self._tokens.get(suffix)
            if token_id is None:
                continue
            if depth == 0:
                return token_id, 0
            previous_id = states[depth][0]
            pair_key = previous_id * self._size + token_id
            is_compatible = self._verdicts.get(pair_key)
            if is_compatible is None:
                if len(self._verdicts) >= _MAX_CACHED_PAIRS:
                    self._verdicts.clear()
                is_compatible = self._verdicts[pair_key] = self._stay_apart(
                    previous_id, token_id
                )
            if is_compatible:
                return token_id, depth

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether the concatenated text of two tokens encodes back to the same pair.

        Undoes their merges in reverse rank order. The check fails if, at any step, the two tokens
        at the boundary have a merge that would have applied earlier. Ties go to the leftmost merge.
        """
        rank_limit = _NO_MERGE_RANK
        while self._ranks.get(left * self._size + right, _NO_MERGE_RANK) >= rank_limit:
            if self._made_at[left] > self._made_at[right]:
                rank_limit = self._made_at[left]
                left = self._halves[left][1]
            elif self._made_at[right] >= 0:
                rank_limit = self._made_at[right] + 1
                right = self._halves[right][0]
            else:
                return True
        return False


def _build_trie(words: set[str]) -> dict:
    """Build a trie of nested dicts keyed by symbol. Single-word branches collapse to that word."""
    root = {}
    for word in words:
        word += _END_OF_WORD
        node, depth = root, 0
        while (child := node.setdefault(word[depth], word)) is not word:
            if isinstance(child, str):
                child = node[word[depth]] = {child[depth + 1]: child}
            node, depth = child, depth + 1
    return root


def _byte_alphabet() -> dict[int, int]:
    """Map vocabulary code points to bytes. Printable bytes other than space map to themselves."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)).difference(printable))
    return dict(zip(printable, printable)) | dict(enumerate(remapped, 256))


def _chunk_ends(special_tokens: Iterable[str]) -> np.ndarray:
    """Build a lookup table of the byte pairs that form a chunk boundary.

    Chunks end before whitespace, and between a letter and a digit or punctuation from ``!`` to
    ``@``. Byte pairs that occur in a special token are never split.
    """
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[ord("!") :, list(whitespace.encode())] = True
    is_boundary[list(ascii_letters.encode()), ord("!") : ord("A")] = True
    for token in special_tokens:
        for pair in pairwise(token.encode()):
            is_boundary[pair] = False
    return is_boundary


def _unpack_int32_lists(packed: pa.Array) -> pa.Array:
    offsets = np.cumsum([0, *pc.binary_length(packed).to_pylist()]) // 4
    return pa.ListArray.from_arrays(
        offsets, np.frombuffer(b"".join(packed.to_pylist()), "<i4")
    )


def _decoded(spellings: pa.Array, separator: bytes, lists: pa.Array) -> list[list[str]]:
    ids = lists.flatten().fill_null(-1).to_numpy()
    tokens = spellings.take(pa.array(ids, mask=(ids < 0) | (ids >= len(spellings))))
    offsets = np.cumsum([0, *pc.list_value_length(lists).fill_null(0).to_pylist()])
    null_indices = np.flatnonzero(tokens.is_null().to_numpy(zero_copy_only=False))
    valid_tokens = pa.ListArray.from_arrays(
        offsets - np.searchsorted(null_indices, offsets), tokens.drop_null()
    )
    return [decode_utf8(pc.binary_join(valid_tokens, separator))]
