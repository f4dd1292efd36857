"""Per-file Bloom filters over keys and text n-grams. Built and probed on executors."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXT_INDEX_NAME = "text"

# Larger files are summarized in several parts to bound task memory.
_ROWS_PER_PART = 250_000
_BUFFER_FACTOR = 4
_BITS_PER_HASH = 16
# Keys get several hashes because, unlike n-grams, they have no neighbours to confirm a match.
_HASHES_PER_KEY = 3
# A file that contains a string also contains its prefix, so probing a few prefix n-grams suffices.
PROBED_BYTES = 48
_PROBES_PER_TEXT = 8
_TEXT_BATCH_SIZE = 20_000
_KEY_BATCH_SIZE = 20_000
# Number of probes that take about as long as reading and searching one row.
_PROBES_PER_ROW = 100
_IS_ALPHANUMERIC = np.isin(
    np.arange(256), list((string.ascii_letters + string.digits).encode())
)


def extract_ngrams(text: bytes) -> np.ndarray:
    """Return the distinct 1- to 3-byte n-grams and alphanumeric 8-grams, encoded as integers.

    A string contains every n-gram of its substrings. Short n-grams distinguish rare words, but any
    large file contains all short digit n-grams, so reference numbers need the 8-grams.
    """
    windows, is_alnum = _sliding_byte_windows(text)
    trigrams = _distinct([windows[:-2] & 0xFFFFFF])
    prefixes = np.append(trigrams, windows[-2:])
    return _distinct([prefixes & 0xFF, prefixes & 0xFFFF, trigrams, windows[is_alnum]])


def schema(keys: Iterable[str]) -> pa.Schema:
    key_summary_type = pa.struct(
        {"lowest": pa.int64(), "highest": pa.int64(), "bits": pa.binary()}
    )
    columns = {"file": pa.string(), "rows": pa.int64(), TEXT_INDEX_NAME: pa.binary()}
    return pa.schema(columns | dict.fromkeys(keys, key_summary_type))


def summed_up(
    keys: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one summary row per file part from ``file``, text and key columns in scan order."""
    for (file, _), chunks in groupby(_pieces(batches), key=lambda chunk: chunk[0]):
        row_count = 0
        ngrams = []
        key_values = {key: [] for key in keys}
        for _, rows in chunks:
            row_count += len(rows)
            ngrams.append(
                extract_ngrams(
                    b"\n".join(rows[TEXT_INDEX_NAME].drop_null().to_pylist())
                )
            )
            # Deduplicate only once the buffer has grown, or each batch would reprocess prior ones.
            if sum(map(len, ngrams)) > _BUFFER_FACTOR * len(ngrams[0]):
                ngrams = [_distinct(ngrams)]
            for key in keys:
                key_values[key].append(rows[key].drop_null().to_numpy())
        summary = {
            "file": file,
            "rows": row_count,
            TEXT_INDEX_NAME: _build_bloom_filter(_splitmix64(_distinct(ngrams))),
        }
        for key in keys:
            if len(distinct_values := _distinct(key_values[key])):
                bloom = _build_bloom_filter(_hash_keys(distinct_values).ravel())
                summary[key] = {
                    "lowest": distinct_values.min(),
                    "highest": distinct_values.max(),
                    "bits": bloom,
                }
        yield pa.RecordBatch.from_pylist([summary], schema(keys))


def gram_words(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build an n-gram Bloom filter of ``size`` words and yield the nonzero words with their index.

    The output columns are ``place`` (the index) and ``word``.
    """
    words = np.zeros(size, np.uint64)
    for batch in batches:
        ngrams = extract_ngrams(
            b"\n".join(batch[TEXT_INDEX_NAME].drop_null().to_pylist())
        )
        np.bitwise_or.at(words, *_places(_splitmix64(ngrams), size))
    indices = np.flatnonzero(words)
    yield pa.record_batch({"place": indices, "word": words[indices].view(np.int64)})


def might_contain_substrings(bloom: bytes, substrings: Sequence[bytes]) -> np.ndarray:
    """Return a mask of the substrings that may occur in the text indexed by the Bloom filter."""
    return _might_contain(bloom, _splitmix64(_select_probe_ngrams(substrings))).all(
        axis=0
    )


class SummaryProbe:
    """Probes summaries to find the files that may contain any of the given strings or keys."""

    def __init__(self, texts: Sequence[bytes], keys: Mapping[str, np.ndarray]):
        self.fits_all = not all(texts)
        text_batches = (
            texts[i : i + _TEXT_BATCH_SIZE]
            for i in range(0, len(texts), _TEXT_BATCH_SIZE)
        )
        self._grams = (
            _splitmix64(np.hstack(list(map(_select_probe_ngrams, text_batches))))
            if texts
            else None
        )
        self._keys = {
            key: np.unique(values) for key, values in keys.items() if len(values)
        }
        self.columns = ["file", "rows", *self._keys, *[TEXT_INDEX_NAME] * bool(texts)]

    def matching(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            summaries = (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch)))
            mask = [
                self._has_key(summary) or self._has_text(summary)
                for summary in summaries
            ]
            yield batch.select(["file"]).filter(mask)

    def _has_key(self, summary: dict) -> bool:
        for key, values in self._keys.items():
            if key_summary := summary[key]:
                candidates = values[values.searchsorted(key_summary["lowest"]) :]
                candidates = candidates[
                    : candidates.searchsorted(key_summary["highest"], "right")
                ]
                for i in range(0, len(candidates), _KEY_BATCH_SIZE):
                    hashes = _hash_keys(candidates[i : i + _KEY_BATCH_SIZE])
                    if _might_contain(key_summary["bits"], hashes).all(axis=0).any():
                        return True
        return False

    def _has_text(self, summary: dict) -> bool:
        if self._grams is None:
            return False
        candidates = np.arange(self._grams.shape[1])
        if len(candidates) > _PROBES_PER_ROW * max(summary["rows"], 100):
            return True
        for hashes in self._grams:
            candidates = candidates[
                _might_contain(summary[TEXT_INDEX_NAME], hashes[candidates])
            ]
        return len(candidates) > 0


def _sliding_byte_windows(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the 8-byte window at each offset as an integer, and a mask of alphanumeric windows."""
    padded = np.frombuffer(text + bytes(8), np.uint8)
    windows, alnum_flags = (
        np.ndarray(len(text), "<u8", b, strides=1)
        for b in (padded, _IS_ALPHANUMERIC[padded])
    )
    return windows, alnum_flags == 0x0101010101010101


def _select_probe_ngrams(texts: Sequence[bytes]) -> np.ndarray:
    """Return one column of probe n-grams per string.

    Longer and later n-grams rank first, because that is where reference numbers differ.
    """
    padded = np.array(texts, f"S{PROBED_BYTES}").astype(f"S{PROBED_BYTES + 8}")
    windows, is_alnum = (
        array.reshape(len(texts), -1)
        for array in _sliding_byte_windows(padded.tobytes())
    )
    offsets = np.arange(windows.shape[1])
    max_offsets = (
        np.clip(np.fromiter(map(len, texts), int), 3, PROBED_BYTES)[:, None] - 3
    )
    scores = np.where(offsets <= max_offsets, offsets + is_alnum * PROBED_BYTES, -1)
    probe_offsets = np.minimum(
        np.argsort(-scores, axis=1)[:, :_PROBES_PER_TEXT], max_offsets
    )
    return np.take_along_axis(
        np.where(is_alnum, windows, windows & 0xFFFFFF), probe_offsets, axis=1
    ).T


def _pieces(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
    """Yield runs of consecutive rows from the same file, keyed by file and part number."""
    rows_seen = 0
    for batch in batches:
        runs = pc.run_end_encode(batch["file"])
        ranges = pairwise([0, *runs.run_ends.to_pylist()])
        for file, (start, stop) in zip(runs.values.to_pylist(), ranges):
            yield (file, rows_seen // _ROWS_PER_PART), batch[start:stop]
            rows_seen += stop - start


def _distinct(parts: list[np.ndarray]) -> np.ndarray:
    return pc.unique(pa.chunked_array(parts)).to_numpy()


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash values with the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    salts = np.arange(1, _HASHES_PER_KEY + 1, dtype=np.uint64)[:, None]
    return _splitmix64(_splitmix64(keys.view(np.uint64)) + salts)


def _places(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Map each hash to a word index and a bitmask in a Bloom filter of ``size`` words.

    The high bits select the word, and the remaining bits select six positions within it.
    """
    masks = np.zeros_like(hashes)
    for shift in range(0, 36, 6):
        masks |= np.uint64(1) << (hashes >> shift & 63)
    return (hashes >> 36) % size, masks


def _build_bloom_filter(hashes: np.ndarray) -> bytes:
    words = np.zeros(len(hashes) * _BITS_PER_HASH // 64 + 1, np.uint64)
    np.bitwise_or.at(words, *_places(hashes, len(words)))
    return words.tobytes()


def _might_contain(bloom: bytes, hashes: np.ndarray) -> np.ndarray:
    words = np.frombuffer(bloom, np.uint64)
    indices, masks = _places(hashes, len(words))
    return words[indices] & masks == masks
