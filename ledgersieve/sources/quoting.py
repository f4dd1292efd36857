"""Find CSV record boundaries without parsing the file from its start. Runs on executors.

A newline ends a record unless it is inside a quoted field, and only odd-length runs of quotes change
the quote state. After a comma or newline, such a run toggles the state. Anywhere else it resets the
state to unquoted, whether it ends a field or is a literal quote as in ``12" pipe``. The state
transition of any byte range can therefore be described by two small values, which tasks compute
independently and Spark combines in order.
"""

from __future__ import annotations

from codecs import BOM_UTF8
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgersieve.sources.storage import Storage

_BLOCK_BYTES = 1 << 20
_CELL_DELIMITERS = list(b",\r\n")


class QuoteTransition(NamedTuple):
    """The change in quote state caused by the quote runs that start in a byte range.

    Attributes:
        closes: Whether any run resets the state to unquoted, regardless of the previous state.
        flips: The number of state toggles after the last reset, or in total if there is no reset.
    """

    closes: bool
    flips: int


def compute_quote_transition(
    file: pa.NativeFile, start: int, stop: int
) -> QuoteTransition:
    """Compute a byte range's transition by scanning backward to its last closing quote."""
    flips = 0
    for block_end in range(min(stop, file.size()), start, -_BLOCK_BYTES):
        _, closing = _find_odd_quote_runs(
            file, max(start, block_end - _BLOCK_BYTES), block_end
        )
        if closing.any():
            return QuoteTransition(True, flips + int(closing[::-1].argmax()))
        flips += len(closing)
    return QuoteTransition(False, flips)


def with_effects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append the quote transition of each row's byte range as ``closes`` and ``flips`` columns."""
    get_storage = cache(Storage)
    for batch in batches:
        transitions = []
        for split in batch.to_pylist():
            with get_storage(split["root"]).open(split["file_path"]) as file:
                transitions.append(
                    compute_quote_transition(file, split["start"], split["stop"])
                )
        batch = batch.append_column(
            "closes", pa.array([t.closes for t in transitions], pa.bool_())
        )
        yield batch.append_column(
            "flips", pa.array([t.flips for t in transitions], pa.int64())
        )


def find_record_start(
    file: pa.NativeFile, start: int, stop: int, is_quoted: bool | None
) -> int | None:
    """Return the offset of the first record that starts in a byte range, or None if none does.

    A record that starts with a byte order mark (BOM) stays with the previous record, because a
    parser would strip the BOM from the start of its input.

    Args:
        file: The whole file.
        start: The start offset of the range (inclusive).
        stop: The end offset of the range (exclusive).
        is_quoted: Whether the quote runs that start before the range leave a quoted field open, or
            None if no field contains a newline, in which case quotes can be ignored.
    """
    if start == 0:
        return 0
    stop = min(stop, file.size())
    for block_start in range(start, stop, _BLOCK_BYTES):
        block_end = min(block_start + _BLOCK_BYTES, stop)
        prev_bytes = np.frombuffer(
            file.read_at(block_end - block_start, block_start - 1), np.uint8
        )
        line_starts = np.flatnonzero(prev_bytes == ord("\n")) + block_start
        if is_quoted is not None:
            run_offsets, closing = _find_odd_quote_runs(file, block_start, block_end)
            states = _compute_quote_states(is_quoted, closing)
            line_starts = line_starts[
                ~states[np.searchsorted(run_offsets, line_starts)]
            ]
            is_quoted = bool(states[-1])
        for offset in map(int, line_starts):
            if file.read_at(len(BOM_UTF8), offset) != BOM_UTF8:
                return offset
    return None


def _compute_quote_states(is_quoted: bool, closing: np.ndarray) -> np.ndarray:
    """Return whether a quoted field is open before the first quote run and after each run."""
    indices = np.arange(len(closing) + 1)
    last_reset = np.maximum.accumulate(
        np.where(np.append(False, closing), indices, -int(is_quoted))
    )
    return (indices - last_reset) % 2 == 1


def _find_odd_quote_runs(
    file: pa.NativeFile, start: int, stop: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of a range's odd-length quote runs and a mask of those that only close."""
    data = (file.read_at(1, start - 1) if start else b"\n") + file.read_at(
        stop - start, start
    )
    quotes = np.flatnonzero(np.frombuffer(data, np.uint8) == ord('"'))
    run_starts = np.flatnonzero(np.diff(quotes, prepend=-2) > 1)
    quotes_past_stop = (
        _count_consecutive_quotes(file, stop) if data.endswith(b'"') else 0
    )
    is_odd = np.diff(run_starts, append=len(quotes) + quotes_past_stop) % 2 == 1
    local_offsets = quotes[run_starts][is_odd & (quotes[run_starts] > 0)]
    file_offsets = local_offsets + start - 1
    closing = ~np.isin(
        np.frombuffer(data, np.uint8)[local_offsets - 1], _CELL_DELIMITERS
    )
    if start <= len(BOM_UTF8) and file.read_at(len(BOM_UTF8), 0) == BOM_UTF8:
        closing &= file_offsets != len(BOM_UTF8)
    return file_offsets, closing


def _count_consecutive_quotes(file: pa.NativeFile, start: int) -> int:
    """Count the consecutive quote characters starting at a byte offset."""
    for block_start in range(start, file.size(), _BLOCK_BYTES):
        block = file.read_at(_BLOCK_BYTES, block_start)
        if remainder := block.lstrip(b'"'):
            return block_start - start + len(block) - len(remainder)
    return file.size() - start
