"""Arithmetic on local booking timestamps, independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from ledgersieve.functions.literals import literal

_EPOCH = datetime(1970, 1, 1)
TICK = timedelta(microseconds=1)


def to_ticks(timestamp: str) -> str:
    """Convert a local timestamp to integer microseconds since the epoch."""
    return f"(({timestamp} - {literal(_EPOCH)}) div {literal(TICK)})"


def from_ticks(ticks: int) -> datetime:
    return _EPOCH + ticks * TICK


def floor_to_multiple(number: str, width: int) -> str:
    """Round an integer down to the nearest multiple of ``width``."""
    return f"(({number}) - pmod({number}, {width}))"


def time_bucket(timestamp: str, width: timedelta) -> str:
    """Return the index of the fixed-width time bucket that contains a local timestamp."""
    return (
        f"({floor_to_multiple(to_ticks(timestamp), width // TICK)} div {width // TICK})"
    )


@dataclass(frozen=True)
class WindowFrame:
    """A range frame from ``first`` to ``last`` ticks relative to the current entry, inclusive.

    With ``stops_at_entry``, entries with the same timestamp are included only up to the current
    ``entry_id``.
    """

    first: int
    last: int
    stops_at_entry: bool = False

    @classmethod
    def after(cls, duration: timedelta) -> WindowFrame:
        """Return a frame of strictly later entries within ``duration``."""
        return cls(1, duration // TICK)

    @classmethod
    def before(cls, duration: timedelta) -> WindowFrame:
        """Return a frame of strictly earlier entries within ``duration``."""
        return cls(-(duration // TICK), -1)

    @classmethod
    def opening(cls, duration: timedelta) -> WindowFrame:
        """Return a frame of the current entry, its ties and later entries within ``duration``."""
        return cls(0, duration // TICK)

    @classmethod
    def trailing(cls, duration: timedelta) -> WindowFrame:
        """Return a frame of the current entry and preceding entries within ``duration``."""
        return cls(-(duration // TICK), 0, stops_at_entry=True)

    @property
    def width(self) -> int:
        return self.last - self.first + 1
