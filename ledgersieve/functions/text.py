"""Null-safe string matching and normalization with support for Unicode whitespace."""

from __future__ import annotations

import re
from collections.abc import Iterable

from ledgersieve.functions.literals import literal

_SURROUNDING_SPACE = r"(?U)\A\s+|(?<!\s)\s+\z"


def contains_any(text: str, phrases: Iterable[str]) -> str:
    """Check whether the text contains any of the phrases as a literal substring; never null."""
    predicate = " OR ".join(
        f"contains({text}, {literal(phrase)})" for phrase in phrases
    )
    return f"coalesce({predicate}, false)" if predicate else "false"


def normalized(text: str) -> str:
    """Lowercase the text and trim surrounding whitespace, including non-breaking spaces."""
    return f"lower(regexp_replace({text}, {literal(_SURROUNDING_SPACE)}, ''))"


def matches_label(text: str, labels: Iterable[str]) -> str:
    """Check whether the text equals any label, ignoring case and padding; never null."""
    labels = list(labels)
    pattern = r"(?iU)\A\s*(?:" + "|".join(map(re.escape, labels)) + r")\s*\z"
    # The length check short-circuits the much slower regex for most rows.
    is_long_enough = f"octet_length({text}) >= {min(map(len, labels), default=0)}"
    return f"coalesce({is_long_enough} AND {text} RLIKE {literal(pattern)}, false)"
