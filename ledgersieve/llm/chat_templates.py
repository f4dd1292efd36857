r"""Chat templates defined as small grammars, rendered and parsed with Spark expressions.

    conversation = turn, {turn}
    turn         = opening, label, separator, content, closing, spacing

Control strings must not occur in a label or content. If a text contains one, an escape character is
inserted after its first character, as in ``<\/turn>``, so even a tokenizer that scans for special
tokens cannot match it. The parser removes one escape character after each such first character and
treats all other escape characters as literals.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

# 0: no escaping. 1: escape control strings. 2: escape every character that could start one.
ESCAPE_LEVELS = (0, 1, 2)


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters and escaping rules for rendering and parsing conversation turns.

    Attributes:
        opening: Control string that starts a turn.
        separator: Delimiter between the label and the content.
        closing: Control string that ends the content.
        spacing: Text appended after the closing delimiter.
        labels: Mapping from role to label. Unmapped roles are used as their own label.
        reserved: Additional control strings, such as a tokenizer's other special tokens.
        escape: Escape character. Must not occur in any delimiter, label or control string.
    """

    opening: str
    separator: str
    closing: str
    spacing: str = "\n"
    labels: Mapping[str, str] = field(default_factory=dict)
    reserved: tuple[str, ...] = ()
    escape: str = "\\"

    def __post_init__(self) -> None:
        literals = [*self.controls, self.separator, self.spacing, *self.labels.values()]
        suffix = self.closing + self.spacing
        opening_prefixes = tuple(
            self.opening[:size] for size in range(1, len(self.opening) + 1)
        )
        checks = {
            "a control string of under two characters": min(map(len, self.controls))
            < 2,
            "an unusable escape character": len(self.escape) != 1
            or self.escape in "".join(literals),
            "a label for two roles": len(set(self.labels.values())) < len(self.labels),
            "a separator that runs into an opening": not self.separator
            or self.separator.endswith(opening_prefixes),
            "an ending that runs into an opening": self.opening
            in (suffix + self.opening)[:-1],
        }
        if errors := [reason for reason, failed in checks.items() if failed]:
            raise ValueError(
                f"The template cannot be parsed, as it has {' and '.join(errors)}"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.opening, self.closing, *self.reserved

    def render(self, label: Column, content: Column) -> Column:
        """Render a single turn."""
        delimiters = self.opening, self.separator, self.closing + self.spacing
        opening, separator, suffix = map(F.lit, delimiters)
        return F.concat(opening, label, separator, content, suffix)

    def parse(self, formatted: Column) -> Column:
        """Parse the ``role`` and ``text`` of each turn, left to right without backtracking.

        A malformed turn is null. The whole result is null if the text does not start with the
        opening delimiter.
        """

        def parse_turns(text: Column) -> Column:
            remainder = F.substr(text, F.lit(len(self.opening) + 1))
            bodies = F.split(remainder, _escape_regex(self.opening))
            return F.when(
                text.startswith(self.opening), F.transform(bodies, self._turn)
            )

        return _bind_once(formatted, parse_turns)

    def plain_label(self, role: Column) -> Column:
        return _map_values(role, self.labels.items(), otherwise=role)

    def escaped_label(self, role: Column) -> Column:
        """Build a label that is safe for any role: the escape character plus the URL-encoded role."""
        return F.concat(F.lit(self.escape), F.url_encode(role))

    def escaped(self, text: Column, level: int) -> Column:
        """Escape ``text`` at the given level, one of ``ESCAPE_LEVELS``."""
        if level == 0:
            return text
        patterns = [
            *map(_escape_regex, self.controls),
            self._initials + _escape_regex(self.escape),
        ]
        lookahead = f"(?={'|'.join(patterns)})" if level == 1 else ""
        return F.regexp_replace(text, lookahead + self._initials, f"$0\\{self.escape}")

    def unescaped(self, content: Column) -> Column:
        restored = F.regexp_replace(
            content, f"({self._initials}){_escape_regex(self.escape)}", "$1"
        )
        return F.when(content.contains(self.escape), restored).otherwise(content)

    @property
    def _initials(self) -> str:
        """Regex character class matching the first character of any control string."""
        return f"[{''.join(_escape_regex(control[0]) for control in self.controls)}]"

    def _turn(self, body: Column) -> Column:
        label = F.substring_index(body, self.separator, 1)
        remainder = F.substr(body, F.length(label) + len(self.separator) + 1)

        def build_turn(content: Column) -> Column:
            is_valid = F.concat(F.lit(self.opening), body) == self.render(
                label, content
            )
            is_valid &= ~label.contains(self.closing)
            for control in self.reserved:
                is_valid &= ~label.contains(control) & ~content.contains(control)
            role = self._role(label)
            text = self.unescaped(content)
            return F.when(is_valid, F.struct(role.alias("role"), text.alias("text")))

        return _bind_once(F.substring_index(remainder, self.closing, 1), build_turn)

    def _role(self, label: Column) -> Column:
        decoded = F.try_url_decode(F.substr(label, F.lit(2)))
        fallback = F.when(label.startswith(self.escape), decoded).otherwise(label)
        return _map_values(
            label, map(reversed, self.labels.items()), otherwise=fallback
        )


HEADINGS = ChatTemplate(
    opening="### ",
    separator=": ",
    closing="</turn>",
    labels={"system": "System", "user": "User", "assistant": "Assistant"},
)
CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>", reserved=("<|endoftext|>",))
TEMPLATES = {"headings": HEADINGS, "chatml": CHATML}


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced.

    Spark does not eliminate common subexpressions inside a lambda.
    """
    return F.transform(F.array(value), func)[0]


def _map_values(
    value: Column, pairs: Iterable[Iterable[str]], otherwise: Column
) -> Column:
    return F.coalesce(*(F.when(value == old, new) for old, new in pairs), otherwise)


def _escape_regex(text: str) -> str:
    """Return a regex that matches ``text`` literally."""
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)
