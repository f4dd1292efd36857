"""Detect licences and licence notices in text using the Dice coefficient over word bigrams.

A notice is only a few words in a long document, so each template is compared with its best-matching
passage anywhere in the text. To reach a coefficient of t, a passage must share at least t / (2 - t)
of the template's distinct bigrams and be at most (2 - t) / t times as long as the template. These
size bounds prune nearly all templates and passages before scoring. No shuffle is required.
"""

from __future__ import annotations

import re
import tomllib
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from importlib.resources import files
from itertools import chain, pairwise, product
from math import ceil, floor
from operator import methodcaller
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgersieve.llm.tasks import decode_utf8, encode_utf8, with_arrow_columns

# Every task holds all templates in memory, so exceeding this total size raises an error.
MAX_TEMPLATE_CHARACTERS = 8_000_000

_WORD = re.compile(r"[^\W_]+")
# Maps equivalent spellings in licence text to a canonical form.
_SPELLING_VARIANTS = {
    "https": "http",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "noderivs": "noderivatives",
    "sublicence": "sublicense",
    "v": "version",
}
# Expands abbreviations that include a version, such as "GPLv3" and "v2", into separate words.
_VERSIONED_NAME_EXPANSIONS = {
    f"{name}{version_prefix}{digit}": [*name.split(), "version", digit]
    for name, version_prefix, digit in product(
        ["", "agpl", "epl", "gpl", "lgpl", "mpl"], ["v", ""], "123"
    )
    if name or version_prefix
}
_SPDX_TAG = "spdx-license-identifier:"
_SPDX_EXPRESSION = re.compile(
    rf"{_SPDX_TAG}[\s(#*/]*+([\w.+-]+(?:[ \t)]++(?:and|or|with)[ \t(]++[\w.+-]+)*)"
)
# Captures an SPDX identifier without "-only", "-or-later" or "+". Skips operators and exceptions.
_SPDX_PART = re.compile(
    r"\bwith\s+\S+|\b(?:and|or)\s|([\w.-]+?)(?:-only|-or-later)?[+.]*(?![\w.+-])"
)
_RESULT_SCHEMA = (
    "license string, dice double, "
    "matches array<struct<license: string, dice: double, start: int, stop: int>>"
)


class LicenseTemplate(NamedTuple):
    """One wording of a licence. A matching passage must contain every word of ``name``."""

    license: str
    text: str
    name: str = ""


def common_templates() -> list[LicenseTemplate]:
    """Return templates for the notices and key clauses of common software and content licences."""
    toml_text = (
        files(__package__)
        .joinpath("license_templates.toml")
        .read_text(encoding="utf-8")
    )
    config = tomllib.loads(toml_text)
    # Fallback so that an SPDX tag with an unknown identifier is not reported as having no licence.
    templates = [LicenseTemplate("LicenseRef-Unknown", _SPDX_TAG, _SPDX_TAG)]
    for family, spec in config["licenses"].items():
        for version in spec.get("versions", [""]):
            fill_version = methodcaller("replace", "{}", version)
            identifier, *names = map(fill_version, [family, *spec.get("names", [])])
            if not identifier.startswith("LicenseRef-"):
                names += [identifier, f"the {identifier}"]
            names += [name.removeprefix("the ") for name in names]
            exact_texts = [
                *map(fill_version, spec.get("addresses", [])),
                f"{_SPDX_TAG} {identifier}",
            ]
            templates += [
                LicenseTemplate(identifier, text) for text in spec.get("texts", [])
            ]
            templates += [
                LicenseTemplate(identifier, text, text) for text in exact_texts
            ]
            notices = product(config["notices"], dict.fromkeys(names))
            templates += [
                LicenseTemplate(identifier, notice.format(name), name)
                for notice, name in notices
            ]
    return templates


def load_templates(directory: str | Path) -> list[LicenseTemplate]:
    """Load full licence texts from the ``<identifier>.txt`` files in a local directory.

    Unlike a short notice, a full-text match outranks any other licences that the text mentions.
    """
    paths = sorted(Path(directory).glob("*.txt"))
    if not paths:
        raise ValueError(f"{directory} holds no licence texts")
    return [
        LicenseTemplate(path.stem, path.read_text(encoding="utf-8")) for path in paths
    ]


def scan(
    documents: DataFrame,
    templates: Iterable[LicenseTemplate] | None = None,
    min_dice: float = 0.8,
    text_col: str = "text",
) -> DataFrame:
    """Add ``matches``, sorted by descending score, and the top match's ``license`` and ``dice``.

    A match spans the ``normalized`` words in ``[start, stop)``. Its score is its Dice coefficient
    times the number of shared bigrams. Among overlapping matches only the highest-scoring one is
    kept, with ties broken by licence and then position. Each licence appears at most once.

    A text with no match, including a null or empty one, gets an empty list and two nulls. Duplicate
    rows are preserved, and only the text column is read.
    """
    scanner = LicenseScanner(
        common_templates() if templates is None else templates, min_dice
    )
    return with_arrow_columns(
        documents, _RESULT_SCHEMA, partial(_scanned, scanner), encode_utf8(text_col)
    )


def normalized(text: str) -> list[str]:
    """Split text into words, normalizing case, punctuation, whitespace and spelling variants.

    An SPDX expression is expanded to one tag per licence, with each identifier as a single word.
    """
    casefolded, words = unicodedata.normalize("NFKC", text).casefold(), []
    for index, part in enumerate(_SPDX_EXPRESSION.split(casefolded)):
        if index % 2 == 0:
            words += _WORD.findall(part)
            continue
        for identifier in filter(None, _SPDX_PART.findall(part)):
            words += [*_WORD.findall(_SPDX_TAG), identifier]
    if not _VERSIONED_NAME_EXPANSIONS.keys().isdisjoint(words):
        words = [
            part
            for word in words
            for part in _VERSIONED_NAME_EXPANSIONS.get(word, [word])
        ]
    return list(map(_SPELLING_VARIANTS.get, words, words))


class _CompiledTemplate(NamedTuple):
    """A template's bigrams, minimum overlap (``fewest``) and maximum passage length (``reach``)."""

    fewest: int
    reach: int
    license: str
    bigrams: frozenset
    name: frozenset


class LicenseScanner:
    """Matches texts against licence templates using an inverted index of bigrams."""

    def __init__(self, templates: Iterable[LicenseTemplate], min_dice: float):
        templates = list(templates)
        if not 0 < min_dice <= 1:
            raise ValueError("The coefficient must be above 0 and at most 1")
        if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
            raise ValueError(
                f"The templates have more than {MAX_TEMPLATE_CHARACTERS:,} characters"
            )
        self._min_dice = min_dice
        self._patterns = []
        ratio = min_dice / (2 - min_dice) * (1 - 1e-12)
        for template in templates:
            words = normalized(template.text)
            bigrams = frozenset(pairwise(words))
            if not bigrams:
                raise ValueError(
                    f"A template of {template.license} has fewer than two words"
                )
            bounds = ceil(len(bigrams) * ratio), floor((len(words) - 1) / ratio)
            name_words = frozenset(normalized(template.name)) - {"a", "the"}
            self._patterns.append(
                _CompiledTemplate(*bounds, template.license, bigrams, name_words)
            )
        self._holders = defaultdict(list)
        for index, pattern in enumerate(self._patterns):
            for bigram in pattern.bigrams:
                self._holders[bigram].append(index)
        self._known = frozenset(self._holders)

    def matches(self, text: str) -> list[tuple[str, float, int, int]]:
        """Return ``(license, dice, start, stop)`` for each match, highest score first."""
        words = normalized(text)
        known_bigrams = self._known.intersection(pairwise(words))
        overlap = Counter(chain.from_iterable(map(self._holders.get, known_bigrams)))
        candidates = [
            self._patterns[i] for i in overlap if overlap[i] >= self._patterns[i].fewest
        ]
        if not candidates:
            return []
        text_bigrams = _TextBigrams(words)
        word_set = set(words)
        eligible = (pattern for pattern in candidates if pattern.name <= word_set)
        hits = (
            match
            for pattern in eligible
            for match in text_bigrams.like(pattern, self._min_dice)
        )
        is_covered = np.zeros(len(words), bool)
        best_by_license = {}
        for _, identifier, start, stop, dice in sorted(hits):
            if not is_covered[start:stop].any():
                is_covered[start:stop] = True
                best_by_license.setdefault(identifier, (identifier, dice, start, stop))
        return list(best_by_license.values())


class _TextBigrams:
    """Positional index of a text's bigrams.

    Tracks each bigram's previous occurrence so that distinct bigrams can be counted per passage.
    """

    def __init__(self, words: list[str]):
        self._words = words
        self._places = {}
        self._previous = np.empty(len(words) - 1, np.int64)
        for pos, bigram in enumerate(pairwise(words)):
            positions = self._places.setdefault(bigram, [])
            self._previous[pos] = positions[-1] if positions else -1
            positions.append(pos)

    def like(self, pattern: _CompiledTemplate, min_dice: float) -> Iterator[tuple]:
        """Yield the best passage starting at each shared bigram, if it matches the template.

        Each tuple starts with the negated score, so the best matches sort first.
        """
        starts = np.sort(
            [pos for bigram in pattern.bigrams for pos in self._places.get(bigram, ())]
        )
        is_shared = np.zeros(len(self._previous), bool)
        is_shared[starts] = True
        max_length = pattern.reach
        max_overlap = np.searchsorted(starts, starts + max_length) - np.arange(
            len(starts)
        )
        for start in starts[max_overlap >= pattern.fewest].tolist():
            is_new = self._previous[start : start + max_length] < start
            overlap = np.cumsum(is_new & is_shared[start : start + max_length])
            dice = 2 * overlap / (np.cumsum(is_new) + len(pattern.bigrams))
            best = int(dice.argmax())
            stop = start + best + 2
            if dice[best] >= min_dice and pattern.name.issubset(
                self._words[start:stop]
            ):
                yield -dice[best] * overlap[best], pattern.license, start, stop, float(
                    dice[best]
                )


def _scanned(scanner: LicenseScanner, texts: pa.Array) -> list[list]:
    matches = [scanner.matches(text) for text in decode_utf8(texts)]
    return [
        *([hits[0][i] if hits else None for hits in matches] for i in (0, 1)),
        matches,
    ]
