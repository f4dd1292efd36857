"""Tests that licenses are detected anywhere in a text and pruning causes no false negatives."""

from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgersieve.llm import queries
from ledgersieve.llm.licenses import (
    LicenseScanner,
    LicenseTemplate,
    common_templates,
    scan,
    load_templates,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    by_id,
    generate_text,
    table,
    with_extra_columns,
    create_documents_df,
)

# License notices as they appear in the sample documents.
LICENSE_NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "LicenseRef-All-Rights-Reserved": "All rights reserved",
    "MIT": "Released under the MIT License",
}


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner(common_templates(), 0.8)


def named(scanner: LicenseScanner, text: str) -> list[str]:
    return [match[0] for match in scanner.matches(text)]


def test_query_detects_sample_notices_without_false_positives(spark, folder, corpus):
    rows = by_id(queries.document_licenses(spark, folder))
    detected = [{match["license"] for match in row["matches"]} for row in rows]
    assert detected == [
        {name for name, notice in LICENSE_NOTICES.items() if notice in d["text"]}
        for d in corpus
    ]
    assert set().union(*detected) == LICENSE_NOTICES.keys()


def test_distinguishes_similar_templates_embedded_in_long_text(scanner):
    for template in common_templates():
        commented = "\n # ".join(template.text.upper().split())
        (match,) = scanner.matches(
            f"{generate_text(1, 300)}\n{commented}\n{generate_text(2, 300)}"
        )
        assert match[:3] == (template.license, 1.0, 300)


def test_matches_edited_wording_but_not_other_license_names(scanner):
    mit_text = next(
        t.text for t in common_templates() if t.text.startswith("Permission is hereby")
    )
    ((name, dice, *_),) = scanner.matches(mit_text.replace("Software", "Materials", 3))
    assert name == "MIT" and 0.9 < dice < 1
    assert named(scanner, "It is licenced under the MIT licence.") == ["MIT"]
    assert named(scanner, "This work is licensed under the Beerware License.") == []
    assert named(scanner, "Licensed under the Apache License, Version 1.1") == []


@pytest.mark.parametrize(
    "text, expected",
    [
        ("SPDX-License-Identifier: MIT AND GPL-3.0-only", {"MIT", "GPL-3.0"}),
        (
            "SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note) OR MIT",
            {"GPL-2.0", "MIT"},
        ),
        ("SPDX-License-Identifier: MIT-0", {"MIT-0"}),
        ("SPDX-License-Identifier: BSD-3-Clause-Clear", {"BSD-3-Clause-Clear"}),
        ("SPDX-License-Identifier: MIT-Modern-Variant", {"LicenseRef-Unknown"}),
        (
            "SPDX-License-Identifier: ISC AND Zlib\nand MIT alumni",
            {"ISC", "LicenseRef-Unknown"},
        ),
        ("It is licensed under the GPLv3.", {"GPL-3.0"}),
        ("Released under LGPLv2.1 or later", {"LGPL-2.1"}),
        ("Distributed under the GPL", {"LicenseRef-GPL"}),
        (
            "Use of this source code is governed by a BSD-style license",
            {"LicenseRef-BSD"},
        ),
        ("License: MIT", {"MIT"}),
        ("Licensed under CC BY-SA 3.0", {"CC-BY-SA-3.0"}),
        ("Licensed under the Eclipse Public License 2.0", {"EPL-2.0"}),
        (
            "See https://creativecommons.org/licenses/by-nc-sa/2.5/.",
            {"CC-BY-NC-SA-2.5"},
        ),
        ("She studied at MIT and lost her license.", set()),
    ],
)
def test_detects_spdx_tags_abbreviations_and_urls(scanner, text, expected):
    assert set(named(scanner, text)) == expected


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from("bcde"), min_size=2, max_size=8),
        min_size=2,
        max_size=4,
    ),
    st.lists(st.sampled_from("bcdef"), max_size=25),
)
def test_highest_scoring_template_ranks_first(templates, words):
    candidates = []
    for index, template in enumerate(templates):
        template_bigrams = set(pairwise(template))
        for start in (
            pos
            for pos, bigram in enumerate(pairwise(words))
            if bigram in template_bigrams
        ):
            sizes = range(2, 3 * (len(template) - 1) // 2 + 2)
            windows = (set(pairwise(words[start : start + size])) for size in sizes)
            counts = (
                (len(window & template_bigrams), len(window)) for window in windows
            )
            scores = (
                (2 * overlap / (size + len(template_bigrams)), overlap)
                for overlap, size in counts
            )
            dice, overlap = max(scores, key=lambda score: score[0])
            candidates += [(-dice * overlap, str(index), start, dice)] * (dice >= 0.8)
    license_templates = [
        LicenseTemplate(str(index), " ".join(tokens))
        for index, tokens in enumerate(templates)
    ]
    matches = LicenseScanner(license_templates, 0.8).matches(" ".join(words))
    assert [(name, start, dice) for name, dice, start, _ in matches[:1]] == [
        best[1:] for best in sorted(candidates)[:1]
    ]


def test_sorts_matches_by_score_then_name(scanner):
    text = "All rights reserved. Released under the MIT License. Released under the ISC License. "
    assert named(scanner, text * 2) == ["ISC", "MIT", "LicenseRef-All-Rights-Reserved"]


def test_custom_template_takes_precedence_over_license_it_mentions(scanner, tmp_path):
    # Synthetic license text.
    terms = f"{generate_text(1, 1500)} or distributed under the terms of the MIT License {generate_text(2, 900)}"
    with pytest.raises(ValueError, match="no licence texts"):
        load_templates(tmp_path)
    (tmp_path / "Own-1.0.txt").write_text(terms)
    edited = f"{generate_text(3, 200)} {terms.replace(' ka ', ' other ')} {generate_text(4, 200)}"
    assert named(scanner, edited) == ["MIT"]
    assert named(
        LicenseScanner(common_templates() + load_templates(tmp_path), 0.8), edited
    ) == ["Own-1.0"]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.sampled_from("abcd"), min_size=2, max_size=9),
    st.lists(st.sampled_from("abcde"), max_size=30),
    st.sampled_from([0.5, 0.8, 1.0]),
)
def test_pruning_causes_no_false_negatives(template, words, min_dice):
    template_bigrams = set(pairwise(template))
    scores = set()
    for start in range(len(words)):
        for stop in range(start + 2, len(words) + 1):
            if (stop - start - 1) * min_dice <= (len(template) - 1) * (
                2 - min_dice
            ) + 1e-9:
                bigrams = set(pairwise(words[start:stop]))
                scores.add(
                    2
                    * len(bigrams & template_bigrams)
                    / (len(bigrams) + len(template_bigrams))
                )
    matches = LicenseScanner(
        [LicenseTemplate("x", " ".join(template))], min_dice
    ).matches(" ".join(words))
    assert bool(matches) == (max(scores, default=0) >= min_dice)
    assert all(match[1] in scores for match in matches)


def test_handles_edge_case_texts(spark):
    rows = by_id(
        scan(
            table(
                spark, [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1] + " All rights reserved"]
            )
        )
    )
    assert all(
        (r["license"], r["dice"], r["matches"]) == (None, None, []) for r in rows[:-1]
    )
    assert rows[-1]["matches"] == [
        {
            "license": "LicenseRef-All-Rights-Reserved",
            "dice": 1.0,
            "start": 60_000,
            "stop": 60_003,
        }
    ]


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark):
    df = with_extra_columns(
        create_documents_df(spark, [(n, "Use at will.") for n in (1, 1, None)]),
        "license",
    )
    scanned_df = scan(df, [LicenseTemplate("Own", "use at will")])
    assert scanned_df.columns == [
        "doc_id",
        "text",
        "odd.`name",
        "license",
        "dice",
        "matches",
    ]
    assert [row.license for row in scanned_df.collect()] == ["Own"] * 3
    assert scan(df.limit(0)).collect() == []
