"""Test the license scan against brute-force Dice coefficients for every passage and template."""

from fractions import Fraction
from itertools import accumulate, combinations, pairwise

import pytest
import regex

from paywarden.llm.licenses import LicenseTemplate, built_in_templates, scan_licenses
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    generate_text,
)

TEMPLATES = built_in_templates()
FULL_TEXTS = dict(reversed(TEMPLATES))

# Synthetic documents, each paired with its expected license.
EXAMPLES = [
    (f"MIT Licence\n\nCopyright (c) 2031 Nobody\n\n{FULL_TEXTS['MIT']}", "MIT"),
    (
        "\n".join(f"# {line}" for line in FULL_TEXTS["Apache-2.0"].split("\n"))
        + "\n\n"
        + generate_text(1, 900),
        "Apache-2.0",
    ),
    (FULL_TEXTS["BSD-2-Clause"].upper(), "BSD-2-Clause"),
    (replace_random_words(FULL_TEXTS["BSD-3-Clause"], 1, 5), "BSD-3-Clause"),
    (
        f"{generate_text(2, 50)}\r\nThis work is licenced under the GNU General Public Licence, version 2.\r\n",
        "GPL-2.0",
    ),
    (
        f"All rights reserved.\n{generate_text(3, 50)}\nReleased under CC BY-NC-SA 4.0!",
        "CC-BY-NC-SA-4.0",
    ),
    ("Released under the Nonesuch License.", None),
    (
        f"{generate_text(4, 30)} not all rights reserved are used {generate_text(5, 30)}",
        None,
    ),
]
ROWS = [
    *((doc_id, text) for doc_id, (text, _) in enumerate(EXAMPLES)),
    *(
        (100 + n_edits, replace_random_words(FULL_TEXTS["ISC"], n_edits, n_edits))
        for n_edits in range(40)
    ),
    *(
        (200 + n_extra, f"{FULL_TEXTS['MPL-2.0']} {generate_text(n_extra, n_extra)}")
        for n_extra in range(70)
    ),
    *(
        (300 + prefix_length, " ".join(FULL_TEXTS["MPL-2.0"].split()[:prefix_length]))
        for prefix_length in range(35)
    ),
    *EDGE_CASE_ROWS,
]


def words(text: str) -> list[str]:
    return regex.findall(r"[\p{L}\p{N}]+", text.lower().replace("licenc", "licens"))


def bigrams(text: str) -> list[tuple[str, str]]:
    return list(pairwise(words(text)))


def suppress_overlapping_matches(
    matches: list[tuple], can_suppress, max_overlap: Fraction
) -> list[tuple]:
    def exceeds_max_overlap(other: tuple, match: tuple) -> bool:
        return min(match[-1], other[-1]) - max(match[-2], other[-2]) > max_overlap * (
            match[-1] - match[-2]
        )

    ranked = sorted(matches)
    return [
        match
        for rank, match in enumerate(ranked)
        if not any(
            can_suppress(other, match) and exceeds_max_overlap(other, match)
            for other in ranked[:rank]
        )
    ]


def brute_force_license_scan(
    text: str, templates: list[tuple], threshold: float
) -> tuple:
    text_bigrams = bigrams(text)
    min_dice = Fraction(str(threshold))
    candidates = []
    splits = [text], regex.split(r"\n[^\p{L}\p{N}\n]*\n", text), text.split("\n")
    boundaries = [
        sorted({0, *accumulate(len(words(part)) for part in parts)}) for parts in splits
    ]
    for template_id, (name, template_bigrams) in enumerate(templates):
        template_set, max_span, template_matches = (
            set(template_bigrams),
            int(len(template_bigrams) * (2 - min_dice) / min_dice),
            [],
        )
        spans = {
            (start, stop - 1) for level in boundaries for start, stop in pairwise(level)
        }
        spans |= {
            (start, stop - 1)
            for start, stop in combinations(boundaries[-1], 2)
            if stop - 1 - start <= max_span
        }
        spans |= {
            (start, start + len(template_bigrams))
            for start in range(len(text_bigrams) - len(template_bigrams) + 1)
        }
        version_tokens = set(regex.findall(r"\d+(?=\.)|(?<=\.)\d+", name)) & {
            word for bigram in template_bigrams for word in bigram
        }
        for start, end in spans if template_set.intersection(text_bigrams) else ():
            span_set = set(text_bigrams[start:end])
            dice = (
                2 * len(span_set & template_set) / (len(span_set) + len(template_set))
            )
            if dice >= threshold and version_tokens <= {
                word for bigram in span_set for word in bigram
            }:
                template_matches.append(
                    (-dice, -len(template_set), name, template_id, start, end)
                )
        candidates += suppress_overlapping_matches(
            template_matches, lambda other, match: True, Fraction(1, 2)
        )
    matches = suppress_overlapping_matches(
        candidates, lambda other, match: other[2] != match[2], 1 - min_dice
    )
    negated_starts = {
        len(words(text[: negation.end()]))
        for negation in regex.finditer(r"(?i)\bnot +\b", text)
    }
    matches = [match for match in matches if match[-2] not in negated_starts]
    best = min(
        matches,
        key=lambda match: (match[2] == "all-rights-reserved", match),
        default=None,
    )
    return (
        (best[2], -best[0], sorted({match[2] for match in matches}))
        if matches
        else (None, None, [])
    )


def collect_license_results(spark, texts: list[str]) -> list[tuple]:
    return [
        row[1:]
        for row in scan_licenses(make_documents_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    ]


@pytest.mark.parametrize("threshold", [0.85, 0.6])
def test_size_pruning_preserves_all_matches(spark, threshold):
    templates = [(name, bigrams(text)) for name, text in TEMPLATES]
    expected = [
        (doc_id, *brute_force_license_scan(text or "", templates, threshold))
        for doc_id, text in dict(ROWS).items()
    ]
    assert_same_rows(
        collect_rows(
            scan_licenses(make_documents_df(spark, ROWS), threshold=threshold)
        ),
        expected,
    )


def test_detects_licenses_in_files_headers_and_notices(spark):
    results = (
        scan_licenses(make_documents_df(spark, ROWS[: len(EXAMPLES)]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.license for row in results] == [name for _, name in EXAMPLES]
    assert results[5].licenses == ["CC-BY-NC-SA-4.0", "all-rights-reserved"]


def test_detects_every_template_in_long_multiline_text(spark):
    # Synthetic source files with a license in a comment.
    comments = [
        "\n".join(f"# {line}" for line in text.split("\n")) for _, text in TEMPLATES
    ]
    texts = [
        f"{generate_text(6, 400)}\n{comment}\n{generate_text(7, 400)}"
        for comment in comments
    ]
    assert collect_license_results(spark, texts) == [
        (name, 1.0, [name]) for name, _ in TEMPLATES
    ]


def test_license_takes_precedence_over_all_rights_reserved(spark):
    # A synthetic header that names its copyright holder.
    header = FULL_TEXTS["BSD-3-Clause"].replace("the copyright holder", "Acme")
    [(primary_license, _, licenses)] = collect_license_results(
        spark, [f"All rights reserved.\n\n{header}\n\n{generate_text(13, 400)}"]
    )
    assert (primary_license, licenses) == (
        "BSD-3-Clause",
        ["BSD-3-Clause", "all-rights-reserved"],
    )


def test_lists_adjacent_licenses_without_similar_variants(spark):
    # A synthetic file with several licenses, one of which has an extra clause.
    extended_bsd = FULL_TEXTS["BSD-3-Clause"].replace(
        "\n\nTHIS", f"\n\n{generate_text(8, 45)}\n\nTHIS"
    )
    text = "\n".join(
        [
            generate_text(9, 300),
            "All rights reserved.",
            FULL_TEXTS["GPL-3.0"],
            extended_bsd,
            generate_text(10, 300),
        ]
    )
    assert collect_license_results(spark, [text]) == [
        ("GPL-3.0", 1.0, ["BSD-3-Clause", "GPL-3.0", "all-rights-reserved"])
    ]


def test_detects_inline_notices(spark):
    # Synthetic notices.
    expected = {
        "Copyright 2024 Acme Inc. All rights reserved.": ["all-rights-reserved"],
        "Copyright 2024 Acme. Released under the MIT License.": ["MIT"],
        "Text released under CC BY 4.0, code licensed under the ISC License, enjoy": [
            "CC-BY-4.0",
            "ISC",
        ],
        "Like it or not. All rights reserved.": ["all-rights-reserved"],
        "This file is not licensed under the GNU General Public License, version 2, but sold.": [],
        "Copyright 2024 Acme. This project is licensed under the Apache License, Version 1.1.": [],
    }
    assert [
        licenses for *_, licenses in collect_license_results(spark, list(expected))
    ] == list(expected.values())


def test_handles_negations_version_mismatches_and_alternative_wordings(spark):
    # Synthetic notices, plus the opening text of two public licenses.
    cc_notice = "licensed under a Creative Commons Attribution{} International License."
    expected = {
        f"This work is not {cc_notice.format(' 4.0')}": None,
        f"This work is {cc_notice.format(' 4.0')} Do not sell it.": "CC-BY-4.0",
        f"This work is {cc_notice.format('-NonCommercial-ShareAlike 3.0')}": None,
        "This project is licensed under the GNU General Public License.": None,
        FULL_TEXTS["GPL-2.0"].replace("version 2", "version 1"): None,
        FULL_TEXTS["GPL-3.0"].replace("GNU General", "GNU Lesser General"): "LGPL-3.0",
        FULL_TEXTS["BSD-3-Clause"]
        .replace("may be used", "may not be used")
        .replace("3.", "*"): "BSD-3-Clause",
        "Licensed under the terms of the MIT License.": "MIT",
        "// SPDX-License-Identifier: MIT\nint main() {}": "MIT",
        "/* SPDX-License-Identifier: GPL-2.0-only */": "GPL-2.0",
        "# SPDX-License-Identifier: Zlib": None,
        """GNU LESSER GENERAL PUBLIC LICENSE, Version 3, 29 June 2007. This version of the GNU Lesser General Public
        License incorporates the terms and conditions of version 3 of the GNU General Public License, supplemented by
        the additional permissions listed below. 0. Additional Definitions.""": "LGPL-3.0",
        """Statement of Purpose. The laws of most jurisdictions throughout the world automatically confer exclusive
        Copyright and Related Rights (defined below) upon the creator and subsequent owner(s) (each and all, an
        "owner") of an original work of authorship and/or a database (each, a "Work").""": "CC0-1.0",
    }
    assert [
        name for name, *_ in collect_license_results(spark, list(expected))
    ] == list(expected.values())


def test_detects_every_template_in_text_without_line_breaks(spark):
    texts = [
        " ".join([generate_text(11, 400), *text.split(), generate_text(12, 400)])
        for _, text in TEMPLATES
    ]
    assert collect_license_results(spark, texts) == [
        (name, 1.0, [name]) for name, _ in TEMPLATES
    ]


@pytest.mark.parametrize(
    ("rows", "templates", "expected"),
    [
        ([], None, []),
        ([(1, "Use it kindly")], [], [None]),
        (
            [(1, "Use it kindly")],
            [
                LicenseTemplate("Kind", "use it, kindly"),
                LicenseTemplate("Terse", "use"),
            ],
            ["Kind"],
        ),
    ],
)
def test_supports_custom_templates_and_empty_inputs(spark, rows, templates, expected):
    assert [
        row.license
        for row in scan_licenses(make_documents_df(spark, rows), templates).collect()
    ] == expected
