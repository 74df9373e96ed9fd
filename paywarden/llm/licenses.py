"""Licence detection by the Dice coefficient of word bigrams, using only built-in Spark functions.

A licence can appear anywhere in a text, so each template is compared with the whole text, each paragraph, each line,
each run of lines of similar length, and each sliding window with the same word count as the template.

A passage of a bigrams can reach the threshold t with a template of b bigrams only if 2 min(a, b) >= t (a + b). This
bounds the length of a run and gives the minimum number of template bigrams in a match. Texts containing none of the
template's longest words are therefore filtered out before tokenisation, and passages are scored only where enough
template bigrams occur close together. Only match positions are shuffled, never the texts.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from fractions import Fraction
from importlib.resources import files
from itertools import batched, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from paywarden.functions.expressions import literal, aliased_columns, is_in
from paywarden.llm.text import DOC_ID_EXPR
from paywarden.operators.frames import with_pushdown_barrier, create_small_df

# Common prefixes of one-line notices, and the names those notices use for each licence.
NOTICE_PREFIXES = (
    "Licensed under",
    "Licensed under the terms of",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
)
NOTICE_NAMES = {
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "MPL-2.0": ("the Mozilla Public License 2.0",),
    "GPL-2.0": ("the GNU General Public License, version 2",),
    "GPL-3.0": ("the GNU General Public License, version 3",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC-ND-4.0": (
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ),
}
ALL_RIGHTS_RESERVED = "all-rights-reserved"
SPDX_TAG = "SPDX-License-Identifier:"
GRANTING_VERBS = ("licensed", "released", "distributed")

_NORMALIZED_TEXT = "replace(lower(text), 'licenc', 'licens')"
_WORD = literal(r"[\p{L}\p{N}]+")
_LINE_BREAK = literal("\n")
# A line without letters or digits, such as a bare comment marker, ends a paragraph.
_PARAGRAPH_BREAK = literal(r"\n[^\p{L}\p{N}\n]*\n")
# The boundary type before a word; _DENIAL marks a preceding "not". From _LINE up, each level implies the lower ones.
_DENIAL, _LINE, _PARAGRAPH, _TEXT = -1, 1, 2, 3
# Overlapping matches are compared in buckets of this many words, so that a long text does not create a large group.
_ZONE_WORDS = 256

_TEMPLATE_SCHEMA = """
    template INT, license STRING, length INT, wording ARRAY<BIGINT>, fewest INT, extent INT, version ARRAY<STRING>"""


class LicenseTemplate(NamedTuple):
    """A licence name and one variant of its text."""

    license: str
    text: str


def built_in_templates() -> list[LicenseTemplate]:
    """Return templates for common licences: texts or headers, unique first paragraphs, notices and SPDX tags."""
    content = (files(__package__) / "license_templates.txt").read_text(encoding="utf-8")
    texts = [
        LicenseTemplate(name, text.strip())
        for name, text in batched(re.split(r"(?m)^== (\S+)$", content)[1:], 2)
    ]
    # Add "program" variants of library headers, which would otherwise match the ordinary GPL header more closely.
    texts += [
        LicenseTemplate(name, text.replace("library", "program"))
        for name, text in texts
        if "library" in text
    ]
    grants = [LicenseTemplate(name, text.partition("\n\n")[0]) for name, text in texts]
    grant_counts = Counter(grant.text for grant in grants)
    notices = [
        LicenseTemplate(name, f"{prefix} {alias}")
        for name, aliases in NOTICE_NAMES.items()
        for alias in aliases
        for prefix in NOTICE_PREFIXES
    ]
    rights_reserved = LicenseTemplate(ALL_RIGHTS_RESERVED, "All rights reserved")
    tags = [LicenseTemplate(name, f"{SPDX_TAG} {name}") for name in NOTICE_NAMES]
    return [
        *texts,
        *(grant for grant in grants if grant_counts[grant.text] == 1),
        *notices,
        *tags,
        rights_reserved,
    ]


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    threshold: float = 0.85,
) -> DataFrame:
    """Return the best-matching `license`, its `dice` coefficient and all matched `licenses` for each `doc_id`.

    "All rights reserved" appears in many licence headers, so it is the `license` only if nothing else matches.

    Matching ignores case, punctuation and the spelling "licence". Where passages overlap, only the better match is
    kept, so closely related licences are not also reported. Ties are broken by longer template, then by name. A
    passage is rejected if it lacks the version stated in its template, directly follows "not" on the same line, or
    adds a "not" before its verb, as in "This work is not licensed under ...".

    Documents without a match, including empty ones, get nulls and an empty list. Rows with the same id, including
    null, are treated as one document.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    spark = documents.sparkSession
    min_dice = Fraction(threshold).limit_denominator(1_000)
    selected_templates = built_in_templates() if templates is None else templates
    templates_df = create_small_df(
        spark, selected_templates, "license STRING, text STRING"
    )
    template_rows = _with_bigrams(
        templates_df.selectExpr("license", f"{_NORMALIZED_TEXT} AS whole")
    ).collect()
    template_rows = [template for template in template_rows if template.bigrams]

    keywords = _select_prefilter_words(
        (template.words for template in template_rows), min_dice
    )
    keyword_pattern = literal(f"(?<![a-z])(?:{'|'.join(sorted(keywords))})")
    texts = with_pushdown_barrier(
        documents.selectExpr(DOC_ID_EXPR, "text"), "whole", _NORMALIZED_TEXT
    )
    matches = _find_matches(
        _with_bigrams(texts.filter(f"whole RLIKE {keyword_pattern}")),
        template_rows,
        min_dice,
    )
    # Reduce each template occurrence to its best passage first, so a looser match cannot suppress an adjacent one.
    occurrences = _suppress_overlapping_matches(
        matches, "rival.template = own.template", Fraction(1, 2)
    )
    best_match = f"min_by(best, IF(best IS NULL, NULL, struct(best.license = {literal(ALL_RIGHTS_RESERVED)}, best)))"
    return (
        _suppress_overlapping_matches(
            occurrences, "rival.license != own.license", 1 - min_dice
        )
        .filter("NOT best.denied")
        .select("doc_id", "best")
        .unionByName(documents.selectExpr(DOC_ID_EXPR), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            *aliased_columns(
                best=best_match, licenses="sort_array(collect_set(best.license))"
            )
        )
        .selectExpr("doc_id", "best.license", "-best.negated_dice AS dice", "licenses")
    )


def _min_shared_bigrams(num_bigrams: int, threshold: Fraction) -> int:
    """Return the minimum number of a template's distinct bigrams that a match must contain."""
    return math.ceil(num_bigrams * threshold / (2 - threshold))


def _meets_dice_threshold(
    shared_count: str, total_size: str, threshold: Fraction
) -> str:
    return f"2L * {threshold.denominator} * {shared_count} >= {threshold.numerator}L * ({total_size})"


def _select_prefilter_words(
    templates: Iterable[Sequence[str]], threshold: Fraction
) -> set[str]:
    """Return keywords such that every match contains at least one.

    Each template contributes its longest words until the uncovered bigrams are too few to reach the threshold.
    """
    keywords = set()
    for words in templates:
        uncovered = set(pairwise(words))
        min_shared = _min_shared_bigrams(len(uncovered), threshold)
        for word in sorted(words, key=len, reverse=True):
            if len(uncovered) < min_shared:
                break
            keywords.add(word)
            uncovered = {bigram for bigram in uncovered if word not in bigram}
    return keywords


def _find_matches(
    texts: DataFrame, templates: Sequence[Row], threshold: Fraction
) -> DataFrame:
    """Return the `best` match for each `doc_id`, text `fingerprint`, template and start position."""
    span_bigrams = (
        "array_distinct(slice(bigrams, span.start + 1, span.end - span.start))"
    )
    counts = (
        "cardinality(own) AS size, cardinality(array_intersect(own, wording)) AS shared"
    )
    span_stats = f"transform(array({span_bigrams}), own -> struct(span.start AS start, span.end AS end, {counts}))[0]"
    negated_verb = f"{is_in('words[place]', GRANTING_VERBS)} AND NOT array_contains(wording, bigrams[place - 1])"
    negated = f"exists(sequence(start, end), place -> opens[place] = {_DENIAL} AND (place = start OR {negated_verb}))"
    rank = "-2D * shared / (size + length) AS negated_dice, -length AS negated_length, license, template, start, end"
    return (
        _with_candidate_spans(
            _join_candidate_templates(texts, templates, threshold), threshold
        )
        .selectExpr("*", f"inline(transform(spans, span -> {span_stats}))")
        .filter(_meets_dice_threshold("shared", "size + length", threshold))
        .filter(
            "forall(version, number -> array_contains(slice(words, start + 1, end - start + 1), number))"
        )
        .groupBy("doc_id", "fingerprint", "template", "start")
        .agg(*aliased_columns(best=f"min(struct({rank}, {negated} AS denied))"))
    )


def _join_candidate_templates(
    texts: DataFrame, templates: Sequence[Row], threshold: Fraction
) -> DataFrame:
    """Add layout columns and join each text to every template with which it shares enough bigrams.

    A template's `length` is its distinct bigram count, and its `extent` is the count including duplicates.
    """
    records, checks = [], ["NULL"]
    for index, row in enumerate(templates):
        bigrams = sorted(set(row.bigrams))
        min_shared = _min_shared_bigrams(len(bigrams), threshold)
        records.append(
            (
                index,
                row.license,
                len(bigrams),
                bigrams,
                min_shared,
                len(row.bigrams),
                _extract_version(row),
            )
        )
        shared_count = f"cardinality(array_intersect(array({', '.join(map(literal, bigrams))}), own))"
        checks.append(
            f"IF(cardinality(own) >= {min_shared} AND {shared_count} >= {min_shared}, {index}, NULL)"
        )
    vocabulary = sorted(
        {0, *(bigram for template in templates for bigram in template.bigrams)}
    )
    in_vocab = (
        f"array_distinct(filter(bigrams, bigram -> {is_in('bigram', vocabulary)}))"
    )
    ids_expr = f"CAST(transform(array({in_vocab}), own -> array_compact(array({', '.join(checks)})))[0] AS ARRAY<INT>)"
    candidates = _with_layout(
        with_pushdown_barrier(texts, "possible", ids_expr).filter(
            "cardinality(possible) > 0"
        )
    )
    pairs = candidates.selectExpr("*", "explode(possible) AS template")
    return pairs.join(
        F.broadcast(create_small_df(texts.sparkSession, records, _TEMPLATE_SCHEMA)),
        "template",
    )


def _extract_version(template: Row) -> list[str]:
    """Return the version components in the licence name that also appear in the template's words."""
    version = re.search(r"\d+(\.\d+)+", template.license)
    return (
        [number for number in version[0].split(".") if number in template.words]
        if version
        else []
    )


def _with_layout(texts: DataFrame) -> DataFrame:
    """Add a `fingerprint`, each word's boundary type (`opens`), and the text, paragraph and line spans (`parts`).

    `start` and `end` are the positions of a part's first and last word. The position after the last word is marked
    as a text boundary.
    """
    level = f"""CASE WHEN place IN (0, cardinality(words)) THEN {_TEXT}
        WHEN contains(gap, {_LINE_BREAK}) THEN IF(gap RLIKE {_PARAGRAPH_BREAK}, {_PARAGRAPH}, {_LINE})
        WHEN words[place - 1] = 'not' AND trim(gap) = '' THEN {_DENIAL}
        ELSE 0 END"""
    annotated = with_pushdown_barrier(
        texts, "opens", f"transform(split(whole, {_WORD}), (gap, place) -> {level})"
    )
    boundaries = (
        "filter(sequence(0, cardinality(words)), place -> opens[place] >= level)"
    )
    size = "cardinality(array_distinct(slice(bigrams, cuts[before] + 1, cut - 1 - cuts[before])))"
    part = f"struct(cuts[before] AS start, cut - 1 AS end, {size} AS size)"
    level_parts = (
        f"transform(slice(cuts, 2, cardinality(cuts)), (cut, before) -> {part})"
    )
    parts = f"flatten(transform(transform(sequence({_LINE}, {_TEXT}), level -> {boundaries}), cuts -> {level_parts}))"
    return with_pushdown_barrier(
        annotated.selectExpr("*", "xxhash64(whole) AS fingerprint"), "parts", parts
    )


def _with_candidate_spans(pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Add the `spans` of all passages that could match the template.

    `hits` holds the positions of the template's bigrams in the text. A run or window can start only where at least
    `fewest` hits fall within the maximum match length.
    """
    numerator, denominator = threshold.as_integer_ratio()
    max_len = f"CAST(extent * {2 * denominator - numerator}L DIV {numerator} AS INT)"
    hits = "filter(sequence(0, cardinality(bigrams) - 1), place -> array_contains(wording, bigrams[place]))"
    anchors = "slice(hits, 1, cardinality(hits) - fewest + 1)"
    earliest = (
        f"greatest(0, get(hits, nth - 1) + 1, hits[nth + fewest - 1] + 1 - {max_len})"
    )
    starts = f"flatten(transform({anchors}, (hit, nth) -> IF({earliest} <= hit, sequence({earliest}, hit), array())))"
    end_range = (
        f"sequence(start + fewest, least(start + {max_len}, cardinality(bigrams)))"
    )
    line_ends = f"IF(opens[start] >= {_LINE}, filter({end_range}, end -> opens[end + 1] >= {_LINE}), array())"
    ends = f"array_union({line_ends}, IF(start + extent <= cardinality(bigrams), array(start + extent), array()))"
    runs = f"flatten(transform({starts}, start -> transform({ends}, end -> struct(start AS start, end AS end))))"
    eligible = f"filter(parts, part -> {_meets_dice_threshold('least(part.size, length)', 'part.size + length', threshold)})"
    spans = f"concat({runs}, transform({eligible}, part -> struct(part.start AS start, part.end AS end)))"
    return with_pushdown_barrier(
        with_pushdown_barrier(pairs, "hits", hits), "spans", spans
    )


def _suppress_overlapping_matches(
    matches: DataFrame, condition: str, max_overlap: Fraction
) -> DataFrame:
    """Drop a match if a better one overlaps more than `max_overlap` of its span and `condition` holds.

    `condition` is a SQL predicate over the match (`own`) and the better match (`rival`).
    """
    overlap = "least(own.end, rival.end) - greatest(own.start, rival.start)"
    exceeds_limit = f"{max_overlap.denominator}L * ({overlap}) > {max_overlap.numerator}L * (own.end - own.start)"
    suppressed = (
        f"exists(slice(ranked, 1, better), rival -> {condition} AND {exceeds_limit})"
    )
    buckets = f"explode(sequence(best.start DIV {_ZONE_WORDS}, best.end DIV {_ZONE_WORDS})) AS zone"
    return (
        matches.selectExpr("*", buckets)
        .groupBy("doc_id", "fingerprint", "zone")
        .agg(*aliased_columns(ranked="sort_array(collect_list(best))"))
        .selectExpr(
            "*",
            f"inline(transform(ranked, (own, better) -> struct(own AS best, {suppressed} AS beaten)))",
        )
        .groupBy("doc_id", "fingerprint", "best")
        .agg(*aliased_columns(beaten="bool_or(beaten)"))
        .filter("NOT beaten")
        .drop("beaten")
    )


def _with_bigrams(texts: DataFrame) -> DataFrame:
    """Tokenise the `whole` column into `words` and hashed `bigrams`, both in text order."""
    words = f"regexp_extract_all(whole, {_WORD}, 0)"
    bigrams = "transform(slice(words, 2, cardinality(words)), (word, before) -> xxhash64(words[before], word))"
    return with_pushdown_barrier(
        with_pushdown_barrier(texts, "words", words), "bigrams", bigrams
    )
