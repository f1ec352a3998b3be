import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from metricroll.llm import queries
from metricroll.llm.license_signatures import NAME, SIGNATURES, VERSION, Signature
from metricroll.llm.licenses import LICENSE_WORD_PATTERN, scan_licenses
from metricroll.sources.tables import read_table
from tests.helpers import final_plan, collect_sorted
from tests.llm.corpus import (
    ascii_lower,
    make_documents_df,
    edge_case_rows,
    sort_rows,
    read_sample_rows,
)

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Synthetic license notices and their expected labels.
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "cc-by-nc-sa": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa-3.0"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": ["cc-by-nc-nd-4.0"],
    "the GNU General Public License, version 3.": ["gpl-3.0"],
    "GNU General Public License as published by the Free Software Foundation; either\n * version 2 of the License, or "
    "(at your option) any later version.": ["gpl-2.0-or-later"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "SPDX-License-Identifier: BSD-3-Clause OR MPL-2.0": ["bsd-3-clause", "mpl-2.0"],
    "Copyright (c) 2020 Nobody. Tous droits réservés.": [
        "all-rights-reserved",
        "copyright",
    ],
    "Er kam mit Lizenz und Hut; submit license; acc by; an Apache licensed pilot": [],
}


def lowercase_words(text):
    return re.findall(LICENSE_WORD_PATTERN, ascii_lower(text))


def reference_phrase_matches(doc_id, text):
    words = lowercase_words(text)
    ngrams = [
        (start, " ".join(words[start : start + size]))
        for size in (2, 4)
        for start in range(len(words) - size + 1)
    ]
    matches = [(start, PHRASES[ngram]) for start, ngram in ngrams if ngram in PHRASES]
    positions = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def reference_license_detections(text, signatures):
    """Detect licenses without the keyword prefilter, resolving overlaps by comparing all pairs of matches."""
    normalized = " ".join(lowercase_words(text))
    matches = []
    for rule_index, signature in enumerate(signatures):
        for match in re.finditer(
            f"(?<![^ ])(?:{signature.pattern})(?![^ ])", normalized
        ):
            first_word, last_word = (
                normalized.count(" ", 0, offset) for offset in match.span()
            )
            matches.append(
                (first_word, last_word, signature.label, signature.priority, rule_index)
            )

    def suppresses(a, b):
        if a[3] != b[3]:
            return a[3] > b[3] and a[0] <= b[1] and b[0] <= a[1]
        return a[0] <= b[0] and b[1] <= a[1] and (a[:2] != b[:2] or a[4] < b[4])

    return [
        (*detection, any(suppresses(other, detection) for other in matches))
        for detection in sorted(matches)
    ]


def test_query_detects_common_license_names(spark, medium_dir, tmp_path):
    rows = [
        *read_sample_rows(medium_dir, "documents", "doc_id", "text"),
        *edge_case_rows(),
        *enumerate(NOTICES),
    ]
    rows += [
        (-1, "CC_BY cc by cc by MİT license, apache\nLICENSE"),
        (-2, "x cc by " * 20_000),
    ]
    make_documents_df(spark, rows, clashing=True).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = queries.document_licenses(spark, str(tmp_path)).collect()
    assert sort_rows(row[:6] for row in actual) == sort_rows(
        reference_phrase_matches(*row) for row in rows
    )
    for row in actual:
        assert set(row.labels.split(",")) | {""} == {
            "",
            *row.base_labels.split(","),
            *row.resolved_labels.split(","),
        }
        assert (0 < row.score <= 1) if row.labels else row.score == 0


def test_notices_resolve_to_most_specific_label(spark):
    assert (
        dict(
            collect_sorted(
                scan_licenses(make_documents_df(spark, enumerate(NOTICES))),
                "text",
                "licenses",
            )
        )
        == NOTICES
    )


def test_keyword_prefilter_and_local_overlap_resolution_match_brute_force(spark):
    rng = random.Random(0)
    texts = [" ".join(rng.choices(list(NOTICES), k=8)) for _ in range(30)]
    for text, detections in collect_sorted(
        scan_licenses(make_documents_df(spark, enumerate(texts))), "text", "detections"
    ):
        assert detections == reference_license_detections(text, SIGNATURES)


def test_random_overlaps_resolve_by_priority_containment_and_rule_order(spark):
    rng = random.Random(1)
    patterns = ["a b", "a b", "b c", "a(?: b)+", "c", "c a b c", "b [^ ]+ a"]
    signatures = [
        Signature(str(n), pattern, VERSION if n % 3 == 2 else NAME)
        for n, pattern in enumerate(patterns)
    ]
    docs_df = make_documents_df(
        spark, [(n, " ".join(rng.choices("abc", k=40))) for n in range(60)]
    )
    for text, detections in collect_sorted(
        scan_licenses(docs_df, signatures), "text", "detections"
    ):
        assert detections == reference_license_detections(text, signatures)


@settings(deadline=None, max_examples=1_500, suppress_health_check=list(HealthCheck))
@given(st.data())
def test_every_match_contains_signature_keywords(data):
    signature = data.draw(st.sampled_from(SIGNATURES))
    assert set(signature.keywords()) <= set(
        data.draw(st.from_regex(signature.pattern, fullmatch=True)).split(" ")
    )


@pytest.mark.parametrize(
    "pattern", ["mit|bsd", "(?:mit|bsd)", "licen[sc]e", "gpl?", "mit license|bsd"]
)
def test_signature_without_keyword_raises(pattern):
    with pytest.raises(ValueError, match="no word"):
        Signature("any", pattern, NAME).keywords()


def test_scan_runs_in_single_jvm_pass_and_handles_empty_input(spark, small_dir):
    plan = final_plan(
        scan_licenses(read_table(spark, small_dir, "documents")).filter("score > 0.5")
    )
    assert (
        plan.count("regexp_extract_all(") == 1
        and "Exchange" not in plan
        and "Python" not in plan
    )
    assert collect_sorted(scan_licenses(make_documents_df(spark, []))) == []
