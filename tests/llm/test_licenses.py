import random
import re

from comeback.llm.license_rules import RULES, LicenseRule
from comeback.llm.licenses import scan_licenses
from tests.compare import rows_of
from tests.llm.corpora import make_documents, edge_case_documents, physical_plan

NOTICES = {
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "CC-BY-NC-SA, and elsewhere CC BY": ["cc-by", "cc-by-nc-sa"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "the GNU General\nPublic License, version 3": ["gpl-3.0"],
    "// SPDX-License-Identifier: AGPL-3.0-or-later": ["agpl-3.0"],
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives": ["cc-by-nc-nd"],
    "Copyright (c) 2020. Tous droits réservés.": ["copyright", "reserved"],
    "Kaffee mit Milch; a general public library; acc by; cc byé": [],
}


def detect_without_prefilter(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )
    normalised = f" {' '.join(words)} "
    detections = sorted(
        (
            normalised.count(" ", 0, match.start()),
            normalised.count(" ", 0, match.end()),
            rule_id,
        )
        for rule_id, rule in enumerate(RULES)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalised)
    )
    spans = [(set(range(start, stop)), rule_id) for start, stop, rule_id in detections]
    return [
        (
            *detection,
            any(
                span < other
                or (span & other and not other < span and other_id < rule_id)
                for other, other_id in spans
            ),
        )
        for detection, (span, rule_id) in zip(detections, spans, strict=True)
    ]


def test_most_specific_rule_determines_label(spark):
    scanned = scan_licenses(make_documents(spark, enumerate(NOTICES)))
    assert [row.labels for row in sorted(scanned.collect())] == list(NOTICES.values())
    assert not re.search("Python|Arrow|Exchange", physical_plan(scanned))


def test_detections_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        *NOTICES,
        *(rule.pattern for rule in RULES if "(" not in rule.pattern),
        "gnu",
        "2 0",
    ]
    texts = [" ".join(rng.choices(fragments, k=12)) for _ in range(60)]
    for row in scan_licenses(make_documents(spark, enumerate(texts))).collect():
        actual = [
            (match.start, match.stop, match.rule, match.suppressed)
            for match in row.detections
        ]
        assert actual == detect_without_prefilter(texts[row.doc_id])


def test_ties_resolve_to_earlier_rule(spark):
    rules = [
        LicenseRule("first", "a", "a b", 0.2),
        LicenseRule("second", "b", "a b", 0.9),
    ]
    scanned = scan_licenses(make_documents(spark, [(1, "A, b")]), rules)
    assert rows_of(scanned.select("labels", "score")) == [(["first"], 0.2)]


def test_handles_edge_cases_and_empty_input(spark):
    docs = edge_case_documents(spark, [(11, "CC BY-SA " * 20_000)])
    rows = scan_licenses(docs).collect()
    assert [row.n_words for row in rows] == [
        0,
        0,
        0,
        3,
        25,
        60_000,
        30,
        30,
        30,
        0,
        60_000,
    ]
    assert all(row[2:] == ([], [], 0) for row in rows[:-1])
    assert (len(rows[-1].detections), rows[-1].labels) == (40_000, ["cc-by-sa"])
    assert scan_licenses(docs.limit(0)).isEmpty()
