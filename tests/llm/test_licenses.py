"""Test license scanning against hand-labelled notices and a reference scan with no prefilter."""

import random
import re

import pytest

from tests.helpers import sort_rows, rows_of
from tests.llm.corpora import documents, make_edge_case_rows
from viewmill.llm.licenses import LicenseRule, default_rules, find_licenses
from viewmill.llm.queries import license_findings

NOTICES = {
    "Released under the MIT License.": "mit",
    "Licensed under the Apache License, Version 2.0.": "apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "gpl-3.0",
    "GNU Lesser General Public License v2.1": "lgpl-2.1",
    "the GNU Affero General Public License": "agpl",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "CC BY-NC-SA 3.0": "cc-by-nc-sa",
    "Creative Commons Attribution-ShareAlike 4.0": "cc-by-sa",
    "https://creativecommons.org/publicdomain/zero/1.0/": "cc0-1.0",
    "// SPDX-License-Identifier: MIT-0": "mit-0",
    "SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0",
    "a 3-clause BSD license": "bsd-3-clause",
    "GPLv3": "gpl-3.0",
    "Available under LGPL3.": "lgpl-3.0",
    "Tous droits réservés.": "reserved",
    "ALL RIGHTS\nRESERVED": "reserved",
    "Er kam mit einer Lizenz. An accident by the public library.": None,
}

# Matches an innermost group, character class or optional character, plus any ? or {0,n} quantifier.
OPTIONAL_OR_GROUP_PATTERN = re.compile(
    r"(?:\(([^()]*)\)|\[([^]]*)\]|([^])])(?=\?))(\?|\{0,\d+\})?"
)


def spellings(regex):
    """Expand a rule's regex into all matching phrases, using placeholders for wildcards."""
    pattern = (
        regex.replace(r"\d", "4").replace(r"\S+", "any").replace("[1-4]", "[1234]")
    )
    if not (match := OPTIONAL_OR_GROUP_PATTERN.search(pattern)):
        return set(pattern.split("|"))
    group, char_class, char, optional = match.groups()
    options = [
        *(group.split("|") if group else char_class or char),
        *([""] if optional else []),
    ]
    prefix = pattern[: match.start()]
    suffix = pattern[match.end() :]
    return {
        phrase for option in options for phrase in spellings(prefix + option + suffix)
    }


def reference_license_scan(text, rules):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    normalized = " ".join(words)
    hits = sorted(
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule_id,
        )
        for rule_id, rule in enumerate(rules)
        for match in re.finditer(
            f"(?<![^ ])(?:{rule.regex})(?![^ ])", normalized, re.ASCII
        )
    )

    def suppresses(other, hit):
        priority_diff = rules[other[2]].priority - rules[hit[2]].priority
        if priority_diff:
            return priority_diff > 0 and other[0] <= hit[1] and hit[0] <= other[1]
        if other[:2] == hit[:2]:
            return other[2] < hit[2]
        return other[0] <= hit[0] and hit[1] <= other[1]

    def to_detection(hit):
        rule = rules[hit[2]]
        return (
            *hit,
            rule.label,
            rule.priority,
            rule.is_base,
            any(suppresses(h, hit) for h in hits),
        )

    return len(words), list(map(to_detection, hits))


def test_at_least_200_default_rules_and_none_matches_empty_string():
    assert len(default_rules()) >= 200
    assert not any(re.fullmatch(rule.regex, "") for rule in default_rules())


def test_every_spelling_passes_prefilter_and_no_rule_is_always_suppressed(spark):
    rules = default_rules()
    rows = [
        (n, phrase) for n, rule in enumerate(rules) for phrase in spellings(rule.regex)
    ]
    actual = rows_of(
        find_licenses(documents(spark, enumerate(phrase for _, phrase in rows)))
    )
    missed_phrases, unsuppressed_ids = [], set()
    for (rule_id, phrase), (_, _, detections) in zip(rows, actual, strict=True):
        if not any(d.rule == rule_id for d in detections):
            missed_phrases.append(phrase)
        if any(d.rule == rule_id and not d.is_suppressed for d in detections):
            unsuppressed_ids.add(rule_id)
    assert missed_phrases == []
    assert [
        rule for rule_id, rule in enumerate(rules) if rule_id not in unsuppressed_ids
    ] == []


def test_selects_most_specific_rule_without_python_udf_or_shuffle(spark, tmp_path):
    documents(spark, enumerate(NOTICES)).write.parquet(str(tmp_path / "docs"))
    result = find_licenses(spark.read.parquet(str(tmp_path / "docs")))
    labels = [
        [d.label for d in row[2] if not d.is_suppressed] for row in rows_of(result)
    ]
    assert labels == [[label] if label else [] for label in NOTICES.values()]
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("EvalPython|InPandas|InArrow|Exchange", plan)


OVERLAPPING_RULES = [
    LicenseRule("ab", ("a",), "a b", 50),
    LicenseRule("same", ("b",), "a b", 50),
    LicenseRule("wide", ("a",), "a( b)+( c)?", 50),
    LicenseRule("high", ("c",), "c a", 60),
    LicenseRule("low", ("b",), "b", 10),
]


@pytest.mark.parametrize(
    "rules, parts", [(default_rules(), [*NOTICES]), (OVERLAPPING_RULES, [*"abbc"])]
)
def test_detections_match_reference_scan(spark, rules, parts):
    rng = random.Random(0)
    random_texts = [
        " ".join(rng.choices(parts, k=size)) for size in [*range(1, 25), 200]
    ]
    rows = [*make_edge_case_rows(), *enumerate(random_texts, start=100)]
    expected = sort_rows(
        (doc_id, *reference_license_scan(text, rules)) for doc_id, text in rows
    )
    assert rows_of(find_licenses(documents(spark, rows), rules)) == expected


def test_license_findings_include_every_base_rule_match(spark, tmp_path):
    texts = [None, "x CC_BY-NC; cc by, écc by. General public licenses", "MIT license"]
    rows = enumerate(texts, start=1)
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert rows_of(license_findings(spark, tmp_path)) == [
        (1, 0, 0, None, None, "", "", 0.0),
        (2, 11, 2, 1, 4, "cc-by", "cc-by,cc-by-nc", 0.75),
        (3, 2, 0, None, None, "", "mit", 0.6),
    ]
