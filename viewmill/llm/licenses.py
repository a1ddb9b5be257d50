"""License notice detection with ordered signature rules, using only built-in Spark functions."""

import json
import re
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import cache
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    arrays_overlap,
    col,
    exists,
    flatten,
    from_json,
    greatest,
    lit,
    regexp,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    trim,
    when,
    zip_with,
)

from viewmill.llm.jobs import text_or_empty
from viewmill.operators.frames import with_column_computed_once

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_RULE_SCHEMA = """
    rule int, label string, priority int, is_base boolean, keywords array<string>, regex string
"""

# These characters never appear in a word, so they are safe to use as match delimiters.
_OPEN, _CLOSE = "<", ">"


@dataclass(frozen=True)
class LicenseRule:
    """A regex over lowercase, single-spaced words, applied if a text has any of ``keywords``."""

    label: str
    keywords: tuple[str, ...]
    regex: str
    priority: int
    is_base: bool = False


# Generic phrases that are always reported, even when a more specific rule suppresses them.
BASE_RULES = (
    LicenseRule("cc-by", ("cc",), "cc by", 40, is_base=True),
    LicenseRule("gpl", ("license",), "general public license", 40, is_base=True),
    LicenseRule("reserved", ("reserved",), "all rights reserved", 50, is_base=True),
)


@cache
def default_rules() -> tuple[LicenseRule, ...]:
    """Load the rules from ``license_rules.txt`` in file order and append the base rules."""
    rules, priority = [], 0
    for line in (
        Path(__file__).with_name("license_rules.txt").read_text("utf-8").splitlines()
    ):
        if heading := re.match(r"\[(\d+)\]", line):
            priority = int(heading[1])
        elif line and not line.startswith("#"):
            label, keywords, regex = line.split(" | ", 2)
            rules.append(LicenseRule(label, tuple(keywords.split()), regex, priority))
    return (*rules, *BASE_RULES)


def find_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``detections``, sorted by position, for each input row.

    Only A to Z are lowercased, and a word is a run of digits, letters and non-ASCII characters.
    Each detection has zero-based ``first_word`` and ``last_word`` indices, plus ``rule``,
    ``label``, ``priority`` and ``is_base``. ``is_suppressed`` is set if it overlaps a detection of
    higher priority or is contained in one of equal priority; for identical spans, the earlier rule
    takes precedence.

    Null and empty texts have no words and no detections. No shuffle is needed, and the cost is
    linear in text length.
    """
    rules_array = _build_rules_array(default_rules() if rules is None else rules)
    lowercased = translate(text_or_empty(), _UPPER_CASE, _UPPER_CASE.lower())
    normalized = trim(regexp_replace(lowercased, _WORD_SEPARATOR_PATTERN, " "))
    df = with_column_computed_once(
        docs.select(col("doc_id").cast("long"), "text"), "line", normalized
    )

    keywords = array_distinct(flatten(rules_array["keywords"]))
    prefilter = _let(
        split("line", " "),
        lambda words: struct(
            size(words).alias("size"),
            array_intersect(words, keywords).alias("keywords"),
        ),
    )
    df = with_column_computed_once(df, "gate", prefilter)

    def has_match(rule: Column) -> Column:
        return arrays_overlap(rule.keywords, "gate.keywords") & regexp(
            "line", rule.regex
        )

    candidate_rules = when(size("gate.keywords") > 0, rules_array).otherwise(
        F.slice(rules_array, 1, 0)
    )
    matches = transform(F.filter(candidate_rules, has_match), _match_rule)
    df = with_column_computed_once(df, "detections", _let(matches, _suppress_overlaps))
    n_words = when(col("line") == "", 0).otherwise(col("gate.size")).cast("long")
    return df.select("doc_id", n_words.alias("n_words"), "detections")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how many times ``body`` references it."""
    return transform(array(value), body)[0]


def _build_rules_array(rules: Sequence[LicenseRule]) -> Column:
    """Build a constant array of the rules, with each regex anchored to word boundaries."""
    entries = [
        {**asdict(rule), "rule": index, "regex": f"(?<![^ ])(?:{rule.regex})(?![^ ])"}
        for index, rule in enumerate(rules)
    ]
    return from_json(lit(json.dumps(entries)), f"array<struct<{_RULE_SCHEMA}>>")


def _match_rule(rule: Column) -> Column:
    """Find one rule's detections by delimiting its matches and splitting the text into words."""

    def find_indices(words: Column, predicate: Callable[[Column], Column]) -> Column:
        return array_compact(transform(words, lambda word, i: when(predicate(word), i)))

    def build_detection(first: Column, last: Column) -> Column:
        span = first.cast("long").alias("first_word"), last.cast("long").alias(
            "last_word"
        )
        metadata = (
            rule[name].alias(name) for name in ("rule", "label", "priority", "is_base")
        )
        return struct(*span, *metadata)

    return _let(
        split(regexp_replace("line", rule.regex, lit(f"{_OPEN}$0{_CLOSE}")), " "),
        lambda words: zip_with(
            find_indices(words, lambda word: word.startswith(_OPEN)),
            find_indices(words, lambda word: word.endswith(_CLOSE)),
            build_detection,
        ),
    )


def _suppress_overlaps(matches: Column) -> Column:
    """Sort all detections and flag those suppressed by an overlapping detection.

    Each is compared only with a window of its neighbours. Matches of one rule never overlap, so the
    window radius is bounded by the number of rules times the longest match length in words.
    """

    def flag_suppressed(detections: Column, radius: Column) -> Column:
        def flag_detection(detection: Column, index: Column) -> Column:
            window = F.slice(
                detections, greatest(lit(1), index + 1 - radius), 2 * radius + 1
            )
            return detection.withField(
                "is_suppressed",
                exists(window, lambda x: _takes_precedence(x, detection)),
            )

        return transform(detections, flag_detection)

    def compute_radius(detections: Column) -> Column:
        max_length = array_max(
            transform(detections, lambda x: x.last_word - x.first_word + 1)
        )
        return (max_length * size(matches)).cast("int")

    return _let(
        sort_array(flatten(matches)),
        lambda detections: _let(
            compute_radius(detections),
            lambda radius: flag_suppressed(detections, radius),
        ),
    )


def _takes_precedence(other: Column, current: Column) -> Column:
    overlaps = (other.first_word <= current.last_word) & (
        current.first_word <= other.last_word
    )
    contains = (other.first_word <= current.first_word) & (
        current.last_word <= other.last_word
    )
    is_longer = (
        other.last_word - other.first_word > current.last_word - current.first_word
    )
    wins_tiebreak = contains & (is_longer | (other.rule < current.rule))
    return when(other.priority == current.priority, wins_tiebreak).otherwise(
        overlaps & (other.priority > current.priority)
    )
