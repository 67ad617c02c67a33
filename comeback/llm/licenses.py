"""Detect license notices with prioritized regex rules, in a single scan using only SQL functions.

Each text is tokenized, and only rules whose keyword appears in it are evaluated. Overlapping
detections are then resolved: one strictly contained in another is suppressed (e.g. ``cc by``
inside ``cc by nc``), and for partial overlaps the earlier rule takes precedence.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.llm.license_rules import RULES, LicenseRule
from comeback.llm.rows import ascii_lower, sanitize_text

_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Wrap each match in angle brackets, which no word contains, to recover its word offsets.
_MARKED_WORDS = "split(regexp_replace(line, r.pattern, ' <$1>'), ' ')"
_SPANS = """zip_with(
    array_compact(transform(marked, (word, i) -> IF(startswith(word, '<'), i - 1L, NULL))),
    array_compact(transform(marked, (word, i) -> IF(endswith(word, '>'), bigint(i), NULL))),
    (a, b) -> struct(
        a AS start, b AS stop, r.rule AS rule, r.label AS label, r.confidence AS confidence)
)"""
_DETECTIONS = f"transform(matching, r -> transform(array({_MARKED_WORDS}), marked -> {_SPANS})[0])"

# Each rule starts at most one detection per word, which bounds the search window for overlaps.
_OVERLAP_RADIUS = (
    "int(size(matching) * array_max(transform(found, d -> d.stop - d.start)))"
)
_SUPPRESSED = """exists(slice(found, greatest(i + 1 - reach, 1), 2 * reach + 1), o -> CASE
    WHEN o.start = d.start AND o.stop = d.stop THEN o.rule < d.rule
    WHEN o.start <= d.start AND d.stop <= o.stop THEN true
    WHEN d.start <= o.start AND o.stop <= d.stop THEN false
    ELSE o.start < d.stop AND d.start < o.stop AND o.rule < d.rule
END)"""
_RESOLVED = f"""transform(found, (d, i) -> struct(
    d.start AS start, d.stop AS stop, d.rule AS rule, d.label AS label, d.confidence AS confidence,
    {_SUPPRESSED} AS suppressed
))"""


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Detect license notices in each row (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``detections``, ``labels`` and ``score``. Words are split on
    non-alphanumeric ASCII characters. Each detection has zero-based word offsets ``start`` and
    ``stop`` (exclusive), a ``rule`` index, a ``label``, a ``confidence`` and a ``suppressed`` flag.
    ``labels`` holds the sorted distinct labels of the unsuppressed detections, and ``score`` is
    their highest confidence, or 0 if there are none.

    Texts are never truncated; null and empty texts have no words and no detections. If two rules
    match the same span, the earlier one takes precedence. Duplicate rows are preserved, and empty
    input returns no rows. Other columns are ignored.
    """
    rule_map = _rules_by_keyword(rules)
    words = F.array_remove(
        F.split(ascii_lower(sanitize_text()), _SEPARATOR_PATTERN), ""
    )
    keywords = F.array_intersect("words", F.map_keys(rule_map))
    return (
        docs.select("doc_id", words.alias("words"))
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.expr("concat(' ', array_join(words, ' '), ' ') AS line"),
            F.flatten(F.transform(keywords, lambda keyword: rule_map[keyword])).alias(
                "gated"
            ),
        )
        .withColumn(
            "matching", F.expr("filter(gated, r -> regexp_like(line, r.pattern))")
        )
        .withColumn("found", F.expr(f"sort_array(flatten({_DETECTIONS}))"))
        # Use explode so the optimizer can't inline the radius and recompute it per detection.
        .withColumn("reach", F.expr(f"explode(array({_OVERLAP_RADIUS}))"))
        .withColumn("detections", F.expr(_RESOLVED))
        .withColumn("standing", F.expr("filter(detections, d -> NOT d.suppressed)"))
        .selectExpr(
            "doc_id",
            "n_words",
            "detections",
            "sort_array(array_distinct(standing.label)) AS labels",
            "coalesce(array_max(standing.confidence), 0D) AS score",
        )
    )


def _rules_by_keyword(rules: Sequence[LicenseRule]) -> Column:
    """Build one constant keyword-to-rules map, so the query plan doesn't grow with rule count."""
    grouped: dict[str, list[dict]] = {}
    for index, rule in enumerate(rules):
        entry = {**rule._asdict(), "rule": index, "pattern": f" ({rule.pattern})(?= )"}
        grouped.setdefault(rule.keyword, []).append(entry)
    rule_schema = "rule: int, label: string, confidence: double, pattern: string"
    return F.from_json(
        F.lit(json.dumps(grouped)), f"map<string, array<struct<{rule_schema}>>>"
    )
