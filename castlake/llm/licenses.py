"""Detect license and rights statements in text using prioritized regex rules."""

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import cache, partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_max, sort_array, zeroifnull

from castlake.llm.batches import cut, of_texts
from castlake.llm.corpus import doc_id, spread
from castlake.llm.license_rules import MENTION, RULES, Rule
from castlake.llm.words import ALPHANUMERIC_RULE, split_words

_SCAN_SCHEMA = (
    "struct<n_words: long, "
    "detections: array<struct<start: long, end: long, label: string, kind: string, priority: int, stands: boolean>>>"
)
_DETECTION_TYPE = pa.struct(
    {
        "start": "int64",
        "end": "int64",
        "label": "string",
        "kind": "string",
        "priority": "int32",
        "stands": "bool",
    }
)


def scan_licenses(documents_df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each document's `doc_id`, `n_words`, all `detections` in text order, `labels` and `score`.

    A detection covers the word range [`start`, `end`). It is accepted (`stands` is true) unless it overlaps an
    accepted detection of higher priority or is contained in one of equal priority; for identical spans, the
    earlier rule wins. `labels` and `score` use only accepted detections, excluding mentions. The score is their
    highest priority divided by 100. Null and empty texts have no words, no labels and a score of 0. Each row is
    scanned independently, without a shuffle.
    """
    scan_col = of_texts(
        documents_df.sparkSession, partial(_scan_batch, tuple(rules)), _SCAN_SCHEMA
    )
    scanned_df = (
        spread(documents_df)
        .select(doc_id(), scan_col.alias("scan"))
        .select("doc_id", "scan.*")
    )
    accepted = F.filter(
        "detections", lambda detection: detection.stands & (detection.label != MENTION)
    )
    return scanned_df.withColumns(
        {
            "labels": sort_array(array_distinct(accepted["label"])),
            "score": zeroifnull(array_max(accepted["priority"])) / 100,
        }
    )


class LicenseScanner:
    """Rule matcher that uses one Aho-Corasick pass to skip rules whose keyword is absent from the text."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._patterns = [re.compile(f" (?:{rule.pattern})(?= )") for rule in rules]
        self._keywords = ahocorasick.Automaton()
        for rule_id, rule in enumerate(rules):
            self._keywords.add_word(
                rule.keyword, (*self._keywords.get(rule.keyword, ()), rule_id)
            )
        self._keywords.make_automaton()

    def detections(self, text: str) -> list[tuple[int, int, str, str, int, bool]]:
        """Return the detections in `text`, which must have a single space before, between and after its words."""
        candidate_ids = (
            {
                rule_id
                for _, rule_ids in self._keywords.iter(text)
                for rule_id in rule_ids
            }
            if self._rules
            else ()
        )
        matches = [
            (start, end, rule_id)
            for rule_id in candidate_ids
            for start, end in self._spans(rule_id, text)
        ]
        matches.sort(
            key=lambda match: (
                -self._rules[match[2]].priority,
                match[0] - match[1],
                match[2],
            )
        )

        # Per word position, track the highest priority and furthest end of the accepted detections covering it.
        max_priority = defaultdict(int)
        max_end = defaultdict(int)
        detections = []
        for start, end, rule_id in matches:
            rule = self._rules[rule_id]
            is_accepted = max_end[start] < end and all(
                max_priority[pos] <= rule.priority for pos in range(start, end)
            )
            if is_accepted:
                for pos in range(start, end):
                    max_priority[pos], max_end[pos] = rule.priority, max(
                        max_end[pos], end
                    )
            detections.append(
                (start, end, rule.label, rule.kind, rule.priority, is_accepted)
            )
        return sorted(detections)

    def _spans(self, rule_id: int, text: str) -> list[tuple[int, int]]:
        spans, start, char_offset = [], 0, 0
        for match in self._patterns[rule_id].finditer(text):
            start = start + text.count(" ", char_offset, match.start())
            char_offset = match.start()
            spans.append((start, start + match[0].count(" ")))
        return spans


@cache
def _get_scanner(rules: tuple[Rule, ...]) -> LicenseScanner:
    return LicenseScanner(rules)


def _scan_batch(rules: tuple[Rule, ...], texts: pa.Array) -> pa.Array:
    scanner = _get_scanner(rules)
    words = split_words(texts, ALPHANUMERIC_RULE)
    normalized_texts = cut(words.data, words.offsets[words.bounds]).to_pylist()
    detections = [
        scanner.detections(text.decode(errors="replace") + " ")
        for text in normalized_texts
    ]
    return pa.StructArray.from_arrays(
        [words.lengths, pa.array(detections, pa.list_(_DETECTION_TYPE))],
        ["n_words", "detections"],
    )
