"""Scan text for credentials.

A single Aho-Corasick pass finds the keywords of all rules. Each rule's regex runs only at its own
keyword hits, anchored at that offset, and embedded checksums then filter out false positives. The
cost per character therefore does not grow with the number of keywords.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from panelcast.llm.frames import utf8
from panelcast.llm.secret_rules import DEFAULT_RULES, Rule
from panelcast.llm.workers import prepare_text_workers

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "checked": pa.bool_(),
        }
    )
)


def find_secrets(
    documents: DataFrame, text_col: str = "text", rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Add a ``secrets`` array of (kind, start, end, checked) to every row, without a shuffle.

    Offsets are in code points, ``end`` is exclusive, and ``checked`` means the secret passed its
    rule's check. Each rule yields its leftmost non-overlapping matches, but spans from different
    rules may overlap. Spans are sorted by start, then by rule order, and can be passed to
    ``spans.redact``. Null or empty text yields no spans, and long text is scanned in full.
    Duplicate rows are preserved, empty input gives empty output, and an existing ``secrets`` column
    is overwritten.
    """
    prepare_text_workers(documents.sparkSession)

    @F.arrow_udf(from_arrow_type(_SPANS_TYPE))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(rules)
        for batch in batches:
            spans = [
                scanner.scan(text.as_py().decode(errors="replace")) for text in batch
            ]
            yield pa.array(spans, _SPANS_TYPE)

    return documents.withColumn("secrets", scan(utf8(text_col)))


class Scanner:
    """Secret scanner that compiles its rules once for reuse across texts."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._alphabets = {
            rule_id: bytes(chr(byte) in rule.alphabet for byte in range(256))
            for rule_id, rule in enumerate(rules)
            if rule.alphabet
        }
        rule_ids_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                rule_ids_by_keyword[keyword.lower()].append(rule_id)
        self._automaton = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self._automaton.add_word(keyword, (len(keyword), rule_ids))
        self._automaton.make_automaton()

    def scan(self, text: str) -> list[tuple[str, int, int, bool]]:
        """Return a (kind, start, end, checked) tuple for each secret in the text."""
        spans, last_end = [], defaultdict(int)
        for start, rule_id in sorted(self._hits(text)):
            if start >= last_end[rule_id] and (
                match := self._patterns[rule_id].match(text, start)
            ):
                last_end[rule_id] = match.end()
                rule = self._rules[rule_id]
                if rule.accepts(match):
                    spans.append(
                        (rule.kind, start, match.end(), rule.check is not None)
                    )
        return spans

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield (start offset, rule index) for each candidate match."""
        # Use one byte per code point to preserve offsets, which Unicode lowercasing could shift.
        ascii_bytes = text.encode("ascii", "replace")
        if len(self._automaton):
            for last_idx, (length, rule_ids) in self._automaton.iter(
                ascii_bytes.lower().decode()
            ):
                yield from ((last_idx + 1 - length, rule_id) for rule_id in rule_ids)
        for rule_id, translation_table in self._alphabets.items():
            mask = ascii_bytes.translate(translation_table) + b"\0"
            min_run = b"\1" * self._rules[rule_id].min_length
            end = 0
            while (start := mask.find(min_run, end)) >= 0:
                yield start, rule_id
                end = mask.index(0, start)
