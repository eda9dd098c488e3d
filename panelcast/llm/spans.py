"""Spark SQL expressions for text spans: arrays of structs with ``kind``, ``start`` and ``end``.

Offsets are 0-based code point positions, and ``end`` is exclusive. All expressions are evaluated
per row, in time close to linear in the text length regardless of the number of spans.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.functions.scalar import quote
from panelcast.functions.scalar import text as string_literal


def let(body: str, **bindings: str) -> str:
    """Wrap ``body`` in SQL bindings, each evaluated once. Later ones may reference earlier ones."""
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def prefix_scan(op_template: str, array_name: str) -> str:
    """Build SQL for an inclusive prefix scan using an associative operator such as ``{} + {}``.

    The stride doubles on each pass. Appending to an accumulator would copy it for every element.
    """
    stride = "shiftleft(1, pass)"
    combined = op_template.format(f"so_far[place - {stride}]", "item")
    return f"""aggregate(
        sequence(0, CAST(log2(greatest(size({array_name}), 1)) AS INT)), {array_name},
        (so_far, pass) -> transform(so_far,
            (item, place) -> IF(place < {stride}, item, {combined})))"""


def running_max_end(spans_name: str) -> str:
    """Build SQL for the maximum end before each sorted span, followed by the overall maximum."""
    ends = f"concat(array(0), transform({spans_name}, span -> span.end))"
    return let(prefix_scan("greatest({}, {})", "ends"), ends=ends)


def find_matches(text_expr: str, pattern: str, context_chars: int) -> str:
    """Build SQL for the leftmost matches of a pattern as (start, end, value, before, after).

    ``before`` and ``after`` hold up to ``context_chars`` characters, stopping at adjacent matches.
    """
    pattern_literal = string_literal(pattern)
    matches_expr = let(
        f"""transform(found, (value, i) -> named_struct(
            'start', ends[i] - length(value), 'end', ends[i], 'value', value,
            'before', right(gaps[i], {context_chars}), 'after', left(gaps[i + 1], {context_chars})))""",
        gaps=f"split({text_expr}, {pattern_literal}, -1)",
        steps="transform(found, (value, i) -> length(gaps[i]) + length(value))",
        ends=prefix_scan("{} + {}", "steps"),
    )
    return let(
        f"IF(size(found) > 0, {matches_expr}, array())",
        found=f"regexp_extract_all({text_expr}, {pattern_literal}, 0)",
    )


def redact(text_col: str, spans_col: str) -> Column:
    """Return ``text_col`` with each span in ``spans_col`` replaced by a ``[KIND]`` placeholder.

    Spans must be sorted by start. Overlapping spans merge into one placeholder with the kind of the
    first. Text without spans, including null text, is returned unchanged.
    """

    # UTF-32 is fixed-width, so the cost of a slice depends on its length rather than its offset.
    # Prepend a byte order mark so that decoding does not strip one that belongs to the text.
    def slice_text(start: str, end: str) -> str:
        bytes_expr = f"substring(wide, 4 * {start} + 1, 4 * ({end} - {start}))"
        return f"decode(concat(X'0000FEFF', {bytes_expr}), 'UTF-32')"

    segments_expr = f"""transform(given.spans, (span, i) -> IF(span.start < covered[i], '',
        concat({slice_text("covered[i]", "span.start")}, '[', upper(span.kind), ']')))"""
    tail_expr = slice_text("element_at(covered, -1)", "length(given.text)")
    redacted_expr = let(
        f"concat(array_join({segments_expr}, ''), {tail_expr})",
        given=f"named_struct('text', {quote(text_col)}, 'spans', {quote(spans_col)})",
        wide="encode(given.text, 'UTF-32')",
        covered=running_max_end("given.spans"),
    )
    return F.expr(
        f"IF(size({quote(spans_col)}) > 0, {redacted_expr}, {quote(text_col)})"
    )
