"""Format conversations as training windows with a loss mask, using only Spark SQL.

Prefix sums give each turn its token offset within the conversation. With a fixed stride, that
offset alone determines which window the turn belongs to and which later windows may repeat it as
history. No step holds more than one window, or one range of turn numbers, of a conversation.
Ranges skewed by many duplicate or null turn numbers are split further.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.frames import column, text_or_empty
from panelcast.llm.prefix_sums import (
    range_offsets,
    split_crowded_ranges,
    with_amount_before,
)
from panelcast.llm.spans import let, prefix_scan

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Per-turn template overhead: the two markers, the role and two line breaks.
TEMPLATE_TOKENS = 5
# Approximates a tokenizer: up to six letters, up to three digits, or any other non-space character.
TOKEN_PATTERN = r"\p{L}{1,6}|\p{N}{1,3}|\S"

_RANGE_BITS = 8
_UNNUMBERED_RANGE = 2**63 - 1
_TURN_ORDER = ("turn", "role", "text", "amount")


def escape(text: Column) -> Column:
    r"""Escape special tokens: ``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|``, and so on."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def format_conversations(
    turns: DataFrame,
    budget: int = 2048,
    history: int = 512,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    tokens: str | None = None,
) -> DataFrame:
    """Split conversations at turn boundaries into windows of at most ``budget`` tokens.

    Every turn is new in exactly one window. Later windows start by repeating the initial system
    turn, if any, and as many immediately preceding turns as fit in both ``history`` tokens and half
    the budget left after the system turn. ``tokens`` names a column of token counts; if omitted,
    counts are estimated. The result has one row per window:

    - ``conv_id`` and ``window_id``, which increases within a conversation but is not consecutive;
    - ``text``, ``n_tokens`` and ``n_repeated``, the number of leading turns repeated as context;
    - ``loss_spans``: start and exclusive end, in code points, of each new assistant message;
    - ``over_budget``: a turn too long for any window gets its own and is never truncated.

    Turns are ordered by the integer column ``turn``, nulls last, then by role and text. Duplicate
    rows count as separate turns. A null text or role is treated as empty and a null token count as
    0. Rows with a null conversation id form one conversation. Other columns are ignored, and empty
    input yields no windows.
    """
    if not 0 <= history < budget:
        raise ValueError("history must be at least 0 and less than the budget")
    token_count = (
        column(tokens) if tokens else F.regexp_count(column(text), F.lit(TOKEN_PATTERN))
    )
    turn_number = column(turn).cast("long")
    rows = turns.select(
        F.struct(column(conversation).alias("id")).alias("group"),
        F.coalesce(
            F.shiftright(turn_number, _RANGE_BITS), F.lit(_UNNUMBERED_RANGE)
        ).alias("range"),
        turn_number.alias("turn"),
        text_or_empty(role).alias("role"),
        text_or_empty(text).alias("text"),
        (F.greatest(token_count.cast("long"), F.lit(0)) + TEMPLATE_TOKENS).alias(
            "amount"
        ),
    )
    rows = split_crowded_ranges(rows, *_TURN_ORDER)
    return _render_windows(_collect_window_turns(_place(rows, budget, history)), budget)


def read_new_turns(text: Column, n_repeated: Column) -> Column:
    """Extract the role and original text of each new (non-repeated) turn in a window."""
    parts = F.split(text, re.escape(TURN_END))
    new_turns = F.filter(
        parts, lambda part, index: (index >= n_repeated) & (part != "")
    )

    def parse_turn(part: Column) -> Column:
        header = F.substring_index(part, "\n", 1)
        return F.struct(
            F.url_decode(F.substr(header, F.lit(len(TURN_START) + 1))).alias("role"),
            unescape(F.substr(part, F.length(header) + 2)).alias("text"),
        )

    return F.transform(new_turns, parse_turn)


def read_targets(text: Column, loss_spans: Column) -> Column:
    """Extract the original text of each span in a window's loss mask."""
    return F.transform(
        loss_spans,
        lambda span: unescape(F.substr(text, span.start + 1, span.end - span.start)),
    )


def _turn_header(role: Column) -> Column:
    return F.concat(F.lit(TURN_START), F.url_encode(role), F.lit("\n"))


def _format_turn(role: Column, text: Column) -> Column:
    return F.concat(_turn_header(role), escape(text), F.lit(TURN_END))


def _place(rows: DataFrame, budget: int, history: int) -> DataFrame:
    """Assign each turn its primary window (``home``) and the ``last`` window that may repeat it.

    Window 2k starts at token k * stride and is the primary window for turns that end in its last
    ``stride`` tokens. A turn that starts too early to fit is assigned to the odd-numbered window
    after the one whose last ``stride`` tokens contain its start.
    """
    system_turn = F.when(F.col("role") == "system", F.struct("text", "amount")).alias(
        "system"
    )
    window_spec = Window.partitionBy("group").orderBy("range")
    first_turn = F.min(F.struct("turn", "role", system_turn))
    offsets = range_offsets(rows, first_turn["system"].alias("system"))
    offsets = offsets.withColumn("system", F.first("system").over(window_spec))
    expressions = {
        "system_tokens": "coalesce(system.amount, 0)",
        "room": f"greatest({budget} - system_tokens, 1)",
        "history": f"least({history}, room DIV 2)",
        "stride": "room - history",
        "start": "before - system_tokens",
        "first_cell": "greatest(start - history, 0) DIV stride",
        "last_cell": "greatest(start + amount - 1 - history, 0) DIV stride",
        "home": "IF(greatest(start, 0) >= last_cell * stride, 2 * last_cell, 2 * first_cell + 1)",
        "last": f"""IF(total <= {budget} OR start < 0 OR amount > history, home,
            greatest(home, 2 * ((start + history) DIV stride), 2 * (start DIV stride) + 1))""",
    }
    assigned_turns = with_amount_before(rows, offsets, *_TURN_ORDER)
    for name, expression in expressions.items():
        assigned_turns = assigned_turns.withColumn(name, F.expr(expression))
    return assigned_turns


def _collect_window_turns(assigned_turns: DataFrame) -> DataFrame:
    """Collect each window's new turns, preceded by as much history as fits."""
    turn = F.struct(
        "start",
        "amount",
        (F.col("window_id") == F.col("home")).alias("new"),
        (F.col("role") == "assistant").alias("assistant"),
        F.length(_turn_header(F.col("role"))).alias("header_chars"),
        _format_turn(F.col("role"), F.col("text")).alias("text"),
    )
    windows = (
        assigned_turns.withColumn("window_id", F.explode(F.sequence("home", "last")))
        .groupBy("group", "window_id")
        .agg(
            F.sort_array(F.collect_list(turn)).alias("turns"),
            F.expr("first(IF(window_id > 0, system, NULL)) AS system"),
            F.expr(
                "min(start - history) FILTER (WHERE window_id = home) AS history_from"
            ),
            F.expr(
                "max(start + amount - room) FILTER (WHERE window_id = home) AS room_from"
            ),
        )
    )
    trimmed_turns = (
        "filter(turns, t -> t.new OR t.start >= greatest(history_from, room_from))"
    )
    return windows.where("history_from IS NOT NULL").withColumn(
        "turns", F.expr(trimmed_turns)
    )


def _render_windows(windows: DataFrame, budget: int) -> DataFrame:
    system_prompt = F.coalesce(
        _format_turn(F.lit("system"), F.col("system.text")), F.lit("")
    )
    loss_spans = let(
        f"""array_compact(transform(turns, (t, i) -> IF(t.new AND t.assistant, named_struct(
            'start', length(retained) + ends[i] - chars[i] + t.header_chars,
            'end', length(retained) + ends[i] - {len(TURN_END)}), NULL)))""",
        chars="transform(turns, t -> length(t.text))",
        ends=prefix_scan("{} + {}", "chars"),
    )
    n_tokens = F.expr(
        "aggregate(turns, coalesce(system.amount, 0), (sum, t) -> sum + t.amount)"
    )
    return windows.withColumn("retained", system_prompt).select(
        F.col("group.id").alias("conv_id"),
        "window_id",
        F.concat("retained", F.array_join("turns.text", "")).alias("text"),
        n_tokens.alias("n_tokens"),
        F.expr(
            "size(filter(turns, t -> NOT t.new)) + IF(system IS NULL, 0, 1) AS n_repeated"
        ),
        F.expr(loss_spans).alias("loss_spans"),
        (n_tokens > budget).alias("over_budget"),
    )
