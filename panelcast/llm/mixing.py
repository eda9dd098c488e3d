"""Mix data sources according to target weights.

Each source is ordered pseudo-randomly by id hash and repeated for as many epochs as its token
budget requires. Prefix sums over that order locate the cutoff of the final, partial epoch. They are
computed per hash range, so even a heavily skewed source or id is distributed across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.frames import column, pack_row, text_or_empty, unpack_row
from panelcast.llm.prefix_sums import (
    hash_range,
    range_offsets,
    split_crowded_ranges,
    with_amount_before,
)
from panelcast.sources.scratch import materialize

_WORD = r"[^\x20\x09-\x0D]+"
_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def word_count(text: str) -> Column:
    """Count the words in a text column, delimited by ASCII whitespace. Null counts as 0."""
    return F.regexp_count(text_or_empty(text), F.lit(_WORD)).cast("long")


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    size: Column,
    total_ratio: float = 1.0,
    max_epochs: float = 2.0,
    whole_documents: bool = False,
    key: str = "doc_id",
    source: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Compute how many tokens to sample from each document, given its token count ``size``.

    The total budget is ``total_ratio`` times the corpus size, allocated in proportion to the
    ``weight`` of each ``source`` in ``weights``. Each target is capped at ``max_epochs`` times the
    source size, and the excess is redistributed by weight among sources with remaining capacity.
    Each source contributes exactly its rounded target, truncating the document at the cutoff. With
    ``whole_documents``, that document is instead included in full if at least half of it fits.

    Returns every row with ``size``, ``source_size``, ``target`` and ``taken`` (tokens, including
    repeats), overwriting existing columns with those names. Null is treated as a regular source.
    Sources without a positive weight contribute nothing, and duplicate weights are summed. Null or
    negative sizes count as 0. Rows with duplicate or null keys are all counted, ordered
    consecutively by ascending size. The result is independent of partitioning, and empty input
    gives empty output.
    """
    if total_ratio < 0 or max_epochs < 0:
        raise ValueError("total_ratio and max_epochs cannot be negative")
    key_hash = F.xxhash64(F.lit(seed), column(key))
    df = documents.select(
        pack_row(),
        _source_group(source),
        hash_range(documents.sparkSession, key_hash).alias("range"),
        key_hash.alias("position"),
        F.greatest(size.cast("long"), F.lit(0)).alias("amount"),
    )
    df = split_crowded_ranges(df, "position", "amount")
    offsets = materialize(range_offsets(df))
    offsets = offsets.join(
        _compute_source_targets(offsets, weights, total_ratio, max_epochs), "group"
    )
    prefix_sums = with_amount_before(
        df, offsets, "position", F.col("row").getField(key), "amount"
    )

    doc_size = F.col("amount")
    budget_sql = "CAST(round(target) AS BIGINT)"
    full_epochs = F.expr(f"{budget_sql} DIV greatest(total, 1)")
    last_epoch_tokens = F.expr(
        f"least(greatest({budget_sql} % greatest(total, 1) - before, 0), amount)"
    )
    if whole_documents:
        last_epoch_tokens = F.when(
            2 * last_epoch_tokens >= doc_size, doc_size
        ).otherwise(0)
    return unpack_row(
        prefix_sums,
        {
            "size": doc_size,
            "source_size": F.col("total"),
            "target": F.col("target"),
            "taken": full_epochs * doc_size + last_epoch_tokens,
        },
    )


def apply_mix(plan: DataFrame, text: str | None = "text") -> DataFrame:
    """Explode a mix plan into one row per document and ``epoch``, with token count ``taken``.

    For a partially sampled document, ``text`` is truncated to that many words. Pass ``text=None``
    if the sizes do not come from ``word_count``. Documents with no sampled tokens, such as empty
    ones, are dropped.
    """
    epochs = F.explode(F.expr("sequence(0, (taken - 1) DIV size)"))
    exploded = plan.where("taken > 0").select(pack_row(), epochs.alias("epoch"))
    doc_size = F.col("row.size")
    epoch_tokens = F.least(doc_size, F.col("row.taken") - F.col("epoch") * doc_size)
    output_cols = {"taken": epoch_tokens, "epoch": F.col("epoch")}
    if text:
        full_text = F.col("row").getField(text)
        truncated = F.array_join(
            F.slice(F.split(full_text, _WORD_END), 1, epoch_tokens.cast("int")), ""
        )
        output_cols[text] = F.when(epoch_tokens < doc_size, truncated).otherwise(
            full_text
        )
    return unpack_row(exploded, output_cols)


def _source_group(source: str) -> Column:
    return F.struct(column(source).cast("string").alias("source")).alias("group")


def _compute_source_targets(
    offsets: DataFrame, weights: DataFrame, ratio: float, max_epochs: float
) -> DataFrame:
    """Compute each source's token target as its weight times a common scale, up to its cap.

    Uses water-filling: the scale increases until no further source reaches its cap. Each iteration
    collects only four aggregates to the driver.
    """
    weights = weights.groupBy(_source_group("source")).agg(
        F.sum("weight").alias("weight")
    )
    sources = materialize(
        offsets.select("group", "total").distinct().join(weights, "group", "left")
    )
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    cap = F.col("total") * float(max_epochs)
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * scale > cap
        corpus_size, n_capped, capped_tokens, uncapped_weight = sources.agg(
            F.sum("total"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.select("group", F.least(weight * scale, cap).alias("target"))
        scale = max(scale, (ratio * corpus_size - capped_tokens) / uncapped_weight)
        prev_n_capped = n_capped
