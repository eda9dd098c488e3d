"""PII detection and redaction in pure Spark SQL.

High-recall regexes generate candidate spans, which may overlap. Gradient-boosted trees score each
span on its format and context, and a calibrated threshold per kind selects the spans to redact. The
trees are compiled into the SQL expression, so a corpus is processed in a single scan, with no
shuffle and no Python workers.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.frames import column, pack_row, text_or_empty, unpack_row
from panelcast.llm.pii_candidates import FEATURE_VALUES, candidates
from panelcast.llm.pii_examples import generate_example_sentences
from panelcast.llm.pii_model import Examples, PiiModel
from panelcast.llm.spans import running_max_end, let, redact

# Minimum intersection over union (IoU) with an annotated span for a candidate to be a positive.
_MIN_OVERLAP = 0.7
_HOLDOUT_MODULUS = 4


def fit_pii_model(
    labelled: DataFrame,
    text: str = "text",
    spans: str = "spans",
    max_candidates: int = 50_000,
    n_trees: int = 40,
    max_depth: int = 4,
    miss_cost: float = 1.0,
) -> PiiModel:
    """Fit a model on texts annotated with PII ``spans``, each with a start and an end offset.

    At most ``max_candidates`` candidates are sampled by hash. Candidates from a quarter of the
    texts are held out for score calibration and threshold tuning, where a false negative costs
    ``miss_cost`` times as much as a false positive. Null texts and null spans are treated as empty.
    Raises ``ValueError`` if the training or holdout set has no candidates.
    """
    df = labelled.select(
        text_or_empty(text).alias("text"), column(spans).alias("marked")
    )
    sample = (
        df.selectExpr(
            "xxhash64(text) AS origin", "marked", f"{candidates('text')} AS hits"
        )
        .selectExpr("origin", "marked", "explode_outer(hits) AS hit")
        .where("hit IS NOT NULL")
        .orderBy(F.xxhash64("origin", "hit.kind", "hit.start"))
        .limit(max_candidates)
        .selectExpr(
            "hit.kind",
            FEATURE_VALUES,
            f"""exists(marked, span -> least(span.end, hit.end) - greatest(span.start, hit.start)
                >= {_MIN_OVERLAP} * (greatest(span.end, hit.end) - least(span.start, hit.start)))
                IS TRUE""",
            f"pmod(origin, {_HOLDOUT_MODULUS}) = 0 AS held_out",
        )
        .collect()
    )
    if len({row.held_out for row in sample}) < 2:
        raise ValueError(
            "the labelled texts hold too few candidates to fit and calibrate a model"
        )
    *arrays, is_holdout = map(np.array, zip(*sample))
    examples = Examples(*arrays)
    return PiiModel.fit(
        examples.where(~is_holdout),
        examples.where(is_holdout),
        n_trees,
        max_depth,
        miss_cost,
    )


def default_pii_model(spark: SparkSession) -> PiiModel:
    """Fit a model on synthetic English sentences, for corpora without PII annotations."""
    return fit_pii_model(generate_example_sentences(spark))


def find_pii(
    documents: DataFrame, model: PiiModel, text: str = "text", trust_strict: bool = True
) -> DataFrame:
    """Add ``pii``, an array of (kind, start, end, probability, strict), to every row.

    A span is selected if its probability reaches the threshold for its kind. Well-formed email
    addresses, IPv4 addresses, card numbers and international phone numbers are ``strict``: with
    ``trust_strict`` they are selected regardless of probability. Non-strict spans contained in
    another selected span are dropped. Spans are sorted by start, then by descending length, and
    offsets are in code points.

    Null or empty texts have no spans, and long texts are scanned in full. Duplicate rows are
    preserved, empty input gives empty output, and an existing ``pii`` column is overwritten.
    """
    spans_sql = let(
        """transform(filter(chosen, (span, i) -> span.strict OR span.end > covered[i]),
            span -> named_struct('kind', span.kind, 'start', span.start, 'end', span.end,
                'probability', span.probability, 'strict', span.strict))""",
        scored=f"""transform({candidates("text")}, hit -> named_struct(
            'start', hit.start, 'shortness', hit.start - hit.end, 'loose', NOT hit.strict,
            'malformed', NOT hit.well_formed, 'kind', hit.kind, 'end', hit.end,
            'strict', hit.strict, 'probability', {model.probability_sql(FEATURE_VALUES)}))""",
        chosen=f"""sort_array(filter(scored, span -> span.strict AND {trust_strict}
            OR span.probability >= {model.threshold_sql("span.kind")}))""",
        covered=running_max_end("chosen"),
    )
    df = documents.select(pack_row(), text_or_empty(text).alias("text"))
    return unpack_row(df, {"pii": F.expr(spans_sql)})


def redact_pii(documents: DataFrame, model: PiiModel, text: str = "text") -> DataFrame:
    """Run ``find_pii`` and replace each detected span with a placeholder such as ``[EMAIL]``.

    The offsets in ``pii`` refer to the original text. Texts without spans are unchanged.
    """
    return find_pii(documents, model, text).withColumn(text, redact(text, "pii"))
