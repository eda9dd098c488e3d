"""Language identification with error-correcting output codes (ECOC).

Each language is assigned a binary codeword, and each bit has a binary naive Bayes classifier over
hashed character n-grams. Decoding predicts the language whose codeword minimises the loss over the
classifier margins. Each bit's loss is weighted by that classifier's accuracy on that language
(Escalera, Pujol and Radeva, 2008).
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.frames import column, pack_row, uniform, unpack_row, utf8
from panelcast.llm.workers import prepare_text_workers
from panelcast.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

# These two limits cap the model size at 43 MB, so it can always be broadcast.
MAX_LANGUAGES = 256
_BUCKET_BITS = 17

_LONGEST_GRAM = 4
_HASH_FACTOR = np.uint32(0x9E3779B1)
_CHUNK_CHARS = 2**15
# Additive smoothing: the fraction of an n-gram's mean frequency that is added to both classes.
_SMOOTHING = 0.01
# Margins are scaled to about this value for a typical text, and shrunk for texts with few n-grams.
_TYPICAL_MARGIN = 8.0
_CONFIDENCE_PRIOR_GRAMS = 8

_PREDICTION_SCHEMA = "lang_pred string, score double, ambiguous boolean"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted ECOC language classifier.

    ``codewords`` (1 or -1) and ``loss_weights`` are indexed by language and bit, and
    ``gram_weights`` by hash bucket and bit. ``gram_weights`` has an extra last column that counts
    the n-grams containing a letter.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    loss_weights: np.ndarray
    gram_weights: np.ndarray

    def margins(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-bit margins of each text and a mask of the texts containing a letter."""
        sums = np.zeros((len(texts), self.gram_weights.shape[1]))
        for row, text in enumerate(texts):
            for buckets in _gram_buckets(text.as_py()):
                sums[row] += np.ones(len(buckets), np.float32) @ self.gram_weights.take(
                    buckets, 0
                )
        return sums[:, :-1] / (sums[:, -1:] + _CONFIDENCE_PRIOR_GRAMS), sums[:, -1] > 0

    def distances(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted logistic loss of each row of margins against each codeword."""
        pos_weights = (self.loss_weights * (self.codewords > 0)).T
        neg_weights = (self.loss_weights * (self.codewords < 0)).T
        return (
            np.logaddexp(0, -margins) @ pos_weights
            + np.logaddexp(0, margins) @ neg_weights
        )


def fit_language_model(
    labelled: DataFrame,
    text: str = "text",
    label: str = "lang",
    rows_per_language: int = 5_000,
) -> LanguageModel:
    """Fit a language classifier using only the given texts and labels.

    Languages with more than ``rows_per_language`` rows are downsampled to about that many by text
    hash. Texts are not truncated, the sample is deduplicated, and rows with a null label are
    ignored. If there are no labelled rows, the model has no languages. Raises ``ValueError`` if
    there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    spark = labelled.sparkSession
    prepare_text_workers(spark)
    df = labelled.select(
        utf8(text).alias("text"), column(label).cast("string").alias("label")
    )
    df = df.where(F.col("label").isNotNull())
    label_counts = dict(
        sorted(df.groupBy("label").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label} has more than {MAX_LANGUAGES} values")
    codewords = make_codewords(len(label_counts))
    gram_counts = np.zeros((len(label_counts), 2**_BUCKET_BITS), np.float32)
    if len(label_counts) < 2:
        return LanguageModel(
            tuple(label_counts),
            codewords,
            codewords,
            _gram_weights(gram_counts, codewords),
        )

    language_index = (
        F.array_position(F.lit(list(label_counts)), F.col("label")) - 1
    ).cast("int")
    fraction = F.get(
        F.lit([rows_per_language / n for n in label_counts.values()]), language_index
    )
    sample = df.where(uniform(F.col("text")) < fraction).select(
        language_index.alias("language"), "text"
    )
    with scratch_scope(spark):
        sample = materialize(sample.distinct())
        partial_counts = sample.mapInArrow(
            _count_grams, "language long, bucket long, grams long"
        )
        merged_counts = (
            partial_counts.groupBy("language", "bucket").sum("grams").toArrow()
        )
        languages, buckets, counts = (
            values.to_numpy() for values in merged_counts.columns
        )
        gram_counts[languages, buckets] = counts
        model = LanguageModel(
            tuple(label_counts),
            codewords,
            codewords,
            _gram_weights(gram_counts, codewords),
        )
        return replace(model, loss_weights=_loss_weights(sample, model))


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    text: str = "text",
    min_gap: float = 0.25,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to every row, without a shuffle.

    A text is ambiguous if the second nearest codeword is within ``min_gap`` of the nearest; an
    unambiguous text has a gap of about 4. Ties are broken by language label in code point order.
    Texts that are null, empty or contain no letters get ``und`` with score 0 and are flagged as
    ambiguous, as are all texts if the model has no languages. Long texts are processed in chunks
    without truncation. Duplicate rows are preserved, empty input gives empty output, and existing
    columns with the output names are overwritten.
    """
    spark = documents.sparkSession
    prepare_text_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def decode(texts: pa.Array) -> pa.Array:
        return _decode(broadcast_model.value, texts, min_gap)

    predictions = documents.select(pack_row(), decode(utf8(text)).alias("decoded"))
    field_names = predictions.schema["decoded"].dataType.names
    return unpack_row(
        predictions, {name: F.col("decoded")[name] for name in field_names}
    )


def make_codewords(n_languages: int) -> np.ndarray:
    """Build an exhaustive code for up to six languages, or pick the best-separated random code."""
    if n_languages <= 6:
        splits = np.arange(1, 2 ** max(n_languages - 1, 0))
        return 2.0 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    shape = (n_languages, math.ceil(10 * math.log2(n_languages)))
    balanced_code = np.broadcast_to(np.resize([1.0, -1.0], n_languages)[:, None], shape)
    codes = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max()
    )


@cache
def _lowercase_letter_table() -> np.ndarray:
    """Build a lookup table from code point to lowercase code point, with 0 for non-letters."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalpha() else 0 for c in characters), np.uint32
    )


def _gram_buckets(text: bytes) -> Iterator[np.ndarray]:
    """Yield the hash buckets of character 2- to 4-grams. N-grams with no letters map to 0."""
    overlap = _LONGEST_GRAM - 1
    padded = f" {text.decode(errors='replace')}{' ' * overlap}"
    for start in range(0, len(padded) - overlap, _CHUNK_CHARS):
        chunk = padded[start : start + _CHUNK_CHARS + overlap]
        code_points = _lowercase_letter_table().take(
            np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        )
        count = len(code_points) - overlap
        hashes = [code_points[:count] * _HASH_FACTOR]
        for offset in range(1, _LONGEST_GRAM):
            hashes.append(
                (hashes[-1] + code_points[offset : offset + count]) * _HASH_FACTOR
            )
        yield np.concatenate(hashes[1:]) >> (32 - _BUCKET_BITS)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_language = defaultdict(lambda: np.zeros(2**_BUCKET_BITS, np.int64))
    for batch in batches:
        for language, text in zip(batch["language"].to_pylist(), batch["text"]):
            for buckets in _gram_buckets(text.as_py()):
                np.add.at(counts_by_language[language], buckets, 1)
    for language, counts in counts_by_language.items():
        nonzero = np.flatnonzero(counts[1:]) + 1
        yield pa.record_batch(
            {
                "language": np.full(len(nonzero), language),
                "bucket": nonzero,
                "grams": counts[nonzero],
            }
        )


def _gram_weights(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Compute per-bit log frequency ratios, weighting languages equally regardless of size."""
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    weights = np.zeros((counts.shape[1], codewords.shape[1] + 1), np.float32)
    weights[1:, -1] = 1
    for bit, signs in enumerate(codewords.T):
        pos_freq = frequencies[signs > 0].mean(axis=0)
        neg_freq = frequencies[signs < 0].mean(axis=0)
        smoothing = _SMOOTHING * (pos_freq + neg_freq) / 2 + 1 / max(counts.sum(), 1)
        log_ratios = np.log((pos_freq + smoothing) / (neg_freq + smoothing))
        expected_margin = (pos_freq - neg_freq) @ log_ratios / 2
        weights[:, bit] = log_ratios * _TYPICAL_MARGIN / max(expected_margin, 0.01)
    return weights


def _loss_weights(sample: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute each classifier's smoothed accuracy by language, normalised per language to sum 1."""
    broadcast_model = sample.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<boolean>")
    def evaluate_bits(languages: pa.Array, texts: pa.Array) -> pa.Array:
        margins, _ = broadcast_model.value.margins(texts)
        is_correct = margins * broadcast_model.value.codewords[languages.to_numpy()] > 0
        return pa.array(is_correct.tolist(), pa.list_(pa.bool_()))

    bits = sample.select("language", F.posexplode(evaluate_bits("language", "text")))
    correct_counts = np.ones(model.codewords.shape)
    for language, bit, count in (
        bits.groupBy("language", "pos").agg(F.count_if("col")).collect()
    ):
        correct_counts[language, bit] += count
    return correct_counts / correct_counts.sum(axis=1, keepdims=True)


def _decode(model: LanguageModel, texts: pa.Array, min_gap: float) -> pa.StructArray:
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    ambiguous = np.ones(len(texts), bool)
    if model.languages:
        margins, has_letters = model.margins(texts)
        distances = model.distances(margins[has_letters])
        gaps = distances - distances.min(axis=1, keepdims=True)
        labels[has_letters] = np.array(model.languages, object)[
            distances.argmin(axis=1)
        ]
        scores[has_letters] = 1 / np.exp(-gaps).sum(axis=1)
        ambiguous[has_letters] = (gaps <= min_gap).sum(axis=1) > 1
    return pa.StructArray.from_arrays(
        [pa.array(labels, pa.string()), pa.array(scores.round(6)), pa.array(ambiguous)],
        ["lang_pred", "score", "ambiguous"],
    )
