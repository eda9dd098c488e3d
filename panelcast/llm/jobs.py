"""Predefined jobs that apply each operator to a full table in a data directory.

Jobs report digests and counts instead of large outputs, so that runs are easy to compare.
"""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.byte_bpe import Vocabulary, encode_and_verify
from panelcast.llm.chat_format import format_conversations, read_new_turns, read_targets
from panelcast.llm.embedding_dedup import near_duplicate_vectors
from panelcast.llm.frames import utf8
from panelcast.llm.jaccard_join import near_duplicate_groups
from panelcast.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from panelcast.llm.mixing import plan_mix, word_count
from panelcast.llm.neighbours import NeighbourIndex
from panelcast.llm.pii import default_pii_model, find_pii
from panelcast.llm.pii_candidates import GENERATORS
from panelcast.llm.secret_rules import GENERIC_RULES
from panelcast.llm.secret_scan import find_secrets
from panelcast.llm.sharding import assign_shards, build_uniform_tree, shard_of
from panelcast.operators.ordering import add_row_numbers
from panelcast.sources.scratch import materialize

# Weights are assigned round-robin to sources in code point order. The mix is 1.5x the input size.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_RATIO = 1.5
MAX_EPOCHS = 2

SHARDS = 24
KEY_BYTES = 8
QUERY_EVERY = 20
RANKS_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter from training to measure accuracy."""
    documents = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        documents.select("doc_id", "text"), learn_languages(documents)
    )
    held_out = _is_held_out().alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "ambiguous")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each document, with counts and a digest for the generic kinds."""
    detections = find_secrets(read_table(spark, data_dir, "documents"))
    return _span_report(
        detections, F.col("secrets"), [rule.kind for rule in GENERIC_RULES]
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss targets parsed back from the windows.

    The digests verify that nothing was lost, duplicated or injected. A digest cannot be computed in
    parts, so unlike the formatting step, this report collects each conversation's text in one row.
    """
    windows = format_conversations(turns).select(
        "conv_id",
        "window_id",
        F.length("text").alias("chars"),
        read_new_turns(F.col("text"), F.col("n_repeated")).alias("turns"),
        F.array_join(read_targets(F.col("text"), F.col("loss_spans")), "").alias(
            "targets"
        ),
    )
    lines = F.expr(
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
    )
    part = F.struct("window_id", lines.alias("lines"), "targets")
    conversations = windows.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sum(F.length("targets")).alias("loss_chars"),
        F.sum("chars").alias("formatted_chars"),
        F.sort_array(F.collect_list(part)).alias("parts"),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.lines", ""), 256).alias("turns_sha256"),
        "loss_chars",
        F.sha2(F.array_join("parts.targets", ""), 256).alias("loss_sha256"),
        "formatted_chars",
        F.size("parts").alias("n_windows"),
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a weighted mix of the sources."""
    documents = read_table(spark, data_dir, "documents")
    sizes = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    return weighted_mix(sizes, F.col("size")).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 shards by key, and report its shard after scaling to 25."""
    content = utf8("text")
    sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(content).cast("long") + KEY_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    grown_shard = shard_of(F.col("doc_id"), build_uniform_tree(SHARDS + 1))
    return assign_shards(sizes, build_uniform_tree(SHARDS)).withColumn(
        "grown_shard", grown_shard
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with the same label and a cosine similarity of at least 0.93."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def document_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII in each document, with counts and a digest for the strict kinds."""
    detections = find_pii(
        read_table(spark, data_dir, "documents"), default_pii_model(spark)
    )
    spans_by_kind = F.concat(
        *(_filter_by_kind(F.col("pii"), [generator.kind]) for generator in GENERATORS)
    )
    return _span_report(
        detections, spans_by_kind, [g.kind for g in GENERATORS if g.strict]
    )


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    documents = read_table(spark, data_dir, "documents")
    return token_round_trip(documents, load_vocabulary(tokenizer_dir)).drop("token_ids")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.where(F.col("vec_id") % QUERY_EVERY == 0)
    return NeighbourIndex.build(embeddings).search(queries)


def learn_languages(documents: DataFrame) -> LanguageModel:
    """Fit a language identification model on the documents that are not held out."""
    return fit_language_model(documents.where(~_is_held_out()))


def weighted_mix(
    documents: DataFrame, size: Column, whole_documents: bool = False
) -> DataFrame:
    """Run ``plan_mix``, assigning ``SOURCE_WEIGHTS`` round-robin to sorted sources (nulls last)."""
    sources = add_row_numbers(
        materialize(documents.select("source").distinct()), ["source"]
    )
    weight = F.lit(list(SOURCE_WEIGHTS))[F.col("row_pos") % len(SOURCE_WEIGHTS)]
    weights = sources.select("source", weight.alias("weight"))
    return plan_mix(documents, weights, size, MIX_RATIO, MAX_EPOCHS, whole_documents)


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load BPE ranks from a directory on the submitting machine (default: ``$TOKENIZER_DIR``)."""
    return Vocabulary.read(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )


def token_round_trip(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's ``token_ids``, token count, and digests of the ids and decoded bytes."""
    encoded = encode_and_verify(documents.select("doc_id", "text"), vocabulary)
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded.select(
        "doc_id", n_tokens, "ids_sha256", "decoded_sha256", "token_ids"
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def _filter_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def _span_report(
    detections: DataFrame, spans: Column, base_kinds: Sequence[str]
) -> DataFrame:
    def format_spans(span_array: Column) -> Column:
        entries = F.transform(
            span_array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    detections, spans = detections.select("doc_id", spans.alias("spans")), F.col(
        "spans"
    )
    return detections.select(
        "doc_id",
        *(
            F.size(_filter_by_kind(spans, [kind])).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(_filter_by_kind(spans, base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )
