"""Convert raw documents to token ids: filter by language, deduplicate, redact, mix and encode.

Each stage takes a session, the previous stage's output and the data directory. Its result is
materialized as Parquet before the next stage starts, so a lost executor costs at most one stage.
All stages but the last preserve their input columns, regardless of name, and every stage returns
an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import jobs
from panelcast.llm.frames import pack_row
from panelcast.llm.jaccard_join import drop_near_duplicates
from panelcast.llm.language_id import identify_languages
from panelcast.llm.mixing import apply_mix, word_count
from panelcast.llm.pii import default_pii_model, redact_pii
from panelcast.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language is ambiguous, including those that contain no letters.

    The classifier is trained on the documents' own labels, so fully unlabeled input yields no rows.
    Documents with a null label are classified normally, and duplicate rows get the same result.
    """
    classified = identify_languages(
        docs.select(pack_row(), "text"), jobs.learn_languages(docs)
    )
    return classified.where(~F.col("ambiguous")).select("row.*")


def keep_first_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Documents with no words or a null id are not clustered and are always kept. Rows that share an
    id are treated as one document and are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Rows without PII are unchanged."""
    redacted = redact_pii(docs.select(pack_row(), "text"), default_pii_model(spark))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size("pii") > 0, F.length("text")).otherwise(
            F.col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return redacted.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents so that each source, including null, has its target share of words.

    Upsampled documents keep their id. Documents with no words contribute nothing and are dropped.
    """
    df = docs.select(pack_row(), "doc_id", "source", word_count("text").alias("words"))
    mix_plan = jobs.weighted_mix(df, F.col("words"), whole_documents=True)
    return apply_mix(mix_plan, text=None).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``token_ids`` and round-trip digests for each input row. Null text yields no ids."""
    return jobs.token_round_trip(docs, jobs.load_vocabulary())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_first_of_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in a data directory."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
