"""Preprocess raw documents into packed training sequences.

The pipeline filters toxic documents, removes exact and near duplicates, replaces PII and secrets,
then tokenises and packs the result. Each stage is checkpointed before the next one reads it.

Every stage processes texts without truncation and returns empty output for empty input. All but
the last pass their input columns through unchanged, regardless of name and including nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh.llm import queries
from tastemesh.llm.batches import use_small_batches
from tastemesh.llm.exact_dedup import drop_exact_duplicates
from tastemesh.llm.jaccard_join import drop_near_duplicates
from tastemesh.llm.packing import assemble_sequences, pack_pieces
from tastemesh.llm.parity_sketch import Resemblance
from tastemesh.llm.pii import replace_personal_data
from tastemesh.llm.secret_scan import redact_secrets
from tastemesh.llm.toxicity import drop_toxic
from tastemesh.sources.catalog import get_table_path
from tastemesh.sources.workspace import IterationCheckpoint, scratch_scope, write_table

# All stages share the same Python workers, which retain the peak memory of earlier stages.
BATCH_MEGABYTES = 2


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labels in ``sf_dir``.

    Null and empty texts carry no toxicity signal. Duplicate rows are kept or dropped together, and
    a score equal to the threshold is dropped. If either label class is missing, nothing is dropped.
    """
    use_small_batches(spark, BATCH_MEGABYTES)
    return drop_toxic(
        docs,
        queries.train_corpus_toxicity_model(docs, sf_dir),
        queries.TOXICITY_THRESHOLD,
    )


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that differ at most in whitespace, keeping the smallest ``doc_id``.

    Null and empty texts count as duplicates of each other. Null ids sort last, and identical rows
    are reduced to one.
    """
    use_small_batches(spark, BATCH_MEGABYTES)
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep each smallest ``doc_id``.

    Null texts and texts without words never match and are all kept. Null ids sort last, and other
    identical rows are reduced to one.
    """
    use_small_batches(spark, BATCH_MEGABYTES)
    return drop_near_duplicates(docs, Resemblance(width=5, percent=80))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and replace PII with surrogate values.

    All rows are kept, including duplicates, and null and empty texts are unchanged. If an
    ``n_chars`` column exists, it is recomputed for modified texts.
    """
    redacted = docs.select(
        F.struct("*").alias("row"), redact_secrets(F.col("text")).alias("text")
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        text_changed = F.col("text") != F.col("row.text")
        row = row.withField(
            "n_chars", F.when(text_changed, length).otherwise(F.col("row.n_chars"))
        )
    pseudonymised = replace_personal_data(redacted, queries.get_surrogate_key(spark))
    return pseudonymised.select(row.alias("row")).select("row.*")


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document's token ``ids`` into chunks and assign each a position in a sequence.

    A null or empty text yields only the end token. Every row is packed, even if its ``doc_id`` is
    null or duplicated. Other columns are dropped.
    """
    use_small_batches(spark, BATCH_MEGABYTES)
    return pack_pieces(queries.token_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("jaccard_join", remove_near_duplicates),
    ("pii", pseudonymise),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, freeing input and scratch data after each."""
    docs = spark.read.parquet(get_table_path(sf_dir, "documents"))
    checkpoint = IterationCheckpoint()
    for _, stage in STAGES:
        with scratch_scope():
            docs = checkpoint.replace(stage(spark, docs, sf_dir))
    return docs


def write_sequences(spark: SparkSession, sf_dir: str, output_path: str) -> DataFrame:
    """Run the pipeline and write one row per training sequence to a new table at ``output_path``."""
    with scratch_scope():
        return write_table(assemble_sequences(run(spark, sf_dir)), output_path)
