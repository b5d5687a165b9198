"""Predefined queries over the corpus tables in a data directory."""

from __future__ import annotations

import secrets
import warnings
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh.llm.batches import use_small_batches
from tastemesh.llm.bpe import ByteBpe, encode_text, tokenizer_file
from tastemesh.llm.collocations import frequent_phrases, top_collocations
from tastemesh.llm.decontamination import find_contamination
from tastemesh.llm.exact_dedup import exact_duplicates
from tastemesh.llm.jaccard_join import near_duplicates
from tastemesh.llm.license_scan import scan_licenses
from tastemesh.llm.packing import cut_pieces, pack_pieces
from tastemesh.llm.parity_sketch import Resemblance
from tastemesh.llm.pieces import PieceModel
from tastemesh.llm.pii import replace_personal_data
from tastemesh.llm.positional_index import build_positional_index
from tastemesh.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from tastemesh.llm.token_alignment import align_corpus, group_digests
from tastemesh.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tastemesh.llm.vector_index import build_vector_index
from tastemesh.llm.vector_search import nearest_vectors
from tastemesh.llm.warc import read_archives, resolve_revisits, write_warc
from tastemesh.settings import is_local
from tastemesh.sources.catalog import get_table_path
from tastemesh.sources.workspace import new_folder

SEQUENCE_TOKENS = 1_024
END_OF_DOCUMENT = 2
TOXICITY_THRESHOLD = 0.7
SURROGATE_SECRET_CONF = "spark.tastemesh.surrogateSecret"

_APPLICATION_SECRET = secrets.token_hex(32)


def load_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Configure the session for long texts and read a table from the data directory."""
    use_small_batches(spark)
    return spark.read.parquet(get_table_path(data_dir, name))


def is_held_out() -> Column:
    """Return whether a document is in the holdout set, the third excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_corpus_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled ``docs``, excluding the holdout set."""
    labels = load_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.where(~is_held_out()))


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the secret key for PII surrogates from the session config.

    If it is unset, a cluster falls back to a random key that lasts for the application's lifetime.
    Only local mode falls back to a hardcoded, insecure key.
    """
    if key := spark.conf.get(SURROGATE_SECRET_CONF, None):
        return key
    if not is_local(spark):
        warnings.warn(
            f"{SURROGATE_SECRET_CONF} is not set, so surrogates differ by run",
            stacklevel=2,
        )
        return _APPLICATION_SECRET
    warnings.warn(
        f"{SURROGATE_SECRET_CONF} is not set, so anyone can undo the surrogates",
        stacklevel=2,
    )
    return "trial run"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its toxic passages as ``start:end``."""
    docs = load_corpus_table(spark, data_dir)
    spans = F.transform(
        "toxicity.passages", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return score_toxicity(docs, train_corpus_toxicity_model(docs, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.array_join(spans, ",").alias("passages"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at 85% Jaccard similarity of four-word shingles."""
    return near_duplicates(
        load_corpus_table(spark, data_dir), Resemblance(width=4, percent=85)
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per license found in a document, or one with null license fields if none."""
    scanned_df = scan_licenses(load_corpus_table(spark, data_dir))
    return scanned_df.select("doc_id", F.inline_outer("licenses"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pseudonymised text with its mention counts and the kinds of PII replaced."""
    return replace_personal_data(
        load_corpus_table(spark, data_dir), get_surrogate_key(spark)
    ).select(
        "doc_id",
        "text",
        F.size("pii").cast("long").alias("n_mentions"),
        F.size(F.filter("pii", lambda mention: mention["redrawn"]))
        .cast("long")
        .alias("n_redrawn"),
        F.array_join(F.sort_array(F.array_distinct("pii.kind")), ",").alias("kinds"),
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    tokenizer = ByteBpe.from_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded_df = encode_text(
        load_corpus_table(spark, data_dir), tokenizer, offsets=True, round_trip=True
    )
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
        F.zeroifnull(F.try_element_at("ends", F.lit(-1)))
        .cast("long")
        .alias("n_chars_covered"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return exact_duplicates(load_corpus_table(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every twentieth embedding."""
    embeddings = load_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.where(F.col("vec_id") % 20 == 0)
    return nearest_vectors(build_vector_index(embeddings), queries, k=20)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads and read the records back."""
    archives = write_warc(
        load_corpus_table(spark, data_dir, "pages"), new_folder(spark, "warc")
    )
    return resolve_revisits(read_archives(archives))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, plus counts and a digest of known kinds.

    The span of an assignment runs from its keyword to the end of its value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(labels, ",")

    known_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    patterns = [replace(pattern, whole=True) for pattern in SECRET_PATTERNS]
    return scan_secrets(load_corpus_table(spark, data_dir), shapes=patterns).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token ids' CRC-32."""
    chunks = token_pieces(load_corpus_table(spark, data_dir))
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def token_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize ``docs`` and split the tokens into chunks that fit a training sequence."""
    tokenizer = ByteBpe.from_json(tokenizer_file("byte_bpe_50k.json"))
    return cut_pieces(docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT)


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level BPE tokens with its SentencePiece tokens."""
    byte_bpe = ByteBpe.from_json(tokenizer_file("byte_bpe_50k.json"))
    sentencepiece = PieceModel.from_file(tokenizer_file("piece_bpe_32k.model"))
    alignment = align_corpus(
        load_corpus_table(spark, data_dir),
        byte_bpe,
        sentencepiece,
        summary=group_digests,
    )
    return alignment.documents.withColumnRenamed("groups", "groups_sha256")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination by word 10-gram overlap with the items."""
    index = build_positional_index(load_corpus_table(spark, data_dir))
    contamination_df = find_contamination(
        index, load_corpus_table(spark, data_dir, "benchmark"), width=10
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    spans = F.transform(
        "spans", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.array_join(spans, ",").alias("word_spans"),
    )


def strongest_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language among phrases occurring at least 100 times."""
    phrases = frequent_phrases(
        load_corpus_table(spark, data_dir), min_count=100, max_words=5
    )
    return top_collocations(phrases, k=2_000).selectExpr(
        "lang",
        "bigint(rank) as rank",
        "phrase",
        "count as a",
        "left_count as l",
        "right_count as r",
        "word_count as n",
        "score",
    )
