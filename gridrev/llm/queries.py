"""Jobs over the documents, pages and labels tables of a folder.

Each takes ``(spark, folder)`` and returns one row per input row, or per piece of
a document where it is cut.  Tokenizer files are read from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrev.llm.alignment import align_tokens, count_links
from gridrev.llm.byte_bpe import count_tokens
from gridrev.llm.copies import find_copies
from gridrev.llm.full_sequences import fill_sequences
from gridrev.llm.hosts import judge_urls
from gridrev.llm.near_duplicates import near_duplicates
from gridrev.llm.packing import pack, token_pieces
from gridrev.llm.quality import judge
from gridrev.llm.quotations import rebuild_conversations
from gridrev.llm.resampling import resample
from gridrev.llm.secret_scan import find_secrets
from gridrev.llm.sentence_pieces import encode_and_decode
from gridrev.llm.toxicity import score_toxicity
from gridrev.session import configure
from gridrev.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(configure(spark), folder, "documents")


def sentence_piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and what they decode to, as digests for comparison with other encoders."""
    coded = encode_and_decode(_documents(spark, folder), tokenizer_file(PIECE_MODEL))
    return coded.select(
        "doc_id",
        F.expr("cast(octet_length(ids) div 4 as bigint)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(_documents(spark, folder), shingle=4, radius=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have equal texts and which one of each group stays."""
    return find_copies(_documents(spark, folder).select("doc_id", "text")).drop("kept_columns")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 1,024 tokens."""
    pieces = token_pieces(_documents(spark, folder), tokenizer_file(BYTE_VOCABULARY), capacity=1024, end_id=2)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=1024)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 512 tokens."""
    return count_tokens(_documents(spark, folder), tokenizer_file(BYTE_VOCABULARY), limit=512)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL of every page is allowed, by rules and else by its host's standing."""
    return judge_urls(read_table(configure(spark), folder, "pages"))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where they are."""
    found = find_secrets(_documents(spark, folder))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "other")
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every document passes the quality rules, with the figures behind it."""
    return judge(_documents(spark, folder)).drop("kept_columns")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones that are not held out."""
    return score_toxicity(_documents(spark, folder), read_table(spark, folder, "labels"), threshold=0.3)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of two tokenizers that cover the same text in every document, and how common their pairs are."""
    aligned = align_tokens(_documents(spark, folder), tokenizer_file(BYTE_VOCABULARY), tokenizer_file(PIECE_MODEL))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    found = count_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def filled_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in unpadded training sequences of 2,048 tokens."""
    placed = fill_sequences(_documents(spark, folder), tokenizer_file(WORD_VOCABULARY), capacity=2048, end_id=1)
    return placed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of every document by its likeness to the benchmark texts, and the twentieth drawn by it."""
    return resample(_documents(spark, folder), read_table(spark, folder, "benchmark"), percent=5, shortest=20)


def conversations_from_quotes(messages: DataFrame) -> DataFrame:
    """Conversations in reply order from messages that quote what they answer."""
    configure(messages.sparkSession)
    return rebuild_conversations(messages)
