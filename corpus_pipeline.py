"""Documents to training sequences: filter, deduplicate, remove secrets, pack.

Every stage reads what the one before it wrote.  All but the last return the
columns of the documents table.  An empty table passes through as an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrev.llm.copies import find_copies
from gridrev.llm.near_duplicates import near_duplicates
from gridrev.llm.packing import pack, token_pieces
from gridrev.llm.quality import judge
from gridrev.llm.queries import BYTE_VOCABULARY, tokenizer_file
from gridrev.llm.saved import saved
from gridrev.llm.secret_scan import redact_secrets
from gridrev.session import configure, job_folder
from gridrev.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules; NULL, empty and very short texts don't, equal texts fare alike."""
    return judge(docs).where("kept").select("kept_columns.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of equal texts; NULL and empty texts are equal."""
    return find_copies(docs).where("kept").select("kept_columns.*")


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each near-duplicate group: one with the smallest ``doc_id``, NULL only where there is no other."""
    # Saved, so that row numbers stay the same; they tell rows apart that share a doc_id.
    rows = saved(docs.select(F.struct("*").alias("kept_columns"), F.monotonically_increasing_id().alias("row")), "numbered")
    doc_id = F.col("kept_columns.doc_id")
    key = F.struct(doc_id.isNull().alias("missing"), doc_id.alias("doc_id"), "row")
    groups = near_duplicates(rows.select(key.alias("doc_id"), "kept_columns.text"))
    dropped = groups.where("doc_id.row <> component_id.row").select("doc_id.row")
    return rows.join(dropped, "row", "left_anti").select("kept_columns.*")


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each secret; NULL texts stay NULL."""
    clean = redact_secrets(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast("bigint")) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 1,024; NULL and empty texts have an end id alone."""
    return pack(token_pieces(docs, tokenizer_file(BYTE_VOCABULARY)))


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", keep_one_copy),
    ("near dedup", keep_one_near_copy),
    ("secret scans", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table, each writing its result for the next."""
    docs = read_table(configure(spark), folder, "documents")
    root = job_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
