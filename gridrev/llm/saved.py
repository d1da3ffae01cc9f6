"""Intermediate results in the cluster's shared folder, so that lost executors cost no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridrev.session import job_folder, shared_root


def cut(df: DataFrame) -> DataFrame:
    """The same rows from a checkpoint in the shared folder, without their lineage."""
    shared_root(df.sparkSession)  # sets a folder where a local session has none
    return df.checkpoint()


def saved(df: DataFrame, name: str) -> DataFrame:
    """The same rows read back from a compressed table in a new shared folder."""
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
