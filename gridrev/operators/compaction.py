"""Compaction of the Bronze history: drop exact repeats, partition by fetch date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrev.operators.readings import with_parsed_times
from gridrev.schemas import READING_COLUMNS, READING_SCHEMA
from gridrev.sources.tables import child_names

# Columns that a compacted history has beside those of a reading.
PARSED_TIMES = {"fetched_at_ts": "timestamp", "window_start": "timestamp", "window_end": "timestamp", "fetch_date": "date"}


def compacted(bronze: DataFrame) -> DataFrame:
    """Distinct Bronze rows (NULL equals NULL, NaN equals NaN) with their UTC fetch date.

    The parsed times are kept beside the texts, so analytics over the
    compacted history need not parse them again.
    """
    rows = with_parsed_times(bronze.select(*READING_COLUMNS).distinct())
    return rows.withColumn("fetch_date", F.to_date("fetched_at_ts"))


def compact_bronze(bronze: DataFrame, out: str) -> None:
    """Write the compacted history to ``out``, partitioned by fetch date, with parsed times.

    The write goes to a new location and is committed whole, so the source
    stays valid until the new table is complete.
    """
    (
        compacted(bronze)
        .hint("rebalance", "fetch_date")
        .write.mode("errorifexists")
        .partitionBy("fetch_date")
        .parquet(out)
    )


def serve_bronze(spark: SparkSession, path: str, view: str) -> DataFrame:
    """Make the catalog view ``view`` read the Bronze table at ``path`` from now on.

    Readers that name the view move to the new table in one step, and the
    files of the table before it stay for queries that are still reading them.
    """
    source = f"SELECT * FROM parquet.`{path}`"
    if not any(name.startswith(("fetch_date=", "part-")) for name in child_names(spark, path)):  # a table without rows has no files
        columns = [*((f.name, f.dataType.simpleString()) for f in READING_SCHEMA), *PARSED_TIMES.items()]
        source = "SELECT " + ", ".join(f"CAST(NULL AS {kind}) AS `{name}`" for name, kind in columns) + " WHERE false"
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {source}")
    return spark.table(view)
