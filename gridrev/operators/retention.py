"""Moving old readings out of Bronze into an archive.

A Bronze table under retention is a folder of numbered versions.  Each version holds
``bronze``, the rows that stay, and ``archived``, those it moved out.  It counts once it
has a note that both are written, so readers see the old Bronze until then, and
what a stopped run left is never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrev.functions.times import parse_utc
from gridrev.operators.changes import bronze_latest
from gridrev.schemas import READING_COLUMNS, READING_SCHEMA
from gridrev.sources.tables import child_names, read_note, write_note


def _versions(spark: SparkSession, root: str) -> list[int]:
    names = [int(name) for name in child_names(spark, root) if name.isdigit()]
    return sorted(n for n in names if read_note(spark, f"{root}/{n}/complete") is not None)


def current_bronze(spark: SparkSession, root: str) -> DataFrame:
    """The rows that stay after the last retention run under ``root``."""
    return spark.read.schema(READING_SCHEMA).parquet(f"{root}/{_versions(spark, root)[-1]}/bronze")


def archived_readings(spark: SparkSession, root: str) -> DataFrame:
    """All rows that retention runs under ``root`` have moved out."""
    return spark.read.schema(READING_SCHEMA).parquet(*[f"{root}/{n}/archived" for n in _versions(spark, root)])


def apply_retention(spark: SparkSession, bronze: DataFrame, root: str, keep_from: Column) -> DataFrame:
    """Archive readings fetched before ``keep_from`` that no rebuild of Silver needs; returns the rows that stay.

    A row stays if its fetch time does not parse, or if it equals the latest valid reading
    of its key in all columns; repeats are kept.  ``bronze`` is the table so far, after the
    first run that of ``current_bronze``.
    """
    rows = bronze.select(*READING_COLUMNS)
    old = F.coalesce(parse_utc("fetched_at") < keep_from, F.lit(False))
    needed = bronze_latest(rows).select(*[F.col(c).alias(f"latest_{c}") for c in READING_COLUMNS])
    same = F.lit(True)
    for c in READING_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"latest_{c}"))
    before = rows.where(old)
    version = f"{root}/{max([0, *(int(n) for n in child_names(spark, root) if n.isdigit())]) + 1}"
    before.join(needed, same, "left_anti").write.parquet(f"{version}/archived")
    rows.where(~old).unionByName(before.join(needed, same, "left_semi")).write.parquet(f"{version}/bronze")
    write_note(spark, f"{version}/complete", "")
    return current_bronze(spark, root)
