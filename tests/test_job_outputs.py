"""Jobs that write more than they return: every table they promise can be read back."""

import os

import pytest
from pyspark.sql import functions as F

from gridrev.operators import quality as checks
from gridrev.operators.compaction import serve_bronze
from gridrev.operators.readings import with_quarantine_reason
from gridrev.plans import ingest, quality, tables
from gridrev.plans.common import load
from gridrev.schemas import READING_COLUMNS
from tests.compare import normalise
from tests.conftest import data_root


def _rows(df):
    return normalise(df.collect())


@pytest.fixture
def odd():
    return os.path.join(data_root(), "odd")


def test_publishing_records_messages_rejects_and_counts(spark, odd, tmp_path):
    root = str(tmp_path)
    returned = ingest.payloads_to_messages(spark, odd, root=root)
    messages = spark.read.parquet(f"{root}/messages")
    counts = spark.read.parquet(f"{root}/poll_counts")
    rejected = spark.read.parquet(f"{root}/rejected")
    assert messages.count() == returned.count() > 0
    assert messages.where(F.col("key") != F.encode("event_id", "UTF-8")).count() == 0
    assert counts.count() == load(spark, odd, "poll_payloads").count()
    elements, events = counts.agg(F.sum("element_count"), F.sum("event_count")).first()
    assert (events, elements - events) == (messages.count(), rejected.count())


def test_quarantine_is_a_table_and_valid_readings_pass_unchanged(spark, odd, tmp_path):
    bronze = load(spark, odd, "bronze_readings").select(*READING_COLUMNS)
    valid = checks.set_aside(bronze, str(tmp_path / "quarantine"))
    aside = spark.read.parquet(str(tmp_path / "quarantine"))
    assert aside.where(F.col("reason").isNull()).count() == 0
    assert _rows(valid.unionAll(aside.select(*READING_COLUMNS))) == _rows(bronze)
    assert with_quarantine_reason(valid).where(F.col("reason").isNotNull()).count() == 0
    job = quality.reading_quarantine(spark, odd, str(tmp_path / "job"))
    assert _rows(job) == _rows(aside)


def test_bronze_switches_only_to_a_complete_compaction(spark, odd, tmp_path):
    view = "bronze_switch_test"
    bronze = load(spark, odd, "bronze_readings").select(*READING_COLUMNS)
    bronze.write.parquet(str(tmp_path / "old"))
    serve_bronze(spark, str(tmp_path / "old"), view)
    try:
        with pytest.raises(Exception, match="already exists"):
            tables.bronze_compaction(spark, odd, str(tmp_path / "old"), view)
        assert spark.table(view).count() == bronze.count()
        tables.bronze_compaction(spark, odd, str(tmp_path / "new"), view)
        assert _rows(spark.table(view).select(*READING_COLUMNS)) == _rows(bronze.distinct())
    finally:
        spark.sql(f"DROP VIEW {view}")
