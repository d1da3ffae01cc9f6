import os

import pytest

from gridrev.schemas import READING_COLUMNS, READING_SCHEMA
from gridrev.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    os.environ["TZ"] = "UTC"
    checkpoint = tmp_path_factory.mktemp("checkpoint")
    session = build_session(
        "local[4]",
        app_name="gridrev-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(checkpoint),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def readings(spark):
    """Build a Bronze frame from tuples in reading-column order."""

    def make(rows):
        return spark.createDataFrame([tuple(r) for r in rows], READING_SCHEMA)

    return make


def reading(event_id="k1", from_ts="2026-02-05T20:00Z", to_ts="2026-02-05T20:30Z", forecast=137.0, actual=143.0,
            index="moderate", fetched_at="2026-02-05T20:31:52.872475+00:00", source="test", scope="NATIONAL"):
    """One reading tuple with readable defaults."""
    return (event_id, from_ts, to_ts, forecast, actual, index, fetched_at, source, scope)


COLUMNS = READING_COLUMNS
