"""Every job with reference SQL returns what the SQL states, on the smallest and the odd tables."""

import os

import pytest

from gridrev.plans.reference_sql import all_reference_sql
from tests.compare import compare
from tests.conftest import data_root

SQL = all_reference_sql()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name, folder):
    ok, msg = compare(spark, os.path.join(data_root(), folder), name, SQL[name])
    assert ok, msg
