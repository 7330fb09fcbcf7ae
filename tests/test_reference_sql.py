"""Every job that has reference SQL returns what the SQL returns."""

from __future__ import annotations

import pytest

from dishpatch import jobs
from dishpatch.plans.reference_sql import load_reference_sql
from tests.compare import assert_same

SQL = load_reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    job = getattr(jobs, name)
    assert_same(job(spark, sf001), sf001, SQL[name])
