"""Each job with reference SQL returns exactly the rows the SQL returns, on two scales."""

from __future__ import annotations

import pytest

from shopmarts.plans import jobs
from shopmarts.plans.reference_sql import available, reference_sql
from tests.conftest import assert_same_rows, scale_dir


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, name, sf):
    data_dir = scale_dir(sf)
    df = jobs.JOBS[name](spark, data_dir)
    assert_same_rows(df, reference_sql(name), data_dir)
