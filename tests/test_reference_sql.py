"""Every query with a SQL statement returns the same rows as DuckDB running that statement."""

from __future__ import annotations

import pytest

from shoplens import jobs
from shoplens.plans import reference_sql, reference_sql_names
from shoplens.streaming import jobs as stream_jobs
from tests.compare import assert_same_rows


def job(name: str):
    return getattr(stream_jobs, name) if name.startswith("streaming_") else getattr(jobs, name)


@pytest.mark.parametrize("name", reference_sql_names())
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, scale):
    root = f"{data_dir}/{scale}"
    assert_same_rows(job(name)(spark, root), reference_sql(name), root)
