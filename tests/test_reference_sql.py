"""Every job that has a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import os

import pytest

from compare import compare, duckdb_rows, spark_rows
from recsmith.plans import analytics, scoring, serving, stages
from recsmith.plans.reference_sql import all_reference_sql

JOBS = {}
for module in (analytics, scoring, serving, stages):
    for name in dir(module):
        JOBS.setdefault(name, getattr(module, name))

STATEMENTS = all_reference_sql()


def _roots(data_root):
    roots = [os.path.join(data_root, "sf0.001")]
    odd = os.path.join(data_root, "odd")
    if os.path.isdir(odd):
        roots.append(odd)
    return roots


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference_sql(spark, data_root, name):
    job = JOBS[name]
    for root in _roots(data_root):
        problems = compare(spark_rows(job(spark, root)), duckdb_rows(root, STATEMENTS[name]))
        assert not problems, f"{name} at {root}: {problems}"
