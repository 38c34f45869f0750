"""Every job whose result is stated in SQL beside its code returns what the SQL returns."""

from __future__ import annotations

from pathlib import Path

import pytest

from leaseline.plans import jobs
from tests.compare import assert_same

LIBRARY = Path(__file__).resolve().parent.parent / "leaseline"
SQL_FILES = sorted(LIBRARY.rglob("*.sql"))


def test_every_sql_names_a_job():
    for path in SQL_FILES:
        assert hasattr(jobs, path.stem), path.stem


@pytest.mark.parametrize("path", SQL_FILES, ids=lambda p: p.stem)
def test_job_matches_sql(spark, sf001, path):
    df = getattr(jobs, path.stem)(spark, sf001)
    assert_same(df, sf001, path.read_text())


@pytest.mark.parametrize("path", SQL_FILES, ids=lambda p: p.stem)
def test_job_matches_sql_on_odd_rows(spark, odd_dir, path):
    df = getattr(jobs, path.stem)(spark, odd_dir)
    assert_same(df, odd_dir, path.read_text())
