"""Routing and message scans against DuckDB statements."""

import pytest

from sluice.plans import ingest_sql as S
from tests.oracle import assert_same


def test_reject_summary(spark, sf01, con):
    from sluice.plans import ingest_jobs as J
    assert_same(J.reject_summary(spark, sf01), con, S.REJECT_SUMMARY_SQL)
