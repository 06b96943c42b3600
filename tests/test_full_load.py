"""Tests for the full load, its constraints, and the downstream audit and publish jobs."""

from __future__ import annotations

import pytest
from kerbline.plans.analysis_batch import ANALYSES, analysis_batch_publish
from kerbline.plans.audits import constraint_audit, quality_report_summary
from kerbline.quality.reconciliation import (
    warehouse_invariants,
    warehouse_reconciliation,
)
from tests.comparison import connect_duckdb


def test_all_invariants_are_reported_and_pass_on_messy_files(spark, messy_folder):
    assert [row.ok for row in warehouse_invariants(spark, messy_folder).collect()] == [
        True
    ] * 14
