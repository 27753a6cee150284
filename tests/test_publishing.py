"""Tests for completed, failed and resumed pipeline runs."""

from datetime import datetime

import pytest

from tests.support.awkward import generate_edge_case_tables
from tests.support.frames import column, make_dataframe, rows
from tidytill.plans.cleaning import Cleaning
from tidytill.plans.options import CORRECTED, CleaningOptions
from tidytill.schemas import QUALITY_REPORT_SCHEMA, RAW_SCHEMA

RUN_TIMESTAMP = datetime(2025, 2, 1, 3)
OUTPUTS = (
    "clean",
    "product_master",
    "deleted_log",
    "change_log",
    "quarantine",
    "quality_report",
)


@pytest.mark.parametrize(
    "options",
    [CleaningOptions(duplicate_keys=("invoice_no", "stock_code")), CORRECTED],
    ids=["few keys", "corrected"],
)
def test_staged_outputs_match_direct_outputs(spark, options):
    lines = make_dataframe(
        spark, RAW_SCHEMA, generate_edge_case_tables()["raw_invoice_lines"]
    )
    staged = Cleaning(lines, options, keep_received=True)
    direct = Cleaning(lines, options)
    for name in ("quarantine", "unparsable", "change_log", "deleted_log"):
        assert rows(getattr(staged, name)) == rows(getattr(direct, name))
    assert rows(staged.quality_report()) == rows(direct.quality_report())
