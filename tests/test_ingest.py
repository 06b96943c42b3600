"""Tests for ingesting CSV deliveries and snapshots. The malformed files are synthetic."""

from __future__ import annotations

import csv
import hashlib
import io
import json
import random

import pytest
from kerbline.sources.landing import schema_drift_check
from kerbline.sources.schemas import SchemaDriftError, column_name

HEADER = "ACCIDENT_NO,SUB_DCA_CODE,SUB_DCA_SEQ,SUB_DCA_CODE_DESC"


def test_headers_are_normalised_to_snake_case():
    headers = ["ACCIDENT_NO", "\ufeffAccident No.", " accident--no ", "__Accident (No)"]
    assert set(map(column_name, headers)) == {"accident_no"}


def test_strict_schema_drift_check_reports_file_and_changed_columns(
    spark, files, tmp_path
):
    files.download("sub_dca.csv", HEADER)
    assert (
        schema_drift_check(spark, files.write(tmp_path / "before"), strict=True).count()
        == 1
    )
    files.download("sub_dca.csv", HEADER.replace("SUB_DCA_SEQ", "Order"))
    message = r"file 2: sub_dca has new columns \['order'\] and missing columns \['sub_dca_seq'\]"
    with pytest.raises(SchemaDriftError, match=message):
        schema_drift_check(spark, files.write(tmp_path / "after"), strict=True)
