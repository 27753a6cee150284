"""Tests for sources with different file formats and column naming conventions."""

import pytest
from pyspark.sql.functions import col

from tests.support.frames import column, raw, rows, typed
from tidytill.plans.cleaning import Cleaning
from tidytill.schemas import LINE_COLUMNS
from tidytill.sources.inputs import FILE_FORMATS, scan_raw


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_scan_preserves_strings_and_normalizes_camel_case_columns(
    spark, tmp_path, file_format
):
    lines = raw(
        spark, {"description": '7" mug, red', "quantity": "007"}, {"customer_id": None}
    )
    lines = lines.select(*LINE_COLUMNS)
    exported = lines.toDF(*(name.title().replace("_", "") for name in LINE_COLUMNS))
    exported.write.save(str(tmp_path / "lines"), file_format, header=True, escape='"')
    assert rows(
        scan_raw(spark, tmp_path / "lines", file_format), *LINE_COLUMNS
    ) == rows(lines)


def test_null_numeric_customer_id_falls_back_to_unknown(spark):
    lines = typed(spark, {}, {"customer_id": None})
    numeric_id_lines = lines.withColumn("customer_id", col("customer_id").cast("int"))
    assert column(Cleaning(numeric_id_lines).clean, "customer_id") == ["1", "UNKNOWN"]
