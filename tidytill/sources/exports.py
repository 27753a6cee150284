"""Strict, line-by-line parsing of CSV export files.

Spark's CSV reader tolerates unescaped and unclosed quotes, which would load corrupt records with
shifted fields. Here a line either has exactly eight valid fields or is kept verbatim as malformed.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    conv,
    count,
    get,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    sha2,
    split,
    substring,
    url_decode,
    when,
)

from tidytill.functions.parsing import evaluate_once
from tidytill.operators.loading import parse_typed, find_unparsable_rows
from tidytill.scale.concurrency import run_concurrently
from tidytill.scale.scratch import materialize
from tidytill.scale.sizes import compact_for_write, repartition_if_small
from tidytill.scale.skew import join_lookup
from tidytill.schemas import LINE_COLUMNS, LOADED_EXPORT_SCHEMA
from tidytill.sources.tables import Table, with_timestamp

HEADER = ",".join(LINE_COLUMNS)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_RECORD_PATTERN = (
    rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(LINE_COLUMNS) - 1}}}\z"
)


def read_export_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read each line of the UTF-8 files in a directory as ``file_name`` and ``line_text``."""
    encoded_name = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    return spark.read.text(str(path)).select(
        url_decode(encoded_name).alias("file_name"), col("value").alias("line_text")
    )


def _filter_data_lines(export_lines: DataFrame) -> DataFrame:
    return repartition_if_small(
        export_lines.filter(~col("line_text").isin("", HEADER)), by="line_text"
    )


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _parse_records(export_lines: DataFrame) -> DataFrame:
    text = col("line_text")
    fields = when(~text.contains('"'), split(text, ",")).when(
        text.rlike(_RECORD_PATTERN),
        regexp_extract_all(concat(text, lit(",")), lit(f"({_FIELD_PATTERN}),")),
    )
    is_well_formed = array_size("fields").eqNullSafe(len(LINE_COLUMNS))
    value_columns = [
        when(is_well_formed, _unquote_field(get("fields", index))).alias(name)
        for index, name in enumerate(LINE_COLUMNS)
    ]
    malformed_line = when(~is_well_formed, text).alias("malformed_line")
    split_df = _filter_data_lines(export_lines).withColumn(
        "fields", evaluate_once(fields)
    )
    return split_df.select("file_name", *value_columns, malformed_line, "line_text")


def scan_export_files(export_lines: DataFrame) -> DataFrame:
    """Parse export lines into eight string columns, keeping invalid ones in ``malformed_line``.

    Accepts a table of ``file_name`` and ``line_text`` or the result of :func:`read_export_folder`.
    Empty lines and headers are skipped anywhere in a file, and empty fields become null.
    """
    return _parse_records(export_lines).drop("line_text")


def load_export_files(
    export_lines: DataFrame,
    working_table: Table,
    quarantine_table: Table,
    load_date: datetime | None = None,
) -> DataFrame:
    """Overwrite the working table from export files and return the stored rows.

    Ids are generated at write time, so every reader sees the same ones. The file name and text of
    each malformed or unparsable line are written to the quarantine table.
    """
    records_df = _parse_records(export_lines)
    typed_df = parse_typed(records_df).withColumn(
        "row_id", monotonically_increasing_id()
    )
    reason = when(col("malformed_line").isNull(), "UNPARSABLE").otherwise("MALFORMED")
    rejected_df = find_unparsable_rows(records_df).select(
        "file_name", "line_text", reason.alias("reason")
    )
    stored_df, _ = run_concurrently(
        working_table.spark,
        lambda: working_table.replace(
            with_timestamp(typed_df, "load_date", load_date), LOADED_EXPORT_SCHEMA
        ),
        lambda: quarantine_table.replace(compact_for_write(rejected_df)),
    )
    return stored_df


def find_duplicate_export_files(export_lines: DataFrame) -> DataFrame:
    """Find files that duplicate the data lines of a file whose name sorts earlier.

    Files are compared by line count and a sum of 60-bit line digests. This checksum ignores line
    order and supports partial aggregation, so a huge file is not limited to a single task.
    """
    digest = conv(substring(sha2("line_text", 256), 1, 15), 16, 10).cast(
        "decimal(28,0)"
    )
    checksums_df = (
        _filter_data_lines(export_lines)
        .groupBy("file_name")
        .agg(count("*").alias("data_lines"), F.sum(digest).alias("content"))
    )
    checksums_df = materialize(checksums_df, "file-digests")
    join_keys = ["data_lines", "content"]
    originals_df = checksums_df.groupBy(*join_keys).agg(
        F.min("file_name").alias("original_file")
    )
    return (
        join_lookup(checksums_df, originals_df, join_keys)
        .filter(col("file_name") != col("original_file"))
        .select("file_name", "original_file", "data_lines")
    )
