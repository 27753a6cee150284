"""Read the input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidytill import schemas
from tidytill.operators.loading import assign_row_id
from tidytill.sources.corrected import CorrectedLines
from tidytill.sources.tables import Table

INPUT_SCHEMAS = {
    "raw_invoice_lines": schemas.RAW_SCHEMA,
    "typed_invoice_lines": schemas.WORKING_SCHEMA,
    "export_lines": schemas.EXPORT_LINES_SCHEMA,
    "line_corrections": schemas.CORRECTION_SCHEMA,
    "edit_log": schemas.EDIT_LOG_SCHEMA,
    "return_reviews": schemas.REVIEW_SCHEMA,
    "update_requests": schemas.UPDATE_REQUEST_SCHEMA,
    "quality_history": schemas.QUALITY_REPORT_SCHEMA,
}

# Reader options by format. Text formats are read as strings to avoid type inference.
FILE_FORMATS = {
    "parquet": {},
    "orc": {},
    "csv": {"header": True, "escape": '"', "enforceSchema": False, "mode": "FAILFAST"},
    "json": {"primitivesAsString": True, "mode": "FAILFAST"},
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of the named table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named table from ``data_dir`` using its schema in :data:`INPUT_SCHEMAS`."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw invoice lines as received, with all values as strings."""
    return read_input(spark, data_dir, "raw_invoice_lines")


def typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the invoice lines that are typed but not yet cleaned."""
    return read_input(spark, data_dir, "typed_invoice_lines")


def standardize_column_names(df: DataFrame) -> DataFrame:
    """Standardize names like ``InvoiceNo`` or ``Customer ID``; raise if any column is missing."""

    def normalize(name: str) -> str:
        return name.replace("_", "").replace(" ", "").lower()

    canonical_names = {
        normalize(name): name for name in (*schemas.ID_COLUMNS, *schemas.LINE_COLUMNS)
    }
    renamed_df = df.toDF(
        *(canonical_names.get(normalize(name), name) for name in df.columns)
    )
    missing = [name for name in schemas.LINE_COLUMNS if name not in renamed_df.columns]
    if missing:
        raise ValueError(f"the source lacks the column(s): {', '.join(missing)}")
    return renamed_df


def to_source_lines(df: DataFrame) -> DataFrame:
    """Project raw or typed lines to ``source_row_id`` and the eight invoice line columns.

    Numeric invoice, product and customer ids are cast to strings. A row id is assigned if missing.
    """
    df = standardize_column_names(df)
    df = df.withColumns(
        {name: col(name).cast("string") for name in schemas.TEXT_WIDTHS}
    )
    id_column = next((name for name in schemas.ID_COLUMNS if name in df.columns), None)
    return assign_row_id(df, id_column).select("source_row_id", *schemas.LINE_COLUMNS)


def scan_raw(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    """Read invoice lines from a tidytill table, or from files in one of :data:`FILE_FORMATS`."""
    for table in (Table(spark, path), CorrectedLines(spark, path)):
        if table.exists():
            return standardize_column_names(table.read())
    return standardize_column_names(
        spark.read.load(str(path), file_format, **FILE_FORMATS[file_format])
    )
