"""Schemas and shared constants for the invoice tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SALE = "SALE"
RETURN = "RETURN"
STOCK_ADJUSTMENT = "STOCK_ADJUSTMENT"

# Placeholder for a missing customer id.
UNKNOWN = "UNKNOWN"
KNOWN = "KNOWN"

PRICE = DecimalType(18, 4)
TOTAL_TYPE = DecimalType(38, 4)
_ID = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()

# The unique id columns of raw lines and typed lines, respectively.
ID_COLUMNS = ("source_row_id", "row_id")
LINE_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)

# Columns parsed from strings on load, with their types in the working table.
VALUE_TYPES = {"quantity": IntegerType(), "invoice_date": _TIME, "unit_price": PRICE}

# Declared widths of the working table's text columns, in code points.
TEXT_WIDTHS = {
    "invoice_no": 50,
    "stock_code": 50,
    "description": 400,
    "customer_id": 50,
    "country": 100,
}

_RAW_LINE = dict.fromkeys(LINE_COLUMNS, _TEXT)
_TYPED_LINE = _RAW_LINE | VALUE_TYPES


def _schema(**types: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in types.items()])


RAW_SCHEMA = _schema(source_row_id=_ID, **_RAW_LINE)
WORKING_SCHEMA = _schema(row_id=_ID, **_TYPED_LINE, load_date=_TIME)
DELETED_LOG_SCHEMA = _schema(source_row_id=_ID, step=_TEXT, **_RAW_LINE)
CHANGE_LOG_SCHEMA = _schema(
    source_row_id=_ID,
    step=_TEXT,
    request_id=_ID,
    **{f"{prefix}_{name}": _TEXT for name in LINE_COLUMNS for prefix in ("old", "new")},
    change_date=_TIME,
)
EXPORT_LINES_SCHEMA = _schema(file_name=_TEXT, line_no=_ID, line_text=_TEXT)
LOADED_EXPORT_SCHEMA = _schema(
    row_id=_ID, file_name=_TEXT, **_TYPED_LINE, load_date=_TIME
)
CORRECTION_SCHEMA = _schema(
    correction_id=_ID,
    source_row_id=_ID,
    change_kind=_TEXT,
    issued_at=_TIME,
    **_RAW_LINE,
)
EDIT_LOG_SCHEMA = _schema(
    edit_id=_ID,
    row_id=_ID,
    **{
        f"{prefix}_{name}": dtype
        for name, dtype in _TYPED_LINE.items()
        for prefix in ("old", "new")
    },
    change_date=_TIME,
)
REVIEW_SCHEMA = _schema(review_id=_ID, row_id=_ID, verdict=_TEXT, reviewed_at=_TIME)
UPDATE_REQUEST_SCHEMA = _schema(
    request_id=_ID,
    target_column=_TEXT,
    new_value=_TEXT,
    where_column=_TEXT,
    where_test=_TEXT,
    where_value=_TEXT,
)
QUALITY_COUNTS = ("total_rows", "null_customer", "zero_price", "negative_qty")
QUALITY_REPORT_SCHEMA = _schema(
    report_date=_TIME, phase=_TEXT, **dict.fromkeys(QUALITY_COUNTS, LongType())
)


def get_id_column(df: DataFrame) -> str:
    """Return the id column name: ``source_row_id`` for raw lines, ``row_id`` for typed lines."""
    for name in ID_COLUMNS:
        if name in df.columns:
            return name
    raise ValueError(
        "the lines have no source_row_id or row_id; add one with assign_row_id"
    )
