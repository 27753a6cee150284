"""Nineteen synthetic invoice lines that together exercise every cleaning rule."""

import pyarrow.parquet as pq

from tests.support.frames import make_arrow_table, make_raw_records
from tidytill.schemas import LINE_COLUMNS, RAW_SCHEMA

_LINES = [
    ("100", "A", "red mug", "10", "2011-01-10 09:00", "2.00", "1"),
    ("100", "A", "red cup", "10", "2011-01-10 09:00", "2.00", "1"),
    ("101", " A ", None, "4", "2011-01-10 10:00", "3.00", "2"),
    ("101", "B", "pen", "5", "2011-01-10 10:00", "1,250.00", None),
    ("C102", "A", "red mug", "-6", "2011-01-12 23:59", "2.00", "1"),
    ("C103", "A", "red mug", "-6", "2011-01-09 08:00", "2.00", "1"),
    ("C104", "A", "red mug", "-5", "2011-01-11 10:00", "3.00", "2"),
    ("C105", "A", "red mug", "-1", "2011-01-13 00:01", "2.00", "1"),
    ("C106", "A", "red mug", "2", "2011-01-10 12:00", "2.00", "1"),
    ("107", "A", "red mug", "3", "2011-01-20 09:00", "0", "3"),
    ("108", "Z", None, "1", "2011-01-20 09:00", "0", " "),
    ("109", "D", "box", "2000", "2011-02-01 09:00", "1.00", "4"),
    ("C110", "D", "box", "-2000", "2011-02-01 09:00", "1.00", "4"),
    ("C111", "D", "box", "-2000", "2011-02-01 09:12", "1.00", "4"),
    ("C112", "E", "tray", "3010", "2011-02-02 09:00", "1.00", "5"),
    ("113", "F", "lamp", "n/a", "2011-02-03 09:00", "4.00", "6"),
    ("100", "A", "red mug", "1", "not a date", "2.00", "1"),
    (None, "G", "clip", "0", "2011-02-04 09:00", "0.50", "7"),
    ("C114", "B", "pen", "-1", "2011-01-11 10:00", "1250", None),
]


def write_ledger(path, num_lines=len(_LINES)):
    """Write the first `num_lines` lines to Parquet, with IDs starting at 1, and return the path."""
    records = make_raw_records(
        *(dict(zip(LINE_COLUMNS, line)) for line in _LINES[:num_lines])
    )
    pq.write_table(make_arrow_table(RAW_SCHEMA, records), path)
    return str(path)
