"""DataFrame builders with default values, so tests specify only the relevant fields."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from tidytill.schemas import RAW_SCHEMA, WORKING_SCHEMA

DEFAULT_RAW_LINE = {
    "invoice_no": "100",
    "stock_code": "A",
    "description": "RED MUG",
    "quantity": "5",
    "invoice_date": "2024-01-10 09:00:00",
    "unit_price": "2.00",
    "customer_id": "1",
    "country": "Aldermark",
}


def make_arrow_table(schema, records):
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def make_dataframe(spark, schema, records):
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def make_raw_records(*overrides):
    """Build one raw record per override dictionary, with IDs starting at 1."""
    return [
        {"source_row_id": n, **DEFAULT_RAW_LINE, **override}
        for n, override in enumerate(overrides, start=1)
    ]


def make_typed_records(*overrides):
    """Build one typed record per override dictionary, with IDs starting at 1.

    Timestamps and prices may be given as strings.
    """
    records = []
    for row_id, override in enumerate(overrides, start=1):
        line = {
            "row_id": row_id,
            **DEFAULT_RAW_LINE,
            "load_date": "2024-01-11 01:30:00",
            **override,
        }
        line["quantity"], line["unit_price"] = int(line["quantity"]), Decimal(
            line["unit_price"]
        )
        for name in ("invoice_date", "load_date"):
            line[name] = datetime.fromisoformat(str(line[name]))
        records.append(line)
    return records


def raw(spark, *overrides):
    return make_dataframe(spark, RAW_SCHEMA, make_raw_records(*overrides))


def typed(spark, *overrides):
    return make_dataframe(spark, WORKING_SCHEMA, make_typed_records(*overrides))


def rows(df, *columns):
    """Collect the rows as tuples, sorted with nulls first."""
    collected = df.select(*columns).collect() if columns else df.collect()
    return sorted(
        map(tuple, collected),
        key=lambda row: [(value is not None, value) for value in row],
    )


def column(df, name):
    """Collect one column's values, ordered by the DataFrame's first column."""
    return [value for _, value in rows(df, df.columns[0], name)]


def to_multiset(records, *columns):
    """Convert dictionaries to a multiset of tuples for order-independent comparison."""
    return Counter(
        tuple(record[name] for name in columns or sorted(record)) for record in records
    )
