"""Helpers for building small corpora for the text operator tests. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

# Column names used by the operators themselves, for testing name collisions.
CLASHING_NAMES = (
    "row counts kept leaks spans ids rank leader block version start words lines page host verdict "
    "layout turns n_words"
).split()


def table(spark, schema, rows):
    struct = DataType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def with_clashing_columns(df):
    return df.withColumns({name: lit(f"own {name}") for name in CLASHING_NAMES})


def make_corpus(spark, rows):
    """Build a documents DataFrame from (ID, text) pairs, adding columns with clashing names."""
    return with_clashing_columns(table(spark, "doc_id long, text string", rows))


def words(seed, count):
    """Generate random words, with negligible overlap between different seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=7)) for _ in range(count)
    ]


def generate_prose(seed, count):
    """Generate prose-like text with varied word lengths, capitals, punctuation and line breaks."""
    rng = random.Random(seed)
    parts = []
    is_sentence_start = True
    for word in words(seed, count):
        word = word[: rng.choice([2, 3, 3, 5, 6, 7, 7])]
        separator = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
        parts.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(parts).strip()


def read_stored_rows(data_dir, name, *columns):
    arrow_table = pq.read_table(data_dir / f"{name}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def collect_by_id(df, *columns):
    """Collect `columns` into a dict keyed by the first column of `df`, unwrapping single values."""
    rows = df.select(df.columns[0], *columns).collect()
    return {row[0]: tuple(row[1:]) if len(columns) > 1 else row[1] for row in rows}
