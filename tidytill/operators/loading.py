"""Parse raw rows into the typed working table and quarantine rejected rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    trim,
    when,
)

from tidytill.functions.parsing import evaluate_once, parse_column
from tidytill.functions.text import trim_to_null
from tidytill.functions.totals import sum_where
from tidytill.scale.scratch import materialize
from tidytill.scale.sizes import compact_for_write
from tidytill.scale.skew import join_lookup, prefilter_by_key_hash, prefilter_with_bloom
from tidytill.schemas import TEXT_WIDTHS, VALUE_TYPES, get_id_column

_INVOICE_PRODUCT_KEYS = ("_invoice", "_product")


def assign_row_id(lines: DataFrame, key_column: str | None = None) -> DataFrame:
    """Add a unique ``source_row_id``, taken from ``key_column`` if given and generated otherwise.

    Generated IDs are not consecutive. They are materialized immediately because recomputing the
    plan could assign different IDs.
    """
    if key_column is not None:
        return lines.withColumn("source_row_id", col(key_column).cast("long"))
    indexed_df = lines.select(monotonically_increasing_id().alias("source_row_id"), "*")
    return materialize(indexed_df, "numbered")


def normalize_text(lines: DataFrame) -> DataFrame:
    """Trim the five text columns and convert blank descriptions and customer IDs to null."""
    trimmed_columns = {name: trim(name) for name in TEXT_WIDTHS}
    blank_to_null_columns = {
        name: trim_to_null(name) for name in ("description", "customer_id")
    }
    return lines.withColumns(trimmed_columns | blank_to_null_columns)


def _is_parsable(lines: DataFrame, reject_blanks: bool) -> Column:
    quantity, timestamp, price = (
        parse_column(lines, name, reject_blanks) for name in VALUE_TYPES
    )
    return quantity.isNotNull() & timestamp.isNotNull() & price.isNotNull()


def parse_all(lines: DataFrame, reject_blanks: bool = False) -> DataFrame:
    """Trim and parse all rows, setting unparsable quantities, timestamps and prices to null.

    ``source_row_id`` is renamed to ``row_id``. With ``reject_blanks``, a blank quantity or
    timestamp is treated as unparsable instead of taking its default.
    """
    parsed_values = struct(
        *(parse_column(lines, name, reject_blanks).alias(name) for name in VALUE_TYPES)
    )
    typed_df = lines.withColumn("_values", evaluate_once(parsed_values)).withColumns(
        {name: col("_values")[name] for name in VALUE_TYPES}
    )
    return normalize_text(typed_df.drop("_values")).withColumnRenamed(
        "source_row_id", "row_id"
    )


def is_parsed() -> Column:
    """Check that a row from :func:`parse_all` has a non-null quantity, timestamp and price."""
    quantity, timestamp, price = map(col, VALUE_TYPES)
    return quantity.isNotNull() & timestamp.isNotNull() & price.isNotNull()


def has_invoice_and_product() -> Column:
    """Check that ``invoice_no`` and ``stock_code`` are both non-null."""
    return col("invoice_no").isNotNull() & col("stock_code").isNotNull()


def parse_typed(lines: DataFrame, reject_blanks: bool = False) -> DataFrame:
    """Return the rows from :func:`parse_all` whose quantity, timestamp and price all parse."""
    return parse_all(lines, reject_blanks).filter(is_parsed())


def find_unparsable_rows(lines: DataFrame, reject_blanks: bool = False) -> DataFrame:
    """Return exactly the rows that :func:`parse_typed` rejects, with their raw values intact."""
    return lines.filter(~_is_parsable(lines, reject_blanks))


def count_parse_results(lines: DataFrame, reject_blanks: bool = False) -> DataFrame:
    """Return one row with the total, parsable and unparsable row counts."""
    counts = lines.agg(
        count("*").alias("total_data"),
        sum_where(_is_parsable(lines, reject_blanks)).alias("valid_data"),
    )
    return counts.withColumn("invalid_data", col("total_data") - col("valid_data"))


def find_quarantine_rows(lines: DataFrame, reject_blanks: bool = False) -> DataFrame:
    """Return rows whose trimmed (invoice, product) key matches no parsable row.

    The check is per key, not per row. An unparsable row is missed if a parsable row shares its
    key, and a parsable row with a null in its key is returned even though it loads. For the exact
    complement of the working table, use :func:`find_unparsable_rows`.
    """
    candidates_df = lines.filter(
        ~(has_invoice_and_product() & _is_parsable(lines, reject_blanks))
    )
    candidates_df = materialize(
        compact_for_write(candidates_df), "suspects"
    ).withColumns(_build_trimmed_join_keys())

    # A key has a valid row if and only if it has more rows than quarantine candidates.
    all_keys_df = lines.withColumns(_build_trimmed_join_keys()).select(
        get_id_column(lines), *_INVOICE_PRODUCT_KEYS
    )
    valid_keys_df = (
        prefilter_by_key_hash(all_keys_df, candidates_df, _INVOICE_PRODUCT_KEYS)
        .select(*_INVOICE_PRODUCT_KEYS, lit(1).alias("_sound"))
        .unionByName(
            candidates_df.select(*_INVOICE_PRODUCT_KEYS, lit(-1).alias("_sound"))
        )
        .groupBy(*_INVOICE_PRODUCT_KEYS)
        .agg(F.sum("_sound").alias("_sound"))
        .filter(col("_sound") > 0)
    )
    return (
        join_lookup(candidates_df, valid_keys_df, _INVOICE_PRODUCT_KEYS)
        .filter(col("_sound").isNull())
        .select(lines.columns)
    )


def exclude_loaded_keys(candidates_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Anti-join quarantine candidates against loaded rows on the (invoice, product) key.

    Equivalent to :func:`find_quarantine_rows` for callers that have already split the input.
    """
    keyed_df = candidates_df.withColumns(_build_trimmed_join_keys())
    loaded_keys_df = loaded_df.select("row_id", "invoice_no", "stock_code").toDF(
        "row_id", *_INVOICE_PRODUCT_KEYS
    )
    valid_keys_df = (
        prefilter_with_bloom(loaded_keys_df, keyed_df, _INVOICE_PRODUCT_KEYS)
        .select(*_INVOICE_PRODUCT_KEYS, lit(1).alias("_sound"))
        .distinct()
    )
    joined_df = join_lookup(
        keyed_df, valid_keys_df, _INVOICE_PRODUCT_KEYS, is_final=True
    )
    return joined_df.filter(col("_sound").isNull()).select(candidates_df.columns)


def _build_trimmed_join_keys() -> dict[str, Column]:
    return dict(zip(_INVOICE_PRODUCT_KEYS, (trim("invoice_no"), trim("stock_code"))))


def find_schema_violations(lines: DataFrame) -> DataFrame:
    """Return one row per raw value that violates the working table's schema, with the reason."""
    reasons = {
        name: when(col(name).isNull(), "MISSING")
        .when(trim(name) == "", "BLANK")
        .when(parse_column(lines, name).isNull(), "UNREADABLE")
        for name in VALUE_TYPES
    }
    for name, max_length in TEXT_WIDTHS.items():
        reasons[name] = when(length(trim(name)) > max_length, "TOO_LONG")
    checks = [
        struct(
            lit(name).alias("column_name"),
            reason.alias("reason"),
            col(name).alias("raw_value"),
        )
        for name, reason in reasons.items()
    ]
    invalid_df = lines.filter(coalesce(*reasons.values()).isNotNull())
    exploded_df = invalid_df.select(get_id_column(lines), inline(array(*checks)))
    return exploded_df.filter(col("reason").isNotNull())
