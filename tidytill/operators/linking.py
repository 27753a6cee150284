"""Entity resolution for stock codes, names and customer accounts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, upper

from tidytill.functions.text import normalize_text, trim_to_null
from tidytill.scale.components import find_connected_components
from tidytill.scale.scratch import materialize_if_large
from tidytill.scale.skew import join_lookup
from tidytill.schemas import UNKNOWN


def find_spelling_variants(
    lines: DataFrame, columns: Sequence[str] = ("stock_code", "country")
) -> DataFrame:
    """Return values that differ from their canonical spelling only in case or surrounding spaces.

    Reports compare strings exactly, so each variant ``spelling`` is counted separately from the
    canonical ``usual_spelling``: the most frequent one, with ties broken by ascending value.
    """
    spelling_counts = (
        lines.unpivot([], list(columns), "column_name", "spelling")
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("total_rows"))
        .withColumn("standard", normalize_text("spelling"))
    )
    spelling_counts = materialize_if_large(spelling_counts, "spellings")
    join_keys = ["column_name", "standard"]
    most_frequent = min_by("spelling", struct(-col("total_rows"), "spelling"))
    canonical_df = spelling_counts.groupBy(*join_keys).agg(
        most_frequent.alias("usual_spelling")
    )
    variants_df = join_lookup(spelling_counts, canonical_df, join_keys).filter(
        col("spelling") != col("usual_spelling")
    )
    return variants_df.select("column_name", "spelling", "usual_spelling", "total_rows")


def group_related_product_codes(lines: DataFrame) -> DataFrame:
    """Group stock codes into connected components linked by shared descriptions.

    Each component is labeled with its minimum code. Only paid sales are used, because stock
    movements carry staff notes that many products share.
    """
    edges = lines.filter((col("quantity") > 0) & (col("unit_price") > 0)).select(
        normalize_text("stock_code").alias("member"),
        normalize_text("description").alias("link"),
    )
    return find_connected_components(edges.dropna(), F.min).toDF(
        "stock_code", "family_code", "family_size"
    )


def group_customer_aliases(lines: DataFrame) -> DataFrame:
    """Group customer IDs into connected components linked by shared invoices.

    Each component is labeled with its maximum ID.
    """
    edges = lines.select(
        trim_to_null("customer_id").alias("member"),
        trim_to_null("invoice_no").alias("link"),
    )
    known_edges = edges.dropna().filter(upper("member") != UNKNOWN)
    return find_connected_components(known_edges, F.max).toDF(
        "customer_id", "group_customer_id", "group_size"
    )
