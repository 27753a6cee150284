"""Build the product master and use it to clean product descriptions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    levenshtein,
    lit,
    struct,
    when,
)

from tidytill.functions.text import is_blank, normalize_text
from tidytill.operators.audit import Update, audited_update
from tidytill.scale.scratch import materialize_if_large
from tidytill.scale.skew import join_lookup, with_preceding_aggregates


def count_descriptions(lines: DataFrame) -> DataFrame:
    """Count rows (``cnt``) per product and normalized, non-blank description."""
    return (
        lines.filter(~is_blank("description"))
        .groupBy("stock_code", normalize_text("description").alias("description"))
        .agg(count("*").alias("cnt"))
    )


def select_most_frequent_descriptions(description_counts: DataFrame) -> DataFrame:
    """Return each product's most frequent description, its count and the total count.

    Ties are broken by ascending description.
    """
    top_entry = F.min(struct((-col("cnt")).alias("rank"), "description"))
    return description_counts.groupBy("stock_code").agg(
        top_entry["description"].alias("top_desc"),
        F.max("cnt").alias("top_votes"),
        F.sum("cnt").alias("total_votes"),
    )


def product_master(lines: DataFrame) -> DataFrame:
    """Return the most frequent description (``top_desc``) for each product that has one."""
    return select_most_frequent_descriptions(count_descriptions(lines)).select(
        "stock_code", "top_desc"
    )


def rank_descriptions(lines: DataFrame) -> DataFrame:
    """Rank each product's descriptions by descending frequency, with ``rn`` starting at 1."""
    ranked_df = with_preceding_aggregates(
        materialize_if_large(count_descriptions(lines), "votes"),
        ["stock_code"],
        order=[desc("cnt"), "description"],
        ahead=(F.sum, lit(1)),
    )
    rank = coalesce("ahead", lit(0)) + 1
    return ranked_df.select(
        "stock_code", "description", "cnt", rank.cast("int").alias("rn")
    )


def find_description_variants(
    lines: DataFrame, max_edit_distance: int = 2
) -> DataFrame:
    """Return alternative descriptions, which split a product across rows in the daily views.

    ``typo_distance`` is the Levenshtein distance to the product's most frequent description. It
    is null above ``max_edit_distance``, where the variant is probably a different name.
    """
    description_counts = count_descriptions(lines.filter(col("stock_code").isNotNull()))
    description_counts = materialize_if_large(description_counts, "votes")
    master_df = select_most_frequent_descriptions(description_counts).select(
        "stock_code", "top_desc"
    )
    edit_distance = levenshtein("description", "top_desc", max_edit_distance)
    return (
        join_lookup(description_counts, master_df, ["stock_code"])
        .filter(col("description") != col("top_desc"))
        .select(
            "stock_code",
            "description",
            "top_desc",
            "cnt",
            when(edit_distance > 0, edit_distance).alias("typo_distance"),
        )
    )


def impute_description(lines: DataFrame, master_df: DataFrame) -> Update:
    """Fill missing descriptions from the product master, where available."""
    is_missing = is_blank("description")
    return audited_update(
        join_lookup(
            lines,
            master_df.select("stock_code", "top_desc"),
            ["stock_code"],
            where=is_missing,
        ),
        "description",
        col("top_desc"),
        is_missing & col("top_desc").isNotNull(),
        helpers=["top_desc"],
    )


def standardize_description(lines: DataFrame) -> Update:
    """Trim and uppercase descriptions and convert blanks to null. Only changed rows are logged."""
    normalized = normalize_text("description")
    return audited_update(
        lines, "description", normalized, ~normalized.eqNullSafe(col("description"))
    )
