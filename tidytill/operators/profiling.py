"""Data quality profiling of a table before cleaning.

Null counts use the raw values. Quantities, timestamps and prices are parsed independently, so a
malformed value in one column neither fails the profile nor excludes the row's other values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_if,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    regexp_replace,
    row_number,
    struct,
    substring,
    trunc,
    unix_date,
    when,
    xxhash64,
)

from tidytill.functions.lines import invoice_day, abs_quantity
from tidytill.functions.parsing import (
    read_price,
    read_quantity,
    read_time,
    parse_column,
)
from tidytill.functions.totals import sum_where
from tidytill.operators.reports import sort_by_defect_count
from tidytill.scale.quantiles import compute_percentiles
from tidytill.scale.skew import join_lookup
from tidytill.schemas import PRICE, get_id_column

ABS_QTY = "abs_qty"
UNIT_PRICE = "unit_price"


def profile_quality(lines: DataFrame) -> DataFrame:
    """Return one row with counts of nulls per column, quantities below 1 and zero prices."""

    def count_nulls(name: str) -> Column:
        return sum_where(col(name).isNull())

    return lines.agg(
        F.count("*").alias("total_rows"),
        count_nulls("customer_id").alias("null_customer"),
        count_nulls("description").alias("null_description"),
        sum_where(parse_column(lines, "quantity") < 1).alias("negative_quantity"),
        count_nulls("quantity").alias("null_quantity"),
        count_nulls("unit_price").alias("null_price"),
        sum_where(parse_column(lines, "unit_price") == 0).alias("zero_unit_price"),
        count_nulls("country").alias("null_country"),
        count_nulls("stock_code").alias("null_stock_code"),
        count_nulls("invoice_no").alias("null_invoice"),
        count_nulls("invoice_date").alias("null_date"),
    )


def anonymous_invoices(lines: DataFrame) -> DataFrame:
    """Return invoices whose customer ID is null on every row, with their row counts."""
    return (
        lines.groupBy("invoice_no")
        .agg(
            F.count("*").alias("rows_per_invoice"),
            F.count("customer_id").alias("named"),
        )
        .filter(col("named") == 0)
        .drop("named")
    )


def count_missing_customers_by_country(lines: DataFrame) -> DataFrame:
    """Count rows and null customer IDs per country, ordered by descending null count."""
    counts = lines.groupBy("country").agg(
        F.count("*").alias("total_rows"),
        count_if(col("customer_id").isNull()).alias("null_cust"),
    )
    return sort_by_defect_count(counts, "null_cust")


def profile_value_patterns(raw_df: DataFrame) -> DataFrame:
    """Count rows and parse failures per format pattern for quantities, timestamps and prices.

    In a ``pattern``, each run of digits becomes ``9`` and each run of letters ``A``. For example,
    ``9,9`` indicates decimal commas and ``9.9.9`` a date format that is not yet supported.
    """
    parsers = {
        "quantity": read_quantity,
        "invoice_date": read_time,
        "unit_price": read_price,
    }
    column_name = col("column_name")
    parse_failures = [
        when(column_name == name, parse("text").isNull())
        for name, parse in parsers.items()
    ]
    pattern = regexp_replace(regexp_replace("text", "[0-9]+", "9"), r"\p{L}+", "A")
    # Values repeat often, so pre-aggregate them before the expensive regex and parsing steps.
    unpivoted_df = raw_df.unpivot([], list(parsers), "column_name", "text")
    return (
        unpivoted_df.groupBy("column_name", "text")
        .count()
        .groupBy("column_name", pattern.alias("pattern"))
        .agg(
            F.sum("count").alias("total_rows"),
            sum_where(coalesce(*parse_failures), "count").alias("unreadable_rows"),
            F.min("text").alias("example"),
        )
    )


def _build_measure_columns(lines: DataFrame) -> dict[str, Column]:
    return {
        ABS_QTY: abs_quantity(parse_column(lines, "quantity")),
        UNIT_PRICE: parse_column(lines, "unit_price"),
    }


def profile_distribution(
    lines: DataFrame, percentiles: Sequence[int] = (95, 99)
) -> DataFrame:
    """Return one row with the exact range and percentiles of absolute quantity and signed price."""
    measure_structs = [
        struct(lit(measure).alias("measure"), value.cast(PRICE).alias("value"))
        for measure, value in _build_measure_columns(lines).items()
    ]
    quantiles = {f"p{percentile}": percentile / 100 for percentile in percentiles}
    stats_df = compute_percentiles(
        lines.select(inline(array(*measure_structs))),
        ["measure"],
        "value",
        {"min": 0, "max": 1, **quantiles},
    )

    def pivot_stats(
        measure: str, stat_names: Sequence[str], suffix: str, data_type
    ) -> list[Column]:
        matches_measure = col("measure") == measure
        return [
            F.max(when(matches_measure, col(name)))
            .cast(data_type)
            .alias(f"{name}_{suffix}")
            for name in stat_names
        ]

    return stats_df.agg(
        *pivot_stats(ABS_QTY, ["min", "max"], "qty", "long"),
        *pivot_stats(UNIT_PRICE, ["min", "max"], "price", PRICE),
        *pivot_stats(ABS_QTY, list(quantiles), "abs_qty", "double"),
        *pivot_stats(UNIT_PRICE, list(quantiles), "price", "double"),
    )


def with_global_percentiles(
    lines: DataFrame, percentiles: Sequence[int] = (95, 99)
) -> DataFrame:
    """Add the :func:`profile_distribution` percentiles as literals to avoid shuffling the rows."""
    profile_df = profile_distribution(lines, percentiles)
    stats = (
        profile_df.drop("min_qty", "max_qty", "min_price", "max_price").first().asDict()
    )
    return lines.withColumns(
        {name: lit(value).cast("double") for name, value in stats.items()}
    )


def approx_distribution_profile(
    lines: DataFrame,
    percentiles: Sequence[int] = (50, 95, 99),
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate absolute quantity and price percentiles in one scan, within ``rank_error``."""
    measures = _build_measure_columns(lines)
    quantiles = [percentile / 100 for percentile in percentiles]
    summaries = [
        struct(
            lit(measure).alias("measure"),
            F.count(measure).alias("value_count"),
            percentile_approx(measure, quantiles, round(1 / rank_error)).alias(
                "estimates"
            ),
        )
        for measure in measures
    ]
    estimate = get("estimates", "position").alias("estimate")
    return (
        lines.select(
            *(value.cast("double").alias(name) for name, value in measures.items())
        )
        .agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
        .select("*", posexplode(lit(list(percentiles))).alias("position", "percent"))
        .select("measure", "percent", "value_count", estimate)
    )


def approx_distinct_counts(lines: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimate distinct invoices, products and customers per month and overall (period ``all``).

    Monthly HyperLogLog sketches are merged for the overall counts, so the input is scanned once.
    The default sketch size has a standard error of 0.8%.
    """
    id_columns = {
        "invoices": "invoice_no",
        "products": "stock_code",
        "customers": "customer_id",
    }

    def build_sketch(name: str) -> Column:
        # Hash first, because the sketch ignores empty strings.
        return hll_sketch_agg(when(col(name).isNotNull(), xxhash64(name)), lg_config_k)

    monthly_sketches = lines.groupBy(trunc(invoice_day(), "month").alias("month")).agg(
        F.count("*").alias("lines"),
        *(build_sketch(name).alias(label) for label, name in id_columns.items()),
    )
    totals = {"total_rows": F.sum("lines")}
    totals |= {label: hll_sketch_estimate(hll_union_agg(label)) for label in id_columns}
    agg_exprs = [
        coalesce(total, lit(0)).alias(label) for label, total in totals.items()
    ]
    period = substring(col("month").cast("string"), 1, len("yyyy-MM"))
    monthly_counts = monthly_sketches.groupBy(period.alias("period")).agg(*agg_exprs)
    return monthly_counts.unionByName(
        monthly_sketches.agg(lit("all").alias("period"), *agg_exprs)
    )


def quantity_bounds(lines: DataFrame) -> DataFrame:
    """Return the minimum and maximum signed ``quantity`` as two rows, or one if they are equal."""
    quantity = parse_column(lines, "quantity")
    bounds_df = lines.agg(array(F.min(quantity), F.max(quantity)).alias("bounds"))
    return bounds_df.select(
        explode(array_distinct("bounds")).alias("quantity")
    ).dropna()


def find_extreme_quantity_rows(lines: DataFrame) -> DataFrame:
    """Return all rows with the minimum or maximum quantity."""
    bounds = [row["quantity"] for row in quantity_bounds(lines).take(2)]
    return lines.filter(parse_column(lines, "quantity").isin(bounds))


def daily_defect_alerts(
    lines: DataFrame,
    baseline_days: int = 28,
    min_bad_rows: int = 5,
    spike_factor: int = 3,
) -> DataFrame:
    """Count rows with an unparsable quantity or price per day and flag spikes.

    A day triggers an alert when it has at least ``min_bad_rows`` bad rows and its defect rate
    exceeds ``spike_factor`` times the rate over the preceding ``baseline_days``. Unparsable dates
    are grouped into one row with a null day.
    """
    is_invalid = (
        parse_column(lines, "quantity").isNull()
        | parse_column(lines, "unit_price").isNull()
    )
    daily_counts = lines.groupBy(
        parse_column(lines, "invoice_date").cast("date").alias("invoice_day")
    ).agg(F.count("*").alias("total_rows"), count_if(is_invalid).alias("bad_rows"))
    # This window processes one row per calendar day, regardless of input size.
    has_date = col("invoice_day").isNotNull()
    baseline_window = Window.partitionBy(has_date).orderBy(unix_date("invoice_day"))
    baseline_window = baseline_window.rangeBetween(-baseline_days, -1)
    baseline_bad = when(has_date, F.sum("bad_rows").over(baseline_window))
    baseline_total = F.sum("total_rows").over(baseline_window)

    def to_decimal(count: Column) -> Column:
        return count.cast("decimal(19,0)")

    is_spike = to_decimal(col("bad_rows")) * baseline_total > to_decimal(
        baseline_bad * spike_factor
    ) * col("total_rows")
    should_alert = ((col("bad_rows") >= min_bad_rows) & is_spike).eqNullSafe(True)
    return daily_counts.withColumns(
        {"baseline_rate": baseline_bad / baseline_total, "alert": should_alert}
    )


def sample_by_country(
    lines: DataFrame, sample_size: int = 50, seed: int = 0
) -> DataFrame:
    """Return a deterministic stratified sample of up to ``sample_size`` rows per country.

    Rows are sampled uniformly by taking the lowest seeded hashes of their IDs. Hashes far above
    the expected cutoff are filtered out before the shuffle; the margin keeps the probability of
    undersampling a group below 1e-80. ``country_rows`` is the country's total row count.
    """
    group_sizes = lines.groupBy("country").agg(F.count("*").alias("country_rows"))
    row_hash = xxhash64(lit(seed), get_id_column(lines))
    hash_quantile = row_hash / float(2**64) + 0.5
    sample_window = Window.partitionBy("country").orderBy(
        row_hash, get_id_column(lines)
    )
    return (
        join_lookup(lines, group_sizes, ["country"], nulls_match=True)
        .filter(hash_quantile * col("country_rows") <= 4 * sample_size + 400)
        .withColumn("_place", row_number().over(sample_window))
        .filter(col("_place") <= sample_size)
        .drop("_place")
    )
