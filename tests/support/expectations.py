"""Invariants that must hold on any input for queries whose result cannot be expressed in SQL.

Each function is named after the query it checks. It takes the result rows as dictionaries and a
function that runs DuckDB SQL against the input tables.
"""

import math
import re
from collections import Counter

import pytest

from tests.support import by_hand
from tests.support.frames import to_multiset
from tidytill.operators.duplicates import DUPLICATE_KEYS
from tidytill.queries import audits, steps
from tidytill.queries import sql_parts as sql
from tidytill.schemas import LINE_COLUMNS


def _is_near_rank(estimate, values, fraction, tolerance):
    below = sum(value < estimate for value in values)
    at_or_below = sum(value <= estimate for value in values)
    size = len(values)
    return (
        below <= (fraction + tolerance) * size
        and at_or_below >= (fraction - tolerance) * size
    )


def allocate_returns(result, run_sql):
    assert to_multiset(result) == to_multiset(
        by_hand.allocate_returns(run_sql("FROM typed_invoice_lines"))
    )


def audited_set(result, run_sql):
    entries = by_hand.apply_requests(
        run_sql("FROM raw_invoice_lines"), run_sql("FROM update_requests")
    )
    assert to_multiset(result) == to_multiset(entries)


def shared_audit_logs(result, run_sql):
    def to_string(value):
        return None if value is None else re.sub(r"(:\d\d\.\d*?)0+$", r"\1", str(value))

    def make_log_entry(step, old, new=None):
        row_images = {f"old_{name}": old[name] for name in LINE_COLUMNS}
        row_images |= {f"new_{name}": new and new[name] for name in LINE_COLUMNS}
        serialized = {
            name: v if isinstance(v, str) else to_string(v)
            for name, v in row_images.items()
        }
        log_name = "change_log" if new else "deleted_log"
        line_id = old.get("source_row_id", old.get("row_id"))
        return {
            "log_name": log_name,
            "step": step,
            "request_id": None,
            "line_id": line_id,
            **serialized,
        }

    def apply_updates(step, lines, key, column, new_values):
        for line in lines:
            if line[key] in new_values:
                expected.append(
                    make_log_entry(step, line, line | {column: new_values[line[key]]})
                )
                line[column] = new_values[line[key]]

    def fetch_mapping(statement):
        return dict(row.values() for row in run_sql(statement))

    flagged_lines = run_sql(steps.DROP_ORPHAN_EXTREMES_SQL)
    expected = [
        make_log_entry("drop_orphan_extremes", line)
        for line in flagged_lines
        if line["deleted"]
    ]
    raw_lines = [line for line in flagged_lines if not line["deleted"]]
    fill_values = fetch_mapping(
        f"SELECT source_row_id, 'UNKNOWN' FROM ({steps.FILL_UNKNOWN_CUSTOMER_SQL})"
    )
    apply_updates(
        "fill_unknown_customer", raw_lines, "source_row_id", "customer_id", fill_values
    )
    for change in by_hand.apply_requests(raw_lines, run_sql("FROM update_requests")):
        change["line_id"] = change.pop("source_row_id")
        expected.append(change | {"log_name": "change_log", "step": "audited_set"})

    typed_lines = run_sql("FROM typed_invoice_lines ORDER BY row_id")
    countries = fetch_mapping(
        f"SELECT row_id, new_country FROM ({audits.AUDITED_UPDATE_SQL})"
    )
    apply_updates("audited_update", typed_lines, "row_id", "country", countries)
    filled_sql = (
        f"FROM ({steps.FILL_CUSTOMER_FROM_INVOICE_SQL}) WHERE filled_by IS NOT NULL"
    )
    customers = fetch_mapping(f"SELECT row_id, customer_id {filled_sql}")
    apply_updates(
        "fill_customer_from_invoice", typed_lines, "row_id", "customer_id", customers
    )
    for first, *duplicates in by_hand.group_by(typed_lines, *DUPLICATE_KEYS).values():
        expected += [
            make_log_entry("deduplicate", duplicate) for duplicate in duplicates
        ]
        is_empty = first["quantity"] == 0 and first["customer_id"] != "UNKNOWN"
        if first["unit_price"] < 0 or is_empty:
            expected.append(make_log_entry("audited_delete", first))
    assert to_multiset(result) == to_multiset(expected)


def clean_until_stable(result, run_sql):
    lines, passes = by_hand.clean_until_stable(run_sql("FROM typed_invoice_lines"))
    columns = ("row_id", "quantity", "unit_price", "transaction_type")
    assert to_multiset(result, *columns) == to_multiset(lines, *columns)
    assert all(line["rounds"] == passes for line in result)


def description_variants(result, run_sql):
    variants = run_sql(f"""
        SELECT stock_code, description, top_desc, cnt
        FROM ({sql.description_ranks_sql("typed_invoice_lines")})
        JOIN ({sql.master("typed_invoice_lines")}) USING (stock_code) WHERE rn > 1""")
    for variant in variants:
        distance = by_hand.edit_distance(variant["description"], variant["top_desc"])
        variant["typo_distance"] = distance if distance <= 2 else None
    assert to_multiset(result) == to_multiset(variants)


def stream_deduplicate(result, run_sql):
    on_time_lines = run_sql(
        "FROM typed_invoice_lines WHERE load_date::DATE - invoice_date::DATE <= 30"
    )
    assert to_multiset(result, *DUPLICATE_KEYS) == Counter(
        set(to_multiset(on_time_lines, *DUPLICATE_KEYS))
    )
    assert to_multiset(result, "row_id", *DUPLICATE_KEYS) <= to_multiset(
        on_time_lines, "row_id", *DUPLICATE_KEYS
    )


def review_sample(result, run_sql):
    lines = run_sql(
        """
        SELECT *, count(*) OVER (PARTITION BY country) AS country_rows FROM raw_invoice_lines"""
    )
    assert to_multiset(result) <= to_multiset(lines)
    assert to_multiset(result, "country") == {
        key: min(n, 50) for key, n in to_multiset(lines, "country").items()
    }


def approx_distribution_profile(result, run_sql):
    assert len(to_multiset(result, "measure", "percent")) == len(result) == 6
    for measure, expr in (("abs_qty", "abs(q::BIGINT)"), ("unit_price", "p")):
        records = run_sql(
            f"SELECT {expr}::DOUBLE AS v FROM ({sql.RAW_VALUES}) WHERE v IS NOT NULL"
        )
        values = [record["v"] for record in records]
        for row in by_hand.group_by(result, "measure")[(measure,)]:
            assert row["value_count"] == len(values)
            assert (row["estimate"] is None) == (not values)
            assert _is_near_rank(row["estimate"], values, row["percent"] / 100, 0.001)


def approx_median_price(result, run_sql):
    lines_by_product = by_hand.group_by(
        run_sql("FROM typed_invoice_lines WHERE unit_price > 0"), "stock_code"
    )
    assert to_multiset(result, "stock_code") == Counter(list(lines_by_product))
    for row in result:
        prices = [line["unit_price"] for line in lines_by_product[(row["stock_code"],)]]
        assert row["price_count"] == len(prices)
        assert row["median_estimate"] in prices
        assert _is_near_rank(row["median_estimate"], prices, 0.5, 0.01)


def approx_distinct_counts(result, run_sql):
    exact_counts = run_sql("""
        SELECT coalesce(month, 'all') AS period, count(*) AS total_rows,
            count(DISTINCT invoice_no) AS invoices, count(DISTINCT stock_code) AS products,
            count(DISTINCT customer_id) AS customers
        FROM (SELECT *, strftime(invoice_date, '%Y-%m') AS month FROM typed_invoice_lines)
        GROUP BY ROLLUP (month)""")
    assert to_multiset(result, "period", "total_rows") == to_multiset(
        exact_counts, "period", "total_rows"
    )
    estimates = {row["period"]: row for row in result}
    for expected in exact_counts:
        for name in ("invoices", "products", "customers"):
            tolerance = max(3, 0.05 * expected[name]) if expected[name] else 0
            assert (
                abs(estimates[expected["period"]][name] - expected[name]) <= tolerance
            )


def learned_price_imputation(result, run_sql):
    expected = run_sql(f"""
        SELECT row_id, if(unit_price = 0, 'IMPUTE', 'TEST') AS line_use FROM typed_invoice_lines
        WHERE quantity > 0 AND NOT {sql.IS_CREDIT_NOTE}
          AND (unit_price = 0 OR unit_price > 0 AND invoice_date >= '2024-10-01')""")
    assert to_multiset(result, "line_use", "row_id") == to_multiset(expected)
    assert all(0 < row["predicted_price"] < math.inf for row in result)


def learned_return_verdicts(result, run_sql):
    expected = run_sql(f"""
        SELECT row_id, label, invoice_date >= '2024-07-01' AS held_out FROM typed_invoice_lines
        LEFT JOIN (
            SELECT row_id, last(verdict ORDER BY reviewed_at, review_id) AS label
            FROM return_reviews WHERE verdict IN ('RETURN', 'STOCK_ADJUSTMENT') GROUP BY ALL
        ) USING (row_id) WHERE {sql.IS_RETURN}""")
    assert to_multiset(result, "held_out", "label", "row_id") == to_multiset(expected)
    assert all(0 <= row["return_probability"] <= 1 for row in result)


def customer_segments(result, run_sql):
    expected_rfm = run_sql(f"""
        SELECT customer_id, (max(max(day)) OVER () - max(day))::INT AS recency_days,
            count(DISTINCT day) AS active_days, sum({sql.LINE_AMOUNT}) AS spend
        FROM (SELECT *, invoice_date::DATE AS day FROM typed_invoice_lines)
        WHERE quantity > 0 AND unit_price > 0 AND NOT {sql.IS_CREDIT_NOTE} AND {sql.IS_KNOWN_CUSTOMER}
        GROUP BY customer_id""")
    assert to_multiset(
        result, "active_days", "customer_id", "recency_days", "spend"
    ) == to_multiset(expected_rfm)
    segments = sorted(by_hand.group_by(result, "segment").items())
    assert [segment_id for (segment_id,), _ in segments] == list(
        range(1, min(5, len(result)) + 1)
    )
    mean_spends = [
        sum(row["spend"] for row in members) / len(members) for _, members in segments
    ]
    assert mean_spends == sorted(mean_spends)


def line_anomaly_scores(result, run_sql):
    assert to_multiset(result, "row_id") == to_multiset(
        run_sql("SELECT row_id FROM typed_invoice_lines")
    )
    assert all(0 <= row["anomaly_score"] < math.inf for row in result)
    lines = run_sql("FROM typed_invoice_lines")
    expected = {
        "quantity_score": by_hand.robust_scores(
            lines, lambda line: abs(line["quantity"]), 1
        ),
        "price_score": by_hand.robust_scores(
            lines, lambda line: line["unit_price"], 0.2
        ),
    }
    for name, scores in expected.items():
        assert {row["row_id"]: row[name] for row in result} == pytest.approx(
            scores, abs=1e-9
        )


def net_sales_forecast(result, run_sql):
    assert bool(result) == bool(run_sql("FROM raw_invoice_lines LIMIT 1"))
    for weeks in by_hand.group_by(result, "stock_code").values():
        assert sorted(week["weeks_ahead"] for week in weeks) == list(range(1, 9))
    for week in result:
        assert week["week_start"].weekday() == 0
        assert (
            0
            <= week["low_quantity"]
            <= week["forecast_quantity"]
            <= week["high_quantity"]
        )


def forecast_accuracy(result, run_sql):
    assert len(result) == 8 * len(run_sql("FROM raw_invoice_lines LIMIT 1"))
    assert all(
        week["forecast_error"] >= 0 and 0 <= week["share_in_range"] <= 1
        for week in result
    )
