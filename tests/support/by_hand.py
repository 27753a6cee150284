"""Pure-Python reference implementations of the rules: slow, but easy to verify."""

import math
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction
from statistics import median

from tidytill.operators.duplicates import DUPLICATE_KEYS
from tidytill.operators.returns import MATCH_KEYS
from tidytill.schemas import LINE_COLUMNS


def _is_digits(text, min_length=1, max_length=math.inf):
    return min_length <= len(text) <= max_length and all(
        char in "0123456789" for char in text
    )


def _strip_sign(text):
    return text[1:] if text.startswith(("+", "-")) else text


def _round_to_four_places(number):
    return number.quantize(Decimal("0.0001"), ROUND_HALF_UP, Context(prec=500))


def read_quantity(text):
    text = text.strip(" ")
    if not text:
        return 0
    return (
        int(text)
        if _is_digits(_strip_sign(text)) and -(2**31) <= int(text) < 2**31
        else None
    )


def read_price(text):
    text = text.strip(" ").replace(",", "")
    if not _is_digits(_strip_sign(text).replace(".", "", 1)):
        return None
    price = _round_to_four_places(Decimal(text))
    return price if abs(price) < 10**14 else None


def read_time(text):
    text = text.strip(" ")
    if not text:
        return datetime(1900, 1, 1)
    date_part, *time_part = text.replace("T", " ").split(" ")
    try:
        if "/" in date_part:
            month, day, year = date_part.split("/")
        else:
            year, month, day = date_part.split("-")
        (time_part,) = time_part or ["0:00"]
        hour, minute, *seconds = time_part.split(":")
        (seconds,) = seconds or ["00"]
        second, fraction = seconds.split(".") if "." in seconds else (seconds, "0")
        min_width = 1 if "/" in date_part else 2
        widths = [
            (4, 4),
            (min_width, 2),
            (min_width, 2),
            (1, 2),
            (2, 2),
            (2, 2),
            (1, 6),
        ]
        parts = [year, month, day, hour, minute, second, fraction]
        if (
            not all(_is_digits(part, *width) for part, width in zip(parts, widths))
            or year < "1753"
        ):
            return None
        return datetime(*map(int, parts[:-1]), int(fraction.ljust(6, "0")))
    except ValueError:
        return None


def group_by(records, *key_columns):
    groups = defaultdict(list)
    for record in records:
        groups[tuple(record[name] for name in key_columns)].append(record)
    return groups


def percentile(values, fraction):
    values = sorted(map(Fraction, values))
    rank = Fraction(str(fraction)) * (len(values) - 1)
    lower = values[math.floor(rank)]
    upper = values[math.ceil(rank)]
    return lower + (upper - lower) * (rank % 1)


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def is_credit_note(line):
    return (line["invoice_no"] or "").startswith(("C", "c"))


def is_return(line):
    return is_credit_note(line) or line["quantity"] < 0


def _day_gap(left, right):
    return abs((left["invoice_date"].date() - right["invoice_date"].date()).days)


def _returns_with_candidates(lines):
    sorted_lines = sorted(
        lines, key=lambda line: (line["invoice_date"], line["row_id"])
    )
    for key, group in group_by(sorted_lines, *MATCH_KEYS).items():
        sales = [] if None in key else [line for line in group if not is_return(line)]
        for return_line in filter(is_return, group):
            yield return_line, [
                sale for sale in sales if _day_gap(sale, return_line) <= 2
            ]


def transaction_types(lines):
    types = {line["row_id"]: "SALE" for line in lines}
    for return_line, sales in _returns_with_candidates(lines):
        ranked = sorted(
            sales, key=lambda sale: (_day_gap(sale, return_line), sale["row_id"])
        )
        is_valid = ranked and ranked[0]["quantity"] >= abs(return_line["quantity"])
        types[return_line["row_id"]] = "RETURN" if is_valid else "STOCK_ADJUSTMENT"
    return types


def allocate_returns(lines):
    available = {line["row_id"]: line["quantity"] for line in lines}
    for return_line, sales in _returns_with_candidates(lines):
        unallocated = abs(return_line["quantity"])
        for sale in sales:
            if units := min(unallocated, available[sale["row_id"]]):
                unallocated -= units
                available[sale["row_id"]] -= units
                yield {
                    "return_row": return_line["row_id"],
                    "sale_row": sale["row_id"],
                    "units": units,
                }
        if unallocated:
            yield {
                "return_row": return_line["row_id"],
                "sale_row": None,
                "units": unallocated,
            }


def _clean_once(lines):
    duplicate_groups = group_by(
        sorted(lines, key=lambda line: line["row_id"]), *DUPLICATE_KEYS
    )
    lines = [dict(duplicates[0]) for duplicates in duplicate_groups.values()]
    types = transaction_types(lines)
    threshold = percentile([abs(line["quantity"]) for line in lines] or [0], 0.99)
    priced_by_product = group_by(
        (line for line in lines if line["unit_price"] > 0), "stock_code"
    )
    medians = {
        code: median(line["unit_price"] for line in group)
        for (code,), group in priced_by_product.items()
    }
    medians.pop(None, None)
    for line in lines:
        transaction_type = line["transaction_type"] = types[line["row_id"]]
        if transaction_type == "STOCK_ADJUSTMENT" and abs(line["quantity"]) > threshold:
            line["quantity"] = (
                int(threshold) if line["quantity"] > 0 else -int(threshold)
            )
        if (
            transaction_type == "SALE"
            and line["unit_price"] == 0
            and line["quantity"] > 0
        ):
            line["unit_price"] = _round_to_four_places(
                medians.get(line["stock_code"], Decimal(0))
            )
    return lines


def clean_until_stable(lines):
    def snapshot(records):
        return {
            line["row_id"]: (line["quantity"], line["unit_price"]) for line in records
        }

    passes = 1
    while snapshot(cleaned := _clean_once(lines)) != snapshot(lines):
        lines, passes = cleaned, passes + 1
    return cleaned, passes


def _quartiles_by_key(observations):
    scaled_by_key = defaultdict(list)
    for key, log_value in observations:
        scaled_by_key[key].append(round(log_value * 100))
    return {
        key: (
            len(scaled_logs),
            *(float(percentile(scaled_logs, p)) / 100 for p in (0.25, 0.5, 0.75)),
        )
        for key, scaled_logs in scaled_by_key.items()
    }


def robust_scores(lines, get_value, min_scale):
    """Return each log value's robust z-score within its product, keyed by row ID.

    The expected value is the product median plus a customer effect shrunk toward zero.
    """

    def get_product_key(line):
        return (line["stock_code"] or "").strip(" ").upper()

    def get_customer_key(line):
        return (
            ""
            if line["customer_id"] in (None, "UNKNOWN")
            else line["customer_id"].strip(" ")
        )

    log_values = [
        (line, math.log(get_value(line))) for line in lines if get_value(line) > 0
    ]
    product_stats = _quartiles_by_key(
        (get_product_key(line), log) for line, log in log_values
    )
    customer_stats = _quartiles_by_key(
        (get_customer_key(line), log - product_stats[get_product_key(line)][2])
        for line, log in log_values
        if get_customer_key(line)
    )
    scores = dict.fromkeys((line["row_id"] for line in lines), 0)
    for line, log in log_values:
        _, q1, product_median, q3 = product_stats[get_product_key(line)]
        count, _, customer_effect, _ = customer_stats.get(
            get_customer_key(line), (0, 0, 0, 0)
        )
        residual = log - product_median - customer_effect * count / (count + 10)
        scores[line["row_id"]] = residual / max((q3 - q1) / 1.349, min_scale)
    return scores


def apply_requests(lines, requests):
    """Apply update requests to the lines in place and yield the audit log entries."""
    for request in sorted(requests, key=lambda request: request["request_id"]):
        if not {request["target_column"], request["where_column"]} <= set(LINE_COLUMNS):
            continue
        for line in lines:
            value = line[request["where_column"]]
            predicate_results = {
                "equals": value is not None and value == request["where_value"],
                "missing": not (value or "").strip(" "),
            }
            if predicate_results.get(request["where_test"]):
                entry = {f"old_{name}": line[name] for name in LINE_COLUMNS}
                line[request["target_column"]] = request["new_value"]
                entry |= {f"new_{name}": line[name] for name in LINE_COLUMNS}
                yield entry | {
                    "request_id": request["request_id"],
                    "source_row_id": line["source_row_id"],
                }
