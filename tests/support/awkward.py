"""Synthetic input tables for the tests, with deliberately corrupted text.

Values are drawn from small pools of edge cases, so ties, nulls, duplicates and near matches are
common. The data is skewed: about a third of each table shares one hot key.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from tests.support.frames import make_arrow_table
from tidytill.schemas import LINE_COLUMNS, QUALITY_COUNTS
from tidytill.sources.exports import HEADER
from tidytill.sources.inputs import INPUT_SCHEMAS, table_path

NUM_LINES = 1200

_TEXT_VALUES = {
    "invoice_no": [
        None,
        "",
        " ",
        " 7",
        " C7",
        "c8",
        "C8",
        "J9",
        "X" * 51,
        *map(str, range(40)),
    ],
    "stock_code": [None, "", "a", " A ", "\tA", "B", "K1000001", "K" * 51, *"AAAAAA"],
    "description": [
        None,
        "",
        "  ",
        "mug",
        "MUG ",
        "mugs",
        "maß",
        "MASS",
        " MUG",
        "茶",
        "𝔐UG",
    ],
    "customer_id": [
        None,
        None,
        "",
        " ",
        "\t",
        "UNKNOWN",
        " UNKNOWN",
        "unknown",
        "9",
        "10",
        "77",
    ],
    "country": [None, "", " ", "North", "North", " North", "NORTH", "Süd", "N" * 101],
}
_QUANTITIES = [
    0,
    1,
    2,
    3,
    5,
    12,
    -1,
    -2,
    -5,
    1000,
    -1000,
    1001,
    -1001,
    -(2**31),
    2**31 - 1,
]
_QUANTITY_WEIGHTS = [20, 90, 90, 60, 60, 40, 30, 30, 30, 1, 1, 12, 12, 1, 1]
_PRICES = [
    "0",
    "2.55",
    "2.55",
    "2.55",
    "1.0001",
    "1.0002",
    "-3",
    "1250",
    "99999999999999.9999",
]
# Covers a leap day, a month end, the New York DST gap, and both holdout periods.
_DAYS = [
    "2024-02-27",
    "2024-02-29",
    "2024-03-08",
    "2024-03-10",
    "2024-06-30",
    "2024-09-30",
]
_DAY_OFFSETS = [timedelta(days=days) for days in (0, 0, 1, 2, 3, 7)]
_TIMES_OF_DAY = [
    timedelta(),
    timedelta(hours=2, minutes=30),
    timedelta(days=1, microseconds=-1),
]
_DIRTY_VALUES = {
    "quantity": [
        None,
        "",
        " ",
        "+5",
        " 007 ",
        "5.0",
        "1,200",
        "2e2",
        "5\n",
        "٣",
        "2147483648",
    ],
    "invoice_date": [
        *(
            None,
            "",
            " ",
            "2024",
            "2024-3-8",
            "2023-02-29",
            "3/8/2024 24:00",
            "1752-12-31",
        ),
        *(
            "3/8/2024",
            " 03/10/2024T2:30 ",
            "2024-03-08 2:30:00Z",
            "9999-12-31",
            "1/1/1753",
        ),
    ],
    "unit_price": [
        None,
        "",
        ",",
        "2,55",
        "2e1",
        "0.00004",
        "0.00005",
        ".5",
        "5.",
        "1" + "0" * 14,
    ],
}


def _generate_typed_line(rng):
    line = {name: rng.choice(pool) for name, pool in _TEXT_VALUES.items()}
    line["quantity"] = rng.choices(_QUANTITIES, _QUANTITY_WEIGHTS)[0]
    line["unit_price"] = Decimal(rng.choice(_PRICES))
    day = datetime.fromisoformat(rng.choice(_DAYS))
    line["invoice_date"] = day + rng.choice(_DAY_OFFSETS) + rng.choice(_TIMES_OF_DAY)
    if abs(line["quantity"]) == 1001 or rng.random() < 0.15:
        line |= {"stock_code": "A", "customer_id": "77", "unit_price": Decimal("2.55")}
    elif rng.random() < 0.2:
        # Rare products and customers, transitively linked by shared descriptions and invoices.
        link_id = rng.randrange(40)
        line |= {"description": f"item {link_id}", "invoice_no": f"L{link_id}"}
        line |= {
            name: f"R{link_id + rng.randrange(2)}"
            for name in ("stock_code", "customer_id")
        }
    return line


def _generate_typed_lines(rng):
    hot_key_sale = _generate_typed_line(rng) | {
        "invoice_no": "1",
        "stock_code": "A",
        "customer_id": "77",
        "quantity": 3,
        "unit_price": Decimal("2.55"),
    }
    lines = [hot_key_sale] * (NUM_LINES // 4) + [hot_key_sale | {"quantity": -7}] * (
        NUM_LINES // 8
    )
    lines += [_generate_typed_line(rng) for _ in range(NUM_LINES - len(lines))]
    lines += [line | {"description": "copy"} for line in rng.sample(lines, 60)]
    rng.shuffle(lines)
    return lines


def _to_raw_line(rng, line):
    raw_line = {
        name: value if value is None else str(value) for name, value in line.items()
    }
    return raw_line | {
        name: rng.choice(pool)
        for name, pool in _DIRTY_VALUES.items()
        if rng.random() < 0.07
    }


def _assign_ids(rng, id_column, records):
    """Assign unique, non-contiguous IDs that can be negative or exceed 32 bits."""
    ids = rng.sample(range(-(2**34), 2**40), len(records))
    return [{id_column: record_id, **record} for record_id, record in zip(ids, records)]


def _generate_export_lines(rng):
    def format_csv_field(value):
        value = (value or "").replace("\n", " ")
        needs_quotes = "," in value or '"' in value or rng.random() < 0.1
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    def generate_csv_line():
        line = _to_raw_line(rng, _generate_typed_line(rng))
        line["description"] = rng.choice(
            [line["description"], '7" pot, "big"', "\\", '"' * 3000]
        )
        csv_line = ",".join(format_csv_field(line[name]) for name in LINE_COLUMNS)
        malformed = [
            "",
            " ",
            HEADER,
            csv_line[:25],
            csv_line + ",",
            '"' + csv_line,
            csv_line.replace(",", ";"),
        ]
        return rng.choice(malformed) if rng.random() < 0.2 else csv_line

    files = {
        f"{size}.csv": [HEADER, *(generate_csv_line() for _ in range(size))]
        for size in (0, 5, 40, 200)
    }
    files |= {"again.csv": files["40.csv"], "bare.csv": files["0.csv"]}
    return [
        {"file_name": name, "line_no": line_no, "line_text": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def _pick_id(rng, ids):
    return ids[0] if rng.random() < 1 / 3 else rng.choice([*ids[:80], 1, 2, 3])


def _random_timestamp(rng):
    return datetime(2024, rng.choice([5, 7, 7, 8]), 1) + rng.choice(_TIMES_OF_DAY)


def _generate_corrections(rng, ids):
    corrections = [
        {
            "source_row_id": _pick_id(rng, ids),
            "change_kind": rng.choice(["UPSERT", "UPSERT", "DELETE", "upsert", None]),
            "issued_at": rng.choice(
                [None, _random_timestamp(rng), _random_timestamp(rng)]
            ),
            **_to_raw_line(rng, _generate_typed_line(rng)),
        }
        for _ in range(300)
    ]
    corrections = _assign_ids(rng, "correction_id", corrections)
    return corrections + rng.sample(corrections, 30)


def _generate_edits(rng, lines):
    lines_by_id = {line["row_id"]: line for line in lines}

    def generate_edit():
        row_id = _pick_id(rng, list(lines_by_id))
        line = lines_by_id.get(row_id, lines[0])
        random_line = _generate_typed_line(rng)
        row_images = {
            f"{prefix}_{name}": rng.choices(
                [line[name], random_line[name], None], [30, 1, 1]
            )[0]
            for name in LINE_COLUMNS
            for prefix in ("old", "new")
        }
        return {"row_id": row_id, "change_date": _random_timestamp(rng), **row_images}

    return _assign_ids(rng, "edit_id", [generate_edit() for _ in range(300)])


def _generate_reviews(rng, lines):
    ids = [line["row_id"] for line in lines if line["quantity"] < 0]
    verdicts = ["RETURN", "STOCK_ADJUSTMENT", "return", "UNSURE", None]
    reviews = [
        {
            "row_id": _pick_id(rng, ids),
            "verdict": rng.choice(verdicts),
            "reviewed_at": _random_timestamp(rng),
        }
        for _ in range(200)
    ]
    return _assign_ids(rng, "review_id", reviews)


def _generate_requests(rng):
    def generate_request():
        target_column = rng.choice(list(_TEXT_VALUES))
        where_column = rng.choice(list(_TEXT_VALUES))
        valid_request = {
            "target_column": target_column,
            "new_value": rng.choice(_TEXT_VALUES[target_column]),
            "where_column": where_column,
            "where_test": rng.choice(["equals", "equals", "missing"]),
            "where_value": rng.choice(_TEXT_VALUES[where_column]),
        }
        corrupt_field = {
            rng.choice(list(valid_request)): rng.choice(
                [None, "Country", "source_row_id"]
            )
        }
        return valid_request | corrupt_field if rng.random() < 0.2 else valid_request

    return _assign_ids(rng, "request_id", [generate_request() for _ in range(45)])


def _history(rng):
    reports = [
        {
            "report_date": _random_timestamp(rng),
            "phase": rng.choice(["BeforeCleaning", "AfterCleaning", None]),
            **{
                metric: rng.choice([0, 0, 0, 3, 3, 50, 50, 50, None])
                for metric in QUALITY_COUNTS
            },
        }
        for _ in range(40)
    ]
    return reports + reports[:10]


def generate_edge_case_tables(seed=1):
    rng = random.Random(seed)
    raw_lines = _assign_ids(
        rng,
        "source_row_id",
        [_to_raw_line(rng, line) for line in _generate_typed_lines(rng)],
    )
    typed_lines = [
        line
        | {
            "load_date": line["invoice_date"]
            + timedelta(rng.choice([1, 2, 3, 30, 31, -90]))
        }
        for line in _assign_ids(rng, "row_id", _generate_typed_lines(rng))
    ]
    return {
        "raw_invoice_lines": raw_lines,
        "typed_invoice_lines": typed_lines,
        "export_lines": _generate_export_lines(rng),
        "line_corrections": _generate_corrections(
            rng, [line["source_row_id"] for line in raw_lines]
        ),
        "edit_log": _generate_edits(rng, typed_lines),
        "return_reviews": _generate_reviews(rng, typed_lines),
        "update_requests": _generate_requests(rng),
        "quality_history": _history(rng),
    }


def write_tables(data_dir, tables):
    """Write every input table as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), table_path(data_dir, name)
        )
    return data_dir
