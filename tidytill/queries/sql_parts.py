"""DuckDB SQL fragments for the cleaning rules, used to build the queries' ``_SQL`` statements."""

from tidytill.schemas import LINE_COLUMNS

LINE_COLUMNS_SQL = ", ".join(LINE_COLUMNS)
ABS_QUANTITY = "abs(quantity::BIGINT)"
LINE_AMOUNT = "(quantity * unit_price::DECIMAL(29, 4))::DECIMAL(29, 4)"
IS_CREDIT_NOTE = "coalesce(left(invoice_no, 1) IN ('C', 'c'), false)"
IS_RETURN = f"({IS_CREDIT_NOTE} OR quantity < 0)"
IS_KNOWN_CUSTOMER = (
    "coalesce(trim(customer_id, ' ') <> '' AND customer_id <> 'UNKNOWN', false)"
)
DUPLICATE_KEYS = (
    "invoice_no, stock_code, quantity, unit_price, invoice_date, customer_id"
)
REPORT_COLUMNS = f"""
    {LINE_AMOUNT} AS line_amount, invoice_date::DATE AS invoice_day,
    year(invoice_date)::INT AS invoice_year, month(invoice_date)::INT AS invoice_month,
    CASE WHEN customer_id = 'UNKNOWN' THEN 'UNKNOWN' ELSE 'KNOWN' END AS customer_type"""

_YEAR_PATTERN = r"(175[3-9]|17[6-9]\d|1[89]\d\d|[2-9]\d\d\d)"
_TIME_PATTERN = r"([ T]([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?"
_TIMESTAMP_FORMATS = [
    day + clock
    for day in ("%Y-%m-%d", "%m/%d/%Y")
    for clock in ("", " %H:%M", " %H:%M:%S", " %H:%M:%S.%f")
]


def is_blank_sql(expr: str) -> str:
    """Build a predicate that checks whether ``expr`` is null, empty or only spaces."""
    return f"coalesce(trim({expr}, ' ') = '', true)"


def normalize_text_sql(expr: str) -> str:
    """Build an expression that trims and uppercases ``expr``, converting blanks to null."""
    return f"nullif(upper(replace(trim({expr}, ' '), 'ß', 'SS')), '')"


def change_log_columns_sql(**new_values: str) -> str:
    """Build the select list for the ``old_`` and ``new_`` columns of a change log entry."""
    return ", ".join(
        f"{name} AS old_{name}, {new_values.get(name, name)} AS new_{name}"
        for name in LINE_COLUMNS
    )


def parse_values_sql(
    source: str = "raw_invoice_lines", reject_blanks: bool = False
) -> str:
    """Select raw lines with quantity, timestamp and price parsed into ``q``, ``t`` and ``p``."""
    blank_quantity, blank_time = (
        ("NULL", "NULL") if reject_blanks else ("0", "'1900-01-01'")
    )
    price = "replace(trim(unit_price, ' '), ',', '')"
    return rf"""
    SELECT *,
        CASE WHEN trim(quantity, ' ') = '' THEN {blank_quantity}
             WHEN regexp_full_match(trim(quantity, ' '), '[+-]?\d+') THEN try_cast(quantity AS INT)
        END AS q,
        CASE WHEN trim(invoice_date, ' ') = '' THEN {blank_time}::TIMESTAMP
             WHEN regexp_full_match(
                trim(invoice_date, ' '), '({_YEAR_PATTERN}-\d\d-\d\d|\d\d?/\d\d?/{_YEAR_PATTERN}){_TIME_PATTERN}')
             THEN try_strptime(replace(trim(invoice_date, ' '), 'T', ' '), {_TIMESTAMP_FORMATS})
        END AS t,
        CASE WHEN regexp_full_match({price}, '[+-]?(\d+\.?\d*|\.\d+)')
             THEN try_cast({price} AS DECIMAL(18, 4))
        END AS p
    FROM {source}"""


RAW_VALUES = parse_values_sql()
TYPED_VALUES = f"""
    SELECT row_id AS source_row_id, {LINE_COLUMNS_SQL}, quantity AS q, invoice_date AS t, unit_price AS p
    FROM typed_invoice_lines"""


def screened(values_sql: str) -> str:
    """Select lines with their parsed values, flagging orphan extremes as ``deleted``."""
    return f"""
    WITH line AS ({values_sql})
    SELECT *, coalesce(q < -1000, false) AND NOT EXISTS (
        FROM line other
        WHERE other.q = -line.q::BIGINT AND other.t = line.t AND other.p = line.p
          AND other.customer_id = line.customer_id AND other.stock_code = line.stock_code
    ) AS deleted
    FROM line"""


def parsed_lines_sql(source: str) -> str:
    """Select lines with a valid quantity, timestamp and price as working table rows."""
    return f"""
    SELECT source_row_id AS row_id,
        trim(invoice_no, ' ') AS invoice_no, trim(stock_code, ' ') AS stock_code,
        nullif(trim(description, ' '), '') AS description,
        q AS quantity, t AS invoice_date, p AS unit_price,
        nullif(trim(customer_id, ' '), '') AS customer_id, trim(country, ' ') AS country
    FROM {source} WHERE q IS NOT NULL AND t IS NOT NULL AND p IS NOT NULL"""


def description_ranks_sql(source: str) -> str:
    """Select each product's descriptions with their count and frequency rank."""
    return f"""
    SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY cnt DESC, description)::INT AS rn
    FROM (
        SELECT stock_code, {normalize_text_sql("description")} AS description, count(*) AS cnt
        FROM {source} GROUP BY ALL
    ) WHERE description IS NOT NULL"""


def master(source: str) -> str:
    """Select each product's most frequent description as ``top_desc``."""
    ranks_sql = description_ranks_sql(source)
    return f"SELECT stock_code, description AS top_desc FROM ({ranks_sql}) WHERE rn = 1"


def medians(source: str) -> str:
    """Select the median of each product's positive prices as ``median_price``.

    DuckDB's built-in median is avoided because it rounds high-precision decimals to doubles.
    """
    return f"""
    SELECT stock_code, (sorted[(n + 1) // 2] + sorted[n // 2 + 1]) * 0.5 AS median_price
    FROM (
        SELECT stock_code, count(*) AS n,
            list(unit_price::DECIMAL(20, 4) ORDER BY unit_price) AS sorted
        FROM {source} WHERE unit_price > 0 GROUP BY ALL)"""


def percentile_sql(expr: str, percent: int, source: str) -> str:
    """Build an exact percentile subquery, interpolating in integer hundredths of a position."""
    return f"""(
    SELECT (sorted[place // 100 + 1] * (100 - place % 100)
        + sorted[(place + 99) // 100 + 1] * (place % 100)) * 0.01
    FROM (
        SELECT list({expr} ORDER BY {expr}) AS sorted, (count(*) - 1) * {percent} AS place
        FROM {source} WHERE {expr} IS NOT NULL))"""


def invoice_customer_sql(source: str) -> str:
    """Select lines with the maximum known customer ID on their invoice as ``donor``."""
    return f"""
    SELECT *, CASE WHEN invoice_no IS NOT NULL
        THEN max(customer_id) FILTER ({IS_KNOWN_CUSTOMER}) OVER (PARTITION BY invoice_no) END AS donor
    FROM {source}"""


def return_candidates_sql(source: str, max_days: int = 2) -> str:
    """Join returns to sales with the same product, customer and price within ``max_days``."""
    return f"""
    SELECT r.row_id AS return_row, s.row_id AS sale_row,
        abs(r.quantity::BIGINT) AS return_qty, s.quantity AS sale_qty,
        abs(r.invoice_date::DATE - s.invoice_date::DATE)::INT AS day_gap
    FROM (FROM {source} WHERE {IS_RETURN}) r
    JOIN (FROM {source} WHERE NOT {IS_RETURN}) s USING (stock_code, customer_id, unit_price)
    WHERE day_gap <= {max_days}"""


def nearest_sale_sql(source: str, max_days: int = 2) -> str:
    """Select each matched return with its nearest candidate sale and its ``new_type``."""
    return f"""
    SELECT DISTINCT ON (return_row) *,
        if(return_qty > sale_qty, 'STOCK_ADJUSTMENT', 'RETURN') AS new_type
    FROM ({return_candidates_sql(source, max_days)}) ORDER BY return_row, day_gap, sale_row"""


def settled(source: str, match_source: str | None = None) -> str:
    """Select lines with their final ``transaction_type``."""
    return f"""
    SELECT line.*,
        if({IS_RETURN}, coalesce(new_type, 'STOCK_ADJUSTMENT'), 'SALE') AS transaction_type
    FROM {source} line LEFT JOIN ({nearest_sale_sql(match_source or source)}) ON row_id = return_row"""


CAPPED_QUANTITY = f"""
    CASE WHEN transaction_type = 'STOCK_ADJUSTMENT' AND {ABS_QUANTITY} > threshold
         THEN (floor(threshold) * sign(quantity))::INT ELSE quantity END"""

_SHOULD_IMPUTE_PRICE = f"unit_price = 0 AND quantity > 0 AND NOT {IS_CREDIT_NOTE} AND median_price IS NOT NULL"
IMPUTED_PRICE = f"""
    if({_SHOULD_IMPUTE_PRICE}, round(median_price, 4)::DECIMAL(18, 4), unit_price) AS unit_price,
    CASE WHEN {_SHOULD_IMPUTE_PRICE} THEN 2 WHEN unit_price = 0 THEN 1 END::TINYINT AS flag_zero_price"""


def cleaning_ctes_sql(values_sql: str = RAW_VALUES, corrected: bool = False) -> str:
    """Build a ``WITH`` clause with one CTE per cleaning stage, ending in ``clean``."""
    filled_customer = f"if({is_blank_sql('customer_id')}, 'UNKNOWN', customer_id)"
    raw_customer = "customer_id" if corrected else filled_customer
    match_source = (
        "(FROM distinct_lines WHERE customer_id <> 'UNKNOWN')" if corrected else None
    )
    return f"""
    WITH screening AS ({screened(values_sql)}),
    screened AS (SELECT * REPLACE ({raw_customer} AS customer_id) FROM screening WHERE NOT deleted),
    parsed AS ({parsed_lines_sql("screened")}),
    quarantine AS (
        SELECT source_row_id, {LINE_COLUMNS_SQL} FROM screened ANTI JOIN parsed
        ON parsed.invoice_no = trim(screened.invoice_no, ' ')
        AND parsed.stock_code = trim(screened.stock_code, ' ')),
    with_master AS (FROM parsed LEFT JOIN ({master("parsed")}) USING (stock_code)),
    described AS (
        SELECT * EXCLUDE (top_desc)
            REPLACE (coalesce({normalize_text_sql("description")}, top_desc) AS description)
        FROM with_master),
    with_donor AS ({invoice_customer_sql("described")}),
    attributed AS (
        SELECT * EXCLUDE (donor) REPLACE (coalesce(customer_id, donor, 'UNKNOWN') AS customer_id)
        FROM with_donor),
    copies AS (
        SELECT *, min(row_id) OVER (PARTITION BY {DUPLICATE_KEYS}) AS kept_row_id FROM attributed),
    distinct_lines AS (SELECT * EXCLUDE (kept_row_id) FROM copies WHERE row_id = kept_row_id),
    settled AS (
        SELECT *, {percentile_sql(ABS_QUANTITY, 99, "distinct_lines")} AS threshold
        FROM ({settled("distinct_lines", match_source)})),
    capped AS (SELECT * EXCLUDE (threshold) REPLACE ({CAPPED_QUANTITY} AS quantity) FROM settled),
    with_price AS (
        SELECT capped.*, CASE WHEN transaction_type = 'SALE' AND unit_price = 0 AND quantity > 0
            THEN round(median_price, 4)::DECIMAL(18, 4) END AS imputed_price
        FROM capped LEFT JOIN ({medians("capped")}) USING (stock_code)),
    priced AS (
        SELECT * EXCLUDE (imputed_price)
            REPLACE (coalesce(imputed_price, unit_price) AS unit_price),
            CASE WHEN imputed_price IS NOT NULL THEN 2 WHEN with_price.unit_price = 0 THEN 1
                 ELSE {0 if corrected else "NULL"} END::TINYINT AS flag_zero_price
        FROM with_price),
    clean AS (SELECT *, {REPORT_COLUMNS} FROM priced)
    """


CLEANING_CTES = cleaning_ctes_sql()
CORRECTED_CLEANING_CTES = cleaning_ctes_sql(
    parse_values_sql(reject_blanks=True), corrected=True
)

NET_SALES = """
    SELECT stock_code, description, invoice_day,
        sum(line_amount) AS net_revenue, sum(quantity)::BIGINT AS net_quantity
    FROM clean WHERE transaction_type <> 'STOCK_ADJUSTMENT' GROUP BY ALL"""

BEFORE_COUNTS = """
    SELECT 'BeforeCleaning' AS phase, count(*) AS total_rows,
        count(*) - count(customer_id) AS null_customer,
        count(*) FILTER (p = 0) AS zero_price, count(*) FILTER (q < 0) AS negative_qty"""

AFTER_COUNTS = """
    SELECT 'AfterCleaning' AS phase, count(*) AS total_rows,
        count(*) FILTER (customer_type = 'UNKNOWN') AS null_customer,
        count(*) FILTER (unit_price = 0) AS zero_price,
        count(*) FILTER (quantity < 0) AS negative_qty
    FROM clean"""

REPORT_ROWS = f"{BEFORE_COUNTS} FROM screened UNION ALL {AFTER_COUNTS}"
