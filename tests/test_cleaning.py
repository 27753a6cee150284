"""End-to-end tests of the cleaning pipeline against manually computed results."""

from dataclasses import replace

import pytest

from tests.support.frames import column, rows, typed
from tidytill.operators import loading, reports
from tidytill.plans import tracing
from tidytill.plans.cleaning import LABEL_COLUMNS, Cleaning
from tidytill.plans.convergence import clean_until_stable
from tidytill.plans.options import CORRECTED, STANDARD

EXPECTED_OUTCOMES = {
    1: ("SALE", 20),
    3: ("SALE", 12),
    4: ("SALE", 6250),
    5: ("RETURN", -12),
    6: ("RETURN", -12),
    7: ("STOCK_ADJUSTMENT", -15),
    8: ("STOCK_ADJUSTMENT", -2),
    9: ("RETURN", 4),
    10: ("SALE", 6),
    11: ("SALE", 0),
    12: ("SALE", 2000),
    13: ("RETURN", -2000),
    15: ("STOCK_ADJUSTMENT", 2868),
    18: ("SALE", 0),
    19: ("RETURN", -1250),
}


def collect_outcomes(cleaning):
    records = rows(cleaning.clean, "row_id", "transaction_type", "line_amount")
    return {
        row_id: (transaction_type, amount)
        for row_id, transaction_type, amount in records
    }


def collect_by_id(cleaning, column_name):
    return dict(rows(cleaning.clean, "row_id", column_name))


@pytest.fixture(scope="module")
def source(spark, ledger):
    return spark.read.parquet(ledger)


@pytest.fixture(scope="module")
def standard(source):
    return Cleaning(source)


@pytest.fixture(scope="module")
def corrected(source):
    return Cleaning(source, CORRECTED)


def test_standard_run_produces_expected_rows(standard):
    assert collect_outcomes(standard) == EXPECTED_OUTCOMES
    assert collect_by_id(standard, "flag_zero_price") == dict.fromkeys(
        EXPECTED_OUTCOMES
    ) | {10: 2, 11: 1}
    assert collect_by_id(standard, "description")[3] == "RED MUG"
    assert sum(column(reports.net_sales(standard.clean), "net_revenue")) == 5018
    assert sum(column(reports.stock_adjustments(standard.clean), "adj_qty")) == 2862


def test_standard_run_produces_expected_logs_and_report(standard):
    deleted = rows(standard.deleted_log, "source_row_id", "step", "description")
    assert deleted == [
        (2, "deduplicate", "RED CUP"),
        (14, "drop_orphan_extremes", "box"),
    ]
    assert column(standard.change_log, "source_row_id") == [4, 11, 19]
    assert column(standard.quarantine, "source_row_id") == [16, 18]
    assert rows(standard.quality_report()) == [
        ("AfterCleaning", 15, 3, 1, 6),
        ("BeforeCleaning", 18, 0, 2, 6),
    ]


def test_tracing_finds_lost_row_and_reconciles_revenue(standard):
    assert rows(
        tracing.trace_row_outcomes(standard).filter("lost"), "source_row_id"
    ) == [(17,)]
    assert rows(tracing.build_revenue_bridge(standard)) == [
        (2011, 1, 5015, 0, -20, 0, 6, 5001),
        (2011, 2, 1010, 2000, 0, -142, 0, 2868),
    ]


def test_corrected_run_routes_each_row_to_exactly_one_output(corrected):
    assert collect_outcomes(corrected) == EXPECTED_OUTCOMES | {
        19: ("STOCK_ADJUSTMENT", -1250)
    }
    assert column(corrected.deleted_log, "source_row_id") == [2, 14]
    assert column(corrected.quarantine, "source_row_id") == [16, 17]


def test_corrected_run_logs_every_repair(corrected):
    repairs = corrected.change_log.filter("step != 'standardize_description'")
    assert rows(repairs, "source_row_id", "step") == [
        (3, "impute_description"),
        (4, "fill_customer_from_invoice"),
        (10, "impute_zero_price"),
        (11, "fallback_customer"),
        (15, "cap_adjustments"),
        (19, "fallback_customer"),
    ]


def test_customer_id_is_recovered_from_deleted_duplicate(spark):
    credit = {"invoice_no": "C1", "quantity": -1}
    cleaning = Cleaning(
        typed(spark, {}, credit | {"customer_id": None}, credit), CORRECTED
    )
    assert collect_outcomes(cleaning) == {1: ("SALE", 10), 2: ("RETURN", -2)}


EFFECT_CHECKS = {
    "recover_customers": lambda run: collect_by_id(run, "customer_id")[4] == "2",
    "match_known_only": lambda run: collect_by_id(run, "transaction_type")[19]
    == "STOCK_ADJUSTMENT",
    "fill_zero_flag": lambda run: collect_by_id(run, "flag_zero_price")[1] == 0,
    "quarantine_by_row": lambda run: column(run.quarantine, "source_row_id")
    == [16, 17],
    "baseline_from_input": lambda run: rows(run.quality_report())[1][1:]
    == (19, 2, 2, 7),
    "audit_all": lambda run: (15, "2868")
    in rows(run.change_log, "source_row_id", "new_quantity"),
}


@pytest.mark.parametrize("correction", EFFECT_CHECKS)
def test_each_correction_works_in_isolation(source, standard, correction):
    assert not EFFECT_CHECKS[correction](standard)
    assert EFFECT_CHECKS[correction](
        Cleaning(source, replace(STANDARD, **{correction: True}))
    )


def test_thresholds_are_configurable(source):
    lenient_options = replace(
        STANDARD, extreme_quantity=2000, match_days=3, cap_percentile=1.0
    )
    changed_outcomes = {
        8: ("RETURN", -2),
        14: ("RETURN", -2000),
        15: ("STOCK_ADJUSTMENT", 3010),
    }
    assert (
        collect_outcomes(Cleaning(source, lenient_options))
        == EXPECTED_OUTCOMES | changed_outcomes
    )


@pytest.mark.parametrize(
    "setting",
    [
        {"match_days": -1},
        {"cap_percentile": 99},
        {"credit_prefix": ""},
        {"duplicate_keys": ("x",)},
    ],
)
def test_rejects_invalid_options(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        replace(STANDARD, **setting)


def test_repartitioned_typed_input_produces_same_output(cluster_like, ledger, standard):
    lines = loading.parse_typed(cluster_like.read.parquet(ledger)).repartition(5)
    assert rows(Cleaning(lines).clean) == rows(standard.clean)


def test_pruning_label_columns_preserves_other_columns(source, standard):
    assert rows(Cleaning(source, unused=LABEL_COLUMNS).clean) == rows(
        standard.clean.drop(*LABEL_COLUMNS)
    )
    with pytest.raises(ValueError, match="cannot do without"):
        Cleaning(source, unused=["customer_id"])


def test_generates_row_ids_when_missing(source):
    outcomes = collect_outcomes(Cleaning(source.drop("source_row_id")))
    assert sorted(outcomes.values()) == sorted(EXPECTED_OUTCOMES.values())


def test_rejects_source_with_missing_column(source):
    with pytest.raises(ValueError, match="lacks the column.*country"):
        Cleaning(source.drop("country"))


def test_iterative_cleaning_removes_duplicate_created_by_imputation(spark):
    converged, passes = clean_until_stable(typed(spark, {}, {"unit_price": "0"}))
    assert (column(converged, "row_id"), passes) == ([1], 3)
    assert clean_until_stable(converged)[1] == 1
