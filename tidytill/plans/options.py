"""Configuration for a cleaning run."""

from dataclasses import dataclass

from tidytill.functions.lines import CREDIT_PREFIX
from tidytill.operators.capping import CAP_PERCENTILE
from tidytill.operators.duplicates import DUPLICATE_KEYS
from tidytill.operators.extremes import EXTREME_QUANTITY
from tidytill.operators.returns import MATCH_DAYS
from tidytill.schemas import LINE_COLUMNS

# Each correction fixes one known flaw in the standard rules and can be enabled independently.
CORRECTIONS = {
    "reject_blanks": "a blank quantity or date fails to parse instead of loading as 0 or 1900",
    "recover_customers": "missing customers are taken from their invoice before becoming UNKNOWN",
    "match_known_only": "returns of UNKNOWN customers match no sale",
    "fill_zero_flag": "flag_zero_price is 0, not null, on lines that have a price",
    "quarantine_by_row": "the quarantine holds exactly the lines that fail to parse",
    "baseline_from_input": "the report's BeforeCleaning row counts the untouched input",
    "audit_all": "changes to descriptions, quantities and prices are logged too",
}


@dataclass(frozen=True)
class CleaningOptions:
    """Parameters for the cleaning rules, and flags that enable the :data:`CORRECTIONS`."""

    extreme_quantity: int = EXTREME_QUANTITY
    duplicate_keys: tuple[str, ...] = DUPLICATE_KEYS
    credit_prefix: str = CREDIT_PREFIX
    match_days: int = MATCH_DAYS
    cap_percentile: float = CAP_PERCENTILE

    reject_blanks: bool = False
    recover_customers: bool = False
    match_known_only: bool = False
    fill_zero_flag: bool = False
    quarantine_by_row: bool = False
    baseline_from_input: bool = False
    audit_all: bool = False

    def __post_init__(self) -> None:
        """Validate the options up front to avoid failing hours into a run."""
        if self.extreme_quantity < 0 or self.match_days < 0:
            raise ValueError("extreme_quantity and match_days must not be negative")
        if not 0 <= self.cap_percentile <= 1:
            raise ValueError("cap_percentile must lie between 0 and 1")
        if not self.credit_prefix:
            raise ValueError("credit_prefix must not be empty")
        keys = set(self.duplicate_keys)
        if not keys <= set(LINE_COLUMNS) or keys <= {"customer_id"}:
            raise ValueError(
                "duplicate_keys must be line columns, and more than the customer"
            )


STANDARD = CleaningOptions()
CORRECTED = CleaningOptions(**dict.fromkeys(CORRECTIONS, True))
