"""End-to-end cleaning pipeline for invoice lines.

Step order affects the results: duplicates count towards description frequencies, transaction types
are finalized before quantities are capped, and the cap and medians come from deduplicated lines.

Full rows are materialized once, and only potential duplicates are shuffled. Every other step
aggregates a few columns of that table into a lookup and joins only the lines that need it.
"""

from collections.abc import Callable, Collection
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, struct, when

from tidytill.functions.text import is_blank
from tidytill.operators import (
    audit,
    customers,
    descriptions,
    duplicates,
    extremes,
    loading,
    quality,
    reports,
    returns,
)
from tidytill.operators.audit import Deletion
from tidytill.plans.options import STANDARD, CleaningOptions
from tidytill.plans.values import Steps, ValueRules, label_and_cluster_by_defect
from tidytill.scale.concurrency import run_concurrently
from tidytill.scale.scratch import materialize_lines
from tidytill.scale.sizes import is_broadcastable, short_tasks, repartition_if_small
from tidytill.scale.skew import HotKeys, sample_for_skew
from tidytill.schemas import LINE_COLUMNS, UNKNOWN
from tidytill.sources.inputs import to_source_lines

StageStore = Callable[[str, Callable[[], DataFrame]], DataFrame]

# Descriptive columns that do not affect how the other columns are cleaned.
LABEL_COLUMNS = ("description", "country")
_RECEIVED = "received"
# Loading only trims these columns, so their raw values are stored only where trimming changed them.
_TRIMMED_COLUMNS = ("invoice_no", "stock_code", *LABEL_COLUMNS)


def _store_in_scratch(name: str, build: Callable[[], DataFrame]) -> DataFrame:
    return materialize_lines(build(), name)


def _after(steps: Steps, lines: DataFrame) -> DataFrame:
    """Return the output of the last step, or ``lines`` if there are no steps."""
    return list(steps.values())[-1].lines() if steps else lines


class Cleaning:
    """The cleaning pipeline for one source, with lazily computed stages and outputs.

    ``store_stage`` takes a stage name and a builder function, and returns the materialized rows.
    By default stages go to the shared scratch directory; a published run persists them instead.

    Spark cannot prune columns across a materialized stage. Callers that need only some metrics can
    pass :data:`LABEL_COLUMNS` as ``unused`` to skip reading, shuffling and repairing those columns.
    Callers that need all outputs can set ``keep_received``: the stage then also holds the raw
    values of lines that will be logged, so that no log or report has to reparse the source.
    """

    def __init__(
        self,
        source: DataFrame,
        options: CleaningOptions = STANDARD,
        store_stage: StageStore = _store_in_scratch,
        unused: Collection[str] = (),
        keep_received: bool = False,
    ):
        if required_columns := set(unused) - set(LABEL_COLUMNS).difference(
            options.duplicate_keys
        ):
            raise ValueError(f"cleaning cannot do without {sorted(required_columns)}")
        null_columns = dict.fromkeys(unused, lit(None).cast("string"))
        self.source = to_source_lines(source).withColumns(null_columns)
        self.options = options
        self._unused = unused
        self._store_stage = store_stage
        self._keep_received = keep_received

    @cached_property
    def screening(self) -> Deletion:
        """All source lines, with orphan quantity outliers flagged for deletion."""
        return extremes.drop_orphan_extremes(self.source, self.options.extreme_quantity)

    @cached_property
    def screened(self) -> DataFrame:
        """The source lines that pass outlier screening, ready for loading."""
        return self._filled(self.screening.kept())

    @cached_property
    def copies(self) -> Deletion:
        """The materialized working table before repairs, with duplicates flagged for deletion."""
        if self._keep_received:
            return Deletion(self._working.filter(loading.is_parsed()).drop(_RECEIVED))
        return Deletion(self._working)

    @cached_property
    def product_master(self) -> DataFrame:
        """The most frequent description of each product."""
        return self._store_stage(
            "product_master", lambda: descriptions.product_master(self.copies.flagged)
        )

    @cached_property
    def settled(self) -> Deletion:
        """The working table with its final transaction types, which repairs do not affect."""
        max_days = self.options.match_days
        known_only = self.options.match_known_only
        sale_lookup = returns.nearest_sales(
            self._attributed(self.copies.kept()), max_days, known_only
        )
        return Deletion(
            returns.settle_returns(self._attributed(self.copies.flagged), sale_lookup)
        )

    @cached_property
    def value_steps(self) -> Steps:
        """The quantity capping and price imputation steps, keyed by name."""
        with_customers = self._attributed(self.copies.kept())
        rules, repaired = run_concurrently(
            self.source.sparkSession,
            lambda: ValueRules.measure(with_customers, self.options),
            lambda: self._repaired.kept().select(
                "row_id", *LINE_COLUMNS, "transaction_type"
            ),
        )
        return rules.apply(repaired)

    @cached_property
    def clean(self) -> DataFrame:
        """The clean table."""
        imputed = self.value_steps["impute_zero_price"].lines()
        return reports.derive_report_columns(imputed).drop(*self._unused)

    @cached_property
    def deletions(self) -> list[DataFrame]:
        """The deletion log entries for outlier removal and for deduplication."""
        return [
            audit.build_deleted_log_entries(
                self.screening.deleted(), "drop_orphan_extremes"
            ),
            audit.build_deleted_log_entries(self._repaired.deleted(), "deduplicate"),
        ]

    @cached_property
    def deleted_log(self) -> DataFrame:
        """Every deleted line, with its values at the time of deletion."""
        return audit.union_logs(*self.deletions)

    @cached_property
    def change_log(self) -> DataFrame:
        """Before/after images for customer fills and, with ``audit_all``, every repair."""
        raw_lines = (
            self._received(lit(True)) if self._keep_received else self.screening.kept()
        )
        steps = self._source_steps(raw_lines) | self._customer_steps(self._described)
        if self.options.audit_all:
            steps |= self._description_steps | self.value_steps
        return audit.change_log(**steps)

    @cached_property
    def unparsable(self) -> DataFrame:
        """The screened lines that fail to parse."""
        if self._keep_received:
            return self._filled(self._received(~loading.is_parsed()))
        return loading.find_unparsable_rows(self.screened, self.options.reject_blanks)

    @cached_property
    def quarantine(self) -> DataFrame:
        """The source lines quarantined for manual review."""
        if self.options.quarantine_by_row:
            return self.unparsable
        if self._keep_received:
            candidates = self._filled(
                self._received(
                    ~(loading.is_parsed() & loading.has_invoice_and_product())
                )
            )
            return loading.exclude_loaded_keys(candidates, self.copies.flagged)
        return loading.find_quarantine_rows(self.screened, self.options.reject_blanks)

    def quality_report(self, clean: DataFrame | None = None) -> DataFrame:
        """Build the before/after report. Pass a materialized ``clean`` to avoid recomputing it."""
        after_metrics = quality.measure_quality_after(
            self.clean if clean is None else clean
        )
        return quality.measure_quality_before(self._baseline()).unionByName(
            after_metrics
        )

    def _baseline(self) -> DataFrame:
        from_input = self.options.baseline_from_input
        if not self._keep_received:
            return self.source if from_input else self.screened
        raw = col(_RECEIVED)
        customer = when(raw.isNull(), col("customer_id")).otherwise(raw.customer_id)
        retained = self._working.select(
            customer.alias("customer_id"), "quantity", "unit_price"
        )
        if not from_input:
            return self._filled(retained)
        return retained.union(
            loading.parse_all(self.screening.deleted()).select(retained.columns)
        )

    @cached_property
    def _working(self) -> DataFrame:
        with short_tasks(self.source.sparkSession):
            return self._store_stage("working", self._find_copies)

    def _received(self, condition: Column) -> DataFrame:
        logged_lines = self._working.filter(col(_RECEIVED).isNotNull() & condition)
        raw_values = {name: col(_RECEIVED)[name] for name in LINE_COLUMNS}
        raw_values |= {
            name: coalesce(raw_values[name], name) for name in _TRIMMED_COLUMNS
        }
        return logged_lines.select("row_id", *raw_values.values()).toDF(
            "source_row_id", *raw_values
        )

    def _source_steps(self, lines: DataFrame) -> Steps:
        if self.options.recover_customers:
            return {}
        return {"fill_unknown_customer": customers.fill_unknown_customer(lines)}

    def _filled(self, lines: DataFrame) -> DataFrame:
        return _after(self._source_steps(lines), lines)

    def _attributed(self, lines: DataFrame) -> DataFrame:
        return _after(self._customer_steps(lines), lines)

    @cached_property
    def _description_steps(self) -> Steps:
        if "description" in self._unused:
            return {}
        imputation = descriptions.impute_description(
            self.copies.flagged, self.product_master
        )
        return {
            "impute_description": imputation,
            "standardize_description": descriptions.standardize_description(
                imputation.lines()
            ),
        }

    def _customer_steps(self, lines: DataFrame) -> Steps:
        if not self.options.recover_customers:
            return {}
        recovery = customers.apply_invoice_customer(lines)
        return {
            "fill_customer_from_invoice": recovery,
            "fallback_customer": customers.fill_unknown_customer(recovery.lines()),
        }

    @cached_property
    def _described(self) -> DataFrame:
        return _after(self._description_steps, self.copies.flagged)

    @cached_property
    def _repaired(self) -> Deletion:
        return Deletion(self._attributed(self._described))

    def _find_copies(self) -> DataFrame:
        """Flag duplicates using each line's resolved customer id, but keep the loaded values.

        All repairs and their log entries can then be derived from a single materialized table.
        """
        lines, hot_keys = run_concurrently(
            self.source.sparkSession, self._parse, self._find_floods
        )
        if (hot_keys or self.options.recover_customers) and not is_broadcastable(lines):
            # Skew handling and customer recovery need extra scans; materialize to avoid reparsing.
            lines = materialize_lines(lines, "parsed")

        keys = self.options.duplicate_keys
        if self.options.recover_customers:
            resolved_customer = coalesce(
                "customer_id", "invoice_customer", lit(UNKNOWN)
            )
            enriched = customers.with_invoice_customer(
                lines, lines.filter(loading.is_parsed())
            )
            lines = enriched.withColumn("_customer", resolved_customer)
            keys = ["_customer" if key == "customer_id" else key for key in keys]
        if self._keep_received:
            # An unparsable line must never replace a parsed one, whatever the deduplication keys.
            lines, keys = lines.withColumn("_loaded", loading.is_parsed()), [
                *keys,
                "_loaded",
            ]
        flagged = label_and_cluster_by_defect(
            duplicates.deduplicate(lines, keys, hot_keys), self.options
        )
        return flagged.drop("_customer", "_loaded", "removed_copies")

    def _parse(self) -> DataFrame:
        if not self._keep_received:
            return loading.parse_typed(
                repartition_if_small(self.screened), self.options.reject_blanks
            )
        lines = repartition_if_small(self.screening.kept()).withColumn(
            _RECEIVED, struct(*LINE_COLUMNS)
        )
        parsed = loading.parse_all(self._filled(lines), self.options.reject_blanks)
        is_valid = (
            loading.is_parsed()
            & loading.has_invoice_and_product()
            & ~is_blank(f"{_RECEIVED}.customer_id")
        )
        raw = col(_RECEIVED)
        for name in _TRIMMED_COLUMNS:
            raw = raw.withField(name, nullif(col(_RECEIVED)[name], col(name)))
        return parsed.withColumn(_RECEIVED, when(~is_valid, raw))

    def _find_floods(self) -> HotKeys:
        """Detect hot deduplication keys, sampling the source to avoid parsing all of it."""
        unrepaired_keys = [
            key for key in self.options.duplicate_keys if key != "customer_id"
        ]
        return HotKeys.in_sample(
            loading.parse_all(sample_for_skew(self.source)), unrepaired_keys
        )
