"""Streaming jobs that validate, deduplicate, impute and correct incoming invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, min_by, struct, xxhash64

from tidytill.functions.days import Days
from tidytill.functions.lines import days_until_loaded
from tidytill.operators import descriptions, prices
from tidytill.operators.duplicates import DUPLICATE_KEYS
from tidytill.operators.loading import parse_typed, find_unparsable_rows
from tidytill.operators.returns import label_transactions
from tidytill.scale.concurrency import run_concurrently
from tidytill.scale.skew import prefilter_by_key_hash
from tidytill.schemas import CORRECTION_SCHEMA, LINE_COLUMNS, RAW_SCHEMA, WORKING_SCHEMA
from tidytill.sources.corrected import CorrectedLines
from tidytill.sources.tables import Table, with_timestamp
from tidytill.streaming.arrivals import StreamJob
from tidytill.streaming.history import LineHistory

# Lines loaded more than this many calendar days after their invoice date are rejected as late.
MAX_DELAY_DAYS = 30


def _append_batch(table: Table, df: DataFrame, label: str) -> None:
    table.pack()
    table.append(df, label)


class ParseAndQuarantine(StreamJob):
    """Parses raw lines into the working table and quarantines those that fail to parse."""

    schema = RAW_SCHEMA

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.working = Table(spark, f"{output}/working")
        self.quarantine = Table(spark, f"{output}/quarantine")

    def store(self, batch_df: DataFrame, label: str) -> None:
        run_concurrently(
            self.spark,
            lambda: _append_batch(
                self.working, with_timestamp(parse_typed(batch_df), "load_date"), label
            ),
            lambda: _append_batch(
                self.quarantine, find_unparsable_rows(batch_df), label
            ),
        )

    def result(self) -> DataFrame:
        """Return every line with its ``destination``; typed columns are null if quarantined."""
        working_df = self.working.read().select(
            col("row_id").alias("source_row_id"),
            lit("WORKING").alias("destination"),
            *LINE_COLUMNS,
        )
        quarantined_df = self.quarantine.read().select(
            "source_row_id", lit("QUARANTINE").alias("destination")
        )
        return working_df.unionByName(quarantined_df, allowMissingColumns=True)


class Deduplicate(StreamJob):
    """Deduplicates lines, keeping the first occurrence, and routes late lines to a separate table.

    The output table serves as the deduplication state. Duplicates share an invoice date, so each
    batch is compared only with stored lines that match its dates and key hashes. Unlike a
    watermark, this loses no data when batches arrive out of order or an invoice is dated years
    ahead. Large groups of duplicates are partially aggregated before the shuffle.
    """

    schema = WORKING_SCHEMA

    def __init__(
        self, spark: SparkSession, output: str, max_delay_days: int = MAX_DELAY_DAYS
    ):
        super().__init__(spark, output)
        self.kept = LineHistory(spark, f"{output}/kept")
        self.too_late = Table(spark, f"{output}/too_late")
        self._max_delay_days = max_delay_days

    def store(self, batch_df: DataFrame, label: str) -> None:
        is_late = days_until_loaded() > self._max_delay_days
        run_concurrently(
            self.spark,
            lambda: _append_batch(self.too_late, batch_df.filter(is_late), label),
            lambda: self.kept.append(self._unseen(batch_df.filter(~is_late)), label),
        )

    def result(self) -> DataFrame:
        """Return the deduplicated lines."""
        return self.kept.read()

    def _unseen(self, df: DataFrame) -> DataFrame:
        # Struct comparison is null-safe; leading with the hash speeds up the sorts.
        key_columns = {
            "_hash": xxhash64(*DUPLICATE_KEYS),
            "_keys": struct(*DUPLICATE_KEYS),
        }
        non_key_struct = struct(
            *(name for name in df.columns if name not in DUPLICATE_KEYS)
        )
        deduped_df = (
            df.withColumns(key_columns)
            .groupBy(*key_columns)
            .agg(min_by(non_key_struct, "row_id").alias("_rest"))
        )
        if self.kept.exists():
            seen_df = prefilter_by_key_hash(
                self.kept.on(Days.around(df)), df, DUPLICATE_KEYS
            )
            deduped_df = deduped_df.join(
                seen_df.withColumns(key_columns), list(key_columns), "left_anti"
            )
        return deduped_df.select("_keys.*", "_rest.*").select(df.columns)


class ImputeFromHistory(StreamJob):
    """Loads raw lines, imputing missing descriptions and zero prices from static historical data.

    The product master and median prices are computed from ``history`` on first initialization and
    persisted with the job's output, so imputation is consistent across restarts.
    """

    schema = RAW_SCHEMA

    def __init__(self, spark: SparkSession, output: str, history: DataFrame):
        super().__init__(spark, output)
        self.repaired = Table(spark, f"{output}/repaired")
        master_table = Table(spark, f"{output}/product_master")
        medians_table = Table(spark, f"{output}/medians")
        self._master, self._medians = run_concurrently(
            spark,
            lambda: master_table.ensure(lambda: descriptions.product_master(history)),
            lambda: medians_table.ensure(lambda: prices.median_price(history)),
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        df = descriptions.impute_description(
            parse_typed(batch_df), self._master
        ).lines()
        df = descriptions.standardize_description(df).lines()
        df = prices.flag_zero_price(label_transactions(df))
        _append_batch(
            self.repaired, prices.impute_zero_price(df, self._medians).lines(), label
        )

    def result(self) -> DataFrame:
        """Return the lines after imputation."""
        return self.repaired.read()


class MergeCorrections(StreamJob):
    """Merges corrections, which may arrive out of order, into a stored copy of the raw table."""

    schema = CORRECTION_SCHEMA

    def __init__(self, spark: SparkSession, output: str, raw: DataFrame):
        super().__init__(spark, output)
        self.lines = CorrectedLines(spark, f"{output}/raw")
        self.lines.ensure(raw)

    def store(self, batch_df: DataFrame, label: str) -> None:
        self.lines.merge(batch_df)

    def result(self) -> DataFrame:
        """Return the corrected raw table."""
        return self.lines.read()
