"""Repeat cleaning until convergence, because capping and imputation can create new duplicates."""

from itertools import count

from pyspark.sql import DataFrame

from tidytill.operators.audit import Deletion
from tidytill.operators.duplicates import deduplicate
from tidytill.plans.options import STANDARD, CleaningOptions
from tidytill.plans.values import ValueRules, label_and_cluster_by_defect
from tidytill.scale.scratch import ScratchScope, materialize


def clean_until_stable(
    lines: DataFrame, options: CleaningOptions = STANDARD
) -> tuple[DataFrame, int]:
    """Repeat deduplication, matching, capping and imputation on typed lines until convergence.

    Returns the lines with their final ``transaction_type``, and the number of passes including the
    last one that changed nothing. The loop always terminates: a pass can only remove lines, reduce
    quantities and replace zero prices.
    """
    previous_scope = ScratchScope()
    for num_passes in count(1):
        with ScratchScope().collecting() as current_scope:
            flagged = label_and_cluster_by_defect(
                deduplicate(lines, options.duplicate_keys), options
            )
            dedup = Deletion(
                materialize(flagged.drop("copy_of", "removed_copies"), "deduplicated")
            )
            previous_scope.release()
            steps = ValueRules.measure(dedup.kept(), options).apply(dedup.kept())
        previous_scope = current_scope
        lines = steps["impute_zero_price"].lines().drop("flag_zero_price")
        if all(step.changes([step.column]).isEmpty() for step in steps.values()):
            # No values changed, so another pass would be a no-op and does not need to run.
            return lines, num_passes if dedup.deleted().isEmpty() else num_passes + 1
